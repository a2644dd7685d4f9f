"""Incremental updates to stored tables, without a full recompute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from ranklake.operators.records import extract_player_records
from ranklake.operators.standings import (
    get_current_standings,
    get_latest_records,
    merge_standings,
)
from ranklake.operators.teams import combine_team_sums, aggregate_daily_team_sums
from ranklake.operators.tiers import cast_points
from ranklake.schema import DATE, PLAYER_NAME, PLAYER_ID, POINTS, TEAM
from ranklake.sources.scratch import cached, checkpoint
from ranklake.sources.snapshots import BUCKET, BucketedTable, SnapshotTable


def create_standings(raw: DataFrame, table: BucketedTable) -> None:
    """Initialize a standings table with the current row for each player."""
    _write_standings(get_current_standings(cast_points(raw)), table, replaced=set())


def upsert_standings(envelopes: DataFrame, table: BucketedTable) -> DataFrame:
    """Upsert stream records into the standings, and return the full table with each row's `outcome` in this merge.

    Only buckets containing the incoming players are read and rewritten. Replaying the same records leaves
    player values unchanged.
    """
    with cached(
        get_latest_records(
            extract_player_records(envelopes), PLAYER_NAME, POINTS, TEAM, DATE
        )
    ) as changes:
        affected_buckets = table.buckets_of(changes, PLAYER_ID)
        _write_standings(
            merge_standings(table.read(affected_buckets), changes),
            table,
            affected_buckets,
        )
    outcome = when(col(BUCKET).isin(affected_buckets), col("outcome")).otherwise("kept")
    return table.read().withColumn("outcome", outcome).drop(BUCKET)


def update_team_table(
    raw: DataFrame, table: SnapshotTable, before: str | None = None
) -> list[str]:
    """Merge unprocessed raw dates into the team table, and return those dates.

    Each date is processed only once, so set `before` to the earliest date that may still receive data. The
    processed dates are committed together with the aggregates, so a failure cannot cause double counting.
    """
    processed_dates = table.notes().get("dates", [])
    new_rows = raw.filter(~col(DATE).isin(processed_dates))
    if before is not None:
        new_rows = new_rows.filter(col(DATE) < before)
    daily_sums = checkpoint(aggregate_daily_team_sums(cast_points(new_rows)))
    new_dates = sorted(
        row.last_date for row in daily_sums.select("last_date").distinct().collect()
    )
    if not table.exists():
        table.publish(combine_team_sums(daily_sums), dates=new_dates)
    elif new_dates:
        existing_sums = table.read().select(daily_sums.columns)
        table.publish(
            combine_team_sums(daily_sums.union(existing_sums)),
            dates=sorted(processed_dates + new_dates),
        )
    return new_dates


def _write_standings(
    standings: DataFrame, table: BucketedTable, replaced: set[int]
) -> None:
    table.replace(
        replaced,
        standings.select("*", table.bucket_of(PLAYER_ID)),
        lambda df: df.groupBy(BUCKET).count(),
    )
