"""Team and player tables maintained incrementally from the stream.

All are independent of record order and pre-aggregate before the shuffle to handle hot keys.
Read the result with `SnapshotTable(spark, lake.table(name))`.

A team's maximum points and the top scores can decrease, so they cannot be updated from a micro-batch alone. Each
player's latest record is therefore stored in a bucketed table, with team aggregates or a top-N list per bucket. A
micro-batch rewrites only the affected buckets, and the final table is built from those small summaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, rank
from pyspark.sql.streaming import StreamingQuery

from ranklake.operators.ranking import with_rank
from ranklake.operators.records import extract_player_records
from ranklake.operators.standings import get_latest_records
from ranklake.operators.teams import (
    aggregate_teams,
    combine_team_standings,
    team_standings,
)
from ranklake.schema import PLAYER_NAME, PLAYER_ID, PLAYER_COLUMNS, POINTS, TEAM
from ranklake.sources.lake import Lake
from ranklake.sources.scratch import cached
from ranklake.sources.snapshots import BUCKET, BucketedTable, SnapshotTable
from ranklake.streaming.runner import (
    EVERY_MINUTE,
    Trigger,
    materialize_aggregate,
    start_job,
)

TEAM_TOTALS = "team_totals"
TEAM_STANDINGS = "team_standings"
LEADERBOARD = "leaderboard"


def keep_team_totals(
    envelopes: DataFrame, lake: Lake, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Maintain the batch team job's aggregates over all Ok records so far. The state is one row per team."""
    return materialize_aggregate(
        aggregate_teams(extract_player_records(envelopes)), lake, TEAM_TOTALS, trigger
    )


def keep_team_standings(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain team aggregates over each player's latest record."""

    def aggregate_per_bucket(latest_df: DataFrame) -> DataFrame:
        return team_standings(latest_df, BUCKET)

    columns = [POINTS, TEAM]
    return _maintain_live_table(
        envelopes,
        lake,
        trigger,
        TEAM_STANDINGS,
        columns,
        aggregate_per_bucket,
        combine_team_standings,
        buckets,
    )


def keep_leaderboard(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    top: int = 100,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the top players by latest points. The global top N is a subset of the per-bucket top N rows."""

    def get_top_per_bucket(latest_df: DataFrame) -> DataFrame:
        bucket_rank = rank().over(Window.partitionBy(BUCKET).orderBy(desc(POINTS)))
        return (
            latest_df.dropna(subset=POINTS)
            .withColumn("place", bucket_rank)
            .filter(col("place") <= top)
        )

    def get_global_top(candidates_df: DataFrame) -> DataFrame:
        return with_rank(
            candidates_df.select(*PLAYER_COLUMNS, "arrival_ts"), POINTS, top=top
        )

    return _maintain_live_table(
        envelopes,
        lake,
        trigger,
        LEADERBOARD,
        [PLAYER_NAME, POINTS, TEAM],
        get_top_per_bucket,
        get_global_top,
        buckets,
    )


def _maintain_live_table(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger,
    table_name: str,
    columns: Sequence[str],
    summarize: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    buckets: int | None,
) -> StreamingQuery:
    """Upsert each player's latest `columns` and publish `table_name` after each batch. Replays are idempotent."""
    spark = envelopes.sparkSession
    players_table = BucketedTable(spark, lake.table(f"{table_name}_players"), buckets)
    output_table = SnapshotTable(spark, lake.table(table_name))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(get_latest_records(batch_df, *columns)) as updates_df:
            affected_buckets = players_table.buckets_of(updates_df, PLAYER_ID)
            combined_df = (
                updates_df.unionByName(
                    players_table.read(affected_buckets).drop(BUCKET)
                )
                if players_table.summary.exists()
                else updates_df
            )
            players_table.replace(
                affected_buckets,
                get_latest_records(combined_df, *columns).select(
                    "*", players_table.bucket_of(PLAYER_ID)
                ),
                summarize,
            )
        output_table.publish(combine(players_table.summary.read()))

    records_df = extract_player_records(envelopes).select(
        PLAYER_ID, "arrival_ts", "sequence_no", *columns
    )
    return start_job(records_df, lake, f"{table_name}_players", trigger, process_batch)
