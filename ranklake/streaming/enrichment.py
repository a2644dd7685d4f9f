"""Enrichment of incoming records with historical points from the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub
from pyspark.sql.streaming import StreamingQuery

from ranklake.functions.dates import day_of
from ranklake.operators.history import get_points_history, with_previous_points
from ranklake.operators.records import extract_player_records
from ranklake.operators.tiers import cast_points
from ranklake.plans.discovery import (
    get_or_discover_raw_table,
    get_raw_partition_fingerprints,
)
from ranklake.schema import DATE, PLAYER_ID, PLAYER_KEYS, POINTS
from ranklake.sources.lake import RAW_TABLE, Lake
from ranklake.sources.scratch import cached, checkpoint
from ranklake.streaming.runner import EVERY_MINUTE, Trigger, append_batches

POINTS_CHANGES = "points_changes"


def enrich_stream(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    table: str = RAW_TABLE,
    usual_delay_days: int = 14,
) -> StreamingQuery:
    """Enrich each Ok record with its player's previous points from the raw `table` and append it to `points_changes`.

    Each micro-batch sees the current state of the table. A record more than `usual_delay_days` late is still
    matched exactly, at the cost of a full table scan.
    """
    history_cache = _PointsHistoryCache(envelopes.sparkSession, lake, table)

    def write_batch(batch_df: DataFrame, staging: Lake) -> None:
        with cached(batch_df):
            min_date, lookback_date = batch_df.agg(
                F.min(DATE), day_of(date_sub(F.min(DATE), usual_delay_days))
            ).first()
            enriched_df = with_previous_points(
                batch_df, history_cache.covering(min_date, lookback_date)
            )
            enriched_df.write.parquet(staging.dataset(POINTS_CHANGES))

    records_df = extract_player_records(envelopes).select(
        "sequence_no", PLAYER_ID, POINTS, DATE
    )
    return append_batches(records_df, lake, POINTS_CHANGES, trigger, write_batch)


class _PointsHistoryCache:
    """Cache of `get_points_history` for a raw table (about one row per player), refreshed from changed partitions."""

    def __init__(self, spark: SparkSession, lake: Lake, table: str) -> None:
        self._table = (spark, lake, table)
        self._stamps: dict[str | None, tuple] = {}
        self._since: str | None = None
        self._rows: DataFrame | None = None

    def covering(self, min_date: str | None, lookback_date: str | None) -> DataFrame:
        """Return the current history, exact from `min_date` onward. A full rebuild goes back to `lookback_date`."""
        fingerprints = get_raw_partition_fingerprints(*self._table)
        changed_dates = [
            day
            for day in fingerprints | self._stamps
            if fingerprints.get(day) != self._stamps.get(day)
        ]
        # Only each player's latest row before `_since` is cached, so those dates cannot be revised incrementally.
        needs_rebuild = self._since is None or any(
            day is None or day < self._since
            for day in [min_date or self._since, *self._stamps.keys() & changed_dates]
        )
        if needs_rebuild or changed_dates:
            raw_df = cast_points(
                get_or_discover_raw_table(*self._table, PLAYER_KEYS)
            ).select(PLAYER_ID, DATE, POINTS)
            if needs_rebuild:
                self._since = lookback_date
            else:
                is_changed = col(DATE).isin(changed_dates)
                raw_df = raw_df.filter(is_changed).unionByName(
                    self._rows.filter(~is_changed)
                )
                self._since = max(self._since, lookback_date or self._since)
            self._rows, self._stamps = (
                checkpoint(get_points_history(raw_df, self._since)),
                fingerprints,
            )
        return self._rows
