"""Queries that run each streaming job over the full input stream and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ranklake.queries import inputs
from ranklake.schema import DATE, PLAYER_COLUMNS, TIER
from ranklake.sources.datasets import read_dataset
from ranklake.sources.lake import Lake
from ranklake.sources.snapshots import SnapshotTable
from ranklake.streaming import (
    deduplication,
    delivery,
    enrichment,
    live_tables,
    monitoring,
    tier_changes,
)
from ranklake.streaming.runner import AVAILABLE_NOW


def stream_points_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier table, built incrementally as records arrive.

    It matches the batch tier job's output for the same records, without waiting for that job.
    """
    lake = _run_stream_to_completion(spark, data_dir, delivery.classify_stream)
    return delivery.read_classified(spark, lake).select(
        "sequence_no", *PLAYER_COLUMNS, DATE, TIER
    )


def stream_points_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each Ok record with its player's most recent points in the lake.

    The lookup uses only dates before the record's own, so `points_change` reflects that record alone.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    records = inputs.read_input_stream(spark, data_dir)
    enrichment.enrich_stream(
        records, lake, AVAILABLE_NOW, inputs.RAW_PLAYERS
    ).awaitTermination()
    return read_dataset(spark, lake.dataset(enrichment.POINTS_CHANGES)).drop(DATE)


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by dropping redeliveries and producer retries.

    Duplicates share a partition key, date and payload. The same payload on another date is a new load.
    """
    lake = _run_stream_to_completion(spark, data_dir, deduplication.dedup_records)
    deduplicated_df = read_dataset(spark, lake.path(deduplication.UNIQUE_RECORDS))
    return deduplicated_df.select(
        "partition_key", DATE, "data_b64", "sequence_no", "recordid", "arrival_ts"
    )


def stream_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's running total, mean and row count.

    The aggregates match the batch team job's output for the same records.
    """
    return _run_and_read_snapshot(
        spark, data_dir, live_tables.keep_team_totals, live_tables.TEAM_TOTALS
    )


def stream_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live team standings, counting each player once.

    A transfer moves the player's points to the new team, and teams left without players are removed.
    """
    return _run_and_read_snapshot(
        spark, data_dir, live_tables.keep_team_standings, live_tables.TEAM_STANDINGS
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top 100 leaderboard.

    Players are ranked by the points in their latest record, and ties at the cutoff are included.
    """
    return _run_and_read_snapshot(
        spark, data_dir, live_tables.keep_leaderboard, live_tables.LEADERBOARD
    )


def stream_tier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all promotion and relegation events.

    Records are compared in arrival order, so one that is processed late can add or retract an event.
    """
    return tier_changes.read_tier_changes(
        spark,
        _run_stream_to_completion(spark, data_dir, tier_changes.keep_tier_changes),
    )


def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record volume, failures and alerts per one-minute window.

    A window triggers an alert if its failure rate exceeds 10%.
    """
    return _run_and_read_snapshot(
        spark, data_dir, monitoring.keep_delivery_windows, monitoring.DELIVERY_WINDOWS
    )


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time range, size and failures of each ranking load.

    Producers do not mark load boundaries, so a load is a session that ends after over 30 minutes of inactivity.
    """
    return _run_and_read_snapshot(
        spark, data_dir, monitoring.keep_load_sessions, monitoring.LOAD_SESSIONS
    )


def _run_stream_to_completion(
    spark: SparkSession, data_dir: str, start_query: Callable[..., StreamingQuery]
) -> Lake:
    lake = inputs.create_lake(spark)
    start_query(
        inputs.read_input_stream(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return lake


def _run_and_read_snapshot(
    spark: SparkSession,
    data_dir: str,
    start_query: Callable[..., StreamingQuery],
    table_name: str,
) -> DataFrame:
    return SnapshotTable(
        spark, _run_stream_to_completion(spark, data_dir, start_query).table(table_name)
    ).read()
