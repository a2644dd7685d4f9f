"""Queries for incremental updates and table maintenance."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, transform, when, zeroifnull

from ranklake.functions.json_text import object_fields
from ranklake.functions.points import read_decimal
from ranklake.operators.joins import join_lookup
from ranklake.plans import analysis, erasure, etl, evolution, incremental, maintenance
from ranklake.queries import inputs
from ranklake.schema import DATE, PLAYER_ID, POINTS, POINTS_KEY, TEAM, TIER, TIER_KEY
from ranklake.session import get_task_slots
from ranklake.sources.catalog import read_catalog_table
from ranklake.sources.datasets import (
    cluster_by_key,
    partition_value,
    read_dataset,
    write_partitioned_parquet,
)
from ranklake.sources.lake import RAW_TABLE, TEAM_TABLE, TIER_TABLE, Lake
from ranklake.sources.scratch import checkpoint
from ranklake.sources.snapshots import BucketedTable, SnapshotTable
from ranklake.sources.tables import small_file_reads
from ranklake.sources.zones import read_raw_lines

# Start dates of the second and third loads.
LOAD_BOUNDARIES = ("2024-07-01", "2025-01-01")
# Start dates of the second and third loads of raw zone lines.
LINE_LOAD_BOUNDARIES = ("2025-08-11", "2025-08-25")
# Inclusive start and end dates of the backfill.
BACKFILL_RANGE = ("2025-03-01", "2025-03-31")


def standings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream's records into the standings table and return the result.

    This maintains one current row per player without reprocessing the full load history.
    """
    # The full stream touches every bucket, so more than one bucket per task slot would only produce smaller files.
    table = BucketedTable(
        spark, inputs.create_lake(spark).table("standings"), get_task_slots(spark)
    )
    incremental.create_standings(inputs.raw_players(spark, data_dir), table)
    return incremental.upsert_standings(inputs.stream_records(spark, data_dir), table)


def incremental_team_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team table after three incremental loads and a final run with no new data.

    Each run reads only unprocessed dates, and the result matches a full aggregation.
    """
    lake = inputs.create_lake(spark)
    raw_path = lake.dataset("raw_by_date")
    table = SnapshotTable(spark, lake.table("teams"))
    players_df = inputs.raw_players(spark, data_dir).select(TEAM, POINTS, DATE)
    before_second_load, before_third_load = (
        col(DATE) < boundary for boundary in LOAD_BOUNDARIES
    )
    for load_filter in (
        before_second_load,
        ~before_second_load & before_third_load,
        ~before_third_load,
    ):
        write_partitioned_parquet(
            cluster_by_key(players_df.filter(load_filter), DATE),
            raw_path,
            [DATE],
            mode="append",
        )
        incremental.update_team_table(read_dataset(spark, raw_path), table)
    incremental.update_team_table(read_dataset(spark, raw_path), table)
    return table.read().drop("scored_rows")


def backfill_points_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and total points per date and tier after backfilling one month with deduplicated rows.

    This repairs the tier table after a duplicate load; files for all other dates are unchanged.
    """
    lake = inputs.create_lake_with_raw_table(spark, data_dir)
    path = lake.dataset(TIER_TABLE)
    etl.run_points_category_job(
        spark, etl.TIER_JOB, lake.database, inputs.RAW_PLAYERS, path, date_folders=True
    )
    maintenance.backfill_tier_table(
        read_catalog_table(spark, lake.database, inputs.RAW_PLAYERS),
        path,
        *BACKFILL_RANGE
    )
    tier_df = read_dataset(spark, path).select(DATE, TIER, POINTS)
    return tier_df.groupBy(DATE, TIER).agg(
        count("*").alias("records"), F.sum(POINTS).alias("total_puntos")
    )


def dedup_raw_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table and return duplicate counts per date, flagging dates that were loaded twice.

    A date counts as loaded twice if more than 10% of its rows are duplicates.
    """
    path = inputs.create_lake(spark).dataset("raw_unique")
    return maintenance.dedup_raw_table(inputs.raw_players(spark, data_dir), path)


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw zone and return file, line and byte counts per date partition.

    Delivery writes small files every minute, and listing and opening them soon costs more than reading them.
    """
    return maintenance.compact_raw_zone(
        inputs.raw_lines(spark, data_dir), inputs.create_lake(spark).raw
    )


def erase_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts per date, tier and team before and after erasing players whose licence has ever lapsed.

    Other players' lines are unchanged, and both processed tables match a full rebuild from the remaining data.
    """
    lake = inputs.create_lake_with_raw_zone(spark, data_dir)
    etl.require_success(etl.run_batch_etl(spark, lake))
    group_keys = ["table_name", "group_value"]

    def aggregate_stored_records(tables: list[str], *agg_exprs: Column) -> DataFrame:
        with small_file_reads(spark):
            records_df = _read_stored_records(spark, lake).filter(
                col("table_name").isin(tables)
            )
            return checkpoint(records_df.groupBy(group_keys).agg(*agg_exprs))

    # The erasure scan already returns per-file record counts for the raw zone and the tier table.
    team_counts_df = aggregate_stored_records(
        [TEAM_TABLE], F.sum("records").alias("records")
    )
    file_stats_df = erasure.erase_players(
        inputs.raw_players(spark, data_dir)
        .filter(~col("licencia.vigente"))
        .select(PLAYER_ID),
        lake,
    )
    date, tier = (partition_value(key, col("file")) for key in (DATE, TIER_KEY))
    file_counts_df = file_stats_df.select(
        "table_name",
        when(col("table_name") == RAW_TABLE, date).otherwise(tier),
        "records",
    )
    before_df = (
        team_counts_df.union(file_counts_df)
        .groupBy(group_keys)
        .agg(F.sum("records").alias("records_before"))
    )
    after_df = aggregate_stored_records(
        [RAW_TABLE, TIER_TABLE, TEAM_TABLE],
        F.sum("records").alias("left"),
        F.sum(POINTS).alias("total_puntos"),
    )
    return join_lookup(before_df, after_df, group_keys, "left").select(
        *before_df.columns, zeroifnull("left").alias("records_after"), "total_puntos"
    )


def evolve_processed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the tier table's columns, types and completeness after each of three loads of raw lines.

    Fields are added, removed and change type between loads, and all earlier rows remain readable.
    """
    lake = inputs.create_lake_with_raw_zone(spark, data_dir)
    reports = []
    for run_no, (start_date, end_date) in enumerate(
        pairwise([None, *LINE_LOAD_BOUNDARIES, None]), start=1
    ):
        evolution.append_tier_load(spark, lake, start_date, end_date)
        reports.append(
            evolution.describe_tier_table(spark, lake).select(
                lit(run_no).alias("run_no"), "*"
            )
        )
    return reduce(DataFrame.union, reports)


def _read_stored_records(spark: SparkSession, lake: Lake) -> DataFrame:
    # Binding the value to a lambda argument parses each line once, and not at all for count-only queries.
    points = transform(array(object_fields("json_line")[POINTS_KEY]), read_decimal)[0]
    raw_df = read_raw_lines(spark, lake.raw).select(
        lit(RAW_TABLE), DATE, lit(1), points
    )
    return analysis.read_processed_records(spark, lake.database).union(raw_df)
