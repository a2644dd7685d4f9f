"""Input table readers and scratch lake setup for the queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ranklake.sources.catalog import register_table
from ranklake.sources.lake import Lake
from ranklake.sources.scratch import create_scratch_folder
from ranklake.sources.tables import read_table, table_path, table_glob
from ranklake.sources.zones import read_record_stream, write_raw_partitioned

RAW_PLAYERS = "raw_players"
LOAD_ID = "load"


def ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranking_files")


def ranking_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranking_entries")


def stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stream_records")


def read_input_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `stream_records` as a streaming DataFrame."""
    return read_record_stream(spark, table_glob(data_dir, "stream_records"))


def failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "failed_records")


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_lines")


def raw_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_PLAYERS)


def create_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with a unique database name."""
    return Lake(str(create_scratch_folder(spark, "lake")), f"lake_{uuid.uuid4().hex}")


def create_lake_with_raw_table(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with `raw_players` registered as an external table."""
    lake = create_lake(spark)
    register_table(
        spark,
        lake,
        RAW_PLAYERS,
        table_path(data_dir, RAW_PLAYERS),
        raw_players(spark, data_dir).schema,
    )
    return lake


def create_lake_with_raw_zone(spark: SparkSession, data_dir: str) -> Lake:
    """Create a lake with `raw_lines` written to its raw zone, partitioned by date."""
    lake = create_lake(spark)
    write_raw_partitioned(raw_lines(spark, data_dir), lake.raw)
    return lake
