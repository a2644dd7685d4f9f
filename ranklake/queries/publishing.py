"""Queries for publishing ranking files and tables to the stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from ranklake.operators import publishing, records
from ranklake.plans import publishing as jobs
from ranklake.queries import inputs
from ranklake.schema import PLAYER_COLUMNS, PLAYER_KEYS, RANKING_FILE_SCHEMA
from ranklake.sources import zones
from ranklake.sources.ranking_files import read_ranking_files, write_ranking_files
from ranklake.sources.tables import buffered_reader, table_glob
from ranklake.streaming import deduplication
from ranklake.streaming.runner import AVAILABLE_NOW


def read_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each array element of every readable ranking file as a JSON string."""
    elements = publishing.read_json_array(
        publishing.parse_files(inputs.ranking_files(spark, data_dir))
    )
    return elements.select("file_id", "element_no", "payload", "sent")


def audit_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ranking files that are unreadable, would load only partially, or are duplicates.

    Run this before a load, which would skip, truncate or double-count such files.
    """
    return publishing.audit_files(inputs.ranking_files(spark, data_dir))


def publish_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking files to a directory, publish it and return the landing zone records.

    Each file's players are sent in order, keyed by id, stopping at the first element without an id or a name.
    """
    lake = inputs.create_lake(spark)
    inbox_path = lake.path("inbox")
    write_ranking_files(inputs.ranking_files(spark, data_dir), inbox_path)
    jobs.publish_files(read_ranking_files(spark, inbox_path), lake, inputs.LOAD_ID)
    landing_df = zones.read_records(spark, lake.landing)
    return landing_df.select(
        "file_id", "element_no", "recordid", "partition_key", "data_b64"
    )


def resume_stopped_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume partial loads and return the remaining elements, either sent or quarantined for a missing key.

    Together with the initial load, this accounts for every element of a readable file exactly once.
    """
    lake = inputs.create_lake(spark)
    jobs.resume_files(inputs.ranking_files(spark, data_dir), lake, inputs.LOAD_ID)
    sent_df = zones.read_records(spark, lake.landing).withColumn("outcome", lit("sent"))
    quarantined_df = zones.read_error_records(spark, lake.errors).withColumn(
        "outcome", lit("quarantined")
    )
    columns = ["file_id", "element_no", "outcome", "partition_key", "data_b64"]
    return sent_df.select(columns).union(quarantined_df.select(columns))


def publish_keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition key and JSON payload for republishing each raw row, including nested fields."""
    keyed_df = publishing.rows_to_keyed_records(
        inputs.raw_players(spark, data_dir), inputs.LOAD_ID
    )
    return keyed_df.select("recordid", "partition_key", "data_b64")


def publish_ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed ranking table and return the decoded landing zone records.

    The decoded columns match the source table, including nulls, so serialization is lossless.
    """
    lake = inputs.create_lake(spark)
    jobs.publish_table(
        inputs.ranking_entries(spark, data_dir).select(*PLAYER_COLUMNS),
        lake,
        inputs.LOAD_ID,
    )
    return records.decode_records(zones.read_records(spark, lake.landing)).select(
        "recordid",
        "partition_key",
        "data_b64",
        *(
            col("fields")[key].alias(column)
            for key, column in zip(PLAYER_KEYS, PLAYER_COLUMNS)
        ),
        size("fields").alias("key_count"),
    )


def stream_ranking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ranking files as they arrive and summarize the copies and records per distinct file content.

    Files are deduplicated by content, so a re-upload under any name, at any time, does not inflate totals.
    """
    lake = inputs.create_lake(spark)
    file_stream = (
        buffered_reader(spark)
        .schema(RANKING_FILE_SCHEMA)
        .parquet(table_glob(data_dir, "ranking_files"))
    )
    deduplication.publish_new_files(file_stream, lake, AVAILABLE_NOW).awaitTermination()
    return deduplication.summarize_published_files(spark, lake)
