"""Jobs that publish rankings to the landing zone, the source for streaming delivery.

Every job is idempotent for a given `load_id`, so a load can be retried safely.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from ranklake.operators.publishing import (
    elements_to_records,
    parse_files,
    rows_to_keyed_records,
    read_json_array,
)
from ranklake.session import default_settings
from ranklake.sources.appends import BatchAppender
from ranklake.sources.lake import LANDING, Lake
from ranklake.sources.scratch import cached
from ranklake.sources.zones import (
    read_folder,
    stage_records,
    write_error_records,
    append_landing_records,
)

# Error type for elements that cannot be published because they have no partition key.
MISSING_KEY = "missing_key"

_REPORTS_TABLE = "load_reports"
_REPORT_SCHEMA = "file_name string, status string, elements bigint, first_faulty_no bigint, records_sent bigint"


def publish_files(files_df: DataFrame, lake: Lake, load_id: str) -> None:
    """Publish each file's players up to its first invalid element, and write a load report per file."""
    spark = files_df.sparkSession
    # Most ranking files are tiny. Spark's default 4 MB open cost would limit a task and its landing file to 32 inputs.
    with default_settings(spark, {"spark.sql.files.openCostInBytes": "128k"}):
        BatchAppender(spark, lake, "publish_files").append(
            load_id, lambda staging: stage_files(files_df, staging, load_id)
        )


def stage_files(files_df: DataFrame, staging: Lake, load_id: str) -> None:
    """Stage the records and load reports for a `publish_files` append in a single pass over the files."""
    payloads = F.slice(coalesce("players", array()), 1, col("records_sent").cast("int"))
    report = struct(
        "file_name", "status", "elements", "first_faulty_no", "records_sent"
    )
    # Append a null sentinel to each file's payloads; its row carries the load report.
    elements_df = parse_files(files_df).select(
        "file_id",
        "received_ts",
        report.alias("report"),
        posexplode(array_append(payloads, lit(None).cast("string"))).alias(
            "element_no", "payload"
        ),
    )
    extra_cols = [
        lit(load_id).alias("load_id"),
        when(col("payload").isNull(), col("report")).alias("report"),
    ]
    records_df = elements_to_records(
        elements_df, load_id, *extra_cols, python_keys=True
    )
    stage_records(
        records_df,
        staging,
        when(col("report").isNull(), LANDING).otherwise(_REPORTS_TABLE),
    )


def read_load_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each published file's status (unreadable, stopped or complete) and number of records sent."""
    reports_df = read_folder(
        spark,
        lake.path(_REPORTS_TABLE),
        f"load_id string, file_id bigint, report struct<{_REPORT_SCHEMA}>",
    )
    return reports_df.select("load_id", "file_id", "report.*")


def resume_files(files_df: DataFrame, lake: Lake, load_id: str) -> None:
    """Publish the elements that `publish_files` skipped. Those without an id key go to the error zone."""

    def stage_remaining_records(staging: Lake) -> None:
        stopped_df = parse_files(files_df).filter(col("status") == "stopped")
        with cached(
            elements_to_records(
                read_json_array(stopped_df).filter(~col("sent")), load_id
            )
        ) as records_df:
            has_key = col("partition_key").isNotNull()
            append_landing_records(records_df.filter(has_key), staging.landing)
            quarantined_df = records_df.filter(~has_key).withColumn(
                "error_type", lit(MISSING_KEY)
            )
            write_error_records(quarantined_df, staging.errors, "file_id", "element_no")

    BatchAppender(files_df.sparkSession, lake, "resume_files").append(
        load_id, stage_remaining_records
    )


def publish_table(ranking_df: DataFrame, lake: Lake, load_id: str) -> None:
    """Publish every row of a typed ranking table."""
    records_df = rows_to_keyed_records(ranking_df, load_id)
    BatchAppender(ranking_df.sparkSession, lake, "publish_table").append(
        load_id, lambda staging: append_landing_records(records_df, staging.landing)
    )
