"""Replay of failed records."""

import uuid
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json, when

from ranklake.operators.joins import join_lookup
from ranklake.operators.records import (
    is_ok,
    player_columns,
    standard_transform,
    transform_records,
)
from ranklake.schema import DATE, PLAYER_ROW_SCHEMA
from ranklake.sources.appends import (
    BatchAppender,
    routed_line,
    explode_routed_lines,
    stage_lines,
)
from ranklake.sources.lake import Lake
from ranklake.sources.zones import (
    build_error_line,
    build_hashed_key_lines,
    get_raw_partition_keys,
    build_raw_line,
    read_error_records,
    read_folder,
)

_LOG_TABLE = "replay_log"
_LOG_SCHEMA = (
    f"sequence_no bigint, recordid string, outcome string, {PLAYER_ROW_SCHEMA}"
)
_RECORD_KEY_COLUMNS = ["sequence_no", "recordid"]


def replay_failed_records(
    failed_df: DataFrame,
    lake: Lake,
    replay_date: str,
    transform: Callable[..., DataFrame] = standard_transform,
) -> None:
    """Reprocess failed records, repairing base64 padding and Latin-1 text.

    Recovered records go to the raw zone under `replay_date`. The rest stay in the lake's error zone, or are
    added to it if they came from elsewhere. Outcomes are logged in the same append, and records already
    in the log are skipped, so a replay never delivers a record twice.

    Pass the same `transform` used for delivery to this lake. Like the default, it must accept `clock` and `mend`.
    """
    spark = failed_df.sparkSession
    keys = get_raw_partition_keys(spark, lake.raw)
    appender = BatchAppender(spark, lake, "replay")
    appender.finish_interrupted()
    if "partition_key" not in failed_df.columns:
        failed_df = failed_df.withColumn("partition_key", lit(None).cast("string"))
    existing_errors_df = (
        read_error_records(spark, lake.errors)
        .select(*_RECORD_KEY_COLUMNS, lit(True).alias("filed"))
        .distinct()
    )
    pending_df = join_lookup(
        failed_df.dropDuplicates(_RECORD_KEY_COLUMNS),
        read_replay_log(spark, lake),
        _RECORD_KEY_COLUMNS,
        "left_anti",
    )
    repair_transform = partial(
        transform, clock=lit(date.fromisoformat(replay_date)), mend=True
    )
    records_df = transform_records(
        join_lookup(pending_df, existing_errors_df, _RECORD_KEY_COLUMNS, "left"),
        repair_transform,
        keys,
    )
    log_entry = struct(
        *_RECORD_KEY_COLUMNS,
        when(is_ok(), "recovered").otherwise("still_failed").alias("outcome"),
        *player_columns(),
        when(is_ok(), col(DATE)).alias(DATE),
    )
    output_line = when(is_ok(), build_raw_line(keys)).when(
        col("filed").isNull(), build_error_line()
    )
    lines_df = explode_routed_lines(
        records_df,
        output_line,
        routed_line(lit(_LOG_TABLE), to_json(log_entry)),
        *build_hashed_key_lines(keys),
    )
    appender.append(
        uuid.uuid4().hex, lambda staging: stage_lines(lines_df, staging, keys)
    )


def read_replay_log(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return every replayed record with its outcome and, if recovered, its fields."""
    return read_folder(spark, lake.path(_LOG_TABLE), _LOG_SCHEMA, "json")
