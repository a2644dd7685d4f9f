"""Ingestion queries: the record transform, its individual steps, and delivery to the lake."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    json_object_keys,
    lit,
    map_keys,
    sort_array,
)

from ranklake.functions.dates import day_of
from ranklake.functions.json_text import object_fields
from ranklake.operators import quality, records
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.plans import replay
from ranklake.queries import inputs
from ranklake.schema import (
    DATE,
    ID_KEY,
    PLAYER_ID,
    PLAYER_COLUMNS,
    PLAYER_KEYS,
    POINTS,
    POINTS_KEY,
    TEAM_KEY,
)
from ranklake.sources import zones
from ranklake.sources.datasets import cluster_by_key
from ranklake.sources.lake import ERRORS, RAW, Lake
from ranklake.streaming import delivery
from ranklake.streaming.runner import AVAILABLE_NOW

# Records on or after this date arrive only after the first delivery run has stopped.
RESTART_DATE = "2025-07-07"
# Partition date for recovered records.
REPLAY_DATE = "2025-08-01"


def read_record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full record stream to the landing zone unchanged, and read it back."""
    lake = inputs.create_lake(spark)
    delivery.write_stream_to_landing(
        inputs.read_input_stream(spark, data_dir), lake, AVAILABLE_NOW
    ).awaitTermination()
    return zones.read_records(spark, lake.landing).drop("file_id", "element_no")


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top-level keys, or its error type if decoding fails."""
    decoded_df = records.decode_records(inputs.stream_records(spark, data_dir))
    return decoded_df.select(
        "sequence_no",
        "error_type",
        _concat_sorted(map_keys("fields")).alias("field_names"),
    )


def normalize_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the typed ranking's points strings as numbers, flagging unparseable values.

    All commas are stripped regardless of position; `points_format_audit` shows where that misparses a number.
    """
    entries_df = quality.parse_entry_points(inputs.ranking_entries(spark, data_dir))
    return entries_df.select(PLAYER_ID, "points_text", POINTS, "readable")


def stamp_processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decodable record's original date and the processing date that overwrites it."""
    decoded_df = records.decode_records(inputs.stream_records(spark, data_dir)).filter(
        records.is_ok()
    )
    stamped_df = records.stamp_processing_date(
        decoded_df.withColumn("sent_date", col("fields")[DATE])
    )
    return stamped_df.select("sequence_no", "sent_date", DATE)


def route_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation result and, if it failed, its error type."""
    validated_df = records.validate_records(inputs.stream_records(spark, data_dir))
    return validated_df.select("sequence_no", "recordid", "result", "error_type")


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record as a JSON line and its base64 encoding."""
    valid_df = records.validate_records(inputs.stream_records(spark, data_dir)).filter(
        records.is_ok()
    )
    return records.encode_records(valid_df).select(
        "sequence_no", "json_line", "data_b64"
    )


def extract_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date and team partition keys from each record before any transform.

    A record missing either key is not routable, which is why delivery sets the date before routing.
    """
    decoded_df = records.decode_records(inputs.stream_records(spark, data_dir))
    keys = col("partition_keys")
    return records.extract_partition_keys(decoded_df, [DATE, TEAM_KEY]).select(
        "sequence_no",
        records.is_ok().alias("decoded"),
        keys[DATE].alias("date_key"),
        keys[TEAM_KEY].alias("team_key"),
        "routable",
    )


def transform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard transform to every stream record.

    Valid records have numeric points and their arrival date in the payload. Failed records are unchanged.
    """
    return records.transform_records(inputs.stream_records(spark, data_dir)).select(
        "sequence_no",
        "recordid",
        "result",
        "data_b64",
        col("partition_keys")[DATE].alias(DATE),
        *records.player_columns(),
    )


def write_raw_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the stored records in one batch, as in a backfill, and return the resulting raw zone."""
    lake = inputs.create_lake(spark)
    transformed_df = records.transform_records(inputs.stream_records(spark, data_dir))
    lines_df = transformed_df.filter(records.is_ok()).select(DATE, "json_line")
    zones.write_raw_partitioned(cluster_by_key(lines_df, DATE), lake.raw)
    return _read_raw_zone(spark, lake).drop("json_line")


def write_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored records in one batch and return the error zone, with all columns needed for replay."""
    lake = inputs.create_lake(spark)
    validated_df = records.validate_records(inputs.stream_records(spark, data_dir))
    zones.write_error_records(validated_df.filter(~records.is_ok()), lake.errors)
    return zones.read_error_records(spark, lake.errors).drop("file_id", "element_no")


def deliver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the full stream and return the raw zone.

    It holds one JSON line per valid record, including duplicates and late records, partitioned by arrival date.
    """
    return _read_raw_zone(spark, _build_delivered_lake(spark, data_dir))


def write_error_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the full stream and return the error zone.

    Payloads are classified by their first error and stored unchanged so that they can be replayed.
    """
    failed_df = zones.read_error_records(
        spark, _build_delivered_lake(spark, data_dir).errors
    )
    return failed_df.select("sequence_no", "recordid", "data_b64", "error_type")


def deliver_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw and error zones after three delivery runs: early records, the rest, and no new data.

    The totals match a single uninterrupted run: a restart neither loses nor duplicates records.
    """
    lake = inputs.create_lake(spark)
    records_df = inputs.stream_records(spark, data_dir)
    before_restart = col("arrival_ts") < lit(RESTART_DATE).cast("timestamp_ntz")

    def run_delivery() -> None:
        delivery.deliver_stream(
            zones.read_record_stream(spark, lake.landing), lake, AVAILABLE_NOW
        ).awaitTermination()

    for arrival_filter in (before_restart, ~before_restart):
        zones.append_landing_records(records_df.filter(arrival_filter), lake.landing)
        run_delivery()
    run_delivery()

    delivered_df = _read_raw_zone(spark, lake).select(
        DATE, lit(RAW).alias("lake_zone"), POINTS
    )
    errors_df = zones.read_error_records(spark, lake.errors)
    failed_df = errors_df.select(day_of(col("arrival_ts")), lit(ERRORS), lit(None))
    grouped = delivered_df.union(failed_df).groupBy(DATE, "lake_zone")
    return grouped.agg(count("*").alias("records"), F.sum(POINTS).alias("total_puntos"))


def deliver_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery log for a custom transform that requires an id and removes the player's name."""
    player_id, _, points, _ = records.player_columns()
    log_cols = [
        "sequence_no",
        "result",
        player_id,
        points,
        _concat_sorted(json_object_keys("json_line")).alias("field_names"),
    ]
    lake = _build_delivered_lake(
        spark, data_dir, transform=records.anonymizing_transform, log=log_cols
    )
    schema = f"sequence_no bigint, result string, {PLAYER_ID} string, {POINTS} double, field_names string"
    return zones.read_folder(spark, lake.path(delivery.DELIVERY_LOG), schema, "json")


def deliver_by_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the stream partitioned by date and team, and return the raw and error zone records.

    Reads can then be pruned to a single team and date. Records without a team go to the error zone.
    """
    keys = [DATE, TEAM_KEY]
    lake = _build_delivered_lake(spark, data_dir, keys=keys)
    delivered_df = with_column_evaluated_once(
        zones.read_partitioned_lines(spark, lake, keys),
        "fields",
        object_fields("json_line"),
    ).select(
        lit(RAW).alias("lake_zone"),
        col(DATE).alias("date_key"),
        col(TEAM_KEY).alias("team_key"),
        col("fields")[ID_KEY].alias(PLAYER_ID),
        col("fields")[POINTS_KEY].cast("double").alias(POINTS),
    )
    errors_df = zones.read_error_records(spark, lake.errors)
    failed_df = errors_df.select(
        lit(ERRORS).alias("lake_zone"), "error_type", "data_b64"
    )
    return delivered_df.unionByName(failed_df, allowMissingColumns=True)


def replay_failed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every record from an earlier error zone and return the outcomes.

    Many records failed only because of a timeout, missing base64 padding or Latin-1 text, and now reach the raw zone.
    """
    lake = inputs.create_lake(spark)
    replay.replay_failed_records(
        inputs.failed_records(spark, data_dir), lake, REPLAY_DATE
    )
    return replay.read_replay_log(spark, lake)


def _concat_sorted(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def _build_delivered_lake(spark: SparkSession, data_dir: str, **options) -> Lake:
    lake = inputs.create_lake(spark)
    delivery.deliver_stream(
        inputs.read_input_stream(spark, data_dir), lake, AVAILABLE_NOW, **options
    ).awaitTermination()
    return lake


def _read_raw_zone(spark: SparkSession, lake: Lake) -> DataFrame:
    lines_df = with_column_evaluated_once(
        zones.read_raw_lines(spark, lake.raw), "fields", object_fields("json_line")
    )
    player_cols = (
        col("fields")[key].alias(name) for key, name in zip(PLAYER_KEYS, PLAYER_COLUMNS)
    )
    return lines_df.select(DATE, *player_cols, "json_line").withColumn(
        POINTS, col(POINTS).cast("double")
    )
