"""Readers and writers for the landing, raw and error zones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)

from ranklake.functions.json_text import STRICT_JSON
from ranklake.functions.text import sql_name
from ranklake.schema import DATE, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from ranklake.sources.appends import LAKE_FOLDER, routed_line
from ranklake.sources.datasets import (
    is_valid_partition_value,
    safe_partition_value,
    partition_keys,
    decode_partition_key,
)
from ranklake.sources.filesystem import StoragePath, has_data
from ranklake.sources.lake import ERRORS, RAW, Lake
from ranklake.sources.mounted import read_lines
from ranklake.sources.tables import (
    BUFFER_MB,
    buffered_reader,
    load_file_tree,
    create_small_dataframe,
)

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_BYTE_ORDER_MARK = "\ufeff"
_LONG_KEYS = "long_keys"
# Roughly one delivery buffer of JSON, so that delivery of a very large source is spread across many tasks.
_RECORDS_PER_FILE = 250_000
# Records from ranking files also carry their source file ID and their position in that file.
_RECORD_SCHEMA = f"{ENVELOPE_SCHEMA}, file_id bigint, element_no bigint"


def read_folder(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a folder that jobs append to, returning an empty DataFrame if it has no data yet."""
    if not has_data(spark, path):
        return create_small_dataframe(spark, [], schema)
    return load_file_tree(
        spark,
        path,
        file_format,
        schema,
        **(STRICT_JSON if file_format == "json" else {}),
        **options,
    )


def append_landing_records(records_df: DataFrame, path: str) -> None:
    """Append stream records to a landing folder."""
    records_df.write.mode("append").option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    ).parquet(path)


def stage_records(records_df: DataFrame, staging_lake: Lake, folder: Column) -> None:
    """Write each record to its `folder` in the staging lake. Call within `Appender.append`."""
    writer = records_df.withColumn(LAKE_FOLDER, folder).write.option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.parquet(staging_lake.root, mode="append", partitionBy=LAKE_FOLDER)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records currently in a landing folder."""
    return read_folder(spark, path, _RECORD_SCHEMA)


def read_record_stream(
    spark: SparkSession, path: str, buffer_mb: float = BUFFER_MB
) -> DataFrame:
    """Stream records from a landing folder as they arrive. Jobs accept any stream with this schema."""
    return buffered_reader(spark, buffer_mb).schema(ENVELOPE_SCHEMA).parquet(path)


def get_raw_partition_keys(spark: SparkSession, path: str) -> list[str]:
    """Return the raw zone's partition keys, defaulting to the date column if the zone is empty."""
    return partition_keys(spark, path) or [DATE]


def validate_partition_layout(
    spark: SparkSession, lake: Lake, keys: Sequence[str]
) -> None:
    """Raise if `keys` is empty or conflicts with the raw zone's partitioning, as mixed layouts are unreadable."""
    if not keys or partition_keys(spark, lake.raw) not in ([], list(keys)):
        raise ValueError(
            f"{lake.raw} is laid out by {get_raw_partition_keys(spark, lake.raw)}, not by {list(keys)}"
        )


def build_raw_line(keys: Sequence[str] = (DATE,)) -> Column:
    """Build the raw zone line for a transformed record, with one partition level per key from `partition_keys`."""
    values = [safe_partition_value(key, col("partition_keys")[key]) for key in keys]
    return routed_line(lit(RAW), col("json_line"), values)


def build_hashed_key_lines(keys: Sequence[str]) -> list[Column]:
    """For each key, build a lookup line with the original partition value, or null if the value is not hashed."""
    values = {key: col("partition_keys")[key] for key in keys}
    return [
        when(
            ~is_valid_partition_value(key, value),
            routed_line(lit(_LONG_KEYS), to_json(struct(value.alias("value")))),
        )
        for key, value in values.items()
    ]


def write_raw_partitioned(lines_df: DataFrame, path: str) -> None:
    """Append each `json_line` to its `processing_date` partition."""
    lines_df = lines_df.select(DATE, "json_line")
    has_bom = has_byte_order_mark()
    bom_observation = Observation()
    without_bom_df = lines_df.observe(
        bom_observation, bool_or(has_bom).alias("any")
    ).filter(~has_bom)
    without_bom_df.write.mode("append").partitionBy(DATE).text(path)
    if bom_observation.get.get("any"):
        preserve_leading_bom(lines_df.filter(has_bom), DATE).write.mode(
            "append"
        ).partitionBy(DATE).text(path)


def has_byte_order_mark() -> Column:
    return coalesce(col("json_line").startswith(_BYTE_ORDER_MARK), lit(False))


def preserve_leading_bom(lines_df: DataFrame, *file_keys: str) -> DataFrame:
    """Preserve each line's leading byte-order mark (BOM) when writing one file per `file_keys` group.

    Readers strip a BOM at the start of a file. Lines with a BOM are sorted last, and if every line in a file has
    one, an extra BOM is prepended for the reader to strip.
    """
    has_bom = has_byte_order_mark()
    is_first_line = (
        row_number().over(Window.partitionBy(*file_keys).orderBy(has_bom)) == 1
    )
    file_bom = when(is_first_line & has_bom, _BYTE_ORDER_MARK).otherwise("")
    return lines_df.withColumn("json_line", concat(file_bom, "json_line"))


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw zone `json_line` with its partition values and its file's `object_id` and `object_bytes`."""
    schema = ", ".join(
        f"{sql_name(name)} string"
        for name in ["json_line", *get_raw_partition_keys(spark, path)]
    )
    if not has_data(spark, path):
        return create_small_dataframe(
            spark, [], f"{schema}, object_id string, object_bytes bigint"
        )
    lines_df = load_file_tree(spark, path, "text", schema, lineSep="\n")
    return lines_df.withColumns(
        {
            "object_id": col("_metadata.file_path"),
            "object_bytes": col("_metadata.file_size"),
        }
    )


def read_partitioned_lines(
    spark: SparkSession, lake: Lake, keys: Sequence[str]
) -> DataFrame:
    """Read each `json_line` from a raw zone partitioned by `keys`, restoring long values that were hashed."""
    if not has_data(spark, lake.raw):
        return create_small_dataframe(
            spark,
            [],
            ", ".join(f"{sql_name(name)} string" for name in ["json_line", *keys]),
        )
    lines_df = _read_lines_with_partitions(spark, lake.raw).select(
        "json_line", *map(sql_name, keys)
    )
    original_values_df = read_folder(
        spark, lake.path(_LONG_KEYS), "value string", "json"
    ).distinct()
    for key in keys:
        lookup_df = original_values_df.select(
            safe_partition_value(key, col("value")).alias(key),
            col("value").alias(f"{key}_exact"),
        )
        lines_df = decode_partition_key(lines_df.join(lookup_df, key, "left"), key)
    return lines_df


def build_error_line() -> Column:
    """Build the error zone line for a failed record."""
    return routed_line(
        concat(lit(f"{ERRORS}/error_type="), "error_type"), _serialize_envelope()
    )


def write_error_records(failed_df: DataFrame, path: str, *extra_columns: str) -> None:
    """Append each failed record to its `error_type` partition."""
    lines_df = failed_df.select("error_type", _serialize_envelope(*extra_columns))
    lines_df.write.mode("append").partitionBy("error_type").text(path)


def read_error_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the stream records in an error zone, with their `error_type`."""
    return read_folder(
        spark,
        path,
        f"{_RECORD_SCHEMA}, error_type string",
        "json",
        **_TIMESTAMP_OPTIONS,
    )


def _read_lines_with_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the whole raw zone. Mounted zones are listed in tasks, so no single process holds the file list."""
    zone = StoragePath.of(spark, path)
    keys = get_raw_partition_keys(spark, path)
    if not zone.mounted_path:
        return read_raw_lines(spark, path)
    partition_cols = (get("values", index).alias(key) for index, key in enumerate(keys))
    return read_lines(spark, zone, len(keys)).select(
        col("line").alias("json_line"), *partition_cols
    )


def _serialize_envelope(*extra_columns: str) -> Column:
    return to_json(struct(*ENVELOPE_COLUMNS, *extra_columns), _TIMESTAMP_OPTIONS)
