"""Partitioned Parquet datasets."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    replace,
    sha2,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranklake.session import default_settings, get_task_slots
from ranklake.sources.filesystem import StoragePath, has_data
from ranklake.sources.mounted import (
    ESCAPED_CHARS_PATTERN,
    HIVE_DEFAULT_PARTITION,
    find_first_file_per_schema,
    should_list_in_parallel,
    merge_task_folders,
    write_task_folders,
)
from ranklake.sources.tables import escape_glob, load_file_tree, batched_listing

# The owner of datasets that are fully overwritten.
BATCH_OWNER = "batch"

_MAX_DIR_NAME_BYTES = 255
HASH_PREFIX = "sha256-"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# Each open writer holds its own buffers, so limit the number per task.
_MAX_CONCURRENT_WRITERS = 8
# Spark's size estimate defaults to exabytes for tables without statistics.
_UNKNOWN_SIZE_BYTES = 2**50
# As in adaptive query execution, anything smaller does not justify the overhead of a task and its files.
_MIN_TASK_BYTES = 2**20


def cluster_by_key(df: DataFrame, *keys: str, folders: int | None = None) -> DataFrame:
    """Cluster rows by key before a write, splitting skewed keys across tasks.

    With only a few output partitions (`folders`), a shuffle would move every row just to split each key again. An
    input of known size is instead coalesced by size, and within `concurrent_partition_writers` each task writes
    one file per partition. Either way, the output file count scales with data size, not the input file count.
    """
    spark = df.sparkSession
    if (
        folders
        and folders < int(spark.conf.get(_MAX_WRITERS_CONF))
        and (num_tasks := _estimate_task_count(df))
    ):
        return df.coalesce(num_tasks)
    return df.hint("rebalance", *keys)


def concurrent_partition_writers(
    spark: SparkSession, folders: int | None
) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers to avoid a sort when the output partition count (`folders`) is small."""
    # Spark falls back to sorting as soon as the writer limit is reached, so allow one extra.
    return default_settings(
        spark,
        (
            {_MAX_WRITERS_CONF: str(folders + 1)}
            if folders and folders <= _MAX_CONCURRENT_WRITERS
            else {}
        ),
    )


def write_partitioned_parquet(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    mode: str = "overwrite",
    only_given_keys: bool = False,
) -> None:
    """Write Snappy-compressed Parquet partitioned by `keys`.

    Overwrite mode replaces the whole dataset, or with `only_given_keys` just the partitions present in `df`. Either
    way, new files are fully staged before they replace the old ones, so a failed write leaves the data unchanged.
    A full overwrite archives the previous version instead of deleting it; see `list_retired_versions`.
    """
    spark = df.sparkSession
    claim_dataset(spark, path, BATCH_OWNER)
    dataset_dir = StoragePath.of(spark, path)
    is_full_overwrite = (
        mode == "overwrite" and not only_given_keys and dataset_dir.exists()
    )
    output_dir = (
        _hidden_sibling_path(dataset_dir, "drafts").new_folder("draft")
        if is_full_overwrite
        else dataset_dir
    )
    writer = df.write.option(
        "partitionOverwriteMode", "dynamic" if only_given_keys else "static"
    )
    try:
        writer.parquet(
            str(output_dir), mode=mode, partitionBy=list(keys), compression="snappy"
        )
        if not any(output_dir.files()):
            # Empty input produces no files. Write a zero-row file so the schema can still be inferred.
            df.limit(0).write.parquet(
                str(output_dir), mode="append", compression="snappy"
            )
        if is_full_overwrite:
            _swap_dataset(output_dir, dataset_dir)
            spark.catalog.refreshByPath(path)
    finally:
        if is_full_overwrite:
            output_dir.remove()


def write_small_partitions(df: DataFrame, path: str, key: str) -> None:
    """Overwrite a dataset like `write_partitioned_parquet`, for a high-cardinality string key with small partitions."""
    spark = df.sparkSession
    dataset_dir = StoragePath.of(spark, path)
    # Per-file overhead dominates, but adaptive query execution ignores it and would use a single task.
    repartitioned_df = df.repartition(get_task_slots(spark), key)
    if not dataset_dir.mounted_path:
        write_partitioned_parquet(repartitioned_df, path, [key])
        return

    schema = to_arrow_schema(df.drop(key).schema.toNullable())

    def write_file(file: BinaryIO, batches: Iterator[pa.RecordBatch]) -> None:
        with pq.ParquetWriter(
            file, schema, compression="snappy", use_dictionary=False, store_schema=False
        ) as writer:
            for batch in batches:
                writer.write_batch(pa.record_batch(batch.columns, schema=schema))

    claim_dataset(spark, path, BATCH_OWNER)
    staging_root = _hidden_sibling_path(dataset_dir, "drafts")
    task_output_dir = staging_root.new_folder("tasks")
    staging_dir = staging_root.new_folder("draft")
    routed_df = repartitioned_df.select(
        lit("").alias("_folder"), array(key).alias("_levels"), "*"
    ).drop(key)
    try:
        write_task_folders(
            routed_df, task_output_dir, [key], ".snappy.parquet", write_file
        )
        merge_task_folders(spark, task_output_dir, staging_dir)
        if staging_dir.exists():
            (staging_dir / "_SUCCESS").create_text("")
        else:
            df.limit(0).write.parquet(str(staging_dir), compression="snappy")
        if dataset_dir.exists():
            _swap_dataset(staging_dir, dataset_dir)
        else:
            staging_dir.move_to(dataset_dir)
        spark.catalog.refreshByPath(path)
    finally:
        task_output_dir.remove()
        staging_dir.remove()


def list_retired_versions(spark: SparkSession, path: str) -> list[str]:
    """List the directories of a dataset's previous versions, retained for rollback until their owner expires them."""
    retired_dir = _hidden_sibling_path(StoragePath.of(spark, path), "retired")
    return [str(retired_dir / name) for name in retired_dir.folders()]


def claim_dataset(spark: SparkSession, path: str, owner: str) -> None:
    """Reserve a directory for one job type, so jobs cannot overwrite or mix with each other's output."""
    owner_marker = _hidden_sibling_path(StoragePath.of(spark, path), "dataset")
    current_owner = get_dataset_owner(spark, path)
    if current_owner is None and has_data(spark, path):
        raise FileExistsError(
            f"{path} holds files of unknown origin; choose another folder"
        )
    if current_owner is None:
        owner_marker.create_text(owner)
    elif current_owner != owner:
        raise FileExistsError(
            f"{path} is kept by the {current_owner} job; give the {owner} job a lake of its own"
        )


def get_dataset_owner(spark: SparkSession, path: str) -> str | None:
    owner_marker = _hidden_sibling_path(StoragePath.of(spark, path), "dataset")
    return (owner_marker.read_text() or BATCH_OWNER) if owner_marker.exists() else None


def partition_keys(spark: SparkSession, path: str) -> list[str]:
    """Infer a dataset's partition columns from one file path, as Spark requires a consistent partition layout."""
    sample_file = next(
        (file for file in StoragePath.of(spark, path).files() if "/" in file), ""
    )
    return [part.partition("=")[0] for part in sample_file.split("/")[:-1]]


def partition_value(key: str, file_uri: Column) -> Column:
    """Extract the string value of partition column `key` from a file URI such as `_metadata.file_path`."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    # The value is percent-encoded twice: once in the directory name and again in the URI.
    escaped_value = regexp_extract(
        percent_decode(file_uri), rf"(?s).*/\Q{key}\E=([^/]*)/", 1
    )
    return percent_decode(nullif(escaped_value, lit(HIVE_DEFAULT_PARTITION)))


def read_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's files with schema merging, omitting partition columns that exist only in directory names."""
    with batched_listing(spark):
        return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(
            path
        )


def dataset_layout(spark: SparkSession, path: str) -> tuple[StructType, list[str]]:
    """Return a dataset's schema, merged across all its files, and its partition columns.

    Partition columns are typed as strings; type inference would read the team `007` as 7.
    """
    if not has_data(spark, path):
        raise FileNotFoundError(f"no data files in {path}")
    keys = partition_keys(spark, path)
    schema = StructType(
        [field for field in _infer_merged_schema(spark, path) if field.name not in keys]
    )
    for key in keys:
        schema.add(key, "string")
    return schema, keys


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned dataset by path, keeping its partition values as strings."""
    return load_file_tree(spark, path, "parquet", dataset_layout(spark, path)[0])


def encode_partition_key(df: DataFrame, key: str) -> DataFrame:
    """Encode a free-text column so it is safe to use as a partition key.

    A directory name cannot distinguish '' from null, contain reserved strings or exceed 255 bytes. Such values are
    preserved in `<key>_exact`, which is null otherwise; reserved or oversized values are partitioned by their hash.
    """
    value = col(key)
    exact_value = when(~is_valid_partition_value(key, value) | (value == ""), value)
    return df.withColumns(
        {key: safe_partition_value(key, value), f"{key}_exact": exact_value}
    )


def is_valid_partition_value(key: str, value: Column) -> Column:
    """Check whether a partition directory named `<key>=<value>` can be created and read back."""
    max_bytes = _MAX_DIR_NAME_BYTES - len(f"{key}=".encode())
    value_bytes = octet_length(value)
    # Escaping expands one byte to three, so short values always fit and can skip the regex count.
    is_within_limit = (value_bytes <= max_bytes // 3) | (
        value_bytes + 2 * regexp_count(value, lit(ESCAPED_CHARS_PATTERN)) <= max_bytes
    )
    # Reject NUL, Spark's null partition name, and the in-progress copy suffix that Spark skips when listing.
    is_reserved = (
        value.contains("\0")
        | (value == HIVE_DEFAULT_PARTITION)
        | value.endswith("._COPYING_")
    )
    return is_within_limit & ~is_reserved


def safe_partition_value(key: str, value: Column) -> Column:
    """Return the value if it is valid in a partition directory name, otherwise its prefixed SHA-256 hash."""
    return when(is_valid_partition_value(key, value), value).otherwise(
        concat(lit(HASH_PREFIX), sha2(value, 256))
    )


def decode_partition_key(df: DataFrame, key: str) -> DataFrame:
    """Restore the original key values in data written with `encode_partition_key`."""
    return df.withColumn(key, coalesce(f"{key}_exact", key)).drop(f"{key}_exact")


def _estimate_task_count(df: DataFrame) -> int | None:
    """Estimate the task count from plan statistics without reading data. Return None if the size is unknown."""
    spark = df.sparkSession
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_task = min(
        max_partition_bytes,
        max(size_bytes // get_task_slots(spark) + 1, _MIN_TASK_BYTES),
    )
    return (
        size_bytes // bytes_per_task + 1 if size_bytes < _UNKNOWN_SIZE_BYTES else None
    )


def _infer_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Infer the schema that `read_data_files` returns. Merging needs only one file per distinct schema."""
    dataset_dir = StoragePath.of(spark, path)
    if not (dataset_dir.mounted_path and should_list_in_parallel(dataset_dir)):
        return read_data_files(spark, path).schema
    sample_files = [
        f"file:{escape_glob(file)}"
        for file in find_first_file_per_schema(spark, dataset_dir)
    ]
    return (
        spark.read.options(mergeSchema=True, recursiveFileLookup=True)
        .parquet(*sample_files)
        .schema
    )


def _hidden_sibling_path(folder: StoragePath, suffix: str) -> StoragePath:
    """Return an underscore-prefixed sibling path of a dataset, which readers of the zone ignore."""
    return folder.parent / f"_{folder.name}.{suffix}"


def _swap_dataset(staging_dir: StoragePath, folder: StoragePath) -> None:
    retired_dir = _hidden_sibling_path(folder, "retired").new_folder(
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"
    )
    folder.move_to(retired_dir)
    try:
        staging_dir.move_to(folder)
    except BaseException:
        retired_dir.move_to(folder)
        raise
