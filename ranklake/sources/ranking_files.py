"""Read and write ranking files: UTF-8 files that each contain one JSON array of players.

A JSON array is not splittable, so work is parallelized across files. Each file becomes one row of
`ranklake.schema.RANKING_FILE_SCHEMA`.
"""

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    substring,
    substring_index,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StructType

from ranklake.functions.encoding import decode_utf8
from ranklake.session import get_task_slots
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.mounted import BATCH_BYTES
from ranklake.sources.scratch import checkpoint
from ranklake.sources.tables import BUFFER_MB, buffered_reader, load_file_tree

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MANIFEST_PATH = "_manifest/files"
# Manifest column holding each file's path relative to the output folder.
_STORED_AS = "stored_as"
_PART_FILE_PATTERN = r"/part-(\d+)-[^/]*[-.]c(\d+)\.txt$"
_ROW_BITS = 33
_FILES_PER_TASK = 10_000


def read_ranking_files(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under `path`. A missing path raises an error; a file that is not valid UTF-8 has null text.

    A file's ID is a hash of its path, and its received timestamp is its modification time. Files written by
    `write_ranking_files` take their ID, name and timestamp from the manifest instead.
    """
    folder = StoragePath.of(spark, path)
    if (folder / _MANIFEST_PATH).exists():
        text_without_newline = decode_utf8(
            substring("_content", 1, length("_content") - 1)
        )
        return (
            _read_unpacked(spark, folder)
            .withColumn("file_text", text_without_newline)
            .drop("_content")
        )

    files_df = _load_files(spark, path)
    # Spark lists zero-byte files but returns no rows for them. They must be reported like any other invalid file.
    empty_files_df = (
        _list_file_uris(files_df)
        .join(_with_uri(files_df), "uri", "left_anti")
        .withColumn("content", lit(b""))
    )
    return _to_ranking_files(
        _with_uri(files_df).unionByName(empty_files_df, allowMissingColumns=True)
    )


def read_ranking_files_stream(
    spark: SparkSession, path: str, buffer_mb: float = BUFFER_MB
) -> DataFrame:
    """Stream ranking files as they arrive, with the same schema as `read_ranking_files`."""
    reader = (
        buffered_reader(spark, buffer_mb)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _to_ranking_files(
        _with_uri(reader.option("recursiveFileLookup", True).load(path))
    )


def write_ranking_files(files_df: DataFrame, path: str) -> None:
    """Write each row as a separate file under a new folder, with a manifest of file IDs, names and timestamps."""
    folder = StoragePath.of(files_df.sparkSession, path)
    num_tasks = _compute_task_count(files_df)
    # An existing folder falls through to Spark's writer, which rejects it.
    if folder.mounted_path and not folder.exists():
        _write_in_tasks(
            files_df.repartition(num_tasks), folder.mounted_path
        ).write.parquet(f"{path}/{_MANIFEST_PATH}")
        return

    # Spark's part file names encode the partition ID and the index within that partition, as does this ID.
    indexed_df = checkpoint(
        files_df.repartition(num_tasks).withColumn(
            "position", monotonically_increasing_id()
        )
    )
    indexed_df.select("file_text").write.option("maxRecordsPerFile", 1).text(path)
    indexed_df.drop("file_text").write.parquet(f"{path}/{_MANIFEST_PATH}")


def _compute_task_count(files_df: DataFrame) -> int:
    return max(
        get_task_slots(files_df.sparkSession), files_df.count() // _FILES_PER_TASK
    )


def _write_in_tasks(files_df: DataFrame, root: str) -> DataFrame:
    """Return a manifest that writes the files to a mounted folder when evaluated; see `ranklake.sources.mounted`.

    Each task attempt writes to its own folder, and only rows from attempts that Spark accepts reach the manifest.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, num_written = uuid.uuid4().hex, 0
        for batch in batches:
            os.makedirs(f"{root}/{attempt_id}".encode(), exist_ok=True)
            names = [
                f"{attempt_id}/{num_written + index}.json"
                for index in range(len(batch))
            ]
            for name, text in zip(names, batch["file_text"]):
                with open(f"{root}/{name}".encode(), "xb") as file:
                    file.write(text.as_buffer())
            num_written += len(batch)
            yield batch.drop_columns("file_text").append_column(
                _STORED_AS, pa.array(names, pa.string())
            )

    encoded_df = files_df.withColumn(
        "file_text", concat_ws("", "file_text", lit("\n")).cast("binary")
    )
    schema = StructType(list(files_df.drop("file_text").schema)).add(
        _STORED_AS, "string"
    )
    return encoded_df.mapInArrow(write_partition, schema)


def _read_unpacked(spark: SparkSession, folder: StoragePath) -> DataFrame:
    """Return the manifest rows with each file's `_content`, skipping files that no longer exist."""
    manifest_df = spark.read.parquet(str(folder / _MANIFEST_PATH))
    if _STORED_AS not in manifest_df.columns:
        partition_id, file_index = (
            regexp_extract("path", _PART_FILE_PATTERN, group).cast("bigint")
            for group in (1, 2)
        )
        join_key = "position"
        key_expr = shiftleft(partition_id, _ROW_BITS) + file_index
    elif folder.mounted_path:
        return _read_in_tasks(
            manifest_df.repartition(_compute_task_count(manifest_df), _STORED_AS),
            folder.mounted_path,
        )
    else:
        join_key = _STORED_AS
        key_expr = substring_index("path", "/", -2)
    contents_df = _load_files(spark, str(folder)).select(
        key_expr.alias(join_key), col("content").alias("_content")
    )
    return manifest_df.join(contents_df, join_key).drop(join_key)


def _read_in_tasks(manifest_df: DataFrame, root: str) -> DataFrame:
    """Read the files named in the manifest directly, avoiding a folder listing."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_file(path: bytes) -> bytes | None:
            try:
                with open(path, "rb") as file:
                    return file.read()
            except FileNotFoundError:
                if not os.path.isdir(os.path.dirname(path)):
                    raise
                return None

        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch[_STORED_AS].to_pylist(), start=1):
                contents.append(read_file(f"{root}/{name}".encode()))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "_content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    contents_df = manifest_df.mapInArrow(
        read_partition, StructType(list(manifest_df.schema)).add("_content", "binary")
    )
    return contents_df.filter(col("_content").isNotNull()).drop(_STORED_AS)


def _load_files(spark: SparkSession, path: str) -> DataFrame:
    return load_file_tree(
        spark, path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup="true"
    )


def _list_file_uris(files_df: DataFrame) -> DataFrame:
    """Return Spark's input file listing as a DataFrame. The listing stays in the JVM, which already holds it."""
    spark = files_df.sparkSession
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files_df._jdf.inputFiles()
    )
    jdf = spark._jsparkSession.createDataset(
        listing, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(jdf, spark).select(
        regexp_replace("value", "^file:///", "file:/").alias("uri")
    )


def _with_uri(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        col("_metadata.file_path").alias("uri"), "modificationTime", "content"
    )


def _to_ranking_files(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        xxhash64("uri").alias("file_id"),
        url_decode(
            replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
        ).alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("received_ts"),
        decode_utf8(col("content")).alias("file_text"),
    )
