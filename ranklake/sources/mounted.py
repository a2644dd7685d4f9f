"""Write, move, list and read large numbers of small files from Spark tasks, on a local disk or shared mount.

On these file systems, Hadoop spawns a process for every file and folder it creates, and Spark commits and lists
them serially in a single process. That overhead is a hundred times the cost of the small file itself. Here Spark
still partitions and sorts the rows, but tasks do the file I/O directly, using the same layout as Spark's writers.

Task code does not depend on this package, so it does not need to be installed on executors.
"""

import bz2
import codecs
import errno
import gzip
import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, ifnull, lit, sequence, when

from ranklake.functions.text import sql_name
from ranklake.session import get_task_slots
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.tables import BUFFER_MB, create_small_dataframe

# Characters that Spark escapes as %XX in partition folder names, and its placeholder for null and ''.
ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Target size of each batch that a read task returns to Spark.
BATCH_BYTES = 4 * 2**20
# Name prefix of the output folders created by `write_task_folders`.
TASK_FOLDER_PREFIX = "task-output-"
# Up to about this many folders, Spark's built-in listing finishes before Python tasks can start.
_PARALLEL_LISTING_THRESHOLD = 500

FileWriter = Callable[[BinaryIO, Iterator[Sequence]], None]


def write_task_folders(
    df: DataFrame,
    staging: StoragePath,
    keys: Sequence[str],
    suffix: str,
    write_file: FileWriter,
    convert_batch: Callable[[pa.RecordBatch], Sequence] = lambda batch: batch,
) -> None:
    """Write each partition of `df` to its own folder in `staging`, with one file per `<folder>/<key>=<value>/...`.

    The first column is the relative folder, and the second is an array of values for the leading `keys`.
    `convert_batch` receives the remaining columns of a whole batch, which is far cheaper than converting a few rows
    per file. `write_file` receives the converted slices for one file. A task's folder stays hidden until Spark has
    accepted the task attempt.
    """
    root, keys, num_path_cols = staging.mounted_path, list(keys), 1 + len(keys)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = uuid.uuid4().hex
        escape_pattern = re.compile(ESCAPED_CHARS_PATTERN)
        escape = partial(escape_pattern.sub, lambda match: f"%{ord(match[0]):02X}")

        def iter_slices() -> Iterator[tuple[tuple, Sequence]]:
            for batch in batches:
                content = convert_batch(
                    batch.select(range(num_path_cols, batch.num_columns))
                )
                start = 0
                path_keys = zip(
                    *(
                        column.to_numpy(zero_copy_only=False)
                        for column in batch.columns[:num_path_cols]
                    )
                )
                for path_key, group in groupby(path_keys):
                    end = start + len(list(group))
                    yield path_key, content[start:end]
                    start = end

        attempt_folder = f"{root}/_{attempt_id}"
        escaped_keys = list(map(escape, keys))
        for file_index, ((folder, *values), slices) in enumerate(
            groupby(iter_slices(), itemgetter(0))
        ):
            segments = [
                f"{key}={escape(value or HIVE_DEFAULT_PARTITION)}"
                for key, value in zip(escaped_keys, values)
                if value is not None
            ]
            path = "/".join([attempt_folder, folder, *segments])
            os.makedirs(path.encode(), exist_ok=True)
            with open(
                f"{path}/part-{attempt_id}-{file_index}{suffix}".encode(), "xb"
            ) as file:
                write_file(file, map(itemgetter(1), slices))
        if os.path.exists(attempt_folder.encode()):
            yield pa.record_batch({"attempt": [attempt_id]})

    # Flatten the array: Arrow converts string columns in bulk, but arrays row by row. Null marks an omitted level.
    values_col = df[1]
    level_cols = (
        when(F.size(values_col) > n, ifnull(values_col[n], lit(""))).alias(
            f"_level_{n}"
        )
        for n in range(len(keys))
    )
    sorted_df = df.sortWithinPartitions(*df.columns[:2]).select(
        df[0], *level_cols, *map(sql_name, df.columns[2:])
    )
    for (attempt_id,) in sorted_df.mapInArrow(
        write_partition, "attempt string"
    ).collect():
        (staging / f"_{attempt_id}").move_to(
            staging / f"{TASK_FOLDER_PREFIX}{attempt_id}"
        )


def merge_task_folders(
    spark: SparkSession, staging: StoragePath, target: StoragePath
) -> None:
    """Move the contents of the task folders in `staging` to `target`. Safe to retry after an interruption.

    A folder that does not yet exist in the target is moved with a single rename.
    """
    sources = [
        f"{staging.mounted_path}/{name}"
        for name in staging.folders()
        if name.startswith(TASK_FOLDER_PREFIX)
    ]
    if not sources:
        return
    target.make_folder()
    root = target.mounted_path

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def try_rename(source: bytes, destination: bytes) -> bool:
            try:
                os.rename(source, destination)
            except OSError as error:
                # A concurrent task has already created the destination folder.
                if error.errno in (errno.ENOTEMPTY, errno.EEXIST):
                    return False
                raise
            return True

        def merge(source: bytes, destination: bytes) -> None:
            try:
                if os.path.isdir(destination) or not try_rename(source, destination):
                    for name in os.listdir(source):
                        merge(
                            os.path.join(source, name), os.path.join(destination, name)
                        )
            except FileNotFoundError:
                # Only another attempt of this task could have moved the source already.
                if os.path.exists(source) or not os.path.exists(destination):
                    raise

        for batch in batches:
            for index in batch[0].to_pylist():
                source = sources[index].encode()
                for name in os.listdir(source):
                    merge(os.path.join(source, name), os.path.join(root.encode(), name))
            yield batch

    indices_df = spark.range(
        len(sources), numPartitions=min(len(sources), get_task_slots(spark))
    )
    indices_df.mapInArrow(move_partition, indices_df.schema).collect()


def list_files(spark: SparkSession, folder: StoragePath, depth: int) -> DataFrame:
    """Return the `path` and `size` of each file that Spark would read under `folder`.

    Entries are repartitioned across tasks after each of the first `depth` folder levels.
    """

    def make_lister(
        recursive: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def scan_folder(path: str) -> Iterator[tuple[str, int | None]]:
            with os.scandir(path.encode()) as entries:
                for entry in entries:
                    name = entry.name.decode()
                    if (
                        name[0] == "."
                        or (name[0] == "_" and "=" not in name)
                        or name.endswith("._COPYING_")
                    ):
                        continue
                    if not entry.is_dir():
                        yield f"{path}/{name}", entry.stat().st_size
                    elif recursive:
                        yield from scan_folder(f"{path}/{name}")
                    else:
                        yield f"{path}/{name}", None

        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                inputs = zip(batch["path"].to_pylist(), batch["size"].to_pylist())
                listing = (
                    entry
                    for path, size in inputs
                    for entry in (scan_folder(path) if size is None else [(path, size)])
                )
                while chunk := list(islice(listing, 10_000)):
                    yield pa.record_batch(
                        list(map(list, zip(*chunk))), schema=batch.schema
                    )

        return list_partition

    # A null size marks a folder.
    schema = "path string, size bigint"
    entries_df = create_small_dataframe(spark, [(folder.mounted_path, None)], schema)
    for _ in range(depth):
        entries_df = entries_df.mapInArrow(make_lister(False), schema).repartition(
            get_task_slots(spark), "path"
        )
    return entries_df.mapInArrow(make_lister(True), schema)


def should_list_in_parallel(folder: StoragePath) -> bool:
    """Return whether the folder has enough entries to justify a distributed listing."""
    with os.scandir(folder.mounted_path.encode()) as entries:
        return any(islice(entries, _PARALLEL_LISTING_THRESHOLD, None))


def find_first_file_per_schema(spark: SparkSession, folder: StoragePath) -> list[str]:
    """Read the footer of every Parquet file under `folder` and return the first path for each distinct schema."""

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def fingerprint_schema(path: str) -> str:
            try:
                with open(path.encode(), "rb") as file:
                    footer = pq.read_metadata(file)
            except (OSError, pa.ArrowException):
                # Use the path as a unique fingerprint, so every file that Arrow cannot read is passed to Spark.
                return path
            # Skip the first line of the printed schema, which contains its memory address.
            columns = str(footer.schema).partition("\n")[2].encode()
            spark_types = (footer.metadata or {}).get(
                b"org.apache.spark.sql.parquet.row.metadata", b""
            )
            return hashlib.sha256(columns + spark_types).hexdigest()

        for batch in batches:
            yield batch.append_column(
                "schema",
                pa.array(
                    map(fingerprint_schema, batch["path"].to_pylist()), pa.string()
                ),
            )

    files_df = list_files(spark, folder, 1).select("path")
    schemas_df = (
        files_df.mapInArrow(fingerprint_partition, "path string, schema string")
        .groupBy("schema")
        .agg(F.min("path"))
    )
    return sorted(path for _, path in schemas_df.collect())


def read_lines(
    spark: SparkSession,
    folder: StoragePath,
    depth: int,
    split_bytes: int = BUFFER_MB * 2**20,
) -> DataFrame:
    """Read each `line` and its partition `values` from text files under `depth` levels of `<key>=<value>` folders.

    As in Spark's reader, a file's leading byte-order mark is dropped and large files are split across tasks.
    Supports uncompressed, gzip and bzip2 files.
    """
    root = folder.mounted_path
    is_compressed = col("path").rlike(r"\.(gz|bz2|deflate|lz4|snappy|zst)\z")
    split_size = when(is_compressed, 2**62).otherwise(split_bytes).cast("bigint")
    offsets = explode(sequence(lit(0).cast("bigint"), col("size") - 1, split_size))
    splits_df = (
        list_files(spark, folder, depth)
        .filter("size > 0")
        .select("path", is_compressed, split_size, offsets)
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read_split(
            path: str, compressed: bool, length: int, start: int
        ) -> Iterator[bytes]:
            opener = (
                {"gz": gzip.open, "bz2": bz2.open}.get(path.rpartition(".")[2])
                if compressed
                else open
            )
            if opener is None:
                raise ValueError(
                    f"cannot unpack {path}; only gzip and bzip2 are supported"
                )
            with opener(path.encode(), "rb") as file:
                # A line belongs to the split in which it begins.
                position = file.seek(start - 1) + len(file.readline()) if start else 0
                while position < start + length and (line := file.readline()):
                    yield (
                        line if position else line.removeprefix(codecs.BOM_UTF8)
                    ).removesuffix(b"\n")
                    position += len(line)

        def build_batch() -> pa.RecordBatch:
            values = pa.array(partition_values, pa.list_(pa.string())).take(
                pa.array(split_indices, pa.int32())
            )
            return pa.record_batch(
                {"line": pa.array(lines, pa.binary()), "values": values}
            )

        lines, split_indices, partition_values, buffered_bytes = [], [], [], 0
        for batch in batches:
            for path, *split_args in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                escaped_values = (
                    segment.partition("=")[2]
                    for segment in path.removeprefix(root).split("/")[1:-1]
                )
                partition_values.append(
                    [
                        (
                            None
                            if value == HIVE_DEFAULT_PARTITION
                            else unquote(value, "latin-1")
                        )
                        for value in escaped_values
                    ]
                )
                for line in read_split(path, *split_args):
                    lines.append(line)
                    split_indices.append(len(partition_values) - 1)
                    buffered_bytes += len(line) + 1
                    if buffered_bytes >= BATCH_BYTES:
                        yield build_batch()
                        lines, split_indices, partition_values, buffered_bytes = (
                            [],
                            [],
                            partition_values[-1:],
                            0,
                        )
        if lines:
            yield build_batch()

    repartitioned_df = splits_df.toDF("path", "packed", "length", "start").repartition(
        get_task_slots(spark), "path", "start"
    )
    lines_df = repartitioned_df.mapInArrow(
        read_partition, "line binary, values array<string>"
    )
    return lines_df.withColumn("line", col("line").cast("string"))
