"""Exactly-once appends to plain directories.

Spark's streaming file sink ties its directory to one query and hides files added by other writers. Both
deliveries and replays append to the raw zone, so they instead write to a staging directory, create a commit
marker (receipt), and then move the files into place. A retry that finds the marker only completes the moves.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, get, inline_outer, lit, struct

from ranklake.schema import DATE
from ranklake.sources.filesystem import StoragePath, run_in_parallel
from ranklake.sources.lake import Lake
from ranklake.sources.mounted import (
    HIVE_DEFAULT_PARTITION,
    TASK_FOLDER_PREFIX,
    merge_task_folders,
    write_task_folders,
)
from ranklake.sources.tables import parallel_writes

# Routing column: in a staged write partitioned by it, each value names the destination directory.
LAKE_FOLDER = "lake_folder"
_UNUSED_PARTITION_SUFFIX = f"={HIVE_DEFAULT_PARTITION}"


class BatchAppender:
    """Idempotently appends one job's batches to a lake. Run only one instance of a job at a time."""

    def __init__(self, spark: SparkSession, lake: Lake, job: str) -> None:
        self._spark = spark
        self._root = StoragePath.of(spark, lake.root)
        progress_dir = StoragePath.of(spark, lake.progress(job))
        self._staging = progress_dir / "staging"
        self._receipts = progress_dir / "receipts"

    def append(self, batch_id: str | int, write_batch: Callable[[Lake], None]) -> bool:
        """Run `write_batch` on an empty staging lake and commit its output. Return False if already committed."""
        batch_name = f"batch-{quote(str(batch_id), safe='')}"
        commit_marker = self._receipts / batch_name
        if commit_marker.exists():
            self._move_in(self._staging / commit_marker.read_text())
            return False
        attempt_dir = self._staging.new_folder(batch_name)
        write_batch(Lake(str(attempt_dir)))
        commit_marker.create_text(attempt_dir.name)
        self._move_in(attempt_dir)
        attempt_dir.remove()
        return True

    def finish_interrupted(self) -> None:
        """Complete the pending file moves of every batch that has a commit marker."""
        for attempt_name in self._staging.folders():
            commit_marker = self._receipts / attempt_name.rpartition("-")[0]
            if commit_marker.exists() and commit_marker.read_text() == attempt_name:
                self._move_in(self._staging / attempt_name)

    def _move_in(self, attempt_dir: StoragePath) -> None:
        merge_task_folders(self._spark, attempt_dir, self._root)
        run_in_parallel(
            lambda move: StoragePath.move_to(*move),
            _plan_moves(attempt_dir, self._root),
        )


def _plan_moves(
    staged: StoragePath, target: StoragePath
) -> Iterator[tuple[StoragePath, StoragePath]]:
    for name, is_dir in staged.entries():
        if not is_dir:
            yield staged / name, target / name
        elif name.startswith(f"{LAKE_FOLDER}="):
            yield from _plan_routed_moves(
                staged / name, target / unquote(name.removeprefix(f"{LAKE_FOLDER}="))
            )
        elif not name.startswith(TASK_FOLDER_PREFIX):
            yield from _plan_moves(staged / name, target / name)


def _plan_routed_moves(
    staged: StoragePath, target: StoragePath
) -> Iterator[tuple[StoragePath, StoragePath]]:
    for file in staged.files():
        yield staged / file, target / "/".join(
            part
            for part in file.split("/")
            if not part.endswith(_UNUSED_PARTITION_SUFFIX)
        )


def routed_line(
    folder: Column, line: Column, partition_values: Sequence[Column] = ()
) -> Column:
    """Build a struct of a text line, its target directory relative to the lake root, and its partition values."""
    values_array = array(*partition_values).cast("array<string>")
    return struct(
        folder.alias(LAKE_FOLDER), values_array.alias("levels"), line.alias("line")
    )


def explode_routed_lines(df: DataFrame, *lines: Column) -> DataFrame:
    """Return one row per non-null routed line."""
    # Unlike a generator, a projection evaluates common subexpressions once, and a column only where a line uses it.
    projected_df = df.select(array(*lines).alias("lines"))
    return projected_df.select(inline_outer("lines")).filter(
        col(LAKE_FOLDER).isNotNull()
    )


def stage_lines(lines: DataFrame, staged: Lake, keys: Sequence[str] = (DATE,)) -> None:
    """Write the output of `explode_routed_lines` to its target zones, partitioned by `keys`.

    Call this within `BatchAppender.append`. Lines are first rebalanced by directory, splitting large ones, so the
    number of files and moves scales with batch size rather than tasks times directories. Date partitions have
    bounded cardinality, but other keys do not; on a mounted lake, their partitions are written and moved by tasks.
    """

    def to_bytes(batch: pa.RecordBatch) -> Sequence[bytes]:
        return batch[0].to_numpy(zero_copy_only=False)

    def write_text(file: BinaryIO, chunks: Iterator[Sequence[bytes]]) -> None:
        for chunk in chunks:
            file.writelines(chunk)

    rebalanced_df = lines.hint("rebalance", LAKE_FOLDER, "levels")
    staging_dir = StoragePath.of(lines.sparkSession, staged.root)
    with parallel_writes(lines.sparkSession):
        if set(keys) - {DATE} and staging_dir.mounted_path:
            terminated_line = (
                concat_ws("", "line", lit("\n")).cast("binary").alias("line")
            )
            routed_df = rebalanced_df.select(LAKE_FOLDER, "levels", terminated_line)
            write_task_folders(
                routed_df, staging_dir, keys, ".txt", write_text, to_bytes
            )
        else:
            partition_cols = (
                get("levels", index).alias(key) for index, key in enumerate(keys)
            )
            output_df = rebalanced_df.select(
                LAKE_FOLDER, *partition_cols, col("line").alias("_line")
            )
            output_df.write.partitionBy(LAKE_FOLDER, *keys).text(staged.root)
