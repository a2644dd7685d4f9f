"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ranklake.session import is_local
from ranklake.sources.filesystem import ManagedFolder, StoragePath


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ranklake-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a uniquely named scratch folder on shared storage."""
    return StoragePath.of(spark, _get_scratch_root(spark)).new_folder(
        f"ranklake-{prefix}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that all downstream actions see the same values."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet folder and read them back.

    Unlike a checkpoint, the result has accurate size statistics, which keeps query planning cheap in loops.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
