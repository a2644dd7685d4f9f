"""Generic read helpers, and readers for input tables stored as `<name>.parquet` in a data folder."""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ranklake.session import default_settings, get_task_slots

BUFFER_MB = 64
_LISTING_TASKS_PER_SLOT = 2


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """Return a glob matching only this table. Streaming sources accept a single file only as a glob."""
    return table_path(escape_glob(data_dir), f"{{{name}}}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit partition discovery to a few tasks per slot instead of one task per folder."""
    num_tasks = _LISTING_TASKS_PER_SLOT * get_task_slots(spark)
    return default_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)},
    )


def small_file_reads(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack more small files into each task. Spark's default 4 MB open cost allows only 32."""
    return default_settings(spark, {"spark.sql.files.openCostInBytes": "128k"})


def parallel_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily spread small partitioned writes over all slots. AQE coalesces by size and would use one task."""
    return default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    )


def load_file_tree(
    spark: SparkSession,
    path: str | list[str],
    file_format: str,
    schema: StructType | str,
    **options: str,
) -> DataFrame:
    """Read files with a known schema from many folders."""
    with batched_listing(spark):
        return spark.read.load(path, format=file_format, schema=schema, **options)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a report. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def buffered_reader(
    spark: SparkSession, buffer_mb: float = BUFFER_MB
) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch to `buffer_mb` per task slot.

    This caps each task's output files at roughly that size and lets throughput scale with the cluster.
    """
    batch_bytes = int(buffer_mb * 2**20) * get_task_slots(spark)
    # By default, Spark skips new files whose modification time is over a week older than the latest file's.
    return spark.readStream.options(
        maxBytesPerTrigger=max(batch_bytes, 1), maxFileAge="36500d"
    )
