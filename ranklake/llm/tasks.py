"""Helpers for running this package's Python code in Spark tasks, and for accessing shared files from them."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from ranklake.llm.arrays import text_slices
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package = weakref.WeakSet()

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def ship_package(spark: SparkSession) -> None:
    """Ship this package so executors can import it without installing it. If zipped, it was already shipped via `--py-files`."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = create_scratch_folder(spark, "code")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.create_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _contexts_with_package.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: BatchFunction, schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `func` on batches of whole texts, about a megabyte at a time."""
    ship_package(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in text_slices(texts)]
        )

    # Mark as nondeterministic, or Catalyst would inline the call into a filter on its result and run it twice.
    return text_udf.asNondeterministic()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that tasks expect."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its fully qualified path. Raise `FileExistsError` if it is not empty."""
    folder = StoragePath.of(spark, path)
    if any(folder.entries()):
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    return str(folder)


@contextmanager
def attempt_file(
    folder: str, stem: str, suffix: str
) -> Iterator[tuple[str, pa.NativeFile]]:
    """Create a file unique to the current task attempt, and yield its name and output stream.

    The task reports the name in its result. Spark commits the result of only one attempt, so readers that
    use the committed names never see the output of a lost or speculative attempt.
    """
    name = f"{stem}-{uuid.uuid4().hex[:16]}{suffix}"
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    stream = filesystem.open_output_stream(path, compression=None, buffer_size=2**20)
    try:
        with stream:
            yield name, stream
    except BaseException:
        filesystem.delete_file(path)
        raise


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file in a shared folder for random-access reads from within a task."""
    filesystem, path = _resolve_filesystem(f"{folder}/{name}")
    return filesystem.open_input_file(path)


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path string to an Arrow filesystem and path."""
    scheme, _, rest = hadoop_path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
