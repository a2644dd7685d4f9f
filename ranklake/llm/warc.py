"""Read and write indexed WARC archives.

An archive is a folder of `.warc.gz` files and a Parquet `index/` with the file, offset, length, URL and digest
of every record. Readers select index rows with ordinary filters and joins; only the byte ranges of those
rows are then fetched, in order, with nearby ranges coalesced into one read.
"""

from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from ranklake.llm.arrays import text_slices
from ranklake.llm.tasks import (
    attempt_file,
    create_output_folder,
    map_batches,
    open_file,
)
from ranklake.llm.warc_records import (
    RESPONSE,
    REVISIT,
    Record,
    pack_warcinfo,
    pack_record,
    payload_digest,
    unpack_record,
)
from ranklake.operators.joins import join_lookup
from ranklake.session import get_task_slots
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.scratch import create_scratch_folder, materialize

_METADATA_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        *_METADATA_FIELDS,
    ]
)
_RECORD_SCHEMA = pa.schema([*_METADATA_FIELDS, ("payload", pa.binary())])
_INDEX_ROWS_PER_BATCH = 10_000
_PAYLOAD_BYTES_PER_BATCH = 8 * 2**20
_BYTES_PER_TASK = 128 * 2**20


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**30,
    level: int = 4,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of `page_id`, `url` and `html` to a new folder and return the index.

    The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: rows with the lowest page id or a null id become response records, and the rest become revisit
    records referring to that lowest id. Other columns are ignored. Empty input produces an empty index and no files.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, path)
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    duplicate_groups = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
    )
    # Materialize the table so Spark knows its size and can broadcast it if small, which avoids shuffling payloads.
    canonical_ids = materialize(
        duplicate_groups.drop("last_id"), str(create_scratch_folder(spark, "originals"))
    )
    refers_to = when(col("first_id") < col("page_id"), col("first_id")).alias(
        "refers_to"
    )
    captures = join_lookup(hashed_pages, canonical_ids, ["content"], "left").select(
        "page_id", "url", "payload", refers_to
    )
    write_partition = partial(
        _write_files, folder=folder, date=date, file_bytes=file_bytes, level=level
    )
    map_batches(
        captures, write_partition, from_arrow_schema(_INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record with `file`, `offset`, `length` and all `read_records` columns except `payload`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    index_rows: DataFrame, path: str, max_gap: int = 2**16, read_bytes: int = 4 * 2**20
) -> DataFrame:
    """Fetch and verify the record for each of the given index rows.

    Returns `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest`, `refers_to` and `payload` as stored
    in the files. Ranges up to `max_gap` bytes apart are coalesced into reads of up to about `read_bytes`. Files are
    distributed across tasks in splits of that size, so a large file is read in parallel.
    """
    spark = index_rows.sparkSession
    # By default, Spark would size partitions by the small index rows rather than by the records they point to.
    num_partitions = max(
        get_task_slots(spark),
        (index_rows.agg(F.sum("length")).first()[0] or 0) // _BYTES_PER_TASK,
    )
    split_id = floor(col("offset") / read_bytes)
    byte_ranges = index_rows.select("file", "offset", "length").repartition(
        num_partitions, "file", split_id
    )
    read_partition = partial(
        _fetch_records,
        folder=str(StoragePath.of(spark, path)),
        max_gap=max_gap,
        read_bytes=read_bytes,
    )
    return map_batches(
        byte_ranges.sortWithinPartitions("file", "offset"),
        read_partition,
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_pages(index_rows: DataFrame, path: str) -> DataFrame:
    """Return `page_id`, `url` and `html` for each index row, resolving revisits to the original response's HTML."""
    join_keys = ["response_id", "payload_digest"]
    requested_pages = index_rows.select(
        "page_id",
        "url",
        coalesce("refers_to", "page_id").alias(join_keys[0]),
        join_keys[1],
    )
    responses = read_index(index_rows.sparkSession, path).where(
        col("record_type") == RESPONSE
    )
    matched_responses = join_lookup(
        responses.withColumn(join_keys[0], col("page_id")),
        requested_pages.select(*join_keys).distinct(),
        join_keys,
        "semi",
    )
    records = read_records(matched_responses.dropDuplicates(join_keys), path)
    response_html = records.select(
        col("page_id").alias(join_keys[0]),
        join_keys[1],
        col("payload").cast("string").alias("html"),
    )
    return join_lookup(requested_pages, response_html, join_keys).select(
        "page_id", "url", "html"
    )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted `(start, end)` ranges so that each group can be fetched in a single read."""
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for batch in batches:
        for row_slice in text_slices(batch["payload"]):
            for page_id, url, payload, refers_to in zip(
                *batch[row_slice].to_pydict().values()
            ):
                record_type, stored_payload = (
                    (RESPONSE, payload) if refers_to is None else (REVISIT, None)
                )
                yield Record(
                    page_id,
                    url,
                    record_type,
                    len(payload),
                    payload_digest(payload),
                    refers_to,
                    stored_payload,
                )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    records, index_rows = _iter_records(batches), []
    for first_record in records:
        with attempt_file(
            folder, f"pages-{TaskContext.get().partitionId():05d}", ".warc.gz"
        ) as (name, stream):
            offset = stream.write(pack_warcinfo(name, date, level))
            for record in chain([first_record], records):
                length = stream.write(pack_record(record, date, level))
                index_rows.append(
                    vars(record)
                    | {
                        "file": name,
                        "offset": offset,
                        "length": length,
                        "payload": None,
                    }
                )
                offset += length
                if len(index_rows) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)
                    index_rows = []
                if offset >= file_bytes:
                    break
    yield pa.RecordBatch.from_pylist(index_rows, _INDEX_SCHEMA)


def _members(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, read_bytes: int
) -> Iterator[bytes]:
    index_rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for name, file_rows in groupby(index_rows, itemgetter(0)):
        with open_file(folder, name) as file:
            for group in coalesce_ranges(
                ((offset, offset + length) for _, offset, length in file_rows),
                max_gap,
                read_bytes,
            ):
                base_offset = group[0][0]
                content = file.read_at(group[-1][1] - base_offset, base_offset)
                yield from (
                    content[start - base_offset : end - base_offset]
                    for start, end in group
                )


def _fetch_records(
    batches: Iterator[pa.RecordBatch], folder: str, max_gap: int, read_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for member in _members(batches, folder, max_gap, read_bytes):
        record = unpack_record(member)
        rows.append(vars(record))
        buffered_bytes += len(member) + len(record.payload or b"")
        if buffered_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
