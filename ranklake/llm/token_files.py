"""Store a tokenized corpus as compressed binary files, sorted by document id.

Each file is a sequence of frames. A frame holds whole documents and consists of two little-endian 64-bit sizes, a
zlib-compressed table of document ids and lengths, and one range-coded token block (`ranklake.llm.range_coder`).
Frames decode independently. A Parquet `index/` next to the files stores each frame's location and metadata.
"""

import math
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from ranklake.llm.arrays import to_binary_array, lengths_to_offsets, text_slices
from ranklake.llm.range_coder import decode_block, encode_block
from ranklake.llm.tasks import (
    attempt_file,
    create_output_folder,
    select_id_and_text,
    map_batches,
    open_file,
)
from ranklake.llm.tokenization import SLICE_BYTES, TokenizerFile, encode_with_eos
from ranklake.operators.ordering import with_exclusive_cumsum
from ranklake.session import get_task_slots
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.scratch import create_scratch_folder, materialize

_FRAME_HEADER = struct.Struct("<QQ")
_FRAME_INDEX_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        [
            "part",
            "offset",
            "length",
            "n_docs",
            "n_tokens",
            "first_doc_id",
            "last_doc_id",
        ],
        pa.int64(),
    )
)
_FRAMES_PER_TASK = 32


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 2**20
) -> DataFrame:
    """Write each text's token ids, followed by `end_id`, to a new folder in `doc_id` order and return the index.

    A frame is flushed once it reaches `block_ids` tokens; documents are never split across frames. Null text is
    treated as empty. Null ids sort first, and rows with duplicate ids are all kept, ordered by text hash. Other
    columns are ignored. Empty input produces an empty index and no token files.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile.load(spark, tokenizer)
    folder = create_output_folder(spark, path)
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_file,
        folder=folder,
        file=tokenizer_file,
        end_id=end_id,
        block_ids=block_ids,
    )
    frames = materialize(
        map_batches(
            sorted_docs, write_partition, from_arrow_schema(_FRAME_INDEX_SCHEMA)
        ),
        str(create_scratch_folder(spark, "frames")),
    )
    with_exclusive_cumsum(
        frames, "start", "n_tokens", ["part", "offset"]
    ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per frame with its location, counts, first and last document id, and token offset (`start`)."""
    return spark.read.schema(
        from_arrow_schema(_FRAME_INDEX_SCHEMA).add("start", "long")
    ).parquet(f"{path}/index")


def read_token_files(frames: DataFrame, path: str) -> DataFrame:
    """Decode the frames referenced by the given index rows. A corrupt frame fails the job.

    Returns one row per document with `doc_id`, `start` (its token offset in the corpus), `n_tokens`, and `ids`
    as little-endian unsigned 32-bit integers.
    """
    spark = frames.sparkSession
    num_partitions = max(
        get_task_slots(spark), math.ceil(frames.count() / _FRAMES_PER_TASK)
    )
    read_partition = partial(_read_frames, folder=str(StoragePath.of(spark, path)))
    frame_locations = frames.select("file", "offset", "length", "start").repartition(
        num_partitions
    )
    return map_batches(
        frame_locations,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def pack_frame(doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> bytes:
    columns = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
    table = zlib.compress(np.array([np.asarray(column) for column in columns], "<i8"))
    block = encode_block(token_ids)
    return _FRAME_HEADER.pack(len(table), len(block)) + table + block


def unpack_frame(frame: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode the first frame in the buffer into document ids, document lengths and token ids."""
    table_bytes, block_bytes = _FRAME_HEADER.unpack_from(frame)
    block_start = _FRAME_HEADER.size + table_bytes
    table = zlib.decompress(frame[_FRAME_HEADER.size : block_start])
    doc_ids, is_null, lengths = np.frombuffer(table, "<i8").reshape(3, -1)
    return (
        pa.array(doc_ids, mask=is_null > 0),
        lengths,
        decode_block(frame[block_start : block_start + block_bytes]),
    )


def _tokenize_into_frames(
    batches: Iterator[pa.RecordBatch], file: TokenizerFile, end_id: int, block_ids: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    doc_ids, lengths, token_ids = [], [], []
    for batch in batches:
        for row_slice in text_slices(batch["text"], min(SLICE_BYTES, 2 * block_ids)):
            encoded, offsets = encode_with_eos(file, batch["text"][row_slice], end_id)
            doc_ids.append(pa.array(batch["doc_id"][row_slice].to_pylist(), pa.int64()))
            lengths.append(np.diff(offsets))
            token_ids.append(encoded)
            if sum(map(len, token_ids)) >= block_ids:
                yield pa.concat_arrays(doc_ids), np.concatenate(
                    lengths
                ), np.concatenate(token_ids)
                doc_ids, lengths, token_ids = [], [], []
    if token_ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(
            token_ids
        )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    file: TokenizerFile,
    end_id: int,
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    frames = _tokenize_into_frames(batches, file, end_id, block_ids)
    index_rows = []
    first_frame = next(frames, None)
    partition_id = TaskContext.get().partitionId()
    if first_frame is None:
        return
    with attempt_file(folder, f"tokens-{partition_id:06d}", ".bin") as (name, stream):
        for doc_ids, lengths, token_ids in chain([first_frame], frames):
            offset, length = stream.tell(), stream.write(
                pack_frame(doc_ids, lengths, token_ids)
            )
            row = (
                name,
                partition_id,
                offset,
                length,
                len(lengths),
                len(token_ids),
                doc_ids[0].as_py(),
                doc_ids[-1].as_py(),
            )
            index_rows.append(dict(zip(_FRAME_INDEX_SCHEMA.names, row)))
    yield pa.RecordBatch.from_pylist(index_rows, _FRAME_INDEX_SCHEMA)


def _read_frames(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for frame in (frame for batch in batches for frame in batch.to_pylist()):
        with open_file(folder, frame["file"]) as file:
            doc_ids, lengths, token_ids = unpack_frame(
                file.read_at(frame["length"], frame["offset"])
            )
        offsets = lengths_to_offsets(lengths)
        starts = frame["start"] + offsets[:-1]
        packed_ids = to_binary_array(token_ids, offsets)
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": packed_ids}
        )
