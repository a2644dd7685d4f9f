"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Pieces are assigned using the sum-of-squares rule of Csirik et al., "On the Sum-of-Squares Algorithm for Bin
Packing" (2006): with N(g) open sequences that have g tokens free, each piece is placed to minimize the sum of
N(g)^2. This keeps open sequences available for every gap size, so most sequences end up exactly full.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from ranklake.llm.arrays import to_binary_array, ragged_indices, text_slices
from ranklake.llm.tasks import select_id_and_text, map_batches
from ranklake.llm.tokenization import SLICE_BYTES, TokenizerFile, encode_with_eos
from ranklake.sources.scratch import create_scratch_folder, materialize

_PIECE_KEY_COLUMN = "_piece_key"


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Pack documents into sequences using `split_into_pieces`, `assign_sequences` and `assemble_sequences`."""
    return assemble_sequences(
        assign_sequences(split_into_pieces(docs, tokenizer, capacity, end_id), capacity)
    )


def split_into_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into pieces of `capacity` tokens; only the first may be shorter.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length`, and `ids` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only `end_id`. Every row is treated
    as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_file = TokenizerFile.load(docs.sparkSession, tokenizer)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    *encode_with_eos(tokenizer_file, batch["text"][row_slice], end_id),
                    capacity,
                )

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_sequences(
    pieces: DataFrame, capacity: int, pieces_per_task: int = 2**17
) -> DataFrame:
    """Bin-pack pieces by `length`, adding or replacing `sequence_id` and `offset`, with no gaps between pieces.

    A full-length piece gets its own sequence. The rest are randomly repartitioned into tasks of about
    `pieces_per_task`, so each sees the same length distribution; only keys and lengths are sent to those tasks.
    Both columns are null if `length` is null or outside 1 to `capacity`. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    length = col("length")
    keyed_pieces = pieces.drop("sequence_id", "offset").withColumn(
        _PIECE_KEY_COLUMN, monotonically_increasing_id()
    )
    materialized = materialize(
        keyed_pieces, str(create_scratch_folder(spark, "pieces"))
    )
    is_short = coalesce(length.between(1, capacity - 1), lit(False))
    short_pieces = materialized.filter(is_short)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            longest_first = pa.Table.from_batches(partition_batches).sort_by(
                [("length", "descending"), (_PIECE_KEY_COLUMN, "ascending")]
            )
            keys = longest_first[_PIECE_KEY_COLUMN].to_numpy()
            bin_ids, offsets = pack_sum_of_squares(
                longest_first["length"].to_pylist(), capacity
            )
            yield pa.record_batch(
                {
                    _PIECE_KEY_COLUMN: keys,
                    "sequence_id": keys[bin_ids],
                    "offset": offsets,
                }
            )

    num_partitions = max(1, math.ceil(short_pieces.count() / pieces_per_task))
    repartitioned = short_pieces.select(_PIECE_KEY_COLUMN, length).repartition(
        num_partitions
    )
    assignments = map_batches(
        repartitioned,
        pack_partition,
        f"{_PIECE_KEY_COLUMN} long, sequence_id long, offset long",
    )
    full_piece_columns = {
        "sequence_id": when(length == capacity, col(_PIECE_KEY_COLUMN)),
        "offset": when(length == capacity, 0),
    }
    return (
        short_pieces.join(assignments, _PIECE_KEY_COLUMN)
        .unionByName(materialized.filter(~is_short).withColumns(full_piece_columns))
        .drop(_PIECE_KEY_COLUMN)
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `length`, token `ids`, and its pieces' `doc_ids` and `offsets` in order."""
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack items in the given order and return their bin ids (the index of each bin's first item) and offsets.

    Ties are broken by best fit. A new bin is opened only when an item fits in no existing one: with items sorted
    longest first, opening extra bins just to balance the gap counts costs one to four percent.
    """
    bins_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a bin at each gap size. Full bins are not counted.
    remove_delta = np.full(capacity + 1, np.inf)
    add_delta = np.ones(capacity + 1)
    remove_delta[capacity], add_delta[0] = 2 * len(lengths) + 1, 0
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        new_gap = int((remove_delta[length:] + add_delta[:-length]).argmin())
        gap = new_gap + length
        bin_ids.append(item_index if gap == capacity else bins_by_gap[gap].pop())
        offsets.append(capacity - gap)
        if new_gap:
            bins_by_gap[new_gap].append(bin_ids[-1])
        for changed_gap in (gap, new_gap):
            if 0 < changed_gap < capacity:
                count = len(bins_by_gap[changed_gap])
                remove_delta[changed_gap], add_delta[changed_gap] = (
                    1 - 2 * count if count else np.inf
                ), 1 + 2 * count
    return bin_ids, offsets


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_indices, piece_indices = ragged_indices(piece_counts)
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                token_ids, np.append(offsets[doc_indices] + start, len(token_ids))
            ),
        }
    )
