import math
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from ranklake.llm import packing, queries
from ranklake.llm.tokenization import tokenizer_path
from ranklake.sources.tables import create_small_dataframe
from tests.by_hand import group_by
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_columns
from tests.support import assert_same_rows, table


def reference_chunks(tokenizer, doc_id, text, capacity):
    token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
        yield doc_id, chunk_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def count_gapless_sequences(rows, capacity):
    sequences = group_by(
        sorted(rows, key=lambda row: row.offset), lambda row: row.sequence_id
    )
    for chunks in sequences.values():
        *offsets, end = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets and end <= capacity
    return len(sequences)


@pytest.mark.parametrize("seed", range(5))
def test_each_bin_assignment_minimizes_sum_of_squares(seed):
    lengths = random.Random(seed).choices(range(1, 21), k=150)
    gaps = {}

    def compute_sum_of_squares(target_bin, length):
        gap_counts = Counter(
            gap - length * (bin_id == target_bin) for bin_id, gap in gaps.items()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for item_index, (length, assigned_bin, offset) in enumerate(
        zip(lengths, *packing.pack_sum_of_squares(lengths, 20))
    ):
        if candidate_bins := [bin_id for bin_id, gap in gaps.items() if gap >= length]:
            assert assigned_bin in candidate_bins
            assert compute_sum_of_squares(assigned_bin, length) == min(
                compute_sum_of_squares(bin_id, length) for bin_id in candidate_bins
            )
        else:
            assert assigned_bin == item_index
        assert offset == 20 - gaps.get(assigned_bin, 20)
        gaps[assigned_bin] = 20 - offset - length


def test_sample_chunks_match_reference_and_packing_is_near_optimal(
    spark, sample_dir, library
):
    result = queries.packed_pieces(spark, sample_dir).collect()
    expected = [
        (*metadata, zlib.crc32(token_bytes))
        for doc in table(sample_dir, "documents")
        for *metadata, token_bytes in reference_chunks(
            library, doc["doc_id"], doc["text"], 1024
        )
    ]
    assert_same_rows([tuple(row[:5]) for row in result], expected)
    assert count_gapless_sequences(result, 1024) <= 1.01 * math.ceil(
        sum(row.length for row in result) / 1024
    )


def test_packing_round_trips_edge_case_long_and_duplicate_documents(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 15,
        " a" * 16,
        " a" * 31,
        prose(0, 5000),
        "twice",
        "twice",
    ]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    docs = with_columns(
        documents(spark, texts, doc_ids), "length", "ids", "offset", "sequence_id"
    )
    expected = [
        chunk
        for doc_id, text in zip(doc_ids, texts)
        for chunk in reference_chunks(library, doc_id, text, 16)
    ]
    assert_same_rows(packing.split_into_pieces(docs, tokenizer_path(), 16, 2), expected)

    unpacked = [
        (doc_id, sequence.ids[4 * start : 4 * end])
        for sequence in packing.pack_documents(docs, tokenizer_path(), 16, 2).collect()
        for doc_id, start, end in zip(
            sequence.doc_ids, sequence.offsets, [*sequence.offsets[1:], sequence.length]
        )
    ]
    assert_same_rows(unpacked, [(chunk[0], chunk[-1]) for chunk in expected])
    assert (
        packing.pack_documents(docs.limit(0), tokenizer_path(), 16, 2).collect() == []
    )


def test_multi_task_packing_handles_skew_and_leaves_invalid_lengths_unassigned(spark):
    lengths = [40] * 3000 + random.Random(0).choices(range(1, 101), k=6000)
    chunks = create_small_dataframe(
        spark, [(length,) for length in [*lengths, None, 0, 101]], "length long"
    )
    assignments = packing.assign_sequences(
        with_columns(chunks, "offset", "note"), 100, pieces_per_task=2000
    )
    assert_same_rows(
        assignments.filter("sequence_id IS NULL"),
        [(length, "theirs", None, None) for length in (None, 0, 101)],
    )
    single_task_count = len(
        set(packing.pack_sum_of_squares(sorted(lengths, reverse=True), 100)[0])
    )
    assert (
        count_gapless_sequences(assignments.dropna().collect(), 100)
        <= 1.02 * single_task_count
    )
