"""Tests for range-coded token files. Block corruption is simulated."""

import zlib

import numpy as np
import pytest

from ranklake.llm import queries, range_coder, token_files
from ranklake.llm.range_coder import decode_block, encode_block
from ranklake.llm.tasks import attempt_file
from ranklake.llm.tokenization import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_columns
from tests.support import assert_same_rows, table

RNG = np.random.default_rng(0)
BLOCKS = {
    "none": [],
    "one": [2**32 - 1],
    "constant": [7] * 300_001,
    "uniform": RNG.integers(0, 2**32, 70_000),
    "skewed": RNG.zipf(1.3, 200_003) % 50_000,
    "rare surprises": (RNG.random(400_000) < 1e-4) * RNG.integers(0, 1000, 400_000),
}


def packed(tokenizer, text):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    ).tobytes()


def bits_per_id(token_ids):
    return 8 * len(encode_block(token_ids)) / len(token_ids)


@pytest.mark.parametrize("name", BLOCKS)
def test_block_round_trips(name):
    assert np.array_equal(
        decode_block(encode_block(np.array(BLOCKS[name]))), BLOCKS[name]
    )


def test_coder_learns_each_context_order():
    rng = np.random.default_rng(1)
    assert bits_per_id(rng.choice(4, 300_000, p=[0.5, 0.25, 0.125, 0.125])) < 1.75 + 0.2
    first, second = rng.integers(0, 16, (2, 100_000))
    # Without context each ID needs at least 4 bits, but the last column is determined by the previous one or two IDs.
    assert bits_per_id(np.column_stack([first, first + 16]).ravel()) < 3
    order2_ids = np.column_stack(
        [first, second + 16, (first + second) % 16 + 32]
    ).ravel()
    assert (
        bits_per_id(order2_ids) < 4.2 < 5.5 < bits_per_id(rng.permutation(order2_ids))
    )


def test_weights_are_learned_from_entire_block():
    noise = np.random.default_rng(2).integers(0, 4, 2**16)
    pattern = np.arange(15 * 2**16) % 1001 + 4
    noise_first = bits_per_id(np.r_[noise, pattern])
    noise_last = bits_per_id(np.r_[pattern, noise])
    assert noise_first == pytest.approx(noise_last, rel=0.05)


def test_decodes_legacy_block_format(monkeypatch):
    token_ids = np.arange(100_000) ** 2 // 7 % 97
    with monkeypatch.context() as patch:
        patch.setattr(range_coder, "_MAGIC", b"RLC1")
        block = encode_block(token_ids)
    assert zlib.crc32(block[:-4]) == 2992092771
    assert np.array_equal(decode_block(block), token_ids)


def test_detects_block_corruption_at_any_offset():
    block = encode_block(np.arange(50))
    for corrupted in (
        block[:-1],
        *(
            block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :]
            for i in range(len(block))
        ),
    ):
        with pytest.raises(ValueError):
            decode_block(corrupted)


def test_sample_round_trips_in_doc_id_order(
    spark, sample_dir, library, many_partitions
):
    expected, start = [], 0
    for doc in sorted(table(sample_dir, "documents"), key=lambda doc: doc["doc_id"]):
        token_bytes = packed(library, doc["text"])
        expected.append(
            (doc["doc_id"], start, len(token_bytes) // 4, zlib.crc32(token_bytes))
        )
        start += len(token_bytes) // 4
    assert_same_rows(queries.store_tokens(spark, sample_dir), expected)


def test_edge_case_long_and_duplicate_documents_are_stored_in_independent_frames(
    spark, library, tmp_path, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 40_000),
        *map(prose, range(20)),
        "twice",
        "twice",
        "nameless",
    ]
    doc_ids = [*range(20, -9, -1), 50, 50, None]
    docs = with_columns(
        documents(spark, texts, doc_ids), "start", "ids", "file", "_slice"
    )
    index = token_files.write_token_files(
        docs, str(tmp_path), tokenizer_path(), end_id=2, block_ids=500
    )

    rows = token_files.read_token_files(index, str(tmp_path)).orderBy("start").collect()
    sorted_docs = [(None, "nameless"), *sorted(zip(doc_ids[:-1], texts))]
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, packed(library, text)) for doc_id, text in sorted_docs
    ]
    assert [row.start for row in rows] == [
        sum(row.n_tokens for row in rows[:i]) for i in range(len(rows))
    ]

    assert index.count() > len(list(tmp_path.glob("*.bin"))) > 1
    filtered_index = index.filter("3 BETWEEN first_doc_id AND last_doc_id")
    frame_rows = token_files.read_token_files(filtered_index, str(tmp_path)).collect()
    assert 3 in [row.doc_id for row in frame_rows] and set(frame_rows) < set(rows)


def test_empty_input_writes_no_token_files(spark, tmp_path):
    index = token_files.write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(), end_id=2
    )
    assert token_files.read_token_files(
        index, str(tmp_path)
    ).collect() == [] and not list(tmp_path.glob("*.bin"))


def test_task_attempts_use_unique_files_and_clean_up_on_failure(tmp_path):
    with attempt_file(f"file:{tmp_path}", "part", ".bin") as (name, stream):
        stream.write(b"first")
        with pytest.raises(OSError), attempt_file(f"file:{tmp_path}", "part", ".bin"):
            raise OSError("lost")
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        name: b"first"
    }
