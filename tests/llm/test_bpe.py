import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ranklake.llm import bpe, queries
from ranklake.llm.arrays import to_list_array
from ranklake.llm.bpe_trie import TrieEncoder
from ranklake.llm.tokenization import (
    ID_TYPE,
    CachedRunEncoder,
    TokenizerFile,
    library_encoder,
    tokenizer_path,
)
from ranklake.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_columns
from tests.support import assert_same_rows, collect_rows, table

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"ab.,' \n\t1é\xa0\x85 \u3000\x1c😀", "'s", "'ll", "<|endoftext|>", "  ", "the"]
)
TEXTS = st.lists(
    st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map(
        "".join
    ),
    max_size=6,
)


@pytest.fixture(scope="module")
def encoders(spark):
    codec = bpe.ByteLevelCodec(json.loads(Path(tokenizer_path()).read_bytes()))
    return codec.encode, library_encoder(TokenizerFile.load(spark, tokenizer_path()))


def encode_texts(encoder, texts):
    return to_list_array(*encoder(pa.array(texts, pa.string()))).to_pylist()


def reference_encode(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_bpe_merge(word, merges):
    parts = [bytes([byte]) for byte in word]
    while candidates := [
        (merges.index(pair), pos)
        for pos, pair in enumerate(zip(parts, parts[1:]))
        if pair in merges
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS)
def test_encoders_match_reference_on_arbitrary_text(library, encoders, texts):
    for encoder in encoders:
        assert encode_texts(encoder, texts) == [
            reference_encode(library, text) for text in texts
        ]


def test_encoders_match_reference_across_unicode_ranges(library, encoders):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 97),
        *range(0xE000, 0x33500, 41),
    ]
    texts = [f"a{chr(code_point)}b 1{chr(code_point)} \n" for code_point in code_points]
    expected = [reference_encode(library, text) for text in texts]
    assert all(encode_texts(encoder, texts) == expected for encoder in encoders)


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoder_matches_reference_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        token: 256 + n for n, token in enumerate(tokens[2:])
    }
    words = [bytes(rng.choices(b"ab", k=rng.randint(0, 14))) for _ in range(300)]
    expected = {
        word: [vocabulary[part] for part in reference_bpe_merge(word, merges)]
        for word in words
    }
    assert dict(TrieEncoder(vocabulary, merges).encode_words(words)) == expected


def test_cached_encoder_encodes_each_run_once_until_cache_is_full():
    encoded_runs = []

    def encode_as_lengths(runs):
        encoded_runs.extend(runs.to_pylist())
        return np.array([len(run) for run in runs.to_pylist()], ID_TYPE), np.arange(
            len(runs) + 1
        )

    default_encoder = CachedRunEncoder(encode_as_lengths)
    assert [encode_texts(default_encoder, ["a bb bb"]) for _ in range(3)] == [
        [[1, 3, 3]]
    ] * 3 and encoded_runs == ["a", " bb"]
    texts = ["a", "a\0", *("x" * length for length in range(20, 30))]
    for encoder in (
        default_encoder,
        CachedRunEncoder(encode_as_lengths, slots=2),
        CachedRunEncoder(encode_as_lengths, stored_ids=15),
    ):
        assert [encode_texts(encoder, texts) for _ in range(4)] == [
            [[len(text)] for text in texts]
        ] * 4


def test_non_byte_level_tokenizer_requires_library_encoder(spark):
    path = tokenizer_path("word_bpe_49k.json")
    word_tokenizer = Tokenizer.from_file(path)
    assert encode_texts(
        library_encoder(TokenizerFile.load(spark, path)), EDGE_CASE_TEXTS
    ) == [reference_encode(word_tokenizer, t) for t in EDGE_CASE_TEXTS]
    with pytest.raises(ValueError, match="not a plain byte-level"):
        bpe.encode_documents(documents(spark, []), path)


def test_token_digests_match_reference_on_sample_data(spark, sample_dir, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (
            doc["doc_id"],
            len(ids),
            digest(",".join(map(str, ids))),
            digest(library.decode(ids, False)),
        )
        for doc in table(sample_dir, "documents")
        for ids in [reference_encode(library, doc["text"])]
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir), expected)


def test_round_trip_preserves_edge_case_long_and_duplicate_documents(spark, library):
    texts = [*EDGE_CASE_TEXTS, "word", prose(1, 2000) * 200, "ab" * 50_000]
    doc_ids = [None, *range(len(texts) - 2), 2]
    docs_df = with_columns(documents(spark, texts, doc_ids), "ids", "decoded")
    tokens_df = bpe.encode_documents(docs_df, tokenizer_path())
    assert collect_rows(tokens_df) == [
        (doc_id, reference_encode(library, text))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert collect_rows(bpe.decode_documents(tokens_df, tokenizer_path())) == [
        (doc_id, text or "") for doc_id, text in zip(doc_ids, texts)
    ]
    assert bpe.round_trip(docs_df.limit(0), tokenizer_path()).collect() == []


def test_decoding_matches_reference_on_arbitrary_token_ids(spark, library):
    rng = random.Random(0)
    id_lists = [
        [rng.choice([rng.randrange(256), rng.randrange(51_000)]) for _ in range(20)]
        for _ in range(300)
    ]
    tokens_df = create_small_dataframe(
        spark,
        list(enumerate([*id_lists, None, [None, -1, 64]])),
        "doc_id long, ids array<int>",
    )
    decoded = [
        row.decoded
        for row in bpe.decode_documents(tokens_df, tokenizer_path()).collect()
    ]
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
