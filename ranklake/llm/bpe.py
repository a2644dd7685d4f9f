"""Byte-level BPE encoding and decoding of whole documents, matching the output of the tokenizers library.

Each task splits its texts into words, encodes the distinct uncached ones with a trie (`ranklake.llm.bpe_trie`),
and assembles each document's token ids from them. No shuffle is needed. Rows are independent: duplicate rows give
duplicate results, a null `doc_id` is preserved, other columns are ignored, and empty input gives empty output.
"""

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Regex, pre_tokenizers

from ranklake.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    batch_slices,
    text_slices,
)
from ranklake.llm.bpe_trie import TrieEncoder
from ranklake.llm.tasks import select_id_and_text, map_batches
from ranklake.llm.tokenization import (
    BYTE_TO_UNICODE,
    ID_TYPE,
    SLICE_BYTES,
    CachedRunEncoder,
    TokenizerFile,
    supports_run_splitting,
)

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_OF_CHARACTER = {
    chr(code_point): byte for byte, code_point in enumerate(BYTE_TO_UNICODE)
}
_IDS_PER_SLICE = 2**20


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Return each text's `doc_id` and token `ids`. Null and empty texts have no ids; special tokens are recognized."""
    file = _load(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_batches(batches, _load_codec(file))

    return map_batches(select_id_and_text(docs), encode, "doc_id long, ids array<int>")


def decode_documents(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Return `doc_id` and the `decoded` text of `ids`. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    file = _load(encoded_df.sparkSession, tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.drop_columns("ids")
            for batch in _decode_batches(batches, _load_codec(file))
        )

    typed_df = encoded_df.select(
        col("doc_id").cast("long"), col("ids").cast("array<long>")
    )
    return map_batches(typed_df, decode, "doc_id long, decoded string")


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode documents in one pass, returning `doc_id`, `ids` and the `decoded` text."""
    file = _load(docs.sparkSession, tokenizer)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(
            _encode_batches(batches, _load_codec(file)), _load_codec(file)
        )

    return map_batches(
        select_id_and_text(docs),
        encode_and_decode,
        "doc_id long, ids array<int>, decoded string",
    )


class ByteLevelCodec:
    """Per-worker encoder and decoder built from a tokenizer's JSON definition."""

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        bytes_by_token = {token: _token_bytes(token) for token in model["vocab"]}
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._trie = TrieEncoder(
            {
                bytes_by_token[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [
                (bytes_by_token[left], bytes_by_token[right])
                for left, right in merge_pairs
            ],
        )
        self._specials = {
            token["content"]: token["id"]
            for token in definition.get("added_tokens", ())
        }
        longest_first_pattern = "|".join(
            map(re.escape, sorted(self._specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first_pattern or '(?!)'})")
        # Use the library's regex engine, since character classes depend on the engine's Unicode version.
        self._splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "isolated")
        tokens = {
            token_id: _token_bytes(token)
            for token, token_id in (model["vocab"] | self._specials).items()
        }
        self._bytes_by_id = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)],
            pa.large_binary(),
        )
        self.encode = CachedRunEncoder(self._encode_runs)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        unknown_id = len(self._bytes_by_id) - 1
        data, token_offsets = flatten_bytes(
            self._bytes_by_id.take(
                np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
            )
        )
        text_offsets = token_offsets[offsets]
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]

    def _encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words_by_run = list(map(self._words, runs.to_numpy(zero_copy_only=False)))
        words = list(chain.from_iterable(words_by_run))
        ids_by_word = dict(
            self._trie.encode_words({word for word in words if isinstance(word, bytes)})
        )
        ids_by_word |= {
            special: [token_id] for special, token_id in self._specials.items()
        }
        ids = list(map(ids_by_word.get, words))
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, words_by_run)))
        ]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets

    def _words(self, run: str) -> list[bytes | str]:
        """Split a run into words (as `bytes`) and special tokens (as `str`)."""
        if run.removeprefix(" ").isalpha() and not self._special_pattern.search(run):
            return [run.encode()]
        words = []
        for part in self._special_pattern.split(run):
            if part in self._specials:
                words.append(part)
            else:
                words += [
                    word.encode() for word, _ in self._splitter.pre_tokenize_str(part)
                ]
        return words


def _load(spark: SparkSession, tokenizer: str) -> TokenizerFile:
    file = TokenizerFile.load(spark, tokenizer)
    if not supports_run_splitting(json.loads(file.content.value)):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    return file


@lru_cache(maxsize=1)
def _load_codec(file: TokenizerFile) -> ByteLevelCodec:
    return ByteLevelCodec(json.loads(file.content.value))


def _token_bytes(token: str) -> bytes:
    if all(character in _BYTE_OF_CHARACTER for character in token):
        return bytes(map(_BYTE_OF_CHARACTER.get, token))
    return token.encode()


def _encode_batches(
    batches: Iterator[pa.RecordBatch], codec: ByteLevelCodec
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], SLICE_BYTES):
            ids, offsets = codec.encode(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "ids": to_list_array(ids.astype(np.int32), offsets),
                }
            )


def _decode_batches(
    batches: Iterator[pa.RecordBatch], codec: ByteLevelCodec
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.fill_null(pc.list_value_length(batch["ids"]), 0).to_numpy()
        for row_slice in batch_slices(lengths_to_offsets(lengths), _IDS_PER_SLICE):
            ids = pc.fill_null(pc.list_flatten(batch["ids"][row_slice]), -1).to_numpy()
            texts = codec.decode(ids, lengths_to_offsets(lengths[row_slice]))
            yield batch[row_slice].append_column(
                "decoded", pa.array(texts, pa.string())
            )
