"""Tokenize texts inside a Spark task, encoding each distinct word once.

A byte-level BPE tokenizer never merges across a boundary where whitespace follows non-whitespace, or where
punctuation follows a letter. Texts are split at these boundaries into *runs*. Arrow deduplicates the runs, only
cache misses are sent to the tokenizer, and each text's token ids are assembled from the ids of its runs.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ranklake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    is_space,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SLICE_BYTES = 2 * 2**20
ID_TYPE = np.dtype("<u4")
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8")
# A space followed by Latin, Greek or Cyrillic letters. Byte-level pre-tokenizers never split such a run further.
_PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-ҁ]+$"
_WORDS_PER_LINE = 64
# This byte never occurs in UTF-8, so no BPE merge includes it.
_SEPARATOR = 0xFF
# Vocabulary files map printable bytes to themselves, and all other bytes to code points starting at 256.
_IS_PRINTABLE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
BYTE_TO_UNICODE = np.where(
    _IS_PRINTABLE_BYTE, np.arange(256), 255 + np.cumsum(~_IS_PRINTABLE_BYTE)
).astype("<u2")
# Non-ASCII whitespace, as defined by Unicode's White_Space property.
_UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_IS_UNICODE_SPACE_SUFFIX = np.zeros((256, 256), bool)
_IS_UNICODE_SPACE_SUFFIX[
    tuple(zip(*(chr(space).encode()[-2:] for space in _UNICODE_SPACES)))
] = True

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer's JSON definition, broadcast so that executors do not need a local copy of the file."""

    digest: str
    content: Broadcast = field(compare=False)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        with open(path, "rb") as file:
            content = file.read()
        return cls(
            hashlib.sha256(content).hexdigest(),
            spark.sparkContext.broadcast(content.decode()),
        )


def supports_run_splitting(definition: dict) -> bool:
    """Return whether encoding a text run by run produces the same token ids as encoding it whole."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and "merges" in model
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and all(chr(code_point) in model["vocab"] for code_point in BYTE_TO_UNICODE)
        and sum(chr(_SEPARATOR) in token for token in model["vocab"]) == 1
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s|\w[!-/]", token["content"])
            for token in definition.get("added_tokens", ())
        )
    )


class CachedRunEncoder:
    """Encode texts by passing their distinct runs to `encode_runs`, keeping short runs in a fixed-size cache.

    The cache is direct-mapped: each run hashes to one of `slots` slots and evicts the previous entry. A slot holds
    the run's bytes and the location of its ids in a buffer of size `stored_ids`. A full buffer clears the cache.
    """

    def __init__(
        self, encode_runs: Encoder, slots: int = 2**21, stored_ids: int = 2**23
    ) -> None:
        self._encode_runs = encode_runs
        self._slots = np.zeros(
            slots, [("key", f"V{_KEY_BYTES}"), ("start", "i4"), ("count", "i4")]
        )
        self._store = np.empty(stored_ids, ID_TYPE)
        self._stored = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array. Null texts produce no tokens."""
        data, offsets = flatten_bytes(texts)
        run_offsets = _run_offsets(data, offsets)
        runs = pc.dictionary_encode(to_binary_array(data, run_offsets))
        ids_per_run = self._ids_of(runs.dictionary).take(runs.indices)
        return ids_per_run.values.to_numpy(), ids_per_run.offsets.to_numpy()[
            np.searchsorted(run_offsets, offsets)
        ].astype(np.int64)

    def _ids_of(self, runs: pa.Array) -> pa.Array:
        keys, hashes, is_cacheable = _cache_keys(*flatten_bytes(runs))
        slots = (hashes & np.uint64(len(self._slots) - 1)).astype(np.int64)
        cached = self._slots.take(slots)
        is_hit = is_cacheable & (
            cached["key"].view(f"S{_KEY_BYTES}") == keys.view(f"S{_KEY_BYTES}")
        )
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        counts = cached["count"][hits]
        cached_ids = to_list_array(
            self._store.take(concat_ranges(cached["start"][hits], counts)),
            lengths_to_offsets(counts),
        )

        ids, offsets = self._encode_runs(runs.take(misses).cast(pa.string()))
        if self._stored + len(ids) > len(self._store):
            self._slots, self._stored = np.zeros_like(self._slots), 0
        else:
            entries = np.rec.fromarrays(
                [keys[misses], self._stored + offsets[:-1], np.diff(offsets)],
                self._slots.dtype,
            )
            self._slots.put(slots[misses], entries)
            self._store[self._stored : self._stored + len(ids)] = ids
            self._stored += len(ids)
        return _interleave(is_hit, cached_ids, to_list_array(ids, offsets))


def _cache_keys(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's fixed-width key (byte prefix and length), the key's hash, and whether the whole run fits."""
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    prefixes = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[
        offsets[:-1]
    ]
    keys = prefixes.view("<u8") & _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    hashes = reduce(lambda acc, chunk: mix64(acc + chunk), keys.T, np.uint64(0))
    return keys.view(f"V{_KEY_BYTES}").ravel(), hashes, lengths < _KEY_BYTES


def _interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)


def _run_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_whitespace = is_space(data)
    is_punctuation = (data >= ord("!")) & (data <= ord("/"))
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_whitespace[1:] & ~is_whitespace[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_ends + 1] = ~_IS_UNICODE_SPACE_SUFFIX[
        data[multibyte_ends - 1], data[multibyte_ends]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class _TokenizerBackend:
    """Wrapper around the `tokenizers` library that adds no special tokens and disables truncation and padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model_alone = Tokenizer(self._tokenizer.model)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_texts(self._tokenizer, pc.fill_null(texts, "").to_pylist())

    def encode_runs(self, runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        is_plain = np.asarray(pc.match_substring_regex(runs, _PLAIN_WORD))
        encoded_plain = self._encode_words(runs.filter(is_plain))
        encoded_other = self.encode(runs.filter(~is_plain))
        return flatten_lists(
            _interleave(
                is_plain, to_list_array(*encoded_plain), to_list_array(*encoded_other)
            )
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode lines of words directly with the BPE model, skipping pre-tokenization, which dominates the runtime."""
        data, offsets = flatten_bytes(words)
        byte_level_text = (
            BYTE_TO_UNICODE.take(np.insert(data, offsets[1:], _SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        line_starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_LINE].tolist()
        ids, _ = _encode_texts(
            self._model_alone,
            [
                byte_level_text[start:end]
                for start, end in pairwise([*line_starts, None])
            ],
        )
        separator_indices = np.flatnonzero(
            ids == self._model_alone.token_to_id(chr(_SEPARATOR))
        )
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
        list(map(len, ids))
    )


@lru_cache(maxsize=1)
def library_encoder(file: TokenizerFile) -> Encoder:
    """Return an encoder whose output matches the `tokenizers` library. Each worker caches it across tasks."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    backend = _TokenizerBackend(file.content.value)
    if supports_run_splitting(json.loads(file.content.value)):
        return CachedRunEncoder(backend.encode_runs)
    return backend.encode


def encode_with_eos(
    file: TokenizerFile, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each text with `library_encoder` and append `end_id`, returning a ragged array of `ID_TYPE`."""
    ids, offsets = library_encoder(file)(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
