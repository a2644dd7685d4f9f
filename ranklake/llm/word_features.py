"""Word tokenization with character offsets and hashed word and prefix features."""

from dataclasses import dataclass
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ranklake.llm.arrays import lengths_to_offsets, mix64, text_slices

PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 10, 12)
_HASH_BASE = 0x9E3779B97F4A7C15
# Letters, digits and marks lie in the first four planes of Unicode.
_CODE_POINTS = 4 * 2**16


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. A word is a run of letters, digits and marks, compared in lowercase.

    `tokens` and `offsets` form a ragged array of each text's words, stored as row indices into `stems`.
    `starts` and `ends` are the token positions in code points. Each row of `stems` holds the hash of a word
    followed by one prefix hash per entry in `PREFIX_LENGTHS`, or 0 where the word is too short.
    """

    stems: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        # Arrow lowercases code points one-to-one, so positions remain valid for the original text.
        lowercased = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
        code_points = np.frombuffer(
            f" {' '.join(lowercased)} ".encode("utf-32-le"), "<u4"
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in lowercased)])
        is_word_char = _word_character_mask().take(code_points, mode="clip")
        starts, ends = (
            (np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1).reshape(-1, 2).T
        )
        hasher = _RollingHash(code_points)
        encoded = pc.dictionary_encode(pa.array(hasher.of(starts, ends)))
        tokens = encoded.indices.to_numpy()

        occurrence_indices = np.empty(len(encoded.dictionary), np.int64)
        occurrence_indices[tokens] = np.arange(len(tokens))
        start = starts[occurrence_indices]
        end = ends[occurrence_indices]
        prefix_hashes = [
            hasher.of(start, np.where(start + n <= end, start + n, start))
            for n in PREFIX_LENGTHS
        ]
        stems = mix64(np.column_stack([~encoded.dictionary.to_numpy(), *prefix_hashes]))
        offsets = np.searchsorted(starts, text_starts)
        shift = np.repeat(text_starts[:-1], np.diff(offsets))
        return cls(stems, tokens, offsets, starts - shift, ends - shift)

    @classmethod
    def of_many(cls, texts: pa.Array) -> "Words":
        """Tokenize like `of`, but in chunks, for inputs too large to process at once."""
        chunks = [cls.of(texts[text_slice]) for text_slice in text_slices(texts)] or [
            cls.of(texts)
        ]
        stems = np.concatenate([chunk.stems for chunk in chunks])
        _, unique_indices, inverse_indices = np.unique(
            stems[:, 0], return_index=True, return_inverse=True
        )
        stem_offsets = lengths_to_offsets([len(chunk.stems) for chunk in chunks])
        return cls(
            stems[unique_indices],
            np.concatenate(
                [
                    inverse_indices[offset + chunk.tokens]
                    for offset, chunk in zip(stem_offsets, chunks)
                ]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(chunk.offsets) for chunk in chunks])
            ),
            np.concatenate([chunk.starts for chunk in chunks]),
            np.concatenate([chunk.ends for chunk in chunks]),
        )

    def by_text(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce per-token values to one value per text. Texts without words get 0."""
        reduced = np.zeros(len(self.offsets) - 1, values.dtype)
        has_words = np.diff(self.offsets) > 0
        reduced[has_words] = operation.reduceat(values, self.offsets[:-1][has_words])
        return reduced


class _RollingHash:
    """Polynomial hash of arbitrary text spans, computed from prefix sums. An empty span hashes to 0."""

    def __init__(self, code_points: np.ndarray) -> None:
        self._sums = np.cumsum(
            code_points * np.cumprod(np.full(len(code_points), _HASH_BASE, np.uint64))
        )
        self._unshift = np.cumprod(
            np.full(len(code_points), pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends - 1] - self._sums[starts - 1]) * self._unshift[starts]


@cache
def _word_character_mask() -> np.ndarray:
    return np.array(
        [category(chr(code_point))[0] in "LMN" for code_point in range(_CODE_POINTS)]
    )
