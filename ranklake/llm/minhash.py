"""Shingling, b-bit MinHash sketches, and near-duplicate clustering within a bounded group of documents.

Only the lowest two bits of each minimum are kept, packed into 64-bit words. Unrelated minima collide in those bits
with probability 1/4, which the estimate corrects for (Li and König, "b-Bit Minwise Hashing", 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ranklake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    is_space,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    batch_slices,
)

_BITS_PER_HASH = 2
_COLLISION_PROBABILITY = 1 / 2**_BITS_PER_HASH
_LOW_BITS_MASK = np.uint64(0x5555555555555555)
_SHINGLES_PER_PASS = 2**16
_SHINGLES_PER_CHECK = 2**21
# A candidate pair is pruned only if its estimate is this many standard deviations below the threshold.
_MARGIN_STDDEVS = 5.5

ShingleSets = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose shingles of `shingle_words` words have a Jaccard similarity of at least `percent`%.

    With the defaults, the probability that a pair shares no LSH band is about 3e-6 exactly at the threshold, and
    7e-9 at 85% similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "sizes must be positive, and the threshold between 1 and 100 percent"
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles as sorted 64-bit hashes, in a ragged array.

        Texts are split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than `shingle_words`
        words yields one shingle; a text that is null or has no words yields none.
        """
        words, offsets = _word_hashes(texts)
        word_counts = np.diff(offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        starts = concat_ranges(offsets[:-1], shingle_counts)
        lengths = np.repeat(word_counts, shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for position, factor in enumerate(_odd_constants(self.shingle_words)):
            shingles += (
                words.take(starts + position, mode="clip")
                * factor
                * (position < lengths)
            )
        shingles = mix64(shingles)
        shingle_offsets = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(shingle_offsets.tolist()):
            shingles[start:end].sort()
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[shingle_offsets] = True
        return shingles[is_first[:-1]], lengths_to_offsets(is_first)[shingle_offsets]

    def sketch(self, sets: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the LSH band keys and the packed signature of each set."""
        minima = self._minima(*sets)
        weighted = (minima.astype(np.uint64) + np.uint64(1)) * _odd_constants(
            self.hashes
        )
        keys = (
            weighted.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)
        )
        low_bits = np.pad(
            minima & (2**_BITS_PER_HASH - 1),
            ((0, 0), (0, -self.hashes % (64 // _BITS_PER_HASH))),
        ).astype(np.uint64)
        shifted = low_bits.reshape(len(minima), -1, 64 // _BITS_PER_HASH) << np.arange(
            0, 64, _BITS_PER_HASH, dtype=np.uint64
        )
        return keys, np.bitwise_or.reduce(shifted, axis=2)

    def estimate(
        self, signature: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity between a packed signature and each of `other_signatures`."""
        diff_bits = other_signatures ^ signature
        mismatches = np.bitwise_count(
            (diff_bits | diff_bits >> np.uint64(1)) & _LOW_BITS_MASK
        ).sum(axis=-1)
        return (1 - mismatches / self.hashes - _COLLISION_PROBABILITY) / (
            1 - _COLLISION_PROBABILITY
        )

    def connect(
        self,
        sets: ShingleSets,
        keys: np.ndarray,
        signatures: np.ndarray,
        labels: np.ndarray,
        left_size: int = 0,
    ) -> np.ndarray:
        """Assign each connected component of matches its minimum label. Equal `labels` count as already connected.

        A pair must share a band and pass the similarity estimate, and is then verified on the full sets. If
        `left_size` is set, only pairs between the first `left_size` documents and the rest are compared.
        """
        threshold = self.percent / 100
        sizes = np.diff(sets[1])
        labels = labels.copy()
        match_prob = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * threshold
        min_estimate = threshold - _MARGIN_STDDEVS * math.sqrt(
            match_prob * (1 - match_prob) / self.hashes
        ) / (1 - _COLLISION_PROBABILITY)
        intersection_counter = _IntersectionCounter(*sets)
        for doc in range(max(left_size, 1), len(labels)):
            candidates = np.flatnonzero(labels[: left_size or doc] != labels[doc])
            candidates = candidates[(keys[candidates] == keys[doc]).any(axis=1)]
            estimates = self.estimate(signatures[doc], signatures[candidates])
            candidates = candidates[
                np.argsort(-estimates)[: np.count_nonzero(estimates >= min_estimate)]
            ]
            # Verify the most similar candidates first, since one match lets us skip all others with the same label.
            batch_size = 4
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
                intersection_sizes = intersection_counter.between(doc, batch)
                matches = batch[
                    100 * intersection_sizes
                    >= self.percent * (sizes[doc] + sizes[batch] - intersection_sizes)
                ]
                if len(matches):
                    merged_labels = labels[np.append(matches, doc)]
                    labels[np.isin(labels, merged_labels, kind="sort")] = (
                        merged_labels.min()
                    )
                    candidates = candidates[labels[candidates] != labels[doc]]
        return labels

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each 32-bit permutation `a * x + b`, rehashed with `mix64`."""
        is_nonempty = np.diff(offsets) > 0
        offsets = np.append(offsets[:-1][is_nonempty], offsets[-1])
        raw_minima = np.empty((self.hashes, is_nonempty.sum()), np.uint32)
        permutations = (
            _odd_constants(self.hashes).astype("<u8").view("<u4").reshape(-1, 2)
        )
        for batch in batch_slices(offsets, _SHINGLES_PER_PASS):
            values = shingles[offsets[batch.start] : offsets[batch.stop]].astype(
                np.uint32
            )
            starts = offsets[batch] - offsets[batch.start]
            permuted = np.empty_like(values)
            for row, (factor, shift) in zip(raw_minima, permutations):
                np.add(np.multiply(values, factor, out=permuted), shift, out=permuted)
                np.minimum.reduceat(permuted, starts, out=row[batch])
        minima = np.zeros((len(is_nonempty), self.hashes), np.uint32)
        minima[is_nonempty] = mix64(raw_minima.T.astype(np.uint64))
        return minima


class _IntersectionCounter:
    """Computes exact intersection sizes between shingle sets."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        encoded = pc.dictionary_encode(pa.array(shingles))
        self._numbers = encoded.indices.to_numpy()
        self._offsets = offsets
        self._sets = pa.LargeListArray.from_arrays(offsets, encoded.indices)
        self._marks = np.zeros(len(encoded.dictionary), np.uint8)

    def between(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        shingle_ids = self._numbers[self._offsets[doc] : self._offsets[doc + 1]]
        self._marks[shingle_ids] = 1
        intersection_sizes = np.concatenate(list(self._count_marked(candidates)))
        self._marks[shingle_ids] = 0
        return intersection_sizes

    def _count_marked(self, candidates: np.ndarray) -> Iterator[np.ndarray]:
        offsets = lengths_to_offsets(
            self._offsets[candidates + 1] - self._offsets[candidates]
        )
        for batch in batch_slices(offsets, _SHINGLES_PER_CHECK):
            is_shared = self._marks.take(
                self._sets.take(candidates[batch]).values.to_numpy()
            )
            yield np.add.reduceat(
                is_shared, offsets[batch] - offsets[batch.start], dtype=np.int64
            )


def set_digests(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Return a 128-bit fingerprint of each shingle set."""
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _odd_constants(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    is_nonspace = ~is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_nonspace[1:] != is_nonspace[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_nonspace[boundaries[:-1]]
    words = pc.dictionary_encode(to_binary_array(data, boundaries).filter(is_word))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[words.indices.to_numpy()], np.searchsorted(
        boundaries[:-1][is_word], offsets
    )
