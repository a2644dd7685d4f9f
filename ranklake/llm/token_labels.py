"""Derive token-level labels from document-level labels."""

import math

import numpy as np

from ranklake.llm.arrays import mix64
from ranklake.llm.word_features import Words

_MIN_RATE_RATIO = 12.0
_MIN_DOCUMENTS = 2


def label_tokens(words: Words, labels: np.ndarray) -> np.ndarray:
    """Tag the tokens in positive documents (label 1) that explain the document's label.

    A word or prefix qualifies if it occurs mostly in positive documents, at many times its rate in negative ones,
    and the difference is significant after multiple-testing correction. The search repeats on documents that are
    still unexplained, which surfaces words from less common languages. Near-duplicates share a total weight of 1.
    """
    doc_indices = np.repeat(np.arange(len(labels)), np.diff(words.offsets))
    stems, stem_indices = np.unique(words.stems, return_inverse=True)
    pairs = np.sort(doc_indices * len(words.stems) + words.tokens)
    pair_docs, pair_words = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], max(len(words.stems), 1)
    )
    doc_weights = _near_duplicate_weights(words)

    def count_stem_occurrences(doc_mask: np.ndarray) -> tuple[np.ndarray, float]:
        word_counts = np.bincount(
            pair_words, (doc_weights * doc_mask)[pair_docs], len(words.stems)
        )
        return (
            np.bincount(
                stem_indices.ravel(), np.repeat(word_counts, words.stems.shape[1])
            ),
            word_counts.sum(),
        )

    def count_docs_per_stem(doc_mask: np.ndarray) -> np.ndarray:
        pair_mask = doc_mask[pair_docs]
        doc_stem_keys = np.sort(
            pair_docs[pair_mask, None] * len(stems)
            + stem_indices[pair_words[pair_mask]],
            axis=None,
        )
        key_docs, key_stems = np.divmod(
            doc_stem_keys[np.diff(doc_stem_keys, prepend=-1) > 0], len(stems)
        )
        return np.bincount(key_stems, doc_weights[key_docs], len(stems))

    tags = np.zeros(len(doc_indices), bool)
    is_unexplained = (labels == 1) & (np.diff(words.offsets) > 0)
    neg_counts, neg_total = count_stem_occurrences(labels == 0)
    while is_unexplained.any() and neg_total:
        is_candidate = (stems != 0) & (
            count_docs_per_stem(is_unexplained).round(6) >= _MIN_DOCUMENTS
        )
        is_significant = is_candidate & _likelihood_ratio_test(
            *count_stem_occurrences(is_unexplained),
            neg_counts,
            neg_total,
            is_candidate.sum()
        )
        if not is_significant.any():
            break
        tags |= (
            is_significant[stem_indices].any(axis=1)[words.tokens]
            & (labels == 1)[doc_indices]
        )
        is_unexplained &= ~words.by_text(np.logical_or, tags)
    return tags


def _near_duplicate_weights(words: Words) -> np.ndarray:
    """Weight each text by 1 / the number of texts with its word-trigram MinHash, which near-duplicates usually share."""
    hashes = words.stems[words.tokens, 0]
    trigram_hashes = mix64(hashes + 3 * np.roll(hashes, 1) + 5 * np.roll(hashes, 2))
    _, group_ids, group_sizes = np.unique(
        words.by_text(np.minimum, trigram_hashes),
        return_inverse=True,
        return_counts=True,
    )
    return 1 / group_sizes[group_ids]


def _likelihood_ratio_test(
    pos_counts: np.ndarray,
    pos_total: float,
    neg_counts: np.ndarray,
    neg_total: float,
    num_tests: int,
) -> np.ndarray:
    """Flag counts overrepresented in the positive class, using a likelihood-ratio test corrected for multiple testing."""
    pos_fraction = pos_total / (pos_total + neg_total)
    pooled_counts = np.maximum(pos_counts + neg_counts, 1e-9)
    log_likelihood_ratio = pos_counts * np.log(
        np.maximum(pos_counts, 1e-9) / (pooled_counts * pos_fraction)
    )
    log_likelihood_ratio += neg_counts * np.log(
        np.maximum(neg_counts, 1e-9) / (pooled_counts * (1 - pos_fraction))
    )
    is_overrepresented = (pos_counts > neg_counts) & (
        pos_counts / pos_total >= _MIN_RATE_RATIO * neg_counts / neg_total
    )
    return is_overrepresented & (log_likelihood_ratio > math.log(1 + num_tests))
