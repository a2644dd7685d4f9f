"""Detect toxic spans with a conditional random field (CRF) and use them to score documents.

The CRF trains on token-level labels, which `ranklake.llm.token_labels` derives when only document-level labels
are available. Its forward-backward marginals determine the spans and are aggregated into a document score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ranklake.llm.arrays import to_list_array
from ranklake.llm.crf import LinearChainCRF, train_crf
from ranklake.llm.token_labels import label_tokens
from ranklake.llm.training import (
    sample_labelled_documents,
    build_score_column,
    sigmoid,
    with_scores,
)
from ranklake.llm.word_features import Words

_NUM_BUCKETS = 2**21
_SCORE_SCHEMA = (
    "score double, spans array<struct<start:int, end:int, probability:double>>"
)
# Under the prior, a text with one definitely toxic word scores 0.5. The length coefficient is regularized most
# strongly towards zero, so that a long text does not dilute toxic content.
_CALIBRATION_PRIOR_MEAN = np.array([0.0, 3.0, 0.0])
_CALIBRATION_PRIOR_PRECISION = np.diag([1.0, 1.0, 20.0])
_TYPICAL_WORD_COUNT = 300


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the calibration weights (`scale`) that map aggregated marginals and text length to log-odds."""

    tagger: LinearChainCRF
    scale: np.ndarray


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3000,
    max_bytes: int = 6 * 2**20,
) -> ToxicityModel:
    """Train on a sample of documents labelled toxic (1) or clean (0), capped by `max_documents` and `max_bytes`.

    If no word distinguishes the toxic documents, or either class is missing, the model flags nothing as toxic.
    """
    texts, doc_labels = sample_labelled_documents(
        docs, labels, max_documents, max_bytes
    )
    words = Words.of_many(texts)
    return fit_from_token_tags(words, label_tokens(words, doc_labels))


def fit_from_token_tags(words: Words, tags: np.ndarray) -> ToxicityModel:
    """Train on texts whose toxic tokens are marked in `tags`. A text is toxic if any of its tokens is tagged."""
    features = _hashed_features(words)
    tagger = train_crf(features, words.tokens, words.offsets, tags, _NUM_BUCKETS)
    doc_features = _calibration_features(
        words, tagger.marginals(features, words.tokens, words.offsets)[0]
    )
    is_toxic = words.by_text(np.logical_or, tags)
    weights = _CALIBRATION_PRIOR_MEAN.copy()
    # Fit a logistic regression regularized towards the prior. Using an upper bound on the Hessian avoids overshooting.
    inv_hessian_bound = np.linalg.inv(
        doc_features.T @ doc_features / 4 + _CALIBRATION_PRIOR_PRECISION
    )
    for _ in range(500):
        weights -= inv_hessian_bound @ (
            doc_features.T @ (sigmoid(doc_features @ weights) - is_toxic)
            + _CALIBRATION_PRIOR_PRECISION @ (weights - _CALIBRATION_PRIOR_MEAN)
        )
    return ToxicityModel(tagger, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score`, `spans` and `predicted` columns, without a shuffle.

    `score` is the probability that the whole text is toxic; null texts and texts with no words score 0. A span is
    a sequence of consecutive words that each have a toxicity probability of at least 0.5. It has zero-based `start`
    and exclusive `end` offsets in code points, and the maximum `probability` of its words.
    """
    return with_scores(docs, build_score_column(docs, model, tag_texts, _SCORE_SCHEMA))


def tag_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    """Return the `score` and `spans` of each text as a struct array."""
    words = Words.of(texts)
    marginals, _ = model.tagger.marginals(
        _hashed_features(words), words.tokens, words.offsets
    )
    scores = sigmoid(_calibration_features(words, marginals) @ model.scale) * (
        np.diff(words.offsets) > 0
    )
    return pa.StructArray.from_arrays(
        [pa.array(scores), _extract_spans(words, marginals)], ["score", "spans"]
    )


def _hashed_features(words: Words) -> np.ndarray:
    return (words.stems & np.uint64(_NUM_BUCKETS - 1)).astype(np.int64)


def _calibration_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    # Square the marginals so that many small probabilities in a long text do not add up to a toxic word.
    soft_toxic_counts = words.by_text(np.add, marginals**2)
    log_length = np.log(0.5 + np.diff(words.offsets) / (2 * _TYPICAL_WORD_COUNT))
    return np.column_stack(
        [np.ones(len(log_length)), np.log(0.1 + 0.9 * soft_toxic_counts), log_length]
    )


def _extract_spans(words: Words, marginals: np.ndarray) -> pa.Array:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    doc_indices = np.searchsorted(words.offsets, toxic_indices, "right") - 1
    span_starts = np.flatnonzero(np.diff(toxic_indices + doc_indices, prepend=-2) > 1)
    span_ends = np.append(span_starts, len(toxic_indices))[1:] - 1
    fields = {
        "start": pa.array(words.starts[toxic_indices[span_starts]], pa.int32()),
        "end": pa.array(words.ends[toxic_indices[span_ends]], pa.int32()),
        "probability": pa.array(
            np.minimum(np.maximum.reduceat(marginals[toxic_indices], span_starts), 1.0)
        ),
    }
    spans = pa.StructArray.from_arrays(fields.values(), list(fields))
    return to_list_array(
        spans, np.searchsorted(doc_indices[span_starts], np.arange(len(words.offsets)))
    )
