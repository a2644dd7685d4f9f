"""Model-based quality filtering that scores each document with a byte-level convolutional network."""

import pyarrow as pa
from pyspark.sql import DataFrame

from ranklake.llm.byte_network import ByteNetwork, train_network
from ranklake.llm.training import (
    THRESHOLD,
    sample_labelled_documents,
    build_score_column,
    with_scores,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 32 * 2**20,
    steps: int = 400,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train on a sample of documents labelled good (1) or bad (0), limited by `max_documents` and `max_bytes`.

    Training is deterministic regardless of partitioning. With no labels the model scores every text 0.5,
    and with labels from only one class it is biased towards that class.
    """
    return train_network(
        *sample_labelled_documents(docs, labels, max_documents, max_bytes),
        steps,
        learning_rate,
        seed
    )


def score_quality(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add or replace the columns `score` (the probability that the full text is good) and `predicted`.

    Each row is scored on its `text` alone, without a shuffle. Null text is treated as an empty string.
    """
    return with_scores(
        docs, build_score_column(docs, model, _score_texts, "score double")
    )


def filter_by_quality_score(
    docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with all columns unchanged."""
    return docs.filter(
        build_score_column(docs, model, _score_texts, "score double")["score"]
        >= threshold
    )


def _score_texts(model: ByteNetwork, texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(model.probabilities(texts))], ["score"])
