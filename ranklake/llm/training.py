"""Shared text classifier utilities: bounded sampling of labelled documents, an optimizer, and score columns."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from ranklake.llm.expressions import with_struct_fields
from ranklake.llm.tasks import make_text_udf
from ranklake.sources.tables import create_small_dataframe

THRESHOLD = 0.5

Model = TypeVar("Model")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Return a stratified sample of full texts and their labels, in an order that depends only on document ids.

    `labels` has `doc_id` and a `label` of 0 or 1. Each class is sampled by id hash and gets up to half of
    `max_documents` and `max_bytes`. Empty texts, null ids and other label values are dropped. Rows are
    deduplicated by id, resolving conflicts with the maximum label and the maximum text.
    """
    size = octet_length("text")
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    doc_sizes = (
        docs.filter(size > 0)
        .groupBy("doc_id")
        .agg(F.max(size).alias("size"))
        .join(valid_labels, "doc_id")
    )
    candidates = doc_sizes.select(
        xxhash64("doc_id").alias("draw"), col("doc_id").cast("long"), "label", "size"
    )
    negatives, positives = (
        candidates.filter(col("label") == label)
        .orderBy("draw")
        .limit(max_documents // 2)
        for label in (0, 1)
    )

    sampled_rows = []
    remaining_bytes = [max_bytes // 2] * 2
    for id_hash, doc_id, label, text_bytes in sorted(
        negatives.union(positives).collect()
    ):
        if text_bytes <= remaining_bytes[label]:
            remaining_bytes[label] -= text_bytes
            sampled_rows.append((id_hash, doc_id, label))
    sampled_ids = broadcast(
        create_small_dataframe(
            docs.sparkSession, sampled_rows, "draw long, doc_id long, label int"
        )
    )
    sampled_docs = docs.select("doc_id", "text").join(sampled_ids, "doc_id")
    texts = sampled_docs.groupBy("draw", "label").agg(F.max("text").alias("text"))
    sample = texts.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()


def build_score_column(
    docs: DataFrame,
    model: Model,
    score_fn: Callable[[Model, pa.Array], pa.Array],
    fields: str,
) -> Column:
    """Return a struct column of `fields`, computed by applying `score_fn(model, texts)` to the `text` column."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: score_fn(broadcast_model.value, texts),
        f"struct<{fields}>",
    )
    return score_udf(col("text").cast("string"))


def with_scores(docs: DataFrame, scores: Column) -> DataFrame:
    """Add the fields of `scores` and a `predicted` column, replacing any existing columns with the same names."""
    return with_struct_fields(docs, scores).withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * (first_moment / (1 - 0.9**self._steps))
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
