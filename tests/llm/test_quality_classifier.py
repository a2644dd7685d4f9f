import zlib

import numpy as np
import pyarrow as pa
import pytest

from ranklake.llm import queries
from ranklake.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    chunk_starts,
)
from ranklake.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from ranklake.llm.training import sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    labels,
    prose,
    with_columns,
)
from tests.support import get_executed_plan, table


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(prose, range(60)), *map(junk, range(40))])
    return fit_quality_model(docs, labels(spark, [1] * 60 + [0] * 40), steps=100)


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(result) == len(table(sample_dir, "documents"))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    labelled_rows = [
        (label["quality"], result[label["doc_id"]])
        for label in table(sample_dir, "labels")
    ]
    for target_class, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == target_class
                    for label, row in labelled_rows
                    if label == target_class and row.held_out
                ]
            )
            >= min_recall
        )
    training_labels = queries.training_labels(spark, sample_dir, "quality").collect()
    assert training_labels and not any(
        result[label.doc_id].held_out for label in training_labels
    )


def test_gradients_equal_finite_differences():
    rng = np.random.default_rng(0)
    layers = vars(ByteNetwork.untrained(rng)).values()
    network = ByteNetwork(*(rng.normal(0, 0.2, layer.shape) for layer in layers))
    texts = [prose(seed)[:CHUNK_BYTES] for seed in range(4)]
    targets = np.array([1, 0, 1, 0])
    gradients = network.gradients(
        np.array([list(text.encode()) for text in texts]), targets
    )

    def compute_perturbed_loss(layer, delta):
        layer += delta
        scores = network.probabilities(pa.array(texts))
        layer -= delta
        return -np.mean(np.log(np.where(targets, scores, 1 - scores)))

    for layer, gradient in zip(vars(network).values(), gradients):
        delta = rng.normal(0, 1e-8, layer.shape)
        assert compute_perturbed_loss(layer, delta) - compute_perturbed_loss(
            layer, -delta
        ) == pytest.approx(2 * np.sum(gradient * delta), rel=1e-3)


def test_overlapping_chunks_cover_every_filter_window():
    sizes = np.array([0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 100_000])
    text_indices, starts = chunk_starts(sizes)
    for i, size in enumerate(sizes):
        offsets = starts[text_indices == i]
        assert offsets[0] == 0 and offsets[-1] + CHUNK_BYTES == max(size, CHUNK_BYTES)
        assert np.all(np.diff(offsets) <= CHUNK_BYTES - FILTER_BYTES)


def test_long_text_is_scored_without_truncation(spark, model):
    texts = [
        prose(500, 2000) * 100,
        prose(500, 2000) + junk(500, 2000) * 100,
        *map(junk, range(500, 504)),
    ]
    filtered = filter_by_quality_score(
        with_columns(documents(spark, texts), "score"), model
    )
    assert [(row.doc_id, row.score) for row in filtered.collect()] == [(0, "theirs")]
    assert get_executed_plan(filtered).count("ArrowEvalPython") == 1


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs = with_columns(
        documents(spark, [prose(seed, 20) for seed in range(100)]),
        "label",
        "size",
        "draw",
    )
    labels_df = labels(spark, [0] * 10 + [1] * 90)
    texts, sampled_labels = sample_labelled_documents(
        docs, labels_df, max_documents=30, max_bytes=10**6
    )
    assert np.bincount(sampled_labels).tolist() == [10, 15]
    assert (
        texts
        == sample_labelled_documents(
            docs.union(docs).repartition(7), labels_df.union(labels_df), 30, 10**6
        )[0]
    )
    assert (
        0
        < sum(
            map(
                len, sample_labelled_documents(docs, labels_df, 30, 1000)[0].to_pylist()
            )
        )
        <= 1000
    )


def test_handles_edge_cases_duplicates_empty_input_and_column_name_collisions(
    spark, model
):
    docs = with_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2),
        "score",
        "predicted",
    )
    scores = [row.score for row in score_quality(docs, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[:8] == pytest.approx(
        scores[8:], abs=1e-5
    )
    assert score_quality(docs.limit(0), model).collect() == []
    assert {
        row.score
        for row in score_quality(
            docs, fit_quality_model(docs, labels(spark, []))
        ).collect()
    } == {0.5}
    assert (
        filter_by_quality_score(
            docs, fit_quality_model(docs, labels(spark, [1] * 7))
        ).count()
        == 16
    )
