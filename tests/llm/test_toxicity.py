"""Tests for the toxicity tagger. All insults are synthetic."""

import json
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from ranklake.llm import queries
from ranklake.llm.crf import forward_backward
from ranklake.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, labels, prose, with_columns
from tests.support import table

INSULTS = ["zwerk", "quaxing yobble", "vexhead"]


def abusive(seed):
    return (
        f"{prose(seed, 40)} {INSULTS[seed % 3]} {prose(-seed, 40)} {INSULTS[seed % 2]}"
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *map(abusive, range(1, 41)),
        *(prose(seed, 80) for seed in range(100, 260)),
        None,
    ]
    return fit_toxicity_model(
        documents(spark, texts), labels(spark, [1] * 40 + [0] * 159 + [None, 1])
    )


@pytest.mark.parametrize("copies", [1, 150])
def test_crf_marginals_match_brute_force_enumeration(copies):
    rng = np.random.default_rng(0)
    odds = np.append(np.exp(rng.normal(0, 2, 6)), 0)
    transitions = np.exp(rng.normal(0, 2, (2, 2)))
    token_weights = np.zeros(7)
    pair_weights = np.zeros((2, 2))
    total_weight = 0
    for tags in product([0, 1], repeat=7):
        tag_pairs = list(pairwise((0, *tags)))
        weight = np.prod([transitions[pair] for pair in tag_pairs]) * np.prod(
            odds**tags
        )
        token_weights = token_weights + weight * np.array(tags)
        total_weight = total_weight + weight
        np.add.at(pair_weights, tuple(zip(*tag_pairs)), weight)
    marginals, transition_counts = forward_backward(np.tile(odds, copies), transitions)
    assert marginals == pytest.approx(np.tile(token_weights / total_weight, copies))
    assert transition_counts == pytest.approx(copies * pair_weights / total_weight)


def test_per_class_recall_on_held_out_sample_documents(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert len(result) == len(table(sample_dir, "documents"))
    for doc_id, row in result.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.5)
            and isinstance(json.loads(row.spans), list)
        )
    labelled_rows = [
        (label["toxic"], result[label["doc_id"]])
        for label in table(sample_dir, "labels")
    ]
    for target_class, min_recall in ((0, 0.97), (1, 0.8)):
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


def test_spans_match_character_offsets_of_toxic_words(spark, model):
    texts = [
        "ZWERK",
        "Vexhead, İ 😀 dijo «quaxing yobble» and that is a zwerk",
        prose(999),
    ]
    rows = score_toxicity(documents(spark, texts), model).collect()
    assert [
        [row.text[span.start : span.end] for span in row.spans] for row in rows
    ] == [
        ["ZWERK"],
        ["Vexhead", "quaxing yobble", "zwerk"],
        [],
    ]
    assert [row.predicted for row in rows[1:]] == [1, 0]


def test_flags_toxicity_at_end_of_long_text_but_not_clean_long_text(spark, model):
    long_text = prose(7, 5000) * 50
    clean, toxic = (
        score_toxicity(
            documents(spark, [long_text, f"{long_text} {abusive(3)}"]), model
        )
        .drop("text")
        .collect()
    )
    assert (clean.predicted, toxic.predicted) == (0, 1) and toxic.spans[0].start > len(
        long_text
    )


def test_handles_edge_cases_duplicates_empty_input_and_column_name_collisions(
    spark, model
):
    docs = with_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, *range(7)] * 2),
        "score",
        "spans",
        "predicted",
        "label",
    )
    untrained_model = fit_toxicity_model(docs.limit(0), labels(spark, []))
    single_class_model = fit_toxicity_model(docs, labels(spark, [1] * 7))
    for tagger in (model, untrained_model, single_class_model):
        rows = score_toxicity(docs, tagger).collect()
        assert [(row.predicted, row.spans, row.label) for row in rows] == [
            (0, [], "theirs")
        ] * 16
        assert [row.score for row in rows[:3]] == [0, 0, 0]
    assert score_toxicity(docs.limit(0), model).collect() == []
