import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from ranklake.llm import queries
from ranklake.llm.quality_rules import (
    QualityThresholds,
    fit_reference_table,
    fit_references,
    jensen_shannon,
    evaluate_quality_rules,
)
from ranklake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_columns,
)
from tests.support import get_executed_plan, table

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD = re.compile(r"[^ \t-\r]+")


def measured_by_hand(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return [
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    ]


@pytest.fixture(scope="module")
def references(spark):
    english_docs = documents(
        spark, [*map(prose, range(30)), *map(junk, range(8)), None]
    )
    return fit_references(
        english_docs.union(
            documents(spark, [prose(seed, lang="es") for seed in range(30)], lang="es")
        )
    )


def run_quality_rules(spark, texts, references, thresholds=QualityThresholds()):
    return sorted(
        evaluate_quality_rules(
            documents(spark, texts), references, thresholds
        ).collect()
    )


def generate_gibberish(seed, num_words=600):
    """Generate synthetic low-quality text with the characters of prose but none of its common words."""
    return " ".join(
        word
        for word in prose(seed, num_words).split()
        if word.lower().strip(".") not in COMMON_WORDS["en"]
    )


def generate_synthetic_prose(seed, language_id, num_words=400):
    """Generate prose in a synthetic language whose common words are unique to `language_id`."""
    suffix = chr(97 + language_id // 26) + chr(97 + language_id % 26)
    return " ".join(
        word + suffix * (word in COMMON_WORDS["en"])
        for word in prose(seed, num_words).split()
    )


def test_sample_metrics_are_exact_and_verdicts_match_labels(spark, sample_dir):
    result = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc in table(sample_dir, "documents"):
        assert [
            result[doc["doc_id"]][name] for name in METRIC_COLUMNS
        ] == measured_by_hand(doc["text"])
    eval_labels = [
        label
        for label in table(sample_dir, "labels")
        if not result[label["doc_id"]].base_failed
    ]
    assert sum(
        result[label["doc_id"]].kept == label["quality"] for label in eval_labels
    ) >= 0.99 * len(eval_labels)


def test_metrics_are_exact_for_edge_case_and_long_texts(spark, references):
    half_repeated = " ".join(
        [f"a{n}" for n in range(15)] * 2 + [f"b{n}" for n in range(30)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated[:-4],
        prose(1, 49),
        prose(1, 50),
        prose(2, 60_000),
        "x " * 60_000,
    ]
    rows = run_quality_rules(spark, texts, references)
    assert [[row[name] for name in METRIC_COLUMNS] for row in rows] == list(
        map(measured_by_hand, texts)
    )
    assert not any(row.kept for row in rows if row.base_failed)
    assert rows[0].nearest_language is None


def test_references_are_robust_to_low_quality_documents(references):
    english, spanish = references
    assert set(COMMON_WORDS["en"]) <= set(english.words) and set(
        COMMON_WORDS["es"]
    ) <= set(spanish.words)
    assert english.class_shares == pytest.approx(spanish.class_shares, abs=0.02)


def test_common_word_frequencies_are_exact_and_exclude_rare_words(spark):
    texts = [*map(prose, range(40)), "tie " * 30 + "equal " * 30]
    chinese_docs = documents(
        spark, [" ".join(f"字{number}" for number in range(3000))], lang="zh"
    )
    english, chinese = fit_references(
        documents(spark, texts).union(chinese_docs), common_words=40
    )

    counts = Counter(WORD.findall(" ".join(texts)))
    common_words = sorted(
        (word for word in counts if 2000 * counts[word] >= counts.total()),
        key=lambda word: (-counts[word], word),
    )
    assert english.words == common_words[:40]
    assert english.word_shares == [
        counts[word] / counts.total() for word in english.words
    ]
    assert (
        chinese.words == []
        and evaluate_quality_rules(chinese_docs, [english, chinese]).first().kept
    )


def test_accepts_prose_in_any_known_language_and_rejects_low_quality_text(
    spark, references
):
    rows = run_quality_rules(
        spark,
        [prose(100), prose(100, lang="es"), *map(junk, range(100, 103))],
        references,
    )
    assert [row.kept for row in rows] == [True, True, False, False, False]
    assert [row.nearest_language for row in rows[:2]] == ["en", "es"]
    assert not any(row.base_failed for row in rows)


def test_rejects_gibberish_when_fitted_with_a_few_null_language_rows(spark):
    noisy_texts = [
        f"{prose(seed, 100)} {generate_gibberish(seed + 10, 450)}"
        for seed in range(40, 44)
    ]
    fitted_references = fit_references(
        documents(spark, [*map(prose, range(30))]).union(
            documents(spark, noisy_texts, lang=None)
        )
    )
    assert (
        fitted_references[-1].language is None
        and sum(fitted_references[-1].word_shares) < 0.14
    )
    for lang in ("en", None):
        rows = sorted(
            evaluate_quality_rules(
                documents(spark, [prose(100), generate_gibberish(101)], lang=lang),
                fitted_references,
            ).collect()
        )
        assert [(row.base_failed, row.kept) for row in rows] == [
            (False, True),
            (False, False),
        ]


@pytest.mark.parametrize("lang", [None, "xx"])
def test_pooled_or_empty_vocabulary_reference_does_not_override_language_reference(
    spark, references, lang
):
    lenient_reference = replace(references[0], language=lang, words=[], word_shares=[])
    docs = documents(spark, [generate_gibberish(1)]).union(
        documents(spark, [generate_gibberish(1)], ids=[1], lang=lang)
    )
    assert [
        row.kept
        for row in sorted(
            evaluate_quality_rules(docs, [*references, lenient_reference]).collect()
        )
    ] == [False, True]


def test_histogram_checks_are_skipped_below_minimum_length(spark, references):
    thresholds = QualityThresholds(
        min_chars_for_classes=10_000, min_words_for_common_words=1000
    )
    assert run_quality_rules(spark, [junk(0)], references, thresholds)[0].kept


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon(lit(p), lit(q)) for p, q in pairs))
        .first()
    )
    assert list(distances) == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rare_and_missing_languages_share_a_reference(spark):
    docs = documents(spark, [prose(1), prose(2)]).union(
        documents(spark, [prose(3)], lang="es")
    )
    fitted_references = fit_references(
        docs.union(documents(spark, [prose(4)], lang=None)), min_words=400
    )
    assert [reference.language for reference in fitted_references] == ["en", None]


def test_each_long_tail_language_gets_its_own_reference(
    spark, tmp_path, many_partitions
):
    records = [
        (
            generate_synthetic_prose(3 * language_id + i, language_id),
            f"l{language_id:02}",
        )
        for language_id in range(70)
        for i in range(3)
    ]
    records += [(prose(seed, 2000, "es"), None) for seed in range(40)]
    docs = create_small_dataframe(
        spark,
        [(doc_id, *record) for doc_id, record in enumerate(records)],
        "doc_id long, text string, lang string",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.quality_verdicts(spark, str(tmp_path)).collect())
    assert sum(row.kept for row in rows) == len(records)
    assert [row.nearest_language for row in rows] == [lang for _, lang in records]


def test_low_resource_language_is_not_checked_against_pooled_vocabulary(spark):
    rare_language_docs = documents(
        spark, [generate_synthetic_prose(1, 1), junk(0)], lang="xx"
    )
    fitted_references = fit_references(
        rare_language_docs.union(
            documents(spark, [prose(seed, 2000, "es") for seed in range(20)], lang=None)
        )
    )
    assert [reference.language for reference in fitted_references] == [None]
    assert [
        row.kept
        for row in sorted(
            evaluate_quality_rules(rare_language_docs, fitted_references).collect()
        )
    ] == [True, False]


def test_reference_table_matches_list_results_without_shuffling_documents(spark):
    training_docs = documents(spark, [prose(1, 3000)]).union(
        documents(spark, [prose(1, 3000, "es")], lang="es")
    )
    texts = [prose(2), prose(2, lang="es"), generate_gibberish(2), junk(0), None]
    docs = documents(spark, texts).union(
        documents(spark, texts, ids=range(5, 10), lang=None)
    )
    result = evaluate_quality_rules(docs, fit_reference_table(training_docs))
    assert sorted(result.collect()) == sorted(
        evaluate_quality_rules(docs, fit_references(training_docs)).collect()
    )
    assert [row.kept for row in sorted(result.collect())] == [
        True,
        True,
        False,
        False,
        False,
    ] * 2
    assert not re.search("Python|Arrow|hashpartitioning", get_executed_plan(result))


def test_handles_empty_input_duplicates_and_column_name_collisions(spark):
    empty_docs = documents(spark, [])
    assert (
        fit_references(empty_docs) == []
        and evaluate_quality_rules(empty_docs, []).collect() == []
    )

    docs = with_columns(
        documents(spark, [prose(1)] * 3, ids=[1, 1, None]),
        "kept",
        "language",
        "word",
        "count",
        "a.b",
    )
    for references in ([], fit_references(docs)):
        rows = evaluate_quality_rules(docs, references).collect()
        assert [(row.kept, row.n_words, row["a.b"]) for row in rows] == [
            (True, 200, "theirs")
        ] * 3


def test_rule_evaluation_uses_no_python_udf_or_shuffle(spark, references):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(evaluate_quality_rules(documents(spark, ["a"]), references)),
    )
