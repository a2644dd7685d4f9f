import pytest

import corpus_pipeline
from ranklake.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose, with_columns


def advert(seed):
    """Generate synthetic spam that passes the quality rules, so only the classifier can reject it."""
    return " ".join("wizz" * (len(word) > 5) + word for word in prose(seed).split())


GOOD = range(40)
ADVERTS = range(40, 60)
COPIES = range(60, 63)
TEXTS = [
    *map(prose, GOOD),
    *map(advert, ADVERTS),
    prose(0),
    prose(1) + " More.",
    prose(1).lower(),
]
TEXTS += [*map(junk, range(8)), *EDGE_CASE_TEXTS]


def write_tables(spark, folder, docs, quality_labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    create_small_dataframe(
        spark, list(enumerate(quality_labels)), "doc_id long, quality int"
    ).write.parquet(f"{folder}/labels.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_expected_documents_and_preserves_columns(spark, tmp_path):
    doc_ids = [*range(len(TEXTS)), 5, None, 500]
    docs = documents(spark, [*TEXTS, prose(5), prose(77), prose(78, 30_000)], doc_ids)
    docs = write_tables(
        spark,
        tmp_path,
        with_columns(docs, "kept", "score", "length"),
        [1] * 40 + [0] * 20,
    )
    expected = {
        "quality_rules": [*GOOD, *ADVERTS, *COPIES, 5, None, 500],
        "quality_classifier": [*GOOD, *COPIES, 5, None, 500],
        "near_dedup": [*GOOD, 500],
    }
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.columns == input_docs.columns and set(docs.collect()) <= set(
            input_docs.collect()
        )
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            expected[name], key=str
        )
    assert {row.doc_id for row in pack(spark, docs, str(tmp_path)).collect()} == {
        *GOOD,
        500,
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, documents(spark, []), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_sample_run_drops_low_quality_and_retains_most_high_quality_documents(
    spark, sample_dir
):
    packed = corpus_pipeline.run(spark, sample_dir).filter("piece = 0")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    retained_counts = dict(
        labels_df.join(packed, "doc_id").groupBy("quality").count().collect()
    )
    assert retained_counts.get(0, 0) == 0
    assert retained_counts[1] / labels_df.filter(
        "quality = 1"
    ).count() == pytest.approx(0.85, abs=0.1)
