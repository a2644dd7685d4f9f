"""Pipeline that turns a documents table into a sequence packing plan for training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. The first three stages filter rows and leave all columns unchanged. Every stage returns
an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklake.llm.near_duplicates import drop_near_duplicates
from ranklake.llm.quality_classifier import fit_quality_model, filter_by_quality_score
from ranklake.llm.quality_rules import fit_reference_table, filter_by_quality_rules
from ranklake.llm.queries import packing_plan, training_labels
from ranklake.sources.scratch import create_scratch_folder, materialize
from ranklake.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or match no language in `docs`. Duplicates get the same result."""
    return filter_by_quality_rules(docs, fit_reference_table(docs))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with a quality score below 0.5. Null text is treated as empty; duplicates get the same result.

    The model is trained on labelled rows from the full documents table, since few low-quality rows pass the rules.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"),
        training_labels(spark, sf_dir, "quality"),
    )
    return filter_by_quality_score(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of documents linked by 80% similarity on five-word shingles.

    Texts with no words are all kept. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Chunk and pack rows into 1024-token sequences and return each chunk's position. Null text counts as empty."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to shared storage."""
    scratch_dir = create_scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), str(scratch_dir / name))
    return docs
