"""Predefined queries that run the corpus operators on a folder of input tables. Each takes `(spark, data_dir)`.

The tokenizer is `byte_bpe_50k.json` in the TOKENIZER_DIR folder. Queries that write files do so on
shared scratch space, and return what they read back.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, sha2, size, to_json

from ranklake.llm import bpe, packing, quality_rules, token_files, warc
from ranklake.llm.minhash import MinHash
from ranklake.llm.near_duplicates import find_near_duplicates
from ranklake.llm.neighbours import nearest_neighbours
from ranklake.llm.quality_classifier import fit_quality_model, score_quality
from ranklake.llm.tokenization import tokenizer_path
from ranklake.llm.toxicity import fit_toxicity_model, score_toxicity
from ranklake.sources.scratch import create_scratch_folder
from ranklake.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2
# For each label column: the number of folds, and the fold held out from training.
_HELD_OUT_FOLDS = {"toxic": (5, 0), "quality": (3, 1)}


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and list its toxic spans. A fifth is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, data_dir, "toxic"))
    )
    return scored.select(
        "doc_id",
        _is_held_out("toxic"),
        "score",
        "predicted",
        to_json("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics, and whether it passes the length, repetition and language checks."""
    docs = read_table(spark, data_dir, "documents")
    references = quality_rules.fit_reference_table(docs)
    return quality_rules.evaluate_quality_rules(
        docs.select("doc_id", "text", "lang"), references
    ).drop("text", "lang")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, transitively linking documents that share 80 percent of their four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, and return each piece's sequence assignment."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive with deduplicated payloads, and read back the record metadata."""
    archive_path = str(create_scratch_folder(spark, "archive"))
    index = warc.write_archive(read_table(spark, data_dir, "pages"), archive_path)
    records = warc.read_records(index, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def store_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as range-coded token files, read them back, and return each document's location and checksum."""
    folder = str(create_scratch_folder(spark, "tokens"))
    index = token_files.write_token_files(
        read_table(spark, data_dir, "documents"), folder, tokenizer_path(), END_ID
    )
    return _with_checksum(token_files.read_token_files(index, folder))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, find the 20 others with the largest inner products."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % 20 == 0), embeddings, k=20
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A third is held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, training_labels(spark, data_dir, "quality"))
    )
    return scored.select("doc_id", _is_held_out("quality"), "score", "predicted")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), tokenizer_path()
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read `doc_id` and `label_col` (as `label`) from the labels table, excluding the held-out fold."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label_col))
        .select("doc_id", col(label_col).alias("label"))
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Split `docs` into pieces and assign them to sequences, with a checksum of each piece's token ids."""
    pieces = packing.split_into_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, END_ID)
    return packing.assign_sequences(_with_checksum(pieces), SEQUENCE_TOKENS)


def _is_held_out(label_col: str) -> Column:
    n_folds, held_out_fold = _HELD_OUT_FOLDS[label_col]
    return (crc32(col("doc_id").cast("string")) % n_folds == held_out_fold).alias(
        "held_out"
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
