"""Streaming deduplication of records and file contents.

The state holds a 32-byte digest per distinct input. There is no watermark, because a duplicate can arrive at any time.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from ranklake.functions.dates import day_of
from ranklake.functions.encoding import digest
from ranklake.plans.publishing import read_load_reports, stage_files
from ranklake.schema import DATE
from ranklake.sources.lake import Lake
from ranklake.sources.scratch import cached, materialize
from ranklake.sources.zones import read_folder, append_landing_records
from ranklake.streaming.runner import EVERY_MINUTE, Trigger, append_batches

UNIQUE_RECORDS = "unique_records"
_FILE_ARRIVALS = "file_arrivals"


def deduplicate_stream(stream: DataFrame, *key_columns: Column) -> DataFrame:
    """Keep one row per distinct combination of the string `key_columns`, across all micro-batches."""

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = batch["_digest"]
            yield batch.take(pc.index_in(pc.unique(digests), digests))

    # Streaming deduplication has no map-side aggregation, so all duplicates of a hot key would be shuffled
    # to one task. Deduplicating within each Arrow batch first reduces that skew.
    keyed_df = stream.withColumn("_digest", digest(*key_columns))
    return (
        keyed_df.mapInArrow(deduplicate_arrow_batches, keyed_df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def dedup_records(
    envelopes: DataFrame, lake: Lake, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append one record per key, day and payload to `unique_records`, which delivery can read as a stream."""
    dated_df = envelopes.withColumn(DATE, day_of(col("arrival_ts")))
    deduplicated_df = deduplicate_stream(
        dated_df, col("partition_key"), col(DATE), col("data_b64")
    )
    return append_batches(
        deduplicated_df,
        lake,
        UNIQUE_RECORDS,
        trigger,
        lambda batch_df, staging: append_landing_records(
            batch_df, staging.path(UNIQUE_RECORDS)
        ),
    )


def publish_new_files(
    files: DataFrame, lake: Lake, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Publish incoming ranking files to the landing zone, skipping content that was already published.

    Each file's id and digest are logged in the same append as its records, and that log serves as the
    deduplication state. Only digests are compared; the files to publish are then selected from the batch.
    """

    def write_batch(batch_df: DataFrame, staging: Lake) -> None:
        with cached(
            batch_df.withColumn("content", digest(col("file_text")))
        ) as hashed_df:
            arrivals_df = materialize(
                hashed_df.select("file_id", "content"), staging.path(_FILE_ARRIVALS)
            )
            first_files_df = arrivals_df.groupBy("content").agg(
                F.min("file_id").alias("file_id")
            )
            published_df = (
                _read_arrivals(batch_df.sparkSession, lake)
                .join(first_files_df, "content", "semi")
                .select("content")
                .distinct()
            )
            new_files_df = first_files_df.join(published_df, "content", "anti")
            stage_files(
                hashed_df.join(new_files_df, ["file_id", "content"], "semi"),
                staging,
                load_id="watched",
            )

    return append_batches(files, lake, _FILE_ARRIVALS, trigger, write_batch)


def summarize_published_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the first file id, number of copies and records sent for each distinct file content."""
    arrivals_df = _read_arrivals(spark, lake)
    sent_counts_df = (
        read_load_reports(spark, lake)
        .groupBy("file_id")
        .agg(F.sum("records_sent").alias("records_sent"))
    )
    return (
        arrivals_df.join(sent_counts_df, "file_id", "left")
        .groupBy("content")
        .agg(
            F.min("file_id").alias("first_file_id"),
            count("*").alias("copies"),
            zeroifnull(F.sum("records_sent")).alias("records_sent"),
        )
        .drop("content")
    )


def _read_arrivals(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_folder(
        spark, lake.path(_FILE_ARRIVALS), "file_id bigint, content binary"
    )
