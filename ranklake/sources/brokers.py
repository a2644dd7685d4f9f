"""Conversions between stream records and Spark's Kafka connector schema. The caller configures the connector."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    shiftleft,
)

from ranklake.functions.encoding import from_base64, to_base64
from ranklake.schema import NULL_KEY

_PARTITION_BITS = 16


def from_messages(messages: DataFrame) -> DataFrame:
    """Convert one topic's messages to stream records. `sequence_no` follows offset order per partition and key."""
    return messages.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("sequence_no"),
        concat_ws("-", "topic", "partition", "offset").alias("recordid"),
        coalesce(make_valid_utf8(col("key").cast("string")), lit(NULL_KEY)).alias(
            "partition_key"
        ),
        col("timestamp").cast("timestamp_ntz").alias("arrival_ts"),
        to_base64(col("value")).alias("data_b64"),
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Convert stream records to Kafka key/value messages."""
    return records.select(
        col("partition_key").alias("key"), from_base64(col("data_b64")).alias("value")
    )
