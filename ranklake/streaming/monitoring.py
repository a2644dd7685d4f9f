"""Volume and failure metrics for the stream over time.

The state is one row per time window regardless of record volume, so no watermark is needed
and late records are always counted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    length,
    lit,
    make_dt_interval,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ranklake.operators.records import validate_records, is_ok
from ranklake.sources.lake import Lake
from ranklake.streaming.runner import EVERY_MINUTE, Trigger, materialize_aggregate

DELIVERY_WINDOWS = "delivery_windows"
LOAD_SESSIONS = "load_sessions"


def keep_delivery_windows(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    seconds: int = 60,
    alert_percent: int = 10,
) -> StreamingQuery:
    """Track records, failures and payload size per tumbling window, flagging failure rates above `alert_percent`."""
    data_chars = F.sum(length("data_b64")).alias("data_chars")
    windows_df = _aggregate_by_window(envelopes, seconds, data_chars).select(
        col("window.start").alias("window_start"),
        "records",
        "failed_records",
        "data_chars",
        (col("failed_records") * 100 > col("records") * alert_percent).alias("alert"),
    )
    return materialize_aggregate(windows_df, lake, DELIVERY_WINDOWS, trigger)


def keep_load_sessions(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    gap_seconds: int = 1800,
) -> StreamingQuery:
    """Group records into sessions separated by more than `gap_seconds` of inactivity.

    A global session window would send the whole stream to one task. Records are instead pre-aggregated into
    tumbling windows of `gap_seconds`, which are too short to contain a gap, and those are merged into sessions.
    """

    def sessionize(windows_df: DataFrame) -> DataFrame:
        window_spec = Window.orderBy("first_ts")
        gap = col("first_ts") - lag("last_ts").over(window_spec)
        session_id = count_if(gap > make_dt_interval(secs=lit(gap_seconds))).over(
            window_spec
        )
        return (
            windows_df.withColumn("session", session_id)
            .groupBy("session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("records").alias("records"),
                F.sum("failed_records").alias("failed_records"),
            )
            .drop("session")
        )

    time_bounds = [
        F.min("arrival_ts").alias("first_ts"),
        F.max("arrival_ts").alias("last_ts"),
    ]
    return materialize_aggregate(
        _aggregate_by_window(envelopes, gap_seconds, *time_bounds),
        lake,
        LOAD_SESSIONS,
        trigger,
        sessionize,
    )


def _aggregate_by_window(
    envelopes: DataFrame, seconds: int, *extra_aggs: Column
) -> DataFrame:
    return (
        validate_records(envelopes)
        .groupBy(window("arrival_ts", f"{seconds} seconds"))
        .agg(
            count("*").alias("records"),
            count_if(~is_ok()).alias("failed_records"),
            *extra_aggs,
        )
    )
