"""Streaming jobs that write incoming records to the lake."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.records import (
    RecordTransform,
    validate_records,
    is_ok,
    player_columns,
    standard_transform,
    transform_records,
)
from ranklake.operators.tiers import classify_points
from ranklake.schema import (
    DATE,
    ENVELOPE_COLUMNS,
    PLAYER_COLUMNS,
    PLAYER_ROW_SCHEMA,
    TIER,
    TIER_KEY,
)
from ranklake.sources.appends import routed_line, explode_routed_lines, stage_lines
from ranklake.sources.datasets import claim_dataset, cluster_by_key
from ranklake.sources.lake import LANDING, TIER_TABLE, Lake
from ranklake.sources.scratch import cached
from ranklake.sources.zones import (
    build_error_line,
    build_hashed_key_lines,
    build_raw_line,
    read_folder,
    validate_partition_layout,
    write_error_records,
    append_landing_records,
)
from ranklake.streaming.runner import EVERY_MINUTE, Trigger, append_batches

DELIVERY_LOG = "delivery_log"


def write_stream_to_landing(
    envelopes: DataFrame, lake: Lake, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Copy a stream, such as a broker topic, to the landing zone so that any job can replay it."""
    return append_batches(
        envelopes,
        lake,
        LANDING,
        trigger,
        lambda batch_df, staging: append_landing_records(batch_df, staging.landing),
    )


def deliver_stream(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    transform: RecordTransform = standard_transform,
    log: Sequence[Column | str] = (),
    job: str = "delivery",
    keys: Sequence[str] = (DATE,),
) -> StreamingQuery:
    """Transform and write each record exactly once: Ok records to the raw zone, failed ones to the error zone.

    The raw zone is partitioned by `keys`; the batch jobs require the date to be one of them.
    `log` lists the columns of the transformed records to write to `delivery_log` for every record.
    Streams writing to the same lake must use distinct `job` names and the same partition keys.
    """
    validate_partition_layout(envelopes.sparkSession, lake, keys)
    routed_lines = [
        when(is_ok(), build_raw_line(keys)).otherwise(build_error_line()),
        *build_hashed_key_lines(keys),
    ]
    if log:
        routed_lines.append(routed_line(lit(DELIVERY_LOG), to_json(struct(*log))))
    records_df = transform_records(envelopes, transform, keys)
    return append_batches(
        explode_routed_lines(records_df, *routed_lines),
        lake,
        job,
        trigger,
        partial(stage_lines, keys=keys),
    )


def classify_stream(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    tiers: Tiers = STANDARD_TIERS,
) -> StreamingQuery:
    """Append Ok records to the tier table as they arrive, and failed ones to the error zone.

    This replaces both delivery and the batch tier job. Its rows bypass the raw zone, so the batch job could not
    rebuild them. Whichever of the two runs first on a lake claims the table, and the other is rejected.
    """
    claim_dataset(envelopes.sparkSession, lake.dataset(TIER_TABLE), "streaming")
    records_df = validate_records(envelopes).select(
        *ENVELOPE_COLUMNS, "error_type", *player_columns(), DATE
    )

    def write_batch(batch_df: DataFrame, staging: Lake) -> None:
        with cached(batch_df):
            players_df = batch_df.filter(is_ok()).select(
                "sequence_no", *PLAYER_COLUMNS, DATE
            )
            tiered_df = cluster_by_key(
                classify_points(players_df, tiers, output=TIER_KEY), TIER_KEY
            )
            tiered_df.write.parquet(
                staging.dataset(TIER_TABLE), partitionBy=TIER_KEY, compression="snappy"
            )
            write_error_records(batch_df.filter(~is_ok()), staging.errors)

    return append_batches(records_df, lake, TIER_TABLE, trigger, write_batch)


def read_classified(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the tier table written by `classify_stream`."""
    return read_folder(
        spark,
        lake.dataset(TIER_TABLE),
        f"sequence_no bigint, {PLAYER_ROW_SCHEMA}, {TIER} string",
    )
