"""Streaming detection of tier promotions and relegations.

A late record can introduce or invalidate a past change, so the job needs each player's history. A list
per player would grow too large for a hot key, so it maintains two tables instead:

* a log of all scored records, partitioned by player bucket and month;
* the start of each run of consecutive same-tier records, in the same buckets: a player's first record and every change.

Each micro-batch recomputes its players' run starts from their earliest new record onward. The last run start
before that record supplies the previous tier, so neither older months nor other buckets are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ranklake.functions.dates import day_of, month_of
from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.joins import join_lookup
from ranklake.operators.ordering import with_lag
from ranklake.operators.records import extract_player_records
from ranklake.operators.standings import get_latest_records
from ranklake.schema import MONTH, PLAYER_ID, POINTS, TIER
from ranklake.sources.appends import BatchAppender
from ranklake.sources.datasets import cluster_by_key
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.lake import Lake
from ranklake.sources.scratch import checkpoint
from ranklake.sources.snapshots import BUCKET, BucketedTable
from ranklake.sources.tables import load_file_tree, parallel_writes
from ranklake.streaming.runner import EVERY_MINUTE, Trigger, start_job

_RUN_STARTS = "tier_run_starts"
_SCORED_LOG = "scored_log"
_RECORD_COLUMNS = ["sequence_no", PLAYER_ID, "arrival_ts", POINTS]


def keep_tier_changes(
    envelopes: DataFrame,
    lake: Lake,
    trigger: Trigger = EVERY_MINUTE,
    tiers: Tiers = STANDARD_TIERS,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the events returned by `read_tier_changes`. Batch replays are idempotent."""
    spark = envelopes.sparkSession
    appender = BatchAppender(spark, lake, _RUN_STARTS)
    log_path = StoragePath.of(spark, lake.path(_SCORED_LOG))
    table = BucketedTable(spark, lake.table(_RUN_STARTS), buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(batch_df.distinct())
        log_entries_df = new_df.select(
            "*",
            table.bucket_of(PLAYER_ID),
            month_of(day_of(col("arrival_ts"))).alias(MONTH),
        )
        writer = cluster_by_key(log_entries_df, BUCKET, MONTH).write.partitionBy(
            BUCKET, MONTH
        )
        with parallel_writes(batch_df.sparkSession):
            appender.append(
                batch_id, lambda staging: writer.parquet(staging.path(_SCORED_LOG))
            )
        min_month_by_bucket = dict(
            log_entries_df.groupBy(BUCKET).agg(F.min(MONTH)).collect()
        )
        if table.summary.exists():
            recent_log_df = load_file_tree(
                spark,
                _list_month_partitions_since(log_path, min_month_by_bucket),
                "parquet",
                new_df.schema,
            )
            run_starts_df = _update_run_starts(
                table.read(min_month_by_bucket).drop(BUCKET),
                new_df,
                recent_log_df,
                tiers,
            )
        else:
            run_starts_df = _find_run_starts(new_df, tiers)
        bucketed_df = run_starts_df.select("*", table.bucket_of(PLAYER_ID))
        table.replace(
            min_month_by_bucket, bucketed_df, lambda df: df.groupBy(BUCKET).count()
        )

    scored_df = (
        extract_player_records(envelopes)
        .select(_RECORD_COLUMNS)
        .dropna(subset=[PLAYER_ID, POINTS])
    )
    return start_job(scored_df, lake, _RUN_STARTS, trigger, process_batch)


def read_tier_changes(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return every record whose tier differs from that of the player's previous record."""
    return (
        BucketedTable(spark, lake.table(_RUN_STARTS))
        .read()
        .filter(col("promoted").isNotNull())
        .drop(BUCKET)
    )


def _list_month_partitions_since(
    log_path: StoragePath, min_month_by_bucket: dict[int, str]
) -> list[str]:
    bucket_paths = {
        bucket: log_path / f"{BUCKET}={bucket}" for bucket in min_month_by_bucket
    }
    return [
        str(bucket_path / month_partition)
        for bucket, bucket_path in bucket_paths.items()
        for month_partition in bucket_path.folders()
        if month_partition >= f"{MONTH}={min_month_by_bucket[bucket]}"
    ]


def _find_run_starts(records_df: DataFrame, tiers: Tiers) -> DataFrame:
    tier = col("tier")
    previous_tier = col("previous")
    tiered_df = records_df.withColumn("tier", tiers.position(col(POINTS)))
    lagged_df = with_lag(
        tiered_df,
        "previous",
        "tier",
        order=["arrival_ts", "sequence_no"],
        by=[PLAYER_ID],
    )
    return lagged_df.filter(~tier.eqNullSafe(previous_tier)).select(
        *records_df.columns,
        tiers.label_at(previous_tier).alias(f"from_{TIER}"),
        tiers.label_at(tier).alias(f"to_{TIER}"),
        (tier < previous_tier).alias("promoted"),
    )


def _update_run_starts(
    run_starts_df: DataFrame, new_df: DataFrame, recent_log_df: DataFrame, tiers: Tiers
) -> DataFrame:
    affected_players_df = new_df.groupBy(PLAYER_ID).agg(
        F.min("arrival_ts").alias("since")
    )
    is_affected = col("arrival_ts") >= col("since")
    unchanged_df = join_lookup(
        run_starts_df, affected_players_df, [PLAYER_ID], "left"
    ).filter(~is_affected.eqNullSafe(True))
    previous_starts_df = get_latest_records(
        unchanged_df.filter(col("since").isNotNull()), POINTS, "since"
    )
    affected_log_df = (
        join_lookup(recent_log_df, affected_players_df, [PLAYER_ID])
        .filter(is_affected)
        .select(previous_starts_df.columns)
        .distinct()
    )
    recomputed_df = _find_run_starts(
        previous_starts_df.union(affected_log_df), tiers
    ).filter(is_affected)
    return unchanged_df.unionByName(recomputed_df).drop("since")
