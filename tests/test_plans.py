"""Test physical plan properties that determine whether jobs scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    raise_error,
    spark_partition_id,
    when,
    xxhash64,
)

from ranklake.operators import records, teams
from ranklake.operators.identity import find_duplicate_candidates
from ranklake.operators.joins import join_lookup
from ranklake.operators.ordering import with_exclusive_cumsum
from ranklake.operators.ranking import with_rank
from ranklake.queries import inputs, quality
from ranklake.sources.appends import routed_line, explode_routed_lines
from ranklake.sources.datasets import cluster_by_key, write_partitioned_parquet
from ranklake.sources.zones import read_record_stream, append_landing_records
from ranklake.streaming.deduplication import dedup_records
from ranklake.streaming.runner import AVAILABLE_NOW, start_job
from tests.support import (
    assert_same_rows,
    make_envelopes_df,
    get_executed_plan,
    players,
    record,
    settings,
)


@pytest.fixture
def skewed(spark, many_partitions):
    """Yield a DataFrame with a third of its rows on one hot key, with AQE size thresholds scaled down to match."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with settings(spark, spark_conf):
        key = when(col("id") % 3 == 0, "hot").otherwise(
            (col("id") % 100).cast("string")
        )
        yield spark.range(60_000, numPartitions=8).select(
            key.alias("key"), xxhash64("id").alias("value")
        )


def test_transform_parses_json_once_without_python_udfs_or_shuffle(spark, sample_dir):
    records_df = inputs.stream_records(spark, sample_dir)
    filtered_df = records.extract_player_records(records_df).filter("idpersona > '1'")
    assert get_executed_plan(filtered_df).count("from_json(ArrayType(MapType(") == 1
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(records.transform_records(records_df)),
    )


def test_column_is_evaluated_only_for_routed_lines_that_use_it(spark):
    is_failed = col("id") == 0
    df = spark.range(3).withColumn(
        "payload", when(is_failed, "kept").otherwise(raise_error("not needed"))
    )
    error_line = routed_line(lit("errors"), col("payload"))
    valid_line = routed_line(lit("raw"), lit(""))
    lines_df = explode_routed_lines(
        df,
        when(col("id") > 0, valid_line).otherwise(error_line),
        when(col("id") > 1, valid_line),
    )
    assert_same_rows(lines_df, [("errors", [], "kept")] + [("raw", [], "")] * 3)


def test_team_aggregation_prunes_columns_and_shuffles_once(spark, sample_dir):
    plan = get_executed_plan(
        teams.aggregate_teams(inputs.raw_players(spark, sample_dir))
    )
    assert "ReadSchema: struct<puntos:double,equipovoleyplaya:string>" in plan
    assert plan.count("Exchange") == 1 and "partial_sum" in plan


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThan(puntos,0.0)" in get_executed_plan(
        quality.points_spikes(spark, sample_dir)
    )


def test_lookup_join_splits_skewed_partition(skewed):
    assert "skew=true" in get_executed_plan(
        join_lookup(skewed, skewed.groupBy("key").count(), ["key"], "left")
    )


def test_ranking_distributes_hot_key_across_tasks(spark, skewed):
    hot_key_df = skewed.filter("key = 'hot'")
    cumsum_df = with_exclusive_cumsum(
        hot_key_df.withColumn("one", lit(1)),
        "ahead",
        "one",
        order=["value"],
        by=["key"],
    )
    partition_counts = (
        cumsum_df.groupBy(spark_partition_id())
        .agg(count_if(col("ahead") >= 0))
        .collect()
    )
    assert max(count for _, count in partition_counts) < hot_key_df.count() / 3
    assert "SinglePartition" not in get_executed_plan(with_rank(hot_key_df, "value"))


def test_skewed_partition_is_written_by_multiple_tasks(skewed, lake):
    write_partitioned_parquet(
        cluster_by_key(skewed.filter("key IN ('hot', '1')"), "key"), lake.root, ["key"]
    )
    assert len(list(Path(lake.root).glob("key=hot/*.parquet"))) > 3
    assert len(list(Path(lake.root).glob("key=1/*.parquet"))) == 1


def test_candidate_pairs_for_common_name_are_distributed_across_tasks(spark, skewed):
    same_name_df = players(
        spark, [(str(i), "INVITADO", 0.0, "Costa", "2025-01-01") for i in range(1500)]
    )
    pairs_df = find_duplicate_candidates(same_name_df)
    partition_counts = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_counts) == 1500 * 1499 // 2
    assert max(partition_counts) < sum(partition_counts) / 2


def test_duplicates_within_batch_are_dropped_before_state_store(spark, lake):
    append_landing_records(
        make_envelopes_df(spark, [record(1)] * 5000).coalesce(1), lake.landing
    )
    query = dedup_records(read_record_stream(spark, lake.landing), lake, AVAILABLE_NOW)
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
    assert "rocksdbGetCount" in state.customMetrics


def test_stateless_stream_micro_batches_use_aqe(spark, lake):
    append_landing_records(make_envelopes_df(spark, [record(1)]), lake.landing)
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_executed_plan(cluster_by_key(batch_df, "partition_key")))

    start_job(
        read_record_stream(spark, lake.landing),
        lake,
        "job",
        AVAILABLE_NOW,
        capture_plan,
    ).awaitTermination()
    assert "AQEShuffleRead" in plans[0]
