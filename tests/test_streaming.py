"""Tests that streaming results are independent of micro-batch boundaries, restarts and retries."""

import json
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import create_map, lit, nullif, pmod, repeat, xxhash64

from ranklake.operators.records import standard_transform
from ranklake.plans import etl
from ranklake.queries import inputs, streams
from ranklake.sources import zones
from ranklake.sources.datasets import read_dataset
from ranklake.sources.snapshots import SnapshotTable
from ranklake.streaming import (
    deduplication,
    delivery,
    enrichment,
    live_tables,
    monitoring,
    tier_changes,
)
from ranklake.streaming.runner import AVAILABLE_NOW
from tests import by_hand
from tests.support import (
    NOON,
    append_raw_lines,
    assert_same_rows,
    data_files,
    make_envelopes_df,
    record,
    collect_rows,
    run_reference_sql,
    table,
)


def run_batches_with_restart(spark, data_dir, lake, job, **options):
    """Process three micro-batches in two runs, simulating a crash just before the first batch commits."""
    records = pq.read_table(f"{data_dir}/stream_records.parquet")
    batch_size = len(records) // 3
    batches = [
        records.slice(0, batch_size),
        records.slice(batch_size, batch_size),
        records.slice(2 * batch_size),
    ]
    Path(lake.landing).mkdir(parents=True)

    def run_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(batches[batch_id], f"{lake.landing}/{batch_id}.parquet")
        stream_df = zones.read_record_stream(spark, lake.landing, buffer_mb=0)
        query = job(stream_df, lake=lake, trigger=AVAILABLE_NOW, **options)
        query.awaitTermination()
        return [progress.batchId for progress in query.recentProgress]

    assert run_batches(0) == [0]
    [commit_file] = Path(lake.root).glob("_progress/*/commits/0")
    commit_file.unlink()
    commit_file.with_name(".0.crc").unlink(missing_ok=True)
    assert run_batches(1, 2) == [0, 1, 2]


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_reference_sql(data_dir, query)
    assert_same_rows(df.select(columns), expected)


@pytest.mark.parametrize(
    "job, name, query",
    [
        (live_tables.keep_team_totals, live_tables.TEAM_TOTALS, "stream_team_totals"),
        (
            live_tables.keep_team_standings,
            live_tables.TEAM_STANDINGS,
            "stream_team_standings",
        ),
        (live_tables.keep_leaderboard, live_tables.LEADERBOARD, "stream_leaderboard"),
        (
            monitoring.keep_delivery_windows,
            monitoring.DELIVERY_WINDOWS,
            "stream_delivery_windows",
        ),
        (
            monitoring.keep_load_sessions,
            monitoring.LOAD_SESSIONS,
            "stream_load_sessions",
        ),
    ],
)
def test_live_tables_match_reference_sql_after_restart(
    spark, awkward_dir, lake, job, name, query
):
    run_batches_with_restart(spark, awkward_dir, lake, job)
    assert_matches_sql(
        SnapshotTable(spark, lake.table(name)).read(), awkward_dir, query
    )


def test_live_leaderboard_is_republished_when_points_change(spark, lake):
    Path(lake.landing).mkdir(parents=True)
    stream_df = zones.read_record_stream(spark, lake.landing)
    query = live_tables.keep_leaderboard(
        stream_df, lake, {"processingTime": "100 milliseconds"}, top=1
    )

    def ingest_and_get_leaders(*records):
        zones.append_landing_records(make_envelopes_df(spark, records), lake.landing)
        query.processAllAvailable()
        return sorted(
            row.idpersona
            for row in SnapshotTable(spark, lake.table("leaderboard")).read().collect()
        )

    try:
        assert ingest_and_get_leaders(record(1, "a", "30"), record(2, "b", "20")) == [
            "a"
        ]
        assert ingest_and_get_leaders(record(3, "a", "10")) == ["b"]
        assert ingest_and_get_leaders(record(4, "a", "20"), record(0, "b", "99")) == [
            "a",
            "b",
        ]
    finally:
        query.stop()


def test_late_records_revise_tier_changes(spark, data_dir, lake):
    run_batches_with_restart(spark, data_dir, lake, tier_changes.keep_tier_changes)
    assert_matches_sql(
        tier_changes.read_tier_changes(spark, lake), data_dir, "stream_tier_changes"
    )


def test_delivery_writes_each_record_exactly_once(spark, awkward_dir, lake):
    run_batches_with_restart(spark, awkward_dir, lake, delivery.deliver_stream)
    errors_df = zones.read_error_records(spark, lake.errors)
    assert_matches_sql(errors_df, awkward_dir, "write_error_records")
    assert zones.read_raw_lines(spark, lake.raw).count() + errors_df.count() == len(
        table(awkward_dir, "stream_records")
    )
    assert (Path(lake.raw) / "processing_date=2025-07-07").is_dir()
    assert (Path(lake.errors) / "error_type=bad_json").is_dir()


def test_classification_writes_each_record_exactly_once(spark, awkward_dir, lake):
    run_batches_with_restart(spark, awkward_dir, lake, delivery.classify_stream)
    assert_matches_sql(
        read_dataset(spark, lake.dataset("points_category")),
        awkward_dir,
        "stream_points_category",
    )
    assert_matches_sql(
        zones.read_error_records(spark, lake.errors), awkward_dir, "write_error_records"
    )


def test_enrichment_writes_each_record_exactly_once(spark, awkward_dir):
    lake = inputs.create_lake_with_raw_table(spark, awkward_dir)
    lake = replace(lake, root=lake.root.removeprefix("file:"))
    run_batches_with_restart(
        spark, awkward_dir, lake, enrichment.enrich_stream, table=inputs.RAW_PLAYERS
    )
    enriched_df = read_dataset(spark, lake.dataset(enrichment.POINTS_CHANGES))
    assert_matches_sql(enriched_df, awkward_dir, "stream_points_vs_history")


def test_late_record_joins_history_as_of_its_own_date(spark, lake):
    days = ["2024-01-01", "2024-02-01", "2025-06-01"]
    for points, day in enumerate(days):
        append_raw_lines(spark, lake, day, f'{{"IdPersona": "1", "Puntos": {points}}}')
    for sequence_no, arrival_ts in enumerate(
        [NOON, datetime(2024, 2, 1), datetime(2024, 1, 1), datetime.min]
    ):
        zones.append_landing_records(
            make_envelopes_df(spark, [record(sequence_no, at=arrival_ts)]), lake.landing
        )
    stream_df = zones.read_record_stream(spark, lake.landing, buffer_mb=0)

    enrichment.enrich_stream(stream_df, lake, AVAILABLE_NOW).awaitTermination()

    enriched_df = read_dataset(spark, lake.dataset(enrichment.POINTS_CHANGES))
    actual_df = enriched_df.select("sequence_no", "previous_date", "points_change")
    assert_same_rows(
        actual_df,
        [(0, days[2], 8.0), (1, days[0], 10.0), (2, None, None), (3, None, None)],
    )


def test_running_enrichment_reads_raw_partitions_incrementally(spark, lake):
    append_raw_lines(
        spark,
        lake,
        "2025-06-01",
        '{"IdPersona": "1", "Puntos": 10}',
        '{"IdPersona": "2", "Puntos": 20}',
    )
    Path(lake.landing).mkdir(parents=True)
    stream_df = zones.read_record_stream(spark, lake.landing)
    query = enrichment.enrich_stream(
        stream_df, lake, {"processingTime": "100 milliseconds"}
    )

    def ingest_and_get_previous_points(sequence_no, player_id):
        zones.append_landing_records(
            make_envelopes_df(
                spark, [record(sequence_no, player_id, at=datetime(2025, 7, 15))]
            ),
            lake.landing,
        )
        query.processAllAvailable()
        enriched_df = read_dataset(spark, lake.dataset(enrichment.POINTS_CHANGES))
        return (
            enriched_df.filter(f"sequence_no = {sequence_no}").first().previous_puntos
        )

    try:
        assert ingest_and_get_previous_points(1, "1") == 10
        # Corrupt the old date partition so that rereading it would fail checksum validation.
        for file, content in data_files(lake.raw).items():
            file.write_bytes(content[::-1])
        append_raw_lines(spark, lake, "2025-07-05", '{"IdPersona": "1", "Puntos": 99}')
        assert ingest_and_get_previous_points(2, "1") == 99
        append_raw_lines(spark, lake, "2025-07-05", '{"IdPersona": "1", "Puntos": 100}')
        assert (
            ingest_and_get_previous_points(3, "1"),
            ingest_and_get_previous_points(4, "2"),
        ) == (100, 20)
    finally:
        query.stop()


@pytest.mark.parametrize(
    "job",
    [
        live_tables.keep_team_standings,
        live_tables.keep_leaderboard,
        tier_changes.keep_tier_changes,
    ],
)
def test_single_record_batch_accesses_only_one_state_bucket(spark, lake, job):
    def ingest_and_list_state_files(records):
        zones.append_landing_records(
            make_envelopes_df(spark, records).coalesce(1), lake.landing
        )
        job(
            zones.read_record_stream(spark, lake.landing),
            lake,
            AVAILABLE_NOW,
            buckets=10,
        ).awaitTermination()
        return {
            file
            for file in data_files(lake.root)
            if "/part=" in str(file) or "/bucket=" in str(file)
        }

    state_files = ingest_and_list_state_files(
        [record(i, str(i), str(i)) for i in range(2000)]
    )
    bucket = spark.range(1).select(pmod(xxhash64(lit("7")), 10)).first()[0]
    other_bucket_files = [
        file for file in state_files if f"={bucket}/" not in str(file)
    ]
    assert len(other_bucket_files) == 0.9 * len(state_files)
    # Corrupt the other buckets so that reading any of them would fail.
    for file in other_bucket_files:
        file.write_bytes(b"unreadable")

    new_files = (
        ingest_and_list_state_files(
            [record(5000, "7", "99999", at=datetime(2025, 6, 1))]
        )
        - state_files
    )
    assert new_files and all(f"={bucket}/" in str(file) for file in new_files)


def test_partitioned_delivery_recovers_after_restart_and_feeds_batch_etl(
    spark, awkward_dir, lake
):
    keys = ["processing_date", "EquipoVoleyPlaya"]
    run_batches_with_restart(
        spark, awkward_dir, lake, delivery.deliver_stream, keys=keys
    )

    delivered_rows = collect_rows(
        zones.read_partitioned_lines(spark, lake, keys).select("json_line", *keys)
    )
    _, expected = run_reference_sql(awkward_dir, "deliver_by_partition_keys")
    assert_same_rows(
        [row[1:] for row in delivered_rows],
        [row[1:3] for row in expected if row[0] == "raw"],
    )
    assert len(delivered_rows) + zones.read_error_records(
        spark, lake.errors
    ).count() == len(expected)
    etl.require_success(etl.run_batch_etl(spark, lake))
    assert spark.table(f"{lake.database}.points_category").count() == len(
        delivered_rows
    )
    with pytest.raises(ValueError, match="laid out by"):
        delivery.deliver_stream(
            zones.read_record_stream(spark, lake.landing), lake, job="another"
        )


def test_delivery_preserves_partition_keys_set_by_transform(spark, lake):
    def transform_with_region_key(df):
        region = repeat(nullif("partition_key", lit("none")), 300)
        return standard_transform(df).withColumn(
            "partition_keys", create_map(lit("region"), region)
        )

    zones.append_landing_records(
        make_envelopes_df(spark, [record(1, "n"), record(2, "none")]), lake.landing
    )
    keys = ["region", "processing_date"]
    stream_df = zones.read_record_stream(spark, lake.landing)
    delivery.deliver_stream(
        stream_df, lake, AVAILABLE_NOW, transform_with_region_key, keys=keys
    ).awaitTermination()

    [delivered_row] = zones.read_partitioned_lines(spark, lake, keys).collect()
    assert (delivered_row.region, delivered_row.processing_date) == (
        "n" * 300,
        "2025-07-01",
    )
    assert json.loads(delivered_row.json_line)["IdPersona"] == "n"
    errors_df = zones.read_error_records(spark, lake.errors).select(
        "error_type", "data_b64"
    )
    assert collect_rows(errors_df) == [("missing_partition_key", record(2, "none")[-1])]


@pytest.mark.parametrize("stream_first", [True, False])
def test_streaming_and_batch_tier_jobs_cannot_write_to_same_table(
    spark, lake, stream_first
):
    zones.append_landing_records(
        make_envelopes_df(spark, [record(1, "streamed")]), lake.landing
    )
    append_raw_lines(spark, lake, "2025-01-01", '{"IdPersona": "loaded"}')

    def classify():
        delivery.classify_stream(
            zones.read_record_stream(spark, lake.landing), lake, AVAILABLE_NOW
        ).awaitTermination()

    if stream_first:
        classify()
        assert "kept by the streaming job" in etl.run_batch_etl(spark, lake)[0].error
    else:
        etl.require_success(etl.run_batch_etl(spark, lake))
        with pytest.raises(FileExistsError, match="kept by the batch job"):
            classify()
    stored_df = read_dataset(spark, lake.dataset("points_category")).select("idpersona")
    assert collect_rows(stored_df) == [("streamed" if stream_first else "loaded",)]


def assert_one_whole_row_per_group(rows, data_dir):
    source_rows = [
        (row["partition_key"], row["arrival_ts"].date().isoformat(), row["data_b64"])
        + (row["sequence_no"], row["recordid"], row["arrival_ts"])
        for row in table(data_dir, "stream_records")
    ]
    assert set(rows) <= set(source_rows)
    assert_same_rows(
        [row[:3] for row in rows],
        list(by_hand.group_by(source_rows, lambda row: row[:3])),
    )


def test_deduplication_keeps_one_record_per_group(spark, data_dir):
    assert_one_whole_row_per_group(
        collect_rows(streams.stream_dedup_records(spark, data_dir)), data_dir
    )


def test_deduplication_state_persists_across_restarts(spark, awkward_dir, lake):
    run_batches_with_restart(spark, awkward_dir, lake, deduplication.dedup_records)
    deduplicated_df = read_dataset(spark, lake.path(deduplication.UNIQUE_RECORDS))
    columns = [
        "partition_key",
        "processing_date",
        "data_b64",
        "sequence_no",
        "recordid",
        "arrival_ts",
    ]
    assert_one_whole_row_per_group(
        collect_rows(deduplicated_df.select(columns)), awkward_dir
    )
