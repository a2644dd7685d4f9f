"""Test incremental updates, table maintenance and replays. Malformed lines and payloads are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from ranklake.operators.records import anonymizing_transform
from ranklake.plans import etl, incremental, maintenance, replay
from ranklake.queries import ingest, inputs, quality
from ranklake.sources import zones
from ranklake.sources.datasets import read_dataset, write_partitioned_parquet
from ranklake.sources.snapshots import BucketedTable, SnapshotTable
from ranklake.sources.tables import create_small_dataframe
from ranklake.streaming.delivery import deliver_stream
from ranklake.streaming.runner import AVAILABLE_NOW
from tests import by_hand
from tests.support import (
    NOON,
    assert_same_rows,
    make_envelopes_df,
    players,
    record,
    collect_rows,
    table,
)

LINE_SCHEMA = "object_id bigint, processing_date string, json_line string"


def read_stored_lines(zone):
    return Counter(
        (file.parent.name.partition("=")[2], line)
        for file in Path(zone).glob("*/part-*")
        for line in file.read_bytes().decode().split("\n")[:-1]
    )


def test_compaction_preserves_every_line_byte_for_byte(spark, data_dir, lake):
    report_df = maintenance.compact_raw_zone(
        inputs.raw_lines(spark, data_dir), lake.raw
    )

    lines = table(data_dir, "raw_lines")
    assert read_stored_lines(lake.raw) == Counter(
        (line["processing_date"], line["json_line"]) for line in lines
    )
    expected = []
    for day, rows in by_hand.group_by(
        lines, lambda row: row["processing_date"]
    ).items():
        size_bytes = sum(len(row["json_line"].encode()) + 1 for row in rows)
        expected.append(
            (day, len({row["object_id"] for row in rows}), len(rows), size_bytes, 1)
        )
    assert_same_rows(report_df, expected)


def test_compaction_splits_large_partition_of_identical_lines_evenly(spark, lake):
    rows = [(1, "2025-01-01", "x" * 99)] * 4000 + [(2, "2025-01-02", "")]
    zones.write_raw_partitioned(
        create_small_dataframe(spark, rows, LINE_SCHEMA), lake.raw
    )

    maintenance.compact_raw_zone(
        zones.read_raw_lines(spark, lake.raw),
        lake.path("compact"),
        object_bytes=100_000,
    )

    file_sizes = sorted(
        file.stat().st_size for file in Path(lake.path("compact")).glob("*/part-*")
    )
    assert file_sizes == [1, *[pytest.approx(100_000, rel=0.2)] * 4]


def test_compaction_preserves_leading_byte_order_mark(spark, lake):
    rows = [(1, "2025-01-01", "\ufeff{}")]
    report_df = maintenance.compact_raw_zone(
        create_small_dataframe(spark, rows, LINE_SCHEMA), lake.raw
    )
    assert read_stored_lines(lake.raw) == {rows[0][1:]: 1}
    assert collect_rows(report_df) == [("2025-01-01", 1, 1, 6, 1)]


def test_dedup_removes_all_duplicates_and_keeps_rows_intact(spark, awkward_dir, lake):
    maintenance.dedup_raw_table(
        inputs.raw_players(spark, awkward_dir), lake.path("once")
    )
    deduped_df = read_dataset(spark, lake.path("once"))
    original_rows = table(awkward_dir, "raw_players")
    assert all(row in original_rows for row in deduped_df.toArrow().to_pylist())
    rerun_report_df = maintenance.dedup_raw_table(deduped_df, lake.path("twice"))
    assert set(
        collect_rows(
            rerun_report_df.select("surplus_records", "surplus_puntos", "double_load")
        )
    ) == {(0, 0, False)}


def test_backfill_overwrites_only_partitions_in_date_range(spark, lake):
    path = lake.path("tiers")
    out_of_range_rows = [("1", None, 5.0, "A", "2025-02-28")] * 2
    incorrect_row = ("1", None, 50000.0, "A", "2025-03-01")
    tiers_df = etl.build_tier_rows(players(spark, [*out_of_range_rows, incorrect_row]))
    write_partitioned_parquet(tiers_df, path, ["Categoria", "processing_date"])
    out_of_range_files = set(Path(path).glob("*/processing_date=2025-02-28/*"))

    corrected_row = ("1", None, 5000.0, "A", "2025-03-01")
    for _ in range(2):
        maintenance.backfill_tier_table(
            players(spark, [corrected_row] * 3), path, "2025-03-01", "2025-03-31"
        )
        stored_df = read_dataset(spark, path).select("puntos", "categoria")
        assert_same_rows(stored_df, [(5.0, "Bronce"), (5.0, "Bronce"), (5000.0, "Oro")])
    assert set(Path(path).glob("*/processing_date=2025-02-28/*")) == out_of_range_files


def test_backfill_rejects_table_without_date_partitions(spark, lake):
    raw_df = players(spark, [("1", None, 5.0, "A", "2025-02-28")])
    write_partitioned_parquet(
        etl.build_tier_rows(raw_df), lake.path("tiers"), ["Categoria"]
    )
    with pytest.raises(ValueError, match="no date folders"):
        maintenance.backfill_tier_table(
            raw_df, lake.path("tiers"), "2025-03-01", "2025-03-31"
        )


def test_incremental_update_reads_only_new_closed_date_partitions(spark, lake):
    path = lake.path("by date")
    team_table = SnapshotTable(spark, lake.table("teams"))
    days = ["2025-01-01", "2025-01-02", "2025-01-03"]
    rows = [
        ("1", None, points, "A", day)
        for points, day in zip([0.004, 0.004, 0.008], days)
    ]
    write_partitioned_parquet(players(spark, rows), path, ["processing_date"])
    raw_df = read_dataset(spark, path)

    assert incremental.update_team_table(raw_df, team_table, before=days[2]) == days[:2]
    for file in Path(path).glob(f"processing_date={days[0]}/*.parquet"):
        file.write_bytes(b"reading this again would fail")
    assert incremental.update_team_table(raw_df, team_table) == days[2:]
    assert incremental.update_team_table(raw_df, team_table) == []
    assert_same_rows(team_table.read(), [("A", 0.016, 0.01, 3, days[2], 3)])


def test_upsert_is_idempotent(spark, lake):
    standings = BucketedTable(spark, lake.table("standings"))
    initial_rows = [
        ("1", "A", 1.0, "Old", "2025-07-01"),
        ("2", "B", 2.0, "Old", "2025-07-02"),
    ]
    incremental.create_standings(players(spark, initial_rows), standings)
    updates_df = make_envelopes_df(
        spark,
        [
            record(2, "1", team=None),
            record(1, "1", "99"),
            record(3, "2"),
            record(4, "3"),
        ],
    )
    expected = [
        ("1", "EJEMPLO, 1", 10.0, None, "2025-07-01"),
        initial_rows[1],
        ("3", "EJEMPLO, 3", 10.0, "Costa", "2025-07-01"),
    ]

    for outcomes in (["updated", "kept", "inserted"], ["updated", "kept", "updated"]):
        result_df = incremental.upsert_standings(updates_df, standings)
        assert_same_rows(
            result_df, [(*row, outcome) for row, outcome in zip(expected, outcomes)]
        )


def test_single_record_upsert_rewrites_one_bucket_and_reports_one_change(spark, lake):
    table_dir = Path(lake.table("standings"))
    standings = BucketedTable(spark, str(table_dir), buckets=16)
    initial_rows = [(str(i), "A", 1.0, "Old", "2025-06-01") for i in range(200)]
    incremental.create_standings(players(spark, initial_rows), standings)

    for player_id in ("1", "2", "3"):
        buckets_before = set(table_dir.glob("buckets-*/part=*"))
        result = collect_rows(
            incremental.upsert_standings(
                make_envelopes_df(spark, [record(1, player_id)]), standings
            )
        )
        assert len(set(table_dir.glob("buckets-*/part=*")) - buckets_before) == 1
        assert [(row[0], row[-1]) for row in result if row[-1] != "kept"] == [
            (player_id, "updated")
        ]
    assert Counter(row[3] for row in result) == {"Old": 197, "Costa": 3}


def test_replay_outcomes_match_reference_implementation(spark, data_dir):
    expected = set()
    for row in table(data_dir, "failed_records"):
        error, fields = by_hand.verdict(row["recordid"], row["data_b64"], mend=True)
        outcome, day = ("still_failed", None) if error else ("recovered", "2025-08-01")
        expected.add(
            (
                row["sequence_no"],
                row["recordid"],
                outcome,
                *by_hand.extract_player_fields(fields),
                day,
            )
        )
    assert_same_rows(ingest.replay_failed_records(spark, data_dir), list(expected))


def test_failure_triage_predicts_replay_outcomes(spark, data_dir):
    def classify_failure(row):
        error, error_after_repair = (
            by_hand.verdict(row["recordid"], row["data_b64"], repair)[0]
            for repair in (False, True)
        )
        return row["error_folder"], error, error_after_repair is None

    expected = [
        (
            *key,
            len({row["sequence_no"] for row in rows}),
            max(row["arrival_ts"] for row in rows),
        )
        for key, rows in by_hand.group_by(
            table(data_dir, "failed_records"), classify_failure
        ).items()
    ]
    assert_same_rows(quality.failure_triage(spark, data_dir), expected)


def test_replay_applies_custom_transform(spark, lake):
    failed_df = make_envelopes_df(spark, [record(1, player="1"), record(2, player="")])
    replay.replay_failed_records(failed_df, lake, "2025-08-01", anonymizing_transform)
    [(_, line)] = read_stored_lines(lake.raw)
    assert "IdPersona" in line and "ApellidosNombre" not in line


def test_replay_and_delivery_to_same_lake_write_no_duplicates(spark, lake):
    unpadded = (2, "r2", "2", NOON, "e30")
    unrecoverable = (3, "r3", "3", datetime(2025, 7, 1, 0, 0, 0, 1), "NQ==")
    zones.append_landing_records(
        make_envelopes_df(spark, [record(1), unpadded, unpadded, unrecoverable]),
        lake.landing,
    )
    deliver_stream(
        zones.read_record_stream(spark, lake.landing), lake, AVAILABLE_NOW
    ).awaitTermination()
    errors = read_stored_lines(lake.errors)

    for day in ("2025-08-01", "2025-08-02"):
        replay.replay_failed_records(
            zones.read_error_records(spark, lake.errors), lake, day
        )
        assert sorted(day for day, _ in read_stored_lines(lake.raw).elements()) == [
            "2025-07-01",
            "2025-08-01",
        ]
        assert read_stored_lines(lake.errors) == errors

    external_record = (4, *unrecoverable[1:])
    replay.replay_failed_records(
        make_envelopes_df(spark, [unpadded, external_record]), lake, "2025-08-03"
    )
    assert read_stored_lines(lake.raw).total() == 2
    still_failed_df = zones.read_error_records(spark, lake.errors).filter(
        "error_type = 'not_object'"
    )
    assert_same_rows(
        still_failed_df.select(still_failed_df.columns[:5]),
        [unrecoverable, external_record],
    )
