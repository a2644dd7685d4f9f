"""Tests for player data erasure. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ranklake.plans import erasure, etl
from ranklake.plans.erasure import erase_players
from ranklake.queries import maintenance
from ranklake.schema import DATE
from ranklake.sources import catalog
from ranklake.sources.datasets import (
    partition_value,
    read_dataset,
    list_retired_versions,
)
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.lake import RAW_TABLE, TEAM_TABLE, TIER_TABLE
from ranklake.sources.tables import create_small_dataframe
from ranklake.sources.zones import read_raw_lines
from tests.support import (
    append_raw_lines,
    assert_same_rows,
    data_files,
    get_executed_plan,
    collect_rows,
)

ERASED_LINES = [
    '{"IdPersona": "7", "Puntos": 20000, "EquipoVoleyPlaya": "Solo"}',
    '{"IdPersona": 7, "Puntos": 5, "EquipoVoleyPlaya": "Costa"}',
    '{"IdPersona": "8", "IdPersona": "7"}',
]
RETAINED_LINES = [
    '{ "IdPersona":"07",  "Puntos":1.50,"EquipoVoleyPlaya":"Costa"}',
    '{"IdPersona": null, "Pareja": {"IdPersona": "7"}, "EquipoVoleyPlaya": "Costa"}',
    '\ufeff{"IdPersona": "7"}',
    '{"IdPersona": "7"',
    "",
    "",
]


@pytest.fixture
def ids(spark, lake):
    append_raw_lines(spark, lake, "2025-01-01", *(ERASED_LINES + RETAINED_LINES) * 3)
    append_raw_lines(spark, lake, "2025-01-02", ERASED_LINES[0])
    append_raw_lines(spark, lake, "2025-01-03", RETAINED_LINES[0])
    etl.require_success(etl.run_batch_etl(spark, lake))
    return create_small_dataframe(
        spark, [("7",), ("7",), (None,), ("unknown",)], "id string"
    )


def read_stored_lines(spark, lake):
    return sorted(
        line
        for line, in collect_rows(read_raw_lines(spark, lake.raw).select("json_line"))
    )


def get_bytes_read(spark):
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


@pytest.mark.parametrize("by_name", [True, False])
def test_erases_only_matching_records_from_all_copies(
    spark, lake, ids, by_name, monkeypatch
):
    if not by_name:
        monkeypatch.setattr(erasure, "_NAMED_FILES", 0)
    etl.require_success(etl.run_jobs(spark, lake, "raw"))
    unaffected_files = data_files(f"{lake.raw}/processing_date=2025-01-03")

    erase_players(ids, lake)

    assert read_stored_lines(spark, lake) == sorted(
        RETAINED_LINES * 3 + RETAINED_LINES[:1]
    )
    assert data_files(f"{lake.raw}/processing_date=2025-01-03") == unaffected_files
    [retired_version] = list_retired_versions(spark, lake.dataset(TIER_TABLE))
    for tier_df in (
        spark.table(f"{lake.database}.{TIER_TABLE}"),
        read_dataset(spark, retired_version),
    ):
        assert_same_rows(
            tier_df.select("idpersona", "categoria"),
            [("07", "Bronce")] * 4 + [(None, "Bronce")] * 3,
        )
    assert collect_rows(etl.read_team_table(spark, lake.database)) == [
        (6.0, 1.5, 7, "Costa")
    ]
    assert not data_files(lake.progress("erasure"))

    files_before = data_files(lake.raw) | data_files(lake.dataset(TIER_TABLE))
    erase_players(ids, lake)
    assert data_files(lake.raw) | data_files(lake.dataset(TIER_TABLE)) == files_before


def test_file_without_matching_players_is_read_once(spark, lake):
    append_raw_lines(spark, lake, "2025-01-01", *ERASED_LINES, *RETAINED_LINES)
    append_raw_lines(spark, lake, "2025-01-02", *RETAINED_LINES[:2] * 20_000)
    zone_bytes = sum(map(len, data_files(lake.raw).values()))

    bytes_before = get_bytes_read(spark)
    erase_players(create_small_dataframe(spark, [("7",)], "id string"), lake)

    assert zone_bytes <= get_bytes_read(spark) - bytes_before < 1.5 * zone_bytes
    assert read_stored_lines(spark, lake) == sorted(
        RETAINED_LINES + RETAINED_LINES[:2] * 20_000
    )


def test_report_counts_duplicate_malformed_and_null_id_records(
    spark, lake, ids, many_partitions
):
    etl.require_success(etl.run_jobs(spark, lake, "raw"))

    def erase_and_summarize():
        return erase_players(ids, lake).groupBy("table_name").sum("records", "erased")

    assert_same_rows(
        erase_and_summarize(),
        [
            (RAW_TABLE, 29, 10),
            (TIER_TABLE, 17, 10),
            (erasure.RETIRED_TIER_TABLE, 17, 10),
        ],
    )
    assert_same_rows(
        erase_and_summarize(),
        [(RAW_TABLE, 19, 0), (TIER_TABLE, 7, 0), (erasure.RETIRED_TIER_TABLE, 7, 0)],
    )


def test_erasure_handles_nulls_and_special_characters_in_partition_values(spark, lake):
    days = [None, "a+b c", "1/2=3", "100%", "%41", "Cádiz", "[x]*", "two\nlines"]
    for day in days:
        append_raw_lines(spark, lake, day, ERASED_LINES[0], RETAINED_LINES[0])

    report_df = erase_players(
        create_small_dataframe(spark, [("7",)], "id string"), lake
    )

    daily_counts_df = report_df.groupBy(partition_value(DATE, col("file"))).sum(
        "records", "erased"
    )
    assert_same_rows(daily_counts_df, [(day, 2, 1) for day in days])
    assert_same_rows(
        read_raw_lines(spark, lake.raw).select(DATE, "json_line"),
        [(day, RETAINED_LINES[0]) for day in days],
    )


def test_metrics_scan_raw_zone_and_tier_table_only_after_erasure(
    spark, awkward_dir, monkeypatch
):
    original_checkpoint = maintenance.checkpoint
    plans = []

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(maintenance, "checkpoint", checkpoint_spy)
    maintenance.erase_players(spark, awkward_dir)

    assert ["FileScan text" in plan for plan in plans] == [False, True]
    assert [f".{TIER_TABLE}[" in plan for plan in plans] == [False, True]


def test_interrupted_erasure_can_be_retried_without_data_loss(
    spark, lake, ids, monkeypatch
):
    original_replace = StoragePath.replace

    def failing_replace(source, target):
        if "2025-01-02" in str(target):
            raise OSError("lost")
        original_replace(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "replace", failing_replace)
        erase_players(ids, lake)
    assert [
        line for line in read_stored_lines(spark, lake) if line not in ERASED_LINES
    ] == sorted(RETAINED_LINES * 3 + RETAINED_LINES[:1])

    erase_players(ids, lake)
    assert read_stored_lines(spark, lake) == sorted(
        RETAINED_LINES * 3 + RETAINED_LINES[:1]
    )


def test_team_partitions_are_written_by_tasks_and_registered_once(
    spark, lake, ids, monkeypatch
):
    original_layout = catalog.dataset_layout
    inspected_paths = []

    def layout_spy(session, path):
        inspected_paths.append(path)
        return original_layout(session, path)

    monkeypatch.setattr(catalog, "dataset_layout", layout_spy)
    erase_players(ids, lake)

    assert inspected_paths.count(lake.dataset(TEAM_TABLE)) == 1
    # Expect exactly one file; the Hadoop writer would also create a checksum file.
    [file] = Path(lake.dataset(TEAM_TABLE)).glob("*/*")
    assert file.parent.name == "EquipoVoleyPlaya=Costa"
    assert collect_rows(etl.read_team_table(spark, lake.database)) == [
        (6.0, 1.5, 7, "Costa")
    ]
