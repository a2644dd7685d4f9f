"""Tests for schema discovery, the batch jobs and the catalog. The malformed lines are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ranklake.plans import analysis, discovery, etl, maintenance
from ranklake.schema import PLAYER_KEYS
from ranklake.session import get_task_slots
from ranklake.sources.catalog import (
    qualify_table_name,
    read_catalog_table,
    register_dataset,
    register_view,
)
from ranklake.sources.datasets import read_dataset
from ranklake.sources.lake import TEAM_TABLE, TIER_TABLE
from ranklake.sources.tables import create_small_dataframe
from ranklake.sources.zones import read_raw_lines
from tests.support import (
    append_raw_lines,
    assert_same_rows,
    data_files,
    get_executed_plan,
    collect_rows,
    settings,
)

# Points, team and expected tier.
GOLDEN_ROWS = [
    (21922.0, "Costa Norte", "Platino"),
    (10000.0, "Costa Norte", "Platino"),
    (9999.0, "Costa Norte", "Oro"),
    (1000.0, "Cádiz A/B", "Oro"),
    (999.5, "Cádiz A/B", "Plata"),
    (None, "Cádiz A/B", "Bronce"),
    (100.0, None, "Plata"),
    (99.75, None, "Bronce"),
    (-5.0, "", "Bronce"),
    (None, "007", "Bronce"),
    (1.005, "costa norte", "Bronce"),
]
GOLDEN_TEAMS = [
    ("Costa Norte", 41921.0, 13973.67, 3),
    ("Cádiz A/B", 1999.5, 999.75, 3),
    (None, 199.75, 99.88, 2),
    ("", -5.0, -5.0, 1),
    ("007", None, None, 1),
    ("costa norte", 1.005, 1.01, 1),
]


def register_golden(spark, lake, points_type="double"):
    df = create_small_dataframe(
        spark, GOLDEN_ROWS, "Puntos double, EquipoVoleyPlaya string, expected string"
    )
    df.withColumn("Puntos", df.Puntos.cast(points_type)).write.parquet(
        lake.path("golden")
    )
    register_dataset(spark, lake, "golden", lake.path("golden"))


@pytest.mark.parametrize("points_type", ["double", "string"])
def test_both_jobs_match_golden_output(spark, lake, points_type):
    register_golden(spark, lake, points_type)
    etl.require_success(etl.run_jobs(spark, lake, "golden"))

    tier_df = read_catalog_table(spark, lake.database, TIER_TABLE)
    assert tier_df.columns == ["Puntos", "EquipoVoleyPlaya", "expected", "Categoria"]
    assert_same_rows(tier_df.drop("expected"), GOLDEN_ROWS)
    team_columns = [
        "EquipoVoleyPlaya",
        "total_puntos_equipo",
        "media_puntos_equipo",
        "numero_jugadores",
    ]
    assert_same_rows(
        etl.read_team_table(spark, lake.database).select(team_columns), GOLDEN_TEAMS
    )

    tier_files = list(Path(lake.dataset(TIER_TABLE)).glob("*/*.parquet"))
    assert sorted(file.parent.name for file in tier_files) == sorted(
        {f"Categoria={tier}" for _, _, tier in GOLDEN_ROWS}
    )
    assert (Path(lake.dataset(TEAM_TABLE)) / "EquipoVoleyPlaya=007").is_dir()
    for file in Path(lake.processed).glob("*/*/*.parquet"):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_output_is_registered_when_later_job_fails(spark, lake):
    create_small_dataframe(spark, [(5.0,)], "puntos double").write.parquet(
        lake.path("teamless")
    )
    register_dataset(spark, lake, "teamless", lake.path("teamless"))

    runs = etl.run_jobs(spark, lake, "teamless")

    assert [run.status for run in runs] == ["SUCCEEDED", "FAILED"]
    assert read_catalog_table(spark, lake.database, TIER_TABLE).count() == 1
    with pytest.raises(RuntimeError, match="team_aggregation failed"):
        etl.require_success(runs)


def test_missing_raw_zone_fails_run_and_preserves_existing_output(spark, lake):
    register_golden(spark, lake)
    etl.run_points_category_job(
        spark, "earlier", lake.database, "golden", lake.dataset(TIER_TABLE)
    )

    failed_run, skipped_run = etl.run_batch_etl(spark, lake)

    assert (failed_run.status, skipped_run.status) == (
        "FAILED",
        "SKIPPED",
    ) and "no raw zone" in failed_run.error
    assert read_catalog_table(spark, lake.database, TIER_TABLE).count() == len(
        GOLDEN_ROWS
    )


def test_table_registration_is_idempotent(spark, lake):
    register_golden(spark, lake)
    etl.run_team_aggregation_job(
        spark,
        "flat",
        lake.database,
        "golden",
        lake.dataset(TEAM_TABLE),
        team_folders=False,
    )
    for _ in range(2):
        assert discovery.register_processed_tables(spark, lake) == [TEAM_TABLE]
        assert etl.read_team_table(spark, lake.database).count() == len(GOLDEN_TEAMS)


def test_managed_table_is_never_replaced(spark, lake):
    register_golden(spark, lake)
    spark.range(3).write.saveAsTable(qualify_table_name(lake.database, "theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        register_dataset(spark, lake, "theirs", lake.path("golden"))
    assert read_catalog_table(spark, lake.database, "theirs").count() == 3


def test_discovery_infers_typed_columns_for_all_keys(spark, lake):
    append_raw_lines(
        spark,
        lake,
        "2025-01-01",
        '{"Puntos": 1, "puntos": "x", "Licencia": {"a b": true, "OBJECT<": 1.5}, "Torneos": [{"n": 1}], "fields": 7}',
        '{"Puntos": 2.5, "Mixto": [1, "dos"], "Vacio": {}, "Nulo": null, "processing_date": 3, "PROCESSING_DATE": 4}',
        '[{"Puntos": "skipped"}]',
        '{"Puntos": "skipped"} x',
    )
    discovery.discover_raw_table(spark, lake)

    raw_df = read_catalog_table(spark, lake.database, "raw")
    assert dict(raw_df.dtypes) == {
        "Puntos": "double",
        "puntos_2": "string",
        "Licencia": "struct<OBJECT<:double,a b:boolean>",
        "Torneos": "array<struct<n:bigint>>",
        "fields": "bigint",
        "Mixto": "array<string>",
        "Vacio": "map<string,string>",
        "Nulo": "string",
        "PROCESSING_DATE_2": "bigint",
        "processing_date": "string",
    }
    assert raw_df.count() == 2
    assert_same_rows(
        raw_df.select(
            "Puntos", "puntos_2", "Licencia.`a b`", "fields", "Mixto", "processing_date"
        ),
        [
            (1.0, "x", True, 7, None, "2025-01-01"),
            (2.5, None, None, None, ["1", "dos"], "2025-01-01"),
        ],
    )


def test_wide_and_deeply_nested_fields_are_registered_with_reported_types(spark, lake):
    fields = {
        "many": {f"k{i}": {"n": i} for i in range(40)},
        "wide": dict.fromkeys(map(str, range(1100)), 1),
        "blank": {"": 1, "a`b": [1.5, 2]},
    }
    deep_json = "[" * 900 + "]" * 900
    very_deep_json = "[" * 5000 + "]" * 5000
    append_raw_lines(
        spark,
        lake,
        "2025-01-01",
        json.dumps(fields),
        f'{{"deep": {deep_json}, "bottomless": {{"a": {very_deep_json}}}}}',
    )
    profile_df = discovery.discover_raw_table(spark, lake, text_fields=PLAYER_KEYS)
    reported_types = dict(collect_rows(profile_df.select("field_name", "field_type")))
    etl.require_success(etl.run_jobs(spark, lake, "raw"))

    tier_df = read_catalog_table(spark, lake.database, TIER_TABLE)
    assert all(
        tier_df.schema[key].dataType.typeName() == reported_types[key]
        for key in (*fields, "deep")
    )
    assert dict(tier_df.dtypes)["bottomless"] == "map<string,string>"
    result_df = tier_df.selectExpr(
        "many.k39.n", "wide.`1099`", "blank.`a``b`", "deep" + "[0]" * 48, "bottomless.a"
    )
    assert_same_rows(
        result_df,
        [
            (39, 1, [1.5, 2.0], None, None),
            (None, None, None, deep_json[48:-48], very_deep_json),
        ],
    )


def test_batch_etl_handles_record_with_over_ten_thousand_keys(spark, lake):
    append_raw_lines(
        spark, lake, "2025-01-01", json.dumps({f"k{i}": "v" for i in range(10_001)})
    )
    etl.require_success(etl.run_batch_etl(spark, lake))
    assert collect_rows(
        read_catalog_table(spark, lake.database, TIER_TABLE).select("k10000")
    ) == [("v",)]


def test_duplicate_nested_key_uses_last_value(spark, lake):
    append_raw_lines(
        spark,
        lake,
        "2025-01-01",
        '{"lic": {"a": 1}}',
        '{"lic": {"a": 1, "a": 2, "b": "x"}}',
    )
    assert_same_rows(
        discovery.get_or_discover_raw_table(spark, lake).select("lic.a", "lic.b"),
        [(1, None), (2, "x")],
    )


def test_line_with_bom_is_skipped_even_at_start_of_file(spark, lake):
    append_raw_lines(spark, lake, "2025-01-01", '\ufeff{"marked": 1}')
    append_raw_lines(
        spark,
        lake,
        "2025-01-02",
        '\ufeff{"marked": 1}',
        '{"plain": 1}',
        '\ufeff{"marked": 1}',
    )
    assert collect_rows(discovery.get_or_discover_raw_table(spark, lake)) == [
        (1, "2025-01-02")
    ]
    assert (
        read_raw_lines(spark, lake.raw)
        .filter(r"""json_line = '\ufeff{"marked": 1}'""")
        .count()
        == 3
    )


def test_backfilled_column_is_readable_by_name(spark, lake):
    append_raw_lines(spark, lake, "2025-01-01", '{"Puntos": 1}', '{"Puntos": 100}')
    etl.require_success(etl.run_batch_etl(spark, lake, date_folders=True))
    append_raw_lines(spark, lake, "2025-01-02", '{"Puntos": 1000, "Dorsal": 7}')
    discovery.discover_raw_table(spark, lake, text_fields=PLAYER_KEYS)
    raw_df = discovery.get_or_discover_raw_table(spark, lake)
    maintenance.backfill_tier_table(
        raw_df, lake.dataset(TIER_TABLE), "2025-01-02", "2025-01-02"
    )
    discovery.register_processed_tables(spark, lake)
    tier_df = read_catalog_table(spark, lake.database, TIER_TABLE).select(
        "Puntos", "Dorsal", "IdPersona"
    )
    assert_same_rows(
        tier_df, [(1.0, None, None), (100.0, None, None), (1000.0, 7, None)]
    )


def test_spark_sql_preserves_team_names_and_prunes_partitions(spark, lake):
    teams = ["Ñ" * 200, "", None, "Costa", "Playa", "Duna"]
    append_raw_lines(
        spark,
        lake,
        "2025-01-01",
        *(json.dumps({"EquipoVoleyPlaya": team}) for team in teams),
    )
    etl.require_success(etl.run_batch_etl(spark, lake))
    team_names_df = spark.sql(
        f"SELECT EquipoVoleyPlaya FROM {qualify_table_name(lake.database, TEAM_TABLE)}"
    )
    assert_same_rows(team_names_df, [(team,) for team in teams])
    assert (
        get_executed_plan(team_names_df.filter("EquipoVoleyPlaya = 'Costa'")).count(
            "InMemoryFileIndex(1 paths)"
        )
        == 1
    )


@pytest.mark.parametrize(
    "table, date_folders, shuffles",
    [("flat", False, 0), ("flat", True, 1), ("raw", False, 1)],
)
def test_tier_job_shuffles_only_for_date_partitions_or_unknown_input_size(
    spark, lake, table, date_folders, shuffles, monkeypatch
):
    append_raw_lines(spark, lake, "2025-01-01", "{}", '{"Puntos": 100}')
    discovery.get_or_discover_raw_table(spark, lake).write.parquet(lake.path("flat"))
    register_dataset(spark, lake, "flat", lake.path("flat"))
    plans = []
    monkeypatch.setattr(
        etl,
        "write_partitioned_parquet",
        lambda df, *_: plans.append(get_executed_plan(df)),
    )

    etl.run_points_category_job(
        spark,
        "job",
        lake.database,
        table,
        lake.dataset(TIER_TABLE),
        date_folders=date_folders,
    )

    assert [plan.count("Exchange") for plan in plans] == [shuffles]


@pytest.mark.parametrize("split, fills_more_tasks", [("128m", False), ("1k", True)])
def test_tier_job_scales_file_count_with_size_and_keeps_nulls_and_duplicates(
    spark, lake, split, fills_more_tasks
):
    rows = GOLDEN_ROWS * 3 * get_task_slots(spark)
    path = lake.dataset(TIER_TABLE)
    df = create_small_dataframe(
        spark, rows, "Puntos double, EquipoVoleyPlaya string, expected string"
    ).drop("expected")
    df.coalesce(1).write.option("maxRecordsPerFile", len(GOLDEN_ROWS)).parquet(
        lake.path("pieces")
    )
    register_dataset(spark, lake, "pieces", lake.path("pieces"))

    # Read each input file as a separate split.
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split,
            "spark.sql.files.openCostInBytes": split,
        },
    ):
        etl.run_points_category_job(spark, "job", lake.database, "pieces", path)

    assert_same_rows(read_dataset(spark, path), rows)
    assert (
        len(data_files(f"{path}/Categoria=Oro")) > get_task_slots(spark)
    ) == fills_more_tasks


def test_write_failure_on_rerun_leaves_previous_table_readable(
    spark, lake, monkeypatch
):
    register_golden(spark, lake)
    etl.require_success(etl.run_jobs(spark, lake, "golden"))
    register_view(
        spark,
        lake,
        "broken",
        f"SELECT double(raise_error('lost')) AS Puntos FROM {lake.database}.golden",
    )
    # Skip the shuffle so the failure occurs in the write tasks.
    monkeypatch.setattr(etl, "cluster_by_key", lambda df, *_, **__: df)

    runs = etl.run_jobs(spark, lake, "broken")
    assert [run.status for run in runs] == ["FAILED", "SKIPPED"] and "lost" in runs[
        0
    ].error
    assert read_catalog_table(spark, lake.database, TIER_TABLE).count() == len(
        GOLDEN_ROWS
    )


def test_rerunning_discovery_detects_new_partitions_and_types(spark, lake):
    append_raw_lines(spark, lake, "2025-01-01", '{"Dorsal": 1}')
    discovery.discover_raw_table(spark, lake)
    append_raw_lines(spark, lake, "2025-01-02", '{"Dorsal": "2b"}')
    discovery.discover_raw_table(spark, lake)

    raw_df = read_catalog_table(spark, lake.database, "raw")
    assert_same_rows(raw_df, [("1", "2025-01-01"), ("2b", "2025-01-02")])
    assert "InMemoryFileIndex(1 paths)" in get_executed_plan(
        raw_df.filter("processing_date = '2025-01-02'")
    )


def test_batch_etl_handles_raw_zone_without_players(spark, lake):
    append_raw_lines(spark, lake, "2025-01-01", "not JSON")
    etl.require_success(etl.run_batch_etl(spark, lake))
    assert collect_rows(analysis.rank_teams_with_tier(spark, lake.database)) == []

    append_raw_lines(spark, lake, "2025-01-02", "{}")
    etl.require_success(etl.run_batch_etl(spark, lake))
    assert collect_rows(
        read_catalog_table(spark, lake.database, TIER_TABLE).select("categoria")
    ) == [("Bronce",)]


def test_run_sql_saves_result_and_rejects_write_statements(spark, lake):
    register_golden(spark, lake)
    query = "SELECT count(*) AS n FROM golden WHERE expected = :tier;"
    assert collect_rows(
        analysis.run_sql(spark, lake, query, "gold", {"tier": "Oro"})
    ) == [(2,)]
    assert collect_rows(spark.read.parquet(lake.path("answers", "gold"))) == [(2,)]

    for statement in (
        "DROP TABLE golden",
        "INSERT OVERWRITE golden SELECT 1, 'a', 'b'",
    ):
        with pytest.raises(AnalysisException):
            analysis.run_sql(spark, lake, statement, "harm")
    with pytest.raises(ValueError):
        analysis.run_sql(spark, lake, "SELECT 1", "../golden")
    assert read_catalog_table(spark, lake.database, "golden").count() == len(
        GOLDEN_ROWS
    )
    assert spark.catalog.currentDatabase() == "default"
