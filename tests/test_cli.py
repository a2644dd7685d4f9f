"""End-to-end tests for the CLI."""

import json
from pathlib import Path

import pytest

from ranklake.cli import main
from ranklake.sources.snapshots import SnapshotTable
from ranklake.sources.tables import create_small_dataframe
from tests.support import assert_same_rows

PLAYERS = [
    {
        "IdPersona": "1",
        "ApellidosNombre": "EJEMPLO, ALEX",
        "Puntos": "12,345",
        "EquipoVoleyPlaya": "Costa",
    },
    {
        "IdPersona": "2",
        "ApellidosNombre": "EJEMPLO, CRIS",
        "Puntos": "n/a",
        "EquipoVoleyPlaya": "Costa",
    },
    {"IdPersona": "3", "Puntos": "50", "EquipoVoleyPlaya": "Duna"},
    {
        "IdPersona": "4",
        "ApellidosNombre": "EJEMPLO, DANI",
        "Puntos": "150",
        "EquipoVoleyPlaya": "Duna",
    },
]


@pytest.fixture
def ranking_file(tmp_path):
    file = tmp_path / "ranking.json"
    file.write_text(json.dumps(PLAYERS))
    return str(file)


@pytest.fixture
def command(spark, lake):
    def run_command(*args):
        assert main([*args, "--lake", lake.root, "--database", lake.database]) == 0

    return run_command


def test_run_command_builds_ranking_from_file(spark, lake, command, ranking_file):
    command("run", ranking_file, "--load-id", "july", "--output", lake.path("result"))
    expected = [("Costa", 12345.0, 12345.0, 1, 1, 1), ("Duna", 50.0, 50.0, 1, 0, 2)]
    assert_same_rows(spark.read.parquet(lake.path("result")), expected)


def test_pipeline_steps_run_individually(spark, lake, command, ranking_file, capsys):
    command("publish", ranking_file, "--load-id", "july")
    assert "stopped" in capsys.readouterr().out
    command("resume", ranking_file, "--load-id", "july")
    command("deliver", "--drain")
    command("retry")
    assert "still_failed" in capsys.readouterr().out
    command("batch")
    assert "team_aggregation: SUCCEEDED" in capsys.readouterr().out

    command("rank", "players", "--output", lake.path("players"))
    ranks_df = spark.read.parquet(lake.path("players")).select("idpersona", "place")
    assert_same_rows(ranks_df, [("1", 1), ("4", 2), ("3", 3)])
    command("sql", "SELECT sum(Puntos) AS total FROM raw", "--name", "total")
    assert "12545.0" in capsys.readouterr().out
    command("follow", "team-totals", "--drain")
    totals_df = SnapshotTable(spark, lake.table("team_totals")).read()
    assert_same_rows(
        totals_df, [("Costa", 12345.0, 12345.0, 1), ("Duna", 200.0, 100.0, 2)]
    )

    job_args = [
        "--job-name",
        "tiers",
        "--database",
        lake.database,
        "--table-name",
        "raw",
    ]
    assert main(["classify", *job_args, "--output-path", lake.path("tiers")]) == 0
    assert (Path(lake.path("tiers")) / "Categoria=Platino").is_dir()


def test_watched_directory_is_delivered_compacted_and_aggregated(
    spark, lake, command, tmp_path, capsys
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "ranking.json").write_text(json.dumps(PLAYERS))
    command("watch", str(inbox), "--drain")
    command("deliver", "--drain")
    command("compact", lake.path("compact"), "--dates", "2000-01-01", "2999-12-31")
    assert spark.read.text(lake.path("compact")).count() == 2
    command("discover")
    assert "EquipoVoleyPlaya" in capsys.readouterr().out

    job_args = [
        "--database",
        lake.database,
        "--table-name",
        "raw",
        "--output-path",
        lake.path("teams"),
    ]
    assert main(["aggregate", *job_args]) == 0
    assert (Path(lake.path("teams")) / "EquipoVoleyPlaya=Duna").is_dir()


def test_duplicate_load_is_detected_and_repaired(
    spark, lake, command, tmp_path, capsys
):
    ranking_path = str(tmp_path / "ranking")
    ranking_df = create_small_dataframe(
        spark,
        [("1", "1,500", "Costa")],
        "idpersona string, puntos string, equipovoleyplaya string",
    )
    ranking_df.write.parquet(ranking_path)
    for load_id in ("first", "second"):
        command("send", ranking_path, "--load-id", load_id)
    command("deliver", "--drain")
    command("batch", "--date-folders", "--no-team-folders")
    command("dedup")
    assert "1500.0" in capsys.readouterr().out
    command("backfill", "--dates", "2000-01-01", "2999-12-31")
    assert_same_rows(
        spark.table(f"{lake.database}.points_category").select("puntos", "categoria"),
        [(1500.0, "Oro")],
    )

    old_partition = Path(lake.raw) / "processing_date=2020-01-01"
    old_partition.mkdir()
    (old_partition / "lines.json").write_text(
        '{"Puntos": 7, "EquipoVoleyPlaya": "Duna"}\n'
    )
    command("accumulate", "--before", "2021-01-01")
    assert_same_rows(
        SnapshotTable(spark, lake.table("teams")).read(),
        [("Duna", 7.0, 7.0, 1, "2020-01-01", 1)],
    )
    command("upsert", lake.landing)
    assert "updated" in capsys.readouterr().out


def test_records_are_partitioned_by_team_appended_and_erased(
    spark, lake, command, ranking_file
):
    command("publish", ranking_file, "--load-id", "july")
    command("deliver", "--drain", "--keys", "processing_date", "EquipoVoleyPlaya")
    assert {partition_dir.name for partition_dir in Path(lake.raw).glob("*/*")} == {
        "EquipoVoleyPlaya=Costa",
        "EquipoVoleyPlaya=Duna",
    }

    command("append", "--before", "9999-01-01")
    create_small_dataframe(spark, [("1",)], "idpersona string").write.parquet(
        lake.path("ids")
    )
    command("erase", lake.path("ids"))
    assert_same_rows(
        spark.table(f"{lake.database}.points_category").select("idpersona"), [("3",)]
    )
    assert spark.read.text(lake.raw).count() == 1


def test_query_command_lists_and_runs_builtin_queries(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "Each team's total points." in capsys.readouterr().out
    assert main(["query", "team_total_points", awkward_dir]) == 0
    assert "total_puntos_equipo" in capsys.readouterr().out
