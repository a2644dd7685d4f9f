"""Test executor-side I/O for zones and tables with many partitions. Records and malformed lines are synthetic."""

import gzip
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from ranklake.schema import DATE, TEAM_KEY
from ranklake.session import get_task_slots
from ranklake.sources import zones
from ranklake.sources.appends import LAKE_FOLDER, BatchAppender, stage_lines
from ranklake.sources.datasets import dataset_layout, read_data_files
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.mounted import (
    HIVE_DEFAULT_PARTITION,
    read_lines,
    write_task_folders,
)
from ranklake.sources.tables import create_small_dataframe
from ranklake.streaming.delivery import deliver_stream
from ranklake.streaming.runner import AVAILABLE_NOW
from tests.support import (
    assert_same_rows,
    data_files,
    make_envelopes_df,
    record,
    collect_rows,
    settings,
)

PARTITION_KEYS = [DATE, TEAM_KEY]
EDGE_CASE_TEAMS = [
    "007",
    "Cádiz A/B",
    "a=b",
    "100%",
    "%41",
    " a+b ",
    "..",
    "_x",
    "tab\tand\nbreak",
    "🏐",
]


def deliver(spark, lake, teams):
    records = [record(i, team=team) for i, team in enumerate(teams)]
    zones.append_landing_records(make_envelopes_df(spark, records), lake.landing)
    deliver_stream(
        zones.read_record_stream(spark, lake.landing),
        lake,
        AVAILABLE_NOW,
        keys=PARTITION_KEYS,
    ).awaitTermination()


def test_partition_directories_are_moved_and_listed_on_executors(
    spark, lake, monkeypatch
):
    teams = EDGE_CASE_TEAMS + [f"Club {i}" for i in range(20 * get_task_slots(spark))]
    original_move_to = StoragePath.move_to
    driver_moves = []
    monkeypatch.setattr(
        StoragePath,
        "move_to",
        lambda source, target: driver_moves.append(original_move_to(source, target)),
    )

    deliver(spark, lake, teams * 3)
    deliver(spark, lake, teams)

    assert len(driver_moves) < len(teams) / 4
    assert len(data_files(lake.raw)) == 2 * len(teams)
    partitioned_df = zones.read_partitioned_lines(spark, lake, PARTITION_KEYS).select(
        "json_line", *PARTITION_KEYS
    )
    assert partitioned_df.inputFiles() == []
    assert_same_rows(
        partitioned_df.select(PARTITION_KEYS),
        [("2025-07-01", team) for team in teams * 4],
    )
    assert_same_rows(
        partitioned_df,
        collect_rows(
            zones.read_raw_lines(spark, lake.raw).select(partitioned_df.columns)
        ),
    )


def test_mounted_and_spark_writers_use_same_partition_directories(
    spark, lake, monkeypatch
):
    deliver(spark, lake, EDGE_CASE_TEAMS)
    expected = [(team,) for team in EDGE_CASE_TEAMS * 2]
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "mounted_path", None)
        deliver(spark, lake, EDGE_CASE_TEAMS)
        assert_same_rows(
            zones.read_partitioned_lines(spark, lake, PARTITION_KEYS).select(TEAM_KEY),
            expected,
        )
    assert_same_rows(
        zones.read_partitioned_lines(spark, lake, PARTITION_KEYS).select(TEAM_KEY),
        expected,
    )
    assert len({file.parent for file in data_files(lake.raw)}) == len(EDGE_CASE_TEAMS)


def read_staged_files(lake):
    """Return sorted (directory, content) pairs for the files staged by tasks."""
    files = data_files(lake.root).items()
    return sorted(
        ("/".join(file.relative_to(lake.root).parts[1:-1]), content.decode())
        for file, content in files
    )


def test_arrow_batch_is_converted_once_for_all_output_files(spark, lake):
    def encode_with_batch_size(batch):
        return [f"{line}/{len(batch)} ".encode() for line in batch[0].to_pylist()]

    df = spark.range(6, numPartitions=1).selectExpr(
        "'raw'", "array(string(id DIV 2))", "id DIV 2 AS line"
    )
    staging_path = StoragePath.of(spark, lake.root)
    write_task_folders(
        df,
        staging_path,
        ["k"],
        "",
        lambda file, chunks: file.writelines(sum(chunks, [])),
        encode_with_batch_size,
    )
    assert read_staged_files(lake) == [(f"raw/k={i}", f"{i}/6 " * 2) for i in range(3)]


def test_null_empty_and_missing_partition_values_route_consistently_across_batches(
    spark, lake
):
    rows = [
        ("errors", [], "a"),
        ("log", None, ""),
        ("raw", ["1"], "ñ"),
        ("raw", ["1", ""], None),
    ]
    rows += [("raw", [None, "2"], "b")] * 5
    lines_df = create_small_dataframe(
        spark, rows, f"{LAKE_FOLDER} string, levels array<string>, line string"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        stage_lines(lines_df, lake, ["x", "y"])
    assert read_staged_files(lake) == [
        ("errors", "a\n"),
        ("log", "\n"),
        ("raw/x=1", "ñ\n"),
        (f"raw/x=1/y={HIVE_DEFAULT_PARTITION}", "\n"),
        (f"raw/x={HIVE_DEFAULT_PARTITION}/y=2", "b\n" * 5),
    ]


def test_retry_after_failed_move_commits_lines_exactly_once(spark, lake):
    rows = [("raw", ["day", str(i)], f"line {i}") for i in range(50)]
    lines_df = create_small_dataframe(
        spark, rows, f"{LAKE_FOLDER} string, levels array<string>, line string"
    )
    conflicting_file = Path(lake.raw, f"{DATE}=day", f"{TEAM_KEY}=25")
    conflicting_file.parent.mkdir(parents=True)
    conflicting_file.touch()

    with pytest.raises(PySparkException):
        BatchAppender(spark, lake, "job").append(
            0, lambda staging_lake: stage_lines(lines_df, staging_lake, PARTITION_KEYS)
        )
    conflicting_file.unlink()
    assert not BatchAppender(spark, lake, "job").append(
        0, lambda staging_lake: stage_lines(lines_df, staging_lake, PARTITION_KEYS)
    )

    stored_df = zones.read_partitioned_lines(spark, lake, PARTITION_KEYS).select(
        TEAM_KEY, "json_line"
    )
    assert_same_rows(
        stored_df, [(partition_values[1], line) for _, partition_values, line in rows]
    )


@pytest.mark.parametrize("split_bytes", [1, 7, 1000])
def test_read_lines_matches_spark_reader(spark, lake, split_bytes):
    partition_dir = Path(lake.raw, "team=a%2Fñ")
    partition_dir.mkdir(parents=True)
    content = "\ufefffirst\n\n\ufeffmarked\r\nañadido\nunended".encode()
    files = {
        "plain": content,
        "packed.gz": gzip.compress(content),
        "empty": b"",
        "_hidden": b"x",
        ".hidden": b"x",
    }
    for name, data in files.items():
        (partition_dir / name).write_bytes(data)

    actual_df = read_lines(
        spark, StoragePath.of(spark, lake.raw), 1, split_bytes
    ).selectExpr("line", "values[0]")
    assert_same_rows(
        actual_df,
        collect_rows(zones.read_raw_lines(spark, lake.raw).select("json_line", "team")),
    )


def test_schema_merge_reads_one_file_per_distinct_schema(spark, lake, monkeypatch):
    path = lake.dataset("teams")
    tables = {str(i): {"total": [1.0]} for i in range(600)}
    tables |= {"0 ñ%2F}": {"early": ["x"], "total": [1.0]}, "z": {"late": [1]}}
    for team, columns in tables.items():
        Path(path, f"team={team}").mkdir(parents=True)
        pq.write_table(pa.table(columns), Path(path, f"team={team}", "part-0.parquet"))
    expected_schema = read_data_files(spark, path).schema.add("team", "string")
    original_parquet = DataFrameReader.parquet
    input_files = []

    def parquet_spy(reader, *paths):
        df = original_parquet(reader, *paths)
        input_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)

    assert dataset_layout(spark, path) == (expected_schema, ["team"])
    assert sorted(expected_schema.names) == ["early", "late", "team", "total"]
    assert len(input_files) == 3
