"""Tests for failure handling in batch appends and snapshot writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, length, lit, raise_error

from ranklake.session import default_settings
from ranklake.sources.appends import BatchAppender
from ranklake.sources.datasets import (
    encode_partition_key,
    read_dataset,
    decode_partition_key,
    list_retired_versions,
    write_partitioned_parquet,
    write_small_partitions,
)
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.scratch import create_scratch_folder
from ranklake.sources.snapshots import SnapshotTable
from ranklake.sources.tables import create_small_dataframe
from ranklake.sources.zones import read_error_records, write_error_records
from tests.awkward import TEAMS
from tests.support import NOON, make_envelopes_df, collect_rows, settings


def make_numbers_writer(spark):
    return lambda staging_lake: spark.range(6, numPartitions=3).write.parquet(
        staging_lake.path("numbers")
    )


def make_failing_df(spark):
    return spark.range(1).select(raise_error("lost").cast("int").alias("id"))


def read_stored_numbers(spark, lake):
    return sorted(row.id for row in spark.read.parquet(lake.path("numbers")).collect())


def test_batch_failing_during_staging_appends_nothing(spark, lake):
    def write_then_fail(staging_lake):
        make_numbers_writer(spark)(staging_lake)
        raise OSError("lost")

    with pytest.raises(OSError):
        BatchAppender(spark, lake, "job").append(0, write_then_fail)
    BatchAppender(spark, lake, "job").finish_interrupted()
    assert not Path(lake.path("numbers")).exists()

    assert BatchAppender(spark, lake, "job").append(0, make_numbers_writer(spark))
    BatchAppender(spark, lake, "job").finish_interrupted()
    assert read_stored_numbers(spark, lake) == list(range(6))


@pytest.mark.parametrize("by_retry", [True, False])
def test_batch_failing_during_file_move_is_committed_exactly_once(
    spark, lake, monkeypatch, by_retry
):
    original_move_to = StoragePath.move_to

    def move_all_but_one(source, target):
        if "part-00001" in str(source):
            raise OSError("lost")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoragePath, "move_to", move_all_but_one)
        BatchAppender(spark, lake, "job").append("a-1", make_numbers_writer(spark))

    if by_retry:
        assert not BatchAppender(spark, lake, "job").append(
            "a-1", make_numbers_writer(spark)
        )
    else:
        BatchAppender(spark, lake, "job").finish_interrupted()
    assert read_stored_numbers(spark, lake) == list(range(6))


def test_failed_publish_leaves_table_unchanged(spark, lake):
    table = SnapshotTable(spark, lake.table("numbers"))
    table.publish(spark.range(1), step=1)
    with pytest.raises(PySparkException):
        table.publish(make_failing_df(spark), step=2)
    assert (collect_rows(table.read()), table.notes()) == ([(0,)], {"step": 1})


def test_writer_prunes_only_its_own_versions(spark, lake):
    SnapshotTable(spark, lake.table("numbers")).publish(spark.range(1))
    table = SnapshotTable(spark, lake.table("numbers"), keep=2)
    for _ in range(5):
        table.publish(table.read().select((col("id") + 1).alias("id")))
    assert collect_rows(table.read()) == [(5,)]
    assert len(list(Path(lake.table("numbers")).glob("rows-*"))) == 3


@pytest.mark.parametrize("team", TEAMS, ids=range(len(TEAMS)))
def test_arbitrary_text_round_trips_as_partition_value(spark, lake, team):
    df = create_small_dataframe(spark, [(1, team)], "id int, team string")
    write_partitioned_parquet(
        encode_partition_key(df, "team"), lake.path("teams"), ["team"]
    )
    assert collect_rows(
        decode_partition_key(read_dataset(spark, lake.path("teams")), "team")
    ) == [(1, team)]


def test_small_partition_layout_matches_spark_writer(spark, lake):
    df = encode_partition_key(
        create_small_dataframe(spark, list(enumerate(TEAMS)), "id int, team string"),
        "team",
    )
    write_partitioned_parquet(df, lake.path("expected"), ["team"])
    write_small_partitions(df, lake.path("teams"), "team")

    actual_dirs, expected_dirs = (
        StoragePath.of(spark, lake.path(name)).folders()
        for name in ("teams", "expected")
    )
    assert actual_dirs == expected_dirs
    assert sorted(
        collect_rows(
            decode_partition_key(read_dataset(spark, lake.path("teams")), "team")
        )
    ) == list(enumerate(TEAMS))


def test_small_partition_overwrite_is_all_or_nothing(spark, lake):
    path = lake.path("numbers")
    df = create_small_dataframe(spark, [(0, "a"), (1, "b")], "id int, team string")
    write_small_partitions(df, path, "team")
    with pytest.raises(PySparkException):
        write_small_partitions(
            make_failing_df(spark).withColumn("team", lit("a")), path, "team"
        )
    assert read_stored_numbers(spark, lake) == [0, 1]

    write_small_partitions(df.filter("id = 1"), path, "team")
    assert read_stored_numbers(spark, lake) == [1]
    write_small_partitions(df.limit(0), path, "team")
    assert read_stored_numbers(spark, lake) == []
    assert len(list_retired_versions(spark, path)) == 2


def test_dataset_write_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_partitioned_parquet(spark.range(1), str(tmp_path), [])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_dataset_can_be_overwritten_after_failed_write(spark, lake):
    write_partitioned_parquet(spark.range(1), lake.path("numbers"), [])
    with pytest.raises(PySparkException):
        write_partitioned_parquet(make_failing_df(spark), lake.path("numbers"), [])
    assert read_stored_numbers(spark, lake) == [0]
    write_partitioned_parquet(spark.range(2), lake.path("numbers"), [])
    assert read_stored_numbers(spark, lake) == [0, 1]
    assert [
        collect_rows(read_dataset(spark, path))
        for path in list_retired_versions(spark, lake.path("numbers"))
    ] == [[(0,)]]


def test_large_failed_payload_is_read_back_without_truncation(spark, lake):
    errors_df = make_envelopes_df(
        spark, [(1, "r1", "key", NOON, "x" * 21_000_000)]
    ).withColumn("error_type", lit("bad_utf8"))
    write_error_records(errors_df, lake.errors)
    assert collect_rows(
        read_error_records(spark, lake.errors).select(length("data_b64"))
    ) == [(21_000_000,)]


def test_scratch_folder_is_inside_checkpoint_dir(spark):
    scratch_dir = str(create_scratch_folder(spark, "work"))
    assert (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ) in scratch_dir


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "work")


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark):
    with settings(spark, {"ranklake.test.theirs": "1"}):
        with default_settings(
            spark, {"ranklake.test.theirs": "2", "ranklake.test.ours": "3"}
        ):
            assert (
                spark.conf.get("ranklake.test.theirs"),
                spark.conf.get("ranklake.test.ours"),
            ) == ("1", "3")
        assert (
            spark.conf.get("ranklake.test.theirs"),
            spark.conf.get("ranklake.test.ours", None),
        ) == ("1", None)
