"""Test publishing files and tables to the landing zone. Malformed files are synthetic."""

import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import current_timestamp, lit

from ranklake.plans import publishing as jobs
from ranklake.queries import publishing
from ranklake.schema import PLAYER_COLUMNS, PLAYER_KEYS
from ranklake.sources import brokers, zones
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.ranking_files import (
    read_ranking_files,
    read_ranking_files_stream,
    write_ranking_files,
)
from ranklake.sources.tables import create_small_dataframe
from ranklake.streaming.deduplication import publish_new_files
from ranklake.streaming.runner import AVAILABLE_NOW
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_envelopes_df,
    collect_rows,
    table,
    decode_base64_json,
)

TWO_PLAYERS = json.dumps(
    [{"IdPersona": str(i), "ApellidosNombre": "EJEMPLO, ALEX"} for i in (1, 2)]
)


def expected_elements(data_dir):
    return [
        (file["file_id"], position, key, by_hand.canonical(value), is_sent)
        for file in table(data_dir, "ranking_files")
        for position, value, key, is_sent in by_hand.elements(file["file_text"])
    ]


@pytest.fixture
def inbox(tmp_path):
    inbox_dir = tmp_path / "inbox"
    (inbox_dir / "later").mkdir(parents=True)
    (inbox_dir / "sound.json").write_text(TWO_PLAYERS)
    return inbox_dir


def test_read_json_array_preserves_every_element(spark, data_dir):
    actual = collect_rows(publishing.read_json_array(spark, data_dir))
    assert_same_rows(
        [
            (file_id, position, by_hand.canonical(json.loads(text)), is_sent)
            for file_id, position, text, is_sent in actual
        ],
        [
            (file_id, position, value, is_sent)
            for file_id, position, _, value, is_sent in expected_elements(data_dir)
        ],
    )


def test_load_publishes_elements_until_first_failure(spark, data_dir):
    published = collect_rows(publishing.publish_ranking_files(spark, data_dir))
    assert len({record_id for _, _, record_id, _, _ in published if record_id}) == len(
        published
    )
    assert_same_rows(
        [
            (file_id, position, key, by_hand.canonical(decode_base64_json(data)), True)
            for file_id, position, _, key, data in published
        ],
        [element for element in expected_elements(data_dir) if element[-1]],
    )


def test_resume_processes_exactly_the_unsent_elements(spark, data_dir):
    resumed = collect_rows(publishing.resume_stopped_loads(spark, data_dir))
    assert_same_rows(
        [
            (*row[:-1], by_hand.canonical(decode_base64_json(row[-1])))
            for row in resumed
        ],
        [
            (file_id, position, "quarantined" if key is None else "sent", key, value)
            for file_id, position, key, value, is_sent in expected_elements(data_dir)
            if not is_sent
        ],
    )


def test_publishing_preserves_typed_ranking_values(spark, data_dir):
    published = collect_rows(publishing.publish_ranking_table(spark, data_dir))
    assert len({row[0] for row in published if row[0]}) == len(published)
    assert all(
        decode_base64_json(row[2]) == dict(zip(PLAYER_KEYS, row[3:7]))
        for row in published
    )
    assert_same_rows(
        [(row[1], *row[3:]) for row in published],
        [
            (str(entry["idpersona"]), *entry.values(), 4)
            for entry in table(data_dir, "ranking_entries")
        ],
    )


def test_publishing_preserves_nested_columns(spark, awkward_dir):
    column_to_json_key = dict(zip(PLAYER_COLUMNS, PLAYER_KEYS))
    expected = [
        (
            str(row["idpersona"]),
            by_hand.canonical(
                {
                    column_to_json_key.get(name, name): value
                    for name, value in row.items()
                }
            ),
        )
        for row in table(awkward_dir, "raw_players")
    ]
    keyed_records = collect_rows(publishing.publish_keyed_records(spark, awkward_dir))
    assert_same_rows(
        [
            (key, by_hand.canonical(decode_base64_json(data)))
            for _, key, data in keyed_records
        ],
        expected,
    )


def test_load_report_includes_every_input_file(spark, lake, inbox):
    (inbox / "empty.json").write_bytes(b"")
    (inbox / "latin1.json").write_bytes(
        TWO_PLAYERS.replace("ALEX", "IÑAKI").encode("latin-1")
    )
    (inbox / "marked.json").write_text(TWO_PLAYERS, encoding="utf-8-sig")
    (inbox / "later" / "an object.json").write_text("{}")
    (inbox / "later" / "stopped.json").write_text(
        '[{"IdPersona": 1}, {"IdPersona": 2}]'
    )

    jobs.publish_files(read_ranking_files(spark, str(inbox)), lake, "monday")

    assert_same_rows(
        jobs.read_load_reports(spark, lake).select(
            "file_name", "status", "records_sent"
        ),
        [
            ("sound.json", "complete", 2),
            ("empty.json", "bad_json", 0),
            ("latin1.json", "bad_json", 0),
            ("marked.json", "bad_json", 0),
            ("an object.json", "not_array", 0),
            ("stopped.json", "stopped", 1),
        ],
    )


def test_publishing_is_idempotent_per_load_id(spark, lake, inbox):
    for load_id in ("week 1/a", "week 1/a", "week 2"):
        jobs.publish_files(read_ranking_files(spark, str(inbox)), lake, load_id)
    published = zones.read_records(spark, lake.landing).orderBy("recordid").collect()
    assert (
        len({row.recordid for row in published})
        == len({row.sequence_no for row in published})
        == len(published)
        == 4
    )
    assert published[0].sequence_no < published[1].sequence_no


def test_missing_input_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_ranking_files(spark, str(tmp_path / "nowhere"))


def test_file_stream_deduplicates_content_across_restarts_and_accepts_old_files(
    spark, lake, inbox
):
    def publish_and_collect_keys():
        publish_new_files(
            read_ranking_files_stream(spark, str(inbox)), lake, AVAILABLE_NOW
        ).awaitTermination()
        return sorted(
            row.partition_key
            for row in zones.read_records(spark, lake.landing).collect()
        )

    (inbox / "copy.json").write_text(TWO_PLAYERS)
    assert publish_and_collect_keys() == ["1", "2"]
    (inbox / "later" / "late copy.json").write_text(TWO_PLAYERS)
    (inbox / "later" / "new.json").write_text(TWO_PLAYERS.replace('"2"', '"3"'))
    os.utime(inbox / "later" / "new.json", (0, 0))
    assert publish_and_collect_keys() == ["1", "1", "2", "3"]


def test_broker_messages_round_trip_through_records(spark):
    messages = [
        (b"7", TWO_PLAYERS.encode(), 0, 1),
        (None, b"\xff", 1, 0),
        (b"7", None, 0, 2),
    ]
    messages_df = create_small_dataframe(
        spark, messages, "key binary, value binary, partition int, offset bigint"
    )
    records_df = brokers.from_messages(
        messages_df.withColumns(
            {"topic": lit("ranking"), "timestamp": current_timestamp()}
        )
    )

    assert records_df.dtypes == make_envelopes_df(spark, []).dtypes
    first_seq, other_partition_seq, second_seq = (
        row.sequence_no for row in records_df.collect()
    )
    assert first_seq < second_seq and other_partition_seq not in (first_seq, second_seq)
    assert collect_rows(brokers.to_messages(records_df)) == [
        ("7", TWO_PLAYERS.encode()),
        ("None", b"\xff"),
        ("7", None),
    ]


def test_ranking_files_round_trip_preserves_ids_names_and_timestamps(
    spark, awkward_dir, tmp_path
):
    files_df = spark.read.parquet(f"{awkward_dir}/ranking_files.parquet")
    write_ranking_files(files_df, str(tmp_path / "unpacked"))
    assert_same_rows(
        read_ranking_files(spark, str(tmp_path / "unpacked")).select(files_df.columns),
        collect_rows(files_df),
    )


def test_ranking_files_are_written_to_disk_and_read_via_manifest(
    spark, tmp_path, monkeypatch
):
    texts = [
        TWO_PLAYERS,
        "",
        "\ufeff[]\n",
        f"[{' ' * 5_000_000}]",
        *(f'["ñ{i}"]' for i in range(40)),
    ]
    output_dir = tmp_path / "un packed"
    write_ranking_files(
        create_small_dataframe(
            spark, list(enumerate(texts)), "file_id bigint, file_text string"
        ),
        str(output_dir),
    )

    files_df = read_ranking_files(spark, str(output_dir))
    assert all("/_manifest/" in file for file in files_df.inputFiles())
    assert_same_rows(files_df, list(enumerate(texts)))
    paths_by_content = {
        file.read_bytes().decode(): file for file in output_dir.glob("*/*.json")
    }
    assert sorted(paths_by_content) == sorted(f"{text}\n" for text in texts)

    paths_by_content[f"{TWO_PLAYERS}\n"].write_bytes(b"\xff\n")
    paths_by_content["\n"].unlink()
    expected = [(0, None), *list(enumerate(texts))[2:]]
    assert_same_rows(read_ranking_files(spark, str(output_dir)), expected)
    monkeypatch.setattr(StoragePath, "mounted_path", None)
    assert_same_rows(read_ranking_files(spark, str(output_dir)), expected)


def test_files_written_without_mount_are_readable_from_mount(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files_df = spark.read.parquet(f"{awkward_dir}/ranking_files.parquet")
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "mounted_path", None)
        write_ranking_files(files_df, str(tmp_path / "unpacked"))
    assert_same_rows(
        read_ranking_files(spark, str(tmp_path / "unpacked")).select(files_df.columns),
        collect_rows(files_df),
    )
