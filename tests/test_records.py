"""Tests for the record transform. The malformed payloads are synthetic."""

import base64
import json

from pyspark.sql.functions import lit, to_timestamp

from ranklake.operators import records
from ranklake.queries import ingest
from tests import by_hand
from tests.support import (
    NOON,
    assert_same_rows,
    b64,
    make_envelopes_df,
    collect_rows,
    table,
    decode_base64_json,
)

# Pairs of (payload, expected points or error type).
PAYLOADS = [
    ('{"Puntos":"12,345"}', 12345),
    ('{"Puntos":12345}', 12345),
    ('{"Puntos":"1,234,567.5"}', 1234567.5),
    ('{"Puntos":"1,5"}', 15),
    ('{"Puntos":"1.234,56"}', 1.23456),
    ('{"Puntos":" -1e3 "}', -1000),
    ('{"Puntos":"1_000"}', 1000),
    ('{"Puntos":1e300}', 1e300),
    ('{"Puntos":null,"Puntos":2}', 2),
    ('{"Punto\\u0073":"3"}', 3),
    ("{}", None),
    ('{"puntos":"x"}', None),
    ('{"x":{"Puntos":null,"Puntos":"n/a"}}', None),
    ('{"Puntos":1,"Puntos":null}', "bad_points"),
    *(
        (f'{{"Puntos":{value}}}', "bad_points")
        for value in ("null", "true", "[1,2]", "{}", "1e999")
    ),
    *(
        (f'{{"Puntos":"{text}"}}', "bad_points")
        for text in ("", "n/a", "12d", "0x1p3", "nan", "1e999", "١٢")
    ),
    *((text, "not_object") for text in ('[{"Puntos":1}]', "5", "null", '"{}"')),
    *(
        (text, "bad_json")
        for text in ("", "{broken", "{'Puntos':1}", '{"Puntos":NaN}', "\ufeff{}")
    ),
    ('{"a":' + "[" * 100_000, "bad_json"),
    *(('{"Puntos":1}' + suffix, "bad_json") for suffix in (" x", "]", ",0]", "{}")),
]


def run_transform(spark, ids_and_data, **options):
    rows = [
        (sequence_no, recordid, "key", NOON, data)
        for sequence_no, (recordid, data) in enumerate(ids_and_data)
    ]
    return (
        records.transform_records(make_envelopes_df(spark, rows), **options)
        .orderBy("sequence_no")
        .collect()
    )


def expected_records(data_dir):
    for row in table(data_dir, "stream_records"):
        _, fields = by_hand.verdict(row["recordid"], row["data_b64"])
        yield row, (
            fields
            if fields is None
            else fields | {"processing_date": row["arrival_ts"].date().isoformat()}
        )


def test_each_payload_yields_expected_points_or_error_type(spark):
    results = run_transform(spark, [("id", b64(payload)) for payload, _ in PAYLOADS])
    assert [
        (payload, row.error_type or row.puntos)
        for (payload, _), row in zip(PAYLOADS, results)
    ] == PAYLOADS


def test_failed_envelope_preserves_data_and_reports_first_error(spark):
    ids_and_data = [
        ("a", "e3!0="),
        ("b", "e30"),
        ("c", "/w=="),
        ("d", None),
        (None, "e30="),
        (None, "e30"),
    ]
    valid_row, *failed_rows = run_transform(spark, ids_and_data)
    assert (valid_row.result, valid_row.partition_keys) == (
        "Ok",
        {"processing_date": "2025-07-01"},
    )
    assert [(row.recordid, row.data_b64, row.error_type) for row in failed_rows] == [
        ("b", "e30", "bad_base64"),
        ("c", "/w==", "bad_utf8"),
        ("d", "", "missing_data"),
        ("unknown", "e30=", "missing_record_id"),
        ("unknown", "e30", "bad_base64"),
    ]
    assert {(row.result, row.partition_keys, row.json_line) for row in failed_rows} == {
        ("ProcessingFailed", None, None)
    }


def test_passthrough_fields_preserve_values_and_types(spark):
    passthrough_fields = {"IdPersona": 7, "text": "7", "ratio": 2.0, "none": None}
    passthrough_fields["Anterior"] = {"Puntos": "1,0", "processing_date": 1}
    [row] = run_transform(
        spark,
        [
            (
                "id",
                b64(
                    passthrough_fields | {"Puntos": "1,000", "processing_date": ["old"]}
                ),
            )
        ],
    )
    expected = passthrough_fields | {"Puntos": 1000.0, "processing_date": "2025-07-01"}
    assert by_hand.canonical(decode_base64_json(row.data_b64)) == by_hand.canonical(
        expected
    )


def test_large_payload_is_not_truncated(spark):
    remarks = 'a\\"ñ😀\n' * 200_000 + "x" * 20_000_000
    [row] = run_transform(spark, [("id", b64({"Observaciones": remarks, "Dorsal": 1}))])
    assert json.loads(row.json_line) == {
        "Observaciones": remarks,
        "Dorsal": 1,
        "processing_date": "2025-07-01",
    }


def test_processing_date_uses_injected_clock(spark):
    def transform(df):
        return records.standard_transform(
            df, clock=to_timestamp(lit("2030-01-02 23:59:00"))
        )

    [row] = run_transform(spark, [("id", "e30=")], transform=transform)
    assert json.loads(row.json_line) == {"processing_date": "2030-01-02"}


def test_transform_records_matches_reference_implementation(spark, data_dir):
    expected = [
        (
            (
                row["sequence_no"],
                row["recordid"] or "unknown",
                "ProcessingFailed",
                row["data_b64"] or "",
                *[None] * 5,
            )
            if fields is None
            else (
                row["sequence_no"],
                row["recordid"],
                "Ok",
                by_hand.canonical(fields),
                fields["processing_date"],
            )
            + by_hand.extract_player_fields(fields)
        )
        for row, fields in expected_records(data_dir)
    ]
    actual = []
    for sequence_no, recordid, result, data, *rest in collect_rows(
        ingest.transform_records(spark, data_dir)
    ):
        if result == "Ok":
            assert base64.b64decode(data).split(b"\n")[1:] == [b""]
            data = by_hand.canonical(decode_base64_json(data))
        actual.append((sequence_no, recordid, result, data, *rest))
    assert_same_rows(actual, expected)


def test_encoded_lines_match_reference_implementation(spark, data_dir):
    expected = [
        (row["sequence_no"], by_hand.canonical(fields))
        for row, fields in expected_records(data_dir)
        if fields
    ]
    encoded_rows = collect_rows(ingest.encode_records(spark, data_dir))
    assert all(data == b64(line + "\n") for _, line, data in encoded_rows)
    assert_same_rows(
        [
            (sequence_no, by_hand.canonical(json.loads(line)))
            for sequence_no, line, _ in encoded_rows
        ],
        expected,
    )


def test_delivered_lines_match_reference_implementation(spark, data_dir):
    expected = [
        (
            fields["processing_date"],
            *by_hand.extract_player_fields(fields),
            by_hand.canonical(fields),
        )
        for _, fields in expected_records(data_dir)
        if fields
    ]
    delivered_rows = collect_rows(ingest.deliver_stream(spark, data_dir))
    assert_same_rows(
        [(*row[:-1], by_hand.canonical(json.loads(row[-1]))) for row in delivered_rows],
        expected,
    )
