"""Tests for valid JSON edge cases that parsers often reject or alter. All data is synthetic."""

import base64
import json
import time

import pytest

from ranklake.operators import publishing, records
from ranklake.schema import RANKING_FILE_SCHEMA
from ranklake.sources.tables import create_small_dataframe
from tests.support import NOON, b64, make_envelopes_df

VALUES = [
    "9" * 1001,
    "[" * 1001 + "]" * 1001,
    '{"a":' * 20_000 + "1" + "}" * 20_000,
    f'{{"{"k" * 50_001}":1}}',
    "1e999",
    "1e-400",
    "0.12345678901234567890123",
    "12345678.0",
    '"a\\ud800b"',
    '["\\udc00\\\\ud800",{"x":-1E+999,"]":"[,:"},[]]',
]
MEMBERS = [
    *(f'"extra":{value}' for value in VALUES),
    f'"{"k" * 50_001}":"v"',
    '"k\\ud800":null',
    '"k\\uDC00":[1]',
]


def run_transform(spark, payloads):
    rows = [
        (sequence_no, "id", "key", NOON, b64(payload))
        for sequence_no, payload in enumerate(payloads)
    ]
    return (
        records.transform_records(make_envelopes_df(spark, rows).repartition(1))
        .orderBy("sequence_no")
        .collect()
    )


def collect_element_records(spark, file_contents):
    files_df = create_small_dataframe(
        spark,
        [(i, "f", NOON, text) for i, text in enumerate(file_contents)],
        RANKING_FILE_SCHEMA,
    )
    elements_df = publishing.read_json_array(publishing.parse_files(files_df)).filter(
        "sent"
    )
    return sorted(
        publishing.elements_to_records(elements_df, "load", python_keys=True).collect()
    )


def test_transform_preserves_json_members_verbatim(spark):
    prefix = '{"Puntos": "1,5", "IdPersona": 1,\n '
    suffix = ', "IdPersona": "\\ud83d\\ude00\\n"}'
    payloads = [prefix + member + suffix for member in MEMBERS]
    for member, row in zip(MEMBERS, run_transform(spark, payloads), strict=True):
        assert (row.result, row.puntos, row.fields["IdPersona"]) == ("Ok", 15, "😀\n")
        expected = {
            "was here": 0,
            "IdPersona": "😀\n",
            "Puntos": 15,
            "processing_date": "2025-07-01",
        }
        assert json.loads(row.json_line.replace(member, '"was here":0')) == expected


def test_invalid_payloads_with_edge_case_values_are_rejected(spark):
    malformed_payloads = [
        f"{{{member}{suffix}"
        for member in MEMBERS
        for suffix in ("", ",}", "} x", '},"":1', '},{"":1}')
    ]
    assert {row.error_type for row in run_transform(spark, malformed_payloads)} == {
        "bad_json"
    }
    assert {
        row.error_type
        for row in run_transform(spark, [f"[{value}]" for value in VALUES])
    } == {"not_object"}


def test_file_publishing_preserves_json_members_verbatim(spark):
    elements = [
        f'{{"IdPersona":"1","ApellidosNombre":null,{member}}}' for member in MEMBERS
    ]
    published_rows = collect_element_records(
        spark, [f" [ {element} ,\n{element}]" for element in elements]
    )
    assert [base64.b64decode(row.data_b64).decode() for row in published_rows] == [
        text for text in elements for _ in range(2)
    ]
    assert {row.partition_key for row in published_rows} == {"1"}


def test_partition_keys_match_python_str_of_player_ids(spark):
    strings = [
        "it's",
        'a "b"',
        "'\"",
        "\\\n\t\x00\x7f\xa0é\u200b😀\U000e0001",
        "",
        "null",
        ",",
    ]
    ids = [
        True,
        False,
        None,
        "true",
        "[1]",
        7,
        12345678.0,
        [],
        {},
        [1, "a", 2.5],
        {"k": None, "l": [True]},
        strings,
    ]
    published_rows = collect_element_records(
        spark, [json.dumps([{"IdPersona": player_id}]) for player_id in ids]
    )
    assert [row.partition_key for row in published_rows] == list(map(str, ids))


@pytest.mark.parametrize("value", ['"v"', "1"])
def test_duplicate_key_does_not_slow_wide_record_transform(spark, value):
    def time_transform(payload):
        start = time.perf_counter()
        assert len(run_transform(spark, [payload])[0].fields) == 40_000
        return time.perf_counter() - start

    members = ",".join(f'"{i}":{value}' for i in range(40_000))
    baseline_seconds = time_transform(f"{{{members}}}")
    assert time_transform(f'{{{members},"0":0}}') < 3 * baseline_seconds + 3
