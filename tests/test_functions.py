"""Test column functions against Python reference parsers. Malformed inputs are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col, expr

from ranklake import STANDARD_TIERS, Tiers
from ranklake.functions import dates, encoding, json_text
from ranklake.functions.points import read_decimal, parse_points
from ranklake.functions.text import normalize_text, sql_name, sql_string_literal
from ranklake.sources.datasets import is_valid_partition_value
from ranklake.sources.mounted import HIVE_DEFAULT_PARTITION
from ranklake.sources.tables import create_small_dataframe
from tests import awkward, by_hand
from tests.support import collect_rows

JSON_SEEDS = [
    '{"a": 1.0, "b": "x\\"y\\\\", "c": [1, {"d": null, "d": 2}], "a": "7", "e": true, "": "", "f": null}',
    '{"seal": "1", "k\\u00d1:": "\\u00d1 : }", "n": -12345678901234567890123, "o": {}, "s": "{}"}',
    '[{"a": "b"}, "{}", "", 7, "7", null, "null", [[]], false, "]"]',
    '"text"',
]
INVALID = object()


def evaluate_column(spark, values, column, value_type="string"):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [row[0] for row in df.select(column).collect()]


def generate_mutations(seeds, alphabet, count):
    rng = random.Random(1)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        yield text


def try_parse_json(text):
    try:
        return by_hand.parse_strict_json(text)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def documents():
    suffixed = [
        seed + suffix
        for seed in JSON_SEEDS
        for suffix in ("]", ",0]", ",[1]]", ',{"seal":1}]', " \n", "\0", "//")
    ]
    edge_cases = [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "\t"}',
        "\ufeff{}",
        '{"a": 1,}',
        "[1,]",
        "{}{}",
        " ",
        *awkward.NON_OBJECT_PAYLOADS,
    ]
    texts = [
        *suffixed,
        *edge_cases,
        *generate_mutations(JSON_SEEDS, "{}[]\",:\\ 0.-'\tx", 3000),
    ]
    return {text: try_parse_json(text) for text in texts}


def test_is_json_matches_strict_parser(spark, documents):
    actual = evaluate_column(spark, documents, json_text.is_json("value"))
    assert dict(zip(documents, actual)) == {
        text: value is not INVALID for text, value in documents.items()
    }


def test_outline_preserves_json_validity_and_structure(spark, documents):
    def get_structure(value):
        if isinstance(value, dict):
            return {key: get_structure(child) for key, child in value.items()}
        return (
            list(map(get_structure, value)) if isinstance(value, list) else type(value)
        )

    for (text, value), outline in zip(
        documents.items(), evaluate_column(spark, documents, json_text.outline("value"))
    ):
        assert get_structure(try_parse_json(outline)) == get_structure(value), text
    assert evaluate_column(
        spark, ['{"a1": "x", "b": -234.56}'], json_text.outline("value")
    ) == ['{"a1": "", "b": -2.5}']


def test_object_fields_match_strict_parser(spark, documents):
    for (text, value), fields in zip(
        documents.items(),
        evaluate_column(spark, documents, json_text.object_fields("value")),
    ):
        if not isinstance(value, dict):
            assert fields is None, text
            continue
        parsed = {
            k: v if v is None or isinstance(value[k], str) else json.loads(v)
            for k, v in fields.items()
        }
        assert by_hand.canonical(parsed) == by_hand.canonical(value), text


def test_json_objects_round_trip(spark, documents):
    objects = {
        text: value for text, value in documents.items() if isinstance(value, dict)
    } | {"{}": {}}
    json_col = json_text.to_json_object(
        json_text.object_fields("value"), json_text.field_kinds("value")
    )
    for value, line in zip(objects.values(), evaluate_column(spark, objects, json_col)):
        assert by_hand.canonical(by_hand.parse_strict_json(line)) == by_hand.canonical(
            value
        )


def test_array_elements_match_strict_parser(spark, documents):
    arrays = evaluate_column(spark, documents, json_text.array_elements("value"))
    for (text, value), elements in zip(documents.items(), arrays):
        parsed = (
            None
            if elements is None
            else [by_hand.parse_strict_json(element) for element in elements]
        )
        assert parsed == (value if isinstance(value, list) else None), text


def test_surrogate_check_skips_escaped_accents(spark, monkeypatch):
    # Patch in a match-all pattern so the result shows whether the regex was evaluated.
    monkeypatch.setattr(json_text, "_HIGH", "")
    cases = {
        r'"Uni\u00f3n"': False,
        r'"\ud800"': True,
        r'"\uDC00"': True,
        "": False,
        None: None,
    }
    assert evaluate_column(
        spark, cases, expr(json_text._has_surrogate_sql("value"))
    ) == list(cases.values())


def test_partition_value_validation_checks_escaped_byte_length_and_reserved_names(
    spark,
):
    valid = [
        "",
        "a" * 250,
        "ñ" * 125,
        "/" * 83,
        "/" * 83 + "a",
        f"{HIVE_DEFAULT_PARTITION}\n",
        "a._COPYING_\n",
    ]
    invalid = [
        "a" * 251,
        "ñ" * 126,
        "/" * 84,
        "/" * 83 + "aa",
        HIVE_DEFAULT_PARTITION,
        "a._COPYING_",
        "a\0b",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False) | {None: None}
    assert evaluate_column(
        spark, cases, is_valid_partition_value("team", col("value"))
    ) == list(cases.values())


def test_field_kinds_classifies_only_int64_literals_as_integers(spark):
    text = '{"a": 9223372036854775807, "b": 9223372036854775808, "c": 1.0, "d": 1e3, "e": "1", "f": -0, "g": 1e999}'
    [kinds] = evaluate_column(spark, [text], json_text.field_kinds("value"))
    assert kinds == {
        "a": "integer",
        "b": "number",
        "c": "number",
        "d": "number",
        "f": "integer",
        "g": "number",
    }


def test_parse_points_matches_python_float(spark):
    seeds = awkward.FORMATTED_POINTS + awkward.INVALID_POINTS[1:]
    texts = [
        None,
        "1\n",
        "\x0b1\x0c",
        "1\x1f",
        "1\u00a0",
        "1" * 400,
        *generate_mutations(seeds, "01,._e+- df\n", 3000),
    ]
    assert evaluate_column(spark, texts, parse_points(col("value"))) == [
        by_hand.points(text) for text in texts
    ]


def test_read_decimal_rejects_digit_separators(spark):
    cases = {" 1e3 ": 1000.0, "-.5": -0.5} | dict.fromkeys(
        ["1,250", "1_0", "\t1", "12d", "NaN", "1e999"]
    )
    assert evaluate_column(spark, cases, read_decimal(col("value"))) == list(
        cases.values()
    )


def test_tier_bounds_are_inclusive(spark):
    points = [None, -5.0, 99.99, 100.0, 999.5, 1000.0, 9999.0, 10000.0]
    value = col("value")
    assert evaluate_column(
        spark, points, STANDARD_TIERS.label(value), "double"
    ) == list(map(by_hand.tier, points))
    next_bounds = evaluate_column(
        spark, points, STANDARD_TIERS.next_bound(value), "double"
    )
    assert next_bounds == [100, 100, 100, 1000, 1000, 10000, 10000, None]


def test_tiers_sort_by_bound_and_reject_duplicate_bounds():
    assert Tiers({"low": 1, "high": 5}, "none").labels == ["high", "low", "none"]
    with pytest.raises(ValueError):
        Tiers({"low": 1, "high": 1}, "none")


def test_normalize_text_matches_unicodedata(spark):
    texts = [text for text in awkward.NAMES + awkward.TEAMS if text is not None]
    texts += ["İŁß ﬁ", "한", "a\u00a0b", "\x0bΩ\u0345"]
    assert evaluate_column(spark, [*texts, None], normalize_text(col("value"))) == [
        *map(by_hand.fold, texts),
        None,
    ]


def test_base64_round_trips_without_line_breaks(spark):
    text = "ñ😀" * 100
    [encoded] = evaluate_column(spark, [text], encoding.to_base64(col("value")))
    assert "\n" not in encoded
    assert evaluate_column(
        spark, [encoded], encoding.decode_utf8(encoding.from_base64(col("value")))
    ) == [text]


@pytest.mark.parametrize("supply_padding", [False, True])
def test_base64_ignores_invalid_characters_but_requires_padding(spark, supply_padding):
    texts = list(
        generate_mutations(["", "QQ==", "QUI=", "QUJD", "QUJDRA=="], "A=!ñ \n-", 2000)
    )
    decoded = evaluate_column(
        spark, texts, encoding.from_base64(col("value"), supply_padding)
    )
    assert dict(zip(texts, decoded)) == {
        text: by_hand.decode_base64(text, supply_padding) for text in texts
    }


def test_digest_differs_for_distinct_tuples(spark):
    pairs = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("-", ""),
        ("a", "b"),
        ("ab", ""),
        ("1:a", None),
    ]
    digests_df = create_small_dataframe(spark, pairs, "a string, b string").select(
        encoding.digest(col("a"), col("b"))
    )
    assert len(set(collect_rows(digests_df))) == len(pairs)


def test_month_arithmetic_crosses_year_boundary(spark):
    next_month = dates.index_to_month(dates.month_to_index(col("value")) + 1)
    assert evaluate_column(spark, ["2024-11", "2024-12"], next_month) == [
        "2024-12",
        "2025-01",
    ]


def test_sql_quoting_preserves_special_characters(spark):
    text = 'a\'b\\c`${env:HOME}\n"d"'
    assert spark.sql(
        f"SELECT {sql_string_literal(text)} AS {sql_name('a`.b')}"
    ).first().asDict() == {"a`.b": text}
