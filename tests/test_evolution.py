"""Tests for schema evolution of the tier table across loads."""

from ranklake.plans.evolution import append_tier_load, describe_tier_table
from ranklake.sources.catalog import read_catalog_table
from ranklake.sources.lake import TIER_TABLE
from tests.support import append_raw_lines, assert_same_rows, data_files, collect_rows


def test_type_changes_preserve_existing_values(spark, lake):
    append_tier_load(spark, lake, before="2025-01-01")
    assert collect_rows(describe_tier_table(spark, lake)) == []

    append_raw_lines(
        spark,
        lake,
        "2025-01-01",
        '{"Puntos": 100, "dorsal": 1, "Peso": 70, "Lic": {"a": 1}, "Nota": null}',
    )
    append_tier_load(spark, lake, "2025-01-01", "2025-01-02")
    assert (
        dict(read_catalog_table(spark, lake.database, TIER_TABLE).dtypes)["dorsal"]
        == "bigint"
    )
    # Corrupt the first load's raw files to verify that the next load does not depend on them.
    for file in data_files(lake.raw):
        file.write_bytes(b"unreadable")

    evolved_line = '{"dorsal": "2b", "Dorsal": true, "Peso": 7.5, "Lic": {"a": 0.5, "b": [1]}, "Nota": [], "Categoria": 3}'
    append_raw_lines(spark, lake, "2025-01-02", evolved_line)
    for _ in range(2):
        append_tier_load(spark, lake, "2025-01-02", "2025-01-03")

    tier_df = read_catalog_table(spark, lake.database, TIER_TABLE)
    assert_same_rows(
        tier_df.select(
            "dorsal", "Dorsal_2", "Peso", "Lic.a", "Lic.b", "Nota", "Categoria"
        ),
        [
            ("1", None, 70.0, 1.0, None, None, "Plata"),
            ("2b", True, 7.5, 0.5, [1], [], "Bronce"),
        ],
    )
    field_metadata = {
        name: metadata
        for name, *metadata in collect_rows(describe_tier_table(spark, lake))
    }
    expected = {
        "dorsal": ["string", 2, 2],
        "Dorsal": ["boolean", 2, 1],
        "Nota": ["array", 2, 1],
    }
    assert {key: field_metadata[key] for key in expected} == expected
