"""Builders and assertions shared by the tests."""

import base64
import json
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from ranklake.queries import load_equivalent_sql
from ranklake.schema import ENVELOPE_SCHEMA, PLAYER_ROW_SCHEMA
from ranklake.sources.tables import create_small_dataframe
from ranklake.sources.zones import write_raw_partitioned

NOON = datetime(2025, 7, 1, 12)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def b64(payload):
    """Base64-encode a payload, serializing it to JSON first unless it is str or bytes."""
    if not isinstance(payload, (str, bytes)):
        payload = json.dumps(payload)
    return base64.b64encode(
        payload.encode() if isinstance(payload, str) else payload
    ).decode()


def decode_base64_json(encoded):
    return json.loads(base64.b64decode(encoded, validate=True))


def record(sequence_number, player="1", points="10", team="Costa", at=NOON):
    """Build a valid stream record."""
    payload = {
        "IdPersona": player,
        "ApellidosNombre": f"EJEMPLO, {player}",
        "Puntos": points,
        "EquipoVoleyPlaya": team,
    }
    return (sequence_number, f"r{sequence_number}", str(player), at, b64(payload))


def make_envelopes_df(spark, rows):
    return create_small_dataframe(spark, rows, ENVELOPE_SCHEMA)


def players(spark, rows):
    return create_small_dataframe(spark, rows, PLAYER_ROW_SCHEMA)


def append_raw_lines(spark, lake, processing_date, *lines):
    df = create_small_dataframe(
        spark,
        [(processing_date, line) for line in lines],
        "processing_date string, json_line string",
    )
    write_raw_partitioned(df, lake.raw)


def data_files(folder):
    """Map the path of each data file under a directory to its contents."""
    return {file: file.read_bytes() for file in Path(folder).rglob("part-*")}


def table(data_dir, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(data_dir, query_name):
    """Run a query's equivalent SQL in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(file / "*.parquet" if file.is_dir() else file)
            ).create_view(file.stem)
        cursor = conn.execute(load_equivalent_sql(query_name))
        return [column[0] for column in cursor.description], cursor.fetchall()


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    """Assert that rows are equal as multisets, with a tolerance for floating-point summation order."""

    def sort_key(row):
        return [
            (
                repr(float(f"{value:.9g}") + 0.0)
                if isinstance(value, float)
                else repr(value)
            )
            for value in row
        ]

    actual = actual if isinstance(actual, list) else collect_rows(actual)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
