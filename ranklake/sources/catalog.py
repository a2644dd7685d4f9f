"""Session catalog helpers. All tables are external, so dropping one never deletes its data."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ranklake.functions.text import sql_name, sql_string_literal
from ranklake.sources.datasets import HASH_PREFIX, dataset_layout
from ranklake.sources.filesystem import StoragePath
from ranklake.sources.lake import Lake


def qualify_table_name(database: str, table: str) -> str:
    return f"{sql_name(database)}.{sql_name(table)}"


def read_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Refresh and read a catalog table, picking up files added since it was last read."""
    qualified_name = qualify_table_name(database, table)
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, such as its `location` and any `partition_columns`."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").first()[0])


def register_table(
    spark: SparkSession,
    lake: Lake,
    table: str,
    path: str,
    schema: StructType,
    partition_keys: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Create or replace an external table at `path` and recover its partitions. Create the database if needed."""
    qualified_name = _prepare_table_name(spark, lake, table)
    location = StoragePath.of(spark, path)
    if partition_keys:
        location.make_folder()
    options_sql = ", ".join(
        f"{key} {sql_string_literal(value)}"
        for key, value in {**options, "path": str(location)}.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(sql_name, partition_keys))})"
        if partition_keys
        else ""
    )
    spark.sql(
        f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING {file_format} OPTIONS ({options_sql}) {partition_clause}"
    )
    if partition_keys:
        spark.catalog.recoverPartitions(qualified_name)


def register_view(
    spark: SparkSession,
    lake: Lake,
    table: str,
    query: str,
    comments: Mapping[str, str] | None = None,
) -> None:
    """Create or replace a view. If given, `comments` must map every column name to its description."""
    columns_sql = ", ".join(
        f"{sql_name(name)} COMMENT {sql_string_literal(comment)}"
        for name, comment in (comments or {}).items()
    )
    # Schema evolution skips the view's column matching, which is very slow with thousands of columns.
    schema_clause = f"({columns_sql})" if comments else "WITH SCHEMA EVOLUTION"
    spark.sql(
        f"CREATE VIEW {_prepare_table_name(spark, lake, table)} {schema_clause} AS {query}"
    )


def with_storage_database(lake: Lake) -> Lake:
    """Return a copy of the lake that uses the database for backing tables, which are read only through views."""
    return replace(lake, database=f"{lake.database}_storage")


def register_dataset(spark: SparkSession, lake: Lake, table: str, path: str) -> None:
    """Register a Parquet dataset, discovering its schema and partitions from `path`.

    A dataset written with `encode_partition_key` is registered as a view that restores the original values.
    Filters on the key still prune partitions, except that hashed partitions are always scanned.
    """
    schema, keys = dataset_layout(spark, path)
    encoded_key = next(
        (name for name in schema.names if f"{name}_exact" in schema.names), None
    )
    if encoded_key is None:
        register_table(spark, lake, table, path, schema, keys)
        return

    register_table(spark, with_storage_database(lake), table, path, schema, keys)
    backing_table = qualify_table_name(with_storage_database(lake).database, table)
    key_col = sql_name(encoded_key)
    exact_col = sql_name(f"{encoded_key}_exact")
    is_unencoded = f"{key_col} <> '' AND NOT startswith({key_col}, '{HASH_PREFIX}')"
    branches = [
        (key_col, is_unencoded),
        (f"coalesce({exact_col}, {key_col})", f"({is_unencoded}) IS NOT TRUE"),
    ]
    selects = (
        f"SELECT * EXCEPT ({key_col}, {exact_col}), {key_expr} FROM {backing_table} WHERE {predicate}"
        for key_expr, predicate in branches
    )
    register_view(spark, lake, table, " UNION ALL ".join(selects))


def _prepare_table_name(spark: SparkSession, lake: Lake, table: str) -> str:
    """Create the database if needed, drop any external table or view of this name, and return the qualified name."""
    qualified_name = qualify_table_name(lake.database, table)
    warehouse_path = str(StoragePath.of(spark, lake.path("_warehouse")))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {sql_name(lake.database)} LOCATION {sql_string_literal(warehouse_path)}"
    )
    if spark.catalog.tableExists(qualified_name):
        table_type = spark.catalog.getTable(qualified_name).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{qualified_name} exists and is not an external table; replacing it could lose data"
            )
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {qualified_name}"
        )
    return qualified_name
