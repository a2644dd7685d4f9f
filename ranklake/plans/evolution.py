"""Incremental tier table loads with schema evolution: fields may be added, dropped or change type.

A Parquet column's type cannot be changed in place, and a number stored as a double loses its original
formatting. Every field except points is therefore stored as a string, and the table is exposed as a view that casts
each field to a type compatible with all loads so far. Type changes are lossless and require no rewrite.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ranklake.functions.json_text import object_fields, cast_field_sql
from ranklake.functions.shapes import to_spark_type, merge_shapes
from ranklake.functions.text import sql_name, sql_string_literal
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.operators.discovery import profile_fields
from ranklake.plans.discovery import assign_column_names, get_field_shapes
from ranklake.plans.etl import build_tier_rows
from ranklake.schema import DATE, POINTS_KEY, TIER_KEY
from ranklake.sources.appends import BatchAppender
from ranklake.sources.catalog import (
    qualify_table_name,
    read_catalog_table,
    register_table,
    register_view,
    with_storage_database,
)
from ranklake.sources.datasets import claim_dataset, cluster_by_key
from ranklake.sources.lake import TIER_TABLE, Lake
from ranklake.sources.snapshots import SnapshotTable
from ranklake.sources.tables import create_small_dataframe
from ranklake.sources.zones import read_raw_lines

JOB_NAME = "tier_loads"
_FIXED_COLUMNS = (POINTS_KEY, DATE, TIER_KEY)


def append_tier_load(
    spark: SparkSession, lake: Lake, since: str | None = None, before: str | None = None
) -> None:
    """Append raw data dated in [`since`, `before`) to the tier table, and register it with the evolved schema.

    Only those dates are read. Appending the same range is idempotent, so a failed run can be retried.
    """
    claim_dataset(spark, lake.dataset(TIER_TABLE), JOB_NAME)
    lines = read_raw_lines(spark, lake.raw).filter(col(DATE) >= (since or ""))
    lines = lines.filter(col(DATE) < before) if before else lines

    # Publish the merged schema first: it must be in place before any file contains the new columns.
    profile = profile_fields(lines)
    schema_history = SnapshotTable(spark, lake.table(f"{TIER_TABLE}_fields"))
    shapes, column_names = (
        schema_history.notes().get(metadata_key, {})
        for metadata_key in ("shapes", "names")
    )
    for key, shape in get_field_shapes(profile).items():
        if key not in _FIXED_COLUMNS:
            shapes[key] = merge_shapes(shapes.get(key), shape)
    column_names |= assign_column_names(
        shapes.keys() - column_names.keys(),
        taken=[*_FIXED_COLUMNS, *column_names.values()],
    )
    schema_history.publish(profile, shapes=shapes, names=column_names)

    parsed_lines = with_column_evaluated_once(
        lines, "fields", object_fields("json_line")
    ).filter(col("fields").isNotNull())
    columns = column_names | {POINTS_KEY: POINTS_KEY}
    string_exprs = (
        f"fields[{sql_string_literal(key)}] AS {sql_name(name)}"
        for key, name in columns.items()
    )
    tier_rows = cluster_by_key(
        build_tier_rows(parsed_lines.selectExpr(*string_exprs, DATE)), TIER_KEY
    )
    BatchAppender(spark, lake, JOB_NAME).append(
        f"{since}..{before}",
        lambda staging: tier_rows.write.parquet(
            staging.dataset(TIER_TABLE), partitionBy=TIER_KEY, compression="snappy"
        ),
    )

    register_table(
        spark,
        with_storage_database(lake),
        TIER_TABLE,
        lake.dataset(TIER_TABLE),
        tier_rows.schema,
        [TIER_KEY],
    )
    backing_table = qualify_table_name(with_storage_database(lake).database, TIER_TABLE)
    quoted_names = {key: sql_name(name) for key, name in column_names.items()}
    cast_exprs = (
        f"{cast_field_sql(name, to_spark_type(shapes[key]))} AS {name}"
        for key, name in quoted_names.items()
    )
    comments = {
        column_names.get(key, key): key for key in [*column_names, *_FIXED_COLUMNS]
    }
    register_view(
        spark,
        lake,
        TIER_TABLE,
        f"SELECT {', '.join([*cast_exprs, *_FIXED_COLUMNS])} FROM {backing_table}",
        comments,
    )


def describe_tier_table(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the source key, type name, total row count and non-null count for each tier table column."""
    table = read_catalog_table(spark, lake.database, TIER_TABLE)
    row_count, *non_null_counts = table.selectExpr(
        "count(*)", *(f"count({sql_name(name)})" for name in table.columns)
    ).first()
    type_aliases = {"long": "bigint", "map": "struct"}
    report = [
        (
            field.metadata["comment"],
            type_aliases.get(field.dataType.typeName(), field.dataType.typeName()),
            row_count,
            count,
        )
        for field, count in zip(table.schema, non_null_counts)
        if row_count
    ]
    return create_small_dataframe(
        spark,
        report,
        "field_name string, field_type string, table_rows bigint, filled_rows bigint",
    )
