"""Schema discovery and catalog registration for the raw and processed zones."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from ranklake.functions.json_text import object_fields_sql, cast_field_sql
from ranklake.functions.shapes import Shape, to_spark_type, shape_from_profile
from ranklake.functions.text import sql_name, sql_string_literal
from ranklake.operators.discovery import profile_fields
from ranklake.schema import DATE, PLAYER_KEYS
from ranklake.sources.catalog import (
    describe_table,
    qualify_table_name,
    read_catalog_table,
    register_dataset,
    register_table,
    register_view,
)
from ranklake.sources.filesystem import StoragePath, has_data
from ranklake.sources.lake import RAW_TABLE, Lake
from ranklake.sources.zones import get_raw_partition_keys, read_raw_lines

_MAX_GENERATOR_COLUMNS = 500


def discover_raw_table(
    spark: SparkSession,
    lake: Lake,
    table: str = RAW_TABLE,
    text_fields: Sequence[str] = (),
) -> DataFrame:
    """Infer the raw zone's schema, register it as `table` and return its field profile.

    The files are registered as the date-partitioned text table `<table>_lines`, and `table` is a typed
    view of its valid JSON objects. Unlike a JSON table, the view skips the same lines whichever columns are read.
    Keys that differ only in case become `Puntos`, `puntos_2` and so on. `text_fields` are always typed as
    strings, and become columns even if no line contains them.
    """
    if not StoragePath.of(spark, lake.raw).exists():
        raise FileNotFoundError(f"no raw zone at {lake.raw}")
    profile = profile_fields(read_raw_lines(spark, lake.raw))
    shapes = get_field_shapes(profile) | dict.fromkeys(text_fields, "string")

    lines_table = f"{table}_lines"
    partition_keys = get_raw_partition_keys(spark, lake.raw)
    line_schema = StructType(
        [StructField(name, StringType()) for name in ("json_line", *partition_keys)]
    )
    register_table(
        spark,
        lake,
        lines_table,
        lake.raw,
        line_schema,
        partition_keys,
        "text",
        lineSep="\n",
    )
    select_exprs = [
        f"{cast_field_sql(f'line.fields[{sql_string_literal(key)}]', to_spark_type(shapes[key]))} AS {sql_name(name)}"
        for key, name in assign_column_names(shapes, taken=[DATE]).items()
    ]
    source_sql = f"{_parsed_lines_sql(qualify_table_name(lake.database, lines_table), len(select_exprs))} WHERE line.fields IS NOT NULL"
    register_view(
        spark,
        lake,
        table,
        f"SELECT {', '.join([*select_exprs, DATE])} FROM {source_sql}",
    )
    return profile.drop("nested_schema")


def get_or_discover_raw_table(
    spark: SparkSession,
    lake: Lake,
    table: str = RAW_TABLE,
    text_fields: Sequence[str] = (),
) -> DataFrame:
    """Return the raw table with all its date partitions. The zone is scanned only if the table is not registered."""
    if not spark.catalog.tableExists(qualify_table_name(lake.database, table)):
        discover_raw_table(spark, lake, table, text_fields)
    elif "partition_columns" in describe_table(
        spark, backing_table := _resolve_backing_table(spark, lake, table)
    ):
        spark.catalog.recoverPartitions(backing_table)
    return read_catalog_table(spark, lake.database, table)


def get_raw_partition_fingerprints(
    spark: SparkSession, lake: Lake, table: str = RAW_TABLE
) -> dict[str | None, tuple]:
    """Map each date partition to a fingerprint of its files. Without date partitions, the only key is None."""
    backing_table = _resolve_backing_table(spark, lake, table)
    location = (
        describe_table(spark, backing_table)["location"]
        if spark.catalog.tableExists(backing_table)
        else lake.raw
    )
    root = StoragePath.of(spark, location)
    partition_paths = {
        name.removeprefix(f"{DATE}="): root / name
        for name in root.folders()
        if name.startswith(f"{DATE}=")
    }
    return {
        day: path.stamp() for day, path in (partition_paths or {None: root}).items()
    }


def register_processed_tables(spark: SparkSession, lake: Lake) -> list[str]:
    """Register each dataset in the processed zone under its folder name, and return the names."""
    folders = StoragePath.of(spark, lake.processed).folders()
    names = [name for name in folders if has_data(spark, lake.dataset(name))]
    for name in names:
        register_dataset(spark, lake, name, lake.dataset(name))
    return names


def get_field_shapes(profile: DataFrame) -> dict[str, Shape]:
    """Return the inferred shape of each non-partition field. Collects just one row per column of the target table."""
    return {
        field.field_name: (
            shape_from_profile(field.field_type, field.nested_schema)
            if field.filled_lines
            else None
        )
        for field in profile.filter(~profile.is_partition).collect()
    }


def assign_column_names(
    keys: Collection[str], taken: Collection[str]
) -> dict[str, str]:
    """Map each key to a case-insensitively unique column name. Player keys take precedence on collisions."""
    used_names = {"", *map(str.lower, taken)}
    column_names = {}
    for key in sorted(keys, key=lambda key: (key not in PLAYER_KEYS, key)):
        name, suffix = key, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{key}_{suffix}"
        used_names.add(name.lower())
        column_names[key] = name
    return column_names


def _parsed_lines_sql(lines_table: str, column_count: int) -> str:
    """Build a FROM clause source that exposes the parsed JSON as `line.fields`, in one of two equivalent forms.

    A generator prevents Spark from re-parsing each line for a filter, but makes query analysis time quadratic
    in the number of columns, so wide tables use a subquery instead.
    """
    fields_sql = object_fields_sql("json_line")
    if column_count > _MAX_GENERATOR_COLUMNS:
        return f"(SELECT {fields_sql} AS fields, {DATE} FROM {lines_table}) line"
    return f"{lines_table} LATERAL VIEW explode(array({fields_sql})) line AS fields"


def _resolve_backing_table(spark: SparkSession, lake: Lake, table: str) -> str:
    """Return the qualified name of the file-backed table, which is `<table>_lines` for a discovered table."""
    lines_table = qualify_table_name(lake.database, f"{table}_lines")
    return (
        lines_table
        if spark.catalog.tableExists(lines_table)
        else qualify_table_name(lake.database, table)
    )
