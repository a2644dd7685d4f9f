"""Schema discovery and drift detection for the JSON lines in a raw zone.

Only lines that are exactly one strict JSON object are included, and keys are case-sensitive. Spark's JSON
schema inference differs on both points: it reads arrays as rows, and fails if `Puntos` and `puntos` both occur.

A zone has far fewer distinct JSON outlines than lines, so lines are grouped by outline and only the outlines are parsed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_zip,
    col,
    collect_set,
    count,
    every,
    expr,
    inline,
    inline_outer,
    isnotnull,
    lit,
    nvl2,
    schema_of_variant_agg,
    size,
    sort_array,
    try_parse_json,
    when,
    zeroifnull,
)

from ranklake.functions.json_text import field_kinds, object_fields, outline, with_kinds
from ranklake.functions.json_tokens import truncate_depth_sql
from ranklake.operators.columns import with_column_evaluated_once
from ranklake.operators.records import set_field
from ranklake.schema import DATE
from ranklake.session import default_settings
from ranklake.sources.scratch import checkpoint

# Spark and Parquet traverse types recursively. Values nested deeper than this are kept as raw JSON text.
_MAX_INFERENCE_DEPTH = 48
# Spark's reader cannot copy deeper values even as text, so only the top-level type is inferred for those fields.
_MAX_COPY_DEPTH = 999


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key, with the common type of its values and its non-null counts.

    The partition folder's date overrides the date in each line. `nested_schema` is the merged schema of arrays
    and objects, or null if Spark cannot infer it for one of them. The profile is computed eagerly.
    """
    # With this setting, duplicate keys in a nested object resolve to the last value.
    with default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        return checkpoint(_profile_fields(lines))


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Label each date's fields as added, removed, retyped or same, relative to the previous date with JSON objects."""
    kind = when(col("kind") == "integer", "number").otherwise(col("kind"))
    daily_df = checkpoint(
        _explode_fields(lines)
        .groupBy(DATE, "field_name", kind.alias("kind"))
        .agg(F.sum("lines").alias("lines"))
    )
    current_df = (
        daily_df.filter(col("kind").isNotNull())
        .groupBy(DATE, "field_name")
        .agg(
            array_join(array_sort(collect_set("kind")), ",").alias("kinds_now"),
            F.sum("lines").alias("filled_lines"),
        )
    )
    dates_df = daily_df.agg(sort_array(collect_set(DATE)).alias("dates"))
    date_pairs_df = dates_df.select(
        inline(arrays_zip("dates", F.slice("dates", 2, size("dates"))))
    ).toDF(DATE, "next_date")
    previous_df = current_df.join(
        date_pairs_df.filter(col("next_date").isNotNull()), DATE
    ).select(
        col("next_date").alias(DATE),
        "field_name",
        col("kinds_now").alias("kinds_before"),
    )
    old_kinds = col("kinds_before")
    new_kinds = col("kinds_now")
    drift = (
        when(old_kinds.isNull(), "added")
        .when(new_kinds.isNull(), "removed")
        .when(old_kinds != new_kinds, "retyped")
        .otherwise("same")
    )
    return current_df.join(previous_df, [DATE, "field_name"], "full").select(
        DATE,
        "field_name",
        old_kinds,
        new_kinds,
        zeroifnull("filled_lines").alias("filled_lines"),
        drift.alias("drift"),
    )


def _profile_fields(lines: DataFrame) -> DataFrame:
    kind = col("kind")
    field_name = col("field_name")
    depths = (_MAX_INFERENCE_DEPTH, _MAX_COPY_DEPTH, _MAX_COPY_DEPTH + 1)
    inference_json, at_copy_limit, past_copy_limit = (
        expr(truncate_depth_sql("value", depth)) for depth in depths
    )
    nested_json = when(
        kind.isin("array", "object"),
        when(at_copy_limit == past_copy_limit, inference_json),
    ).otherwise("null")
    field_stats_df = (
        with_column_evaluated_once(
            _explode_fields(lines, folder_date=True),
            "nested",
            try_parse_json(nested_json),
        )
        .groupBy(field_name)
        .agg(
            collect_set(kind).alias("kinds"),
            F.sum(nvl2(kind, "lines", lit(0))).alias("filled_lines"),
            size(collect_set(when(kind.isNotNull(), col(DATE))))
            .cast("bigint")
            .alias("filled_dates"),
            when(every(isnotnull("nested")), schema_of_variant_agg("nested")).alias(
                "nested_schema"
            ),
        )
    )

    def kinds_equal(*kinds: str) -> Column:
        return array_sort("kinds") == lit(sorted(kinds))

    field_type = (
        when(kinds_equal("integer"), "bigint")
        .when(kinds_equal("number") | kinds_equal("integer", "number"), "double")
        .when(kinds_equal("boolean"), "boolean")
        .when(kinds_equal("array"), "array")
        .when(kinds_equal("object"), "struct")
        .otherwise("string")
    )
    return field_stats_df.select(
        "field_name",
        field_type.alias("field_type"),
        "filled_lines",
        "filled_dates",
        (field_name == DATE).alias("is_partition"),
        "nested_schema",
    )


def _explode_fields(lines: DataFrame, folder_date: bool = False) -> DataFrame:
    """Return one row per date, outline and top-level field, with a `lines` count. Empty objects yield nulls."""
    outlines_df = lines.groupBy(DATE, outline("json_line").alias("outline")).agg(
        count("*").alias("lines")
    )
    objects_df = with_column_evaluated_once(
        outlines_df, "fields", object_fields("outline")
    ).filter(col("fields").isNotNull())
    objects_df = objects_df.withColumn("kinds", field_kinds("outline"))
    if folder_date:
        objects_df = set_field(objects_df, DATE, col(DATE))
    fields_df = objects_df.select(
        DATE, "lines", inline_outer(with_kinds(col("fields"), col("kinds")))
    )
    kind = when(~col("kind").startswith('"'), col("kind")).when(
        col("value").isNotNull(), "string"
    )
    return fields_df.withColumn("kind", kind).withColumnRenamed("key", "field_name")
