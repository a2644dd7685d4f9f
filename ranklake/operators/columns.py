"""Avoid repeated evaluation of expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating an expensive expression (e.g. JSON parsing) once per row.

    Catalyst's predicate pushdown inlines a projected expression at every reference in a filter. It cannot
    push the filter through a generator, and exploding a single-element array adds no rows.
    """
    return df.withColumn(name, explode_outer(array(expr)))
