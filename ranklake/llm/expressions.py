"""Building blocks for operators that are written as Spark SQL expressions."""

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    sequence,
    size,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is referenced repeatedly or in nested lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts. Catalyst parses it at planning time."""
    return from_json(lit(json.dumps(value)), data_type)


def indices(count: Column) -> Column:
    """Return the array 0 .. count - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def total(
    values: Column, term: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Sum `term` over the elements of an array, returning a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def run_length_encode(
    sorted_values: Column, key: Callable[[Column], Column] = lambda value: value
) -> Column:
    """Return the runs of equal keys in a sorted array as structs of `key`, zero-based `start` and `length`."""

    def build_runs(values: Column, starts: Column) -> Column:
        return transform(
            starts,
            lambda start, run_idx: F.struct(
                key(values[start]).alias("key"),
                start.alias("start"),
                (coalesce(get(starts, run_idx + 1), size(values)) - start).alias(
                    "length"
                ),
            ),
        )

    def find_runs(values: Column) -> Column:
        starts = F.filter(
            indices(size(values)),
            lambda i: (i == 0) | (key(values[i]) != key(get(values, i - 1))),
        )
        return let(starts, lambda run_starts: build_runs(values, run_starts))

    return let(sorted_values, find_runs)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row. Columns with the same names are replaced."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.drop(*field_names).select("*", inline(array(struct)))
