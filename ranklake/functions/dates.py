"""Helpers for the lake's date (`yyyy-MM-dd`) and month (`yyyy-MM`) string formats."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, format_string, substring


def day_of(timestamp: Column) -> Column:
    """Return a timestamp's date as a string. The session time zone does not affect TIMESTAMP_NTZ values."""
    return timestamp.cast("date").cast("string")


def month_of(day: Column) -> Column:
    """Extract the `yyyy-MM` month from a date string."""
    return substring(day, 1, 7)


def month_to_index(month: Column) -> Column:
    """Convert `yyyy-MM` to the number of months since year 0, for month arithmetic."""
    return (
        substring(month, 1, 4).cast("int") * 12 + substring(month, 6, 2).cast("int") - 1
    )


def index_to_month(month_index: Column) -> Column:
    """Convert a month index to `yyyy-MM`. Inverse of `month_to_index`."""
    return format_string("%04d-%02d", floor(month_index / 12), month_index % 12 + 1)
