"""The shapes of JSON values, how two of them merge, and the column type that holds one.

A shape is None while only nulls have been seen, the name of a scalar type, a list of one element shape, or a
dict of field shapes. It can be stored as JSON.
"""

import re
from collections.abc import Iterator

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

Shape = None | str | list | dict

_TOKEN = r"`(?:[^`]|``)*`|\w+(?:\(\d+,\d+\))?|[<>]"
_SCALARS = {
    "VOID": None,
    "BOOLEAN": "boolean",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DECIMAL": "double",
}
_TYPES = {"boolean": BooleanType(), "bigint": LongType(), "double": DoubleType()}


def profiled_shape(field_type: str, nested_schema: str | None) -> Shape:
    """The shape of a field from its row in a profile. Without a nested schema, only its outermost level is known."""
    if field_type not in ("array", "struct"):
        return field_type
    if nested_schema is None:
        return ["string"] if field_type == "array" else "map"
    return _parse(iter(re.findall(_TOKEN, nested_schema)))


def merge_shapes(first: Shape, second: Shape) -> Shape:
    """The narrowest shape that fits the values of both."""
    if first is None or second is None or first == second:
        return second if first is None else first
    if isinstance(first, dict) and isinstance(second, dict):
        return {
            key: merge_shapes(first.get(key), second.get(key)) for key in first | second
        }
    if isinstance(first, list) and isinstance(second, list):
        return [merge_shapes(first[0], second[0])]
    if all(shape == "map" or isinstance(shape, dict) for shape in (first, second)):
        return "map"
    return (
        "double"
        if first in ("bigint", "double") and second in ("bigint", "double")
        else "string"
    )


def column_type(shape: Shape) -> DataType:
    """A type that Parquet can hold. An object is a map if it has no keys, or some that differ only in case."""
    if isinstance(shape, list):
        return ArrayType(column_type(shape[0]))
    if isinstance(shape, dict) and 0 < len(shape) == len(
        {key.lower() for key in shape}
    ):
        return StructType(
            [StructField(key, column_type(shape[key])) for key in sorted(shape)]
        )
    if isinstance(shape, dict) or shape == "map":
        return MapType(StringType(), StringType())
    return _TYPES.get(shape, StringType())


def _parse(tokens: Iterator[str]) -> Shape:
    """Read one type as `schema_of_variant` prints it."""
    name = next(tokens)
    if name not in ("ARRAY", "OBJECT"):
        return _SCALARS.get(name.partition("(")[0], "string")
    next(tokens)
    if name == "ARRAY":
        element, _ = _parse(tokens), next(tokens)
        return [element]
    keys = (
        key[1:-1].replace("``", "`") if key.startswith("`") else key
        for key in iter(tokens.__next__, ">")
    )
    return {key: _parse(tokens) for key in keys}
