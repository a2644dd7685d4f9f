"""Parse and serialize strict JSON with an unknown schema using Spark's built-in JSON functions.

Objects are represented as `map<string,string>`: strings are unchanged, other values are JSON text, and JSON null
is a key with a null value. This module works around four limitations of `from_json`:

* It ignores content after the first value. The input is therefore parsed as the first element of a
  two-element array whose second element is a sentinel, the hash of the input. Trailing content either
  invalidates the array or displaces the sentinel.
* It returns the same string for `7` and `"7"`. Where the type matters, the input's `outline` is also parsed;
  values that parse as empty were strings.
* It keeps duplicate keys. This module keeps only the last occurrence.
* It converts decimals to doubles, loses unpaired surrogates, and rejects very long keys. The few inputs that
  may be affected are only validated with `from_json`, then tokenized by `ranklake.functions.json_tokens`.
  UTF-8 cannot encode unpaired surrogates, so such strings and keys stay escaped, with their quotes removed.

The parsing functions take column names because they are built on SQL expressions shared with catalog views.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    create_map,
    expr,
    lit,
    map_filter,
    map_values,
    map_zip_with,
    regexp_extract,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, MapType, StringType

from ranklake.functions.json_tokens import (
    STRING,
    indices_sql,
    let_sql,
    split_container_sql,
)
from ranklake.functions.text import sql_string_literal

# Options for Spark's JSON readers: standard syntax only, with no limit on value length or nesting depth.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRICT_JSON |= dict.fromkeys(
    ["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_JSON_SQL = (
    "map("
    + ", ".join(f"'{name}', '{value}'" for name, value in STRICT_JSON.items())
    + ")"
)

# The capture groups are the parts that `outline` keeps: the quotes of a valid string, and the first digit of
# a number's integer and fractional parts. Integer parts that may exceed 64 bits do not match.
_STRING_VALUE = r'(")(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+(")'
_NUMBER_VALUE = r"(-?[1-9])\d{0,17}+(?!\d)(?:(\.\d)\d*+)?"
_MEMBER = rf"({STRING})(?:(\s*+:\s*+)(?:{_STRING_VALUE}|{_NUMBER_VALUE}))?"
# Matches every object with a non-string value, with few false positives.
_UNQUOTED_VALUE = r':\s*+[^"]'
# Matches every input with a number that conversion to double would round or reformat, with few false positives.
_LOSSY_NUMBER = r"[:,\[]\s*+-?(?:\d++(?:\.\d++)?[eE]|\d{8,}+\.|\d++\.\d{7}|0\.000)"
_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_UNPAIRED_SURROGATE = rf'^"(?:[^\\]++|{_HIGH}{_LOW}|(?!{_HIGH}|{_LOW})\\.)*+\\u'

# Value type -> (JSON prefix, JSON suffix, SQL expression that extracts the sentinel).
_SENTINEL_WRAPPERS = {
    "array<string>": ("[", "]", "get(pair[1], 0)"),
    "map<string,string>": ('{"seal":', "}", "pair[1]['seal']"),
}


def _parse_with_sentinel_sql(text: str, value_type: str) -> str:
    """Build SQL that returns `[value, sentinel]` if `text` is exactly one `value_type` value, otherwise null."""
    prefix, suffix, parsed_sentinel = _SENTINEL_WRAPPERS[value_type]
    sentinel = f"string(xxhash64({text}))"
    wrapped = f"concat('[', {text}, ',{prefix}', {sentinel}, '{suffix}]')"
    return f"""transform(
        array(from_json({wrapped}, 'array<{value_type}>', {_STRICT_JSON_SQL})),
        pair -> IF(size(pair) = 2 AND {parsed_sentinel} = {sentinel}, pair, NULL))[0]"""


def _dedup_entries_sql(entries: str) -> str:
    """Build SQL that converts entries to a map, keeping the last `value` for each `key`."""
    sorted_entries = f"sort_array(transform({entries}, (e, i) -> struct(e.key AS key, i AS place, e.value AS value)))"
    last_per_key = "filter(ordered, (e, i) -> NOT e.key <=> get(ordered, i + 1).key)"
    return let_sql(
        "ordered",
        sorted_entries,
        f"map_from_entries(transform({last_per_key}, e -> struct(e.key, e.value)))",
    )


def _dedup_keys_sql(fields: str) -> str:
    deduplicated = f"IF(size(array_distinct(map_keys(m))) = size(m), m, {_dedup_entries_sql('map_entries(m)')})"
    return let_sql("m", fields, deduplicated)


def _has_surrogate_sql(text: str) -> str:
    """Build SQL that detects surrogates. Escaped accents are common, so a prefix check guards the expensive regex."""
    return rf"((contains({text}, r'\ud') OR contains({text}, r'\uD')) AND {text} RLIKE r'{_HIGH}|{_LOW}')"


def _is_json_sql(text: str) -> str:
    """Build SQL that validates JSON. Valid strings are emptied first to avoid the parser's fixed key length limit."""
    emptied = f"regexp_replace({text}, r'{_STRING_VALUE}|(\"(?s:.*+))', '$1$2$3')"
    sentinel = "string(xxhash64(emptied))"
    # The schema omits the key holding the input, so the parser skips it at any depth without copying it. Only a
    # single value is valid both as an object member and as an array element.
    as_member = f"""concat('[{{"":', emptied, '}},{{"seal":', {sentinel}, '}}]')"""
    as_element = f"""concat('{{"":[', emptied, '],"seal":', {sentinel}, '}}')"""
    parsed_pair = (
        f"from_json({as_member}, 'array<struct<seal:string>>', {_STRICT_JSON_SQL})"
    )
    element_sentinel = (
        f"from_json({as_element}, 'seal string', {_STRICT_JSON_SQL}).seal"
    )
    is_single_value = f"{let_sql('pair', parsed_pair, f'size(pair) = 2 AND pair[1].seal = {sentinel}')} AND {element_sentinel} = {sentinel}"
    return f"({let_sql('emptied', emptied, is_single_value)} IS TRUE)"


def _parse_with_fallback_sql(
    text: str, open_bracket: str, parsed: str, fallback: str
) -> str:
    """Build SQL that returns `parsed` if reliable, or else `fallback` if `text` is valid JSON of the expected type."""
    may_be_lossy = f"{text} RLIKE r'{_LOSSY_NUMBER}' OR {_has_surrogate_sql(text)}"
    is_valid = rf"{text} RLIKE r'^\s*+\{open_bracket}' AND {_is_json_sql(text)}"
    return f"coalesce(IF({may_be_lossy}, NULL, {parsed}), IF({is_valid}, {fallback}, NULL))"


def _source_map_sql(text: str, value_expr: str) -> str:
    """Build SQL that maps each key of a valid object to `value_expr` over its raw key `name` and raw value `source`."""
    entry = f"struct({unquote_sql('name')} AS key, {value_expr} AS value)"
    members = f"{indices_sql('int(size(parts) / 2)')}, m -> "
    members += let_sql(
        "name", "parts[2 * m]", let_sql("source", "parts[2 * m + 1]", entry)
    )
    return _dedup_entries_sql(
        let_sql("parts", split_container_sql(text), f"transform({members})")
    )


def unquote_sql(source: str) -> str:
    """Build SQL that unquotes JSON strings, converts JSON null to null, and leaves other values unchanged."""
    return rf"""CASE
        WHEN NOT startswith({source}, '"') THEN IF({source} = 'null', NULL, {source})
        WHEN NOT contains({source}, '\\') OR {source} RLIKE r'{_UNPAIRED_SURROGATE}'
            THEN substr({source}, 2, length({source}) - 2)
        ELSE from_json(concat('[', {source}, ']'), 'array<string>', {_STRICT_JSON_SQL})[0] END"""


def _compact_values_sql(text: str) -> str:
    return f"regexp_replace({text}, r'{_MEMBER}', '$1$2$3$4$5$6')"


def outline(column: str) -> Column:
    """Compact JSON text by emptying string fields and shortening numeric fields.

    The result is valid JSON if and only if the input is, and has the same keys and value types.
    """
    return expr(_compact_values_sql(column))


def object_fields_sql(text: str) -> str:
    """Build the SQL equivalent of `object_fields` for the SQL expression `text`."""
    parsed = _dedup_keys_sql(
        f"{_parse_with_sentinel_sql(text, 'map<string,string>')}[0]"
    )
    return _parse_with_fallback_sql(
        text, "{", parsed, _source_map_sql(text, unquote_sql("source"))
    )


def object_keys_sql(text: str) -> str:
    """Build SQL that returns the top-level keys of valid JSON, or null if it is not an object."""
    keys = f"map_keys({_source_map_sql(text, '0')})"
    return rf"coalesce(json_object_keys({text}), IF({text} RLIKE r'^\s*+\{{', {keys}, NULL))"


def cast_field_sql(text: str, data_type: DataType) -> str:
    """Build SQL that casts a field's text to its inferred data type."""
    if isinstance(data_type, AtomicType):
        return (
            text
            if isinstance(data_type, StringType)
            else f"try_cast({text} AS {data_type.simpleString()})"
        )
    if isinstance(data_type, MapType):
        return object_fields_sql(text)
    parsed = (
        f"from_json({text}, {sql_string_literal(data_type.json())}, {_STRICT_JSON_SQL})"
    )
    if data_type == ArrayType(StringType()):
        fallback = (
            f"transform({split_container_sql(text)}, source -> {unquote_sql('source')})"
        )
        return f"IF({text} IS NULL, NULL, coalesce({parsed}, {fallback}))"
    return parsed


def object_fields(column: str) -> Column:
    """Parse a single strict JSON object into a map of its top-level fields. Return null for any other input."""
    return expr(object_fields_sql(column))


def is_json(column: str) -> Column:
    """Check whether the text is exactly one strict JSON value of any type."""
    return expr(_is_json_sql(column))


def array_elements(column: str) -> Column:
    """Split a single strict JSON array into the JSON text of each element. Return null for any other input."""
    emptied = f"from_json(regexp_replace({column}, r'{STRING}', '\"\"'), 'array<string>', {_STRICT_JSON_SQL})"
    quoted = "regexp_extract(to_json(array(value)), '(?s)^.(.*).', 1)"
    element = f"(value, trace) -> IF(trace = '', {quoted}, coalesce(value, 'null'))"
    parsed = f"zip_with({_parse_with_sentinel_sql(column, 'array<string>')}[0], {emptied}, {element})"
    return expr(
        _parse_with_fallback_sql(column, "[", parsed, split_container_sql(column))
    )


def field_kinds(column: str) -> Column:
    """Map each top-level key of a valid JSON object to its value kind, omitting ordinary strings and nulls.

    The kinds are boolean, array, object, integer (64-bit, no fraction or exponent) and number. If a key or
    string contains an unpaired surrogate, the member's source text is returned instead of its kind.
    """
    type_hint_sql = f"""CASE
        WHEN name RLIKE r'{_UNPAIRED_SURROGATE}' OR source RLIKE r'{_UNPAIRED_SURROGATE}' THEN concat(name, ':', source)
        WHEN NOT startswith(source, '"') AND source <> 'null' THEN source END"""
    parsed = _dedup_keys_sql(
        f"from_json({_compact_values_sql(column)}, 'map<string,string>', {_STRICT_JSON_SQL})"
    )
    type_hints = expr(
        f"coalesce(IF({_has_surrogate_sql(column)}, NULL, {parsed}), {_source_map_sql(column, type_hint_sql)})"
    )
    kinds = transform_values(
        map_filter(type_hints, lambda _, hint: hint != ""),
        lambda _, hint: _infer_kind(hint),
    )
    needs_inference = col(column).rlike(_UNQUOTED_VALUE) | expr(
        _has_surrogate_sql(column)
    )
    return when(needs_inference, kinds).otherwise(create_map())


def with_kinds(fields: Column, kinds: Column) -> Column:
    """Zip `fields` and `kinds` into an array of `key`, `value` and `kind` structs."""
    return map_values(
        map_zip_with(
            fields,
            kinds,
            lambda key, value, kind: struct(
                key.alias("key"), value.alias("value"), kind.alias("kind")
            ),
        )
    )


def to_json_object(fields: Column, kinds: Column, **overrides: Column) -> Column:
    """Serialize `fields` as single-line JSON. Fields missing from `kinds` are written as strings.

    Each typed column in `overrides` replaces the field with the same name; a null override removes the field.
    """

    def serialize_member(entry: Column) -> Column:
        value = when(entry["kind"].isNull(), _json_quote(entry["value"])).otherwise(
            entry["value"]
        )
        serialized = concat(_json_quote(entry["key"]), lit(":"), value)
        return when(entry["kind"].startswith('"'), entry["kind"]).otherwise(serialized)

    fields, kinds = (
        map_filter(entries, lambda key, _: ~key.isin(*overrides))
        for entries in (fields, kinds)
    )
    joined_members = array_join(
        transform(with_kinds(fields, kinds), serialize_member), ","
    )
    base_members = when(size(kinds) == 0, _strip_brackets(to_json(fields))).otherwise(
        joined_members
    )
    overrides_struct = struct(*(value.alias(key) for key, value in overrides.items()))
    overrides_json = to_json(overrides_struct, {"ignoreNullFields": "true"})
    return concat(
        lit("{"),
        array_join(
            array_remove(array(base_members, _strip_brackets(overrides_json)), ""), ","
        ),
        lit("}"),
    )


def _json_quote(text: Column) -> Column:
    return _strip_brackets(to_json(array(text)))


def _strip_brackets(json_text: Column) -> Column:
    """Remove the outer brackets from a JSON array or object."""
    return regexp_extract(json_text, r"(?s)^.(.*).", 1)


def _infer_kind(type_hint: Column) -> Column:
    return (
        when(type_hint.startswith('"') & type_hint.contains(":"), type_hint)
        .when(type_hint.startswith("{"), "object")
        .when(type_hint.startswith("["), "array")
        .when(type_hint.isin("true", "false"), "boolean")
        .when(
            ~type_hint.contains(".") & type_hint.try_cast("bigint").isNotNull(),
            "integer",
        )
        .otherwise("number")
    )
