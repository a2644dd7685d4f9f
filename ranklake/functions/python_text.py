"""Format JSON values like Python's `repr`, matching how the loader formats non-string ids in stream keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    format_string,
    lit,
    map_from_arrays,
    printf,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from ranklake.functions.json_text import unquote_sql
from ranklake.functions.json_tokens import tokens_sql

_JSON_TO_PYTHON_TOKENS = {
    "true": "True",
    "false": "False",
    "null": "None",
    ",": ", ",
    ":": ": ",
}
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t"}


def json_to_python_repr(json_text: str) -> Column:
    """Format valid JSON, given as a SQL expression, like `[1, 'a', {'k': None}, True]`. Numbers are unchanged."""
    token_struct = f"""struct(startswith(token, '"') AS is_string, coalesce({unquote_sql("token")}, token) AS text)"""
    python_tokens = transform(
        expr(f"transform({tokens_sql(json_text)}, token -> {token_struct})"),
        lambda token: when(token["is_string"], _string_repr(token["text"])).otherwise(
            _replace_values(token["text"], _JSON_TO_PYTHON_TOKENS)
        ),
    )
    return array_join(python_tokens, "")


def _string_repr(text: Column) -> Column:
    def escape_char(char: Column) -> Column:
        code_point = F.ascii(char)
        escape_format = (
            when(code_point < 2**8, "\\x%02x")
            .when(code_point < 2**16, "\\u%04x")
            .otherwise("\\U%08x")
        )
        is_non_printable = char.rlike(r"[\p{C}\p{Z}&&[^ \n\r\t]]")
        return when(is_non_printable, printf(escape_format, code_point)).otherwise(
            _replace_values(char, _ESCAPES)
        )

    escaped = array_join(
        transform(regexp_extract_all(text, lit("(?s)."), 0), escape_char), ""
    )
    single_quoted = format_string("'%s'", replace(escaped, lit("'"), lit("\\'")))
    return when(
        text.contains("'") & ~text.contains('"'), format_string('"%s"', escaped)
    ).otherwise(single_quoted)


def _replace_values(text: Column, replacements: dict[str, str]) -> Column:
    return coalesce(
        map_from_arrays(lit(list(replacements)), lit(list(replacements.values())))[
            text
        ],
        text,
    )
