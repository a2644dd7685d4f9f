"""Text normalization for comparing names regardless of case, accents and whitespace."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lower, regexp_replace, trim


def normalize_text(text: Column) -> Column:
    """Apply NFD normalization, strip combining marks, lowercase, and collapse and trim ASCII whitespace.

    Spark has no Unicode normalization, so that step uses an Arrow UDF. Aggregate to distinct values
    first to avoid running the UDF on large tables.
    """

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, form="NFD")

    unaccented = regexp_replace(decompose(text), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"\s+", " "))


def sql_name(name: str) -> str:
    """Quote any string as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Quote any string as a SQL literal, escaping `$` to prevent `${...}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
