"""Parse points values from strings.

Spark's built-in cast accepts `75d`, `0x2p4` and `NaN`, so the input is validated against a regex first.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, translate, when


def _decimal_pattern(digits: str, padding: str) -> str:
    return rf"^{padding}[+-]?(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?{padding}\z"


_PLAIN_NUMBER = _decimal_pattern(r"\d++", " *+")
_FORMATTED_NUMBER = _decimal_pattern(r"\d++(?:_\d++)*+", r"\s*+")

# Matches a comma not followed by exactly three digits, a comma after a dot, or a dot followed by exactly three digits.
_AMBIGUOUS_FORMAT = r"(?s),(?!999(?!9))|^[^.]*+\..*,|\.999(?!9)"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    return when(F.abs(number) <= sys.float_info.max, number)


def parse_points(text: Column) -> Column:
    """Parse formatted points such as `12,345`. Return null if the text is not a finite number.

    Commas are always thousands separators and the dot is the decimal point, so `7,5` parses as 75. Surrounding
    whitespace and underscores between digits are allowed.
    """
    without_commas = replace(text, lit(","), lit(""))
    number = replace(without_commas, lit("_"), lit("")).try_cast("double")
    return when(without_commas.rlike(_FORMATTED_NUMBER), finite_or_null(number))


def read_decimal(text: Column) -> Column:
    """Parse a finite decimal number without digit separators. Return null for any other input."""
    return when(text.rlike(_PLAIN_NUMBER), finite_or_null(text.try_cast("double")))


def mask_digits(text: Column) -> Column:
    """Replace every ASCII digit with 9."""
    return translate(text, "012345678", "999999999")


def is_ambiguous_format(masked_text: Column) -> Column:
    """Check whether digit-masked text suggests a decimal comma or thousands dot, which `parse_points` would misread."""
    return masked_text.rlike(_AMBIGUOUS_FORMAT)
