"""Base64 conversion, character set decoding and content hashing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    concat,
    decode,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    repeat,
    replace,
    sha2,
    try_to_binary,
    try_validate_utf8,
    unbase64,
    unhex,
    when,
)

_PADDED_BASE64 = r"^[^=]*+={0,2}\z"
_BASE64_RUN = "[A-Za-z0-9+/=]++"


def to_base64(text: Column) -> Column:
    """Encode bytes or UTF-8 text as base64, removing the line breaks that Spark inserts."""
    return replace(base64(text.cast("binary")), lit("\r\n"), lit(""))


def from_base64(text: Column, supply_padding: bool = False) -> Column:
    """Decode padded base64 to bytes, ignoring non-base64 characters. Return null for invalid input."""
    cleaned = array_join(regexp_extract_all(text, lit(_BASE64_RUN), 0), "")
    if supply_padding:
        cleaned = concat(
            cleaned, repeat(lit("="), pmod(-octet_length(cleaned), lit(4)))
        )
    is_padded = (octet_length(cleaned) % 4 == 0) & cleaned.rlike(_PADDED_BASE64)
    # Spark's built-in validation is much cheaper than cleaning, but accepts whitespace in place of missing padding.
    decoded_size = octet_length(try_to_binary(text, lit("base64")))
    padding = text.endswith("=").cast("int") + text.endswith("==").cast("int")
    is_clean = (decoded_size + padding) / 3 == octet_length(text) / 4
    return unbase64(when(is_clean, text).when(is_padded, cleaned))


def decode_utf8(data: Column, latin1_fallback: bool = False) -> Column:
    """Decode UTF-8 bytes. Invalid input returns null, or is decoded entirely as Latin-1 with `latin1_fallback`."""
    text = try_validate_utf8(data.cast("string"))
    return coalesce(text, decode(data, "ISO-8859-1")) if latin1_fallback else text


def digest(*columns: Column) -> Column:
    """Hash string columns into a 32-byte SHA-256 digest, to compare long strings without shuffling them."""
    length_prefixed = [
        coalesce(concat(octet_length(column), lit(":"), column), lit("-"))
        for column in columns
    ]
    return unhex(sha2(concat(*length_prefixed), 256))
