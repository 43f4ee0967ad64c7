"""Parse typed values from telemetry strings. Malformed values fall back to a default instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    left,
    lit,
    octet_length,
    replace,
    when,
)

from meterlake.functions.numbers import finite_or_null

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Validate before casting, because Spark's casts accept more than the wire format allows ('1.5d', '0x1p3', offsets).
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?\d++{_PADDING_PATTERN}\z"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?{_PADDING_PATTERN}\z"
_NON_FINITE_PATTERN = (
    rf"(?i)\A{_PADDING_PATTERN}[+-]?(?:nan|inf|infinity){_PADDING_PATTERN}\z"
)
_TRUE_PATTERN = r"(?i)\Atrue\z"
_UTC_TIMESTAMP_PATTERN = (
    r"(?i)\A(?!0000)\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z\z"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def as_long(text: Column, default: int | None = 0) -> Column:
    """Parse an optionally signed 64-bit integer, ignoring surrounding whitespace. Return ``default`` if invalid."""
    return coalesce(
        when(text.rlike(_INTEGER_PATTERN), strip(text).try_cast("long")),
        lit(default).cast("long"),
    )


def as_double(text: Column, default: float | None = 0.0) -> Column:
    """Parse a decimal with an optional exponent, ignoring surrounding whitespace. Return ``default`` if invalid.

    NaN and infinite values are recognized but become null, because they would otherwise propagate through sums.
    """
    return (
        when(
            text.rlike(_DECIMAL_PATTERN), finite_or_null(strip(text).try_cast("double"))
        )
        .when(text.rlike(_NON_FINITE_PATTERN), None)
        .otherwise(lit(default).cast("double"))
    )


def as_boolean(text: Column, default: bool | None = False) -> Column:
    """Return whether the string is 'true' (case-insensitive, no surrounding whitespace), or ``default`` if null."""
    return coalesce(text.rlike(_TRUE_PATTERN), lit(default).cast("boolean"))


def as_timestamp(text: Column, default: str | None = None) -> Column:
    """Parse a UTC timestamp such as 2026-02-03T10:30:45.123Z, falling back to ``default`` (an ISO 8601 string).

    Fractional seconds must have 1 to 6 digits, zero padding is optional, and T and Z are case-insensitive.
    """
    without_zone = replace(left(text, octet_length(text) - 1), lit("t"), lit("T"))
    parsed = when(
        text.rlike(_UTC_TIMESTAMP_PATTERN), without_zone.try_cast("timestamp_ntz")
    )
    return coalesce(parsed, lit(default).cast("timestamp_ntz"))
