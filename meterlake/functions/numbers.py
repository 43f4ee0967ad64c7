"""Sums and ratios with consistent handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when, zeroifnull

# Costs are billed in millionths of a dollar.
COST_DECIMALS = 6


def as_column(value: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return col(value) if isinstance(value, str) else value


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return zeroifnull(F.sum(value))


def safe_divide(numerator: Column | str, count: Column | str) -> Column:
    """Divide ``numerator`` by ``count``, treating a count that is null or below 1 as 1."""
    return as_column(numerator) / greatest(count, lit(1))


def rate_pct(numerator: Column | str, count: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``count``, treating a count that is null or below 1 as 1."""
    return safe_divide(100.0 * as_column(numerator), count)


def share_pct(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(100.0 * as_column(numerator), denominator)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison excludes NaN and both infinities.
    return when(F.abs(value) < float("inf"), value)
