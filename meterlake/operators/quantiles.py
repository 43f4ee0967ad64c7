"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module keeps them distributed by
ranking a histogram in range-partitioned slices, then computing each quantile as a regular aggregate over it.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from meterlake.operators.ordered import WindowScan, scan_slices


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative and total counts per group that ``quantile`` needs. Null values are not counted."""
    weight = when(col(value_column).isNotNull(), col(count_column)).otherwise(0)
    return scan_slices(
        histogram,
        WindowScan(
            keys, [value_column], running={"_rank": weight}, totals={"_size": weight}
        ),
    )


def quantile(value_column: str, probability: float) -> Column:
    """Aggregate a ranked histogram to a linearly interpolated quantile, or null if there are no values."""
    last_index = col("_size") - 1
    exact_probability = lit(Decimal(str(probability)))

    def value_at(index: Column) -> Column:
        return F.min(when(col("_rank") > index, col(value_column))).cast("double")

    lower = value_at(floor(exact_probability * last_index))
    upper = value_at(ceil(exact_probability * last_index))
    return lower + (upper - lower) * (exact_probability * F.max(last_index) % 1).cast(
        "double"
    )
