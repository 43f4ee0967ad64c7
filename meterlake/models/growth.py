"""Growth metrics for daily series ``(keys, ds, y)``. A series has at most one row per day, which bounds group size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_repeat,
    avg,
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    weekofyear,
    when,
)

from meterlake.models.forecast import filter_min_days

MIN_GROWTH_DAYS = 14
DAYS_PER_MONTH = 30

# Lower bound on the baseline daily cost, so that the growth rate stays finite when the baseline is zero.
_MIN_BASE_COST = 0.01

# Enough iterations to narrow any slope interval to double precision.
_BISECTION_STEPS = 64


def usage_growth(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compare the two halves of each series and project its monthly cost. Series under 14 days are dropped.

    Weeks are identified by ISO week number only, ignoring the year, and a partial week counts as a full week.
    """
    y = col("y")
    in_first_half = row_number().over(
        Window.partitionBy(*keys).orderBy("ds")
    ) * 2 <= col("n")
    means = (
        filter_min_days(series, keys, MIN_GROWTH_DAYS)
        .withColumn("is_early", in_first_half)
        .groupBy(*keys)
        .agg(
            avg(y).alias("daily"),
            avg(when(col("is_early"), y)).alias("early"),
            avg(when(~col("is_early"), y)).alias("late"),
            try_divide(F.sum(y), count_distinct(weekofyear("ds"))).alias("weekly"),
        )
    )
    growth_pct = (
        100 * (col("late") - col("early")) / greatest("early", lit(_MIN_BASE_COST))
    )
    return means.filter(isnotnull("daily")).select(
        *keys,
        bround("daily", 2).alias("daily_avg_cost"),
        bround("early", 2).alias("first_half_daily_avg"),
        bround("late", 2).alias("second_half_daily_avg"),
        bround(growth_pct, 1).alias("growth_rate_pct"),
        bround(col("daily") * DAYS_PER_MONTH, 2).alias("projected_monthly_cost"),
        bround("weekly", 2).alias("weekly_avg_cost"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def _sort_by_residual(points: Column, slope: Column) -> Column:
    """Sort points by ascending residual from a line through the origin with the given slope."""
    return sort_array(
        transform(
            points,
            lambda p: struct((p.y - slope * p.x).alias("height"), p.x.alias("x")),
        )
    )


def _least_absolute_deviation_slope(points: Column) -> Column:
    """Return the slope that minimizes the sum of absolute residuals.

    For a fixed slope the optimal intercept is the median residual. The loss is convex in the slope and decreases
    while the sum of x above the line exceeds the sum below it. Bisecting on the sign of this subgradient finds the
    minimum without enumerating pairs of points.
    """
    half = (size(points) / 2).cast("int")

    def bisect(bracket: Column, _: Column) -> Column:
        mid = (bracket[0] + bracket[1]) / 2
        signed_x = transform(
            _sort_by_residual(points, mid),
            lambda p, rank: when(rank < half, -p.x)
            .when(rank >= size(points) - half, p.x)
            .otherwise(0),
        )
        return when(_array_sum(signed_x) > 0, array(mid, bracket[1])).otherwise(
            array(bracket[0], mid)
        )

    # An optimal line passes through two points at least a day apart, so the range of y bounds its slope.
    max_slope = array_max(points["y"]) - array_min(points["y"])
    steps = array_repeat(lit(0), _BISECTION_STEPS)
    return aggregate(
        steps,
        array(-max_slope, max_slope),
        bisect,
        lambda bracket: (bracket[0] + bracket[1]) / 2,
    )


def robust_trend(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a least absolute deviations trend to each series, which is robust to single-day outliers.

    The trend is ``intercept + slope * days since first_day``. Series under 14 days are dropped.
    """
    collected = (
        series.groupBy(*keys)
        .agg(
            F.min("ds").alias("first_day"),
            count("*").alias("day_count"),
            collect_list(struct("ds", "y")).alias("days"),
        )
        .filter(col("day_count") >= MIN_GROWTH_DAYS)
    )
    points = transform(
        "days",
        lambda day: struct(datediff(day.ds, "first_day").alias("x"), day.y.alias("y")),
    )
    residuals = col("heights")
    intercept = col("intercept")
    return (
        collected.withColumn("points", points)
        .withColumn("slope", _least_absolute_deviation_slope(col("points")))
        .withColumn("heights", _sort_by_residual(col("points"), col("slope"))["height"])
        .withColumn("intercept", residuals[(size(residuals) / 2).cast("int")])
        .withColumn(
            "abs_error",
            _array_sum(
                transform(residuals, lambda residual: F.abs(residual - intercept))
            ),
        )
        .select(*keys, "first_day", "day_count", "intercept", "slope", "abs_error")
    )
