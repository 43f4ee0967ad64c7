"""Additive request usage measures.

The cost and activity metrics read *usage*: rows of the additive ``MEASURES`` at any grain that includes their grouping
columns. The same operator can therefore run on individual requests or on a rollup, and a report scans the request table
once for all its panels. Spark's column pruning removes unused measures down to the scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

# Maps each measure to its per-request SQL expression.
MEASURES = {
    "request_count": "1L",
    "total_cost": "zeroifnull(cost_usd)",
    "priced_requests": "bigint(cost_usd IS NOT NULL)",
    "total_input_tokens": "zeroifnull(input_tokens)",
    "total_output_tokens": "zeroifnull(output_tokens)",
    "total_duration_ms": "double(zeroifnull(duration_ms))",
    "timed_requests": "bigint(duration_ms IS NOT NULL)",
}


def request_usage(requests: DataFrame) -> DataFrame:
    """Return one usage row per request, with ``date``, ``hour``, ``model`` and ``user_email`` as dimensions."""
    measures = [f"{expr} AS {name}" for name, expr in MEASURES.items()]
    return requests.selectExpr(
        "date(timestamp) AS date",
        "hour(timestamp) AS hour",
        "model",
        "user_email",
        *measures,
    )


def roll_up(usage: DataFrame, *keys: Column | str, **extra_aggs: Column) -> DataFrame:
    """Sum the usage measures by ``keys`` and compute any ``extra_aggs`` alongside them."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in MEASURES]
    return usage.groupBy(*keys).agg(
        *sums, *[aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    )


def join_employees(
    per_user: DataFrame, employees: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the employee directory on ``user_email``.

    Callers pre-aggregate per user, so the join sees only a few rows per user regardless of event skew. There is no
    broadcast hint: Spark broadcasts the directory only if its measured size allows.
    """
    return per_user.join(
        employees.withColumnRenamed("email", "user_email"), "user_email", how
    )


def average_cost() -> Column:
    """Return the mean cost of requests with a non-null cost, or null if there are none."""
    return try_divide("total_cost", "priced_requests")


def average_duration() -> Column:
    """Return the mean duration of requests with a non-null duration, or null if there are none."""
    return try_divide("total_duration_ms", "timed_requests")


def total_tokens() -> Column:
    """Return the sum of input and output tokens. Cache tokens are reported separately."""
    return col("total_input_tokens") + col("total_output_tokens")
