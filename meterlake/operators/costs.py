"""Cost and token metrics over request usage (see ``operators.usage``).

Unpartitioned windows in this module run after aggregation, over one row per calendar day or per model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bround,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    grouping,
    lit,
    nullifzero,
    try_divide,
    when,
)

from meterlake.functions.numbers import safe_divide, share_pct, total
from meterlake.functions.times import week_start
from meterlake.operators.usage import (
    average_cost,
    average_duration,
    roll_up,
    total_tokens,
    join_employees,
)

LEVELS = [f"L{number}" for number in range(1, 11)]
CUBE_DIMENSIONS = ("model", "practice", "level", "location")


def select_daily_metrics(daily_usage: DataFrame) -> DataFrame:
    """Select the ``daily_costs`` columns from usage already aggregated by date."""
    return daily_usage.select(
        "date",
        "request_count",
        "total_cost",
        "total_input_tokens",
        "total_output_tokens",
        average_cost().alias("avg_cost_per_request"),
        average_duration().alias("avg_duration_ms"),
    )


def daily_costs(usage: DataFrame) -> DataFrame:
    """Aggregate requests, cost, tokens and latency for each day with requests."""
    return select_daily_metrics(roll_up(usage, "date")).orderBy("date")


def _moving_average(value: Column | str, days: int) -> Column:
    """Return the trailing mean over ``days`` rows, including the current one. Days without requests do not count."""
    return avg(value).over(Window.orderBy("date").rowsBetween(1 - days, 0))


def cost_trends(usage: DataFrame) -> DataFrame:
    """Return ``daily_costs`` with 7- and 14-day moving averages and a running total of cost."""
    trends = {
        "cost_7d_ma": _moving_average("total_cost", 7),
        "cost_14d_ma": _moving_average("total_cost", 14),
        "cumulative_cost": F.sum("total_cost").over(Window.orderBy("date")),
    }
    return (
        select_daily_metrics(roll_up(usage, "date")).withColumns(trends).orderBy("date")
    )


def token_trends(usage: DataFrame) -> DataFrame:
    """Return ``daily_costs`` with daily token totals and their 7-day moving average."""
    trends = {
        "total_tokens": total_tokens(),
        "tokens_7d_ma": _moving_average(total_tokens(), 7),
    }
    return (
        select_daily_metrics(roll_up(usage, "date")).withColumns(trends).orderBy("date")
    )


def daily_series(
    usage: DataFrame, keys: Sequence[str] = (), measure: str = "total_cost"
) -> DataFrame:
    """Sum ``measure`` into a daily series ``(ds, y)`` per ``keys`` for forecasting. Missing dates are not filled."""
    return usage.groupBy(*keys, col("date").alias("ds")).agg(F.sum(measure).alias("y"))


def practice_series(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Return the daily cost series for each practice."""
    return daily_series(
        join_employees(roll_up(usage, "user_email", "date"), employees), ["practice"]
    )


def _aggregate_by_model(usage: DataFrame) -> DataFrame:
    return roll_up(usage, "model").select(
        "model",
        "request_count",
        "total_cost",
        average_cost().alias("avg_cost"),
        "total_input_tokens",
        "total_output_tokens",
        average_duration().alias("avg_duration_ms"),
    )


def cost_by_model(usage: DataFrame) -> DataFrame:
    """Aggregate requests, cost, tokens and latency by model, sorted by total cost descending."""
    return _aggregate_by_model(usage).orderBy(desc("total_cost"), "model")


def model_comparison(usage: DataFrame) -> DataFrame:
    """Return ``cost_by_model`` with each model's share of spend and cost per thousand tokens."""
    overall_cost = F.sum("total_cost").over(Window.partitionBy())
    comparison = {
        "cost_share_pct": bround(share_pct("total_cost", overall_cost), 1),
        "total_tokens": total_tokens(),
        "cost_per_1k_tokens": bround(
            try_divide(1000 * col("total_cost"), total_tokens()), 4
        ),
    }
    return (
        _aggregate_by_model(usage)
        .withColumns(comparison)
        .orderBy(desc("total_cost"), "model")
    )


def model_daily_usage(usage: DataFrame) -> DataFrame:
    """Aggregate requests and cost by date and model."""
    keys = ["date", "model"]
    return (
        roll_up(usage, *keys).select(*keys, "request_count", "total_cost").orderBy(keys)
    )


def _aggregate_employee_spend(
    usage: DataFrame, employees: DataFrame, dimension: str, *period_cols: str
) -> DataFrame:
    """Aggregate usage and ``unique_users`` by employee dimension and period, excluding users not in the directory."""
    per_user = join_employees(roll_up(usage, "user_email", *period_cols), employees)
    return roll_up(per_user, dimension, *period_cols, unique_users=count("*"))


def cost_by_practice(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate employee request spend by practice, sorted by total cost descending."""
    return (
        _aggregate_employee_spend(usage, employees, "practice")
        .select(
            "practice",
            "request_count",
            "total_cost",
            average_cost().alias("avg_cost"),
            "unique_users",
        )
        .orderBy(desc("total_cost"), "practice")
    )


def weekly_practice_spend(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate employee spend by practice and week."""
    spend = _aggregate_employee_spend(
        usage.withColumn("week_start", week_start("date")),
        employees,
        "practice",
        "week_start",
    )
    return spend.select(
        "practice",
        "week_start",
        "request_count",
        "unique_users",
        "total_cost",
        average_cost().alias("avg_cost"),
    )


def cost_by_level(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate request spend by seniority level, with levels sorted lexicographically."""
    return (
        _aggregate_employee_spend(usage, employees, "level")
        .select(
            "level",
            "request_count",
            "total_cost",
            average_cost().alias("avg_cost_per_request"),
            "unique_users",
        )
        .orderBy("level")
    )


def level_comparison(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Return ``cost_by_level`` with cost per active user, sorted from L1 to L10 with any other levels last."""
    seniority = nullifzero(array_position(lit(LEVELS), col("level")))
    return (
        cost_by_level(usage, employees)
        .withColumn(
            "cost_per_user", bround(safe_divide("total_cost", "unique_users"), 2)
        )
        .orderBy(seniority.asc_nulls_last(), "level")
    )


def cost_attribution_cube(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute spend and exact distinct user counts for every grouping set of model, practice, level and location.

    ``grouped_by`` identifies the grouping set. Users not in the directory are included with null employee columns.
    """
    # A user has one directory entry but may use several models. Flagging one model per user makes distinct counts
    # additive both with and without the model dimension, so the 16 grouping sets are expanded from the finest-grain
    # aggregate rather than from user or request rows.
    is_first_model = col("model") == F.min("model").over(
        Window.partitionBy("user_email")
    )
    per_user = roll_up(usage, "user_email", "model").withColumn(
        "is_first_model", is_first_model
    )
    preaggregated = roll_up(
        join_employees(per_user, employees, "left"),
        *CUBE_DIMENSIONS,
        model_users=count("*"),
        users=count_if("is_first_model"),
    )
    grouping_set = concat_ws(
        "+", *[when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS]
    )
    unique_users = when(grouping("model") == 0, F.sum("model_users")).otherwise(
        F.sum("users")
    )
    cube = preaggregated.cube(*CUBE_DIMENSIONS).agg(
        when(grouping_set == "", "all").otherwise(grouping_set).alias("grouped_by"),
        F.sum("request_count").alias("request_count"),
        unique_users.alias("unique_users"),
        F.sum("total_cost").alias("total_cost"),
        F.sum(total_tokens()).alias("total_tokens"),
    )
    return cube.select(
        "grouped_by",
        *CUBE_DIMENSIONS,
        "request_count",
        "unique_users",
        "total_cost",
        "total_tokens",
    )


def spend_breakdown(usage: DataFrame, dimension: str) -> DataFrame:
    """Aggregate spend, exact distinct users and share of total spend by ``dimension``, aliased as ``label``."""
    groups = roll_up(
        roll_up(usage, dimension, "user_email"), dimension, unique_users=count("*")
    )
    return groups.select(
        col(dimension).cast("string").alias("label"),
        "request_count",
        "unique_users",
        "total_cost",
        "total_input_tokens",
        "total_output_tokens",
        safe_divide("total_cost", "unique_users").alias("cost_per_user"),
        share_pct("total_cost", F.sum("total_cost").over(Window.partitionBy())).alias(
            "cost_share_pct"
        ),
    )


def cache_usage(requests: DataFrame) -> DataFrame:
    """Compute the share of context tokens served from the prompt cache, by week and model."""
    token_cols = ("input_tokens", "cache_read_tokens", "cache_creation_tokens")
    context_tokens = sum(map(col, token_cols))
    return (
        requests.groupBy(week_start("timestamp").alias("week_start"), "model")
        .agg(
            count("*").alias("request_count"),
            count_if(col("cache_read_tokens") > 0).alias("cached_requests"),
            *[total(name).alias(name) for name in token_cols],
        )
        .withColumn(
            "cache_read_pct",
            when(context_tokens > 0, share_pct("cache_read_tokens", context_tokens)),
        )
    )


def user_model_spend(requests: DataFrame) -> DataFrame:
    """Return spend, effective cost per thousand tokens and the latest request time for each user and model."""
    cost = total("cost_usd")
    tokens = total("input_tokens") + total("output_tokens")
    return requests.groupBy("user_email", "model").agg(
        count("*").alias("request_count"),
        cost.alias("total_cost"),
        tokens.alias("total_tokens"),
        try_divide(1000 * cost, tokens).alias("cost_per_1k_tokens"),
        F.max("timestamp").alias("last_request_at"),
    )
