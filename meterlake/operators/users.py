"""Per-user activity and spend distribution metrics. Spend is attributed to the owner of each session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bround,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import COST_DECIMALS, safe_divide, rate_pct, total
from meterlake.operators.ordered import WindowScan, scan_slices
from meterlake.operators.quantiles import quantile, rank_histogram
from meterlake.operators.sessions import employee_sessions
from meterlake.operators.usage import total_tokens
from meterlake.sources.scratch import materialize

POWER_USER_COUNT = 10
PARETO_SHARE = 0.8
HISTOGRAM_BINS = 20

RANK_COLUMNS = ("cost_rank", "cumulative_cost", "reaches_pareto")


def _cost_desc_order() -> list[Column]:
    return [desc("total_cost"), asc("email")]


def employee_activity(employees: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return session totals per employee, with zeros for those without sessions. Input to the metrics below."""
    totals = {
        "session_count": count("*"),
        # Session costs have six decimals, so rounding only removes floating-point error that would reorder ties.
        "total_cost": bround(F.sum("total_cost_usd"), COST_DECIMALS),
        "total_input_tokens": F.sum("total_input_tokens"),
        "total_output_tokens": F.sum("total_output_tokens"),
        "total_events": F.sum("event_count"),
    }
    per_owner = sessions.groupBy(col("user_email").alias("email")).agg(
        *[expr.alias(name) for name, expr in totals.items()]
    )
    return employees.join(per_owner, "email", "left").withColumns(
        {name: zeroifnull(name) for name in totals}
    )


def user_activity(activity: DataFrame) -> DataFrame:
    """Return all employees ordered by descending spend."""
    return activity.orderBy(_cost_desc_order())


def power_users(activity: DataFrame, top_n: int = POWER_USER_COUNT) -> DataFrame:
    """Return the ``top_n`` employees by spend."""
    return (
        user_activity(activity).limit(top_n).withColumn("total_tokens", total_tokens())
    )


def _aggregate_usage_by(activity: DataFrame, dimension: str) -> DataFrame:
    return (
        activity.groupBy(dimension)
        .agg(
            count("*").alias("user_count"),
            F.sum("session_count").alias("session_count"),
            bround(F.sum("total_cost"), COST_DECIMALS).alias("total_cost"),
        )
        .orderBy(desc("total_cost"), dimension)
    )


def _cost_per_user() -> Column:
    return bround(safe_divide("total_cost", "user_count"), 2)


def usage_by_practice(activity: DataFrame) -> DataFrame:
    """Return user count (including inactive employees), sessions and cost per practice, highest cost first."""
    return _aggregate_usage_by(activity, "practice").withColumn(
        "avg_session_cost", safe_divide("total_cost", "session_count")
    )


def practice_comparison(activity: DataFrame) -> DataFrame:
    """Return ``usage_by_practice`` with cost and sessions per user."""
    return usage_by_practice(activity).withColumns(
        {
            "cost_per_user": _cost_per_user(),
            "sessions_per_user": bround(safe_divide("session_count", "user_count"), 1),
        }
    )


def usage_by_location(activity: DataFrame) -> DataFrame:
    """Return user count (including inactive employees), sessions and cost per location, highest cost first."""
    return _aggregate_usage_by(activity, "location")


def location_comparison(activity: DataFrame) -> DataFrame:
    """Return ``usage_by_location`` with cost per user."""
    return usage_by_location(activity).withColumn("cost_per_user", _cost_per_user())


def rank_by_spend(activity: DataFrame) -> DataFrame:
    """Rank employees by descending spend, adding ``cost_rank``, ``cumulative_cost`` and the ``reaches_pareto`` flag."""
    cost = col("total_cost")
    ranked = scan_slices(
        activity,
        WindowScan(
            [],
            _cost_desc_order(),
            running={"cost_rank": lit(1), "cumulative_cost": cost},
            totals={"all_cost": cost},
        ),
    )
    # Round away floating-point error so that four of five equal spenders reach 80% regardless of summation order.
    pareto_margin = bround(
        col("cumulative_cost") - PARETO_SHARE * col("all_cost"), COST_DECIMALS + 1
    )
    has_spend = bround("all_cost", COST_DECIMALS) > 0
    return ranked.withColumn("reaches_pareto", has_spend & (pareto_margin >= 0)).drop(
        "all_cost"
    )


def _pareto_count() -> Column:
    """Return the number of top spenders needed to reach ``PARETO_SHARE`` of total cost, or 0 if it is not positive."""
    return zeroifnull(F.min(when(col("reaches_pareto"), col("cost_rank"))))


def spend_ranking(
    ranked: DataFrame, power_user_count: int = POWER_USER_COUNT
) -> DataFrame:
    """Flag the power users and the top spenders who account for 80% of cost in the output of ``rank_by_spend``."""
    rank = col("cost_rank")
    return ranked.select(
        "email",
        "full_name",
        "practice",
        "session_count",
        "total_cost",
        "cost_rank",
        "cumulative_cost",
        (rank <= power_user_count).alias("is_power_user"),
        (rank <= ranked.agg(_pareto_count()).scalar()).alias("in_top_80"),
    )


def usage_distribution(ranked: DataFrame) -> DataFrame:
    """Summarise spend concentration from ``rank_by_spend``. Returns one row, or none if there are no employees."""
    total_users = col("total_users")
    cost = col("cost")
    active_users = col("active_users")
    # Rank-based Gini coefficient, where rank 1 is the highest spender.
    gini = (total_users + 1 - 2 * try_divide("rank_weighted_cost", cost)) / total_users
    return (
        ranked.agg(
            count("*").alias("total_users"),
            count_if(col("session_count") > 0).alias("active_users"),
            bround(total("total_cost"), COST_DECIMALS).alias("cost"),
            F.sum(col("cost_rank") * col("total_cost")).alias("rank_weighted_cost"),
            _pareto_count().alias("pareto_users"),
        )
        .filter(total_users > 0)
        .select(
            total_users,
            active_users,
            (total_users - active_users).alias("inactive_users"),
            bround(greatest(gini, lit(0.0)), 3).alias("gini_coefficient"),
            bround(rate_pct("pareto_users", total_users), 1).alias(
                "pareto_pct_users_for_80_cost"
            ),
            bround(safe_divide(cost, active_users), 2).alias(
                "avg_cost_per_active_user"
            ),
        )
    )


def user_cost_histogram(activity: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count employees in equal-width bins between the minimum and maximum spend, including empty bins.

    Bins include their lower edge, and the last also its upper edge. If all spend is equal, everyone is in the first bin.
    """
    costs = materialize(activity.select("total_cost"))
    low, high = costs.agg(F.min("total_cost"), F.max("total_cost")).first()
    edges = (
        []
        if low is None
        else [low + (high - low) * i / bins for i in range(bins)] + [high]
    )
    bin_id = col("bin")
    bounds = lit(edges).cast("array<double>")
    edge_indicators = [
        (col("total_cost") >= edge).cast("int") for edge in edges[1:-1] if high > low
    ]
    binned_users = costs.select(
        sum(edge_indicators, lit(1)).alias("bin"), lit(1).alias("users")
    )
    empty_bins = activity.sparkSession.range(1, len(edges), numPartitions=1).select(
        col("id").cast("int"), lit(0)
    )
    return (
        binned_users.union(empty_bins)
        .groupBy("bin")
        .agg(F.sum("users").alias("user_count"))
        .select(
            "bin",
            get(bounds, bin_id - 1).alias("bin_lower"),
            get(bounds, bin_id).alias("bin_upper"),
            "user_count",
        )
        .orderBy("bin")
    )


def session_duration_stats(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the mean, exact median, exact 90th percentile and maximum duration of employee sessions, in minutes.

    Returns one row, or none if there are no employee sessions.
    """
    histogram = (
        employee_sessions(sessions, employees).groupBy("duration_seconds").count()
    )
    stats_in_seconds = {
        "mean_duration_min": safe_divide(
            F.sum(col("duration_seconds").cast("double") * col("count")), F.sum("count")
        ),
        "median_duration_min": quantile("duration_seconds", 0.5),
        "p90_duration_min": quantile("duration_seconds", 0.9),
        "max_duration_min": F.max("duration_seconds"),
    }
    return (
        rank_histogram(histogram, [], "duration_seconds", "count")
        .agg(
            *[
                bround(expr / 60, 1).alias(name)
                for name, expr in stats_in_seconds.items()
            ],
            F.sum("count").alias("total_sessions"),
        )
        .filter(col("total_sessions") > 0)
    )
