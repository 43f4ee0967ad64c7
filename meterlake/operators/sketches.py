"""Approximate aggregations using mergeable sketches, for when exact results are too expensive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    left,
    length,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    split,
    substr,
    xxhash64,
)

from meterlake.functions.times import month_start, utc_date, week_start
from meterlake.operators.sessions import employee_sessions
from meterlake.operators.tools import is_result
from meterlake.operators.usage import join_employees

# 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
USER_SKETCH_BITS = 15

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

# Per-partition frequent-items sketches are merged in this many groups, so that no single task merges them all.
_MERGE_GROUPS = 64


def daily_user_sketches(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the exact ``event_count`` and a HyperLogLog sketch of ``users`` per practice and day.

    ``events`` must have ``user_email`` and ``timestamp`` columns.
    """
    daily_counts = events.groupBy(
        "user_email", utc_date("timestamp").alias("date")
    ).count()
    # Hash the email first, because the sketch ignores empty strings.
    user_sketch = hll_sketch_agg(xxhash64("user_email"), USER_SKETCH_BITS)
    return (
        join_employees(daily_counts, employees)
        .groupBy("practice", "date")
        .agg(F.sum("count").alias("event_count"), user_sketch.alias("users"))
    )


def active_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated distinct users per practice by day, week and month."""
    periods = {
        "day": col("date"),
        "week": week_start("date"),
        "month": month_start("date"),
    }
    return (
        sketches.withColumns(periods)
        .unpivot(
            ["practice", "event_count", "users"], list(periods), "grain", "period_start"
        )
        .groupBy("practice", "grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("active_users"),
        )
    )


def _approximate_quantiles(value_column: str, **probabilities: float) -> list[Column]:
    estimates = percentile_approx(
        value_column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]


def latency_quantiles(requests: DataFrame, tool_events: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 latency for each model and tool, with the exact count and maximum."""

    def select_durations(df: DataFrame, source: str, name_column: str) -> DataFrame:
        return df.select(
            lit(source).alias("source"), col(name_column).alias("name"), "duration_ms"
        )

    return (
        select_durations(requests, "model", "model")
        .union(select_durations(tool_events.filter(is_result()), "tool", "tool_name"))
        .filter(isnotnull("duration_ms"))
        .groupBy("source", "name")
        .agg(
            count("*").alias("value_count"),
            F.max("duration_ms").alias("max_ms"),
            *_approximate_quantiles("duration_ms", p50_ms=0.5, p90_ms=0.9, p99_ms=0.99),
        )
    )


def weekly_session_durations(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute the exact mean and approximate p50 and p90 session duration per practice and start week."""
    return (
        employee_sessions(sessions, employees)
        .groupBy("practice", week_start("started_at").alias("week_start"))
        .agg(
            count("*").alias("session_count"),
            avg("duration_seconds").alias("mean_seconds"),
            *_approximate_quantiles(
                "duration_seconds", p50_seconds=0.5, p90_seconds=0.9
            ),
        )
    )


def heavy_tool_users(tool_events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter (user, tool) pairs in a single pass with bounded memory.

    The result includes every pair with at least ``min_share`` of the events, and none with less than half that share.
    The error in each count is less than ``min_share / 5`` times the total event count.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"min_share must lie between 0.0001 and 1, not {min_share}")
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of its events, and a pair outside its
    # top k has at most 1 / k of them. Both bounds are relative, so they still hold when summed across merge groups.
    num_counters = math.ceil(35 / min_share)
    top_k = math.ceil(10 / min_share)
    pairs = tool_events.select(
        concat_ws(":", length("user_email"), concat("user_email", "tool_name")).alias(
            "pair"
        ),
        pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("merge_group"),
    )
    estimates = (
        pairs.groupBy("merge_group")
        .agg(expr(f"approx_top_k(pair, {top_k}, {num_counters})").alias("top"))
        .select(inline("top"))
        .groupBy("item")
        .agg(F.sum("count").alias("estimated_events"))
    )
    threshold = 0.75 * min_share * tool_events.agg(count("*")).scalar()
    parts = split("item", ":", 2)
    email_length = parts[0].cast("int")
    email_and_tool = parts[1]
    return estimates.filter(col("estimated_events") >= threshold).select(
        left(email_and_tool, email_length).alias("user_email"),
        substr(email_and_tool, email_length + 1).alias("tool_name"),
        "estimated_events",
    )
