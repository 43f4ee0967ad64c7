"""Tool usage, acceptance rate, success rate and duration metrics.

The per-tool metrics all read the output of ``aggregate_tool_totals``, one row per tool, so a report scans the events
once. The unpartitioned windows here run over those aggregated rows, never over raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bround,
    col,
    count,
    count_if,
    desc,
    grouping,
    row_number,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import rate_pct
from meterlake.operators.usage import join_employees

TOP_TOOL_COUNT = 15


def is_decision() -> Column:
    """Return a predicate for decision events, which record whether a tool call was accepted or rejected."""
    return col("event_type") == "decision"


def is_result() -> Column:
    """Return a predicate for result events, which record the outcome of a tool call."""
    return col("event_type") == "result"


def aggregate_tool_totals(tool_events: DataFrame) -> DataFrame:
    """Aggregate events to one row per tool with the counts and durations used by this module's metrics."""
    duration = when(is_result(), col("duration_ms"))
    return tool_events.groupBy("tool_name").agg(
        count("*").alias("total_events"),
        count_if(is_decision()).alias("decisions"),
        count_if(is_decision() & (col("decision") == "accept")).alias("accepted"),
        count_if(is_decision() & (col("decision") == "reject")).alias("rejected"),
        count_if(is_result()).alias("results"),
        count_if(is_result() & col("success")).alias("successes"),
        count(duration).alias("executions"),
        zeroifnull(avg(duration)).alias("avg_duration_ms"),
        zeroifnull(F.max(duration)).alias("max_duration_ms"),
    )


def _usage_desc_order() -> list[Column]:
    return [desc("total_events"), asc("tool_name")]


def _rate_columns() -> dict[str, Column]:
    return {
        "acceptance_rate": bround(rate_pct("accepted", "decisions"), 1),
        "success_rate": bround(rate_pct("successes", "results"), 1),
    }


def tool_popularity(totals: DataFrame) -> DataFrame:
    """Return decision and result counts per tool, most used first."""
    count_columns = (
        "total_events",
        "decisions",
        "accepted",
        "rejected",
        "results",
        "successes",
    )
    return totals.select("tool_name", *count_columns).orderBy(_usage_desc_order())


def tool_overview(totals: DataFrame) -> DataFrame:
    """Return ``tool_popularity`` with acceptance and success rates as percentages, rounded half to even."""
    return tool_popularity(totals).withColumns(_rate_columns())


def top_tools(totals: DataFrame, top_n: int = TOP_TOOL_COUNT) -> DataFrame:
    """Return the ``top_n`` most used tools from ``tool_overview``."""
    return tool_overview(totals).limit(top_n)


def _select_execution_metrics(totals: DataFrame) -> DataFrame:
    return totals.filter(col("results") > 0).select(
        "tool_name",
        "executions",
        "avg_duration_ms",
        "max_duration_ms",
        col("results").alias("total_results"),
        "successes",
        F.round(rate_pct("successes", "results"), 1).alias("success_rate"),
    )


def tool_success_rates(totals: DataFrame) -> DataFrame:
    """Return the success rate of each tool that ran, lowest first. Unlike ``tool_overview``, this rounds half up."""
    rates = _select_execution_metrics(totals).select(
        "tool_name", "total_results", "successes", "success_rate"
    )
    return rates.orderBy("success_rate", "tool_name")


def tool_durations(totals: DataFrame) -> DataFrame:
    """Return the mean and maximum duration of each tool with recorded durations, slowest first."""
    return (
        totals.filter(col("executions") > 0)
        .select("tool_name", "executions", "avg_duration_ms", "max_duration_ms")
        .orderBy(desc("avg_duration_ms"), "tool_name")
    )


def tool_efficiency(totals: DataFrame) -> DataFrame:
    """Score each tool that ran by its success rate, discounted by its mean duration relative to the slowest tool."""
    max_avg_duration = F.max("avg_duration_ms").over(Window.partitionBy())
    speed_factor = when(
        max_avg_duration > 0, 1 - col("avg_duration_ms") / max_avg_duration
    ).otherwise(1.0)
    return (
        _select_execution_metrics(totals)
        .withColumn("efficiency_score", bround(col("success_rate") * speed_factor, 1))
        .orderBy(desc("efficiency_score"), "tool_name")
    )


def fastest_tools(totals: DataFrame, top_n: int = TOP_TOOL_COUNT) -> DataFrame:
    """Return the ``top_n`` tools from ``tool_efficiency`` with the shortest positive mean duration."""
    timed_tools = tool_efficiency(totals).filter(col("avg_duration_ms") > 0)
    return timed_tools.orderBy("avg_duration_ms", "tool_name").limit(top_n)


def ranked_tools(totals: DataFrame, top_n: int = TOP_TOOL_COUNT) -> DataFrame:
    """Return each tool's rates, mean duration, and usage and speed ranks. Ranks beyond ``top_n`` are null."""
    has_duration = col("avg_duration_ms") > 0
    usage_rank = row_number().over(Window.orderBy(_usage_desc_order()))
    speed_rank = row_number().over(
        Window.orderBy(has_duration.desc(), "avg_duration_ms", "tool_name")
    )
    return totals.withColumns(_rate_columns()).select(
        "tool_name",
        "total_events",
        "acceptance_rate",
        "success_rate",
        "avg_duration_ms",
        when(usage_rank <= top_n, usage_rank).alias("popular_rank"),
        when(has_duration & (speed_rank <= top_n), speed_rank).alias("fastest_rank"),
    )


def tool_usage_by_practice(tool_events: DataFrame, employees: DataFrame) -> DataFrame:
    """Count tool runs per tool and practice, most frequent first."""
    per_user = (
        tool_events.filter(is_result()).groupBy("user_email", "tool_name").count()
    )
    return (
        join_employees(per_user, employees)
        .groupBy("tool_name", "practice")
        .agg(F.sum("count").alias("usage_count"))
        .orderBy(desc("usage_count"), "tool_name", "practice")
    )


def _count_decisions(tool_events: DataFrame) -> DataFrame:
    return (
        tool_events.filter(is_decision()).groupBy("decision_source", "decision").count()
    )


def decision_sources(tool_events: DataFrame) -> DataFrame:
    """Count tool decisions by source and decision, most frequent first."""
    return _count_decisions(tool_events).orderBy(
        desc("count"), "decision_source", "decision"
    )


def decision_rollup(tool_events: DataFrame) -> DataFrame:
    """Return ``decision_sources`` with subtotals. ``grain`` distinguishes rollup nulls from nulls in the data."""
    grain = when(grouping("decision") == 0, "detail").when(
        grouping("decision_source") == 0, "source"
    )
    return (
        _count_decisions(tool_events)
        .rollup("decision_source", "decision")
        .agg(grain.otherwise("total").alias("grain"), F.sum("count").alias("count"))
        .select("grain", "decision_source", "decision", "count")
    )
