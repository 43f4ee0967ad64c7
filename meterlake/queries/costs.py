"""Queries for cost and token usage by date, model and employee attributes."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import costs, overview
from meterlake.queries.shared_sql import (
    EMPLOYEE_REQUESTS_SQL,
    REQUESTS_AND_COST_SQL,
    SESSIONS_CTE,
    TOKEN_TOTALS_SQL,
)
from meterlake.tables import open_tables


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse table's row count, total cost and tokens, and the date range covered."""
    return overview.summary_stats(open_tables(spark, data_dir))


SUMMARY_STATS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT (SELECT count(*) FROM employees) AS total_users, (SELECT count(*) FROM sessions) AS total_sessions,
       count(*) AS total_api_requests, coalesce(sum(cost_usd), 0) AS total_cost_usd, {TOKEN_TOTALS_SQL},
       (SELECT count(*) FROM tool_events) AS total_tool_events, (SELECT count(*) FROM user_prompts) AS total_prompts,
       (SELECT count(*) FROM api_errors) AS total_errors, (SELECT min(started_at) FROM sessions) AS date_range_start,
       (SELECT max(ended_at) FROM sessions) AS date_range_end
FROM api_requests
"""


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals, per-session and per-user averages, and the error rate."""
    return overview.overview_kpis(open_tables(spark, data_dir))


OVERVIEW_KPIS_SQL = f"""
SELECT *, total_input_tokens + total_output_tokens AS total_tokens,
       total_cost_usd / greatest(1, total_sessions) AS avg_cost_per_session,
       total_cost_usd / greatest(1, total_users) AS avg_cost_per_user,
       total_tokens / greatest(1, total_sessions) AS avg_tokens_per_session,
       greatest(1, total_sessions) / greatest(1, total_users) AS avg_sessions_per_user,
       100 * total_errors / greatest(1, total_api_requests) AS error_rate
FROM ({SUMMARY_STATS_SQL})
"""


def daily_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, cost, tokens and average latency per day."""
    return costs.daily_costs(open_tables(spark, data_dir).usage())


DAILY_COSTS_SQL = f"""
SELECT timestamp::DATE AS date, {REQUESTS_AND_COST_SQL}, {TOKEN_TOTALS_SQL},
       avg(cost_usd) AS avg_cost_per_request, avg(duration_ms) AS avg_duration_ms
FROM api_requests GROUP BY 1 ORDER BY 1
"""


def cost_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost with its moving averages and running total."""
    return costs.cost_trends(open_tables(spark, data_dir).usage())


COST_TRENDS_SQL = f"""
SELECT *, avg(total_cost) OVER (ORDER BY date ROWS 6 PRECEDING) AS cost_7d_ma,
       avg(total_cost) OVER (ORDER BY date ROWS 13 PRECEDING) AS cost_14d_ma,
       sum(total_cost) OVER (ORDER BY date) AS cumulative_cost
FROM ({DAILY_COSTS_SQL}) ORDER BY date
"""


def token_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily token totals with their moving average."""
    return costs.token_trends(open_tables(spark, data_dir).usage())


TOKEN_TRENDS_SQL = f"""
SELECT *, total_input_tokens + total_output_tokens AS total_tokens,
       avg(total_tokens) OVER (ORDER BY date ROWS 6 PRECEDING) AS tokens_7d_ma
FROM ({DAILY_COSTS_SQL}) ORDER BY date
"""


def daily_cost_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cost as a ``(ds, y)`` time series."""
    return costs.daily_series(open_tables(spark, data_dir).usage()).orderBy("ds")


DAILY_COST_SERIES_SQL = (
    f"SELECT date AS ds, total_cost AS y FROM ({DAILY_COSTS_SQL}) ORDER BY ds"
)


def daily_usage_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily request counts as a ``(ds, y)`` time series."""
    return costs.daily_series(
        open_tables(spark, data_dir).usage(), measure="request_count"
    ).orderBy("ds")


DAILY_USAGE_SERIES_SQL = (
    f"SELECT date AS ds, request_count AS y FROM ({DAILY_COSTS_SQL}) ORDER BY ds"
)


def cost_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count, cost, tokens and average latency per model."""
    return costs.cost_by_model(open_tables(spark, data_dir).usage())


COST_BY_MODEL_SQL = f"""
SELECT model, {REQUESTS_AND_COST_SQL}, avg(cost_usd) AS avg_cost, {TOKEN_TOTALS_SQL}, avg(duration_ms) AS avg_duration_ms
FROM api_requests GROUP BY model ORDER BY total_cost DESC, model
"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-model metrics, including share of total cost and cost per thousand tokens."""
    return costs.model_comparison(open_tables(spark, data_dir).usage())


MODEL_COMPARISON_SQL = f"""
SELECT *, round_even(100 * total_cost / nullif(sum(total_cost) OVER (), 0), 1) AS cost_share_pct,
       total_input_tokens + total_output_tokens AS total_tokens,
       round_even(1000 * total_cost / nullif(total_tokens, 0), 4) AS cost_per_1k_tokens
FROM ({COST_BY_MODEL_SQL}) ORDER BY total_cost DESC, model
"""


def model_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and cost per day and model."""
    return costs.model_daily_usage(open_tables(spark, data_dir).usage())


MODEL_DAILY_USAGE_SQL = f"""
SELECT timestamp::DATE AS date, model, {REQUESTS_AND_COST_SQL} FROM api_requests GROUP BY 1, 2 ORDER BY 1, 2
"""


def cost_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each engineering practice spends."""
    tables = open_tables(spark, data_dir)
    return costs.cost_by_practice(tables.usage(), tables["employees"])


COST_BY_PRACTICE_SQL = f"""
SELECT practice, {REQUESTS_AND_COST_SQL}, avg(cost_usd) AS avg_cost, count(DISTINCT email) AS unique_users
FROM {EMPLOYEE_REQUESTS_SQL} GROUP BY practice ORDER BY total_cost DESC, practice
"""


def cost_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per seniority level."""
    tables = open_tables(spark, data_dir)
    return costs.cost_by_level(tables.usage(), tables["employees"])


COST_BY_LEVEL_SQL = f"""
SELECT level, {REQUESTS_AND_COST_SQL}, avg(cost_usd) AS avg_cost_per_request, count(DISTINCT email) AS unique_users
FROM {EMPLOYEE_REQUESTS_SQL} GROUP BY level ORDER BY level
"""


def level_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-level metrics, including cost per active user, ordered by seniority."""
    tables = open_tables(spark, data_dir)
    return costs.level_comparison(tables.usage(), tables["employees"])


LEVEL_COMPARISON_SQL = f"""
SELECT *, round_even(total_cost / unique_users, 2) AS cost_per_user FROM ({COST_BY_LEVEL_SQL})
ORDER BY try_cast(regexp_extract(level, '^L([1-9]|10)$', 1) AS INT) NULLS LAST, level
"""


def cost_attribution_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost for every combination of model, practice, level and location, for chargeback and drill-down."""
    tables = open_tables(spark, data_dir)
    return costs.cost_attribution_cube(tables.usage(), tables["employees"])


COST_ATTRIBUTION_CUBE_SQL = """
SELECT coalesce(nullif(concat_ws('+', if(grouping(model) = 0, 'model', NULL),
                                      if(grouping(practice) = 0, 'practice', NULL),
                                      if(grouping(level) = 0, 'level', NULL),
                                      if(grouping(location) = 0, 'location', NULL)), ''), 'all') AS grouped_by,
       model, practice, level, location, count(*) AS request_count, count(DISTINCT user_email) AS unique_users,
       coalesce(sum(cost_usd), 0) AS total_cost,
       sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))::BIGINT AS total_tokens
FROM api_requests LEFT JOIN employees ON user_email = email
GROUP BY CUBE (model, practice, level, location) HAVING count(*) > 0
"""


def cache_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of context tokens read from the prompt cache, per week and model."""
    return costs.cache_usage(open_tables(spark, data_dir)["api_requests"])


CACHE_USAGE_SQL = """
SELECT *, 100 * cache_read_tokens / nullif(greatest(0, input_tokens + cache_read_tokens + cache_creation_tokens), 0)
          AS cache_read_pct
FROM (SELECT date_trunc('week', timestamp)::DATE AS week_start, model, count(*) AS request_count,
             count(*) FILTER (cache_read_tokens > 0) AS cached_requests,
             coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
             coalesce(sum(cache_read_tokens), 0)::BIGINT AS cache_read_tokens,
             coalesce(sum(cache_creation_tokens), 0)::BIGINT AS cache_creation_tokens
      FROM api_requests GROUP BY 1, 2)
"""
