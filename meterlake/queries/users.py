"""Queries for user activity and spend, attributed by session owner."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import users
from meterlake.plans.api_snapshot import validate_parameter_ranges
from meterlake.plans.training import segment_users
from meterlake.queries.shared_sql import ACTIVITY_CTE, SESSIONS_CTE
from meterlake.sources.scratch import new_scratch_path
from meterlake.tables import open_tables


def _load_employee_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return users.employee_activity(tables["employees"], tables["sessions"])


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session, cost, token and event totals per employee, including inactive employees."""
    return users.user_activity(_load_employee_activity(spark, data_dir))


USER_ACTIVITY_SQL = (
    f"WITH {ACTIVITY_CTE} SELECT * FROM activity ORDER BY total_cost DESC, email"
)


def power_users(
    spark: SparkSession, data_dir: str, count: int = users.POWER_USER_COUNT
) -> DataFrame:
    """Return the top ``count`` employees by total cost."""
    validate_parameter_ranges(top_count=count)
    return users.power_users(_load_employee_activity(spark, data_dir), count)


POWER_USERS_SQL = f"""
WITH {ACTIVITY_CTE}
SELECT *, total_input_tokens + total_output_tokens AS total_tokens
FROM activity ORDER BY total_cost DESC, email LIMIT 10
"""


def usage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spend concentration: the Gini coefficient and the share of employees accounting for 80% of spend."""
    return users.usage_distribution(
        users.rank_by_spend(_load_employee_activity(spark, data_dir))
    )


USAGE_DISTRIBUTION_SQL = f"""
WITH {ACTIVITY_CTE},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY total_cost) AS from_bottom,
           row_number() OVER (ORDER BY total_cost DESC, email) AS from_top,
           sum(total_cost::DECIMAL(30, 6)) OVER (ORDER BY total_cost DESC, email)
           >= 0.8 * sum(total_cost::DECIMAL(30, 6)) OVER () AS reached
    FROM activity),
totals AS (
    SELECT count(*) AS n, count(*) FILTER (session_count > 0) AS active, round(sum(total_cost), 6) AS cost,
           sum(from_bottom * total_cost) AS weighted, min(from_top) FILTER (reached) AS k
    FROM ranked)
SELECT n AS total_users, active AS active_users, n - active AS inactive_users,
       if(cost = 0, 0, round_even(greatest(0, 2 * weighted / (n * cost) - (n + 1) / n), 3)) AS gini_coefficient,
       if(cost > 0, round_even(100 * k / n, 1), 0) AS pareto_pct_users_for_80_cost,
       round_even(cost / greatest(1, active), 2) AS avg_cost_per_active_user
FROM totals WHERE n > 0
"""


def usage_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user count, session count and cost per practice."""
    return users.usage_by_practice(_load_employee_activity(spark, data_dir))


USAGE_BY_PRACTICE_SQL = f"""
WITH {SESSIONS_CTE}
SELECT practice, count(DISTINCT email) AS user_count, count(session_id) AS session_count,
       coalesce(sum(total_cost_usd), 0) AS total_cost, coalesce(avg(total_cost_usd), 0) AS avg_session_cost
FROM employees LEFT JOIN sessions ON email = user_email GROUP BY practice ORDER BY total_cost DESC, practice
"""


def practice_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare practices by sessions per user and cost per user."""
    return users.practice_comparison(_load_employee_activity(spark, data_dir))


PRACTICE_COMPARISON_SQL = f"""
SELECT *, round_even(total_cost / user_count, 2) AS cost_per_user,
       round_even(session_count / user_count, 1) AS sessions_per_user
FROM ({USAGE_BY_PRACTICE_SQL}) ORDER BY total_cost DESC, practice
"""


def usage_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user count, session count and cost per location."""
    return users.usage_by_location(_load_employee_activity(spark, data_dir))


USAGE_BY_LOCATION_SQL = f"""
WITH {SESSIONS_CTE}
SELECT location, count(DISTINCT email) AS user_count, count(session_id) AS session_count,
       coalesce(sum(total_cost_usd), 0) AS total_cost
FROM employees LEFT JOIN sessions ON email = user_email GROUP BY location ORDER BY total_cost DESC, location
"""


def location_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare locations by session count and cost per user."""
    return users.location_comparison(_load_employee_activity(spark, data_dir))


LOCATION_COMPARISON_SQL = f"""
SELECT *, round_even(total_cost / user_count, 2) AS cost_per_user
FROM ({USAGE_BY_LOCATION_SQL}) ORDER BY total_cost DESC, location
"""


def user_cost_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of total cost per employee with 20 equal-width bins."""
    return users.user_cost_histogram(_load_employee_activity(spark, data_dir))


USER_COST_HISTOGRAM_SQL = f"""
WITH {ACTIVITY_CTE},
bins AS (
    SELECT *, low + (high - low) * (bin - 1) / 20 AS bin_lower, low + (high - low) * bin / 20 AS bin_upper
    FROM (SELECT min(total_cost) AS low, max(total_cost) AS high, unnest(range(1, 21)) AS bin
          FROM activity HAVING count(*) > 0))
SELECT bin::INT AS bin, bin_lower, bin_upper,
       (SELECT count(*) FROM activity
        WHERE if(low = high, bin = 1, total_cost >= bin_lower AND (total_cost < bin_upper OR bin = 20))) AS user_count
FROM bins ORDER BY bin
"""


def user_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into four behavioural segments and save the model for assigning new users."""
    return segment_users(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "segment-model"),
    )
