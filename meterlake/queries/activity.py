"""Queries for assistant usage over time and active user counts."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import activity
from meterlake.plans.training import estimate_active_users
from meterlake.queries.shared_sql import EMPLOYEE_REQUESTS_SQL, REQUESTS_AND_COST_SQL
from meterlake.sources.scratch import new_scratch_path
from meterlake.tables import open_tables


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and cost per hour of the day."""
    return activity.hourly_activity(open_tables(spark, data_dir).usage())


HOURLY_ACTIVITY_SQL = f"""
SELECT hour(timestamp)::INT AS hour, {REQUESTS_AND_COST_SQL} FROM api_requests GROUP BY 1 ORDER BY 1
"""


def activity_by_dow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and cost per day of the week (0 = Sunday)."""
    return activity.activity_by_dow(open_tables(spark, data_dir).usage())


ACTIVITY_BY_DOW_SQL = f"""
SELECT dayofweek(timestamp)::INT AS day_of_week, {REQUESTS_AND_COST_SQL} FROM api_requests GROUP BY 1 ORDER BY 1
"""


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request count and cost per day of the week, including the day name."""
    return activity.weekday_activity(open_tables(spark, data_dir).usage())


WEEKDAY_ACTIVITY_SQL = f"""
SELECT dayofweek(timestamp)::INT AS day_of_week, strftime(timestamp, '%a') AS day_name, {REQUESTS_AND_COST_SQL}
FROM api_requests GROUP BY 1, 2 ORDER BY 1
"""


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage per location and hour of the week, including hours with no activity."""
    tables = open_tables(spark, data_dir)
    return activity.activity_heatmap(tables.usage(), tables["employees"])


ACTIVITY_HEATMAP_SQL = f"""
WITH grid AS (SELECT location, unnest(range(168)) AS cell FROM (SELECT DISTINCT location FROM employees)),
requests AS (SELECT *, dayofweek(timestamp) * 24 + hour(timestamp) AS cell FROM {EMPLOYEE_REQUESTS_SQL})
SELECT location, (cell // 24)::INT AS day_of_week, (cell % 24)::INT AS hour, count(id) AS request_count,
       count(DISTINCT email) AS active_users, coalesce(sum(cost_usd), 0) AS total_cost,
       100 * count(id) / greatest(1, sum(count(id)) OVER (PARTITION BY location)) AS share_pct
FROM grid LEFT JOIN requests USING (location, cell) GROUP BY location, cell
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, weekly and monthly active user counts, and the new user count, for each day."""
    return activity.rolling_active_users(open_tables(spark, data_dir).usage())


ROLLING_ACTIVE_USERS_SQL = """
WITH used AS (
    SELECT DISTINCT user_email, timestamp::DATE AS day, min(timestamp::DATE) OVER (PARTITION BY user_email) AS first_day
    FROM api_requests),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM used)
SELECT date, count(*) FILTER (day = date) AS daily_users,
       count(DISTINCT user_email) FILTER (day > date - 7) AS weekly_users, count(DISTINCT user_email) AS monthly_users,
       count(*) FILTER (day = date AND first_day = date) AS new_users
FROM calendar LEFT JOIN used ON day BETWEEN date - 29 AND date GROUP BY date
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and spend by week for each weekly cohort of new users."""
    return activity.cohort_retention(open_tables(spark, data_dir).usage())


COHORT_RETENTION_SQL = """
WITH requests AS (
    SELECT *, (week - cohort_week) // 7 AS week_number
    FROM (SELECT user_email, cost_usd, date_trunc('week', timestamp)::DATE AS week,
                 min(week) OVER (PARTITION BY user_email) AS cohort_week, max(week) OVER () AS last_week
          FROM api_requests)),
grid AS (
    SELECT cohort_week, count(DISTINCT user_email) AS cohort_size,
           unnest(range((max(last_week) - cohort_week) // 7 + 1)) AS week_number
    FROM requests GROUP BY cohort_week)
SELECT cohort_week, week_number::INT AS week_number, cohort_size, count(DISTINCT user_email) AS active_users,
       coalesce(sum(cost_usd), 0) AS total_cost, 100 * active_users / cohort_size AS retention_pct
FROM grid LEFT JOIN requests USING (cohort_week, week_number) GROUP BY 1, 2, 3
"""


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active users per practice from saved daily sketches."""
    return estimate_active_users(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "user-sketches"),
    )
