"""Session queries: duration, concurrency and cost per prompt turn."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import sessions, sketches, timelines, users
from meterlake.queries.shared_sql import SESSIONS_CTE
from meterlake.tables import open_tables


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee session with its totals, duration and employee attributes."""
    tables = open_tables(spark, data_dir)
    return sessions.session_stats(tables["sessions"], tables["employees"])


SESSION_STATS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT sessions.*, practice, level, location,
       (epoch_us(ended_at) - epoch_us(started_at) + 500000) // 1000000 AS duration_seconds
FROM sessions JOIN employees ON user_email = email ORDER BY started_at, session_id
"""


def session_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact median, exact 90th percentile and maximum session duration."""
    tables = open_tables(spark, data_dir)
    return users.session_duration_stats(tables["sessions"], tables["employees"])


SESSION_DURATION_STATS_SQL = f"""
SELECT round_even(avg(duration_seconds) / 60, 1) AS mean_duration_min,
       round_even(quantile_cont(duration_seconds, 0.5) / 60, 1) AS median_duration_min,
       round_even(quantile_cont(duration_seconds, 0.9) / 60, 1) AS p90_duration_min,
       round_even(max(duration_seconds) / 60, 1) AS max_duration_min, count(*) AS total_sessions
FROM ({SESSION_STATS_SQL}) HAVING count(*) > 0
"""


def approx_session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and 90th percentile of session duration by practice and week."""
    tables = open_tables(spark, data_dir)
    return sketches.weekly_session_durations(tables["sessions"], tables["employees"])


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent sessions per day, for capacity planning and rate limits."""
    return timelines.peak_concurrent_sessions(open_tables(spark, data_dir)["sessions"])


PEAK_CONCURRENT_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE},
days AS (
    SELECT *, unnest(generate_series(started_at::DATE, ended_at::DATE, INTERVAL 1 DAY)) AS midnight FROM sessions),
candidates AS (
    SELECT midnight::DATE AS date, greatest(started_at, midnight) AS instant, count(*) AS opened
    FROM days GROUP BY 1, 2),
levels AS (
    SELECT *, (SELECT count(*) FROM sessions WHERE instant BETWEEN started_at AND ended_at) AS level FROM candidates)
SELECT date, sum(opened)::BIGINT AS open_sessions, max(level) AS peak_sessions,
       first(instant ORDER BY level DESC, instant) AS peak_at
FROM levels GROUP BY date
"""


def prompt_turn_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request, tool run and error counts and the total cost for each prompt turn."""
    tables = open_tables(spark, data_dir)
    return timelines.prompt_turn_costs(
        tables["user_prompts"],
        tables["api_requests"],
        tables["tool_events"],
        tables["api_errors"],
    )


PROMPT_TURN_COSTS_SQL = """
WITH turns AS (
    SELECT *, row_number() OVER in_order AS turn_number, lead(timestamp, 1, 'infinity') OVER in_order AS until
    FROM user_prompts WINDOW in_order AS (PARTITION BY session_id ORDER BY timestamp, id)),
work AS (
    SELECT 'request' AS kind, session_id, timestamp, cost_usd FROM api_requests
    UNION ALL SELECT 'run', session_id, timestamp, 0 FROM tool_events WHERE event_type = 'result'
    UNION ALL SELECT 'error', session_id, timestamp, 0 FROM api_errors)
SELECT id AS prompt_id, t.session_id, prompt_length, turn_number, count(*) FILTER (kind = 'request') AS request_count,
       count(*) FILTER (kind = 'run') AS tool_runs, count(*) FILTER (kind = 'error') AS error_count,
       coalesce(sum(cost_usd), 0) AS total_cost
FROM turns t LEFT JOIN work w ON w.session_id = t.session_id AND w.timestamp >= t.timestamp AND w.timestamp < until
GROUP BY 1, 2, 3, 4
"""
