"""Streaming queries that process all available files in a data directory and return their output table.

When rerun with the same ``output_dir``, a query processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.attributes import attribute, attribute_count
from meterlake.queries.costs import DAILY_COSTS_SQL
from meterlake.queries.forecasts import anomaly_scores_sql
from meterlake.queries.shared_sql import REQUESTS_AND_COST_SQL, SESSIONS_CTE
from meterlake.schemas import FACT_TABLES
from meterlake.sources.parquet import stream_table
from meterlake.sources.scratch import new_scratch_path
from meterlake.sources.store import TableStore
from meterlake.streaming import errors, ingest, sessions, spend
from meterlake.streaming.runner import small_state_session
from meterlake.tables import open_tables


def _await_and_read_table(
    spark: SparkSession, job: StreamingQuery, output_dir: str, table: str
) -> DataFrame:
    job.awaitTermination()
    return TableStore(spark, output_dir).snapshot().read(table)


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once event stream into a table with one row per event."""
    output_dir = output_dir or new_scratch_path(spark, "distinct-events")
    job = ingest.start_deduplication(
        stream_table(spark, data_dir, "raw_events"), output_dir
    )
    return _await_and_read_table(spark, job, output_dir, "events").select(
        "event_id",
        "logged_at",
        "body",
        attribute("session.id").alias("session_id"),
        attribute("user.email").alias("user_email"),
        attribute_count().alias("attribute_count"),
    )


STREAM_DEDUPE_EVENTS_SQL = """
SELECT DISTINCT event_id, logged_at, body, attributes['session.id'] AS session_id,
       attributes['user.email'] AS user_email, coalesce(cardinality(attributes), 0)::INT AS attribute_count
FROM raw_events
"""


def stream_daily_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily costs, correcting past days for late-arriving requests."""
    output_dir = output_dir or new_scratch_path(spark, "daily-costs")
    job = spend.start_daily_costs(
        stream_table(small_state_session(spark), data_dir, "api_requests"), output_dir
    )
    return _await_and_read_table(spark, job, output_dir, "daily_costs").drop(
        "month_start"
    )


STREAM_DAILY_COSTS_SQL = f"SELECT * FROM ({DAILY_COSTS_SQL})"


def stream_practice_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update month-to-date spend and distinct user count per practice."""
    output_dir = output_dir or new_scratch_path(spark, "practice-spend")
    employees = open_tables(spark, data_dir)["employees"]
    job = spend.start_practice_spend(
        stream_table(spark, data_dir, "api_requests"), employees, output_dir
    )
    return _await_and_read_table(spark, job, output_dir, "practice_spend")


STREAM_PRACTICE_SPEND_SQL = """
SELECT date_trunc('month', timestamp)::DATE AS month_start, practice, count(*) AS request_count,
       count(DISTINCT user_email) AS unique_users, coalesce(sum(cost_usd), 0) AS total_cost,
       max(timestamp) AS last_request_at
FROM api_requests LEFT JOIN employees ON user_email = email GROUP BY 1, 2
"""


def stream_cost_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the anomaly scores for each model's daily cost."""
    output_dir = output_dir or new_scratch_path(spark, "cost-anomalies")
    job = spend.start_cost_anomalies(
        stream_table(small_state_session(spark), data_dir, "api_requests"), output_dir
    )
    return _await_and_read_table(spark, job, output_dir, "cost_anomalies")


STREAM_COST_ANOMALIES_SQL = f"""
WITH {anomaly_scores_sql("model")}
SELECT k AS model, * EXCLUDE (k, is_anomaly), lead(ds, 3) OVER (PARTITION BY k ORDER BY ds) IS NULL AS is_provisional
FROM scores
"""


def stream_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the sessions table from all fact table streams."""
    output_dir = output_dir or new_scratch_path(spark, "live-sessions")
    job = sessions.start_sessions(
        [stream_table(spark, data_dir, table) for table in FACT_TABLES], output_dir
    )
    job.awaitTermination()
    return open_tables(spark, output_dir)["sessions"]


STREAM_SESSIONS_SQL = f"WITH {SESSIONS_CTE} SELECT * FROM sessions"


def stream_work_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's requests into work periods using a 30-minute inactivity gap."""
    output_dir = output_dir or new_scratch_path(spark, "work-periods")
    job = sessions.start_work_periods(
        stream_table(spark, data_dir, "api_requests"), output_dir
    )
    return _await_and_read_table(spark, job, output_dir, "work_periods").drop(
        "end_date"
    )


STREAM_WORK_PERIODS_SQL = f"""
WITH breaks AS (
    SELECT *,
           timestamp > lag(timestamp) OVER (PARTITION BY user_email ORDER BY timestamp) + INTERVAL 30 MINUTE AS is_new
    FROM api_requests)
SELECT user_email, min(timestamp) AS started_at, max(timestamp) AS ended_at, {REQUESTS_AND_COST_SQL}
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY user_email ORDER BY timestamp) AS period FROM breaks)
GROUP BY user_email, period
"""


def stream_error_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain an alert for each one-hour sliding window in which a model's error rate exceeds 10%."""
    output_dir = output_dir or new_scratch_path(spark, "error-alerts")
    session = small_state_session(spark)
    requests = stream_table(session, data_dir, "api_requests")
    api_errors = stream_table(session, data_dir, "api_errors")
    job = errors.start_error_alerts(requests, api_errors, output_dir)
    return _await_and_read_table(spark, job, output_dir, "error_alerts").drop(
        "month_start"
    )


STREAM_ERROR_ALERTS_SQL = """
WITH calls AS (
    SELECT timestamp, model, false AS failed FROM api_requests UNION ALL SELECT timestamp, model, true FROM api_errors)
SELECT window_start, model, count(*) FILTER (NOT failed) AS request_count, count(*) FILTER (failed) AS error_count,
       100 * error_count / greatest(1, request_count) AS error_rate
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM calls)
GROUP BY 1, 2 HAVING error_count >= 3 AND error_rate > 10
"""


def stream_unrecovered_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track errors not followed by a successful request in the same session within five minutes."""
    output_dir = output_dir or new_scratch_path(spark, "unrecovered-errors")
    requests = stream_table(spark, data_dir, "api_requests")
    api_errors = stream_table(spark, data_dir, "api_errors")
    job = errors.start_unrecovered_errors(api_errors, requests, output_dir)
    return _await_and_read_table(spark, job, output_dir, "unrecovered_errors").drop(
        "date"
    )


STREAM_UNRECOVERED_ERRORS_SQL = """
SELECT id AS error_id, session_id, user_email, timestamp, status_code FROM api_errors e
WHERE NOT EXISTS (FROM api_requests r WHERE r.session_id = e.session_id AND r.timestamp > e.timestamp
                                        AND r.timestamp <= e.timestamp + INTERVAL 5 MINUTE)
"""
