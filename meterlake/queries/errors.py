"""Queries for API error counts, error rates and session recovery."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import errors, timelines
from meterlake.tables import open_tables


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors by message and status code."""
    return errors.error_summary(open_tables(spark, data_dir)["api_errors"])


ERROR_SUMMARY_SQL = """
SELECT error, status_code, count(*) AS error_count FROM api_errors
GROUP BY 1, 2 ORDER BY error_count DESC, error NULLS FIRST, status_code NULLS FIRST
"""


def error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each error message's percentage of all errors."""
    return errors.error_share(open_tables(spark, data_dir)["api_errors"])


ERROR_SHARE_SQL = """
SELECT error, count(*) AS error_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct FROM api_errors GROUP BY 1
"""


def daily_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per day."""
    return errors.daily_errors(open_tables(spark, data_dir)["api_errors"])


DAILY_ERRORS_SQL = "SELECT timestamp::DATE AS date, count(*) AS error_count FROM api_errors GROUP BY 1 ORDER BY 1"


def model_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily error rate per model to identify unreliable models and error spikes."""
    tables = open_tables(spark, data_dir)
    return errors.model_error_rates(tables["api_requests"], tables["api_errors"])


MODEL_ERROR_RATES_SQL = """
WITH requests AS (SELECT timestamp::DATE AS date, model, count(*) AS requests FROM api_requests GROUP BY 1, 2),
errors AS (
    SELECT date, model, sum(n)::BIGINT AS errors,
           first(status_code ORDER BY n DESC, status_code) FILTER (status_code IS NOT NULL) AS top_status_code
    FROM (SELECT timestamp::DATE AS date, model, status_code, count(*) AS n FROM api_errors GROUP BY 1, 2, 3)
    GROUP BY 1, 2)
SELECT date, model, coalesce(requests, 0) AS request_count, coalesce(errors, 0) AS error_count,
       100 * error_count / greatest(1, request_count) AS error_rate, top_status_code
FROM requests FULL JOIN errors USING (date, model)
"""


def error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recovery counts and time from an error to the session's next successful request, by status code."""
    tables = open_tables(spark, data_dir)
    return timelines.error_recovery(tables["api_errors"], tables["api_requests"])


ERROR_RECOVERY_SQL = """
SELECT status_code, count(*) AS error_count, count(seconds) AS recovered_count,
       count(*) FILTER (attempt > 1) AS retry_count, median(seconds) AS median_recovery_seconds,
       max(seconds) AS max_recovery_seconds
FROM (SELECT *, (SELECT epoch_us(min(r.timestamp)) - epoch_us(e.timestamp) FROM api_requests r
                 WHERE r.session_id = e.session_id AND r.timestamp > e.timestamp) / 1e6 AS seconds
      FROM api_errors e)
GROUP BY status_code
"""
