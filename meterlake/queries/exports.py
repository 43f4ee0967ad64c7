"""Exports for downstream systems. Each export reads back its output files and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.operators.attributes import attribute, attribute_count
from meterlake.operators.costs import user_model_spend
from meterlake.plans import adhoc, exports
from meterlake.queries.shared_sql import REQUESTS_AND_COST_SQL, SESSIONS_CTE
from meterlake.sources.logs import read_log_lines, unnest_events
from meterlake.sources.parquet import read_table
from meterlake.sources.scratch import new_scratch_path
from meterlake.tables import open_tables


def export_log_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export decoded events as batched JSON Lines logs and return one row per event with its batch position."""
    events = read_table(spark, data_dir, "raw_events")
    output = exports.export_log_batches(
        events, output_dir or new_scratch_path(spark, "log-export")
    )
    return unnest_events(read_log_lines(spark, output.paths("log_lines"))).select(
        "event_id",
        col("logged_ms").alias("epoch_ms"),
        "body",
        attribute("session.id").alias("session_id"),
        attribute_count().alias("attribute_count"),
        col("log_stream").alias("batch_id"),
        "position",
        "batch_date",
    )


def export_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the employee directory to CSV without data loss."""
    employees = open_tables(spark, data_dir)["employees"]
    output = exports.export_employees(
        employees, output_dir or new_scratch_path(spark, "employee-export")
    )
    # Spark's CSV reader parses empty fields as null. The directory has no nulls, so restore the empty strings.
    return output.read("employees").fillna("")


EXPORT_EMPLOYEES_SQL = (
    "SELECT email, full_name, practice, level, location FROM employees"
)


def export_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export spend by user and model as strict JSON records."""
    spend = user_model_spend(open_tables(spark, data_dir)["api_requests"])
    output = exports.export_records(
        spark,
        {"user_model_spend": spend},
        output_dir or new_scratch_path(spark, "records"),
    )
    return output.read("user_model_spend")


EXPORT_RECORDS_SQL = f"""
SELECT user_email, model, {REQUESTS_AND_COST_SQL},
       sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))::BIGINT AS total_tokens,
       1000 * total_cost / nullif(total_tokens, 0) AS cost_per_1k_tokens, max(timestamp) AS last_request_at
FROM api_requests GROUP BY 1, 2
"""

# Spark SQL. Errors are pre-aggregated by session, and sessions by user, so the join keys are unique.
TROUBLED_SESSIONS_BY_LOCATION = """
WITH troubled AS (
    SELECT session_id, count(*) AS error_count
    FROM api_errors WHERE status_code = :status
    GROUP BY session_id HAVING count(*) >= :min_errors),
per_owner AS (
    SELECT user_email AS email, count(*) AS session_count, sum(error_count) AS error_count,
           sum(total_cost_usd) AS total_cost
    FROM sessions JOIN troubled USING (session_id) GROUP BY user_email)
SELECT location, sum(session_count) AS session_count, count(*) AS user_count, sum(error_count) AS error_count,
       sum(total_cost) AS total_cost
FROM per_owner JOIN employees USING (email) GROUP BY location
"""


def run_sql(
    spark: SparkSession, data_dir: str, status: str = "429", min_errors: int = 1
) -> DataFrame:
    """Summarise sessions with at least ``min_errors`` errors of ``status`` by location, using parameterised SQL."""
    parameters = {"status": status, "min_errors": min_errors}
    return adhoc.run_sql(
        spark, open_tables(spark, data_dir), TROUBLED_SESSIONS_BY_LOCATION, parameters
    )


RATE_LIMITED_SESSIONS_SQL = f"""
WITH {SESSIONS_CTE}
SELECT location, count(*) AS session_count, count(DISTINCT email) AS user_count, sum(errors)::BIGINT AS error_count,
       sum(total_cost_usd) AS total_cost
FROM (SELECT *, (SELECT count(*) FROM api_errors e WHERE e.session_id = s.session_id AND status_code = '429') AS errors
      FROM sessions s) JOIN employees ON user_email = email
WHERE errors >= 1 GROUP BY location
"""
