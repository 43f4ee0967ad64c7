"""Jobs that build and update warehouse tables from decoded events.

If ``output_dir`` has no warehouse yet, the update jobs first initialise one from the tables in ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.operators.facts import extract_fact_rows
from meterlake.plans import deliveries, increments, warehouse
from meterlake.queries.shared_sql import (
    CONSTRAINT_VIOLATION_SQL,
    CHECKED_DISTINCT_EVENTS_CTE,
    CHECKED_EVENTS_CTE,
    CHECKED_FACTS_SQL,
    COST_ATTRIBUTE_SQL,
    STORED_FACTS_SQL,
    long_attribute_sql,
    sessions_cte,
)
from meterlake.schemas import EVENT_PREFIX, FACT_TABLES, WAREHOUSE_TABLES
from meterlake.sources.parquet import read_table
from meterlake.sources.scratch import new_scratch_path
from meterlake.sources.store import TableStore
from meterlake.tables import open_tables

_EVENT_COLUMNS = "event_id, session_id, user_email, event_time AS timestamp"


def _load_facts(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> DataFrame:
    events = read_table(spark, data_dir, "raw_events")
    return deliveries.load_fact_table(
        events, table, output_dir or new_scratch_path(spark, table)
    ).drop("id", "event_date")


def _tool_events_of_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    events = read_table(spark, data_dir, "raw_events").filter(
        col("body") == EVENT_PREFIX + kind
    )
    return extract_fact_rows(events, "tool_events").drop("id")


def _prepare_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, names: Sequence[str]
) -> str:
    warehouse_dir = output_dir or new_scratch_path(spark, "warehouse")
    if not TableStore(spark, warehouse_dir).versions():
        warehouse.import_tables(
            spark, open_tables(spark, data_dir), warehouse_dir, names
        )
    return warehouse_dir


def load_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the employee directory unchanged as a warehouse table."""
    tables = {"employees": read_table(spark, data_dir, "employees")}
    return warehouse.publish_tables(
        spark, tables, output_dir or new_scratch_path(spark, "employees")
    ).read("employees")


LOAD_EMPLOYEES_SQL = "SELECT email, full_name, practice, level, location FROM employees"


def load_api_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed ``api_requests`` table, partitioned by date."""
    return _load_facts(spark, data_dir, "api_requests", output_dir)


LOAD_API_REQUESTS_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT {_EVENT_COLUMNS}, attributes['model'] AS model,
       {long_attribute_sql("input_tokens")} AS input_tokens, {long_attribute_sql("output_tokens")} AS output_tokens,
       {long_attribute_sql("cache_read_tokens")} AS cache_read_tokens,
       {long_attribute_sql("cache_creation_tokens")} AS cache_creation_tokens,
       {COST_ATTRIBUTE_SQL} AS cost_usd, {long_attribute_sql("duration_ms")} AS duration_ms
FROM checked WHERE rejection IS NULL AND table_name = 'api_requests'
"""


def tool_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed tool decision rows from the decoded events."""
    return _tool_events_of_kind(spark, data_dir, "tool_decision")


TOOL_DECISIONS_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT {_EVENT_COLUMNS}, 'decision' AS event_type, attributes['tool_name'] AS tool_name,
       attributes['decision'] AS decision, attributes['source'] AS decision_source,
       NULL::BOOLEAN AS success, NULL::BIGINT AS duration_ms
FROM checked WHERE rejection IS NULL AND body = 'assistant.tool_decision'
"""


def tool_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed tool result rows from the decoded events."""
    return _tool_events_of_kind(spark, data_dir, "tool_result")


TOOL_RESULTS_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT {_EVENT_COLUMNS}, 'result' AS event_type, attributes['tool_name'] AS tool_name,
       attributes['decision_type'] AS decision, attributes['decision_source'] AS decision_source,
       coalesce(lower(attributes['success']) = 'true', false) AS success, {long_attribute_sql("duration_ms")} AS duration_ms
FROM checked WHERE rejection IS NULL AND body = 'assistant.tool_result'
"""


def load_tool_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write tool decisions and results to the typed ``tool_events`` table, partitioned by date."""
    return _load_facts(spark, data_dir, "tool_events", output_dir)


LOAD_TOOL_EVENTS_SQL = f"({TOOL_DECISIONS_SQL}) UNION ALL ({TOOL_RESULTS_SQL})"


def load_user_prompts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed ``user_prompts`` table, partitioned by date. Prompt text is not stored."""
    return _load_facts(spark, data_dir, "user_prompts", output_dir)


LOAD_USER_PROMPTS_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT {_EVENT_COLUMNS}, {long_attribute_sql("prompt_length")} AS prompt_length
FROM checked WHERE rejection IS NULL AND table_name = 'user_prompts'
"""


def load_api_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the typed ``api_errors`` table, partitioned by date."""
    return _load_facts(spark, data_dir, "api_errors", output_dir)


LOAD_API_ERRORS_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT {_EVENT_COLUMNS}, attributes['model'] AS model, attributes['error'] AS error,
       attributes['status_code'] AS status_code,
       CASE WHEN list_contains(map_keys(attributes), 'attempt') THEN {long_attribute_sql("attempt")} ELSE 1 END AS attempt,
       {long_attribute_sql("duration_ms")} AS duration_ms
FROM checked WHERE rejection IS NULL AND table_name = 'api_errors'
"""


def load_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate valid decoded events by session and write the ``sessions`` table."""
    events = read_table(spark, data_dir, "raw_events")
    return deliveries.load_sessions(
        events, output_dir or new_scratch_path(spark, "sessions")
    )


LOAD_SESSIONS_SQL = f"WITH {CHECKED_EVENTS_CTE}, {sessions_cte(CHECKED_FACTS_SQL)} SELECT * FROM sessions"


def refresh_with_rollback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Attempt a full warehouse refresh from the decoded events and report each table's row count before and after."""
    warehouse_dir = _prepare_warehouse(spark, data_dir, output_dir, WAREHOUSE_TABLES)
    events = read_table(spark, data_dir, "raw_events")
    employees = read_table(spark, data_dir, "employees")
    return warehouse.refresh_warehouse(events, employees, warehouse_dir).table_sizes()


REFRESH_WITH_ROLLBACK_SQL = f"""
WITH {CHECKED_EVENTS_CTE}, {sessions_cte(CHECKED_FACTS_SQL)},
sizes AS (
    SELECT 'employees' AS table_name, count(*) AS rows_before, count(*) AS rows_staged FROM employees
    UNION ALL SELECT 'sessions', (SELECT count(DISTINCT session_id) FROM {STORED_FACTS_SQL} WHERE session_id <> ''),
                     (SELECT count(*) FROM sessions)
    UNION ALL SELECT name, (SELECT count(*) FROM {STORED_FACTS_SQL} WHERE table_name = name),
                     (SELECT count(*) FROM checked WHERE rejection IS NULL AND table_name = name)
              FROM (SELECT DISTINCT table_name AS name FROM kinds))
SELECT *, CASE WHEN committed THEN rows_staged ELSE rows_before END AS rows_after
FROM (SELECT *, NOT EXISTS (FROM checked WHERE rejection IS NULL AND {CONSTRAINT_VIOLATION_SQL}) AS committed FROM sizes)
"""


def append_new_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the decoded events to the fact tables exactly once and report row counts by table and date."""
    warehouse_dir = _prepare_warehouse(
        spark, data_dir, output_dir, ["employees", *FACT_TABLES]
    )
    return increments.append_events(
        read_table(spark, data_dir, "raw_events"), warehouse_dir
    )


APPEND_NEW_EVENTS_SQL = f"""
WITH {CHECKED_DISTINCT_EVENTS_CTE},
fates AS (
    SELECT table_name, timestamp::DATE AS event_date, 'stored' AS fate FROM {STORED_FACTS_SQL}
    UNION ALL SELECT table_name, event_time::DATE, if({CONSTRAINT_VIOLATION_SQL}, 'quarantined', 'appended')
              FROM checked WHERE rejection IS NULL)
SELECT table_name, event_date, count(*) FILTER (fate = 'stored') AS rows_before,
       count(*) FILTER (fate = 'appended') AS rows_appended,
       count(*) FILTER (fate = 'quarantined') AS rows_quarantined, rows_before + rows_appended AS rows_after
FROM fates GROUP BY 1, 2
"""


def merge_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the decoded events into the stored sessions without rescanning the fact tables."""
    sessions_dir = _prepare_warehouse(spark, data_dir, output_dir, ["sessions"])
    return increments.merge_session_events(
        read_table(spark, data_dir, "raw_events"), sessions_dir
    )


MERGE_SESSIONS_SQL = f"""
WITH {CHECKED_DISTINCT_EVENTS_CTE},
old_facts AS {STORED_FACTS_SQL},
new_facts AS (FROM {CHECKED_FACTS_SQL} WHERE session_id <> '' AND user_email IS NOT NULL),
{sessions_cte("(FROM old_facts UNION ALL FROM new_facts)")}
SELECT *, CASE WHEN session_id NOT IN (SELECT session_id FROM old_facts) THEN 'inserted'
               WHEN session_id NOT IN (SELECT session_id FROM new_facts) THEN 'unchanged'
               ELSE 'updated' END AS change
FROM sessions
"""


def merge_employee_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and changed records from the CSV exports into the employee directory."""
    warehouse_dir = _prepare_warehouse(spark, data_dir, output_dir, ["employees"])
    return increments.merge_employee_files(
        read_table(spark, data_dir, "employee_files"), warehouse_dir
    )
