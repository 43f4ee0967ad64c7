"""Queries for inspecting raw input: log lines, decoded events and employee directory exports."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import attributes, feed, identity, validation
from meterlake.operators.attributes import TypedAttribute, attribute, attribute_count
from meterlake.plans import deliveries
from meterlake.queries.shared_sql import (
    CHECKED_DISTINCT_EVENTS_CTE,
    CHECKED_EVENTS_CTE,
    COST_ATTRIBUTE_SQL,
    EVENT_TIME_SQL,
    long_attribute_sql,
    trim_sql,
)
from meterlake.schemas import EMPLOYEES_SCHEMA
from meterlake.sources import logs
from meterlake.sources.directory import parse_employee_files
from meterlake.sources.parquet import read_table
from meterlake.sources.scratch import new_scratch_path
from meterlake.sources.store import TableStore


def _json_object_sql(text: str) -> str:
    trimmed = trim_sql(text)
    return f"CASE WHEN json_valid({trimmed}) AND starts_with({trimmed}, '{{') THEN {trimmed} END"


# Defines the CTEs ``batches`` (non-blank lines), ``entries`` (unnested logEvents) and ``decoded`` (parsed events).
DECODED_LOG_LINES = f"""
batches AS (SELECT {_json_object_sql("line")} AS batch, line_id FROM log_lines WHERE {trim_sql("line")} <> ''),
entries AS (
    SELECT *, CASE WHEN json_type(entry, '$.message') = 'VARCHAR' THEN entry ->> '$.message' END AS message,
           {_json_object_sql("message")} AS event
    FROM (SELECT unnest(list) AS entry, generate_subscripts(list, 1) - 1 AS position, line_id
          FROM (SELECT json_extract(batch, '$.logEvents[*]') AS list, line_id FROM batches))),
decoded AS (
    SELECT *, event ->> '$.body' AS body,
           CASE WHEN json_type(event, '$.attributes') = 'OBJECT'
                THEN json_transform(json_extract(event, '$.attributes'), '"MAP(VARCHAR, VARCHAR)"') END AS attributes
    FROM entries WHERE event IS NOT NULL)"""


def unnest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten log lines into one row per event, valid or not, with its batch position and main fields as strings."""
    events = logs.unnest_events(logs.read_archived_lines(spark, data_dir))
    return events.select(
        "event_id",
        "logged_ms",
        "position",
        "body",
        attribute("session.id").alias("session_id"),
        attribute("user.email").alias("user_email"),
        attribute("event.timestamp").alias("event_timestamp"),
        events["scope"]["version"].alias("scope_version"),
        events["resource"]["os.type"].alias("os_type"),
        attribute_count().alias("attribute_count"),
    )


UNNEST_EVENTS_SQL = f"""
WITH {DECODED_LOG_LINES}
SELECT entry ->> '$.id' AS event_id, try_cast(entry ->> '$.timestamp' AS BIGINT) AS logged_ms,
       position::INT AS position, body, attributes['session.id'] AS session_id,
       attributes['user.email'] AS user_email, attributes['event.timestamp'] AS event_timestamp,
       event ->> '$.scope.version' AS scope_version, event ->> '$.resource."os.type"' AS os_type,
       coalesce(cardinality(attributes), 0)::INT AS attribute_count
FROM decoded
"""


def ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the batches, events and parse errors in the log lines."""
    return logs.ingest_stats(logs.read_archived_lines(spark, data_dir))


INGEST_STATS_SQL = f"""
WITH {DECODED_LOG_LINES}
SELECT (SELECT count(*) FROM batches) AS batches, (SELECT count(event) FROM entries) AS events,
       (SELECT count(*) FROM batches WHERE batch IS NULL)
       + (SELECT count(*) FROM entries WHERE message <> '' AND event IS NULL) AS errors
"""


def read_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each CSV export using its own header and write the cleaned records to ``employee_records``."""
    records = parse_employee_files(
        read_table(spark, data_dir, "employee_files")
    ).select("file_id", *EMPLOYEES_SCHEMA.names)
    store = TableStore(spark, output_dir or new_scratch_path(spark, "employee-records"))
    return store.publish({"employee_records": records}).read("employee_records")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each decoded event and report the first rule it fails, if any."""
    return validation.validate_events(read_table(spark, data_dir, "raw_events"))


VALIDATE_EVENTS_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT event_id, body, rejection IS NULL AS is_valid, rejection AS error FROM checked
"""


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and rejected events separately, and count rejections by error message."""
    events = read_table(spark, data_dir, "raw_events")
    return deliveries.screen_events(
        events, output_dir or new_scratch_path(spark, "screened-events")
    )


VALIDATION_REPORT_SQL = f"""
WITH {CHECKED_EVENTS_CTE}
SELECT 'error' AS measure, rejection AS error, count(*) AS event_count
FROM checked WHERE rejection IS NOT NULL GROUP BY rejection
UNION ALL SELECT 'total', NULL, count(*) FROM checked
UNION ALL SELECT 'valid', NULL, count(*) FROM checked WHERE rejection IS NULL
UNION ALL SELECT 'invalid', NULL, count(rejection) FROM checked
"""


def typed_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each decoded event's timestamp, input tokens, duration, attempt, cost and success as typed columns."""
    attribute_specs = [
        TypedAttribute("event.timestamp", "timestamp", name="event_time"),
        TypedAttribute("input_tokens", "long", 0),
        TypedAttribute("duration_ms", "long", 0),
        TypedAttribute("attempt", "long", 1),
        TypedAttribute("cost_usd", "double", 0.0),
        TypedAttribute("success", "boolean", False),
    ]
    return attributes.typed_attributes(
        read_table(spark, data_dir, "raw_events"), attribute_specs
    )


TYPED_ATTRIBUTES_SQL = f"""
SELECT event_id, {EVENT_TIME_SQL} AS event_time, {long_attribute_sql("input_tokens")} AS input_tokens,
       {long_attribute_sql("duration_ms")} AS duration_ms, {long_attribute_sql("attempt", 1)} AS attempt,
       {COST_ATTRIBUTE_SQL} AS cost_usd, coalesce(lower(attributes['success']) = 'true', false) AS success
FROM raw_events
"""


def classify_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the decoded events by type and return the event count and total request cost per type."""
    events = read_table(spark, data_dir, "raw_events")
    return deliveries.sort_events_by_type(
        events, output_dir or new_scratch_path(spark, "events-by-type")
    )


CLASSIFY_EVENTS_SQL = f"""
SELECT coalesce(body, 'unknown') AS event_type, count(*) AS event_count,
       coalesce(sum({COST_ATTRIBUTE_SQL}) FILTER (body = 'assistant.api_request'), 0) AS total_cost
FROM raw_events GROUP BY 1 ORDER BY event_count DESC, event_type
"""


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the constraint violations that loading the events and appending the employee exports would cause."""
    exported = parse_employee_files(
        read_table(spark, data_dir, "employee_files")
    ).select(EMPLOYEES_SCHEMA.names)
    employees = read_table(spark, data_dir, "employees").union(exported)
    return deliveries.preview_violations(
        read_table(spark, data_dir, "raw_events"), employees
    )


def client_version_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report adoption, invalid event count and API error rate by client version and operating system."""
    return feed.client_version_health(read_table(spark, data_dir, "raw_events"))


CLIENT_VERSION_HEALTH_SQL = f"""
WITH {CHECKED_DISTINCT_EVENTS_CTE}
SELECT resource['service.version'] AS service_version, resource['os.type'] AS os_type, count(*) AS event_count,
       count(rejection) AS invalid_count,
       count(DISTINCT user_email) FILTER (rejection IS NULL AND user_email <> '') AS user_count,
       count(*) FILTER (rejection IS NULL AND table_name = 'api_requests') AS request_count,
       count(*) FILTER (rejection IS NULL AND table_name = 'api_errors') AS error_count,
       100 * error_count / greatest(1, request_count) AS error_rate
FROM checked GROUP BY 1, 2
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, late-arriving and future-dated (clock skew) events per day."""
    return feed.delivery_audit(read_table(spark, data_dir, "raw_events"))


DELIVERY_AUDIT_SQL = f"""
SELECT logged_at::DATE AS date, count(*) AS delivered_rows, count(DISTINCT event_id) AS distinct_events,
       delivered_rows - distinct_events AS duplicate_rows,
       count(DISTINCT event_id) FILTER (lag IS NULL) AS untimed_events,
       count(DISTINCT event_id) FILTER (lag > 3600) AS late_events,
       count(DISTINCT event_id) FILTER (lag < 0) AS early_events, max(lag) AS max_lag_seconds
FROM (SELECT *, (epoch_us(logged_at) - epoch_us({EVENT_TIME_SQL})) / 1e6 AS lag FROM raw_events) GROUP BY 1
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group emails that share an account or device to resolve aliases and unknown users to employees."""
    return identity.resolve_linked_accounts(
        read_table(spark, data_dir, "raw_events"),
        read_table(spark, data_dir, "employees"),
    )


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT attributes['user.email'] AS email, nullif(attributes['user.account_uuid'], '') AS account,
           nullif(resource['user.serial'], '') AS device
    FROM raw_events WHERE attributes['user.email'] <> ''),
linked AS (
    SELECT a.email, b.email AS other FROM seen a JOIN seen b USING (account)
    UNION SELECT a.email, b.email FROM seen a JOIN seen b USING (device)),
reached(email, other) AS (
    SELECT email, email FROM seen
    UNION SELECT reached.email, linked.other FROM reached JOIN linked ON linked.email = reached.other)
SELECT email AS user_email, min(other) AS group_email, count(*) AS group_size,
       count(*) FILTER (other IN (SELECT email FROM employees)) AS employee_count,
       email IN (SELECT email FROM employees) AS is_employee
FROM reached GROUP BY email
"""
