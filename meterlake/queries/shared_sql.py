"""DuckDB SQL fragments shared across queries."""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')"


def long_attribute_sql(key: str, default: int = 0) -> str:
    """Return SQL that parses an attribute as BIGINT, using ``default`` if it is missing or invalid."""
    trimmed = trim_sql(f"attributes['{key}']")
    return f"coalesce(if(regexp_full_match({trimmed}, '[+-]?[0-9]+'), try_cast({trimmed} AS BIGINT), NULL), {default})"


_COST_TEXT_SQL = trim_sql("attributes['cost_usd']")

COST_ATTRIBUTE_SQL = rf"""CASE
    WHEN regexp_full_match({_COST_TEXT_SQL}, '(?i)[+-]?(nan|inf|infinity)') THEN NULL
    WHEN NOT coalesce(regexp_full_match({_COST_TEXT_SQL}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false) THEN 0
    WHEN isfinite(try_cast({_COST_TEXT_SQL} AS DOUBLE)) THEN try_cast({_COST_TEXT_SQL} AS DOUBLE)
END"""

EVENT_TIME_SQL = r"""CASE
    WHEN regexp_full_match(upper(attributes['event.timestamp']), '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?\.\d{1,6}Z')
     AND NOT starts_with(attributes['event.timestamp'], '0000')
    THEN try_strptime(upper(attributes['event.timestamp']), '%Y-%m-%dT%H:%M:%S.%fZ')
END"""


def checked_events_cte(source: str = "raw_events") -> str:
    """Build the ``checked`` CTE: ``source`` events with event time, session, user, fact table and rejection reason."""
    return f"""
kinds(body, table_name, own_keys) AS (VALUES
    ('assistant.api_request', 'api_requests', ['model', 'input_tokens', 'output_tokens', 'cost_usd', 'duration_ms']),
    ('assistant.tool_decision', 'tool_events', ['tool_name', 'decision', 'source']),
    ('assistant.tool_result', 'tool_events', ['tool_name', 'success', 'duration_ms']),
    ('assistant.user_prompt', 'user_prompts', ['prompt_length']),
    ('assistant.api_error', 'api_errors', ['error', 'status_code'])),
checked AS (
    SELECT *, {EVENT_TIME_SQL} AS event_time,
           attributes['session.id'] AS session_id, attributes['user.email'] AS user_email,
           [k FOR k IN ['event.timestamp', 'session.id', 'user.email'] || own_keys
              IF NOT list_contains(map_keys(attributes), k)][1] AS missing,
           CASE WHEN coalesce(body, '') = '' THEN 'Missing ''body'' field'
                WHEN coalesce(cardinality(attributes), 0) = 0 THEN 'Missing or invalid ''attributes'' for ' || body
                WHEN table_name IS NULL THEN 'Unknown event type: ' || body
                WHEN missing IS NOT NULL THEN 'Missing required field ''' || missing || ''' in ' || body
                WHEN event_time IS NULL
                THEN 'Invalid timestamp format: ' || coalesce(attributes['event.timestamp'], 'None')
           END AS rejection
    FROM {source} LEFT JOIN kinds USING (body))"""


CHECKED_EVENTS_CTE = checked_events_cte()
CHECKED_DISTINCT_EVENTS_CTE = checked_events_cte(
    "(SELECT DISTINCT ON (event_id) * FROM raw_events)"
)

CONSTRAINT_VIOLATION_SQL = """(
    NOT coalesce(user_email IN (SELECT email FROM employees), false)
    OR coalesce(session_id, '') = ''
    OR (table_name = 'api_requests' AND attributes['model'] IS NULL)
    OR (table_name = 'tool_events' AND attributes['tool_name'] IS NULL))"""

# Both subqueries return table_name, session_id, user_email, timestamp, cost_usd, input_tokens and output_tokens.
STORED_FACTS_SQL = """(
    SELECT 'api_requests' AS table_name, session_id, user_email, timestamp, cost_usd, input_tokens, output_tokens
    FROM api_requests
    UNION ALL SELECT 'tool_events', session_id, user_email, timestamp, 0, 0, 0 FROM tool_events
    UNION ALL SELECT 'user_prompts', session_id, user_email, timestamp, 0, 0, 0 FROM user_prompts
    UNION ALL SELECT 'api_errors', session_id, user_email, timestamp, 0, 0, 0 FROM api_errors)"""

CHECKED_FACTS_SQL = f"""(
    SELECT table_name, session_id, user_email, event_time AS timestamp,
           CASE WHEN table_name = 'api_requests' THEN {COST_ATTRIBUTE_SQL} END AS cost_usd,
           CASE WHEN table_name = 'api_requests' THEN {long_attribute_sql("input_tokens")} END AS input_tokens,
           CASE WHEN table_name = 'api_requests' THEN {long_attribute_sql("output_tokens")} END AS output_tokens
    FROM checked WHERE rejection IS NULL)"""


def sessions_cte(facts_sql: str) -> str:
    """Build the ``sessions`` CTE, which aggregates the given facts by session."""
    return f"""
sessions AS (
    SELECT * FROM (
        SELECT session_id, first(user_email ORDER BY timestamp DESC, user_email DESC NULLS LAST) AS user_email,
               min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS event_count,
               round(coalesce(sum(cost_usd), 0), 6) AS total_cost_usd,
               coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
               coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens
        FROM {facts_sql} WHERE session_id <> '' GROUP BY session_id)
    WHERE user_email IS NOT NULL)"""


SESSIONS_CTE = sessions_cte(STORED_FACTS_SQL)

# The ``activity`` CTE: session totals per employee, including employees with no sessions.
ACTIVITY_CTE = f"""{SESSIONS_CTE},
activity AS (
    SELECT e.*, count(session_id) AS session_count, round(coalesce(sum(total_cost_usd), 0), 6) AS total_cost,
           coalesce(sum(total_input_tokens), 0)::BIGINT AS total_input_tokens,
           coalesce(sum(total_output_tokens), 0)::BIGINT AS total_output_tokens,
           coalesce(sum(event_count), 0)::BIGINT AS total_events
    FROM employees e LEFT JOIN sessions ON email = user_email GROUP BY ALL)"""

REQUESTS_AND_COST_SQL = (
    "count(*) AS request_count, coalesce(sum(cost_usd), 0) AS total_cost"
)
TOKEN_TOTALS_SQL = """coalesce(sum(input_tokens), 0)::BIGINT AS total_input_tokens,
       coalesce(sum(output_tokens), 0)::BIGINT AS total_output_tokens"""
EMPLOYEE_REQUESTS_SQL = "api_requests JOIN employees ON user_email = email"
