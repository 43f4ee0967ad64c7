"""Tests for validation, routing and type conversion of decoded events."""

import pytest

from meterlake.operators.facts import extract_fact_rows
from meterlake.operators.validation import validate_events
from meterlake.queries import loads
from meterlake.queries.deliveries import integrity_violations
from meterlake.schemas import EMPLOYEES_SCHEMA, FACT_TABLES
from tests.building import ABSENT, event, make_df, read_rows
from tests.by_hand import parse_csv_records
from tests.comparing import assert_rows, open_duckdb


def make_raw_events(spark, *rows: dict):
    return make_df(spark, "raw_events", rows)


def test_validation_reports_first_failed_rule(spark):
    cases = [
        (event(), None),
        (event("tool_decision", session=None, user="", decision=None), None),
        (event() | {"body": None, "attributes": None}, "Missing 'body' field"),
        (event() | {"body": ""}, "Missing 'body' field"),
        (
            event() | {"body": "100%s", "attributes": {}},
            "Missing or invalid 'attributes' for 100%s",
        ),
        (
            event() | {"body": "assistant.api_request "},
            "Unknown event type: assistant.api_request ",
        ),
        (
            event(time="bad", model=ABSENT, cost_usd=ABSENT),
            "Missing required field 'model' in assistant.api_request",
        ),
        (
            event("api_error", user=ABSENT, error=ABSENT),
            "Missing required field 'user.email' in assistant.api_error",
        ),
        (event(time="not-a-date"), "Invalid timestamp format: not-a-date"),
        (event(time=None), "Invalid timestamp format: None"),
    ]
    validated_df = validate_events(
        make_raw_events(spark, *[row for row, _ in cases])
    ).select("event_id", "is_valid", "error")
    assert_rows(
        validated_df, [(row["event_id"], error is None, error) for row, error in cases]
    )


def test_event_type_prefix_is_configurable(spark):
    events_df = make_raw_events(
        spark, event(), event() | {"body": "editor.api_request"}
    )
    assert [
        row.is_valid for row in validate_events(events_df, prefix="editor.").collect()
    ] == [False, True]


def test_attempt_defaults_to_one_if_missing_and_zero_if_unparseable(spark):
    errors_df = make_raw_events(
        spark,
        *[event("api_error", attempt=value) for value in (ABSENT, "x", None, "3")],
    )
    assert [
        row.attempt for row in extract_fact_rows(errors_df, "api_errors").collect()
    ] == [1, 0, 0, 3]


def test_tool_decisions_and_results_map_different_attributes_to_same_columns(spark):
    attrs = {
        "decision": "d",
        "source": "s",
        "decision_type": "t",
        "decision_source": "u",
        "duration_ms": None,
    }
    events_df = make_raw_events(
        spark,
        event("tool_decision", success="true", **attrs),
        event("tool_result", success=None, **attrs),
    )
    facts_df = extract_fact_rows(events_df, "tool_events").select(
        "event_type", "decision", "decision_source", "success", "duration_ms"
    )
    assert_rows(
        facts_df, [("decision", "d", "s", None, None), ("result", "t", "u", False, 0)]
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_integrity_violations_match_reference_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    with open_duckdb(data_dir) as conn:
        relations = {
            name: conn.sql(getattr(loads, f"LOAD_{name.upper()}_SQL"))
            for name in ("sessions", *FACT_TABLES)
        }
        tables = {
            name: [dict(zip(rel.columns, row)) for row in rel.fetchall()]
            for name, rel in relations.items()
        }
    csv_records = [
        record
        for file in read_rows(data_dir, "employee_files")
        for record in parse_csv_records(file["content"])
    ]
    tables["employees"] = read_rows(data_dir, "employees") + [
        dict(zip(EMPLOYEES_SCHEMA.names, r)) for r in csv_records
    ]

    def get_values(table: str, column: str) -> list:
        return [row[column] for row in tables[table]]

    def count_orphans(table: str, column: str, parent_keys: list) -> tuple:
        return (
            table,
            "foreign_key",
            column,
            sum(
                value not in {None, *parent_keys} for value in get_values(table, column)
            ),
        )

    emails = get_values("employees", "email")
    session_ids = get_values("sessions", "session_id")
    required = [("employees", column) for column in EMPLOYEES_SCHEMA.names]
    required += [
        ("sessions", column)
        for column in ("session_id", "user_email", "started_at", "ended_at")
    ]
    required += [
        (table, column)
        for table in FACT_TABLES
        for column in ("session_id", "user_email", "timestamp")
    ]
    required += [
        ("api_requests", "model"),
        ("tool_events", "event_type"),
        ("tool_events", "tool_name"),
    ]
    expected = [
        ("employees", "unique", "email", len(emails) - len(set(emails))),
        ("sessions", "unique", "session_id", len(session_ids) - len(set(session_ids))),
        *[
            count_orphans(table, "user_email", emails)
            for table in ("sessions", *FACT_TABLES)
        ],
        *[count_orphans(table, "session_id", session_ids) for table in FACT_TABLES],
        *[
            (table, "not_null", column, get_values(table, column).count(None))
            for table, column in required
        ],
    ]
    assert len(expected) == 35
    assert_rows(integrity_violations(spark, data_dir), expected)
