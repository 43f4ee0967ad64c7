"""Tests for full and incremental warehouse loads. The corrupted log lines are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from meterlake import open_tables
from meterlake.operators.sessions import finalise_sessions, summarise_facts
from meterlake.plans.increments import (
    append_events,
    daily_changes,
    merge_session_events,
    replay_quarantine,
)
from meterlake.plans.layouts import QUARANTINE
from meterlake.plans.maintenance import compact_warehouse, erase_users
from meterlake.plans.warehouse import (
    build_warehouse,
    import_tables,
    publish_tables,
    refresh_warehouse,
)
from meterlake.queries import costs, sessions, users
from meterlake.schemas import FACT_TABLES, KIND_ATTRIBUTES, WAREHOUSE_TABLES
from meterlake.sources.store import Draft, TableStore
from tests.building import (
    ANN,
    BOB,
    BASE_TIME,
    time_at,
    employee,
    event,
    make_df,
    make_log_line,
    serialise_event,
)
from tests.comparing import assert_matches_sql, assert_rows

NEXT_DAY = "2026-01-16T12:00:00.0Z"


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


def stop(*_):
    raise SimulatedCrash


def make_raw_events(spark, *rows: dict):
    return make_df(spark, "raw_events", rows)


def read_snapshot_rows(spark, warehouse_dir: str) -> dict[str, list]:
    snapshot = TableStore(spark, warehouse_dir).snapshot()
    return {name: sorted(map(repr, snapshot.read(name).collect())) for name in snapshot}


@pytest.fixture
def staff(spark):
    return make_df(spark, "employees", [employee(ANN), employee(BOB)])


@pytest.fixture
def live(spark, staff, out) -> str:
    """Publish a warehouse with one event of each kind and return its path."""
    assert refresh_warehouse(
        make_raw_events(spark, *map(event, KIND_ATTRIBUTES)), staff, out
    ).published
    return out


def test_build_creates_six_tables_and_is_idempotent(spark, tmp_path, out):
    duplicate = event(time=NEXT_DAY, session="other")
    lines = [
        make_log_line(*map(event, KIND_ATTRIBUTES), "junk", event(time="?")),
        "junk",
        make_log_line(duplicate, duplicate),
    ]
    logs_path = tmp_path / "logs.jsonl"
    employees_path = tmp_path / "employees.csv"
    logs_path.write_text("\n".join(lines))
    employees_path.write_text(
        f"email,full_name,practice,level,location\n {ANN} ,Ann,Pay,L1,Oslo\n"
    )

    refresh = build_warehouse(spark, str(logs_path), str(employees_path), out)
    assert_rows(
        refresh.summary(),
        [(8, 1, True, 1, 2, 3, 2, 1, 1, 1.5, 300, 150, BASE_TIME, time_at(days=1))],
    )
    assert refresh.set_aside == {
        "malformed_line": 1,
        "malformed_message": 1,
        "invalid_event": 1,
    }
    assert_rows(
        refresh.after.read(QUARANTINE).select("payload"),
        [("junk",), ("junk",), (serialise_event(event(time="?")),)],
    )
    first_run_rows = read_snapshot_rows(spark, out)
    assert set(first_run_rows) == {*WAREHOUSE_TABLES, QUARANTINE}

    logs_path.write_text("\n".join(reversed(lines)))
    build_warehouse(spark, str(logs_path), str(employees_path), out)
    assert read_snapshot_rows(spark, out) == first_run_rows
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        build_warehouse(spark, str(logs_path), str(tmp_path / "missing.csv"), out)


def test_rejected_refresh_reports_violations_and_keeps_previous_version(
    spark, live, staff
):
    before = read_snapshot_rows(spark, live)
    invalid_events = [
        event(user="stranger"),
        event("api_error", session=""),
        event("tool_result", tool_name=None),
    ]
    refresh = refresh_warehouse(
        make_raw_events(spark, *invalid_events, event("user_prompt", time=NEXT_DAY)),
        staff.union(staff),
        live,
    )
    assert_rows(
        refresh.violations,
        [
            ("employees", "unique", "email", 2),
            ("api_requests", "foreign_key", "user_email", 1),
            ("api_errors", "foreign_key", "session_id", 1),
            ("tool_events", "not_null", "tool_name", 1),
        ],
    )
    assert_rows(refresh.summary(), [(4, 0, False, *[None] * 11)])
    assert read_snapshot_rows(spark, live) == before


def test_refresh_is_atomic_and_retryable_after_crash_before_commit(
    spark, live, staff, monkeypatch
):
    before = read_snapshot_rows(spark, live)
    replacement_df = make_raw_events(spark, event(), event(session="other"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "_commit", stop)
        refresh_warehouse(replacement_df, staff, live)
    assert read_snapshot_rows(spark, live) == before

    row_counts = {
        "employees": (2, 2),
        "sessions": (1, 2),
        "api_requests": (1, 2),
        "tool_events": (2, 0),
    }
    row_counts |= {"user_prompts": (1, 0), "api_errors": (1, 0)}
    expected = [
        (table, old, new, True, new) for table, (old, new) in row_counts.items()
    ]
    assert_rows(refresh_warehouse(replacement_df, staff, live).table_sizes(), expected)


def test_append_loads_events_exactly_once_across_crashes_and_overlapping_batches(
    spark, live, monkeypatch
):
    store = TableStore(spark, live)
    first_event = event(time=NEXT_DAY, user=BOB)
    second_event = event(time=NEXT_DAY, session="other")
    invalid_events = [
        event(time="?"),
        event(time=NEXT_DAY, user="stranger"),
        event(time=NEXT_DAY, model=None),
    ]
    existing_paths = store.snapshot().paths("api_requests")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "_commit", stop)
        append_events(make_raw_events(spark, first_event, *invalid_events), live)

    changes_df = append_events(
        make_raw_events(spark, first_event, first_event, *invalid_events), live
    ).filter("table_name = 'api_requests'")
    assert_rows(
        changes_df.drop("table_name"),
        [(date(2026, 1, 15), 1, 0, 0, 1), (date(2026, 1, 16), 0, 1, 2, 1)],
    )
    append_events(
        make_raw_events(spark, first_event, second_event, *invalid_events), live
    )

    after = store.snapshot()
    tables = open_tables(spark, live)
    assert after.paths("api_requests", ["2026-01-15"]) == existing_paths
    assert tables["api_requests"].count() == 3
    reasons = [
        "Invalid timestamp format: ?",
        "user.email is not an employee's",
        "model is null",
    ]
    assert_rows(
        after.read(QUARANTINE).select("event_id", "reason"),
        zip([e["event_id"] for e in invalid_events], reasons),
    )
    assert_rows(
        tables["sessions"], finalise_sessions(summarise_facts(tables.facts().values()))
    )


def test_session_merge_handles_late_events_and_is_idempotent(spark, out, monkeypatch):
    merge_session_events(
        make_raw_events(
            spark, event(cost_usd="0.0000004"), event(session="quiet", time=NEXT_DAY)
        ),
        out,
    )
    unaffected_paths = (
        TableStore(spark, out).snapshot().paths("sessions", ["2026-01-16"])
    )
    late_event = event(time="2026-01-14T12:00:00.0Z", user=BOB, cost_usd="0.0000004")
    batch_df = make_raw_events(
        spark,
        late_event,
        late_event,
        event("user_prompt", session="fresh"),
        event(user=None),
        event(session=""),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "_commit", stop)
        merge_session_events(batch_df, out)

    expected = [
        ("s", ANN, time_at(days=-1), BASE_TIME, 2, 0.000001, 200, 100),
        ("quiet", ANN, time_at(days=1), time_at(days=1), 1, 0.5, 100, 50),
        ("fresh", ANN, BASE_TIME, BASE_TIME, 1, 0.0, 0, 0),
    ]
    changes = ["updated", "unchanged", "inserted"]
    assert_rows(
        merge_session_events(batch_df, out),
        [(*row, change) for row, change in zip(expected, changes)],
    )
    assert_rows(
        merge_session_events(batch_df, out), [(*row, "unchanged") for row in expected]
    )
    assert (
        TableStore(spark, out).snapshot().paths("sessions", ["2026-01-16"])
        == unaffected_paths
    )


def test_session_merge_rejects_warehouse_with_fact_tables(spark, live):
    with pytest.raises(ValueError, match="append_events"):
        merge_session_events(make_raw_events(spark, event()), live)


def test_queries_match_reference_sql_on_imported_warehouse(spark, awkward_dir, out):
    import_tables(spark, open_tables(spark, awkward_dir), out)
    assert_matches_sql(
        costs.overview_kpis(spark, out), costs.OVERVIEW_KPIS_SQL, awkward_dir
    )
    assert_matches_sql(
        users.user_activity(spark, out), users.USER_ACTIVITY_SQL, awkward_dir
    )
    assert_matches_sql(
        sessions.session_stats(spark, out), sessions.SESSION_STATS_SQL, awkward_dir
    )
    assert_matches_sql(
        sessions.prompt_turn_costs(spark, out),
        sessions.PROMPT_TURN_COSTS_SQL,
        awkward_dir,
    )


def test_token_overflow_yields_null_session_total_without_failing_load(
    spark, staff, out
):
    refresh = refresh_warehouse(
        make_raw_events(spark, event(input_tokens=str(2**63 - 1)), event()), staff, out
    )
    assert_rows(
        refresh.summary().select(
            "published", "total_input_tokens", "total_output_tokens"
        ),
        [(True, None, 100)],
    )
    append_events(make_raw_events(spark, event(), event(session="other")), out)
    totals_df = open_tables(spark, out)["sessions"].select(
        "session_id", "total_input_tokens", "total_output_tokens"
    )
    assert_rows(totals_df, [("s", None, 150), ("other", 100, 50)])


def test_daily_changes_reports_row_loss(spark, live):
    before = TableStore(spark, live).snapshot()
    after = publish_tables(
        spark, {"tool_events": before.read("tool_events").limit(0)}, live
    )
    changes_df = daily_changes(before, after).filter("table_name = 'tool_events'")
    assert_rows(
        changes_df.select("rows_before", "rows_appended", "rows_after"), [(2, 0, 0)]
    )


def test_quarantine_replay_loads_valid_events_for_new_employees_exactly_once(
    spark, staff, live, monkeypatch
):
    new_hire_email = "new@example.com"
    event_time = "2026-01-16T12:00:00.123456Z"
    batch = [
        event(user=new_hire_email, time=event_time),
        event(user=new_hire_email, session=""),
        event(user="stranger"),
        event(time="?"),
    ]
    append_events(make_raw_events(spark, *batch), live)
    employees_df = staff.union(make_df(spark, "employees", [employee(new_hire_email)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "_commit", stop)
        replay_quarantine(employees_df, live)

    outcomes = list(
        zip(
            [e["event_id"] for e in batch],
            ["released", "missing_session", "unknown_user", "invalid"],
        )
    )
    assert_rows(
        replay_quarantine(employees_df, live).select("event_id", "outcome"), outcomes
    )
    assert_rows(
        replay_quarantine(employees_df, live).select("event_id", "outcome"),
        outcomes[1:],
    )
    tables = open_tables(spark, live, since=date(2026, 1, 16))
    expected_timestamp = time_at(days=1, microseconds=123456)
    assert_rows(
        tables["api_requests"].select("user_email", "timestamp", "cost_usd"),
        [(new_hire_email, expected_timestamp, 0.5)],
    )
    assert_rows(
        open_tables(spark, live)["sessions"].select("user_email", "event_count"),
        [(new_hire_email, 6)],
    )


def test_compaction_preserves_rows_and_append_idempotency(spark, live):
    batch_df = make_raw_events(spark, event(), event(time=NEXT_DAY, session="other"))
    append_events(batch_df, live)
    before = read_snapshot_rows(spark, live)
    unaffected_paths = (
        TableStore(spark, live).snapshot().paths("api_requests", ["2026-01-16"])
    )
    sessions_before = open_tables(spark, live)["sessions"].collect()

    compaction = compact_warehouse(spark, live, grace_seconds=0)
    report_df = compaction.report().filter("table_name = 'api_requests'")
    assert_rows(
        report_df.select("files_before", "files_after", "rewritten"),
        [(2, 1, True), (1, 1, False)],
    )
    assert compaction.after.paths("api_requests", ["2026-01-16"]) == unaffected_paths
    assert_rows(finalise_sessions(compaction.after.read("sessions")), sessions_before)
    assert TableStore(spark, live).superseded_paths() == []
    append_events(batch_df, live)
    after = read_snapshot_rows(spark, live)
    assert all(after[table] == before[table] for table in FACT_TABLES)


def test_erase_users_recomputes_sessions_and_purges_user_rows_from_all_files(
    spark, staff, out
):
    shared_session_events = [event(), event(user=BOB, time=NEXT_DAY)]
    single_user_event = event(user=BOB, time=NEXT_DAY, session="own")
    before = refresh_warehouse(
        make_raw_events(
            spark, *shared_session_events, single_user_event, event(session="apart")
        ),
        staff,
        out,
    ).after
    emails_df = make_df(spark, "email string", [(BOB,), (BOB,), (None,)])

    erasure = erase_users(emails_df, out)
    changes = [
        ("s", "updated", 1, ANN, BASE_TIME),
        ("own", "deleted", 1, None, None),
        ("apart", "unchanged", 0, ANN, BASE_TIME),
    ]
    assert_rows(
        erasure.report().select(
            "session_id", "change", "rows_erased", "user_email", "ended_at"
        ),
        changes,
    )
    assert erasure.after.paths("api_requests") == before.paths(
        "api_requests", ["2026-01-15"]
    )
    assert erasure.left_on_disk == []
    assert not any(
        BOB in str(pq.ParquetFile(file).read().to_pylist())
        for file in Path(out).rglob("*.parquet")
    )
    after_rerun = erase_users(emails_df, out).after
    assert all(
        after_rerun.paths(table) == erasure.after.paths(table)
        for table in WAREHOUSE_TABLES
    )
