"""The streaming jobs end with the right tables whatever the order of arrival, the batching and the stops."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake.plans.layouts import QUARANTINE
from meterlake.queries import streams
from meterlake.schemas import FACT_TABLES, KIND_ATTRIBUTES
from meterlake.sources.parquet import stream_table
from meterlake.sources.store import Draft, Snapshot, TableStore
from meterlake.streaming import runner
from meterlake.streaming.ingest import summarise_ingested_rows, start_log_ingest
from meterlake.streaming.spend import start_daily_costs
from tests.building import (
    ANN,
    time_at,
    make_edge_case_tables,
    append_table_file,
    error,
    event,
    make_log_line,
    make_request,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_rows

SQL_BY_JOB = {
    streams.stream_dedupe_events: streams.STREAM_DEDUPE_EVENTS_SQL,
    streams.stream_daily_costs: streams.STREAM_DAILY_COSTS_SQL,
    streams.stream_practice_spend: streams.STREAM_PRACTICE_SPEND_SQL,
    streams.stream_cost_anomalies: streams.STREAM_COST_ANOMALIES_SQL,
    streams.stream_sessions: streams.STREAM_SESSIONS_SQL,
    streams.stream_work_periods: streams.STREAM_WORK_PERIODS_SQL,
    streams.stream_error_alerts: streams.STREAM_ERROR_ALERTS_SQL,
    streams.stream_unrecovered_errors: streams.STREAM_UNRECOVERED_ERRORS_SQL,
}


def run_and_crash(monkeypatch, run, *, after_publishing: bool) -> None:
    """Stop a job just before or just after it publishes a batch, so that Spark never notes the batch as done."""
    commit = Draft._commit

    def crash(draft: Draft) -> bool:
        if after_publishing:
            commit(draft)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(Draft, "_commit", crash)
        run()


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_shuffled_deliveries_and_crashes_do_not_change_the_result(
    spark, tmp_path, out, monkeypatch, job
):
    tables = make_edge_case_tables()
    data = tmp_path / "data"
    write_tables(data, employees=tables["employees"])
    shuffled = {
        name: random.Random(8).sample(tables[name], len(tables[name]))
        for name in ("raw_events", *FACT_TABLES)
    }

    def arrive(third: int) -> None:
        for name, rows in shuffled.items():
            append_table_file(data, name, rows[third::3])

    arrive(0)
    run_and_crash(
        monkeypatch, lambda: job(spark, str(data), out), after_publishing=True
    )
    arrive(1)
    run_and_crash(
        monkeypatch, lambda: job(spark, str(data), out), after_publishing=False
    )
    arrive(2)
    assert_matches_sql(job(spark, str(data), out), SQL_BY_JOB[job], data)
    assert TableStore(spark, out).versions() == [1, 2, 3]


def test_a_late_request_joins_two_periods_across_midnight(spark, tmp_path, out):
    data = write_tables(
        tmp_path,
        api_requests=[
            make_request(time_at(hours=11.5)),
            make_request(time_at(hours=12.5)),
            make_request(time_at(days=5)),
        ],
    )
    assert streams.stream_work_periods(spark, data, out).count() == 3
    untouched = TableStore(spark, out).snapshot().paths("work_periods", ["2026-01-20"])

    just_too_late = time_at(hours=13, microseconds=1)
    append_table_file(
        tmp_path,
        "api_requests",
        [make_request(time_at(hours=12)), make_request(just_too_late)],
    )
    periods = [
        (time_at(hours=11.5), time_at(hours=12.5), 3),
        (just_too_late, just_too_late, 1),
        (time_at(days=5), time_at(days=5), 1),
    ]
    assert_rows(
        streams.stream_work_periods(spark, data, out),
        [(ANN, *period, period[2]) for period in periods],
    )
    assert (
        TableStore(spark, out).snapshot().paths("work_periods", ["2026-01-20"])
        == untouched
    )


def test_late_requests_withdraw_an_alert(spark, tmp_path, out):
    data = write_tables(
        tmp_path, api_errors=[error(model=model) for model in ["m", None] * 3]
    )
    assert streams.stream_error_alerts(spark, data, out).count() == 8
    append_table_file(
        tmp_path, "api_requests", [make_request(time_at(minutes=15)) for _ in range(30)]
    )
    alerts = streams.stream_error_alerts(spark, data, out).filter("model = 'm'")
    assert_rows(alerts, [(time_at(minutes=-45), "m", 0, 3, 300.0)])


@pytest.mark.parametrize(
    "order", [("api_errors", "api_requests"), ("api_requests", "api_errors")]
)
def test_recovery_is_judged_to_the_microsecond_whichever_side_arrives_first(
    spark, tmp_path, out, order
):
    delays = {
        "same instant": 0,
        "at once": 1,
        "last moment": 300_000_000,
        "too late": 300_000_001,
        "before": -1,
    }
    rows = {
        "api_errors": [
            error(time_at(hours=11, minutes=58), session_id=name) for name in delays
        ],
        "api_requests": [
            make_request(time_at(hours=11, minutes=58, microseconds=us), session_id=n)
            for n, us in delays.items()
        ],
    }
    data = write_tables(tmp_path)
    for table in order:
        append_table_file(tmp_path, table, rows[table])
        unrecovered = streams.stream_unrecovered_errors(spark, data, out)
    assert sorted(row.session_id for row in unrecovered.collect()) == [
        "before",
        "same instant",
        "too late",
    ]


def test_log_files_are_loaded_once_and_bad_input_is_quarantined(
    spark, tmp_path, out, monkeypatch
):
    landing = tmp_path / "landing"
    landing.mkdir()
    monkeypatch.setattr(runner, "COMPACT_AFTER_LOADS", 2)

    def run() -> None:
        start_log_ingest(spark, str(landing), out).awaitTermination()

    # The corrupted line and message are made up.
    (landing / "1.jsonl").write_text(
        f"bad line\n\n{make_log_line(*map(event, KIND_ATTRIBUTES), '[]', event(time='?'))}"
    )
    run_and_crash(monkeypatch, run, after_publishing=True)
    (landing / "2.jsonl").write_text(
        make_log_line(event(user="stranger", cost_usd="2"))
    )
    run()
    (landing / "3.jsonl").write_text(
        make_log_line(event(time="2026-01-02T00:00:00.0Z", cost_usd="NaN"))
    )
    run()

    written = TableStore(spark, out).snapshot()
    day = date(2026, 1, 15)
    facts = [
        ("api_requests", day, 2, 2.5),
        ("api_requests", date(2026, 1, 2), 1, 0),
        ("tool_events", day, 2, 0),
    ]
    facts += [("user_prompts", day, 1, 0), ("api_errors", day, 1, 0)]
    faults = [
        (fault, None, 1, 0)
        for fault in ("malformed_line", "malformed_message", "invalid_event")
    ]
    assert_rows(summarise_ingested_rows(written), facts + faults)
    unparsed = (
        written.read(QUARANTINE)
        .filter("reason = 'Not a JSON object'")
        .select("payload")
    )
    assert_rows(unparsed, [("bad line",), ("[]",)])
    assert len(written.paths("api_requests", [str(day)])) == 1
    assert {
        Path(row.source_file).name for row in written.read(QUARANTINE).collect()
    } == {"1.jsonl"}
    assert written.read("api_requests").select("id").distinct().count() == 3


def test_a_running_job_follows_new_files_with_little_state_and_leaves_the_session_as_it_was(
    spark, tmp_path, out
):
    data = write_tables(tmp_path, api_requests=[make_request()])
    job = start_daily_costs(
        stream_table(runner.small_state_session(spark), data, "api_requests"),
        out,
        "1 second",
    )
    try:
        job.processAllAvailable()
        append_table_file(tmp_path, "api_requests", [make_request(cost_usd=2)])
        job.processAllAvailable()
    finally:
        job.stop()
    assert_rows(
        TableStore(spark, out)
        .snapshot()
        .read("daily_costs")
        .select("request_count", "total_cost"),
        [(2, 3)],
    )
    assert {
        progress.stateOperators[0].numShufflePartitions
        for progress in job.recentProgress
    } == {4}
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_the_session_for_small_state_keeps_the_other_settings(spark, configure):
    configure({"spark.sql.parquet.compression.codec": "zstd"})
    assert (
        runner.small_state_session(spark).conf.get(
            "spark.sql.parquet.compression.codec"
        )
        == "zstd"
    )


def test_tables_whose_checkpoint_is_lost_are_not_filled_a_second_time(
    spark, empty_dir, out
):
    with TableStore(spark, out).transaction() as draft:
        draft.marks.last_batch = 0
    with pytest.raises(RuntimeError, match="checkpoint is gone"):
        streams.stream_daily_costs(spark, empty_dir, out)


def test_a_missing_table_is_an_error(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="api_requests"):
        streams.stream_daily_costs(spark, str(tmp_path), out)
    assert not Path(out).exists()


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_sessions,
        streams.stream_work_periods,
        streams.stream_unrecovered_errors,
        streams.stream_dedupe_events,
    ],
    ids=lambda job: job.__name__,
)
def test_a_batch_opens_and_writes_as_many_rows_after_ten_times_the_history(
    spark, tmp_path, monkeypatch, job
):
    def rows_in(folders) -> int:
        return sum(
            pq.read_metadata(file).num_rows
            for folder in folders
            for file in Path(folder).glob("*.parquet")
        )

    def tables_at(*times) -> dict[str, list[dict]]:
        return {
            "api_requests": [
                make_request(time, session_id=f"{time:%F}") for time in times
            ],
            "api_errors": [error(time, session_id=f"{time:%F}") for time in times],
            "raw_events": [event() | {"logged_at": time} for time in times],
        }

    def work_after(days: int) -> tuple[int, int]:
        data = tmp_path / f"data-{days}"
        store = TableStore(spark, str(tmp_path / f"out-{days}"))
        job(
            spark,
            write_tables(
                data, **tables_at(*[time_at(days=-back) for back in range(days)])
            ),
            store.root.path,
        )
        for table, rows in tables_at(time_at(minutes=1)).items():
            append_table_file(data, table, rows)
        opened = set()

        def noting(draft: Draft, name: str, folders: list[str]):
            opened.update(f"{draft.root.path}/{name}/{folder}" for folder in folders)
            return Snapshot._open(draft, name, folders)

        with monkeypatch.context() as patch:
            patch.setattr(Draft, "_open", noting)
            job(spark, str(data), store.root.path)
        added = store.snapshot().added_since(store.snapshot(1))
        return rows_in(opened), rows_in(
            path for table in added for path in added.paths(table)
        )

    short = work_after(2)
    assert short[1] > 0 and work_after(20) == short
