"""Sketch-based estimates stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from meterlake.operators import sketches
from meterlake.queries import activity, sessions, tools
from meterlake.schemas import FACT_TABLES
from meterlake.sources.store import TableStore
from tests.building import make_df, read_rows, make_request, result
from tests.by_hand import group_rows

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate: int, values: list[int], quantile: float) -> None:
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = len(values) / sketches.QUANTILE_ACCURACY + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    )


def assert_heavy_hitter_pairs(rows: list, counts: Counter, min_share: float) -> None:
    threshold = min_share * counts.total()
    estimates = {(row.user_email, row.tool_name): row.estimated_events for row in rows}
    assert len(estimates) == len(rows)
    assert {pair for pair, count in counts.items() if count >= threshold} <= set(
        estimates
    )
    assert all(
        counts[pair] >= threshold / 2 and abs(estimate - counts[pair]) <= threshold / 5
        for pair, estimate in estimates.items()
    )


def test_active_users_per_period(spark, data_dir, out):
    practice_by_email = {
        row["email"]: row["practice"] for row in read_rows(data_dir, "employees")
    }
    period_events = [
        (practice_by_email[row["user_email"]], grain, start, row["user_email"])
        for table in FACT_TABLES
        for row in read_rows(data_dir, table)
        if row["user_email"] in practice_by_email
        for day in [row["timestamp"].date()]
        for grain, start in [
            ("day", day),
            ("week", day - timedelta(day.weekday())),
            ("month", day.replace(day=1)),
        ]
    ]
    exact = group_rows(period_events, lambda event: event[:3])
    estimates = activity.approx_active_users(spark, data_dir, out).collect()
    assert sorted(row[:3] for row in estimates) == sorted(exact)
    for row in estimates:
        assert row.event_count == len(exact[row[:3]])
        assert row.active_users == pytest.approx(len(set(exact[row[:3]])), rel=0.02)
    assert TableStore(spark, out).snapshot().read("user_sketches").count() == sum(
        key[1] == "day" for key in exact
    )


def test_high_cardinality_sketches_stay_small_and_merge_without_double_counting(spark):
    employees_df = spark.range(90_000).selectExpr(
        "string(id) AS email", "'all' AS practice"
    )
    events_df = spark.range(120_000).selectExpr(
        "string(id % 90000) AS user_email",
        "make_timestamp_ntz(2026, 1, 5 + int(id / 60000), 0, 0, 0) AS timestamp",
    )
    sketches_df = sketches.daily_user_sketches(events_df, employees_df)
    assert (
        sketches_df.agg(F.max(octet_length("users"))).first()[0]
        < 2**sketches.USER_SKETCH_BITS + 100
    )
    estimates = sorted(
        row.active_users
        for row in sketches.active_users_by_period(sketches_df).collect()
    )
    assert estimates == pytest.approx([60_000, 60_000, 90_000, 90_000], rel=0.02)


def test_latency_quantiles(spark, data_dir):
    timings = [
        ("model", row["model"], row["duration_ms"])
        for row in read_rows(data_dir, "api_requests")
    ]
    tool_results = [
        row
        for row in read_rows(data_dir, "tool_events")
        if row["event_type"] == "result"
    ]
    timings += [("tool", row["tool_name"], row["duration_ms"]) for row in tool_results]
    exact = group_rows(
        [timing for timing in timings if timing[2] is not None],
        lambda timing: timing[:2],
    )
    estimates = tools.approx_latency_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        values = [timing[2] for timing in exact[row[:2]]]
        assert (row.value_count, row.max_ms) == (len(values), max(values))
        assert row.p50_ms <= row.p90_ms <= row.p99_ms
        for estimate, quantile in [
            (row.p50_ms, 0.5),
            (row.p90_ms, 0.9),
            (row.p99_ms, 0.99),
        ]:
            assert_near_quantile(estimate, values, quantile)


def test_latency_quantiles_merge_across_partitions(spark):
    rng = random.Random(3)
    values = [int(rng.lognormvariate(8, 2)) for _ in range(40_000)]
    requests_df = make_df(
        spark, "api_requests", [make_request(duration_ms=value) for value in values]
    ).repartition(16)
    (row,) = sketches.latency_quantiles(
        requests_df, make_df(spark, "tool_events", [])
    ).collect()
    for estimate, quantile in [
        (row.p50_ms, 0.5),
        (row.p90_ms, 0.9),
        (row.p99_ms, 0.99),
    ]:
        assert_near_quantile(estimate, values, quantile)


def test_session_durations(spark, data_dir):
    exact = group_rows(
        sessions.session_stats(spark, data_dir).collect(),
        lambda row: (
            row.practice,
            row.started_at.date() - timedelta(row.started_at.weekday()),
        ),
    )
    estimates = sessions.approx_session_durations(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(exact)
    for row in estimates:
        values = [session.duration_seconds for session in exact[row[:2]]]
        assert (row.session_count, row.mean_seconds) == (
            len(values),
            pytest.approx(fmean(values)),
        )
        assert_near_quantile(row.p50_seconds, values, 0.5)
        assert_near_quantile(row.p90_seconds, values, 0.9)


def test_heavy_tool_users(spark, data_dir):
    counts = Counter(
        (row["user_email"], row["tool_name"])
        for row in read_rows(data_dir, "tool_events")
    )
    assert_heavy_hitter_pairs(
        tools.approx_heavy_tool_users(spark, data_dir).collect(), counts, 0.002
    )


def test_finds_heavy_hitters_when_distinct_pairs_far_exceed_counters(spark):
    counts = Counter({("a", "b:c"): 9000, ("a:b", "c"): 2100, ("ab", ":c"): 900})
    counts.update((str(i), "t") for i in range(28_000))
    events = [
        result(user_email=user, tool_name=tool) for user, tool in counts.elements()
    ]
    rows = sketches.heavy_tool_users(
        make_df(spark, "tool_events", events).repartition(6), min_share=0.05
    ).collect()
    assert_heavy_hitter_pairs(rows, counts, 0.05)
