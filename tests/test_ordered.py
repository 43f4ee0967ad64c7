"""Tests that sliced scans match standard window functions while splitting large groups across tasks."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from meterlake.operators import timelines
from meterlake.operators.ordered import WindowScan, scan_groups, scan_slices
from meterlake.operators.quantiles import quantile, rank_histogram
from meterlake.operators.skew import MIN_HOT_ROWS_SETTING
from tests.building import (
    ANN,
    time_at,
    make_decision,
    error,
    make_df,
    make_prompt,
    make_request,
    result,
)
from tests.by_hand import group_rows
from tests.comparing import assert_rows


@pytest.fixture(autouse=True)
def slice_even_small_groups(configure):
    configure(
        {
            MIN_HOT_ROWS_SETTING: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.mark.parametrize(
    ("scan_rows", "keys"),
    [(scan_groups, ["key"]), (scan_slices, ["key"]), (scan_slices, [])],
)
def test_scans_match_sequential_reference_implementation(spark, scan_rows, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", f"k{rng.randrange(40)}"]),
            position,
            rng.randrange(-5, 9),
            mark,
        )
        for position in range(600)
        for mark in [f"m{position}" if rng.random() < 0.02 else None]
    ]
    expected = []
    for group in group_rows(
        reversed(rows), lambda row: row[0] if keys else None
    ).values():
        running_total, last_mark = 0, None
        for row in group:
            running_total += row[2]
            expected.append(
                (*row, running_total, sum(other[2] for other in group), last_mark)
            )
            last_mark = row[3] or last_mark

    amount = col("amount")
    scan = WindowScan(
        keys,
        [desc("place")],
        {"so_far": amount},
        {"in_all": amount},
        {"last_mark": col("mark")},
    )
    assert_rows(
        scan_rows(
            make_df(spark, "key string, place int, amount int, mark string", rows), scan
        ),
        expected,
    )


def test_hot_key_with_identical_rows_is_numbered_across_multiple_tasks(spark):
    skewed_df = spark.range(24_000).select(
        when(col("id") < 12_000, 0).otherwise(col("id")).alias("key")
    )
    numbered_df = scan_groups(
        skewed_df.withColumn("time", lit(1)),
        WindowScan(["key"], ["time"], running={"number": lit(1)}),
    )
    hot_key_rows = (
        numbered_df.withColumn("task", spark_partition_id()).filter("key = 0").collect()
    )
    assert sorted(row.number for row in hot_key_rows) == list(range(1, 12_001))
    assert (
        max(map(len, group_rows(hot_key_rows, lambda row: row.task).values()))
        < 12_000 / 4
    )


def test_quantiles_match_numpy(spark):
    rng = random.Random(2)
    groups = {
        size: [rng.randrange(30) for _ in range(size)] for size in (1, 2, 11, 200)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    histogram_df = (
        make_df(spark, "size int, value int", rows).groupBy("size", "value").count()
    )
    probabilities = [0.0, 0.5, 0.9, 1.0]
    ranked_df = rank_histogram(histogram_df, ["size"], "value", "count")
    assert_rows(
        ranked_df.groupBy("size").agg(
            *[quantile("value", probability) for probability in probabilities]
        ),
        [(size, *np.quantile(values, probabilities)) for size, values in groups.items()]
        + [(0, None, None, None, None)],
    )


def test_events_are_attributed_to_latest_prompt_at_or_before_event_time(spark):
    prompts = [
        make_prompt(id=2),
        make_prompt(id=1),
        make_prompt(time_at(days=3), id=3),
        make_prompt(id=4, session_id="other"),
    ]
    requests = [
        make_request(time_at(seconds=-1)),
        make_request(cost_usd=2),
        make_request(time_at(days=2), cost_usd=None),
        make_request(time_at(days=3)),
    ]
    turns_df = timelines.prompt_turn_costs(
        make_df(spark, "user_prompts", prompts),
        make_df(spark, "api_requests", requests),
        make_df(spark, "tool_events", [make_decision(), result()]),
        make_df(spark, "api_errors", [error(time_at(days=9))]),
    )
    assert_rows(
        turns_df.drop("session_id", "prompt_length"),
        [
            (1, 1, 0, 0, 0, 0),
            (2, 2, 2, 1, 0, 2),
            (3, 3, 1, 0, 1, 1),
            (4, 1, 0, 0, 0, 0),
        ],
    )


def test_decision_is_paired_only_with_immediately_following_event(spark):
    events = [
        *[result(id=1), make_decision(id=2), make_decision(id=3)],
        *[
            make_decision(time_at(hours=1), id=4),
            result(time_at(hours=1, microseconds=1999), id=5, success=None),
            result(time_at(hours=2)),
        ],
        *[
            make_decision(time_at(hours=3), id=7),
            result(time_at(hours=4), tool_name="other"),
        ],
    ]
    outcomes_df = timelines.tool_call_outcomes(make_df(spark, "tool_events", events))
    assert_rows(
        outcomes_df.select("decision_id", "result_id", "wait_ms", "outcome"),
        [
            (2, None, None, "no_result"),
            (3, 1, 0, "succeeded"),
            (4, 5, 1, "unknown"),
            (7, None, None, "no_result"),
        ],
    )


def test_error_recovery_requires_strictly_later_request(spark):
    errors = [
        error(),
        error(time_at(seconds=1), attempt=2),
        error(time_at(seconds=4)),
        error(time_at(seconds=9), status_code=None),
    ]
    recovery_df = timelines.error_recovery(
        make_df(spark, "api_errors", errors),
        make_df(
            spark, "api_requests", [make_request(), make_request(time_at(seconds=4))]
        ),
    )
    assert_rows(recovery_df, [("429", 3, 2, 1, 3.5, 4), (None, 1, 0, 0, None, None)])


def test_peak_concurrency_uses_inclusive_bounds_and_counts_open_sessions_on_idle_days(
    spark,
):
    def january(day: int, hour: int = 0) -> datetime:
        return datetime(2026, 1, day, hour)

    intervals = [(january(1, 9), january(3)), (january(1, 8), january(1, 9))]
    intervals += [(january(3), january(3)), (january(5, 7),) * 2]
    sessions_df = make_df(
        spark,
        "sessions",
        [(str(n), ANN, start, end) for n, (start, end) in enumerate(intervals)],
    )
    assert_rows(
        timelines.peak_concurrent_sessions(sessions_df),
        [
            (date(2026, 1, 1), 2, 2, january(1, 9)),
            (date(2026, 1, 2), 1, 1, january(2)),
            (date(2026, 1, 3), 2, 2, january(3)),
            (date(2026, 1, 5), 1, 1, january(5, 7)),
        ],
    )
