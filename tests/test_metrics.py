"""Tests for cost, tool and user metrics on inputs small enough to verify by hand."""

from datetime import date

import numpy as np
import pytest

from meterlake import Tables, open_tables
from meterlake.operators import activity, costs, overview, tools, users
from meterlake.operators.usage import request_usage, roll_up
from tests.building import (
    ANN,
    BOB,
    time_at,
    make_decision,
    employee,
    make_df,
    make_request,
    result,
)
from tests.comparing import assert_rows


def usage(spark, *requests: dict):
    return request_usage(make_df(spark, "api_requests", requests))


def make_session_row(
    session_id: str, user_email: str, cost: float = 0.0, seconds: float = 0
) -> tuple:
    return session_id, user_email, time_at(), time_at(seconds=seconds), 1, cost, 10, 5


def make_spend_tables(spark, amounts: list[float]):
    """Return employee activity for one employee per amount, each with one session unless the amount is 0."""
    emails = [f"user{i:02d}" for i in range(len(amounts))]
    sessions = [
        make_session_row(email, email, float(amount))
        for email, amount in zip(emails, amounts)
        if amount
    ]
    return users.employee_activity(
        make_df(spark, "employees", map(employee, emails)),
        make_df(spark, "sessions", sessions),
    )


def test_overview_kpis_returns_one_row_for_empty_warehouse(spark, empty_dir):
    (kpis,) = overview.overview_kpis(open_tables(spark, empty_dir)).collect()
    assert (kpis.total_sessions, kpis.total_cost_usd, kpis.date_range_start) == (
        0,
        0,
        None,
    )
    assert kpis.avg_sessions_per_user == 1


def test_tables_can_be_built_from_filtered_dataframes(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    session_facts = {
        name: df.filter("session_id = 'hot'") for name, df in tables.facts().items()
    }
    stats = overview.summary_stats(
        Tables.of_frames(session_facts | {"employees": tables["employees"]})
    ).first()
    assert (stats.total_sessions, stats.total_errors) == (
        1,
        session_facts["api_errors"].count(),
    )


def test_moving_averages_use_observed_days_and_means_skip_nulls(spark):
    requests = [
        make_request(cost_usd=10),
        make_request(cost_usd=None),
        make_request(time_at(days=20), cost_usd=30),
    ]
    trends_df = costs.cost_trends(usage(spark, *requests))
    columns = (
        "avg_cost_per_request",
        "avg_duration_ms",
        "cost_7d_ma",
        "cumulative_cost",
    )
    assert_rows(
        trends_df.select(*columns),
        [(10, None, 10, 10), (30, None, 20, 40)],
        ordered=True,
    )


def test_model_comparison_reports_cost_share_and_cost_per_1k_tokens(spark):
    model_usage = [
        ("a", 50, 25000, 10000),
        ("b", 250, 15000, 8000),
        ("c", 200, 10000, 7000),
        ("idle", 0, 0, 0),
    ]
    requests = [
        make_request(model=m, cost_usd=cost, input_tokens=i, output_tokens=o)
        for m, cost, i, o in model_usage
    ]
    comparison_df = costs.model_comparison(usage(spark, *requests)).select(
        "model", "cost_share_pct", "cost_per_1k_tokens"
    )
    assert_rows(
        comparison_df,
        [("b", 50, 10.8696), ("c", 40, 11.7647), ("a", 10, 1.4286), ("idle", 0, None)],
        ordered=True,
    )


def test_levels_are_sorted_lexicographically_or_by_seniority(spark):
    levels = ["L2", "L10", "L1", "X", ""]
    employees_df = make_df(
        spark, "employees", [employee(level, level=level) for level in levels]
    )
    usage_df = usage(spark, *[make_request(user_email=level) for level in levels])
    assert [
        row.level for row in costs.cost_by_level(usage_df, employees_df).collect()
    ] == ["", "L1", "L10", "L2", "X"]
    assert [
        row.level for row in costs.level_comparison(usage_df, employees_df).collect()
    ] == ["L1", "L2", "L10", "", "X"]


@pytest.mark.parametrize(
    "metric", [costs.cost_trends, costs.model_comparison, activity.cohort_retention]
)
def test_rollup_metrics_match_request_level_metrics(spark, awkward_dir, metric):
    usage_df = open_tables(spark, awkward_dir).usage()
    assert_rows(
        metric(roll_up(usage_df, "date", "model", "user_email")), metric(usage_df)
    )


def test_user_stays_active_for_exact_rolling_window_length(spark):
    requests = [
        make_request(),
        make_request(time_at(days=2)),
        make_request(time_at(days=40), user_email=BOB),
    ]
    active_users_df = activity.rolling_active_users(usage(spark, *requests))
    counts = {
        (row.date - date(2026, 1, 15)).days: tuple(row)[1:]
        for row in active_users_df.collect()
    }
    assert sorted(counts) == list(range(41))
    assert [counts[day] for day in (0, 2, 8, 9)] == [
        (1, 1, 1, 1),
        (1, 1, 1, 0),
        (0, 1, 1, 0),
        (0, 0, 1, 0),
    ]
    assert [counts[day] for day in (31, 32, 40)] == [
        (0, 0, 1, 0),
        (0, 0, 0, 0),
        (1, 1, 1, 1),
    ]


def test_tool_overview_and_success_rates_round_ties_differently(spark):
    totals_df = tools.aggregate_tool_totals(
        make_df(spark, "tool_events", [result(success=run == 0) for run in range(16)])
    )
    assert tools.tool_overview(totals_df).first().success_rate == 6.2
    assert tools.tool_success_rates(totals_df).first().success_rate == 6.3


def test_efficiency_score_discounts_success_rate_by_duration(spark):
    runs = [
        result(tool_name=name, duration_ms=ms)
        for name, ms in [("quick", 10), ("slow", 40), ("untimed", None)]
    ]
    totals_df = tools.aggregate_tool_totals(
        make_df(spark, "tool_events", [*runs, make_decision(tool_name="never ran")])
    )
    scores_df = tools.tool_efficiency(totals_df).select("tool_name", "efficiency_score")
    assert_rows(scores_df, [("untimed", 100), ("quick", 75), ("slow", 0)], ordered=True)
    assert [row.tool_name for row in tools.fastest_tools(totals_df, 1).collect()] == [
        "quick"
    ]


def test_efficiency_score_equals_success_rate_without_positive_mean_duration(spark):
    runs = [result(duration_ms=-5), result(duration_ms=5, success=None)]
    totals_df = tools.aggregate_tool_totals(make_df(spark, "tool_events", runs))
    assert tools.tool_efficiency(totals_df).first().efficiency_score == 50


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        (
            [10, 20, 30, 50, 80, 100, 120, 150, 200, 300],
            (10, 10, 0, 0.443, 50.0, 106.0),
        ),
        ([0, 0, 0, 100], (4, 1, 3, 0.75, 25.0, 100.0)),
        ([0.7] * 5, (5, 5, 0, 0.0, 80.0, 0.7)),
        ([0.1, 0.2, -0.3], (3, 3, 0, 0.0, 0.0, 0.0)),
    ],
)
def test_spend_concentration(spark, amounts, expected):
    assert_rows(
        users.usage_distribution(
            users.rank_by_spend(make_spend_tables(spark, amounts))
        ),
        [expected],
    )


def test_spend_ranking_breaks_ties_by_email_and_refunds_do_not_extend_top_80_group(
    spark,
):
    ranking_df = users.spend_ranking(
        users.rank_by_spend(make_spend_tables(spark, [5, 9, 5, 0, -4])),
        power_user_count=1,
    )
    assert_rows(
        ranking_df.select(
            "email", "cost_rank", "cumulative_cost", "is_power_user", "in_top_80"
        ),
        [
            ("user01", 1, 9, True, True),
            ("user00", 2, 14, False, True),
            ("user02", 3, 19, False, False),
            ("user03", 4, 19, False, False),
            ("user04", 5, 15, False, False),
        ],
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [
        ([0, 1, 1, 4], [(1, 0, 1, 1), (2, 1, 2, 2), (3, 2, 3, 0), (4, 3, 4, 1)]),
        ([3, 3], [(1, 3, 3, 2), (2, 3, 3, 0), (3, 3, 3, 0), (4, 3, 3, 0)]),
    ],
)
def test_histogram_bin_edges(spark, amounts, expected):
    assert_rows(
        users.user_cost_histogram(make_spend_tables(spark, amounts), bins=4),
        expected,
        ordered=True,
    )


def test_session_duration_stats_round_to_seconds_and_interpolate_quantiles(spark):
    durations = [0, 59.5, 600.499999, 3600]
    sessions = [
        make_session_row(str(duration), ANN, seconds=duration) for duration in durations
    ] + [make_session_row("x", BOB, seconds=1e6)]
    stats_df = users.session_duration_stats(
        make_df(spark, "sessions", sessions),
        make_df(spark, "employees", [employee(ANN)]),
    )
    assert_rows(
        stats_df, [(17.8, 5.5, round(np.quantile([0, 1, 10, 60], 0.9), 1), 60, 4)]
    )
