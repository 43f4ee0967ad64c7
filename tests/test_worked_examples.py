"""Tests for the built-in queries on a small dataset with hand-calculated expected values."""

from datetime import date

import pytest

from meterlake.queries import (
    activity,
    costs,
    deliveries,
    errors,
    forecasts,
    tools,
    users,
)
from tests.building import (
    ANN,
    BOB,
    time_at,
    make_decision,
    employee,
    error,
    event,
    make_request,
    result,
    write_tables,
)
from tests.comparing import assert_rows

THURSDAY = date(2026, 1, 15)
SUNDAY = date(2026, 1, 18)
MONDAY = date(2026, 1, 19)


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    duplicate = event()
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        employees=[
            employee(ANN),
            employee(BOB, level="L2"),
            employee("idle@example.com", location="Away"),
        ],
        api_requests=[
            make_request(cache_read_tokens=300, cache_creation_tokens=200),
            make_request(
                time_at(minutes=59), user_email=BOB, cost_usd=2.0, cache_read_tokens=0
            ),
            make_request(time_at(days=3), cost_usd=None),
            make_request(
                time_at(days=4),
                user_email="stranger",
                model="big",
                cost_usd=8.0,
                input_tokens=None,
            ),
        ],
        api_errors=[
            error(status_code="500"),
            error(status_code="429"),
            error(status_code=None, error=""),
            error(model=None, status_code=None, error=None),
        ],
        tool_events=[
            *[
                make_decision(decision_source="user", decision=decision)
                for decision in ("accept", "accept", None)
            ],
            make_decision(decision="reject"),
            result(decision_source="user"),
        ],
        raw_events=[
            duplicate,
            duplicate,
            event(user=BOB) | {"logged_at": time_at(hours=1)},
            event("api_error") | {"logged_at": time_at(seconds=3600.5)},
            event("user_prompt", user="") | {"logged_at": time_at(seconds=-1)},
            event(time="?") | {"logged_at": time_at(days=3), "resource": None},
        ],
    )


def test_activity_heatmap(spark, data):
    heatmap_df = activity.activity_heatmap(spark, data)
    expected_active_cells = [
        ("Here", 4, 12, 2, 2, 3.0, 200 / 3),
        ("Here", 0, 12, 1, 1, 0, 100 / 3),
    ]
    assert_rows(heatmap_df.filter("request_count > 0"), expected_active_cells)
    assert_rows(heatmap_df.groupBy("location").count(), [("Here", 168), ("Away", 168)])


def test_cost_attribution_cube(spark, data):
    cube_df = costs.cost_attribution_cube(spark, data).filter(
        "grouped_by IN ('all', 'level', 'model+practice')"
    )
    expected = [
        ("all", None, None, None, None, 4, 3, 11.0, 500),
        ("level", None, None, "L1", None, 2, 1, 1.0, 300),
        ("level", None, None, "L2", None, 1, 1, 2.0, 150),
        ("level", None, None, None, None, 1, 1, 8.0, 50),
        ("model+practice", "m", "Search", None, None, 3, 2, 3.0, 450),
        ("model+practice", "big", None, None, None, 1, 1, 8.0, 50),
    ]
    assert_rows(cube_df, expected)


def test_cache_usage(spark, data):
    expected = [
        (date(2026, 1, 12), "m", 3, 1, 300, 300, 200, 37.5),
        (MONDAY, "big", 1, 0, 0, 0, 0, None),
    ]
    assert_rows(costs.cache_usage(spark, data), expected)


def test_model_error_rates(spark, data):
    expected = [
        (THURSDAY, "m", 2, 3, 150.0, "429"),
        (THURSDAY, None, 0, 1, 100.0, None),
    ]
    expected += [(SUNDAY, "m", 1, 0, 0.0, None), (MONDAY, "big", 1, 0, 0.0, None)]
    assert_rows(errors.model_error_rates(spark, data), expected)


def test_error_share(spark, data):
    assert_rows(
        errors.error_share(spark, data),
        [("busy", 2, 50.0), ("", 1, 25.0), (None, 1, 25.0)],
    )


def test_decision_rollup(spark, data):
    expected = [
        ("detail", "user", "accept", 2),
        ("detail", "user", None, 1),
        ("detail", None, "reject", 1),
    ]
    expected += [
        ("source", "user", None, 3),
        ("source", None, None, 1),
        ("total", None, None, 4),
    ]
    assert_rows(tools.decision_rollup(spark, data), expected)


def test_client_version_health(spark, data):
    expected = [("1.0", "linux", 4, 0, 2, 2, 1, 50.0), (None, None, 1, 1, 0, 0, 0, 0.0)]
    assert_rows(deliveries.client_version_health(spark, data), expected)


def test_delivery_audit(spark, data):
    expected = [(THURSDAY, 5, 4, 1, 0, 1, 1, 3600.5), (SUNDAY, 1, 1, 0, 1, 0, 0, None)]
    assert_rows(deliveries.delivery_audit(spark, data), expected)


@pytest.mark.parametrize(
    ("query", "too_low", "too_high"),
    [
        (users.power_users, 0, 101),
        (forecasts.forecast_costs, 0, 61),
        (forecasts.detect_anomalies, 0.9, 4.1),
    ],
)
def test_rejects_out_of_range_parameters(spark, data, query, too_low, too_high):
    for value in (too_low, too_high):
        with pytest.raises(ValueError, match="must lie between"):
            query(spark, data, value)
