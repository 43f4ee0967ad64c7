"""Tests for the tables that the reports and API snapshot write in addition to those they return."""

import pytest

from meterlake import open_tables
from meterlake.plans import api_snapshot, reports
from meterlake.queries import costs, errors, forecasts, tools, users
from meterlake.queries.reports import API_ANSWER_SQL
from meterlake.sources.store import TableStore
from tests.comparing import assert_matches_sql

EXTRA_PANEL_SQL = {
    reports.cost_report: {
        "cost_trends": costs.COST_TRENDS_SQL,
        "token_trends": costs.TOKEN_TRENDS_SQL,
    },
    reports.tool_report: {
        "top_tools": tools.TOP_TOOLS_SQL,
        "fastest_tools": tools.FASTEST_TOOLS_SQL,
        "decisions": tools.DECISION_ROLLUP_SQL,
    },
    reports.user_report: {
        "distribution": users.USAGE_DISTRIBUTION_SQL,
        "cost_histogram": users.USER_COST_HISTOGRAM_SQL,
        "practices": users.PRACTICE_COMPARISON_SQL,
        "locations": users.LOCATION_COMPARISON_SQL,
        "levels": costs.LEVEL_COMPARISON_SQL,
    },
    reports.prediction_report: {
        "anomalies": forecasts.ANOMALY_DETAILS_SQL,
        "anomaly_count": f"SELECT count(*) AS anomaly_count FROM ({forecasts.ANOMALY_DETAILS_SQL})",
        "growth": forecasts.USAGE_GROWTH_SQL,
        "errors": errors.ERROR_SUMMARY_SQL,
    },
    api_snapshot.publish_api_snapshot: API_ANSWER_SQL,
}


@pytest.mark.parametrize("report", EXTRA_PANEL_SQL, ids=lambda report: report.__name__)
def test_rerun_overwrites_every_panel_with_expected_rows(
    spark, empty_dir, sample_dir, out, report
):
    report(spark, open_tables(spark, empty_dir), out)
    report(spark, open_tables(spark, sample_dir), out)
    snapshot = TableStore(spark, out).snapshot()
    for panel, sql in EXTRA_PANEL_SQL[report].items():
        assert_matches_sql(snapshot.read(panel), f"SELECT * FROM ({sql})", sample_dir)


def test_api_snapshot_respects_parameters(spark, awkward_dir, out):
    tables = open_tables(spark, awkward_dir)
    snapshot = api_snapshot.publish_api_snapshot(
        spark, tables, out, top_count=1, horizon=60, threshold=1
    )
    assert snapshot.read("power_users").count() == 1
    assert snapshot.read("forecast_costs").filter("is_forecast").count() == 60
    assert (
        snapshot.read("detect_anomalies")
        .filter("is_anomaly AND abs(z_score) < 2")
        .count()
        > 0
    )


@pytest.mark.parametrize(
    "parameter",
    [
        {"top_count": 0},
        {"top_count": 101},
        {"horizon": 0},
        {"horizon": 61},
        {"threshold": 0.9},
        {"threshold": 4.1},
    ],
)
def test_api_snapshot_rejects_out_of_range_parameters_before_writing(
    spark, empty_dir, out, parameter
):
    with pytest.raises(ValueError, match=next(iter(parameter))):
        api_snapshot.publish_api_snapshot(
            spark, open_tables(spark, empty_dir), out, **parameter
        )
    assert TableStore(spark, out).versions() == []
