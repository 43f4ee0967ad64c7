"""Each ready-made query gives the rows of its plain SQL statement, run by DuckDB."""

from functools import partial

import pytest

from meterlake.operators.skew import MIN_HOT_ROWS_SETTING
from meterlake.queries import (
    activity,
    costs,
    deliveries,
    errors,
    exports,
    forecasts,
    loads,
    reports,
    sessions,
    streams,
    tools,
    users,
)
from meterlake.session import run_concurrently
from tests.by_hand import group_rows
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    deliveries.unnest_events: deliveries.UNNEST_EVENTS_SQL,
    deliveries.ingest_stats: deliveries.INGEST_STATS_SQL,
    deliveries.validate_events: deliveries.VALIDATE_EVENTS_SQL,
    deliveries.validation_report: deliveries.VALIDATION_REPORT_SQL,
    deliveries.typed_attributes: deliveries.TYPED_ATTRIBUTES_SQL,
    deliveries.classify_events: deliveries.CLASSIFY_EVENTS_SQL,
    deliveries.client_version_health: deliveries.CLIENT_VERSION_HEALTH_SQL,
    deliveries.delivery_audit: deliveries.DELIVERY_AUDIT_SQL,
    deliveries.linked_accounts: deliveries.LINKED_ACCOUNTS_SQL,
    loads.load_employees: loads.LOAD_EMPLOYEES_SQL,
    loads.load_api_requests: loads.LOAD_API_REQUESTS_SQL,
    loads.tool_decisions: loads.TOOL_DECISIONS_SQL,
    loads.tool_results: loads.TOOL_RESULTS_SQL,
    loads.load_tool_events: loads.LOAD_TOOL_EVENTS_SQL,
    loads.load_user_prompts: loads.LOAD_USER_PROMPTS_SQL,
    loads.load_api_errors: loads.LOAD_API_ERRORS_SQL,
    loads.load_sessions: loads.LOAD_SESSIONS_SQL,
    loads.refresh_with_rollback: loads.REFRESH_WITH_ROLLBACK_SQL,
    loads.append_new_events: loads.APPEND_NEW_EVENTS_SQL,
    loads.merge_sessions: loads.MERGE_SESSIONS_SQL,
    exports.export_employees: exports.EXPORT_EMPLOYEES_SQL,
    exports.export_records: exports.EXPORT_RECORDS_SQL,
    exports.run_sql: exports.RATE_LIMITED_SESSIONS_SQL,
    costs.summary_stats: costs.SUMMARY_STATS_SQL,
    costs.overview_kpis: costs.OVERVIEW_KPIS_SQL,
    costs.daily_costs: costs.DAILY_COSTS_SQL,
    costs.cost_trends: costs.COST_TRENDS_SQL,
    costs.token_trends: costs.TOKEN_TRENDS_SQL,
    costs.daily_cost_series: costs.DAILY_COST_SERIES_SQL,
    costs.daily_usage_series: costs.DAILY_USAGE_SERIES_SQL,
    costs.cost_by_model: costs.COST_BY_MODEL_SQL,
    costs.model_comparison: costs.MODEL_COMPARISON_SQL,
    costs.model_daily_usage: costs.MODEL_DAILY_USAGE_SQL,
    costs.cost_by_practice: costs.COST_BY_PRACTICE_SQL,
    costs.cost_by_level: costs.COST_BY_LEVEL_SQL,
    costs.level_comparison: costs.LEVEL_COMPARISON_SQL,
    costs.cost_attribution_cube: costs.COST_ATTRIBUTION_CUBE_SQL,
    costs.cache_usage: costs.CACHE_USAGE_SQL,
    activity.hourly_activity: activity.HOURLY_ACTIVITY_SQL,
    activity.activity_by_dow: activity.ACTIVITY_BY_DOW_SQL,
    activity.weekday_activity: activity.WEEKDAY_ACTIVITY_SQL,
    activity.activity_heatmap: activity.ACTIVITY_HEATMAP_SQL,
    activity.rolling_active_users: activity.ROLLING_ACTIVE_USERS_SQL,
    activity.cohort_retention: activity.COHORT_RETENTION_SQL,
    tools.tool_popularity: tools.TOOL_POPULARITY_SQL,
    tools.tool_overview: tools.TOOL_OVERVIEW_SQL,
    tools.top_tools: tools.TOP_TOOLS_SQL,
    tools.tool_success_rates: tools.TOOL_SUCCESS_RATES_SQL,
    tools.tool_durations: tools.TOOL_DURATIONS_SQL,
    tools.tool_efficiency: tools.TOOL_EFFICIENCY_SQL,
    tools.fastest_tools: tools.FASTEST_TOOLS_SQL,
    tools.tool_usage_by_practice: tools.TOOL_USAGE_BY_PRACTICE_SQL,
    tools.decision_sources: tools.DECISION_SOURCES_SQL,
    tools.decision_rollup: tools.DECISION_ROLLUP_SQL,
    tools.tool_call_outcomes: tools.TOOL_CALL_OUTCOMES_SQL,
    errors.error_summary: errors.ERROR_SUMMARY_SQL,
    errors.error_share: errors.ERROR_SHARE_SQL,
    errors.daily_errors: errors.DAILY_ERRORS_SQL,
    errors.model_error_rates: errors.MODEL_ERROR_RATES_SQL,
    errors.error_recovery: errors.ERROR_RECOVERY_SQL,
    users.user_activity: users.USER_ACTIVITY_SQL,
    users.power_users: users.POWER_USERS_SQL,
    users.usage_distribution: users.USAGE_DISTRIBUTION_SQL,
    users.usage_by_practice: users.USAGE_BY_PRACTICE_SQL,
    users.practice_comparison: users.PRACTICE_COMPARISON_SQL,
    users.usage_by_location: users.USAGE_BY_LOCATION_SQL,
    users.location_comparison: users.LOCATION_COMPARISON_SQL,
    users.user_cost_histogram: users.USER_COST_HISTOGRAM_SQL,
    sessions.session_stats: sessions.SESSION_STATS_SQL,
    sessions.session_duration_stats: sessions.SESSION_DURATION_STATS_SQL,
    sessions.peak_concurrent_sessions: sessions.PEAK_CONCURRENT_SESSIONS_SQL,
    sessions.prompt_turn_costs: sessions.PROMPT_TURN_COSTS_SQL,
    forecasts.forecast_costs: forecasts.FORECAST_COSTS_SQL,
    forecasts.forecast_costs_by_user: forecasts.FORECAST_COSTS_BY_USER_SQL,
    forecasts.seasonal_forecast: forecasts.SEASONAL_FORECAST_SQL,
    forecasts.seasonal_forecast_by_model: forecasts.SEASONAL_FORECAST_BY_MODEL_SQL,
    forecasts.forecast_backtest: forecasts.FORECAST_BACKTEST_SQL,
    forecasts.detect_anomalies: forecasts.DETECT_ANOMALIES_SQL,
    forecasts.anomaly_details: forecasts.ANOMALY_DETAILS_SQL,
    forecasts.anomaly_details_by_user: forecasts.ANOMALY_DETAILS_BY_USER_SQL,
    forecasts.usage_growth: forecasts.USAGE_GROWTH_SQL,
    reports.overview_report: reports.OVERVIEW_REPORT_SQL,
    reports.cost_report: reports.COST_REPORT_SQL,
    reports.tool_report: reports.TOOL_REPORT_SQL,
    reports.user_report: reports.USER_REPORT_SQL,
    reports.prediction_report: reports.PREDICTION_REPORT_SQL,
    reports.publish_api_snapshot: reports.PUBLISH_API_SNAPSHOT_SQL,
    streams.stream_dedupe_events: streams.STREAM_DEDUPE_EVENTS_SQL,
    streams.stream_daily_costs: streams.STREAM_DAILY_COSTS_SQL,
    streams.stream_practice_spend: streams.STREAM_PRACTICE_SPEND_SQL,
    streams.stream_cost_anomalies: streams.STREAM_COST_ANOMALIES_SQL,
    streams.stream_sessions: streams.STREAM_SESSIONS_SQL,
    streams.stream_work_periods: streams.STREAM_WORK_PERIODS_SQL,
    streams.stream_error_alerts: streams.STREAM_ERROR_ALERTS_SQL,
    streams.stream_unrecovered_errors: streams.STREAM_UNRECOVERED_ERRORS_SQL,
}

QUERIES_BY_TOPIC = group_rows(
    SQL_BY_QUERY, lambda query: query.__module__.rpartition(".")[2]
)


def assert_topic_matches_sql(spark, data_dir: str, topic: str) -> None:
    """Check a topic's queries side by side: each is too small to keep more than one core busy."""

    def check(query) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
        except Exception as failure:
            failure.add_note(f"in the query {query.__name__}")
            raise

    run_concurrently(
        spark, [partial(check, query) for query in QUERIES_BY_TOPIC[topic]]
    )


@pytest.mark.parametrize("topic", QUERIES_BY_TOPIC)
def test_on_sample_data(spark, sample_dir, topic):
    assert_topic_matches_sql(spark, sample_dir, topic)


@pytest.mark.parametrize("topic", QUERIES_BY_TOPIC)
def test_on_awkward_data_treated_as_if_it_were_huge(
    spark, awkward_dir, configure, topic
):
    configure(
        {
            MIN_HOT_ROWS_SETTING: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    assert_topic_matches_sql(spark, awkward_dir, topic)


@pytest.mark.parametrize("topic", QUERIES_BY_TOPIC)
def test_on_empty_tables(spark, empty_dir, topic):
    assert_topic_matches_sql(spark, empty_dir, topic)
