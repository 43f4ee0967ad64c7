"""Dashboard reports and the API snapshot. Each query publishes all its tables and reads back the main ones."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import api_snapshot, reports
from meterlake.queries import activity, costs, errors, forecasts, tools, users
from meterlake.queries.shared_sql import (
    ACTIVITY_CTE,
    EMPLOYEE_REQUESTS_SQL,
    TOKEN_TOTALS_SQL,
)
from meterlake.sources.scratch import new_scratch_path
from meterlake.tables import open_tables


def overview_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the overview report and return KPIs and activity by day, hour and weekday."""
    report = reports.overview_report(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "overview"),
    )
    return reports.read_panels(report, reports.OVERVIEW_PANELS)


OVERVIEW_REPORT_SQL = f"""
SELECT 'kpi' AS panel, 'all' AS label, metric, value FROM ({costs.OVERVIEW_KPIS_SQL})
UNPIVOT (value FOR metric IN (total_users, total_sessions, total_api_requests, total_prompts, total_cost_usd,
                              error_rate, avg_cost_per_session, avg_cost_per_user, avg_sessions_per_user))
UNION ALL SELECT 'day', date::VARCHAR, metric, value FROM ({costs.COST_TRENDS_SQL})
UNPIVOT (value FOR metric IN (request_count, total_cost, cost_7d_ma))
UNION ALL SELECT 'hour', hour::VARCHAR, metric, value FROM ({activity.HOURLY_ACTIVITY_SQL})
UNPIVOT (value FOR metric IN (request_count, total_cost))
UNION ALL SELECT 'weekday', day_name, metric, value FROM ({activity.WEEKDAY_ACTIVITY_SQL})
UNPIVOT (value FOR metric IN (request_count, total_cost))
"""


def cost_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cost report and return cost and token usage by day, model, practice and level."""
    report = reports.cost_report(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "costs"),
    )
    return reports.read_panels(report, reports.COST_PANELS)


COST_REPORT_SQL = f"""
WITH labelled AS (
    SELECT 'day' AS panel, timestamp::DATE::VARCHAR AS label, * FROM api_requests
    UNION ALL SELECT 'model', model, * FROM api_requests
    UNION ALL SELECT 'practice', practice, api_requests.* FROM {EMPLOYEE_REQUESTS_SQL}
    UNION ALL SELECT 'level', level, api_requests.* FROM {EMPLOYEE_REQUESTS_SQL})
SELECT *, total_cost / unique_users AS cost_per_user,
       100 * total_cost / nullif(sum(total_cost) OVER (PARTITION BY panel), 0) AS cost_share_pct,
       if(panel = 'day', sum(total_cost) OVER (PARTITION BY panel ORDER BY label), NULL) AS cumulative_cost
FROM (SELECT panel, label, count(*) AS request_count, count(DISTINCT user_email) AS unique_users,
             coalesce(sum(cost_usd), 0) AS total_cost, {TOKEN_TOTALS_SQL}
      FROM labelled GROUP BY 1, 2)
"""


def tool_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the tool report and return each tool's acceptance and success rates, with usage and speed ranks."""
    report = reports.tool_report(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "tools"),
    )
    return report.read("tools")


TOOL_REPORT_SQL = f"""
SELECT tool_name, total_events, acceptance_rate, success_rate, coalesce(avg_duration_ms, 0) AS avg_duration_ms,
       popular_rank, fastest_rank
FROM ({tools.TOOL_OVERVIEW_SQL})
LEFT JOIN ({tools.TOOL_DURATIONS_SQL}) USING (tool_name)
LEFT JOIN (SELECT tool_name, row_number() OVER (ORDER BY total_events DESC, tool_name)::INT AS popular_rank
           FROM ({tools.TOP_TOOLS_SQL})) USING (tool_name)
LEFT JOIN (SELECT tool_name, row_number() OVER (ORDER BY avg_duration_ms, tool_name)::INT AS fastest_rank
           FROM ({tools.FASTEST_TOOLS_SQL})) USING (tool_name)
"""


def user_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the user report and return all employees ranked by cost.

    Flags power users and the top spenders who together account for 80% of total cost.
    """
    report = reports.user_report(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "users"),
    )
    return report.read("users")


USER_REPORT_SQL = f"""
WITH {ACTIVITY_CTE},
ranked AS (
    SELECT *, row_number() OVER dearest AS cost_rank, sum(total_cost::DECIMAL(30, 6)) OVER dearest AS so_far,
           sum(total_cost::DECIMAL(30, 6)) OVER () AS whole
    FROM activity WINDOW dearest AS (ORDER BY total_cost DESC, email))
SELECT email, full_name, practice, session_count, total_cost, cost_rank, so_far::DOUBLE AS cumulative_cost,
       cost_rank <= 10 AS is_power_user,
       whole > 0 AND cost_rank <= min(cost_rank) FILTER (so_far >= 0.8 * whole) OVER () AS in_top_80
FROM ranked
"""


def prediction_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the prediction report and return the cost forecast with anomaly flags for historical days."""
    report_dir = output_dir or new_scratch_path(spark, "predictions")
    return reports.prediction_report(
        spark, open_tables(spark, data_dir), report_dir
    ).read("forecast")


PREDICTION_REPORT_SQL = f"""
SELECT forecast.*, anomaly_type
FROM ({forecasts.SEASONAL_FORECAST_SQL}) forecast LEFT JOIN ({forecasts.DETECT_ANOMALIES_SQL}) USING (ds)
"""


def publish_api_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all 17 metrics API responses as JSON and return the record count for each."""
    snapshot_dir = output_dir or new_scratch_path(spark, "api-snapshot")
    snapshot = api_snapshot.publish_api_snapshot(
        spark, open_tables(spark, data_dir), snapshot_dir
    )
    return api_snapshot.record_counts(snapshot)


API_ANSWER_SQL = {
    "overview_kpis": costs.OVERVIEW_KPIS_SQL,
    "cost_trends": costs.COST_TRENDS_SQL,
    "model_comparison": costs.MODEL_COMPARISON_SQL,
    "cost_by_practice": costs.COST_BY_PRACTICE_SQL,
    "level_comparison": costs.LEVEL_COMPARISON_SQL,
    "tool_overview": tools.TOOL_OVERVIEW_SQL,
    "tool_efficiency": tools.TOOL_EFFICIENCY_SQL,
    "user_activity": users.USER_ACTIVITY_SQL,
    "power_users": users.POWER_USERS_SQL,
    "usage_distribution": users.USAGE_DISTRIBUTION_SQL,
    "practice_comparison": users.PRACTICE_COMPARISON_SQL,
    "hourly_activity": activity.HOURLY_ACTIVITY_SQL,
    "weekday_activity": activity.WEEKDAY_ACTIVITY_SQL,
    "error_summary": errors.ERROR_SUMMARY_SQL,
    "forecast_costs": forecasts.FORECAST_COSTS_SQL,
    "detect_anomalies": forecasts.DETECT_ANOMALIES_SQL,
    "usage_growth": forecasts.USAGE_GROWTH_SQL,
}

PUBLISH_API_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{answer}' AS answer, count(*) AS record_count FROM ({sql})"
    for answer, sql in API_ANSWER_SQL.items()
)
