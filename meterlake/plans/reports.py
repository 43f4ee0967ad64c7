"""Dashboard reports, published as one set of small tables per page.

Each report aggregates the large tables into a rollup once and derives all its panels from it. The panels are
written concurrently and replace the previous report atomically.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from meterlake.models.anomalies import Z_THRESHOLD, anomaly_details, detect_anomalies
from meterlake.models.forecast import HORIZON_DAYS, seasonal_forecast
from meterlake.models.growth import usage_growth
from meterlake.operators import activity, costs, errors, tools, users
from meterlake.operators.overview import overview_kpis
from meterlake.operators.usage import roll_up, join_employees
from meterlake.sources.scratch import staged
from meterlake.sources.store import Snapshot, TableStore
from meterlake.tables import Tables

OVERVIEW_PANELS = ("kpi", "day", "hour", "weekday")
COST_PANELS = ("day", "model", "practice", "level")

_KPI_COLUMNS = (
    "total_users",
    "total_sessions",
    "total_api_requests",
    "total_prompts",
    "total_cost_usd",
    "error_rate",
    "avg_cost_per_session",
    "avg_cost_per_user",
    "avg_sessions_per_user",
)


def read_panels(report: Snapshot, panels: Sequence[str]) -> DataFrame:
    """Union panels that share a schema, adding a ``panel`` column with each row's panel name."""
    return reduce(
        DataFrame.union,
        [report.read(panel).select(lit(panel).alias("panel"), "*") for panel in panels],
    )


def _unpivot_metrics(df: DataFrame, label: Column, metrics: Sequence[str]) -> DataFrame:
    wide_df = df.select(
        label.cast("string").alias("label"),
        *[col(name).cast("double") for name in metrics]
    )
    return wide_df.unpivot("label", None, "metric", "value")


def overview_report(spark: SparkSession, tables: Tables, report_dir: str) -> Snapshot:
    """Publish KPIs and activity by day, hour and weekday. Every panel has ``label``, ``metric`` and ``value``."""
    volume_metrics = ("request_count", "total_cost")
    with staged(roll_up(tables.usage(), "date", "hour")) as usage:
        panels = {
            "kpi": _unpivot_metrics(overview_kpis(tables), lit("all"), _KPI_COLUMNS),
            "day": _unpivot_metrics(
                costs.cost_trends(usage), col("date"), (*volume_metrics, "cost_7d_ma")
            ),
            "hour": _unpivot_metrics(
                activity.hourly_activity(usage), col("hour"), volume_metrics
            ),
            "weekday": _unpivot_metrics(
                activity.weekday_activity(usage), col("day_name"), volume_metrics
            ),
        }
        return TableStore(spark, report_dir).publish_result(panels)


def cost_report(spark: SparkSession, tables: Tables, report_dir: str) -> Snapshot:
    """Publish spend and tokens by day, model, practice and level, plus daily trends with moving averages."""
    with staged(roll_up(tables.usage(), "date", "model", "user_email")) as usage:
        by_employee = join_employees(roll_up(usage, "user_email"), tables["employees"])
        null_cost = lit(None).cast("double")
        cumulative_cost = F.sum("total_cost").over(Window.orderBy("label"))
        panels = {
            "day": costs.spend_breakdown(usage, "date").withColumn(
                "cumulative_cost", cumulative_cost
            ),
            "model": costs.spend_breakdown(usage, "model").withColumn(
                "cumulative_cost", null_cost
            ),
            "practice": costs.spend_breakdown(by_employee, "practice").withColumn(
                "cumulative_cost", null_cost
            ),
            "level": costs.spend_breakdown(by_employee, "level").withColumn(
                "cumulative_cost", null_cost
            ),
            "cost_trends": costs.cost_trends(usage),
            "token_trends": costs.token_trends(usage),
        }
        return TableStore(spark, report_dir).publish_result(panels)


def tool_report(spark: SparkSession, tables: Tables, report_dir: str) -> Snapshot:
    """Publish per-tool rates and ranks, the most used and fastest tools, and a rollup of calls by decision source."""
    with staged(tools.aggregate_tool_totals(tables["tool_events"])) as totals:
        panels = {
            "tools": tools.ranked_tools(totals),
            "top_tools": tools.top_tools(totals),
            "fastest_tools": tools.fastest_tools(totals),
            "decisions": tools.decision_rollup(tables["tool_events"]),
        }
        return TableStore(spark, report_dir).publish_result(panels)


def user_report(spark: SparkSession, tables: Tables, report_dir: str) -> Snapshot:
    """Publish the employee spend ranking, the spend distribution, and comparisons by practice, location and level."""
    ranked = users.rank_by_spend(
        users.employee_activity(tables["employees"], tables["sessions"])
    )
    panels = {
        "users": users.spend_ranking(ranked),
        "distribution": users.usage_distribution(ranked),
        "cost_histogram": users.user_cost_histogram(ranked),
        "practices": users.practice_comparison(ranked),
        "locations": users.location_comparison(ranked),
        "levels": costs.level_comparison(tables.usage(), tables["employees"]),
    }
    return TableStore(spark, report_dir).publish_result(panels)


def prediction_report(
    spark: SparkSession,
    tables: Tables,
    report_dir: str,
    horizon: int = HORIZON_DAYS,
    threshold: float = Z_THRESHOLD,
) -> Snapshot:
    """Publish the cost forecast with historical anomaly flags, anomaly details, growth metrics and error counts."""
    with staged(costs.daily_series(tables.usage())) as series:
        scores = detect_anomalies(series, threshold=threshold)
        forecast = seasonal_forecast(series, horizon=horizon).join(
            scores.select("ds", "anomaly_type"), "ds", "left"
        )
        panels = {
            "forecast": forecast.orderBy("ds"),
            "anomalies": anomaly_details(scores),
            "anomaly_count": scores.agg(count_if("is_anomaly").alias("anomaly_count")),
            "growth": usage_growth(series),
            "errors": errors.error_summary(tables["api_errors"]),
        }
        return TableStore(spark, report_dir).publish_result(panels)
