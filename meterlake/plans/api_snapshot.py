"""Precompute all metrics API responses from one warehouse version and publish them as JSON records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from meterlake.models.anomalies import Z_THRESHOLD, detect_anomalies
from meterlake.models.forecast import HORIZON_DAYS, polynomial_forecast
from meterlake.models.growth import usage_growth
from meterlake.operators import activity, costs, errors, tools, users
from meterlake.operators.overview import overview_kpis
from meterlake.operators.usage import roll_up
from meterlake.plans.exports import export_records
from meterlake.session import run_concurrently
from meterlake.sources.scratch import materialize
from meterlake.sources.store import Snapshot
from meterlake.tables import Tables

# Inclusive (min, max) range that the API allows for each parameter.
PARAMETER_RANGES = {"top_count": (1, 100), "horizon": (1, 60), "threshold": (1, 4)}


def validate_parameter_ranges(**parameters: float) -> None:
    """Raise ``ValueError`` if a parameter is outside its range in ``PARAMETER_RANGES``."""
    for name, value in parameters.items():
        min_value, max_value = PARAMETER_RANGES[name]
        if not min_value <= value <= max_value:
            raise ValueError(
                f"{name} must lie between {min_value} and {max_value}, not {value}"
            )


def publish_api_snapshot(
    spark: SparkSession,
    tables: Tables,
    snapshot_dir: str,
    top_count: int = users.POWER_USER_COUNT,
    horizon: int = HORIZON_DAYS,
    threshold: float = Z_THRESHOLD,
) -> Snapshot:
    """Write each of the seventeen API responses as its own table, replacing the entire previous snapshot."""
    validate_parameter_ranges(top_count=top_count, horizon=horizon, threshold=threshold)
    employees = tables["employees"]
    usage = tables.usage()
    by_time, by_user, tool_totals, ranked = run_concurrently(
        spark,
        [
            lambda: materialize(roll_up(usage, "date", "hour", "model")),
            lambda: materialize(roll_up(usage, "user_email")),
            lambda: materialize(tools.aggregate_tool_totals(tables["tool_events"])),
            lambda: users.rank_by_spend(
                users.employee_activity(employees, tables["sessions"])
            ),
        ],
    )
    series = costs.daily_series(by_time)
    per_employee = ranked.drop(*users.RANK_COLUMNS)
    responses = {
        "overview_kpis": overview_kpis(tables),
        "cost_trends": costs.cost_trends(by_time),
        "model_comparison": costs.model_comparison(by_time),
        "cost_by_practice": costs.cost_by_practice(by_user, employees),
        "level_comparison": costs.level_comparison(by_user, employees),
        "tool_overview": tools.tool_overview(tool_totals),
        "tool_efficiency": tools.tool_efficiency(tool_totals),
        "user_activity": users.user_activity(per_employee),
        "power_users": users.power_users(per_employee, top_count),
        "usage_distribution": users.usage_distribution(ranked),
        "practice_comparison": users.practice_comparison(per_employee),
        "hourly_activity": activity.hourly_activity(by_time),
        "weekday_activity": activity.weekday_activity(by_time),
        "error_summary": errors.error_summary(tables["api_errors"]),
        "forecast_costs": polynomial_forecast(series, horizon=horizon).orderBy("ds"),
        "detect_anomalies": detect_anomalies(series, threshold=threshold).orderBy("ds"),
        "usage_growth": usage_growth(series),
    }
    return export_records(spark, responses, snapshot_dir)


def record_counts(snapshot: Snapshot) -> DataFrame:
    """Count the records in the published files of each API response."""
    counts = [snapshot.read(name).agg(lit(name), count("*")) for name in snapshot]
    return reduce(DataFrame.union, counts).toDF("answer", "record_count")
