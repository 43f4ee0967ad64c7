"""Streaming cost aggregates. Late-arriving requests update the totals of past days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.times import month_start
from meterlake.models.anomalies import NEIGHBOURS, Z_THRESHOLD, detect_anomalies
from meterlake.operators.costs import select_daily_metrics, daily_series
from meterlake.operators.usage import request_usage, roll_up, join_employees
from meterlake.plans.merging import upsert
from meterlake.sources.store import Draft, TableLayout, collect_partitions
from meterlake.streaming.runner import start_streaming_job

MONTHLY_LAYOUT = TableLayout(partition_by="month_start")


def start_daily_costs(
    requests: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``daily_costs`` table from a stream of requests."""

    def upsert_daily_costs(txn: Draft, updated_days: DataFrame) -> None:
        upsert(txn, "daily_costs", updated_days, MONTHLY_LAYOUT, ["date"])

    daily_costs = select_daily_metrics(
        roll_up(request_usage(requests), "date")
    ).withColumn("month_start", month_start("date"))
    return start_streaming_job(
        daily_costs, output_dir, upsert_daily_costs, aggregated=True, every=every
    )


def start_cost_anomalies(
    requests: DataFrame,
    output_dir: str,
    every: str | None = None,
    threshold: float = Z_THRESHOLD,
) -> StreamingQuery:
    """Maintain the ``cost_anomalies`` table with an anomaly score per model and day.

    A model's last three days still lack later neighbours, so their scores are marked ``is_provisional``.
    """

    def update_anomaly_scores(txn: Draft, updated_days: DataFrame) -> None:
        upsert(txn, "model_costs", updated_days, MONTHLY_LAYOUT, ["model", "ds"])
        # Updating a day also changes its neighbours' scores. With one row per model and day, a full recompute is cheap.
        scores = detect_anomalies(txn.read("model_costs"), ["model"], threshold).drop(
            "is_anomaly"
        )
        recency_rank = row_number().over(
            Window.partitionBy("model").orderBy(desc("ds"))
        )
        txn.replace(
            "cost_anomalies",
            scores.withColumn("is_provisional", recency_rank <= NEIGHBOURS),
        )

    model_costs = daily_series(request_usage(requests), ["model"]).withColumn(
        "month_start", month_start("ds")
    )
    return start_streaming_job(
        model_costs, output_dir, update_anomaly_scores, aggregated=True, every=every
    )


def _aggregate_monthly_totals(rows: DataFrame, group_key: str) -> DataFrame:
    return rows.groupBy("month_start", group_key).agg(
        F.sum("request_count").alias("request_count"),
        count("*").alias("unique_users"),
        F.sum("total_cost").alias("total_cost"),
        F.max("last_request_at").alias("last_request_at"),
    )


def _aggregate_monthly_by_user(rows: DataFrame) -> DataFrame:
    return _aggregate_monthly_totals(rows, "user_email").drop("unique_users")


def start_practice_spend(
    requests: DataFrame, employees: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``practice_spend`` table with the spend and exact distinct user count per practice and month.

    Users missing from the employee directory are grouped under a null practice. Distinct counts are not additive across
    batches, so the job also maintains ``user_spend``, with one row per user and month, and counts those rows.
    """

    def update_practice_spend(txn: Draft, batch_df: DataFrame) -> None:
        affected_months = collect_partitions(batch_df, "month_start")
        user_spend = _aggregate_monthly_by_user(
            txn.read_like("user_spend", batch_df, affected_months).unionByName(batch_df)
        )
        txn.replace_partitions(
            "user_spend", user_spend, MONTHLY_LAYOUT, affected_months
        )
        practice_spend = _aggregate_monthly_totals(
            join_employees(txn.read("user_spend", affected_months), employees, "left"),
            "practice",
        )
        txn.replace_partitions(
            "practice_spend", practice_spend, MONTHLY_LAYOUT, affected_months
        )

    request_spend = requests.select(
        month_start("timestamp").alias("month_start"),
        "user_email",
        lit(1).alias("request_count"),
        zeroifnull("cost_usd").alias("total_cost"),
        col("timestamp").alias("last_request_at"),
    )
    return start_streaming_job(
        request_spend,
        output_dir,
        update_practice_spend,
        condense=_aggregate_monthly_by_user,
        every=every,
    )
