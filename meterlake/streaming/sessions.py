"""Streaming jobs that incrementally maintain sessions and work periods."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.times import interval, time_bucket, utc_date
from meterlake.operators.sessions import combine_summaries, single_event_summaries
from meterlake.plans.merging import merge_session_summaries
from meterlake.sources.store import Draft, TableLayout, collect_partitions
from meterlake.streaming.runner import start_streaming_job

IDLE_TIMEOUT_SECONDS = 30 * 60

_WORK_PERIODS_LAYOUT = TableLayout(
    partition_by="end_date", sort_by=("user_email", "started_at")
)


def start_sessions(
    facts: Iterable[DataFrame], output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``sessions`` table from fact table streams. Sessions have no inactivity timeout."""
    summaries = single_event_summaries(facts)
    return start_streaming_job(
        summaries,
        output_dir,
        merge_session_summaries,
        condense=combine_summaries,
        every=every,
    )


def _merge_span_groups(spans: DataFrame, group_key) -> DataFrame:
    return (
        spans.withColumn("group", group_key)
        .groupBy("user_email", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("request_count").alias("request_count"),
            F.sum("total_cost").alias("total_cost"),
        )
        .drop("group")
        .withColumn("end_date", utc_date("ended_at"))
    )


def _sessionize_spans(spans: DataFrame, idle_seconds: int) -> DataFrame:
    """Merge each user's activity spans that are separated by a gap of at most ``idle_seconds``."""
    # Spans that start in the same idle_seconds bucket always merge. Pre-aggregating them limits the window input to
    # one row per bucket, regardless of how many requests a user makes.
    bucketed_spans = _merge_span_groups(spans, time_bucket("started_at", idle_seconds))
    user_window = Window.partitionBy("user_email").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_period = col("started_at") > max_previous_end + interval(idle_seconds)
    return _merge_span_groups(
        bucketed_spans.withColumn("after_a_break", is_new_period),
        count_if("after_a_break").over(user_window),
    )


def start_work_periods(
    requests: DataFrame,
    output_dir: str,
    every: str | None = None,
    idle_seconds: int = IDLE_TIMEOUT_SECONDS,
) -> StreamingQuery:
    """Maintain ``work_periods``: each user's requests, split into periods at gaps longer than ``idle_seconds``.

    A late request may extend an existing period or merge two. The table is partitioned by end date, so partitions
    before a batch's earliest request are pruned and only the periods near its requests are recomputed.
    """

    def merge_work_periods(txn: Draft, batch_df: DataFrame) -> None:
        idle_timeout = interval(idle_seconds)
        user_ranges = batch_df.groupBy(col("user_email").alias("user")).agg(
            (F.min("started_at") - idle_timeout).alias("since"),
            (F.max("ended_at") + idle_timeout).alias("until"),
        )
        overlaps_range = [
            col("user_email") == col("user"),
            col("ended_at") >= col("since"),
            col("started_at") <= col("until"),
        ]
        [(min_date,)] = user_ranges.agg(
            utc_date(F.min("since")).cast("string")
        ).collect()
        candidate_dates = {
            day
            for day in txn.partitions("work_periods")
            if min_date and day >= min_date
        }
        overlapping_df = txn.read_like("work_periods", batch_df, candidate_dates).join(
            user_ranges, overlaps_range, "left_semi"
        )
        affected_dates = collect_partitions(overlapping_df, "end_date")
        existing_df = txn.read_like("work_periods", batch_df, affected_dates)
        merged_df = _sessionize_spans(
            existing_df.join(user_ranges, overlaps_range, "left_semi").unionByName(
                batch_df
            ),
            idle_seconds,
        )
        unchanged_df = existing_df.join(user_ranges, overlaps_range, "left_anti")
        txn.replace_partitions(
            "work_periods",
            merged_df.unionByName(unchanged_df),
            _WORK_PERIODS_LAYOUT,
            affected_dates,
        )

    request_spans = requests.select(
        "user_email",
        col("timestamp").alias("started_at"),
        col("timestamp").alias("ended_at"),
        lit(1).alias("request_count"),
        zeroifnull("cost_usd").alias("total_cost"),
    )
    return start_streaming_job(
        request_spans,
        output_dir,
        merge_work_periods,
        condense=lambda df: _sessionize_spans(df, idle_seconds),
        every=every,
    )
