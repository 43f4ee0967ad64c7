"""Streaming views of API errors. Late-arriving data can invalidate a result, which is then deleted from the table."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    sequence,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.times import interval, month_start, time_bucket, utc_date
from meterlake.operators.errors import (
    union_api_calls,
    call_count_aggregates,
    error_rate,
)
from meterlake.operators.skew import join_lookup
from meterlake.plans.merging import SLOT, build_slot_range_filter, upsert
from meterlake.session import run_concurrently
from meterlake.sources.store import Draft, TableLayout, collect_partitions
from meterlake.streaming.runner import start_streaming_job

ALERT_RATE_PCT = 10.0
ALERT_MIN_ERRORS = 3
RECOVERY_SECONDS = 5 * 60

_MONTHLY_LAYOUT = TableLayout(partition_by="month_start")
_DAILY_LAYOUT = TableLayout(partition_by="date")
_SLOT_SORTED_LAYOUT = TableLayout(partition_by="date", sort_by=(SLOT,))


def start_error_alerts(
    requests: DataFrame,
    errors: DataFrame,
    output_dir: str,
    every: str | None = None,
    rate_pct: float = ALERT_RATE_PCT,
    min_errors: int = ALERT_MIN_ERRORS,
) -> StreamingQuery:
    """Maintain ``error_alerts``: 1-hour windows, sliding by 15 minutes, where a model breaches the error thresholds."""

    def upsert_alerts(txn: Draft, updated_windows: DataFrame) -> None:
        is_alert = (col("error_count") >= min_errors) & (col("error_rate") > rate_pct)
        upsert(
            txn,
            "error_alerts",
            updated_windows,
            _MONTHLY_LAYOUT,
            ["window_start", "model"],
            keep=is_alert,
        )

    window_metrics = (
        union_api_calls(requests, errors)
        .groupBy(window("timestamp", "1 hour", "15 minutes"), "model")
        .agg(*call_count_aggregates())
        .select(
            col("window.start").alias("window_start"),
            "model",
            "request_count",
            "error_count",
            error_rate().alias("error_rate"),
            month_start("window.start").alias("month_start"),
        )
    )
    return start_streaming_job(
        window_metrics, output_dir, upsert_alerts, aggregated=True, every=every
    )


def _aggregate_request_slots(spans: DataFrame, slot_seconds: int) -> DataFrame:
    """Aggregate ``first_at`` and ``last_at`` to the first and last request time per session and time slot."""
    return spans.groupBy(
        "session_id", time_bucket("first_at", slot_seconds).alias(SLOT)
    ).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def _get_recovery_slots(errors: DataFrame, recovery_seconds: int) -> DataFrame:
    error_slot = time_bucket("timestamp", recovery_seconds)
    return errors.select(
        "session_id", explode(array(error_slot, error_slot + 1)).alias(SLOT)
    ).distinct()


def _filter_unrecovered_errors(
    errors: DataFrame, request_slots: DataFrame, recovery_seconds: int
) -> DataFrame:
    """Return the errors with no subsequent request in ``request_slots`` within the recovery window.

    Slots are the same length as the recovery window, so each error is compared with only two requests regardless of
    session size: the last request in the same slot and the first request in the next slot.
    """
    is_same_slot = col("slots_back") == 0
    candidates = (
        request_slots.join(
            _get_recovery_slots(errors, recovery_seconds),
            ["session_id", SLOT],
            "left_semi",
        )
        .withColumn("slots_back", explode(lit([0, 1])))
        .groupBy("session_id", (col(SLOT) - col("slots_back")).alias(SLOT))
        .agg(
            F.max(when(is_same_slot, col("last_at"))).alias("own_last"),
            F.min(when(~is_same_slot, col("first_at"))).alias("next_first"),
        )
    )
    error_time = col("timestamp")
    is_recovered = (col("own_last") > error_time) | (
        col("next_first") <= error_time + interval(recovery_seconds)
    )
    errors_with_slot = errors.withColumn(
        SLOT, time_bucket(error_time, recovery_seconds)
    )
    joined_df = join_lookup(
        errors_with_slot, candidates, ["session_id", SLOT], "error_id", "left"
    )
    return joined_df.filter(~is_recovered.eqNullSafe(True)).select(errors.columns)


def _collect_date_partitions(df: DataFrame, start: Column, end: Column) -> set[str]:
    return collect_partitions(
        df.select(explode(sequence(utc_date(start), utc_date(end))).alias("day")), "day"
    )


def start_unrecovered_errors(
    errors: DataFrame,
    requests: DataFrame,
    output_dir: str,
    every: str | None = None,
    recovery_seconds: int = RECOVERY_SECONDS,
) -> StreamingQuery:
    """Maintain ``unrecovered_errors``: errors with no later request in the same session within ``recovery_seconds``.

    Either side may arrive first. New requests resolve stored errors, and new errors are checked against
    ``request_slots``, a summary of the requests seen so far. ``recovery_seconds`` must divide a day evenly and must
    not change between runs.
    """
    if recovery_seconds < 1 or timedelta(days=1) % timedelta(seconds=recovery_seconds):
        raise ValueError(
            f"The recovery time must divide a day, which {recovery_seconds} seconds do not"
        )

    ts = col("timestamp")
    recovery_window = interval(recovery_seconds)
    error_events = errors.select(
        col("id").alias("error_id"),
        "session_id",
        "user_email",
        "timestamp",
        "status_code",
    )
    request_spans = requests.select(
        "session_id", ts.alias("first_at"), ts.alias("last_at")
    )
    is_error = isnull("first_at")

    def preaggregate_requests(batch_df: DataFrame) -> DataFrame:
        request_slots = _aggregate_request_slots(
            batch_df.filter(~is_error), recovery_seconds
        )
        return batch_df.filter(is_error).unionByName(
            request_slots, allowMissingColumns=True
        )

    def update_unrecovered_errors(txn: Draft, batch_df: DataFrame) -> None:
        new_errors = batch_df.filter(is_error).select(
            *error_events.columns, utc_date(ts).alias("date")
        )
        new_slots = batch_df.filter(~is_error).select(
            *request_spans.columns, SLOT, utc_date("first_at").alias("date")
        )
        affected_dates = _collect_date_partitions(
            batch_df,
            coalesce(ts, col("first_at") - recovery_window),
            coalesce(ts, "last_at"),
        )
        candidate_errors = txn.read_like(
            "unrecovered_errors", new_errors, affected_dates
        ).unionByName(new_errors)
        existing_slots = txn.read_like(
            "request_slots",
            new_slots,
            _collect_date_partitions(new_errors, ts, ts + recovery_window),
        )
        existing_slots = existing_slots.filter(
            build_slot_range_filter(_get_recovery_slots(new_errors, recovery_seconds))
        )
        unrecovered_errors = _filter_unrecovered_errors(
            candidate_errors, existing_slots.unionByName(new_slots), recovery_seconds
        )
        writes = [
            partial(
                txn.replace_partitions,
                "unrecovered_errors",
                unrecovered_errors,
                _DAILY_LAYOUT,
                affected_dates,
            ),
            partial(txn.append, "request_slots", new_slots, _SLOT_SORTED_LAYOUT),
        ]
        run_concurrently(batch_df.sparkSession, writes)

    api_calls = error_events.unionByName(request_spans, allowMissingColumns=True)
    return start_streaming_job(
        api_calls,
        output_dir,
        update_unrecovered_errors,
        condense=preaggregate_requests,
        every=every,
    )
