"""Serialize decoded events back into log batches for archival or replay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    dayofmonth,
    isnotnull,
    lit,
    month,
    sort_array,
    struct,
    to_json,
    year,
)

from meterlake.functions.times import epoch_millis, time_bucket, utc_date
from meterlake.operators.facts import event_json
from meterlake.operators.ordered import WindowScan, scan_groups
from meterlake.operators.validation import event_time

BATCH_SIZE = 10


def pack_log_batches(
    events: DataFrame,
    batch_size: int = BATCH_SIZE,
    owner: str = "meterlake",
    log_group: str = "/meterlake/export",
) -> DataFrame:
    """Return one JSON ``line`` per batch of up to ``batch_size`` events sorted by event time.

    Events without a timestamp are dropped. Each minute's events are split into consecutive batches, so the output
    is independent of input partitioning. Each batch has a unique ``logStream``.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, not {batch_size}")
    entries = (
        events.select(
            "event_id", event_time().alias("time"), event_json().alias("message")
        )
        .filter(isnotnull("time"))
        .withColumn("minute", time_bucket("time", 60))
    )
    numbered_entries = scan_groups(
        entries,
        WindowScan(["minute"], ["time", "event_id"], running={"number": lit(1)}),
    )
    entry = struct(
        col("event_id").alias("id"), epoch_millis("time").alias("timestamp"), "message"
    )
    sorted_entries = sort_array(collect_list(struct("number", entry.alias("entry"))))
    batches = numbered_entries.groupBy(
        "minute", ceil(col("number") / batch_size).alias("batch")
    ).agg(
        sorted_entries["entry"].alias("logEvents"),
        utc_date(F.min("time")).alias("date"),
    )
    envelope = struct(
        lit("EVENT_BATCH").alias("messageType"),
        lit(owner).alias("owner"),
        lit(log_group).alias("logGroup"),
        concat_ws("-", lit("export"), "minute", "batch").alias("logStream"),
        array().cast("array<string>").alias("subscriptionFilters"),
        "logEvents",
        year("date").alias("year"),
        month("date").alias("month"),
        dayofmonth("date").alias("day"),
    )
    return batches.select(to_json(envelope).alias("line"))
