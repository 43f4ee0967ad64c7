"""Data quality metrics for the event feed: invalid events by client, and delivery reliability.

Rows that share an ``event_id`` are duplicates. Events are projected to the required columns before deduplication,
so neither the attribute maps nor large numbers of duplicates are shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from meterlake.functions.times import seconds_between, utc_date
from meterlake.operators.attributes import attribute
from meterlake.operators.errors import error_rate
from meterlake.operators.validation import with_validation_columns, event_time
from meterlake.schemas import EVENT_PREFIX

LATE_THRESHOLD_SECONDS = 3600


def client_version_health(events: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Compute total and invalid event counts, user count and error rate per client version and operating system.

    The user count and error rate include only valid events.
    """
    is_valid = col("rejection").isNull()
    distinct_events = (
        with_validation_columns(events, prefix)
        .select(
            "event_id",
            col("resource")["service.version"].alias("service_version"),
            col("resource")["os.type"].alias("os_type"),
            when(is_valid, col("kind")).alias("valid_kind"),
            when(is_valid, nullif(attribute("user.email"), lit(""))).alias(
                "user_email"
            ),
        )
        .distinct()
    )
    kind = col("valid_kind")
    return (
        distinct_events.groupBy("service_version", "os_type")
        .agg(
            count("*").alias("event_count"),
            count_if(kind.isNull()).alias("invalid_count"),
            count_distinct("user_email").alias("user_count"),
            count_if(kind == "api_request").alias("request_count"),
            count_if(kind == "api_error").alias("error_count"),
        )
        .withColumn("error_rate", error_rate())
    )


def delivery_audit(
    events: DataFrame, late_seconds: float = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Count duplicates, late events, early events (clock skew) and events without a timestamp per log date."""
    lag = col("lag")
    delivery_counts = events.groupBy(
        "event_id",
        utc_date("logged_at").alias("date"),
        seconds_between(event_time(), "logged_at").cast("double").alias("lag"),
    ).count()
    return delivery_counts.groupBy("date").agg(
        F.sum("count").alias("delivered_rows"),
        count("*").alias("distinct_events"),
        F.sum(col("count") - 1).alias("duplicate_rows"),
        count_if(lag.isNull()).alias("untimed_events"),
        count_if(lag > late_seconds).alias("late_events"),
        count_if(lag < 0).alias("early_events"),
        F.max(lag).alias("max_lag_seconds"),
    )
