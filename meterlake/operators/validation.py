"""Validation and routing of decoded events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    get,
    isnull,
    lit,
    map_keys,
    size,
    when,
)

from meterlake.functions.evaluation import with_columns_no_inline
from meterlake.functions.numbers import total
from meterlake.functions.text import as_double, as_timestamp
from meterlake.operators.attributes import attribute
from meterlake.schemas import COMMON_ATTRIBUTES, EVENT_PREFIX, KIND_ATTRIBUTES

UNKNOWN_TYPE = "unknown"


def event_time() -> Column:
    """Parse the ``event.timestamp`` attribute, returning null if it is missing or malformed."""
    return as_timestamp(attribute("event.timestamp"))


def event_kind(prefix: str = EVENT_PREFIX) -> Column:
    """Return the event kind, or null unless ``body`` is exactly the prefix followed by a known kind."""
    body = col("body")
    return coalesce(*[when(body == prefix + kind, kind) for kind in KIND_ATTRIBUTES])


def with_validation_columns(events: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Add ``kind``, ``timestamp`` and ``rejection``, which holds the first validation error or null.

    Required attributes need only be present: null, empty or malformed values pass, except for the timestamp.
    """
    body = col("body")
    kind = col("kind")
    missing_key = col("_missing")
    required_keys = coalesce(
        *[
            when(kind == name, lit([*COMMON_ATTRIBUTES, *keys]))
            for name, keys in KIND_ATTRIBUTES.items()
        ]
    )
    has_no_attributes = isnull("attributes") | (size("attributes") == 0)
    timestamp_text = coalesce(attribute("event.timestamp"), lit("None"))
    # Reports group by these messages, so their wording is part of the interface.
    rejection = (
        when(body.isNull() | (body == ""), "Missing 'body' field")
        .when(
            has_no_attributes,
            format_string("Missing or invalid 'attributes' for %s", body),
        )
        .when(kind.isNull(), format_string("Unknown event type: %s", body))
        .when(
            missing_key.isNotNull(),
            format_string("Missing required field '%s' in %s", missing_key, body),
        )
        .when(
            col("timestamp").isNull(),
            format_string("Invalid timestamp format: %s", timestamp_text),
        )
    )
    parsed = events.withColumns(
        {"kind": event_kind(prefix), "timestamp": event_time()}
    ).withColumn(
        "_missing", get(array_except(required_keys, map_keys("attributes")), 0)
    )
    return with_columns_no_inline(
        parsed, kind=kind, timestamp=col("timestamp"), rejection=rejection
    ).drop("_missing")


def validate_events(events: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Return each event's validation result: ``is_valid`` and its first ``error``, if any."""
    rejection = col("rejection")
    return with_validation_columns(events, prefix).select(
        "event_id",
        "body",
        rejection.isNull().alias("is_valid"),
        rejection.alias("error"),
    )


def validation_report(validated: DataFrame) -> DataFrame:
    """Count validated events. Always returns 'total', 'valid' and 'invalid' rows, then an 'error' row per message."""
    is_valid = col("rejection").isNull()
    overall = validated.agg(
        count("*").alias("total"),
        count_if(is_valid).alias("valid"),
        count("rejection").alias("invalid"),
    ).unpivot([], None, "measure", "event_count")
    per_message = (
        validated.filter(~is_valid)
        .groupBy("rejection")
        .agg(count("*").alias("event_count"))
    )
    return overall.select(
        "measure", lit(None).cast("string").alias("error"), "event_count"
    ).union(per_message.select(lit("error"), "rejection", "event_count"))


def event_type() -> Column:
    """Return the event type used for pre-validation counts: the raw ``body``, or ``UNKNOWN_TYPE`` if it is null."""
    return coalesce("body", lit(UNKNOWN_TYPE))


def request_cost(prefix: str = EVENT_PREFIX) -> Column:
    """Return the cost of an API request event, valid or not, and null for other events."""
    return when(col("body") == f"{prefix}api_request", as_double(attribute("cost_usd")))


def classify_events(events: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Return the event count and total request cost per event type, most frequent first."""
    return (
        events.groupBy(event_type().alias("event_type"))
        .agg(
            count("*").alias("event_count"),
            total(request_cost(prefix)).alias("total_cost"),
        )
        .orderBy(desc("event_count"), "event_type")
    )
