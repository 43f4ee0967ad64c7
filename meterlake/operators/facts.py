"""Transform decoded events into typed rows for the four fact tables."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    map_keys,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from meterlake.functions.text import as_boolean, as_double, as_long
from meterlake.functions.times import month_start, utc_date
from meterlake.operators.attributes import attribute
from meterlake.operators.validation import with_validation_columns
from meterlake.schemas import EVENT_SCHEMA, EVENT_PREFIX, FACT_KINDS, TABLE_SCHEMAS

INVALID_EVENT = "invalid_event"

# Lineage of a quarantined entry, where the input provides it: source file, collector and position in the batch.
LINEAGE_COLUMNS = {"source_file": "string", "log_stream": "string", "position": "int"}

_PASSTHROUGH_ATTRIBUTES = ("model", "tool_name", "error", "status_code")
_TOKEN_COLUMNS = (
    "input_tokens",
    "output_tokens",
    "cache_read_tokens",
    "cache_creation_tokens",
)

# Number of low bits in ``monotonically_increasing_id`` that hold the row's position within its partition.
_ROW_POSITION_BITS = 33


def _fact_column_expressions() -> dict[str, Column]:
    """Map each fact column to the expression that extracts it from a validated event."""
    is_request = col("kind") == "api_request"
    is_decision = col("kind") == "tool_decision"
    # A lambda instead of map_contains_key keeps this wide projection out of whole-stage code generation. That would
    # put all its map lookups into one method too large for the JVM to optimize, and run at a third of the speed.
    has_attempt = exists(map_keys("attributes"), lambda key: key == "attempt")
    return {
        "session_id": attribute("session.id"),
        "user_email": attribute("user.email"),
        "timestamp": col("timestamp"),
        **{key: attribute(key) for key in _PASSTHROUGH_ATTRIBUTES},
        **{key: when(is_request, as_long(attribute(key))) for key in _TOKEN_COLUMNS},
        "cost_usd": when(is_request, as_double(attribute("cost_usd"))),
        "duration_ms": when(~is_decision, as_long(attribute("duration_ms"))),
        "prompt_length": as_long(attribute("prompt_length")),
        # Default to 1 when an error has no attempt attribute.
        "attempt": when(has_attempt, as_long(attribute("attempt"))).otherwise(1),
        "event_type": when(is_decision, "decision").otherwise("result"),
        "decision": when(is_decision, attribute("decision")).otherwise(
            attribute("decision_type")
        ),
        "decision_source": when(is_decision, attribute("source")).otherwise(
            attribute("decision_source")
        ),
        "success": when(~is_decision, as_boolean(attribute("success"))),
    }


def fact_columns(table: str) -> list[str]:
    """Return the column names of a loaded fact table: the source ``event_id`` followed by its schema columns."""
    return ["event_id", *TABLE_SCHEMAS[table].names]


def extract_fact_rows(
    events: DataFrame, table: str, prefix: str = EVENT_PREFIX
) -> DataFrame:
    """Extract typed rows for one fact table from valid events. Duplicates are kept and get distinct ids."""
    table_events = events.filter(
        col("body").isin([prefix + kind for kind in FACT_KINDS[table]])
    )
    column_exprs = _fact_column_expressions() | {
        "id": monotonically_increasing_id() + 1
    }
    valid_events = with_validation_columns(table_events, prefix).filter(
        isnull("rejection")
    )
    return valid_events.select(
        "event_id",
        *[column_exprs[name].alias(name) for name in TABLE_SCHEMAS[table].names],
    )


def route_events(events: DataFrame, prefix: str = EVENT_PREFIX) -> DataFrame:
    """Extract typed columns for all fact tables in one pass and assign each row a ``target``.

    The target is the event's fact table, or 'invalid_event' together with a ``reason``. Log entries that could not
    be decoded (see ``decode_entries``) use their ``fault`` as the target. Rows not routed to a fact table keep their
    raw text in ``payload``, so they can be quarantined without rereading the input. A missing ``event_id`` is
    replaced with a content hash.
    """
    if "fault" in events.columns:
        fault = col("fault")
        raw_text = col("raw_text")
        events = events.filter(col("is_event") | fault.isNotNull())
    else:
        fault = lit(None).cast("string")
        raw_text = event_json()
    is_rejected = isnotnull("rejection")
    table = coalesce(
        *[when(col("kind").isin(*kinds), name) for name, kinds in FACT_KINDS.items()]
    )
    event_id = coalesce("event_id", sha2(raw_text, 256))
    return with_validation_columns(
        events.withColumn("event_id", event_id), prefix
    ).select(
        coalesce(fault, when(is_rejected, INVALID_EVENT), table).alias("target"),
        when(~is_rejected, table).alias("table_name"),
        when(fault.isNotNull(), "Not a JSON object")
        .otherwise(col("rejection"))
        .alias("reason"),
        when(is_rejected, raw_text).alias("payload"),
        month_start("logged_at").alias("logged_month"),
        *[
            name if name in events.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in LINEAGE_COLUMNS.items()
        ],
        "event_id",
        *[expr.alias(name) for name, expr in _fact_column_expressions().items()],
    )


def with_arrival(routed: DataFrame) -> DataFrame:
    """Add an ``arrival`` column that encodes each row's partition id and position within that partition.

    Materialize the result before passing it to ``number_rows``, which converts these values to ids.
    """
    return routed.withColumn("arrival", monotonically_increasing_id())


def reorder_by_event_time(stored: DataFrame) -> DataFrame:
    """Sort materialized ``with_arrival`` output by target, timestamp and content hash, and reassign ``arrival``.

    The resulting order is independent of input order. The original ``arrival`` is the tiebreaker, so even a large
    number of identical rows can be split across partitions.
    """
    content_columns = sorted(
        {name for table in FACT_KINDS for name in fact_columns(table)} - {"id"}
    )
    sort_keys = ["target", "timestamp", xxhash64(*content_columns), "arrival"]
    return with_arrival(
        stored.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )


def number_rows(stored: DataFrame, after: int = 0) -> tuple[DataFrame, int]:
    """Assign sequential ids from ``after + 1`` to materialized ``with_arrival`` output without shuffling its rows.

    Returns the DataFrame and the last assigned id.
    """
    partition_id = shiftright("arrival", _ROW_POSITION_BITS)
    offset = col("arrival").bitwiseAND(2**_ROW_POSITION_BITS - 1)
    row_counts = dict(stored.groupBy(partition_id).count().collect())
    start_ids = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)),
            initial=after + 1,
        )
    )
    partition_start_id = F.expr(
        f"array({', '.join(f'{start_id}L' for start_id in start_ids)})"
    )[partition_id]
    return (
        stored.withColumn("id", partition_start_id + offset).drop("arrival"),
        start_ids[-1] - 1,
    )


def event_json() -> Column:
    """Serialize an event to its JSON wire format, preserving null attribute values."""
    return to_json(struct(*EVENT_SCHEMA.names), {"ignoreNullFields": "false"})


def is_fact() -> Column:
    """Return a predicate that is true for rows routed to a fact table."""
    return col("target").isin(*FACT_KINDS)


def split_fact_tables(routed: DataFrame) -> dict[str, DataFrame]:
    """Split routed events into the four fact tables."""
    return {
        table: routed.filter(col("target") == table).select(fact_columns(table))
        for table in FACT_KINDS
    }


def select_rejected_rows(routed: DataFrame) -> DataFrame:
    """Return the rows not routed to a fact table, projected to the quarantine schema."""
    return routed.filter(~is_fact()).select(
        "event_id",
        col("target").alias("fault"),
        "reason",
        "table_name",
        utc_date("timestamp").alias("event_date"),
        "payload",
        *LINEAGE_COLUMNS,
        "logged_month",
    )
