"""Streaming ingestion and deduplication of events."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.numbers import total
from meterlake.functions.times import time_bucket, utc_date
from meterlake.operators.facts import (
    route_events,
    split_fact_tables,
    select_rejected_rows,
    with_arrival,
)
from meterlake.plans.layouts import LAYOUTS, QUARANTINE, with_partition_column
from meterlake.plans.merging import (
    SLOT,
    append_unseen,
    merge_facts_into_sessions,
    assign_row_ids,
)
from meterlake.schemas import EVENT_PREFIX, FACT_TABLES
from meterlake.session import run_concurrently
from meterlake.sources.logs import LOADED_FIELDS, decode_entries, stream_log_lines
from meterlake.sources.store import Draft, TableLayout, Snapshot
from meterlake.streaming.runner import start_streaming_job


def start_log_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    every: str | None = None,
    prefix: str = EVENT_PREFIX,
) -> StreamingQuery:
    """Ingest JSON Lines files from the landing folder into the four fact tables and ``quarantine``.

    Malformed lines, malformed messages and invalid events are quarantined with their text, source file and reason.
    Duplicates are kept and constraints are not checked. All tables are committed atomically, including the sessions
    table if the output folder has one.
    """

    def append_batch(txn: Draft, batch_df: DataFrame) -> None:
        routed_events = assign_row_ids(txn, batch_df)
        tables = split_fact_tables(routed_events) | {
            QUARANTINE: select_rejected_rows(routed_events)
        }
        run_concurrently(
            spark,
            [
                partial(
                    txn.append, name, with_partition_column(name, df), LAYOUTS[name]
                )
                for name, df in tables.items()
            ],
        )
        merge_facts_into_sessions(txn, [tables[name] for name in FACT_TABLES])

    routed_stream = route_events(
        decode_entries(stream_log_lines(spark, landing_dir), LOADED_FIELDS), prefix
    )
    return start_streaming_job(
        routed_stream, output_dir, append_batch, condense=with_arrival, every=every
    )


def summarise_ingested_rows(snapshot: Snapshot) -> DataFrame:
    """Summarise ``start_log_ingest`` output: row count and cost per fact table and day, and rows per fault type."""
    dfs = [
        snapshot.read(table).withColumn("target", lit(table)) for table in FACT_TABLES
    ]
    dfs.append(snapshot.read(QUARANTINE).select(col("fault").alias("target")))
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("target", "event_date")
        .agg(count("*").alias("row_count"), total("cost_usd").alias("total_cost"))
    )


def start_deduplication(
    events: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate an at-least-once feed by ``event_id`` into the ``events`` table, however late duplicates arrive.

    Duplicates are identical in every column, so only events logged in the same minute need to be checked.
    """

    def deduplicate_batch(batch_df: DataFrame) -> DataFrame:
        time_cols = {
            "logged_date": utc_date("logged_at"),
            SLOT: time_bucket("logged_at", 60),
        }
        return batch_df.dropDuplicates(["event_id"]).withColumns(time_cols)

    def append_new_events(txn: Draft, batch_df: DataFrame) -> None:
        append_unseen(
            txn,
            "events",
            batch_df,
            TableLayout(partition_by="logged_date", sort_by=(SLOT,)),
            ["event_id"],
        )

    return start_streaming_job(
        events, output_dir, append_new_events, condense=deduplicate_batch, every=every
    )
