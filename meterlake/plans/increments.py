"""Incremental loads. Each runs in a single transaction and is idempotent, so it is always safe to rerun."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from meterlake.functions.times import time_bucket, utc_date
from meterlake.operators.directory import upsert_employees
from meterlake.operators.facts import (
    is_fact,
    route_events,
    split_fact_tables,
    select_rejected_rows,
    with_arrival,
)
from meterlake.operators.integrity import (
    BROKEN_CONSTRAINT,
    VIOLATION_REASONS,
    quarantine_violations,
    restore_quarantined_events,
)
from meterlake.operators.sessions import summarise_facts
from meterlake.plans.layouts import LAYOUTS, QUARANTINE, with_partition_column
from meterlake.plans.merging import (
    SLOT,
    append_unseen,
    merge_facts_into_sessions,
    merge_session_summaries,
    assign_row_ids,
)
from meterlake.schemas import EMPLOYEES_SCHEMA, EVENT_PREFIX, FACT_TABLES
from meterlake.session import run_concurrently
from meterlake.sources.directory import parse_employee_files
from meterlake.sources.scratch import materialize, staged
from meterlake.sources.store import (
    PARQUET,
    Draft,
    TableLayout,
    Snapshot,
    TableStore,
    collect_partitions,
)
from meterlake.tables import Tables

MERGED_EVENTS = "merged_events"
DIRECTORY_QUARANTINE = "directory_quarantine"

_MERGED_EVENTS_LAYOUT = TableLayout(partition_by="event_date", sort_by=(SLOT,))


@contextmanager
def _append_new_valid_events(draft: Draft, routed: DataFrame) -> Iterator[DataFrame]:
    """Append new routed events that satisfy the constraints, then yield the whole batch with its validation results."""
    validated = quarantine_violations(
        routed.dropDuplicates(["event_id"]), draft.read("employees")
    )
    # Row order after a shuffle is arbitrary; sorting makes the ids deterministic.
    with staged(
        with_arrival(validated.sortWithinPartitions("target", "event_id")), "target"
    ) as staged_events:
        events_with_ids = assign_row_ids(draft, staged_events)
        append_tasks = [
            partial(
                append_unseen,
                draft,
                name,
                with_partition_column(name, df),
                LAYOUTS[name],
                ["event_id"],
            )
            for name, df in split_fact_tables(events_with_ids).items()
        ]
        merge_facts_into_sessions(
            draft, run_concurrently(routed.sparkSession, append_tasks)
        )
        yield events_with_ids


def append_events(
    events: DataFrame, warehouse_dir: str, prefix: str = EVENT_PREFIX
) -> DataFrame:
    """Append decoded events to the fact tables, deduplicating by ``event_id`` even for late or redelivered events.

    Invalid events and constraint violations go to the quarantine table. Existing files are never modified, and only
    the incoming events' date partitions are scanned for duplicates. If the warehouse has a sessions table, it is
    updated in the same transaction. Returns ``daily_changes``.
    """
    store = TableStore(events.sparkSession, warehouse_dir)
    with store.transaction() as txn, _append_new_valid_events(
        txn, route_events(events, prefix)
    ) as routed:
        append_unseen(
            txn,
            QUARANTINE,
            select_rejected_rows(routed),
            LAYOUTS[QUARANTINE],
            ["event_id"],
        )
    return daily_changes(store.snapshot(txn.version - 1), store.snapshot(txn.version))


def replay_quarantine(employees: DataFrame, warehouse_dir: str) -> DataFrame:
    """Replace the employee directory and load the quarantined events that now satisfy all constraints.

    Loaded events leave the quarantine in the same transaction; the rest remain with an updated reason. Returns each
    previously quarantined event with its ``outcome``: 'released', 'unknown_user', 'missing_session', 'missing_value',
    or 'invalid' for errors that a directory update cannot fix. Released requests include their ``cost_usd``.
    """
    store = TableStore(employees.sparkSession, warehouse_dir)
    with store.transaction() as txn:
        txn.replace(
            "employees", employees.select(EMPLOYEES_SCHEMA.names), LAYOUTS["employees"]
        )
        if (
            not txn.read("employees")
            .groupBy("email")
            .count()
            .filter(col("count") > 1)
            .isEmpty()
        ):
            raise ValueError("The directory lists an email twice")
        quarantined = txn.read(QUARANTINE)
        is_unrecoverable = col("fault") != BROKEN_CONSTRAINT
        months = collect_partitions(
            quarantined.filter(~is_unrecoverable), LAYOUTS[QUARANTINE].partition_by
        )
        with _append_new_valid_events(
            txn, restore_quarantined_events(quarantined)
        ) as routed:
            remaining = (
                txn.read(QUARANTINE, months)
                .filter(is_unrecoverable)
                .unionByName(select_rejected_rows(routed))
            )
            txn.replace_partitions(QUARANTINE, remaining, LAYOUTS[QUARANTINE], months)
            outcome = coalesce(
                *[
                    when(col("reason") == reason, kind)
                    for reason, kind in VIOLATION_REASONS.items()
                ]
            )
            retried = materialize(
                routed.select(
                    "event_id",
                    coalesce(outcome, lit("released")).alias("outcome"),
                    "table_name",
                    utc_date("timestamp").alias("event_date"),
                    "user_email",
                    when(is_fact(), col("cost_usd")).alias("cost_usd"),
                )
            )
    invalid = quarantined.filter(is_unrecoverable).select(
        "event_id", lit("invalid").alias("outcome")
    )
    return retried.unionByName(invalid, allowMissingColumns=True)


def daily_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return an append's before, appended, quarantined and after row counts per fact table and day.

    Each count is read from its own version's files, so the counts reconcile only if no row was lost or duplicated.
    """
    added = after.added_since(before)
    quarantined = added.read(QUARANTINE).filter(col("fault") == BROKEN_CONSTRAINT)
    labelled = [
        quarantined.selectExpr("table_name", "event_date", "'quarantined' AS label")
    ]
    for label, snapshot in {
        "before": before,
        "appended": added,
        "after": after,
    }.items():
        fact_tables = [table for table in FACT_TABLES if table in snapshot]
        labelled += [
            snapshot.read(table).selectExpr(f"'{table}'", "event_date", f"'{label}'")
            for table in fact_tables
        ]
    labels = ("before", "appended", "quarantined", "after")
    counts = [
        count_if(col("label") == label).alias(f"rows_{label}") for label in labels
    ]
    return (
        reduce(DataFrame.union, labelled)
        .groupBy("table_name", "event_date")
        .agg(*counts)
    )


def merge_session_events(
    events: DataFrame, sessions_dir: str, prefix: str = EVENT_PREFIX
) -> DataFrame:
    """Merge decoded events into a standalone sessions table (no fact tables), deduplicating by ``event_id``.

    Only valid events with a session and a user are merged. Their ids are recorded in the same transaction to detect
    repeated or overlapping batches. Returns the merged table, with each session's ``change`` in this run.
    """
    store = TableStore(events.sparkSession, sessions_dir)
    is_mergeable = is_fact() & (col("session_id") != "") & isnotnull("user_email")
    deduplicated = (
        route_events(events, prefix).filter(is_mergeable).dropDuplicates(["event_id"])
    )
    with store.transaction() as txn:
        if any(table in txn for table in FACT_TABLES):
            raise ValueError(
                f"{sessions_dir} has fact tables; append_events keeps its sessions in step with them"
            )
        with staged(deduplicated) as staged_events:
            time_columns = {
                "event_date": utc_date("timestamp"),
                SLOT: time_bucket("timestamp", 60),
            }
            event_ids = staged_events.withColumns(time_columns).select(
                "event_id", *time_columns
            )
            new_event_ids = append_unseen(
                txn, MERGED_EVENTS, event_ids, _MERGED_EVENTS_LAYOUT, ["event_id"]
            )
            new_events = staged_events.join(new_event_ids, "event_id", "left_semi")
            summaries = materialize(summarise_facts([new_events]))
            merge_session_summaries(txn, summaries)

    new_count = col("new_count")
    change = when(new_count.isNull(), "unchanged").when(
        new_count == col("event_count"), "inserted"
    )
    return (
        Tables.of_snapshot(store.snapshot(txn.version))["sessions"]
        .join(
            summaries.select("session_id", col("event_count").alias("new_count")),
            "session_id",
            "left",
        )
        .withColumn("change", change.otherwise("updated"))
        .drop("new_count")
    )


def merge_employee_files(files: DataFrame, warehouse_dir: str) -> DataFrame:
    """Upsert CSV exports (``file_id``, ``exported_at``, ``content``) into a warehouse's employee directory.

    Records without an email go to a quarantine table. Returns the new directory with each entry's ``change``.
    """
    store = TableStore(files.sparkSession, warehouse_dir)
    with store.transaction() as txn, staged(parse_employee_files(files)) as records:
        merged = materialize(
            upsert_employees(
                txn.read_like("employees", records.select(EMPLOYEES_SCHEMA.names)),
                records,
            )
        )
        txn.replace("employees", merged.drop("change"), LAYOUTS["employees"])
        missing_email = records.filter(col("email") == "").withColumn(
            "file_id", col("file_id").cast("string")
        )
        append_unseen(
            txn,
            DIRECTORY_QUARANTINE,
            missing_email,
            PARQUET,
            ["file_id", "exported_at", "record_number"],
        )
    return merged
