"""Full loads of the warehouse. Each load is atomic: it replaces all six tables or changes nothing."""

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, expr, lit

from meterlake.functions.numbers import total
from meterlake.operators.facts import (
    INVALID_EVENT,
    fact_columns,
    reorder_by_event_time,
    is_fact,
    number_rows,
    route_events,
    split_fact_tables,
    select_rejected_rows,
    with_arrival,
)
from meterlake.operators.integrity import (
    null_violation_sql,
    integrity_violations,
    summarise_routed_events,
)
from meterlake.operators.overview import SUMMARY_SCHEMA, summary_stats
from meterlake.operators.sessions import combine_summaries, filter_owned_sessions
from meterlake.plans.layouts import LAYOUTS, QUARANTINE, with_partition_column
from meterlake.schemas import (
    BOOLEAN,
    EVENT_PREFIX,
    FACT_TABLES,
    LONG,
    STRING,
    WAREHOUSE_TABLES,
    make_struct,
)
from meterlake.session import create_small_dataframe, run_concurrently
from meterlake.sources.directory import read_employees
from meterlake.sources.logs import (
    LOADED_FIELDS,
    MALFORMED_LINE,
    MALFORMED_MESSAGE,
    decode_entries,
    read_log_lines,
)
from meterlake.sources.scratch import staged
from meterlake.sources.store import TableLayout, Snapshot, TableStore
from meterlake.tables import Tables

logger = logging.getLogger(__name__)

# A full load already sorts facts by time to assign ids, so the date-partitioned write needs no second shuffle.
_PREPARTITIONED_LAYOUTS = LAYOUTS | {
    table: replace(LAYOUTS[table], regroup=False) for table in FACT_TABLES
}

_TABLE_SIZES_SCHEMA = make_struct(
    table_name=STRING,
    rows_before=LONG,
    rows_staged=LONG,
    committed=BOOLEAN,
    rows_after=LONG,
)
_VERIFIED_METRICS = (
    "total_users",
    "total_sessions",
    "total_api_requests",
    "total_tool_events",
    "total_prompts",
    "total_errors",
    "total_cost_usd",
    "total_input_tokens",
    "total_output_tokens",
    "date_range_start",
    "date_range_end",
)


@dataclass(frozen=True)
class Refresh:
    """Result of a full load: staged and quarantined row counts, constraint violations, and before/after snapshots."""

    staged_rows: dict[str, int]
    set_aside: dict[str, int]
    violations: list[Row]
    before: Snapshot
    after: Snapshot

    @property
    def published(self) -> bool:
        """Whether the staged tables were committed and are visible to readers."""
        return not self.violations

    def summary(self) -> DataFrame:
        """Return one row: read and rejected event counts and the new tables' ``summary_stats``, null if unpublished."""
        invalid_count = self.set_aside.get(INVALID_EVENT, 0)
        if self.published:
            stats = summary_stats(Tables.of_snapshot(self.after))
        else:
            stats = create_small_dataframe(
                self.after.root.spark, SUMMARY_SCHEMA, [[None] * len(SUMMARY_SCHEMA)]
            )
        return stats.select(
            lit(invalid_count + sum(self.staged_rows[table] for table in FACT_TABLES))
            .cast("long")
            .alias("events_read"),
            lit(invalid_count).cast("long").alias("invalid_events"),
            lit(self.published).alias("published"),
            *_VERIFIED_METRICS,
        )

    def table_sizes(self) -> DataFrame:
        """Return each table's row counts before the load, in staging, and after the load."""
        spark = self.after.root.spark
        before = _row_counts(self.before)
        after = (
            before
            if self.after.version == self.before.version
            else _row_counts(self.after)
        )
        sizes = [
            (name, before[name], self.staged_rows[name], self.published, after[name])
            for name in WAREHOUSE_TABLES
        ]
        return create_small_dataframe(spark, _TABLE_SIZES_SCHEMA, sizes)


def _row_counts(snapshot: Snapshot) -> dict[str, int]:
    def count_rows(table: str) -> int:
        return snapshot.read(table).count() if table in snapshot else 0

    counts = run_concurrently(
        snapshot.root.spark, [partial(count_rows, table) for table in WAREHOUSE_TABLES]
    )
    return dict(zip(WAREHOUSE_TABLES, counts))


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse_dir: str,
    layouts: Mapping[str, TableLayout] = LAYOUTS,
) -> Snapshot:
    """Atomically replace the given warehouse tables, without validation."""
    output_tables = {
        name: with_partition_column(name, df) for name, df in tables.items()
    }
    return TableStore(spark, warehouse_dir).publish(output_tables, layouts)


def import_tables(
    spark: SparkSession,
    tables: Tables,
    warehouse_dir: str,
    table_names: Sequence[str] = WAREHOUSE_TABLES,
) -> Snapshot:
    """Bootstrap a warehouse from externally loaded tables, importing them as is without validation."""

    def prepare_table(name: str) -> DataFrame:
        if name == "sessions":
            return tables.session_summaries()
        if name in FACT_TABLES and "event_id" not in tables[name].columns:
            return (
                tables[name]
                .withColumn("event_id", lit(None).cast("string"))
                .select(fact_columns(name))
            )
        return tables[name]

    return publish_tables(
        spark, {name: prepare_table(name) for name in table_names}, warehouse_dir
    )


def _count_and_validate_staged(
    tallies: DataFrame, sessions: DataFrame, directory: DataFrame
) -> tuple[dict[str, int], bool]:
    """Return row counts per target table and rejection reason, and whether all constraints hold."""
    inputs = [
        tallies.select("user_email", "target", "event_count", "is_faulty"),
        sessions.selectExpr("user_email", "'sessions'", "1L", "false"),
        directory.selectExpr(
            "email", "'employees'", "1L", null_violation_sql("employees")
        ),
    ]
    targets = [*WAREHOUSE_TABLES, INVALID_EVENT, MALFORMED_LINE, MALFORMED_MESSAGE]
    counts = [
        expr(f"sum(if(target = '{target}', event_count, 0)) AS {target}")
        for target in targets
    ]
    per_user = (
        reduce(DataFrame.union, inputs)
        .groupBy("user_email")
        .agg(bool_or("is_faulty").alias("faulty"), *counts)
    )
    violation_sql = (
        f"faulty OR employees > 1 OR employees = 0 AND {' + '.join(FACT_TABLES)} > 0"
    )
    [(violation_count, *row_counts)] = per_user.agg(
        count_if(expr(violation_sql)), *map(total, targets)
    ).collect()
    return dict(zip(targets, row_counts, strict=True)), not violation_count


def refresh_warehouse(
    events: DataFrame,
    employees: DataFrame,
    warehouse_dir: str,
    prefix: str = EVENT_PREFIX,
) -> Refresh:
    """Overwrite a warehouse with the given decoded events and employees, unless that would violate a constraint.

    The events are parsed, validated and cast once, into a staging table from which everything else is built.
    Invalid events are quarantined and do not fail the load. Fact ids are unique and increase with event time.
    """
    spark = events.sparkSession
    store = TableStore(spark, warehouse_dir)
    before = store.snapshot()
    with ExitStack() as stack:
        inputs = [staged(with_arrival(route_events(events, prefix))), staged(employees)]
        staged_events, staged_employees = run_concurrently(
            spark, [partial(stack.enter_context, ctx) for ctx in inputs]
        )
        derived = [
            staged(reorder_by_event_time(staged_events)),
            staged(summarise_routed_events(staged_events)),
        ]
        ordered, summaries = run_concurrently(
            spark, [partial(stack.enter_context, ctx) for ctx in derived]
        )
        sessions = filter_owned_sessions(
            combine_summaries(summaries.filter(is_fact() & (col("session_id") != "")))
        )
        jobs = [
            partial(_count_and_validate_staged, summaries, sessions, staged_employees),
            partial(number_rows, ordered),
        ]
        (row_counts, is_valid), (routed, _) = run_concurrently(spark, jobs)
        tables = {
            "employees": staged_employees,
            "sessions": sessions,
            **split_fact_tables(routed),
        }
        # Rescan the data only if validation failed, to count the rows that violate each constraint.
        violations = (
            []
            if is_valid
            else integrity_violations(tables).filter(col("violations") > 0).collect()
        )
        for violation in violations:
            logger.warning("Refresh refused: %s breaks %s on %s in %d rows", *violation)
        tables[QUARANTINE] = select_rejected_rows(routed)
        after = (
            store.snapshot()
            if violations
            else publish_tables(spark, tables, warehouse_dir, _PREPARTITIONED_LAYOUTS)
        )
    staged_counts = {table: row_counts.pop(table) for table in WAREHOUSE_TABLES}
    rejected_counts = {reason: count for reason, count in row_counts.items() if count}
    logger.info("Staged %s and set aside %s", staged_counts, rejected_counts)
    return Refresh(staged_counts, rejected_counts, violations, before, after)


def build_warehouse(
    spark: SparkSession,
    log_paths: str | list[str],
    employee_paths: str | list[str],
    warehouse_dir: str,
    prefix: str = EVENT_PREFIX,
) -> Refresh:
    """Run ``refresh_warehouse`` on JSON Lines log files and employee CSV files. Raises if an input is missing."""
    entries = decode_entries(read_log_lines(spark, log_paths), LOADED_FIELDS)
    return refresh_warehouse(
        entries, read_employees(spark, employee_paths), warehouse_dir, prefix
    )
