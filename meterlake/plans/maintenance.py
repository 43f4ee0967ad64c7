"""Warehouse maintenance: small-file compaction and user erasure. Each job is one transaction and safe to rerun."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from meterlake.functions.numbers import total
from meterlake.functions.times import utc_date
from meterlake.operators.sessions import summarise_facts
from meterlake.operators.skew import join_lookup
from meterlake.plans.layouts import MERGE_FUNCTIONS, LAYOUTS, with_partition_column
from meterlake.schemas import FACT_TABLES, TABLE_SCHEMAS
from meterlake.session import run_concurrently
from meterlake.sources.scratch import materialize, staged
from meterlake.sources.store import (
    GRACE_SECONDS,
    Draft,
    Snapshot,
    TableStore,
    partition_label,
    collect_partitions,
)
from meterlake.tables import Tables

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20

# The column summed in each fact table as a control total, to verify that compaction preserved the data.
_CHECKSUM_COLUMNS = {
    "api_requests": "cost_usd",
    "tool_events": "duration_ms",
    "user_prompts": "prompt_length",
    "api_errors": "duration_ms",
}


@dataclass(frozen=True)
class CompactionResult:
    """The snapshot published by compaction, and each table's pre-compaction file statistics per partition."""

    after: Snapshot
    inventories: dict[str, DataFrame]

    def report(self) -> DataFrame:
        """Return file counts before and after, and control totals from the compacted data, per fact table and day."""
        return reduce(DataFrame.union, map(self._report_on, FACT_TABLES))

    def _report_on(self, table: str) -> DataFrame:
        files_after = (
            self.after.files(table)
            .groupBy("partition")
            .agg(count("*").alias("files_after"))
        )
        totals = (
            self.after.read(table)
            .groupBy(col("event_date").alias("partition"))
            .agg(
                count("*").alias("row_count"),
                F.min("id").alias("min_id"),
                F.max("id").alias("max_id"),
                count_distinct("session_id").alias("session_count"),
                sum(
                    count_if(isnull(name)) for name in TABLE_SCHEMAS[table].names
                ).alias("null_count"),
                total(col(_CHECKSUM_COLUMNS[table]).cast("double")).alias("value_sum"),
            )
        )
        daily_stats = (
            self.inventories[table]
            .join(files_after, "partition", "left")
            .join(totals, "partition", "left")
        )
        return daily_stats.select(
            lit(table).alias("table_name"),
            col("partition").alias("event_date"),
            *[
                "append_count",
                "files_before",
                "bytes_before",
                "files_after",
                "rewritten",
                *totals.columns[1:],
            ],
        )


def _compact_table(draft: Draft, table: str, target_bytes: int) -> DataFrame:
    """Rewrite partitions that exceed their target file count, and return the pre-compaction file statistics."""
    layout = draft.layout(table)
    max_files = ceil(col("bytes_before") / target_bytes)
    partition_stats = (
        draft.files(table)
        .groupBy("partition")
        .agg(
            count_distinct("load").alias("append_count"),
            count("*").alias("files_before"),
            F.sum("bytes").alias("bytes_before"),
        )
    )
    inventory = materialize(
        partition_stats.withColumn("rewritten", col("files_before") > max_files)
    )
    if file_limits := dict(
        inventory.filter("rewritten")
        .select(partition_label("partition"), max_files)
        .collect()
    ):
        df = draft.read(table, file_limits)
        df = MERGE_FUNCTIONS[table](df) if table in MERGE_FUNCTIONS else df
        # Hash each partition's rows into one bucket per target file. Each bucket is written by a single task.
        bucket_counts = map_from_arrays(
            lit(list(file_limits)), lit(list(file_limits.values()))
        )
        scalar_columns = [name for name, dtype in df.dtypes if "<" not in dtype]
        bucket = pmod(
            xxhash64(*scalar_columns),
            bucket_counts[partition_label(layout.partition_by)],
        )
        draft.replace_partitions(
            table,
            df.repartition(layout.partition_by, bucket),
            layout,
            file_limits,
            regroup=False,
        )
    return inventory


def compact_warehouse(
    spark: SparkSession,
    warehouse_dir: str,
    target_bytes: int = TARGET_FILE_BYTES,
    grace_seconds: float = GRACE_SECONDS,
) -> CompactionResult:
    """Compact each partition with more than ``ceil(size / target_bytes)`` files into at most that many.

    Fact rows are unchanged, and other partitions keep their files. A session's partial summaries are merged into one
    row when rewritten together. Superseded directories are cleaned up by ``TableStore.free_replaced``;
    ``superseded_paths`` lists those that remain.
    """
    if target_bytes < 1:
        raise ValueError("The target size must be positive")
    store = TableStore(spark, warehouse_dir)
    with store.transaction() as draft:
        tables = [table for table in draft if draft.layout(table).partition_by]
        inventories = run_concurrently(
            spark,
            [partial(_compact_table, draft, table, target_bytes) for table in tables],
        )
    store.free_replaced(grace_seconds)
    return CompactionResult(
        store.snapshot(draft.version), dict(zip(tables, inventories, strict=True))
    )


@dataclass(frozen=True)
class ErasureResult:
    """The post-erasure snapshot, erased row counts per session, and superseded directories pending deletion."""

    after: Snapshot
    losses: DataFrame
    left_on_disk: list[str]

    def report(self) -> DataFrame:
        """Return each original session's current state and its ``change``: 'unchanged', 'updated' or 'deleted'."""
        sessions = Tables.of_snapshot(self.after)["sessions"]
        change = when(isnull("rows_erased"), "unchanged").when(
            isnull("event_count"), "deleted"
        )
        return sessions.join(self.losses, "session_id", "full").select(
            "session_id",
            change.otherwise("updated").alias("change"),
            zeroifnull("rows_erased").alias("rows_erased"),
            *sessions.drop("session_id").columns,
        )


def _count_user_rows(snapshot: Snapshot, people: DataFrame) -> DataFrame:
    """Count the given users' rows per fact table, day and session. Aggregates before the join to avoid user skew."""
    keys = "event_date", "session_id", "user_email"
    df = reduce(
        DataFrame.union,
        [
            snapshot.read(name).selectExpr(f"'{name}' AS name", *keys)
            for name in FACT_TABLES
        ],
    )
    return (
        df.groupBy(df.columns)
        .count()
        .join(people, "user_email", "left_semi")
        .drop("user_email")
    )


def _delete_user_facts(
    draft: Draft, table: str, people: DataFrame, traces: DataFrame
) -> None:
    if affected_dates := collect_partitions(
        traces.filter(col("name") == table), "event_date"
    ):
        erasure_flags = people.withColumn("is_erased", lit(True))
        flagged_facts = join_lookup(
            draft.read(table, affected_dates),
            erasure_flags,
            ["user_email"],
            "id",
            "left",
        )
        retained_facts = flagged_facts.filter(isnull("is_erased")).select(
            draft.read(table, ()).columns
        )
        draft.replace_partitions(table, retained_facts, LAYOUTS[table], affected_dates)


def _recompute_sessions(draft: Draft, affected_sessions: DataFrame) -> None:
    """Recompute the affected sessions from the remaining facts in the date partitions they spanned."""
    summaries = draft.read("sessions").join(
        affected_sessions, "session_id", "left_semi"
    )
    if start_dates := collect_partitions(summaries, "start_date"):
        dates_df = summaries.select(
            explode(sequence(utc_date("started_at"), utc_date("ended_at"))).alias("day")
        )
        event_dates = collect_partitions(dates_df, "day")
        new_summaries = summarise_facts(
            [draft.read(table, event_dates) for table in FACT_TABLES]
        )
        recomputed = with_partition_column(
            "sessions", new_summaries.join(affected_sessions, "session_id", "left_semi")
        )
        unaffected = draft.read("sessions", start_dates).join(
            affected_sessions, "session_id", "left_anti"
        )
        sessions = MERGE_FUNCTIONS["sessions"](unaffected).unionByName(recomputed)
        draft.replace_partitions("sessions", sessions, LAYOUTS["sessions"], start_dates)


def erase_users(emails: DataFrame, warehouse_dir: str) -> ErasureResult:
    """Delete the users in a single-column DataFrame of emails from all six tables, and recompute their sessions.

    Unaffected partitions keep their files. Superseded directories written by this application are deleted immediately.
    The library never deletes those from earlier runs: erasure is complete only once the caller has removed the paths
    in ``left_on_disk``. The quarantine table holds raw text and is not scanned.
    """
    spark = emails.sparkSession
    store = TableStore(spark, warehouse_dir)
    with staged(emails.toDF("user_email").distinct()) as users:
        join_cond = col("email") == col("user_email")
        with store.transaction() as draft, staged(
            _count_user_rows(draft, users)
        ) as counts:
            by_session = counts.filter(col("session_id") != "").groupBy("session_id")
            erased_counts = materialize(
                by_session.agg(F.sum("count").alias("rows_erased"))
            )
            run_concurrently(
                spark,
                [
                    partial(_delete_user_facts, draft, table, users, counts)
                    for table in FACT_TABLES
                ],
            )
            if "sessions" in draft:
                _recompute_sessions(draft, erased_counts)
            employees = draft.read("employees")
            if not employees.join(users, join_cond, "left_semi").isEmpty():
                draft.replace(
                    "employees",
                    employees.join(users, join_cond, "left_anti"),
                    LAYOUTS["employees"],
                )
        after = store.snapshot(draft.version)
        if not (
            _count_user_rows(after, users).isEmpty()
            and after.read("employees").join(users, join_cond).isEmpty()
        ):
            raise RuntimeError(
                f"Version {after.version} of {warehouse_dir} still has rows of the erased people"
            )
    store.free_replaced(grace_seconds=0)
    if superseded_paths := store.superseded_paths():
        logger.warning(
            "%d replaced folders of earlier runs may hold erased rows; delete them",
            len(superseded_paths),
        )
    return ErasureResult(after, erased_counts, superseded_paths)
