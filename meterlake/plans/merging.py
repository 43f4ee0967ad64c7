"""Incremental append and upsert helpers shared by the batch and streaming jobs.

Each reads and rewrites only the affected partitions. ``rows`` is read more than once, so it should be materialized.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from meterlake.operators.facts import number_rows
from meterlake.operators.sessions import summarise_facts
from meterlake.plans.layouts import LAYOUTS, with_partition_column
from meterlake.schemas import FACT_TABLES
from meterlake.sources.store import Draft, TableLayout, collect_partitions

# Index of a short time bucket, used as the sort key of tables queried by time. Parquet statistics on it enable file
# and page skipping; Spark does not use those statistics for timestamps without a time zone.
SLOT = "slot"

_SLOTS_PER_SPAN = 16
_MAX_RANGES = 32


def build_slot_range_filter(rows: DataFrame) -> Column:
    """Build a predicate that covers every ``SLOT`` in ``rows`` with a few ranges, excluding the largest gaps."""
    slot = col(SLOT)
    spans = (
        rows.groupBy(floor(slot / _SLOTS_PER_SPAN))
        .agg(F.min(slot), F.max(slot))
        .collect()
    )
    spans = sorted(
        (min_slot, max_slot) for _, min_slot, max_slot in spans if min_slot is not None
    )
    split_indices = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )[: _MAX_RANGES - 1]
    ranges = pairwise(sorted({0, *split_indices, len(spans)}))
    return reduce(
        lambda a, b: a | b,
        [slot.between(spans[i][0], spans[j - 1][1]) for i, j in ranges],
        slot.isNull(),
    )


def append_unseen(
    draft: Draft, table: str, rows: DataFrame, layout: TableLayout, keys: Sequence[str]
) -> DataFrame:
    """Append and return the rows whose keys are not already in the table.

    Rows with equal keys must share a partition, and a ``SLOT`` if present, since only those are checked for duplicates.
    """
    new_rows = rows
    if table in draft:
        existing = draft.read(
            table,
            (
                collect_partitions(rows, layout.partition_by)
                if layout.partition_by
                else None
            ),
        )
        existing = (
            existing.filter(build_slot_range_filter(rows))
            if SLOT in rows.columns
            else existing
        )
        # Semi-join against the incoming keys first to avoid shuffling the existing keys when the batch is small.
        new_rows = rows.join(
            existing.join(rows, list(keys), "left_semi"), list(keys), "left_anti"
        )
    draft.append(table, new_rows, layout)
    return new_rows


def assign_row_ids(draft: Draft, df: DataFrame) -> DataFrame:
    """Assign ids with ``number_rows``, continuing from the last id. Existing ids are scanned only on first use."""
    if draft.marks.last_id is None:
        max_ids = [
            draft.read(table).agg(F.max("id")).first()[0] or 0
            for table in FACT_TABLES
            if table in draft
        ]
        draft.marks.last_id = max([0, *max_ids])
    df_with_ids, draft.marks.last_id = number_rows(df, draft.marks.last_id)
    return df_with_ids


def upsert(
    draft: Draft,
    table: str,
    rows: DataFrame,
    layout: TableLayout,
    keys: Sequence[str],
    keep: Column | None = None,
) -> None:
    """Upsert ``rows`` into the table, matching on ``keys`` with null-safe equality.

    The keys must determine a row's partition. An incoming row that fails ``keep`` only deletes its existing match.
    """
    partitions = collect_partitions(rows, layout.partition_by)
    new_keys = rows.select([col(key).alias(f"new_{key}") for key in keys])
    join_cond = [col(key).eqNullSafe(col(f"new_{key}")) for key in keys]
    unchanged = draft.read_like(table, rows, partitions).join(
        new_keys, join_cond, "left_anti"
    )
    draft.replace_partitions(
        table,
        unchanged.unionByName(rows if keep is None else rows.filter(keep)),
        layout,
        partitions,
    )


def merge_session_summaries(draft: Draft, summaries: DataFrame) -> None:
    """Upsert per-session summaries of new events into the sessions table without reading it (merge-on-read).

    Summaries can be combined in any order, so they are appended as is. ``Tables`` merges them into one row per session.
    """
    draft.append(
        "sessions", with_partition_column("sessions", summaries), LAYOUTS["sessions"]
    )


def merge_facts_into_sessions(draft: Draft, new_facts: Iterable[DataFrame]) -> None:
    """Merge newly appended fact rows into the sessions table, if it exists."""
    if "sessions" in draft:
        merge_session_summaries(draft, summarise_facts(new_facts))
