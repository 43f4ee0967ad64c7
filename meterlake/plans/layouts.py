"""Partitioning and sort order of the warehouse tables.

Fact tables are partitioned by date and sorted by user, so filters on either skip most files. Sessions are partitioned
by start date. A merge only appends the summaries of its new events, so a session may be stored as several partial
summaries, which are combined on read and merged into one row by compaction.
"""

from pyspark.sql import DataFrame

from meterlake.functions.times import utc_date
from meterlake.operators.sessions import combine_summaries
from meterlake.schemas import FACT_TABLES
from meterlake.sources.store import PARQUET, TableLayout

QUARANTINE = "quarantine"

LAYOUTS = {
    "employees": PARQUET,
    "sessions": TableLayout(partition_by="start_date", sort_by=("session_id",)),
    **dict.fromkeys(
        FACT_TABLES,
        TableLayout(partition_by="event_date", sort_by=("user_email", "timestamp")),
    ),
    QUARANTINE: TableLayout(partition_by="logged_month"),
}


def with_partition_column(table: str, df: DataFrame) -> DataFrame:
    """Add the column by which a warehouse table is partitioned."""
    if table == "sessions":
        return df.withColumn("start_date", utc_date("started_at"))
    if table in FACT_TABLES:
        return df.withColumn("event_date", utc_date("timestamp"))
    return df


def _merge_session_summaries(parts: DataFrame) -> DataFrame:
    return with_partition_column("sessions", combine_summaries(parts))


# Per-table functions that merge the rows rewritten together during compaction.
MERGE_FUNCTIONS = {"sessions": _merge_session_summaries}
