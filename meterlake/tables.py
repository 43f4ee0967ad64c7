"""Storage-independent access to the six tables used by all analytics."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.times import utc_date
from meterlake.operators.sessions import (
    combine_summaries,
    finalise_sessions,
    summarise_facts,
)
from meterlake.operators.usage import request_usage
from meterlake.schemas import FACT_TABLES
from meterlake.sources.parquet import read_table
from meterlake.sources.store import Snapshot, TableStore


class Tables:
    """The employee directory, the four fact tables and the sessions table, loaded lazily by name."""

    def __init__(
        self, read: Callable[[str], DataFrame], *, stores_sessions: bool = False
    ):
        self._read = cache(read)
        self.stores_sessions = stores_sessions

    @classmethod
    def of_frames(cls, dataframes: Mapping[str, DataFrame]) -> "Tables":
        """Wrap DataFrames that the caller has read or filtered. Sessions are derived from the fact tables."""
        return cls(dataframes.__getitem__)

    @classmethod
    def of_snapshot(
        cls, snapshot: Snapshot, since: date = date.min, until: date = date.max
    ) -> "Tables":
        """Open a warehouse snapshot. With a date range, read only those days' events and derive sessions from them."""

        def load_table(name: str) -> DataFrame:
            if name in FACT_TABLES and not is_full_range:
                partitions = {
                    day
                    for day in snapshot.partitions(name)
                    if f"{since}" <= day <= f"{until}"
                }
                return snapshot.read(name, partitions)
            df = snapshot.read(name)
            return (
                combine_summaries(df)
                if name == "sessions" and snapshot.load_count(name) > 1
                else df
            )

        is_full_range = (since, until) == (date.min, date.max)
        return cls(load_table, stores_sessions=is_full_range and "sessions" in snapshot)

    def __getitem__(self, name: str) -> DataFrame:
        return (
            finalise_sessions(self.session_summaries())
            if name == "sessions"
            else self._read(name)
        )

    def facts(self) -> dict[str, DataFrame]:
        """Return the four fact tables, keyed by name."""
        return {name: self[name] for name in FACT_TABLES}

    def usage(self) -> DataFrame:
        """Return the requests in the schema expected by the cost and activity metrics."""
        return request_usage(self["api_requests"])

    def session_summaries(self) -> DataFrame:
        """Return the sessions in their storage format: unrounded, so that later events can be merged in."""
        return (
            self._read("sessions")
            if self.stores_sessions
            else summarise_facts(self.facts().values())
        )


def open_tables(
    spark: SparkSession, path: str, since: date = date.min, until: date = date.max
) -> Tables:
    """Open the latest version of a warehouse, or a plain folder of ``<table>.parquet`` files.

    ``since`` and ``until`` filter events to an inclusive date range. In a warehouse, partitions outside the range are
    pruned before file listing.
    """
    snapshot = TableStore(spark, path).snapshot()
    if snapshot.version:
        return Tables.of_snapshot(snapshot, since, until)

    def load_table(name: str) -> DataFrame:
        df = read_table(spark, path, name)
        needs_date_filter = name in FACT_TABLES and (since, until) != (
            date.min,
            date.max,
        )
        return (
            df.filter(utc_date("timestamp").between(f"{since}", f"{until}"))
            if needs_date_filter
            else df
        )

    return Tables(load_table)
