"""Aggregate events into sessions by session id, with no inactivity timeout.

A *summary* is a session row whose cost is not yet rounded. Partial summaries of a session can be merged in any order.
The same merge logic builds the table, incorporates late events and applies streaming updates. It also lets each task
pre-aggregate its part of a very large session before the shuffle.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, expr, struct

from meterlake.functions.numbers import COST_DECIMALS
from meterlake.functions.times import seconds_between
from meterlake.operators.skew import join_lookup

_REQUEST_TOTALS = {
    "total_cost_usd": "cost_usd",
    "total_input_tokens": "input_tokens",
    "total_output_tokens": "output_tokens",
}

# A token total that overflows 64 bits is null and stays null in later merges, so one outlier cannot fail every load.
_TOKEN_SUM_SQL = "if(count({0}) = count(*), try_sum({0}), NULL)"
_SUMMARY_MERGE_SQL = {
    "started_at": "min({0})",
    "ended_at": "max({0})",
    "event_count": "sum({0})",
    "total_cost_usd": "sum({0})",
    "total_input_tokens": _TOKEN_SUM_SQL,
    "total_output_tokens": _TOKEN_SUM_SQL,
}


def to_session_summaries(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert each fact row to a single-event session summary, appending any extra SQL expressions as columns."""
    return df.selectExpr(
        "session_id",
        "user_email",
        "timestamp AS started_at",
        "timestamp AS ended_at",
        "1L AS event_count",
        *[
            f"zeroifnull({column if column in df.columns else 0}) AS {name}"
            for name, column in _REQUEST_TOTALS.items()
        ],
        *extra_exprs,
    )


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge summaries, excluding the session owner."""
    return [
        expr(f"{template.format(name)} AS {name}")
        for name, template in _SUMMARY_MERGE_SQL.items()
    ]


def single_event_summaries(facts: Iterable[DataFrame]) -> DataFrame:
    """Apply ``to_session_summaries`` to all fact rows with a non-empty session id. Supports streaming input."""
    return reduce(
        DataFrame.unionByName,
        [to_session_summaries(df.filter("session_id <> ''")) for df in facts],
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one per session. The owner is the latest event's user; ties resolve to the greatest email."""
    aggregates = summary_aggregates()
    # Selecting the owner requires a sort-based aggregate, so pre-aggregate with a much faster hash aggregate first.
    user_summaries = summaries.groupBy("session_id", "user_email").agg(*aggregates)
    owner = F.max(struct("ended_at", "user_email"))["user_email"]
    return user_summaries.groupBy("session_id").agg(
        owner.alias("user_email"), *aggregates
    )


def summarise_facts(facts: Iterable[DataFrame]) -> DataFrame:
    """Build one summary per non-empty session id in the fact tables."""
    return combine_summaries(single_event_summaries(facts))


def filter_owned_sessions(summaries: DataFrame) -> DataFrame:
    """Drop sessions whose latest event has a null user, which can only come from unvalidated events."""
    return summaries.filter(col("user_email").isNotNull())


def finalise_sessions(summaries: DataFrame) -> DataFrame:
    """Convert summaries to the reader-facing sessions table, rounding the cost to six decimal places."""
    return summaries.drop("start_date").withColumn(
        "total_cost_usd", bround("total_cost_usd", COST_DECIMALS)
    )


def duration_seconds() -> Column:
    """Return the session duration in whole seconds, rounded half up."""
    return F.round(seconds_between("started_at", "ended_at")).cast("long")


def employee_sessions(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Return employee-owned sessions with ``duration_seconds`` and the owner's practice, level and location."""
    employee_columns = ("practice", "level", "location")
    employee_lookup = employees.select(
        col("email").alias("user_email"), *employee_columns
    )
    joined_df = join_lookup(sessions, employee_lookup, ["user_email"], "session_id")
    return joined_df.select(
        *sessions.columns,
        *employee_columns,
        duration_seconds().alias("duration_seconds"),
    )


def session_stats(sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Return ``employee_sessions`` sorted by start time."""
    return employee_sessions(sessions, employees).orderBy("started_at", "session_id")
