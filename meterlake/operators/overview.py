"""Warehouse-wide summary statistics and KPIs."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit

from meterlake.functions.numbers import safe_divide, rate_pct
from meterlake.operators.usage import total_tokens
from meterlake.schemas import DOUBLE, LONG, TIMESTAMP_NTZ, make_struct
from meterlake.tables import Tables

SUMMARY_SCHEMA = make_struct(
    total_users=LONG,
    total_sessions=LONG,
    total_api_requests=LONG,
    total_cost_usd=DOUBLE,
    total_input_tokens=LONG,
    total_output_tokens=LONG,
    total_tool_events=LONG,
    total_prompts=LONG,
    total_errors=LONG,
    date_range_start=TIMESTAMP_NTZ,
    date_range_end=TIMESTAMP_NTZ,
)

_ROW_COUNT_COLUMNS = {
    "api_requests": "total_api_requests",
    "tool_events": "total_tool_events",
    "user_prompts": "total_prompts",
    "api_errors": "total_errors",
}
_REQUEST_SUM_COLUMNS = ("cost_usd", "input_tokens", "output_tokens")

# Returns 0 for empty input, and null if the sum or any partial sum overflowed.
_SAFE_SUM_SQL = (
    "CASE count(*) WHEN 0 THEN 0 WHEN count({0}) THEN try_sum({0}) END AS {0}"
)


def _union_fact_measures(tables: Tables) -> DataFrame:
    """Union all fact tables, projecting each row's contribution to every count and sum."""
    measure_dfs = [
        df.selectExpr(
            "session_id",
            "timestamp",
            *[
                f"{int(counted_table == table)}L AS {name}"
                for counted_table, name in _ROW_COUNT_COLUMNS.items()
            ],
            *[
                f"zeroifnull({column if table == 'api_requests' else 0}) AS total_{column}"
                for column in _REQUEST_SUM_COLUMNS
            ],
        )
        for table, df in tables.facts().items()
    ]
    return reduce(DataFrame.union, measure_dfs)


def summary_stats(tables: Tables) -> DataFrame:
    """Return exactly one row with table row counts, request cost and token totals, and the session date range.

    Each table is read once. Token totals that overflow 64 bits are null.
    """
    sum_exprs = [
        f"zeroifnull(sum({name})) AS {name}" for name in _ROW_COUNT_COLUMNS.values()
    ]
    sum_exprs += [
        _SAFE_SUM_SQL.format(f"total_{column}") for column in _REQUEST_SUM_COLUMNS
    ]
    session_exprs = [
        f"{aggregate} FILTER (WHERE session_id <> '') AS {name}"
        for name, aggregate in {
            "total_sessions": "count(*)",
            "date_range_start": "min(started_at)",
            "date_range_end": "max(ended_at)",
        }.items()
    ]
    stats_dfs = [tables["employees"].selectExpr("count(*) AS total_users")]
    if tables.stores_sessions:
        stats_dfs += [
            _union_fact_measures(tables).selectExpr(*sum_exprs),
            tables.session_summaries().selectExpr(*session_exprs),
        ]
    else:
        time_range_exprs = [
            "min(timestamp) AS started_at",
            "max(timestamp) AS ended_at",
        ]
        session_totals = (
            _union_fact_measures(tables)
            .groupBy("session_id")
            .agg(*map(expr, sum_exprs + time_range_exprs))
        )
        stats_dfs.append(session_totals.selectExpr(*sum_exprs, *session_exprs))
    # Each column is populated in only one row, so max() merges the rows into one without a join.
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stats_dfs
    )
    return combined_df.agg(*[F.max(name).alias(name) for name in SUMMARY_SCHEMA.names])


def overview_kpis(tables: Tables) -> DataFrame:
    """Extend ``summary_stats`` with averages and the error rate. These ratios treat a zero count as one."""
    return summary_stats(tables).withColumns(
        {
            "total_tokens": total_tokens(),
            "avg_cost_per_session": safe_divide("total_cost_usd", "total_sessions"),
            "avg_cost_per_user": safe_divide("total_cost_usd", "total_users"),
            "avg_tokens_per_session": safe_divide(total_tokens(), "total_sessions"),
            "avg_sessions_per_user": safe_divide(
                greatest("total_sessions", lit(1)), "total_users"
            ),
            "error_rate": rate_pct("total_errors", "total_api_requests"),
        }
    )
