"""Queries for tool usage, success rates and latency."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import sketches, timelines, tools
from meterlake.plans.training import score_tool_failures
from meterlake.sources.scratch import new_scratch_path
from meterlake.tables import open_tables


def _load_tool_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tools.aggregate_tool_totals(open_tables(spark, data_dir)["tool_events"])


def _load_tool_result_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return tools.aggregate_tool_totals(
        open_tables(spark, data_dir)["tool_events"].filter(tools.is_result())
    )


def tool_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decision and result events per tool."""
    return tools.tool_popularity(_load_tool_totals(spark, data_dir))


TOOL_POPULARITY_SQL = """
SELECT tool_name, count(*) AS total_events, count(*) FILTER (event_type = 'decision') AS decisions,
       count(*) FILTER (event_type = 'decision' AND decision = 'accept') AS accepted,
       count(*) FILTER (event_type = 'decision' AND decision = 'reject') AS rejected,
       count(*) FILTER (event_type = 'result') AS results,
       count(*) FILTER (event_type = 'result' AND success) AS successes
FROM tool_events GROUP BY tool_name ORDER BY total_events DESC, tool_name
"""


def tool_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts, acceptance rate and success rate per tool."""
    return tools.tool_overview(_load_tool_totals(spark, data_dir))


TOOL_OVERVIEW_SQL = f"""
SELECT *, round_even(100 * accepted / greatest(1, decisions), 1) AS acceptance_rate,
       round_even(100 * successes / greatest(1, results), 1) AS success_rate
FROM ({TOOL_POPULARITY_SQL}) ORDER BY total_events DESC, tool_name
"""


def top_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 tools by event count."""
    return tools.top_tools(_load_tool_totals(spark, data_dir))


TOP_TOOLS_SQL = f"{TOOL_OVERVIEW_SQL} LIMIT 15"


def tool_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success rate per tool, lowest first."""
    return tools.tool_success_rates(_load_tool_result_totals(spark, data_dir))


TOOL_SUCCESS_RATES_SQL = """
SELECT tool_name, count(*) AS total_results, count(*) FILTER (success) AS successes,
       ((2000 * successes + total_results) // (2 * total_results)) / 10 AS success_rate
FROM tool_events WHERE event_type = 'result' GROUP BY tool_name ORDER BY success_rate, tool_name
"""


def tool_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average and maximum duration per tool, slowest first."""
    return tools.tool_durations(_load_tool_result_totals(spark, data_dir))


TOOL_DURATIONS_SQL = """
SELECT tool_name, count(*) AS executions, avg(duration_ms) AS avg_duration_ms, max(duration_ms) AS max_duration_ms
FROM tool_events WHERE event_type = 'result' AND duration_ms IS NOT NULL
GROUP BY tool_name ORDER BY avg_duration_ms DESC, tool_name
"""


def tool_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tool by success rate and average duration."""
    return tools.tool_efficiency(_load_tool_result_totals(spark, data_dir))


TOOL_EFFICIENCY_SQL = f"""
WITH runs AS (
    SELECT tool_name, coalesce(executions, 0) AS executions, coalesce(avg_duration_ms, 0) AS avg_duration_ms,
           coalesce(max_duration_ms, 0) AS max_duration_ms, total_results, successes, success_rate
    FROM ({TOOL_SUCCESS_RATES_SQL}) LEFT JOIN ({TOOL_DURATIONS_SQL}) USING (tool_name))
SELECT *, if(max(avg_duration_ms) OVER () > 0,
             round_even(success_rate * (1 - avg_duration_ms / max(avg_duration_ms) OVER ()), 1),
             success_rate) AS efficiency_score
FROM runs ORDER BY efficiency_score DESC, tool_name
"""


def fastest_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 tools with the lowest average duration."""
    return tools.fastest_tools(_load_tool_result_totals(spark, data_dir))


FASTEST_TOOLS_SQL = f"""
SELECT * FROM ({TOOL_EFFICIENCY_SQL}) WHERE avg_duration_ms > 0 ORDER BY avg_duration_ms, tool_name LIMIT 15
"""


def tool_usage_by_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count executions by tool and practice."""
    tables = open_tables(spark, data_dir)
    return tools.tool_usage_by_practice(tables["tool_events"], tables["employees"])


TOOL_USAGE_BY_PRACTICE_SQL = """
SELECT tool_name, practice, count(*) AS usage_count FROM tool_events JOIN employees ON user_email = email
WHERE event_type = 'result' GROUP BY 1, 2 ORDER BY usage_count DESC, tool_name, practice
"""


def decision_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tool decision events by source and decision."""
    return tools.decision_sources(open_tables(spark, data_dir)["tool_events"])


DECISION_SOURCES_SQL = """
SELECT decision_source, decision, count(*) AS count FROM tool_events WHERE event_type = 'decision'
GROUP BY 1, 2 ORDER BY count DESC, decision_source NULLS FIRST, decision NULLS FIRST
"""


def decision_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tool decision events by source and decision, with subtotals and a grand total."""
    return tools.decision_rollup(open_tables(spark, data_dir)["tool_events"])


DECISION_ROLLUP_SQL = """
WITH decisions AS (FROM tool_events WHERE event_type = 'decision')
SELECT 'detail' AS grain, decision_source, decision, count(*) AS count FROM decisions GROUP BY 2, 3
UNION ALL SELECT 'source', decision_source, NULL, count(*) FROM decisions GROUP BY 2
UNION ALL SELECT 'total', NULL, NULL, count(*) FROM decisions HAVING count(*) > 0
"""


def tool_call_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match tool decisions to results to find accepted calls that never finished and rejected calls that ran."""
    return timelines.tool_call_outcomes(open_tables(spark, data_dir)["tool_events"])


TOOL_CALL_OUTCOMES_SQL = """
WITH calls AS (
    SELECT *, lead(id) OVER (PARTITION BY session_id, tool_name ORDER BY timestamp, event_type, id) AS next_id
    FROM tool_events WHERE event_type IN ('decision', 'result'))
SELECT d.id AS decision_id, d.session_id, d.tool_name, d.decision, r.id AS result_id,
       (epoch_us(r.timestamp) - epoch_us(d.timestamp)) // 1000 AS wait_ms,
       CASE WHEN r.id IS NULL THEN 'no_result' WHEN r.success THEN 'succeeded' WHEN NOT r.success THEN 'failed'
            ELSE 'unknown' END AS outcome
FROM calls d LEFT JOIN (FROM tool_events WHERE event_type = 'result') r ON r.id = d.next_id
WHERE d.event_type = 'decision'
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail latency for each model and tool."""
    tables = open_tables(spark, data_dir)
    return sketches.latency_quantiles(tables["api_requests"], tables["tool_events"])


def approx_heavy_tool_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter (user, tool) pairs in tool traffic, such as runaway automation."""
    return sketches.heavy_tool_users(open_tables(spark, data_dir)["tool_events"])


def tool_failure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a failure prediction model on earlier tool executions and score the latest two weeks."""
    return score_tool_failures(
        spark,
        open_tables(spark, data_dir),
        output_dir or new_scratch_path(spark, "failure-model"),
    )
