"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from meterlake import open_tables
from meterlake.operators.facts import route_events
from meterlake.operators.sessions import employee_sessions
from meterlake.plans.warehouse import import_tables
from meterlake.queries import (
    activity,
    costs,
    deliveries,
    errors,
    forecasts,
    loads,
    sessions,
    tools,
    users,
)
from meterlake.sources.parquet import read_table


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_metric_prunes_unused_columns(spark, sample_dir, plan):
    schemas = re.findall(
        r"ReadSchema: struct<(.*?)>", plan(costs.cost_by_practice(spark, sample_dir))
    )
    assert sorted(schemas) == [
        "email:string,practice:string",
        "user_email:string,cost_usd:double",
    ]


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (tools.tool_usage_by_practice, "event_type,result"),
        (tools.tool_success_rates, "event_type,result"),
        (tools.tool_durations, "event_type,result"),
        (tools.tool_efficiency, "event_type,result"),
        (tools.fastest_tools, "event_type,result"),
        (loads.tool_decisions, "body,assistant.tool_decision"),
        (loads.tool_results, "body,assistant.tool_result"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan, query, pushed):
    assert f"EqualTo({pushed})" in plan(query(spark, sample_dir))


def test_overview_scans_each_table_once(spark, sample_dir, plan):
    plan_text = plan(costs.overview_kpis(spark, sample_dir))
    assert (
        plan_text.count("FileScan"),
        plan_text.count("Exchange hashpartitioning"),
    ) == (5, 1)


def test_date_filter_prunes_warehouse_partitions(spark, awkward_dir, out, plan):
    warehouse = import_tables(
        spark, open_tables(spark, awkward_dir), out, ["api_errors"]
    )
    plan_text = plan(warehouse.read("api_errors").where("event_date = '2026-03-01'"))
    assert re.search(
        r"PartitionFilters: \[[^\]]*event_date#\d+ = 2026-03-01", plan_text
    )


def test_each_line_and_each_message_is_parsed_once(spark, sample_dir, plan):
    first_fields = re.findall(
        r"from_json\(StructField\(([a-zA-Z]+)",
        plan(deliveries.unnest_events(spark, sample_dir)),
    )
    # One from_json each for line, entry and message. Calls whose schema starts with the end marker
    # run only on malformed input.
    assert sorted(name for name in first_fields if name != "end") == [
        "body",
        "id",
        "messageType",
    ]


def test_route_events_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, plan
):
    generated_code = plan(
        route_events(read_table(spark, sample_dir, "raw_events")), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 4000


@pytest.mark.parametrize(
    "query",
    [
        costs.cost_attribution_cube,
        costs.overview_kpis,
        activity.activity_heatmap,
        errors.error_share,
        errors.error_recovery,
        forecasts.forecast_costs_by_user,
        forecasts.robust_cost_trend,
        sessions.prompt_turn_costs,
        tools.tool_call_outcomes,
        users.user_activity,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_python_udfs_cartesian_products_or_unpartitioned_windows(
    spark, sample_dir, plan, query
):
    plan_text = plan(query(spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan_text)
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan_text
    )


def test_per_user_forecasts_need_one_shuffle_after_daily_aggregation(
    spark, sample_dir, plan
):
    assert (
        plan(forecasts.forecast_costs_by_user(spark, sample_dir)).count("Exchange") == 2
    )


def test_employee_sessions_uses_skew_join_when_employees_cannot_be_broadcast(
    spark, configure, plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    sessions_df = spark.range(60_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS session_id",
        "string(if(id % 3 = 0, 0, id)) AS user_email",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(0, 0, 0, id) AS started_at",
        "started_at AS ended_at",
    )
    employees_df = spark.range(60_000).selectExpr(
        "string(id) AS email", "'p' AS practice", "'l' AS level", "'x' AS location"
    )
    joined_df = employee_sessions(sessions_df, employees_df)
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan(joined_df)
