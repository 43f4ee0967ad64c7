"""Tests for exports, read back without Spark as an external consumer would."""

import csv
import io
import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from meterlake import open_tables
from meterlake.operators.skew import MIN_HOT_ROWS_SETTING
from meterlake.plans import exports
from meterlake.plans.adhoc import run_sql
from meterlake.queries.exports import export_log_batches
from meterlake.schemas import (
    EMPLOYEES_SCHEMA,
    EVENT_SCHEMA,
    LOG_BATCH_SCHEMA,
    WAREHOUSE_TABLES,
)
from meterlake.sources.parquet import read_table
from meterlake.sources.store import CSV, JSON_LINES, TEXT_LINES, TableStore
from tests.building import employee, make_df, read_rows
from tests.by_hand import group_rows
from tests.comparing import assert_rows


def read_part_files(snapshot, table: str) -> list[str]:
    return [
        file.read_bytes().decode()
        for path in snapshot.paths(table)
        for file in sorted(Path(path).glob("part-*"))
    ]


def read_json_lines(snapshot, table: str) -> list[dict]:
    lines = [
        line
        for text in read_part_files(snapshot, table)
        for line in text.split("\n")
        if line
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def read_timestamped_events(data_dir: str) -> list[tuple[dict, int]]:
    events = []
    for row in read_rows(data_dir, "raw_events"):
        try:
            timestamp = datetime.strptime(
                (row["attributes"] or {}).get("event.timestamp") or "",
                "%Y-%m-%dT%H:%M:%S.%fZ",
            )
        except ValueError:
            continue
        events.append(
            (row, (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1))
        )
    return events


def test_csv_export_preserves_special_characters_and_overwrites_on_rerun(spark, out):
    values = [
        "",
        " padded\t",
        'a "b", c',
        '"',
        "back\\slash\\",
        "a\nb",
        "a\r\nb",
        "a\rb",
    ]
    values += ["#hash", "null", "Zoë \U0001f600"]
    employees = [employee(value, full_name=value, location=value) for value in values]
    exports.export_employees(make_df(spark, "employees", [employee("old")]), out)
    snapshot = exports.export_employees(
        make_df(spark, "employees", employees).repartition(3), out
    )

    contents = read_part_files(snapshot, "employees")
    assert all(
        text.startswith(",".join(EMPLOYEES_SCHEMA.names) + "\n") for text in contents
    )
    records = [
        record.values()
        for text in contents
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert_rows(records, [row.values() for row in employees])
    assert_rows(
        snapshot.read("employees").fillna(""), [row.values() for row in employees]
    )


def test_json_export_keeps_all_keys_and_writes_non_finite_numbers_as_null(spark, out):
    df = spark.sql("""
        SELECT double('nan') AS `a.b`, float('inf') AS up, 1.5D AS fine, string(NULL) AS nothing,
               array(double('-inf'), 2D) AS list, map('k', named_struct('x', double('nan'))) AS nested,
               TIMESTAMP_NTZ '2026-03-08 02:30:00.000001' AS time
        """)
    snapshot = exports.export_records(spark, {"odd": df}, out)
    scalar_fields = {
        "a.b": None,
        "up": None,
        "fine": 1.5,
        "nothing": None,
        "time": "2026-03-08T02:30:00.000001",
    }
    assert read_json_lines(snapshot, "odd") == [
        scalar_fields | {"list": [None, 2.0], "nested": {"k": {"x": None}}}
    ]
    assert snapshot.read("odd").first().time == datetime(2026, 3, 8, 2, 30, 0, 1)


def test_log_batches_contain_full_events_and_are_independent_of_partitioning(
    spark, awkward_dir, out, configure
):
    events_df = read_table(spark, awkward_dir, "raw_events")
    batches = read_json_lines(exports.export_log_batches(events_df, out), "log_lines")

    def serialize(value) -> str:
        return json.dumps(value, sort_keys=True)

    assert all(list(batch) == LOG_BATCH_SCHEMA.names for batch in batches)
    entries = [
        (e["id"], e["timestamp"], serialize(json.loads(e["message"])))
        for b in batches
        for e in b["logEvents"]
    ]
    expected = [
        (row["event_id"], ms, serialize({k: row[k] for k in EVENT_SCHEMA.names}))
        for row, ms in read_timestamped_events(awkward_dir)
    ]
    assert Counter(entries) == Counter(expected)

    configure(
        {
            MIN_HOT_ROWS_SETTING: 1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    repartitioned_batches = read_json_lines(
        exports.export_log_batches(events_df.repartition(5), out), "log_lines"
    )
    assert Counter(map(serialize, repartitioned_batches)) == Counter(
        map(serialize, batches)
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_exported_batches_have_up_to_ten_events_in_time_order(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = export_log_batches(spark, data_dir).collect()
    expected = [
        (
            row["event_id"],
            ms,
            row["body"],
            row["attributes"].get("session.id"),
            len(row["attributes"]),
        )
        for row, ms in read_timestamped_events(data_dir)
    ]
    assert_rows([row[:5] for row in rows], expected)
    for batch in group_rows(
        sorted(rows, key=lambda row: row.position), lambda row: row.batch_id
    ).values():
        timestamps = [row.epoch_ms for row in batch]
        assert [row.position for row in batch] == list(range(len(batch))) and len(
            batch
        ) <= 10
        assert timestamps == sorted(timestamps)
        assert {row.batch_date for row in batch} == {
            datetime.fromtimestamp(timestamps[0] // 1000, UTC).date()
        }


def test_run_sql_exposes_all_warehouse_tables_and_binds_parameters(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    counts_df = run_sql(
        spark,
        tables,
        " UNION ALL ".join(f"SELECT count(*) FROM {name}" for name in WAREHOUSE_TABLES),
    )
    assert_rows(counts_df, [(tables[name].count(),) for name in WAREHOUSE_TABLES])
    status_query = "SELECT count(*) FROM api_errors WHERE status_code = :status"
    assert run_sql(spark, tables, status_query, {"status": "429"}).first()[0] > 0
    # Simulate a SQL injection attempt.
    assert (
        run_sql(spark, tables, status_query, {"status": "429' OR '1' = '1"}).first()[0]
        == 0
    )


@pytest.mark.parametrize(
    "layout", [JSON_LINES, CSV, TEXT_LINES], ids=lambda layout: layout.format
)
def test_rerun_replaces_export_and_preserves_snapshots_and_unmanaged_files(
    spark, out, layout
):
    store, old_df, new_df = TableStore(spark, out), *(
        make_df(spark, "value string", [(value,)] * 3) for value in ("old", "new")
    )
    store.export({"rows": old_df, "dropped": old_df}, layout)
    # Simulate a run interrupted right after its commit.
    store.publish_result({"rows": old_df}, layout)
    unmanaged_file = Path(out, "rows", "_notes.txt")
    unmanaged_file.write_text("not ours")

    assert list(store.export({"rows": new_df}, layout)) == ["rows"]
    assert_rows(
        spark.read.load(f"{out}/rows", layout.format, header=True).select("value"),
        new_df,
    )
    assert unmanaged_file.exists() and not list(Path(out, "dropped").iterdir())
    assert_rows(store.snapshot(1).read("dropped"), old_df)


def test_export_rejects_directory_containing_other_tables(spark, out):
    TableStore(spark, out).publish({"precious": spark.range(1)})
    with pytest.raises(ValueError, match="folder of its own"):
        exports.export_records(spark, {"result": spark.range(1)}, out)


def test_run_sql_preserves_existing_temp_views(spark, empty_dir):
    spark.range(7).createTempView("sessions")
    try:
        sql = "WITH own AS (SELECT count(*) + :more AS n FROM sessions) SELECT n FROM own; "
        assert_rows(
            run_sql(spark, open_tables(spark, empty_dir), sql, {"more": 1}), [(1,)]
        )
        assert spark.table("sessions").count() == 7
    finally:
        spark.catalog.dropTempView("sessions")
