"""Test the CLI end to end, from raw files to query results. All users and events are synthetic."""

import json
from pathlib import Path

from meterlake.cli import main
from meterlake.sources.store import TableStore
from tests.building import (
    ANN,
    BOB,
    employee,
    event,
    make_log_line,
    make_request,
    write_tables,
)
from tests.comparing import assert_rows


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert (
        "cost_by_practice            What each engineering practice spends."
        in capsys.readouterr().out
    )


def test_build_update_and_query_warehouse(spark, tmp_path, out, capsys):
    def write_file(name: str, text: str) -> str:
        (tmp_path / name).write_text(text)
        return str(tmp_path / name)

    def run_query(*command: str) -> list[dict]:
        capsys.readouterr()
        assert main([*command, "--data", out, "--json", str(tmp_path / "result")]) == 0
        part_files = sorted(Path(capsys.readouterr().out.strip()).glob("part-*"))
        return [
            json.loads(line)
            for part in part_files
            for line in part.read_text().splitlines()
        ]

    ann_log = write_file("ann.jsonl", make_log_line(event()))
    bob_log = write_file("bob.jsonl", make_log_line(event(user=BOB, cost_usd="2")))
    staff_csv = write_file("staff.csv", f"email,practice\n{ANN},Pay")
    hires_csv = write_file("hires.csv", f"practice,email\nSearch,{BOB}")
    assert (
        main(
            [
                "build",
                "--logs",
                ann_log,
                bob_log,
                "--employees",
                staff_csv,
                "--warehouse",
                out,
            ]
        )
        == 1
    )
    assert (
        main(["build", "--logs", ann_log, "--employees", staff_csv, "--warehouse", out])
        == 0
    )
    assert main(["update-directory", "--employees", hires_csv, "--warehouse", out]) == 0
    assert main(["append", "--logs", ann_log, bob_log, "--warehouse", out]) == 0
    assert main(["compact", "--warehouse", out]) == 0

    practice_costs = run_query("query", "cost_by_practice")
    assert [(row["practice"], row["total_cost"]) for row in practice_costs] == [
        ("Search", 2.0),
        ("Pay", 0.5),
    ]
    top_users = run_query("query", "power_users", "--set", "count=1")
    assert [(row["email"], row["total_cost"]) for row in top_users] == [(BOB, 2.5)]
    high_cost_sql = (
        "SELECT user_email FROM api_requests WHERE cost_usd > :limit AND model = :model"
    )
    assert run_query("sql", high_cost_sql, "--set", "limit=1", "--set", "model=m") == [
        {"user_email": BOB}
    ]


def test_imported_warehouse_supports_streaming_ingest_and_snapshot(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "data", employees=[employee()], api_requests=[make_request()]
    )
    landing_dir = tmp_path / "landing"
    snapshot_dir = str(tmp_path / "api")
    landing_dir.mkdir()
    (landing_dir / "new.jsonl").write_text(
        make_log_line(event(), event(session="other"))
    )
    assert main(["import", "--data", data_dir, "--warehouse", out]) == 0
    assert main(["ingest", "--landing", str(landing_dir), "--warehouse", out]) == 0
    assert main(["snapshot", "--data", out, "--output", snapshot_dir]) == 0
    activity_df = TableStore(spark, snapshot_dir).snapshot().read("user_activity")
    assert_rows(
        activity_df.select("email", "session_count", "total_cost"), [(ANN, 2, 2.0)]
    )


def test_check_validates_logs_with_custom_prefix_without_warehouse(
    spark, tmp_path, out
):
    log_path = tmp_path / "logs.jsonl"
    log_path.write_text(
        f"{make_log_line(event() | {'body': 'helper.api_request'}, event())}\njunk"
    )
    assert (
        main(["check", "--logs", str(log_path), "--prefix", "helper.", "--json", out])
        == 0
    )
    counts = {"batches": 2, "events": 2, "errors": 1, "valid": 1, "invalid": 1}
    expected = [(metric, None, count, None) for metric, count in counts.items()]
    expected += [
        ("type", "helper.api_request", 1, 0.5),
        ("type", "assistant.api_request", 1, 0.0),
    ]
    expected += [("reason", "Unknown event type: assistant.api_request", 1, None)]
    assert_rows(TableStore(spark, out).snapshot().read("result"), expected)
