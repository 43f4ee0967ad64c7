"""Test parsing employee CSV exports and upserting them into the directory. All employees are synthetic."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from meterlake.plans.increments import DIRECTORY_QUARANTINE, merge_employee_files
from meterlake.plans.warehouse import publish_tables
from meterlake.queries import deliveries, loads
from meterlake.schemas import EMPLOYEES_SCHEMA
from meterlake.sources.directory import parse_employee_files, read_employees
from meterlake.sources.store import TableStore
from tests.building import ANN, BOB, time_at, employee, make_df, read_rows
from tests.by_hand import parse_csv_records
from tests.comparing import assert_rows


def files(spark, *contents: str):
    return make_df(
        spark,
        "employee_files",
        [(file_id, time_at(), text) for file_id, text in enumerate(contents)],
    )


def assert_parsed_like_python(spark, contents: list[str]) -> None:
    expected = [
        (file_id, *record)
        for file_id, text in enumerate(contents)
        for record in parse_csv_records(text)
    ]
    assert_rows(
        parse_employee_files(files(spark, *contents)).select(
            "file_id", *EMPLOYEES_SCHEMA.names
        ),
        expected,
    )


def test_columns_are_mapped_by_per_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"\ufeffemail,full_name,practice,level,location\n{ANN},Ann,Pay,L5,Oslo\n"
    )
    (tmp_path / "b.csv").write_bytes(
        f'level,desk,"email",full_name\r\n\tL2\xa0,9,{BOB},"B,\r\n""ob"""'.encode()
    )
    expected = [(ANN, "Ann", "Pay", "L5", "Oslo"), (BOB, 'B,\r\n"ob"', "", "L2", "")]
    assert_rows(read_employees(spark, str(tmp_path)), expected)


def test_missing_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_employees(spark, str(tmp_path / "missing.csv"))


def test_edge_case_parsing_matches_python_csv_module(spark):
    header = "email,full_name\n"
    bodies = ["", "\n\n", " \n", ",", "a"]
    bodies += [
        'a,5" disk\nb,c',
        'a,"b\\"\nc,d',
        '"a"b,c',
        'a,"open\nb,c',
        'a,""',
        "a,b,c,d",
    ]
    header_variants = [
        "",
        "email",
        "Email, full_name\na,b",
        "email,email\nfirst,last",
        'email\n"' + 'x""' * 20_000 + '"',
    ]
    assert_parsed_like_python(
        spark, [header + body for body in bodies] + header_variants
    )


def test_bare_carriage_return_does_not_terminate_record(spark):
    records_df = parse_employee_files(files(spark, "email,full_name\r\na\rb,c\r\r\n"))
    assert_rows(records_df.select("email", "full_name"), [("a\rb", "c")])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.lists(st.text('ab ,"\r\n\\\t\xa0é'), max_size=6), max_size=5),
        min_size=20,
        max_size=20,
    )
)
def test_csv_writer_output_round_trips(spark, tables):
    def to_csv(records: list[list[str]]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerows([EMPLOYEES_SCHEMA.names, *records])
        return buffer.getvalue()

    assert_parsed_like_python(spark, [to_csv(records) for records in tables])


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_queries_match_python_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exports = sorted(
        read_rows(data_dir, "employee_files"),
        key=lambda file: (file["exported_at"], file["file_id"]),
    )
    records = [
        (file["file_id"], *record)
        for file in exports
        for record in parse_csv_records(file["content"])
    ]
    assert_rows(deliveries.read_employees(spark, data_dir), records)

    existing = {
        row["email"]: tuple(row.values()) for row in read_rows(data_dir, "employees")
    }
    merged = existing | {record[1]: record[1:] for record in records if record[1]}
    expected = [
        (
            *entry,
            (
                "inserted"
                if email not in existing
                else "unchanged" if entry == existing[email] else "updated"
            ),
        )
        for email, entry in merged.items()
    ]
    assert_rows(loads.merge_employee_updates(spark, data_dir), expected)


def test_merge_keeps_latest_export_and_is_idempotent(spark, out):
    publish_tables(
        spark,
        {"employees": make_df(spark, "employees", [employee(ANN), employee("kept")])},
        out,
    )
    exports_df = make_df(
        spark,
        "employee_files",
        [
            (9, time_at(days=-1), f"email,level\n{ANN},older export"),
            (1, time_at(), f"email,level\n{ANN},smaller id\n,no email"),
            (2, time_at(), f"email,level\n{ANN},earlier record\n{ANN},L7\n{BOB},L1"),
        ],
    )
    merged_df = merge_employee_files(exports_df, out).select(
        "email", "practice", "level", "change"
    )
    assert_rows(
        merged_df,
        [
            (ANN, "", "L7", "updated"),
            (BOB, "", "L1", "inserted"),
            ("kept", "Search", "L1", "unchanged"),
        ],
    )

    first_snapshot = TableStore(spark, out).snapshot()
    assert {row.change for row in merge_employee_files(exports_df, out).collect()} == {
        "unchanged"
    }
    second_snapshot = TableStore(spark, out).snapshot()
    assert_rows(second_snapshot.read("employees"), first_snapshot.read("employees"))
    assert_rows(
        second_snapshot.read(DIRECTORY_QUARANTINE).select("file_id", "level"),
        [("1", "no email")],
    )


def test_read_employees_from_disk_matches_python_reference(spark, sample_dir, tmp_path):
    contents = [file["content"] for file in read_rows(sample_dir, "employee_files")]
    contents.append(
        f'\r\nlevel,email\r\n"L1\r\nL2",{ANN}\r\n\r\n"a ""b""",\\,extra\r\n'
    )
    for index, content in enumerate(contents):
        (tmp_path / f"export [{index}] 100%.csv").write_bytes(content.encode())
    expected = [
        record
        for content in contents
        for record in parse_csv_records(content.lstrip("\r\n"))
    ]
    assert_rows(read_employees(spark, str(tmp_path)), expected)
