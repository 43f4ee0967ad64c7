"""Tests for parsing numbers, booleans and timestamps from attribute strings."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from meterlake.functions.text import as_boolean, as_double, as_long, as_timestamp, strip
from meterlake.functions.times import (
    epoch_millis,
    from_epoch_millis,
    time_bucket,
    week_start,
)
from meterlake.operators.attributes import TypedAttribute, typed_attributes
from tests.building import ABSENT, event, make_df


def assert_parses_to(spark, parse, expected: dict, data_type: str = "string") -> None:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", parse(F.col("value"))).collect()) == expected


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"], autouse=True)
def either_sql_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_as_long_accepts_only_signed_64_bit_integers(spark):
    valid = {
        "42": 42,
        "+7": 7,
        "-7": -7,
        "007": 7,
        "\t9\xa0": 9,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        "abc",
        "",
        " ",
        None,
        "3.7",
        "3.",
        "1e3",
        "1_000",
        "1 2",
        "--1",
        "7L",
        "\x007",
        str(2**63),
    ]
    assert_parses_to(
        spark, lambda col: as_long(col, 5), valid | dict.fromkeys(invalid, 5)
    )


def test_as_double_accepts_exponents_and_returns_null_for_non_finite_values(spark):
    valid = {"3.14": 3.14, " -.5\n": -0.5, "2.": 2.0, "4.2e-05": 4.2e-05, "1E3": 1000.0}
    non_finite = ["NaN", "nan", "-inf", " Infinity ", "1e999"]
    invalid = ["free", "", None, "0,12", "1.5d", "0x1p3", ".", "1e"]
    expected = valid | dict.fromkeys(non_finite) | dict.fromkeys(invalid, 1.0)
    assert_parses_to(spark, lambda col: as_double(col, 1.0), expected)


def test_as_boolean_matches_only_case_insensitive_true(spark):
    false_cases = dict.fromkeys(
        ["false", " true", "true\n", "yes", "1", "", None], False
    )
    assert_parses_to(
        spark, as_boolean, {"true": True, "TRUE": True, "tRue": True} | false_cases
    )


def test_as_timestamp_requires_fractional_seconds_and_z_suffix(spark):
    valid = {
        "2026-01-15T10:30:45.123Z": datetime(2026, 1, 15, 10, 30, 45, 123000),
        "2026-01-15T10:30:45.123456Z": datetime(2026, 1, 15, 10, 30, 45, 123456),
        "2026-1-5T1:3:4.1Z": datetime(2026, 1, 5, 1, 3, 4, 100000),
        "2026-03-08t02:30:00.0z": datetime(2026, 3, 8, 2, 30),
        "2024-02-29T23:59:59.9Z": datetime(2024, 2, 29, 23, 59, 59, 900000),
    }
    invalid = [
        *[
            f"2026-01-15T10:30:45{suffix}"
            for suffix in ("Z", ".Z", ".1234567Z", ".123+00:00", ".123", ".1Z\n")
        ],
        *[
            "2026-02-30T10:30:45.1Z",
            "2026-01-15T24:00:00.0Z",
            "2026-01-15T10:30:60.0Z",
            "0000-01-01T00:00:00.0Z",
        ],
        *["2026-01-15 10:30:45.1Z", " 2026-01-15T10:30:45.1Z", "yesterday", "", None],
    ]
    assert_parses_to(spark, as_timestamp, valid | dict.fromkeys(invalid))


def test_strip_removes_only_leading_and_trailing_whitespace(spark):
    assert_parses_to(
        spark, strip, {"\xa0\t a \u3000b\r\n\u2003": "a \u3000b", " ": "", None: None}
    )


def test_epoch_millis_rounds_down_before_and_after_1970(spark):
    expected = {
        datetime(1970, 1, 1, 0, 0, 0, 1999): 1,
        datetime(1969, 12, 31, 23, 59, 59, 999999): -1,
    }
    assert_parses_to(
        spark,
        epoch_millis,
        expected | {datetime(2026, 3, 8, 2, 30): 1772937000000},
        "timestamp_ntz",
    )


def test_from_epoch_millis_returns_null_when_out_of_range(spark):
    expected = {
        1772937000001: datetime(2026, 3, 8, 2, 30, 0, 1000),
        2**62: None,
        -1: None,
    }
    assert_parses_to(spark, from_epoch_millis, expected, "long")


def test_time_bucket_includes_start_and_excludes_end(spark):
    expected = {
        datetime(1969, 1, 1): 0,
        datetime(1969, 1, 1, 0, 4, 59, 999999): 0,
        datetime(1969, 1, 1, 0, 5): 1,
    }
    assert_parses_to(
        spark, lambda col: time_bucket(col, 300) % 12, expected, "timestamp_ntz"
    )


def test_weeks_start_on_monday(spark):
    expected = {
        datetime(2026, 1, 4, 23, 59): "2025-12-29",
        datetime(2026, 1, 5): "2026-01-05",
    }
    assert_parses_to(
        spark, lambda col: week_start(col).cast("string"), expected, "timestamp_ntz"
    )


def test_typed_attributes_applies_custom_attribute_specs(spark):
    events_df = make_df(
        spark,
        "raw_events",
        [event(size="12"), event(size=ABSENT), event() | {"attributes": None}],
    )
    typed_df = typed_attributes(
        events_df,
        [
            TypedAttribute("size", "long", -1, name="bytes"),
            TypedAttribute("x", "double"),
        ],
    )
    assert [tuple(row) for row in typed_df.select("bytes", "x").collect()] == [
        (12, None),
        (-1, None),
        (-1, None),
    ]
    with pytest.raises(ValueError, match="decimal"):
        typed_attributes(events_df, [TypedAttribute("size", "decimal")])
