"""Test data builders. All users, events and malformed inputs are synthetic."""

import itertools
import json
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.schemas import TABLE_SCHEMAS

ANN, BOB = "ann@example.com", "bob@example.com"
BASE_TIME = datetime(2026, 1, 15, 12)
BASE_TIME_ISO = "2026-01-15T12:00:00.000Z"

# Sentinel that omits an attribute from an event, as opposed to setting it to null.
ABSENT = object()

INPUT_TABLES = [name for name in TABLE_SCHEMAS if name != "sessions"]

_ids = itertools.count(1)

_DEFAULT_ATTRIBUTES = {
    "api_request": {
        "model": "m",
        "input_tokens": "100",
        "output_tokens": "50",
        "cost_usd": "0.5",
        "duration_ms": "30",
    },
    "tool_decision": {"tool_name": "read", "decision": "accept", "source": "policy"},
    "tool_result": {"tool_name": "read", "success": "true", "duration_ms": "12"},
    "user_prompt": {"prompt_length": "40"},
    "api_error": {"error": "busy", "status_code": "429"},
}


def time_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` plus the given offset."""
    return BASE_TIME + timedelta(**offset)


def employee(email: str = ANN, **values) -> dict:
    return {
        "email": email,
        "full_name": "A Name",
        "practice": "Search",
        "level": "L1",
        "location": "Here",
    } | values


def _make_fact(time: datetime, values: dict) -> dict:
    return {
        "id": next(_ids),
        "session_id": "s",
        "user_email": ANN,
        "timestamp": time,
    } | values


def make_request(time: datetime = BASE_TIME, **values) -> dict:
    return _make_fact(
        time,
        {"model": "m", "input_tokens": 100, "output_tokens": 50, "cost_usd": 1.0}
        | values,
    )


def make_decision(time: datetime = BASE_TIME, **values) -> dict:
    return _make_fact(
        time,
        {"event_type": "decision", "tool_name": "read", "decision": "accept"} | values,
    )


def result(time: datetime = BASE_TIME, **values) -> dict:
    return _make_fact(
        time,
        {
            "event_type": "result",
            "tool_name": "read",
            "success": True,
            "duration_ms": 10,
        }
        | values,
    )


def make_prompt(time: datetime = BASE_TIME, **values) -> dict:
    return _make_fact(time, {"prompt_length": 40} | values)


def error(time: datetime = BASE_TIME, **values) -> dict:
    return _make_fact(
        time,
        {"model": "m", "error": "busy", "status_code": "429", "attempt": 1} | values,
    )


def event(
    kind: str = "api_request",
    *,
    time=BASE_TIME_ISO,
    session="s",
    user=ANN,
    **attributes,
) -> dict:
    """Build a decoded event with valid defaults that the arguments can override."""
    merged = (
        {"event.timestamp": time, "session.id": session, "user.email": user}
        | _DEFAULT_ATTRIBUTES[kind]
        | attributes
    )
    return {
        "event_id": f"{next(_ids):056d}",
        "logged_at": BASE_TIME,
        "body": f"assistant.{kind}",
        "attributes": {
            key: value for key, value in merged.items() if value is not ABSENT
        },
        "scope": {"name": "sender", "version": "1.0"},
        "resource": {"os.type": "linux", "service.version": "1.0"},
    }


def serialise_event(decoded_event: dict) -> str:
    """Serialise an event as the JSON message of a log entry."""
    return json.dumps(
        {key: decoded_event[key] for key in ("body", "attributes", "scope", "resource")}
    )


def make_log_line(*messages: dict | str | None) -> str:
    """Build a JSON log batch from decoded events or raw messages, which are included unchanged."""
    entries = [
        (
            {
                "id": message["event_id"],
                "timestamp": 1768478400000,
                "message": serialise_event(message),
            }
            if isinstance(message, dict)
            else {"id": str(next(_ids)), "timestamp": 1768478400000, "message": message}
        )
        for message in messages
    ]
    return json.dumps({"messageType": "EVENT_BATCH", "logEvents": entries})


def _to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, table_or_ddl: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame using a named table's schema or a DDL string."""
    schema = TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    records = (
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    )
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def make_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return make_df(spark, "line string", [(line,) for line in lines])


def append_table_file(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to a table atomically, so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table}.parquet"
    file_name = f"part-{next(_ids)}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, TABLE_SCHEMAS[table]), table_dir / f".{file_name}"
    )
    (table_dir / f".{file_name}").rename(table_dir / file_name)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a data directory and return its path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        append_table_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case rows for every input table.

    Timestamps are coarse-grained to produce ties and exact boundary values, and span a daylight saving transition. One
    hot session holds a third of the rows. Labels differ only in case or whitespace, and two emails sort differently
    by code point than by UTF-16 code unit.
    """
    rng = random.Random(7)
    employee_emails = [
        ANN,
        BOB,
        "Ann@example.com",
        "",
        "\uff5e@example.com",
        "\U0001f600@example.com",
    ]
    users = [*employee_emails, "stranger@example.com"]
    models = ["m", "M", " m", "free"]
    tools = ["read", "Read", "run:it", "größe", ""]

    def random_timestamp(session: int | None) -> datetime:
        day = rng.randrange(45) if session is None else session % 45
        minutes = rng.choice([0, 0, 5, 10, 30, 60, 120, 125, 150, 155, 1435, 1440])
        micros = rng.choice([0, 0, 0, 1, 499_999, 500_000])
        return datetime(2026, 2, 20) + timedelta(
            days=day + 2 * (day > 30), minutes=minutes, microseconds=micros
        )

    def random_context() -> dict:
        session = None if rng.random() < 1 / 3 else rng.randrange(90)
        session_id = "hot" if session is None else f"s{session}" if session else ""
        user = (
            rng.choice(users)
            if session is None or rng.random() < 0.2
            else users[session % len(users)]
        )
        return {
            "time": random_timestamp(session),
            "session_id": session_id,
            "user_email": user,
        }

    def random_metric() -> int | None:
        return rng.choice([None, 0, -7]) if rng.random() < 0.1 else rng.randrange(5000)

    def random_request() -> dict:
        model = rng.choice(models)
        token_columns = (
            "input_tokens",
            "output_tokens",
            "cache_read_tokens",
            "cache_creation_tokens",
        )
        tokens = {
            column: 0 if model == "free" else random_metric()
            for column in token_columns
        }
        cost = (
            None
            if model == "free" or rng.random() < 0.05
            else round(rng.expovariate(2) - 0.02, 6)
        )
        return make_request(
            **random_context(),
            model=model,
            cost_usd=cost,
            duration_ms=random_metric(),
            **tokens,
        )

    def random_tool_event() -> dict:
        return result(
            **random_context(),
            event_type=rng.choice(["decision"] * 5 + ["result"] * 5 + ["Result"]),
            tool_name=rng.choice(tools),
            decision=rng.choice(["accept", "accept", "reject", "Accept", None]),
            decision_source=rng.choice(["policy", "asked", None]),
            success=rng.choice([True, True, True, False, None]),
            duration_ms=random_metric(),
        )

    def random_error() -> dict:
        return error(
            **random_context(),
            model=rng.choice(["m", "m", "m", "gone", None]),
            error=rng.choice(["busy", "Busy", "", "two\nlines", None]),
            status_code=rng.choice(["429", "429", "500", "undefined", "", None]),
            attempt=rng.choice([None, -1, 1, 2]),
        )

    def random_event() -> dict:
        context = random_context()
        edge_case_times = [
            None,
            "",
            ABSENT,
            "2026-02-30T10:00:00.0Z",
            "2026-3-8t2:3:4.5z",
            "2026-03-08T02:30:00Z",
        ]
        numeric_strings = ["7", "42", " +8\xa0", "-3", "1.5", "1e3", "", None, "9" * 20]
        record = event(
            rng.choice(list(_DEFAULT_ATTRIBUTES)),
            time=(
                rng.choice(edge_case_times)
                if rng.random() < 0.1
                else f"{context['time']:%Y-%m-%dT%H:%M:%S.%fZ}"
            ),
            session=rng.choice([context["session_id"]] * 12 + ["new", None, ABSENT]),
            user=rng.choice(
                [context["user_email"]] * 12 + [f"alias{rng.randrange(30)}", None]
            ),
            **{
                key: rng.choice(numeric_strings)
                for key in ("input_tokens", "duration_ms", "prompt_length")
            },
            attempt=rng.choice([*numeric_strings, ABSENT]),
            cost_usd=rng.choice(
                [
                    "0.25",
                    "1.125",
                    "4.2e-05",
                    " .5 ",
                    "-1.",
                    "0,12",
                    "NaN",
                    "-inf",
                    "1e999",
                    None,
                ]
            ),
            model=rng.choice([*models, None]),
            tool_name=rng.choice([*tools, None]),
            success=rng.choice(["true", "TRUE", " true", "1", None]),
            **{
                "user.account_uuid": rng.choice(
                    [None, "", ABSENT, f"k{rng.randrange(900)}"]
                )
            },
        )
        record["logged_at"] = context["time"] + timedelta(
            seconds=rng.choice([-1, 0, 3600, 3601])
        )
        record["resource"] = rng.choice(
            [record["resource"], None, {"user.serial": f"k{rng.randrange(900)}"}]
        )
        invalid_fields = [
            {"body": None},
            {"body": ""},
            {"body": "unknown"},
            {"attributes": None},
            {"attributes": {}},
        ]
        return record | (rng.choice(invalid_fields) if rng.random() < 0.08 else {})

    events = [random_event() for _ in range(400)]
    lines = [
        make_log_line(*events[start : start + 7], "", None, " ", "[1]", "{'a': 1}")
        for start in range(0, 400, 7)
    ]
    lines += [
        "",
        " \t",
        "junk",
        "null",
        "[]",
        "{}",
        f"\t{lines[0]} ",
        lines[1][:-40],
        '{"logEvents": "none"}',
    ]
    exports = [
        f'email,full_name,practice,level,location\r\n{ANN},"Lee, ""A""",Search,L1,Here\r\n'
        "\r\n,Nobody\r\nnew@example.com",
        f"level,desk,email\nL2,4,\t{BOB}\xa0\nL3,5,{BOB}\n",
        "",
    ]
    return {
        "employees": [
            employee(
                email,
                practice=practice,
                level=level,
                location=location,
                full_name=' "Q",\\\n é ',
            )
            for email, practice, level, location in zip(
                [*employee_emails, "idle@example.com", "idle2@example.com"],
                ["Search", "Search", "search", "", "Pay", "Pay", "Idle", "Pay"],
                ["L2", "L10", "L1", "l3", "", "L2", "L9", "L9"],
                ["Here", "Here", "There", "", "There", "Here", "Nowhere", "Here"],
            )
        ],
        "api_requests": [random_request() for _ in range(900)],
        "tool_events": [random_tool_event() for _ in range(900)],
        "user_prompts": [
            make_prompt(**random_context(), prompt_length=random_metric())
            for _ in range(300)
        ],
        "api_errors": [random_error() for _ in range(400)],
        "raw_events": events + events[:30] + [events[0]] * 200,
        "log_lines": [
            {"line_id": n, "log_stream": "c", "line": line}
            for n, line in enumerate(lines)
        ],
        "employee_files": [
            {"file_id": n, "exported_at": BASE_TIME, "content": text}
            for n, text in enumerate(exports)
        ],
    }
