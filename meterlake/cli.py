"""Load usage telemetry into a warehouse and query it."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterlake.models.anomalies import Z_THRESHOLD
from meterlake.models.forecast import HORIZON_DAYS
from meterlake.operators.users import POWER_USER_COUNT
from meterlake.plans import (
    adhoc,
    api_snapshot,
    deliveries,
    exports,
    increments,
    maintenance,
    warehouse,
)
from meterlake.queries.catalog import catalog
from meterlake.schemas import EVENT_PREFIX
from meterlake.session import build_session
from meterlake.sources.directory import read_employee_files
from meterlake.sources.logs import LOADED_FIELDS, decode_entries, read_log_lines
from meterlake.sources.store import TableStore
from meterlake.streaming.ingest import start_log_ingest
from meterlake.tables import open_tables

Arguments = argparse.Namespace


class ConstraintViolationError(Exception):
    """Raised when a full load would violate a constraint. The warehouse is left unchanged."""


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.json:
        print(
            *exports.export_records(
                result_df.sparkSession, {"result": result_df}, args.json
            ).paths("result")
        )
    else:
        result_df.show(args.rows, truncate=60)


def _build(spark: SparkSession, args: Arguments) -> None:
    """Run a full refresh of a warehouse from log files and employee CSV files."""
    refresh = warehouse.build_warehouse(
        spark, args.logs, args.employees, args.warehouse, args.prefix
    )
    _output_result(refresh.summary(), args)
    if not refresh.published:
        raise ConstraintViolationError


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append events from log files to a warehouse, skipping duplicates."""
    entries = decode_entries(read_log_lines(spark, args.logs), LOADED_FIELDS)
    changes = increments.append_events(entries, args.warehouse, args.prefix)
    _output_result(
        changes.filter("rows_appended + rows_quarantined > 0").orderBy(
            "table_name", "event_date"
        ),
        args,
    )


def _update_directory(spark: SparkSession, args: Arguments) -> None:
    """Upsert employee CSV exports into a warehouse's employee directory."""
    directory = increments.merge_employee_files(
        read_employee_files(spark, args.employees), args.warehouse
    )
    _output_result(directory.groupBy("change").count(), args)


def _import(spark: SparkSession, args: Arguments) -> None:
    """Initialize a warehouse from a folder of Parquet tables."""
    warehouse.import_tables(spark, open_tables(spark, args.data), args.warehouse)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest log files as they arrive in a landing folder."""
    start_log_ingest(
        spark, args.landing, args.warehouse, args.every, args.prefix
    ).awaitTermination()


def _check(spark: SparkSession, args: Arguments) -> None:
    """Count the batches, events, errors and event types in log files without loading them."""
    report = deliveries.check_log_delivery(spark, args.logs, args.prefix)
    _output_result(
        report.orderBy(
            report["label"].isNotNull(), "measure", report["item_count"].desc()
        ),
        args,
    )


def _trace(spark: SparkSession, args: Arguments) -> None:
    """Publish the records a load would reject, with their source file, line and position."""
    _output_result(
        deliveries.trace_rejected_input(spark, args.logs, args.output, args.prefix),
        args,
    )


def _replay(spark: SparkSession, args: Arguments) -> None:
    """Replay quarantined events whose users are now in the employee directory."""
    outcomes = increments.replay_quarantine(
        open_tables(spark, args.warehouse)["employees"], args.warehouse
    )
    _output_result(outcomes.groupBy("outcome").count(), args)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in date partitions, and list the folders referenced only by old versions."""
    maintenance.compact_warehouse(spark, args.warehouse, args.target_mb * 2**20)
    for path in TableStore(spark, args.warehouse).superseded_paths(args.keep_versions):
        print(path)


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase users from a warehouse, and list the superseded folders you must delete to complete the erasure."""
    for path in maintenance.erase_users(
        spark.read.text(args.emails), args.warehouse
    ).left_on_disk:
        print(path)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query, report or export."""
    _output_result(catalog()[args.name](spark, args.data, **dict(args.set)), args)


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL with named parameters against the six warehouse tables."""
    _output_result(
        adhoc.run_sql(
            spark, open_tables(spark, args.data), args.statement, dict(args.set)
        ),
        args,
    )


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Publish all metrics API responses as JSON records."""
    tables = open_tables(spark, args.data)
    snapshot = api_snapshot.publish_api_snapshot(
        spark, tables, args.output, args.top, args.horizon, args.threshold
    )
    _output_result(api_snapshot.record_counts(snapshot), args)


def _parse_named_param(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


_OPTIONS = {
    "name": {
        "choices": catalog(),
        "metavar": "NAME",
        "help": "a name from the 'list' command",
    },
    "statement": {"help": "Spark SQL in which :name stands for a parameter"},
    "--logs": {
        "required": True,
        "nargs": "+",
        "help": "JSON-lines files, folders or patterns",
    },
    "--employees": {
        "required": True,
        "nargs": "+",
        "help": "CSV files, folders or patterns",
    },
    "--emails": {"required": True, "help": "a text file with one email per line"},
    "--landing": {"required": True, "help": "the folder in which log files arrive"},
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet files",
    },
    "--output": {"required": True, "help": "the folder to publish in"},
    "--prefix": {
        "default": EVENT_PREFIX,
        "help": "what precedes the kind in an event's body",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping once caught up"
    },
    "--target-mb": {
        "type": int,
        "default": maintenance.TARGET_FILE_BYTES // 2**20,
        "help": "the file size to aim at",
    },
    "--keep-versions": {
        "type": int,
        "default": 2,
        "help": "how many of the newest versions count as in use",
    },
    "--set": {
        "type": _parse_named_param,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter; the value is read as JSON if it can be, else as text",
    },
    "--top": {
        "type": int,
        "default": POWER_USER_COUNT,
        "help": "how many power users to list (1-100)",
    },
    "--horizon": {
        "type": int,
        "default": HORIZON_DAYS,
        "help": "how many days to forecast (1-60)",
    },
    "--threshold": {
        "type": float,
        "default": Z_THRESHOLD,
        "help": "the score above which a day is flagged (1-4)",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--json": {
        "metavar": "FOLDER",
        "help": "write the whole result there as JSON records instead of printing it",
    },
}
_OUTPUT_OPTIONS = ("--rows", "--json")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], None], tuple[str, ...]]
] = {
    "build": (
        _build,
        ("--logs", "--employees", "--warehouse", "--prefix", *_OUTPUT_OPTIONS),
    ),
    "append": (_append, ("--logs", "--warehouse", "--prefix", *_OUTPUT_OPTIONS)),
    "update-directory": (
        _update_directory,
        ("--employees", "--warehouse", *_OUTPUT_OPTIONS),
    ),
    "import": (_import, ("--data", "--warehouse")),
    "ingest": (_ingest, ("--landing", "--warehouse", "--every", "--prefix")),
    "check": (_check, ("--logs", "--prefix", *_OUTPUT_OPTIONS)),
    "trace": (_trace, ("--logs", "--output", "--prefix", *_OUTPUT_OPTIONS)),
    "replay": (_replay, ("--warehouse", *_OUTPUT_OPTIONS)),
    "compact": (_compact, ("--warehouse", "--target-mb", "--keep-versions")),
    "erase": (_erase, ("--emails", "--warehouse")),
    "query": (_query, ("name", "--data", "--set", *_OUTPUT_OPTIONS)),
    "sql": (_sql, ("statement", "--data", "--set", *_OUTPUT_OPTIONS)),
    "snapshot": (
        _snapshot,
        ("--data", "--output", "--top", "--horizon", "--threshold", *_OUTPUT_OPTIONS),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code, which is 1 if a load failed a constraint check."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        handler(build_session(), args)
    except ConstraintViolationError:
        return 1
    return 0
