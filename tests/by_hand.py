"""Pure Python reference implementations for validating Spark jobs whose logic cannot be expressed in SQL."""

import csv
import io
from collections import defaultdict
from collections.abc import Callable, Iterable

from meterlake.schemas import EMPLOYEES_SCHEMA


def parse_csv_records(content: str) -> list[tuple[str, ...]]:
    """Parse an employee directory CSV, trimming whitespace and filling missing fields with empty strings."""
    records = csv.DictReader(io.StringIO(content, newline=""))
    return [
        tuple((record.get(name) or "").strip() for name in EMPLOYEES_SCHEMA.names)
        for record in records
    ]


def group_rows(rows: Iterable, key: Callable) -> dict:
    """Group rows by the given key function."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
