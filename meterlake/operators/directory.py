"""Upsert CSV exports into the employee directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from meterlake.schemas import EMPLOYEES_SCHEMA

_EMPLOYEE_DETAIL_COLUMNS = [name for name in EMPLOYEES_SCHEMA.names if name != "email"]


def upsert_employees(employees: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert exported records by email and return the directory with ``change``: inserted, updated or unchanged.

    Updates are deduplicated by email, keeping the greatest ``exported_at``, then ``file_id``, then ``record_number``.
    That record replaces the entire row. No rows are deleted, and records without an email are ignored.
    """
    versioned = struct(
        "exported_at",
        "file_id",
        "record_number",
        struct(*_EMPLOYEE_DETAIL_COLUMNS).alias("details"),
    )
    latest_updates = (
        updates.filter(col("email") != "")
        .groupBy("email")
        .agg(F.max(versioned)["details"].alias("new"))
    )
    existing = employees.select("email", struct(*_EMPLOYEE_DETAIL_COLUMNS).alias("old"))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(new != old, "updated")
        .otherwise("unchanged")
    )
    return existing.join(latest_updates, "email", "full").select(
        "email",
        *[coalesce(new, old)[name].alias(name) for name in _EMPLOYEE_DETAIL_COLUMNS],
        change_type.alias("change")
    )
