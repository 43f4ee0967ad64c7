"""Check and enforce the warehouse's unique, foreign-key and not-null constraints."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    from_json,
    inline,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from meterlake.operators.facts import LINEAGE_COLUMNS, is_fact
from meterlake.operators.sessions import to_session_summaries, summary_aggregates
from meterlake.operators.skew import join_lookup
from meterlake.schemas import EMPLOYEES_SCHEMA, FACT_TABLES, TABLE_SCHEMAS, make_struct

BROKEN_CONSTRAINT = "broken_constraint"

_REQUIRED_FACT_COLUMNS = ("session_id", "user_email", "timestamp")
NOT_NULL_COLUMNS = {
    "employees": tuple(EMPLOYEES_SCHEMA.names),
    "sessions": ("session_id", "user_email", "started_at", "ended_at"),
    "api_requests": (*_REQUIRED_FACT_COLUMNS, "model"),
    "tool_events": (*_REQUIRED_FACT_COLUMNS, "event_type", "tool_name"),
    "user_prompts": _REQUIRED_FACT_COLUMNS,
    "api_errors": _REQUIRED_FACT_COLUMNS,
}

# Maps each unique key, as (table, column), to the foreign keys that reference it.
UNIQUE_KEYS = {
    ("employees", "email"): [
        (table, "user_email") for table in ("sessions", *FACT_TABLES)
    ],
    ("sessions", "session_id"): [(table, "session_id") for table in FACT_TABLES],
}

# Maps each quarantine reason to its constraint violation type.
VIOLATION_REASONS = {
    "user.email is null": "unknown_user",
    "user.email is not an employee's": "unknown_user",
    "session.id is null or empty": "missing_session",
    "model is null": "missing_value",
    "tool_name is null": "missing_value",
}

# A quarantined event's typed columns are stored as JSON. The id is excluded because it is only assigned on load.
_QUARANTINE_PAYLOAD_FIELDS = {
    table: [field for field in TABLE_SCHEMAS[table] if field.name != "id"]
    for table in FACT_TABLES
}
_QUARANTINE_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_Rule = tuple[str, str, str]


def _count_rule_violations(
    df: DataFrame, count_exprs: Mapping[_Rule, str]
) -> DataFrame:
    """Evaluate one SQL aggregate per (table, rule, column) and return a row for each, even for empty input."""
    stack_args = ", ".join(
        f"'{table}', '{rule}', '{column}', {expr}"
        for (table, rule, column), expr in count_exprs.items()
    )
    return df.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (table_name, rule, column_name, violations)"
    )


def _count_key_violations(
    tables: Mapping[str, DataFrame], key: tuple[str, str]
) -> DataFrame:
    """Count a key's unique and foreign-key violations from per-table value counts, with one shuffle and no join."""
    parent, parent_column = key
    columns = [key, *UNIQUE_KEYS[key]]
    key_dfs = [
        tables[table].selectExpr(f"'{table}' AS source", f"{column} AS value")
        for table, column in columns
    ]
    value_counts = (
        reduce(DataFrame.union, key_dfs)
        .filter("value IS NOT NULL")
        .groupBy("value")
        .agg(
            *[
                F.expr(f"count_if(source = '{table}') AS {table}")
                for table, _ in columns
            ]
        )
    )
    count_exprs = {
        (
            parent,
            "unique",
            parent_column,
        ): f"zeroifnull(sum({parent} - 1) FILTER (WHERE {parent} > 1))"
    }
    for table, column in UNIQUE_KEYS[key]:
        count_exprs[table, "foreign_key", column] = (
            f"zeroifnull(sum({table}) FILTER (WHERE {parent} = 0))"
        )
    return _count_rule_violations(value_counts, count_exprs)


def integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per constraint on the six tables with its violation count, including zero counts."""
    null_checks = [
        _count_rule_violations(
            tables[table],
            {
                (table, "not_null", column): f"count_if({column} IS NULL)"
                for column in columns
            },
        )
        for table, columns in NOT_NULL_COLUMNS.items()
    ]
    return reduce(
        DataFrame.union,
        [*[_count_key_violations(tables, key) for key in UNIQUE_KEYS], *null_checks],
    )


def null_violation_sql(table: str) -> str:
    """Build a SQL predicate matching rows that violate any of the table's not-null constraints."""
    return " OR ".join(f"{column} IS NULL" for column in NOT_NULL_COLUMNS[table])


def summarise_routed_events(routed: DataFrame) -> DataFrame:
    """Build session summaries per ``target``, session and user, flagging row-level violations in ``is_faulty``.

    A single pass over a load yields its sessions and row counts, and shows whether it satisfies the constraints.
    """
    when_clauses = " ".join(
        f"WHEN '{table}' THEN {null_violation_sql(table)} OR session_id = ''"
        for table in FACT_TABLES
    )
    summaries = to_session_summaries(
        routed, "target", f"CASE target {when_clauses} ELSE false END AS is_faulty"
    )
    grouped = summaries.groupBy("target", "session_id", "user_email")
    return grouped.agg(*summary_aggregates(), bool_or("is_faulty").alias("is_faulty"))


def quarantine_violations(routed: DataFrame, employees: DataFrame) -> DataFrame:
    """Reroute events that would violate a constraint to the 'broken_constraint' target and record the reason."""
    target = col("target")
    user_email = col("user_email")
    checks = [
        user_email.isNull(),
        isnull("_listed"),
        col("session_id").isNull() | (col("session_id") == ""),
        (target == "api_requests") & isnull("model"),
        (target == "tool_events") & isnull("tool_name"),
    ]
    reason = when(
        is_fact(),
        coalesce(
            *[
                when(check, msg)
                for check, msg in zip(checks, VIOLATION_REASONS, strict=True)
            ]
        ),
    )
    has_violation = col("_problem").isNotNull()
    payload_json = coalesce(
        *[
            when(
                target == table,
                to_json(
                    struct(*[field.name for field in fields]), _QUARANTINE_JSON_OPTIONS
                ),
            )
            for table, fields in _QUARANTINE_PAYLOAD_FIELDS.items()
        ]
    )
    employee_lookup = employees.selectExpr("email AS user_email", "true AS _listed")
    return (
        join_lookup(routed, employee_lookup, ["user_email"], "event_id", "left")
        .withColumn("_problem", reason)
        .withColumns(
            {
                "target": when(has_violation, BROKEN_CONSTRAINT).otherwise(target),
                "reason": coalesce("_problem", "reason"),
                "payload": when(has_violation, payload_json).otherwise(col("payload")),
            }
        )
        .drop("_listed", "_problem")
    )


def restore_quarantined_events(quarantined: DataFrame) -> DataFrame:
    """Convert rows quarantined by ``quarantine_violations`` back into routed events."""
    schema = make_struct(
        **{
            field.name: field.dataType
            for fields in _QUARANTINE_PAYLOAD_FIELDS.values()
            for field in fields
        }
    )
    return quarantined.filter(col("fault") == BROKEN_CONSTRAINT).select(
        col("table_name").alias("target"),
        "table_name",
        *[lit(None).cast("string").alias(name) for name in ("reason", "payload")],
        "logged_month",
        *LINEAGE_COLUMNS,
        "event_id",
        inline(
            array(from_json(quarantined["payload"], schema, _QUARANTINE_JSON_OPTIONS))
        ),
    )
