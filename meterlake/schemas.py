"""Explicit schemas for all inputs and stored tables. Schema inference is never used.

All timestamps are UTC and stored as TIMESTAMP_NTZ, so results never depend on the session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()
STRING_MAP = MapType(STRING, STRING)


def make_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains a dot."""
    return "`" + name.replace("`", "``") + "`"


# An event's ``body`` is this prefix followed by its kind.
EVENT_PREFIX = "assistant."

# Required event attributes, in validation order. Common attributes are checked first.
COMMON_ATTRIBUTES = ("event.timestamp", "session.id", "user.email")
KIND_ATTRIBUTES = {
    "api_request": (
        "model",
        "input_tokens",
        "output_tokens",
        "cost_usd",
        "duration_ms",
    ),
    "tool_decision": ("tool_name", "decision", "source"),
    "tool_result": ("tool_name", "success", "duration_ms"),
    "user_prompt": ("prompt_length",),
    "api_error": ("error", "status_code"),
}

# Event kinds stored in each fact table.
FACT_KINDS = {
    "api_requests": ("api_request",),
    "tool_events": ("tool_decision", "tool_result"),
    "user_prompts": ("user_prompt",),
    "api_errors": ("api_error",),
}
FACT_TABLES = tuple(FACT_KINDS)
WAREHOUSE_TABLES = ("employees", "sessions", *FACT_TABLES)

# Read scalars and entries as strings so numbers keep their precision and a type mismatch cannot affect other fields.
LOG_BATCH_SCHEMA = make_struct(
    messageType=STRING,
    owner=STRING,
    logGroup=STRING,
    logStream=STRING,
    subscriptionFilters=ArrayType(STRING),
    logEvents=ArrayType(STRING),
    year=STRING,
    month=STRING,
    day=STRING,
)
# VariantType is needed to distinguish a JSON string message from a JSON object.
LOG_ENTRY_SCHEMA = make_struct(id=STRING, timestamp=STRING, message=VariantType())
EVENT_SCHEMA = make_struct(
    body=STRING,
    attributes=STRING_MAP,
    scope=make_struct(name=STRING, version=STRING),
    resource=STRING_MAP,
)

EMPLOYEES_SCHEMA = make_struct(
    email=STRING, full_name=STRING, practice=STRING, level=STRING, location=STRING
)

_COMMON_FACT_FIELDS = {
    "id": LONG,
    "session_id": STRING,
    "user_email": STRING,
    "timestamp": TIMESTAMP_NTZ,
}

TABLE_SCHEMAS = {
    "log_lines": make_struct(line_id=LONG, log_stream=STRING, line=STRING),
    "raw_events": StructType(
        [*make_struct(event_id=STRING, logged_at=TIMESTAMP_NTZ), *EVENT_SCHEMA]
    ),
    "employee_files": make_struct(
        file_id=LONG, exported_at=TIMESTAMP_NTZ, content=STRING
    ),
    "employees": EMPLOYEES_SCHEMA,
    "sessions": make_struct(
        session_id=STRING,
        user_email=STRING,
        started_at=TIMESTAMP_NTZ,
        ended_at=TIMESTAMP_NTZ,
        event_count=LONG,
        total_cost_usd=DOUBLE,
        total_input_tokens=LONG,
        total_output_tokens=LONG,
    ),
    "api_requests": make_struct(
        **_COMMON_FACT_FIELDS,
        model=STRING,
        input_tokens=LONG,
        output_tokens=LONG,
        cache_read_tokens=LONG,
        cache_creation_tokens=LONG,
        cost_usd=DOUBLE,
        duration_ms=LONG,
    ),
    "tool_events": make_struct(
        **_COMMON_FACT_FIELDS,
        event_type=STRING,
        tool_name=STRING,
        decision=STRING,
        decision_source=STRING,
        success=BOOLEAN,
        duration_ms=LONG,
    ),
    "user_prompts": make_struct(**_COMMON_FACT_FIELDS, prompt_length=LONG),
    "api_errors": make_struct(
        **_COMMON_FACT_FIELDS,
        model=STRING,
        error=STRING,
        status_code=STRING,
        attempt=LONG,
        duration_ms=LONG,
    ),
}
