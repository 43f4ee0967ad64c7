"""Table exports for downstream systems. A rerun replaces the previous export.

After an export, any reader of ``<output_dir>/<table>`` sees only the new files. Each function returns the new snapshot.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from meterlake.functions.numbers import finite_or_null
from meterlake.operators.packing import BATCH_SIZE, pack_log_batches
from meterlake.schemas import EMPLOYEES_SCHEMA, quoted
from meterlake.sources.store import CSV, JSON_LINES, TEXT_LINES, Snapshot, TableStore


def _nullify_non_finite(column: Column, data_type: DataType) -> Column:
    """Recursively replace NaN and infinity with null, since JSON cannot represent them."""
    match data_type:
        case DoubleType() | FloatType():
            return finite_or_null(column)
        case ArrayType():
            return transform(
                column,
                lambda element: _nullify_non_finite(element, data_type.elementType),
            )
        case MapType():
            return transform_values(
                column, lambda _, value: _nullify_non_finite(value, data_type.valueType)
            )
        case StructType():
            fields = [
                _nullify_non_finite(column[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            ]
            return when(column.isNotNull(), struct(*fields))
    return column


def _sanitise_for_json(df: DataFrame) -> DataFrame:
    types_to_sanitise = DoubleType | FloatType | ArrayType | MapType | StructType
    fields = [
        field for field in df.schema if isinstance(field.dataType, types_to_sanitise)
    ]
    return df.withColumns(
        {
            field.name: _nullify_non_finite(col(quoted(field.name)), field.dataType)
            for field in fields
        }
    )


def export_records(
    spark: SparkSession, results: Mapping[str, DataFrame], output_dir: str
) -> Snapshot:
    """Publish results in one snapshot as strict JSON Lines: every column is a key, and non-finite numbers are null."""
    records = {name: _sanitise_for_json(df) for name, df in results.items()}
    return TableStore(spark, output_dir).export(records, JSON_LINES)


def export_employees(employees: DataFrame, output_dir: str) -> Snapshot:
    """Publish the employee directory as the CSV table ``employees``, quoted where needed so that values round-trip."""
    return TableStore(employees.sparkSession, output_dir).export(
        {"employees": employees.select(EMPLOYEES_SCHEMA.names)}, CSV
    )


def export_log_batches(
    events: DataFrame, output_dir: str, batch_size: int = BATCH_SIZE
) -> Snapshot:
    """Publish decoded events as the JSON Lines table ``log_lines``, in the input format of the load jobs."""
    return TableStore(events.sparkSession, output_dir).export(
        {"log_lines": pack_log_batches(events, batch_size)}, TEXT_LINES
    )
