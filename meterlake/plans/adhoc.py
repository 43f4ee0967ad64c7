"""Ad hoc SQL queries over the warehouse."""

import re
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import WAREHOUSE_TABLES
from meterlake.tables import Tables


def run_sql(
    spark: SparkSession,
    tables: Tables,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the six warehouse tables, with ``:name`` parameter markers.

    Parameters are bound as values and never interpolated into the SQL text. Table names are scoped to this query, so
    existing session views are unaffected and queries on different warehouses can run concurrently.
    """
    views = {name: f"{name}_{uuid.uuid4().hex}" for name in WAREHOUSE_TABLES}
    ctes = ", ".join(f"{name} AS (TABLE {view})" for name, view in views.items())
    query = re.sub(r"[\s;]+\Z", "", sql)
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(f"WITH {ctes} ({query}\n)", args=dict(parameters or {}))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)
