"""Predefined queries and jobs. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of ``<table>.parquet`` files or, for queries that read only the six warehouse tables, a
published warehouse. Jobs that write take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.

Where a result can be expressed in SQL, a constant next to the function holds a DuckDB reference query over the same
tables. Reference queries are not designed to scale and share no logic with the Spark code; the tests compare each
function's output against its reference query.
"""
