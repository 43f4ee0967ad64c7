"""Prevent expensive expressions from being evaluated more than once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_inline(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but prevent the optimizer from inlining their expressions.

    Catalyst collapses projections, and predicate pushdown copies a projected expression into the filter once per
    reference. This repeats expensive work and can make the generated method too large to JIT-compile, which is several
    times slower again. Projections are not collapsed across a generator, so one is used as an optimization barrier.
    """
    struct_col = struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        inline(array(struct_col))
    )
