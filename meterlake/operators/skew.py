"""Skew-resistant joins and group aggregations using key salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterlake.session import fits_broadcast, shuffle_partitions

# Salting has a fixed overhead, so keys with up to this many rows are never treated as hot. Read from the session config.
MIN_HOT_ROWS_SETTING = "spark.meterlake.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 50_000

_SALT_COLUMN = "_salt"


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Eagerly count rows per key and return a predicate matching the hot keys, or None if there are none.

    A key is hot if its row count exceeds both the configured minimum and the mean rows per shuffle partition. There
    are fewer hot keys than partitions, so they can be inlined in the plan. Keys are matched by hash: a collision only
    treats an extra key as hot and does not affect correctness.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    min_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    key_counts = rows.groupBy(key_hash.alias("group")).agg(count("*").alias("size"))
    avg_rows = key_counts.agg(F.sum("size") / shuffle_partitions(spark)).scalar()
    hot_hashes = [
        row["group"]
        for row in key_counts.filter(
            col("size") > greatest(lit(min_rows), avg_rows)
        ).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def _salt(rows: DataFrame, member: str) -> Column:
    return pmod(xxhash64(member), lit(shuffle_partitions(rows.sparkSession))).cast(
        "int"
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    member: str,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join ``rows`` to a ``lookup`` table that has at most one row per key.

    A lookup within Spark's broadcast threshold is joined directly. Otherwise, rows with hot keys are salted by the
    ``member`` column, which should vary within a key, and only those keys' lookup rows are replicated for every salt.
    """
    is_hot = None if fits_broadcast(lookup) else detect_hot_keys(rows, keys)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    max_salt = when(is_hot, shuffle_partitions(rows.sparkSession) - 1).otherwise(0)
    replicated = lookup.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))
    salted = rows.withColumn(
        _SALT_COLUMN, when(is_hot, _salt(rows, member)).otherwise(0)
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    member: str,
    agg_func: Callable[[Column | str], Column],
    **values: Column,
) -> DataFrame:
    """Add a column per value with its ``agg_func`` (``F.min``, ``F.max`` or ``F.sum``) over the rows sharing ``key``.

    A plain window would shuffle a whole group into one task. Instead, rows are salted by ``member`` and only the
    partial aggregates per salt are combined.
    """
    salted = rows.withColumn(_SALT_COLUMN, _salt(rows, member))
    partial_aggs = salted.groupBy(key, _SALT_COLUMN).agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    final_aggs = partial_aggs.withColumns(
        {name: agg_func(name).over(Window.partitionBy(key)) for name in values}
    )
    return salted.join(final_aggs, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)
