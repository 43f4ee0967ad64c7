"""Distributed union-find using only DataFrame operations.

Each iteration attaches every node to its smallest neighbour, compresses paths by pointer jumping, and relabels edges
with their roots. Any root with edges is merged within two iterations, so the iteration count is logarithmic in the
component size. Intermediate tables are materialized to shared storage, so losing an executor only recomputes one step.
Lookup joins salt hot roots to handle skew.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from meterlake.operators.skew import (
    DEFAULT_MIN_HOT_ROWS,
    MIN_HOT_ROWS_SETTING,
    join_lookup,
)
from meterlake.sources.scratch import materialize

# The edge count only decreases, so write parallelism is based on that count rather than on the cluster size.
_LINKS_PER_TASK = 500_000


def look_up(
    df: DataFrame, lookup: DataFrame, key: str, member: str | None, how: str = "inner"
) -> DataFrame:
    """Run ``join_lookup`` salted by ``member`` if given; otherwise use a plain join, which avoids counting keys."""
    return (
        join_lookup(df, lookup, [key], member, how)
        if member
        else df.join(lookup, key, how)
    )


def may_have_hot_keys(df: DataFrame, max_rows_expr: str = "count(*)") -> bool:
    """Return whether any key in a materialized table may need salting.

    ``max_rows_expr`` is a cheap aggregate that gives an upper bound on the rows per key.
    """
    min_hot_rows = int(
        df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS))
    )
    return (df.selectExpr(max_rows_expr).first()[0] or 0) > min_hot_rows


def with_root(
    df: DataFrame,
    forest: DataFrame,
    node_col: str,
    root_col: str = "root",
    member: str | None = None,
) -> DataFrame:
    """Add the root of each row's node. If ``node_col`` may be skewed, ``member`` should distinguish a node's rows."""
    joined = look_up(
        df,
        forest.select("node", "root").toDF(node_col, "_above"),
        node_col,
        member,
        "left",
    )
    return joined.withColumn(root_col, coalesce("_above", node_col)).drop("_above")


def _canonical_edges(pairs: DataFrame) -> DataFrame:
    ordered = pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )
    return ordered.filter(col("high") != col("low")).distinct()


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node points directly to its root."""
    member = "node" if may_have_hot_keys(forest) else None
    while True:
        grandparents = with_root(forest, forest, "root", "higher", member)
        has_changed = (col("higher") != col("root")).alias("moved")
        forest = materialize(
            grandparents.select("node", col("higher").alias("root"), has_changed)
        )
        if forest.filter("moved").isEmpty():
            return forest.drop("moved")


def connected_components(
    pairs: DataFrame, forest: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots have no row of their own. To extend an earlier result, pass it as ``forest`` with edges between its roots.
    """
    edges = materialize(_canonical_edges(pairs))
    forests = [] if forest is None else [forest]
    while num_tasks := math.ceil(edges.count() / _LINKS_PER_TASK):
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        forests.append(_compress_paths(materialize(parents.coalesce(num_tasks))))
        low_col, high_col = (
            ("low", "high") if may_have_hot_keys(edges) else (None, None)
        )
        roots = with_root(
            with_root(edges, forests[-1], "high", "one", low_col),
            forests[-1],
            "low",
            "other",
            high_col,
        )
        edges = materialize(
            _canonical_edges(roots.select("one", "other")).coalesce(num_tasks)
        )
    if len(forests) > 1:
        return _compress_paths(reduce(DataFrame.unionByName, forests))
    return forests[0] if forests else edges.toDF("node", "root")
