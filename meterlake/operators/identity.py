"""Identity resolution: group emails that are linked, directly or transitively, by a shared account or device.

The groups are connected components, found with the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations scales
with the logarithm of a component's size rather than with its diameter. One shared device can link a large fraction
of all users, so every neighbourhood aggregation is salted to handle skew.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    least,
    lit,
    when,
)

from meterlake.operators.attributes import attribute
from meterlake.operators.skew import with_group_aggregates
from meterlake.sources.scratch import materialize, staged


def _build_edges(df: DataFrame, high: Column | str, low: Column | str) -> DataFrame:
    """Build distinct edges from the ``high`` email to the smaller ``low`` email, excluding self-loops."""
    return (
        df.select(high, low)
        .toDF("high", "low")
        .filter(col("high") != col("low"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric_edges = edges.toDF("email", "other").union(edges.select("low", "high"))
    edges_with_min = with_group_aggregates(
        symmetric_edges, "email", "other", F.min, smallest=least("email", "other")
    )
    return _build_edges(
        edges_with_min.filter(col("other") > col("email")), "other", "smallest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    edges_with_min = with_group_aggregates(
        edges, "high", "low", F.min, smallest=col("low")
    )
    source_node = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return _build_edges(edges_with_min, source_node, "smallest")


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either its component's root (smallest email) or has a single edge, to that root."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "email")
    degrees = endpoints.groupBy("email").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("is_high")
    )
    return degrees.filter(col("is_high") & (col("links") > 1)).isEmpty()


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Iterate until each email (``high``) links directly to the smallest email in its component (``low``)."""
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges))
        while not _has_converged(edges):
            # Each iteration's staged table is deleted as soon as the next one is written.
            with stack.pop_all():
                edges = stack.enter_context(staged(_small_star(_large_star(edges))))
        return materialize(edges)


def resolve_linked_accounts(events: DataFrame, employees: DataFrame) -> DataFrame:
    """Return one row per email with its group's smallest email, size and employee count.

    Emails from both valid and invalid events are included.
    """
    identities = materialize(
        events.select(
            attribute("user.email").alias("user_email"),
            attribute("user.account_uuid").alias("account"),
            col("resource")["user.serial"].alias("device"),
        )
        .filter(col("user_email") != "")
        .distinct()
    )
    identifiers = (
        identities.unpivot("user_email", ["account", "device"], "kind", "value")
        .filter(col("value") != "")
        .select("user_email", concat_ws(":", "kind", "value").alias("identifier"))
    )
    # Linking each email to the smallest one with the same identifier connects them without generating every pair.
    with_min_email = with_group_aggregates(
        identifiers, "identifier", "user_email", F.min, first_holder=col("user_email")
    )
    components = _find_connected_components(
        _build_edges(with_min_email, "user_email", "first_holder")
    )

    members = (
        identities.select("user_email")
        .distinct()
        .join(components, col("user_email") == col("high"), "left")
        .join(employees, col("user_email") == col("email"), "left")
        .select(
            "user_email",
            coalesce("low", "user_email").alias("group_email"),
            isnotnull("email").alias("is_employee"),
        )
    )
    count_exprs = {
        "group_size": lit(1),
        "employee_count": col("is_employee").cast("int"),
    }
    return with_group_aggregates(
        members, "group_email", "user_email", F.sum, **count_exprs
    ).select("user_email", "group_email", "group_size", "employee_count", "is_employee")
