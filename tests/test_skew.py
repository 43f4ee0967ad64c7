"""Salted joins and group aggregates match the unsalted results while spreading a hot key across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from meterlake.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    detect_hot_keys,
    join_lookup,
    with_group_aggregates,
)
from meterlake.session import fits_broadcast
from tests.comparing import assert_rows

NUM_ROWS = 9000


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame with key 0 in a third of its rows, and configure Spark to treat it as a large table."""
    configure(
        {
            MIN_HOT_ROWS_SETTING: 100,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    return spark.range(NUM_ROWS).selectExpr("if(id % 3 = 0, 0, id div 10) AS key", "id")


def get_max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def test_hot_key_must_exceed_average_partition_size_and_min_rows(rows, configure):
    assert_rows(
        rows.filter(detect_hot_keys(rows, ["key"])).select("key").distinct(), [(0,)]
    )
    configure({MIN_HOT_ROWS_SETTING: NUM_ROWS})
    assert detect_hot_keys(rows, ["key"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_is_salted_above_broadcast_threshold(spark, rows, how):
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "string(id) AS label")
    joined_df = join_lookup(rows, lookup_df, ["key"], "id", how)
    assert_rows(joined_df, rows.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < NUM_ROWS / 10


def test_fits_broadcast_respects_auto_broadcast_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert fits_broadcast(spark.range(1000)) and not fits_broadcast(
        spark.range(1_000_000)
    )


def test_group_aggregates_match_window_aggregates(rows):
    totals_df = with_group_aggregates(rows, "key", "id", F.sum, in_all=col("id"))
    assert_rows(
        totals_df,
        rows.withColumn("in_all", F.sum("id").over(Window.partitionBy("key"))),
    )
    assert get_max_partition_size(totals_df) < NUM_ROWS / 10
