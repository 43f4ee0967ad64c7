"""Rolling z-score anomaly detection for daily time series ``(keys, ds, y)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    greatest,
    lit,
    stddev_samp,
    when,
)

from meterlake.models.forecast import MIN_DAYS, filter_min_days

Z_THRESHOLD = 2.0
NEIGHBOURS = 3

# Lower bound on the standard deviation, so rounding noise in a constant window does not produce huge z-scores.
_MIN_DEVIATION = 0.001


def detect_anomalies(
    series: DataFrame, keys: Sequence[str] = (), threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute each day's z-score over a window of up to three rows on each side. Series under 7 days are dropped.

    The seven-row window includes the current row, so no score can exceed 6 / sqrt(7), about 2.27.
    """
    window = (
        Window.partitionBy(*keys).orderBy("ds").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    )
    z = (col("y") - col("rolling_mean")) / greatest("rolling_std", lit(_MIN_DEVIATION))
    return (
        filter_min_days(series, keys, MIN_DAYS)
        .select(
            *keys,
            "ds",
            "y",
            avg("y").over(window).alias("rolling_mean"),
            stddev_samp("y").over(window).alias("rolling_std"),
        )
        .withColumns(
            {
                "z_score": z,
                "is_anomaly": F.abs(z) > threshold,
                "anomaly_type": when(z > threshold, "spike")
                .when(z < -threshold, "drop")
                .otherwise("normal"),
            }
        )
    )


def filter_anomalies(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return only the spikes and drops, each with the ``anomaly_count`` of its series."""
    anomaly_count = count("*").over(Window.partitionBy(*keys))
    return (
        scores.filter("is_anomaly")
        .drop("is_anomaly")
        .withColumn("anomaly_count", anomaly_count)
    )


def anomaly_details(scores: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the ``filter_anomalies`` output for display, sorted and rounded to two decimal places."""
    rounded_cols = [
        bround(name, 2).alias(name) for name in ("y", "rolling_mean", "z_score")
    ]
    details = filter_anomalies(scores, keys).select(
        *keys, "ds", *rounded_cols, "anomaly_type", "anomaly_count"
    )
    return details.orderBy(*keys, "ds")
