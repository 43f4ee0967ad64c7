"""Cluster users into behavioural segments, from light to power users.

Uses k-means initialized from spend quantiles. MLlib's k-means initializes from a random sample that depends on the
partitioning; this initialization gives the same segments on any Spark cluster, and they fit at least as well as the
quantile buckets. Each iteration is one aggregation over the users and collects only per-segment statistics.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from meterlake.functions.numbers import safe_divide, total
from meterlake.functions.times import utc_date
from meterlake.operators.ordered import WindowScan, scan_slices
from meterlake.operators.tools import is_result
from meterlake.schemas import DOUBLE, LONG, STRING, make_struct
from meterlake.session import create_small_dataframe

FEATURES = ("request_count", "active_days", "total_cost", "tools_per_request")
NUM_SEGMENTS = 4

# The fit converges once at most this fraction of users would be reassigned. It fails if MAX_PASSES is not enough.
CONVERGENCE_THRESHOLD = 0.01
MAX_PASSES = 200

# A standard deviation below this is floating-point noise, and the feature is treated as constant.
_MIN_DEVIATION = 1e-12

Point = list[float]

_MODEL_SCHEMA = make_struct(
    segment=LONG,
    features=ArrayType(STRING),
    **dict.fromkeys(
        ("scaling_mean", "scaling_deviation", "centre", "mean_point"), ArrayType(DOUBLE)
    ),
)


def user_behaviour(requests: DataFrame, tool_events: DataFrame) -> DataFrame:
    """Compute the ``FEATURES`` for every user with at least one request."""
    per_user = requests.groupBy("user_email").agg(
        count("*").alias("request_count"),
        count_distinct(utc_date("timestamp")).alias("active_days"),
        total("cost_usd").alias("total_cost"),
    )
    run_counts = tool_events.filter(is_result()).groupBy("user_email").count()
    return (
        per_user.join(run_counts, "user_email", "left")
        .withColumn(
            "tools_per_request", safe_divide(zeroifnull("count"), "request_count")
        )
        .select("user_email", *FEATURES)
    )


def _log_scale(feature: str) -> Column:
    return log1p(greatest(feature, lit(0)))


def _scaled_feature_vector(means: Point, stddevs: Point) -> Column:
    return array(
        *[
            (
                (_log_scale(feature) - mean) / stddev
                if stddev > _MIN_DEVIATION
                else lit(0.0)
            )
            for feature, mean, stddev in zip(FEATURES, means, stddevs)
        ]
    )


def _squared_distances_sql(centres: list[Point]) -> str:
    """Build SQL for the squared distance from the ``point`` column to each centre.

    The centres are passed as one array literal. Scalar literals would be inlined into the generated code, forcing
    Spark to recompile it on every iteration.
    """
    values = ", ".join(
        "array({})".format(", ".join(f"{value!r}D" for value in centre))
        for centre in centres
    )
    distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(FEATURES))
    )
    return f"transform(array({values}), centre -> {distance})"


def _nearest_centre(centres: list[Point]) -> Column:
    return expr(
        f"array_min(transform({_squared_distances_sql(centres)}, (distance, index) -> (distance, index))).index + 1"
    )


def _mean_vector() -> Column:
    return array(*[expr(f"avg(point[{axis}])") for axis in range(len(FEATURES))]).alias(
        "mean"
    )


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters, plus each segment's assignment centre and its members' mean feature vector."""

    means: Point
    deviations: Point
    centres: list[Point]
    mean_points: list[Point]

    def assign(self, user_features: DataFrame) -> DataFrame:
        """Add each user's ``segment``, numbered from 1 by ascending mean cost. Also works for unseen users."""
        segment = (
            _nearest_centre(self.centres) if self.centres else lit(None).cast("int")
        )
        points = user_features.withColumn(
            "point", _scaled_feature_vector(self.means, self.deviations)
        )
        return points.withColumn("segment", segment).drop("point")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row per segment. Every array follows the order of ``features``."""
        rows = [
            (segment, FEATURES, self.means, self.deviations, centre, mean_point)
            for segment, (centre, mean_point) in enumerate(
                zip(self.centres, self.mean_points), start=1
            )
        ]
        return create_small_dataframe(spark, _MODEL_SCHEMA, rows)

    @classmethod
    def from_table(cls, table: DataFrame) -> "SegmentModel":
        """Load a model from the output of ``to_table``."""
        rows = sorted(table.collect(), key=lambda row: row.segment)
        if not rows:
            return cls([0.0] * len(FEATURES), [0.0] * len(FEATURES), [], [])
        centres = [row.centre for row in rows]
        mean_points = [row.mean_point for row in rows]
        return cls(
            rows[0].scaling_mean, rows[0].scaling_deviation, centres, mean_points
        )


def _init_centres_by_spend(points: DataFrame, num_segments: int) -> list[Point]:
    rank_scan = WindowScan(
        [],
        ["total_cost", "user_email"],
        running={"rank": lit(1)},
        totals={"users": lit(1)},
    )
    bucket = floor((col("rank") - 1) * num_segments / col("users"))
    return [
        row.mean
        for row in sorted(
            scan_slices(points, rank_scan).groupBy(bucket).agg(_mean_vector()).collect()
        )
    ]


def _compute_cluster_stats(
    points: DataFrame, centres: list[Point], previous_centres: list[Point]
) -> list[Row]:
    """Return statistics for each non-empty cluster, including users reassigned relative to ``previous_centres``."""
    assignments = points.withColumns(
        {
            "centre": _nearest_centre(centres),
            "before": _nearest_centre(previous_centres),
        }
    )
    stats = assignments.groupBy("centre").agg(
        count("*").alias("users"),
        count_if(col("centre") != col("before")).alias("moved"),
        avg("total_cost").alias("cost"),
        _mean_vector(),
    )
    return sorted(stats.collect())


def _find_farthest_point(points: DataFrame, centres: list[Point]) -> list[Point]:
    """Return a list with the point farthest from its nearest centre, or an empty list if all points lie on centres."""
    distances = points.selectExpr(
        f"array_min({_squared_distances_sql(centres)}) AS gap", "point"
    )
    squared_distance, point = distances.agg(F.max(struct("gap", "point"))).first()[0]
    return [point] if squared_distance > _MIN_DEVIATION else []


def fit_segments(
    user_features: DataFrame, num_segments: int = NUM_SEGMENTS
) -> SegmentModel:
    """Fit up to ``num_segments`` segments on ``user_behaviour`` output.

    The input is scanned repeatedly and should be materialized.
    """
    means, stddevs = user_features.agg(
        *[
            array(*[zeroifnull(agg_fn(_log_scale(name))) for name in FEATURES])
            for agg_fn in (avg, stddev_pop)
        ]
    ).first()
    points = user_features.select(
        "user_email",
        "total_cost",
        _scaled_feature_vector(means, stddevs).alias("point"),
    )
    centres = _init_centres_by_spend(points, num_segments)
    if not centres:
        return SegmentModel(means, stddevs, [], [])

    stats = _compute_cluster_stats(points, centres, centres)
    for _ in range(MAX_PASSES):
        new_centres = [row.mean for row in stats]
        reseeded = (
            _find_farthest_point(points, new_centres)
            if len(stats) < num_segments
            else []
        )
        new_stats = _compute_cluster_stats(
            points, new_centres + reseeded, [centres[row.centre - 1] for row in stats]
        )
        reassigned_count = sum(row.moved for row in new_stats)
        user_count = sum(row.users for row in new_stats)
        if not reseeded and reassigned_count <= CONVERGENCE_THRESHOLD * user_count:
            break
        centres, stats = new_centres + reseeded, new_stats
    else:
        raise RuntimeError(
            f"The segments have not settled after {MAX_PASSES} passes, so there is no model"
        )

    stats.sort(key=lambda row: row.cost)
    return SegmentModel(
        means,
        stddevs,
        [centres[row.centre - 1] for row in stats],
        [row.mean for row in stats],
    )
