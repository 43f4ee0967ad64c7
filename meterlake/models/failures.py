"""Predict the probability that a tool run fails, using only information available before its result.

Failures vary by tool and are correlated within sessions, so the logistic regression uses three features: the tool's
failure rate in the training period, the session's prior outcomes, and whether the call was rejected.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)
from pyspark.sql.types import ArrayType

from meterlake.functions.times import utc_date
from meterlake.operators.ordered import WindowScan, scan_groups
from meterlake.operators.skew import join_lookup
from meterlake.operators.tools import is_result
from meterlake.schemas import DOUBLE, LONG, STRING, make_struct
from meterlake.session import create_small_dataframe
from meterlake.sources.scratch import materialize

HOLDOUT_DAYS = 14
FEATURES = ("tool_log_odds", "session_log_ratio", "was_rejected")

# Pseudo-count of runs at the overall failure rate, which shrinks the rates of rarely used tools towards it.
TOOL_PRIOR_RUNS = 20

# Pseudo-count added to a session's observed and expected failures, which shrinks their ratio towards 1.
SESSION_PRIOR_FAILURES = 2.0

_RIDGE = 1e-4
_PROBABILITY_FLOOR = 1e-6

_REGRESSION_SCHEMA = make_struct(
    training_runs=LONG,
    training_failures=LONG,
    features=ArrayType(STRING),
    weights=ArrayType(DOUBLE),
    intercept=DOUBLE,
)


def prepare_tool_runs(
    tool_events: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return runs with a known outcome, with counts of strictly earlier runs and failures in the same session.

    ``is_scored`` flags runs in the last ``holdout_days`` days, which are held out of training.
    """
    runs = tool_events.filter(is_result() & isnotnull("success"))
    # Emit two rows per run: one reads the running counts and one updates them. Updates sort after all reads at the
    # same timestamp, so a run never sees its own outcome or that of a simultaneous run.
    timeline = runs.select(
        "id",
        "session_id",
        "timestamp",
        "tool_name",
        col("decision").eqNullSafe("reject").alias("was_rejected"),
        (~col("success")).alias("failed"),
        explode(lit([False, True])).alias("tells"),
    )
    is_update = col("tells")
    counters = {
        "earlier_runs": is_update.cast("int"),
        "earlier_failures": (is_update & col("failed")).cast("int"),
    }
    last_day = runs.agg(utc_date(F.max("timestamp"))).scalar()
    return (
        scan_groups(
            timeline,
            WindowScan(["session_id"], ["timestamp", "tells"], running=counters),
        )
        .filter(~is_update)
        .withColumn(
            "is_scored", datediff(last_day, utc_date("timestamp")) < holdout_days
        )
        .drop("session_id", "timestamp", "tells")
    )


def _log_odds(rate: Column) -> Column:
    return log(rate / (1 - rate))


def _with_features(
    runs: DataFrame, tool_rates: DataFrame, base_rate: float
) -> DataFrame:
    observed = col("earlier_failures") + SESSION_PRIOR_FAILURES
    expected = col("earlier_runs") * base_rate + SESSION_PRIOR_FAILURES
    features = array(
        _log_odds(coalesce("failure_rate", lit(base_rate))),
        log(observed / expected),
        col("was_rejected").cast("double"),
    )
    return join_lookup(runs, tool_rates, ["tool_name"], "id", "left").withColumn(
        "features", features
    )


@dataclass(frozen=True)
class FailureModel:
    """A fitted model: ``failure_rate`` per ``tool_name``, a base rate for unseen tools, and ``FEATURES`` weights."""

    tool_rates: DataFrame
    training_runs: int
    training_failures: int
    weights: list[float]
    intercept: float

    @property
    def base_rate(self) -> float:
        """The overall failure rate, smoothed to lie strictly between 0 and 1."""
        return _smoothed_rate(self.training_failures, self.training_runs)

    def score(self, runs: DataFrame) -> DataFrame:
        """Predict ``failure_probability`` for ``prepare_tool_runs`` output. Empty if there was no training data."""
        logit = (
            sum(
                col("features")[index] * weight
                for index, weight in enumerate(self.weights)
            )
            + self.intercept
        )
        probability = _PROBABILITY_FLOOR + (1 - 2 * _PROBABILITY_FLOOR) / (
            1 + exp(-logit)
        )
        return (
            _with_features(runs, self.tool_rates, self.base_rate)
            .filter(lit(self.training_runs > 0))
            .select(
                "id", "tool_name", "failed", probability.alias("failure_probability")
            )
        )

    def log_losses(self, scores: DataFrame) -> DataFrame:
        """Return one row with the mean log loss of the model and of a baseline predicting the training failure rate."""

        def mean_log_loss(probability: Column) -> Column:
            likelihood = when(col("failed"), probability).otherwise(1 - probability)
            return avg(-log(greatest(likelihood, lit(_PROBABILITY_FLOOR))))

        return scores.agg(
            count("*").alias("scored_runs"),
            mean_log_loss(col("failure_probability")).alias("model_log_loss"),
            mean_log_loss(
                lit(self.training_failures / max(1, self.training_runs))
            ).alias("constant_log_loss"),
        )

    def to_tables(self) -> dict[str, DataFrame]:
        """Serialize the model to two tables."""
        row = (
            self.training_runs,
            self.training_failures,
            FEATURES,
            self.weights,
            self.intercept,
        )
        regression = create_small_dataframe(
            self.tool_rates.sparkSession, _REGRESSION_SCHEMA, [row]
        )
        return {"tool_rates": self.tool_rates, "regression": regression}

    @classmethod
    def from_tables(
        cls, tool_rates: DataFrame, regression: DataFrame
    ) -> "FailureModel":
        """Load a model from the output of ``to_tables``."""
        row = regression.first()
        return cls(
            tool_rates,
            row.training_runs,
            row.training_failures,
            row.weights,
            row.intercept,
        )


def _smoothed_rate(failure_count: int, run_count: int) -> float:
    return (failure_count + 0.5) / (run_count + 1)


def fit_failure_model(runs: DataFrame) -> FailureModel:
    """Fit the model on ``prepare_tool_runs`` output, which is scanned three times and should be materialized."""
    counts = [count("*").alias("runs"), count_if("failed").alias("failures")]
    training_runs, training_failures = runs.agg(*counts).first()
    base_rate = _smoothed_rate(training_failures, training_runs)
    rate = (col("failures") + TOOL_PRIOR_RUNS * base_rate) / (
        col("runs") + TOOL_PRIOR_RUNS
    )
    tool_rates = materialize(
        runs.groupBy("tool_name")
        .agg(*counts)
        .select("tool_name", rate.alias("failure_rate"))
    )
    if training_failures in (0, training_runs):
        # A regression needs both classes, so fall back to the per-tool rates.
        return FailureModel(
            tool_rates, training_runs, training_failures, [1.0, 0.0, 0.0], 0.0
        )

    # Aggregate runs with identical features and label into one weighted row. This does not change the fit.
    examples = (
        _with_features(runs, tool_rates, base_rate)
        .groupBy("features", col("failed").cast("double").alias("label"))
        .count()
        .withColumn("features", array_to_vector("features"))
    )
    lr_model = LogisticRegression(weightCol="count", regParam=_RIDGE, tol=1e-5).fit(
        examples
    )
    weights = lr_model.coefficients.toArray().tolist()
    return FailureModel(
        tool_rates, training_runs, training_failures, weights, lr_model.intercept
    )
