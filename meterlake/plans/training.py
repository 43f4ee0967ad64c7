"""Jobs that save a trained model or sketches, then compute their results from the saved artifacts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.models.failures import FailureModel, fit_failure_model, prepare_tool_runs
from meterlake.models.segments import SegmentModel, fit_segments, user_behaviour
from meterlake.operators.sketches import active_users_by_period, daily_user_sketches
from meterlake.sources.scratch import materialize, staged
from meterlake.sources.store import Snapshot, TableStore
from meterlake.tables import Tables

logger = logging.getLogger(__name__)


def load_segment_model(snapshot: Snapshot) -> SegmentModel:
    """Load the model saved by ``segment_users``, for assigning new users to segments."""
    return SegmentModel.from_table(snapshot.read("segments"))


def segment_users(spark: SparkSession, tables: Tables, model_dir: str) -> DataFrame:
    """Fit and save the segmentation model, and return each user's behavioural features and segment."""
    features = materialize(
        user_behaviour(tables["api_requests"], tables["tool_events"])
    )
    snapshot = TableStore(spark, model_dir).publish(
        {"segments": fit_segments(features).to_table(spark)}
    )
    return load_segment_model(snapshot).assign(features)


def load_failure_model(snapshot: Snapshot) -> FailureModel:
    """Load the model saved by ``score_tool_failures``, for scoring new tool runs."""
    return FailureModel.from_tables(
        snapshot.read("tool_rates"), snapshot.read("regression")
    )


def score_tool_failures(
    spark: SparkSession, tables: Tables, model_dir: str
) -> DataFrame:
    """Train on all but the latest two weeks of tool runs, then score that holdout period with the saved model.

    The model, the ``scores`` and their ``log_losses`` are published in one transaction. Returns the scores.
    """
    store = TableStore(spark, model_dir)
    with staged(
        prepare_tool_runs(tables["tool_events"])
    ) as runs, store.transaction() as draft:
        for name, df in (
            fit_failure_model(runs.filter(~col("is_scored"))).to_tables().items()
        ):
            draft.replace(name, df)
        model = load_failure_model(draft)
        draft.replace("scores", model.score(runs.filter("is_scored")))
        draft.replace("log_losses", model.log_losses(draft.read("scores")))
    snapshot = store.snapshot(draft.version)
    logger.info("Tool failure model: %s", snapshot.read("log_losses").first().asDict())
    return snapshot.read("scores")


def estimate_active_users(
    spark: SparkSession, tables: Tables, sketch_dir: str
) -> DataFrame:
    """Save one user sketch per practice and day, and estimate daily, weekly and monthly users from those alone."""
    events = reduce(
        DataFrame.union,
        [df.select("user_email", "timestamp") for df in tables.facts().values()],
    )
    snapshot = TableStore(spark, sketch_dir).publish(
        {"user_sketches": daily_user_sketches(events, tables["employees"])}
    )
    return active_users_by_period(snapshot.read("user_sketches"))
