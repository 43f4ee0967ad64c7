"""Exactly-once micro-batch writes to a set of tables."""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake.plans.layouts import MERGE_FUNCTIONS
from meterlake.session import SHUFFLE_PARTITIONS
from meterlake.sources.scratch import staged
from meterlake.sources.store import Draft, TableStore

# Number of same-tier loads in a partition that triggers their compaction into one.
COMPACT_AFTER_LOADS = 16

STATE_PARTITIONS = 4

_CHECKPOINT = "_checkpoint"


def small_state_session(spark: SparkSession) -> SparkSession:
    """Return a session configured like ``spark`` but with few shuffle partitions, for reading a stream to aggregate.

    These aggregations have one row per day or hour and model. Every micro-batch writes a file per state partition, so
    the state should use fewer partitions than the cluster's other shuffles.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Application-level configs cannot be set on a session and do not need to be copied.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    session.conf.set(SHUFFLE_PARTITIONS, STATE_PARTITIONS)
    return session


def start_streaming_job(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[Draft, DataFrame], None],
    *,
    condense: Callable[[DataFrame], DataFrame] | None = None,
    aggregated: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, after preprocessing it with ``condense`` and staging the result.

    If the stream is ``aggregated``, it runs in update mode: each micro-batch holds the new values of changed groups.

    Writes are committed together with the batch id, which makes them idempotent. If the job stops after the commit but
    before Spark checkpoints the batch, Spark replays it and the stored id prevents it from being applied twice. Folders
    that the running job wrote and later superseded are deleted after a grace period.
    """
    spark = stream.sparkSession
    store = TableStore(spark, output_dir)
    if store.snapshot().marks.last_batch >= 0 and not store.root.has(_CHECKPOINT):
        raise RuntimeError(
            f"{output_dir} was filled by a stream whose checkpoint is gone; use a new folder"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise replayed batches too; otherwise Spark's state store would not advance to this batch.
        with staged(
            condense(batch_df) if condense else batch_df, reader=spark
        ) as staged_df:
            if batch_id > store.snapshot().marks.last_batch:
                with store.transaction() as txn:
                    process_batch(txn, staged_df)
                    txn.compact(COMPACT_AFTER_LOADS, MERGE_FUNCTIONS)
                    txn.marks.last_batch = batch_id
        store.free_replaced()

    writer = stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root.path}/{_CHECKPOINT}"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.outputMode("update" if aggregated else "append").start()
