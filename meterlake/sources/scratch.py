"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.files import Folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without that setting."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def _unique_scratch_name(prefix: str) -> str:
    return f"meterlake/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root, for jobs run without an explicit output directory."""
    return f"{get_scratch_root(spark)}/{_unique_scratch_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back. The files are deleted on application exit.

    Unlike a cache, the result survives executor loss. Unlike an RDD checkpoint, it supports column pruning
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    folder = Folder(spark, get_scratch_root(spark))
    name = _unique_scratch_name("rows")
    rows.write.parquet(f"{folder.path}/{name}")
    folder.discard_at_exit(name)
    return spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")


@contextmanager
def staged(
    rows: DataFrame, *partition_by: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits.

    The data is read back in the ``reader`` session if given, otherwise in the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    folder = Folder(spark, get_scratch_root(spark))
    name = _unique_scratch_name("rows")
    try:
        rows.write.partitionBy(*partition_by).parquet(f"{folder.path}/{name}")
        yield spark.read.schema(rows.schema).parquet(f"{folder.path}/{name}")
    finally:
        folder.discard(name)
