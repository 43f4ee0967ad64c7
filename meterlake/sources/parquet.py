"""Batch and streaming readers for a data directory with one ``<table>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.schemas import TABLE_SCHEMAS
from meterlake.sources.files import Folder

# Limit the micro-batch size so a large backlog is processed incrementally.
MAX_BYTES_PER_TRIGGER = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Raises an error if the table does not exist."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of existing and newly arriving files."""
    if not Folder(spark, data_dir).has(f"{name}.parquet"):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet")
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER
    )
    # The file stream source accepts a single file only if the path is a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
