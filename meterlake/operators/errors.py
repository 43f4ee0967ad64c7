"""Counts and rates of API errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, struct, when

from meterlake.functions.numbers import rate_pct, share_pct
from meterlake.functions.times import utc_date


def _count_errors(errors: DataFrame, *keys: Column | str) -> DataFrame:
    return errors.groupBy(*keys).agg(count("*").alias("error_count"))


def error_summary(errors: DataFrame) -> DataFrame:
    """Count errors by full message and status code, most frequent first."""
    return _count_errors(errors, "error", "status_code").orderBy(
        desc("error_count"), "error", "status_code"
    )


def error_share(errors: DataFrame) -> DataFrame:
    """Return each error message's count and its percentage of all errors."""
    # Messages are free text and may have high cardinality, so the total uses a scalar subquery rather than a window.
    total_errors = errors.agg(count("*")).scalar()
    return _count_errors(errors, "error").withColumn(
        "share_pct", share_pct("error_count", total_errors)
    )


def daily_errors(errors: DataFrame) -> DataFrame:
    """Count errors per day, omitting days with no errors."""
    return _count_errors(errors, utc_date("timestamp").alias("date")).orderBy("date")


def union_api_calls(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Union requests and errors with 0/1 ``request_count`` and ``error_count`` columns. Supports streaming input."""

    def select_calls(df: DataFrame, status_code: Column, error_flag: int) -> DataFrame:
        count_columns = [
            lit(1 - error_flag).alias("request_count"),
            lit(error_flag).alias("error_count"),
        ]
        return df.select(
            "timestamp", "model", status_code.alias("status_code"), *count_columns
        )

    return select_calls(requests, lit(None).cast("string"), 0).union(
        select_calls(errors, col("status_code"), 1)
    )


def call_count_aggregates() -> list[Column]:
    """Return aggregate expressions that sum the request and error counts from ``union_api_calls``."""
    return [F.sum(name).alias(name) for name in ("request_count", "error_count")]


def error_rate() -> Column:
    """Return errors as a percentage of requests. The rate can exceed 100 because of retries."""
    return rate_pct("error_count", "request_count")


def model_error_rates(requests: DataFrame, errors: DataFrame) -> DataFrame:
    """Compute request and error counts, error rate and the most frequent status code per day and model.

    Ties resolve to the smallest status code.
    """
    status_counts = (
        union_api_calls(requests, errors)
        .groupBy(utc_date("timestamp").alias("date"), "model", "status_code")
        .agg(*call_count_aggregates())
    )
    most_frequent = F.min(
        when(isnotnull("status_code"), struct(-col("error_count"), "status_code"))
    )
    return (
        status_counts.groupBy("date", "model")
        .agg(
            *call_count_aggregates(),
            most_frequent["status_code"].alias("top_status_code")
        )
        .select(
            "date",
            "model",
            "request_count",
            "error_count",
            error_rate().alias("error_rate"),
            "top_status_code",
        )
    )
