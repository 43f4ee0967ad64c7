"""Event sequence metrics within a session.

The naive approach is a non-equi join per session, which is quadratic in the session's length. Instead, events are
unioned into one timeline and each is compared with its neighbour in a window scan (see ``operators.ordered``).
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from meterlake.functions.numbers import total
from meterlake.functions.times import millis_between, seconds_between, utc_date
from meterlake.operators.ordered import WindowScan, scan_groups, scan_slices
from meterlake.operators.quantiles import quantile, rank_histogram
from meterlake.operators.tools import is_decision, is_result


def _build_timeline(**sources: DataFrame) -> DataFrame:
    """Union the DataFrames by name, storing each one's keyword in the ``kind`` column."""
    labelled = [df.withColumn("kind", lit(kind)) for kind, df in sources.items()]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def prompt_turn_costs(
    prompts: DataFrame, requests: DataFrame, tool_events: DataFrame, errors: DataFrame
) -> DataFrame:
    """Return one row per prompt with its request, tool run and error counts and total cost.

    Each event is attributed to the latest prompt at or before it in its session. Events without one are dropped.
    """
    common_columns = ["session_id", "timestamp"]
    timeline = _build_timeline(
        prompt=prompts.select(*common_columns, "id", "prompt_length"),
        request=requests.select(*common_columns, "cost_usd"),
        run=tool_events.filter(is_result()).select(common_columns),
        error=errors.select(common_columns),
    )
    kind = col("kind")
    turn_scan = WindowScan(
        keys=["session_id"],
        order=["timestamp", kind != "prompt", "id"],
        running={"turn_number": (kind == "prompt").cast("long")},
    )
    return (
        scan_groups(timeline, turn_scan)
        .filter(col("turn_number") > 0)
        .groupBy("session_id", "turn_number")
        .agg(
            F.max("id").alias("prompt_id"),
            F.max("prompt_length").alias("prompt_length"),
            count_if(kind == "request").alias("request_count"),
            count_if(kind == "run").alias("tool_runs"),
            count_if(kind == "error").alias("error_count"),
            total("cost_usd").alias("total_cost"),
        )
        .select(
            "prompt_id",
            "session_id",
            "prompt_length",
            "turn_number",
            "request_count",
            "tool_runs",
            "error_count",
            "total_cost",
        )
    )


def tool_call_outcomes(tool_events: DataFrame) -> DataFrame:
    """Return one row per tool decision, paired with the next event for that session and tool if it is a result."""
    next_event_scan = WindowScan(
        keys=["session_id", "tool_name"],
        order=[desc("timestamp"), is_result().desc(), desc("id")],
        previous={
            "next": struct(is_result().alias("is_result"), "id", "timestamp", "success")
        },
    )
    calls = tool_events.filter(is_decision() | is_result()).select(
        "id",
        "session_id",
        "tool_name",
        "timestamp",
        "event_type",
        "decision",
        "success",
    )
    result = when(col("next.is_result"), col("next"))
    outcome = (
        when(result.isNull(), "no_result")
        .when(result["success"], "succeeded")
        .when(~result["success"], "failed")
        .otherwise("unknown")
    )
    return (
        scan_groups(calls, next_event_scan)
        .filter(is_decision())
        .select(
            col("id").alias("decision_id"),
            "session_id",
            "tool_name",
            "decision",
            result["id"].alias("result_id"),
            millis_between("timestamp", result["timestamp"]).alias("wait_ms"),
            outcome.alias("outcome"),
        )
    )


def error_recovery(errors: DataFrame, requests: DataFrame) -> DataFrame:
    """Return recovery counts and times per status code, where recovery is the next request in the error's session."""
    timeline = _build_timeline(
        error=errors.select("session_id", "timestamp", "status_code", "attempt"),
        request=requests.select("session_id", "timestamp"),
    )
    is_request = col("kind") == "request"
    # Errors sort first on ties, so a request with the same timestamp does not count as a recovery.
    next_request_scan = WindowScan(
        keys=["session_id"],
        order=[desc("timestamp"), is_request],
        previous={"recovered_at": when(is_request, col("timestamp"))},
    )
    histogram = (
        scan_groups(timeline, next_request_scan)
        .filter(~is_request)
        .groupBy(
            "status_code",
            seconds_between("timestamp", "recovered_at")
            .cast("double")
            .alias("seconds"),
        )
        .agg(count("*").alias("errors"), count_if(col("attempt") > 1).alias("retries"))
    )
    return (
        rank_histogram(histogram, ["status_code"], "seconds", "errors")
        .groupBy("status_code")
        .agg(
            F.sum("errors").alias("error_count"),
            total(when(isnotnull("seconds"), col("errors"))).alias("recovered_count"),
            F.sum("retries").alias("retry_count"),
            quantile("seconds", 0.5).alias("median_recovery_seconds"),
            F.max("seconds").alias("max_recovery_seconds"),
        )
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Return each day's open session count, peak concurrency and the time that peak was first reached.

    A session is open from its first event to its last, inclusive. A sweep line over the starts and ends gives the
    concurrency at each of them and at each midnight in between, so a session needs two rows however many days it spans.
    """
    boundaries = sessions.unpivot([], ["started_at", "ended_at"], "edge", "instant")
    is_start = col("edge") == "started_at"
    counts = boundaries.groupBy("instant").agg(
        count_if(is_start).alias("starts"), count_if(~is_start).alias("ends")
    )
    starts, ends = col("starts"), col("ends")
    running_counts = scan_slices(
        counts,
        WindowScan(
            [],
            ["instant"],
            running={"open_after": starts - ends},
            previous={"before": col("instant")},
        ),
    )

    open_now = col("open_after") + ends
    open_before = open_now - starts
    first_day = date_add(utc_date("before"), 1)
    last_day = utc_date("instant")
    midnights = when(
        (open_before > 0) & (first_day <= last_day), sequence(first_day, last_day)
    )

    def build_sample(timestamp, concurrency, daily_increment):
        return struct(
            timestamp.alias("at"),
            concurrency.alias("level"),
            daily_increment.alias("new_that_day"),
        )

    midnight_samples = transform(
        midnights,
        lambda day: build_sample(day.cast("timestamp_ntz"), open_before, open_before),
    )
    samples = array_append(
        coalesce(midnight_samples, array()),
        build_sample(col("instant"), open_now, starts),
    )
    return (
        running_counts.select(inline(samples))
        .groupBy(utc_date("at").alias("date"))
        .agg(
            F.sum("new_that_day").alias("open_sessions"),
            F.max("level").alias("peak_sessions"),
            F.min(struct(-col("level"), "at"))["at"].alias("peak_at"),
        )
    )
