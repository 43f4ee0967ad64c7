"""Activity patterns and active user metrics over request usage (see ``operators.usage``)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
    zeroifnull,
)

from meterlake.functions.numbers import rate_pct, total
from meterlake.functions.times import DAY_NAMES, day_of_week, week_start
from meterlake.operators.usage import roll_up, join_employees

ACTIVE_USER_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def hourly_activity(usage: DataFrame) -> DataFrame:
    """Aggregate requests and cost by hour of day. Hours without requests are omitted."""
    return (
        roll_up(usage, "hour")
        .select("hour", "request_count", "total_cost")
        .orderBy("hour")
    )


def activity_by_dow(usage: DataFrame) -> DataFrame:
    """Aggregate requests and cost by day of week (0 = Sunday)."""
    per_weekday = roll_up(usage, day_of_week("date").alias("day_of_week"))
    return per_weekday.select("day_of_week", "request_count", "total_cost").orderBy(
        "day_of_week"
    )


def weekday_activity(usage: DataFrame) -> DataFrame:
    """Return ``activity_by_dow`` with a ``day_name`` column."""
    day_name = get(lit(list(DAY_NAMES)), col("day_of_week"))
    return activity_by_dow(usage).select(
        "day_of_week", day_name.alias("day_name"), "request_count", "total_cost"
    )


def _explode_range(first: Column, last: Column) -> Column:
    return explode(sequence(first, last))


def activity_heatmap(usage: DataFrame, employees: DataFrame) -> DataFrame:
    """Return requests, users, cost and share of the location's requests for all 168 hours of the week per location."""
    group_keys = ["location", "day_of_week", "hour"]
    per_user = roll_up(
        usage, "user_email", day_of_week("date").alias("day_of_week"), "hour"
    )
    empty_cells = (
        employees.select("location")
        .distinct()
        .withColumn("day_of_week", _explode_range(lit(0), lit(6)))
        .withColumn("hour", _explode_range(lit(0), lit(23)))
    )
    return (
        join_employees(per_user, employees)
        .unionByName(empty_cells, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            total("request_count").alias("request_count"),
            count("user_email").alias("active_users"),
            total("total_cost").alias("total_cost"),
        )
        .withColumn(
            "share_pct",
            rate_pct(
                "request_count",
                F.sum("request_count").over(Window.partitionBy("location")),
            ),
        )
    )


def rolling_active_users(usage: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active users, and new users, for every day in the data's date range.

    Each active day starts an interval that ends at the user's next active day or after the window length, whichever
    comes first. A user's intervals never overlap, so a running sum of start and end deltas counts distinct users
    without exploding each row 30 times.
    """
    by_user = Window.partitionBy("user_email").orderBy("date")
    intervals = (
        usage.select("user_email", "date")
        .distinct()
        .select(
            "date",
            datediff(lead("date").over(by_user), "date").alias("days_to_next"),
            lag("date").over(by_user).isNull().alias("is_new"),
        )
        .groupBy("date", "days_to_next")
        .agg(count("*").alias("users"), count_if("is_new").alias("new_users"))
    )

    def make_delta(measure: str, date: Column, change: Column) -> Column:
        return struct(
            lit(measure).alias("measure"), date.alias("date"), change.alias("change")
        )

    date, users = col("date"), col("users")
    deltas = [make_delta("new_users", date, col("new_users"))]
    for measure, window_days in ACTIVE_USER_WINDOWS.items():
        end = date_add(date, least("days_to_next", lit(window_days)))
        deltas += [make_delta(measure, date, users), make_delta(measure, end, -users)]
    measures = [*ACTIVE_USER_WINDOWS, "new_users"]
    daily_deltas = (
        intervals.select(inline(array(*deltas)))
        .groupBy("date")
        .agg(
            *[
                total(when(col("measure") == name, col("change"))).alias(name)
                for name in measures
            ]
        )
    )

    # Unpartitioned windows are safe from here on: there is at most one row per calendar day.
    by_date = Window.orderBy("date")
    active_counts = daily_deltas.select(
        date.alias("since"),
        date_sub(lead("date").over(by_date), 1).alias("until"),
        *[F.sum(name).over(by_date).alias(name) for name in ACTIVE_USER_WINDOWS],
        "new_users",
    )
    last_day = F.max(when(col("daily_users") > 0, col("since"))).over(
        Window.partitionBy()
    )
    return (
        active_counts.withColumn("last_day", last_day)
        .filter(col("since") <= col("last_day"))
        .select(_explode_range(col("since"), col("until")).alias("date"), *measures)
    )


def cohort_retention(usage: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and return each cohort's weekly retention and spend."""
    user_weeks = roll_up(usage, "user_email", week_start("date").alias("week"))
    cohort_activity = (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_email"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("users"), F.sum("total_cost").alias("cost"))
    )
    # One row per cohort, with at most one map entry per calendar week.
    by_week = map_from_entries(collect_list(struct("week", struct("users", "cost"))))
    cohorts = cohort_activity.groupBy("cohort_week").agg(
        by_week.alias("by_week"), F.max("week").alias("last_week")
    )
    cohort_age_weeks = (
        datediff(F.max("last_week").over(Window.partitionBy()), "cohort_week") / 7
    )
    cohort_size = col("by_week")[col("cohort_week")]["users"]
    week_stats = col("by_week")[date_add("cohort_week", col("week_number") * 7)]
    return (
        cohorts.withColumn("weeks_followed", cohort_age_weeks.cast("int"))
        .withColumn("week_number", _explode_range(lit(0), col("weeks_followed")))
        .select(
            "cohort_week",
            "week_number",
            cohort_size.alias("cohort_size"),
            zeroifnull(week_stats["users"]).alias("active_users"),
            zeroifnull(week_stats["cost"]).alias("total_cost"),
        )
        .withColumn("retention_pct", rate_pct("active_users", "cohort_size"))
    )
