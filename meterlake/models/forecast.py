"""Closed-form least-squares forecasts for daily time series with columns ``(keys, ds, y)``.

Each fit is expressed as window aggregates, so any number of series can be fitted with a single shuffle. A series has
at most one row per day, which bounds the window size regardless of the underlying request volume.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from meterlake.functions.times import day_of_week

HORIZON_DAYS = 14

# Minimum observed days required for any forecast, weekly seasonality and a quadratic trend, respectively.
MIN_DAYS = 7
MIN_SEASONAL_DAYS = 14
MIN_QUADRATIC_DAYS = 20

# Z-score for a two-sided 95% interval.
INTERVAL_Z = 1.96

FORECAST_COLUMNS = ("ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_forecast")


def filter_min_days(series_df: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Keep series with at least ``days`` non-null observations and add the observation count as ``n``."""
    return series_df.withColumn("n", count("y").over(Window.partitionBy(*keys))).filter(
        col("n") >= days
    )


def _with_future_rows(
    series_df: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    """Drop short series and append future rows with a null ``y``, which are predicted but excluded from fitting."""
    if horizon < 0:
        raise ValueError(f"The horizon cannot be negative: {horizon}")
    is_last_day = col("ds") == F.max("ds").over(Window.partitionBy(*keys))
    offset = col("ahead")
    return (
        filter_min_days(series_df, keys, MIN_DAYS)
        .withColumn("ahead", when(is_last_day, horizon).otherwise(0))
        .withColumn("ahead", explode(sequence(lit(0), offset)))
        .withColumns(
            {
                "ds": date_add("ds", offset),
                "y": when(offset == 0, col("y")),
                "is_forecast": offset > 0,
            }
        )
    )


def _mean(value: Column, window: WindowSpec) -> Column:
    """Return the mean of ``value`` over the window's rows with a non-null ``y``."""
    return avg(when(isnotnull("y"), value)).over(window)


def _slope(term: Column, window: WindowSpec) -> Column:
    """Return the least-squares coefficient of ``term``, which must be orthogonal to the model's other terms."""
    return _mean(term * col("y"), window) / _mean(term * term, window)


def _with_bounds(fitted_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``yhat`` and its 95% bounds. Cost cannot be negative, so ``yhat`` and ``yhat_lower`` are clipped at 0."""
    fit = col("fit")
    margin = col("margin")
    zero = lit(0.0)
    residual_std = stddev_pop(col("y") - fit).over(Window.partitionBy(*keys))
    return fitted_df.withColumn("margin", INTERVAL_Z * residual_std).withColumns(
        {
            "yhat": greatest(fit, zero),
            "yhat_lower": greatest(fit - margin, zero),
            "yhat_upper": fit + margin,
        }
    )


def _fit_polynomial(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a linear trend, or a quadratic one for longer series. Orthogonal terms avoid solving a linear system."""
    window = Window.partitionBy(*keys)
    epoch_day = unix_date("ds")
    linear, quadratic = col("line"), col("curve")
    variance = _mean(linear * linear, window)
    quadratic_fit = when(
        col("n") >= MIN_QUADRATIC_DAYS, _slope(quadratic, window) * quadratic
    ).otherwise(0.0)
    fitted_df = (
        days.withColumn("line", epoch_day - _mean(epoch_day, window))
        .withColumn(
            "curve",
            linear * linear
            - linear * _mean(linear * linear * linear, window) / variance
            - variance,
        )
        .withColumn(
            "fit",
            _mean(col("y"), window) + _slope(linear, window) * linear + quadratic_fit,
        )
    )
    return _with_bounds(fitted_df, keys)


def _fit_seasonal(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit a shared slope and per-weekday intercepts. Short series and unseen weekdays fall back to overall means."""
    series_window = Window.partitionBy(*keys)
    weekday_window = Window.partitionBy(*keys, "season")
    is_seasonal = col("n") >= MIN_SEASONAL_DAYS
    epoch_day = unix_date("ds")

    def seasonal_mean(value: Column) -> Column:
        return coalesce(_mean(value, weekday_window), _mean(value, series_window))

    fitted_df = (
        days.withColumn("season", when(is_seasonal, day_of_week("ds")))
        .withColumns(
            {
                "line": epoch_day - seasonal_mean(epoch_day),
                "level": seasonal_mean(col("y")),
            }
        )
        .withColumn(
            "fit", col("level") + _slope(col("line"), series_window) * col("line")
        )
        .withColumn("method", when(is_seasonal, "seasonal").otherwise("linear"))
    )
    return _with_bounds(fitted_df, keys)


def polynomial_forecast(
    series_df: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Return each series' trend and 95% bounds, extended by ``horizon`` days. Series under 7 days are dropped."""
    return _fit_polynomial(_with_future_rows(series_df, keys, horizon), keys).select(
        *keys, *FORECAST_COLUMNS
    )


def seasonal_forecast(
    series_df: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Like ``polynomial_forecast``, with a linear trend and weekly seasonality (requires 14 days; see ``method``)."""
    return _fit_seasonal(_with_future_rows(series_df, keys, horizon), keys).select(
        *keys, *FORECAST_COLUMNS, "method"
    )


def backtest(
    series_df: DataFrame, keys: Sequence[str] = (), holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Evaluate both forecast methods on a holdout set of each series' last ``holdout_days`` observations."""
    is_holdout = (
        row_number().over(Window.partitionBy(*keys).orderBy(desc("ds"))) <= holdout_days
    )
    split_df = filter_min_days(
        series_df, keys, MIN_SEASONAL_DAYS + holdout_days
    ).withColumns(
        {
            "actual": when(is_holdout, col("y")),
            "y": when(~is_holdout, col("y")),
            "n": col("n") - holdout_days,
        }
    )
    methods = {"polynomial": _fit_polynomial, "seasonal": _fit_seasonal}
    prediction = struct("yhat", "yhat_lower", "yhat_upper")
    predictions_df = reduce(
        lambda df, name: methods[name](df, keys).withColumn(name, prediction),
        methods,
        split_df,
    )
    actual = col("actual")
    error = actual - col("prediction.yhat")
    in_bounds = actual.between(
        col("prediction.yhat_lower"), col("prediction.yhat_upper")
    )
    return (
        predictions_df.filter(actual.isNotNull())
        .unpivot([*keys, "n", "actual"], list(methods), "method", "prediction")
        .groupBy(*keys, "method")
        .agg(
            F.max("n").alias("train_days"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
            count_if(in_bounds).alias("days_in_bounds"),
        )
    )
