"""Forecasting with a piecewise-linear trend and weekly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Many candidate changepoints are placed across the
history, and a Laplace prior on the slope changes shrinks most of them to exactly zero. Spark aggregates requests into
daily series and sends each series, one row per day, to a task, where NumPy computes the maximum a posteriori (MAP) fit.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    greatest,
    isnull,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from meterlake.models.forecast import (
    FORECAST_COLUMNS,
    HORIZON_DAYS,
    INTERVAL_Z,
    MIN_DAYS,
    MIN_SEASONAL_DAYS,
    filter_min_days,
)
from meterlake.schemas import DOUBLE, LONG, make_struct

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGEPOINT_PRIOR_SCALE = 0.05
MAX_CHANGEPOINTS = 25

# Limit changepoints to this leading fraction of the history; a slope fitted on only a few days extrapolates poorly.
CHANGEPOINT_RANGE = 0.8

# Keeps the solution unique when hinge features are collinear, as in a short series; negligible otherwise.
_RIDGE = 1e-12
_ROUNDING_TOLERANCE = 1e-12

_FIT_SCHEMA = make_struct(
    day=LONG,
    y=DOUBLE,
    trend=DOUBLE,
    weekly=DOUBLE,
    slope_change=DOUBLE,
    deviation=DOUBLE,
)


def _solve_lasso(gram: np.ndarray, moments: np.ndarray, penalty: float) -> np.ndarray:
    """Minimize ``x'Gx / 2 - m'x + penalty * |x|`` exactly, using an active-set method.

    Each step activates the weight with the largest absolute gradient and solves over the active set, dropping any
    weight that would change sign. The objective decreases at every step, so no sign pattern repeats and the search
    terminates at the optimum.
    """
    weights = np.zeros(len(moments))
    signs = np.zeros(len(moments))
    objective = np.inf
    while True:
        neg_gradient = np.where(signs == 0, moments - gram @ weights, 0.0)
        prev_objective = objective
        objective = weights @ (gram @ weights / 2 - moments + penalty * signs)
        if (
            np.abs(neg_gradient).max(initial=0.0) <= penalty + _ROUNDING_TOLERANCE
            or not objective < prev_objective
        ):
            return weights
        entering_idx = np.abs(neg_gradient).argmax()
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
        while True:
            active = signs != 0
            candidate = np.zeros(len(moments))
            candidate[active] = np.linalg.solve(
                gram[np.ix_(active, active)], (moments - penalty * signs)[active]
            )
            zero_crossings = np.flatnonzero(candidate * signs < 0)
            if not len(zero_crossings):
                weights = candidate
                break
            step_sizes = weights[zero_crossings] / (weights - candidate)[zero_crossings]
            weights = weights + step_sizes.min() * (candidate - weights)
            weights[zero_crossings[step_sizes.argmin()]] = signs[
                zero_crossings[step_sizes.argmin()]
            ] = 0.0


def fit_slope_changes(
    hinges: np.ndarray, y: np.ndarray, prior_scale: float
) -> np.ndarray:
    """Estimate the MAP hinge weights using a lasso whose penalty is proportional to the residual variance.

    A lower penalty reduces the residual variance, which lowers the penalty again, so it converges monotonically.
    """
    gram = hinges.T @ hinges + _RIDGE * np.eye(hinges.shape[1])
    moments = hinges.T @ y
    penalty = np.mean(y**2) / prior_scale
    while True:
        deltas = _solve_lasso(gram, moments, penalty)
        prev_penalty = penalty
        penalty = np.mean((y - hinges @ deltas) ** 2) / prior_scale
        if not prev_penalty - penalty > _ROUNDING_TOLERANCE:
            return deltas


def _fit_series(
    days: np.ndarray, y: np.ndarray, horizon: int, prior_scale: float
) -> pd.DataFrame:
    """Fit and forecast one series sorted by day. A series too short for weekly seasonality gets a linear fit."""
    n = len(y)
    span = days[-1] - days[0]
    y_scale = np.abs(y).max() or 1.0
    all_days = np.concatenate([days, days[-1] + np.arange(1, horizon + 1)])
    time = (all_days - days[0]) / span

    is_seasonal = n >= MIN_SEASONAL_DAYS
    last_candidate = int(n * CHANGEPOINT_RANGE) - 1
    knot_count = min(MAX_CHANGEPOINTS, last_candidate) if is_seasonal else 0
    knots = np.linspace(0, last_candidate, knot_count + 1).round().astype(int)[1:]
    hinges = np.maximum(time[:, None] - time[knots], 0.0)

    # Use sum-to-zero coding for the observed weekdays; unobserved weekdays have no effect.
    weekdays = np.unique(days % 7) if is_seasonal else np.array([0])
    weekday_dummies = (all_days[:, None] % 7 == weekdays).astype(float)
    seasonal_features = weekday_dummies[:, 1:] - weekday_dummies[:, :1]
    design = np.column_stack([np.ones_like(time), time, seasonal_features])

    # The linear and seasonal terms are unpenalized, so project them out before fitting the hinge weights.
    pinv = np.linalg.pinv(design[:n])
    y_scaled = y / y_scale
    deltas = fit_slope_changes(
        hinges[:n] - design[:n] @ (pinv @ hinges[:n]),
        y_scaled - design[:n] @ (pinv @ y_scaled),
        prior_scale,
    )
    weights = pinv @ (y_scaled - hinges[:n] @ deltas)
    trend = design[:, :2] @ weights[:2] + hinges @ deltas
    weekly = seasonal_features @ weights[2:]

    # Assume future slope changes match past ones in frequency and size, so trend variance grows cubically with time.
    residual_variance = np.mean((y_scaled - (trend + weekly)[:n]) ** 2)
    trend_variance = np.sum(deltas**2) * np.maximum(time - 1, 0.0) ** 3 / 3

    slope_change = np.zeros_like(time)
    slope_change[knots] = deltas * y_scale / span
    return pd.DataFrame(
        {
            "day": all_days,
            "y": np.concatenate([y, np.full(horizon, np.nan)]),
            "trend": trend * y_scale,
            "weekly": weekly * y_scale,
            "slope_change": slope_change,
            "deviation": np.sqrt(residual_variance + trend_variance) * y_scale,
        }
    )


def changepoint_forecast(
    series: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    prior_scale: float = CHANGEPOINT_PRIOR_SCALE,
) -> DataFrame:
    """Forecast each series ``(keys, ds, y)`` with 95% prediction intervals that widen over the horizon.

    Returns the standard forecast columns, the ``trend`` and ``weekly`` components, and the per-day ``slope_change`` at
    each changepoint (0 elsewhere). A larger ``prior_scale`` makes the trend more flexible. Series under 14 days
    fall back to a linear fit, and those under 7 days are dropped.
    """
    if horizon < 0 or prior_scale <= 0:
        raise ValueError(
            "The horizon cannot be negative and the prior scale must be positive"
        )

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("day")
        fitted = _fit_series(
            group["day"].to_numpy(np.int64),
            group["y"].to_numpy(float),
            horizon,
            prior_scale,
        )
        return fitted.assign(**{key: group[key].iloc[0] for key in keys})

    daily = filter_min_days(series, keys, MIN_DAYS).select(
        *keys, unix_date("ds").alias("day"), "y"
    )
    fitted = daily.groupBy(*keys).applyInPandas(
        fit_group, StructType([*[series.schema[k] for k in keys], *_FIT_SCHEMA])
    )
    yhat = col("trend") + col("weekly")
    margin = INTERVAL_Z * col("deviation")
    zero = lit(0.0)
    return fitted.withColumns(
        {
            "ds": date_from_unix_date(col("day").cast("int")),
            "yhat": greatest(yhat, zero),
            "yhat_lower": greatest(yhat - margin, zero),
            "yhat_upper": greatest(yhat + margin, zero),
            "is_forecast": isnull("y"),
        }
    ).select(*keys, *FORECAST_COLUMNS, "trend", "weekly", "slope_change")
