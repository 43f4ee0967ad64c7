"""Tests for forecasts, anomaly scores and trends on daily time series."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from meterlake import open_tables
from meterlake.models.anomalies import detect_anomalies
from meterlake.models.changepoints import changepoint_forecast, fit_slope_changes
from meterlake.models.forecast import backtest, polynomial_forecast, seasonal_forecast
from meterlake.models.growth import robust_trend, usage_growth
from meterlake.operators.costs import practice_series
from meterlake.queries import forecasts
from tests.building import make_df, read_rows
from tests.by_hand import group_rows
from tests.comparing import assert_rows

START_DATE = date(2026, 1, 1)


def make_series_df(spark, **series_by_name: dict | list):
    """Build a DataFrame of named series, each a list of consecutive daily values or a dict keyed by day offset."""
    indexed_series = {
        name: series if isinstance(series, dict) else dict(enumerate(series))
        for name, series in series_by_name.items()
    }
    rows = [
        (name, START_DATE + timedelta(int(x)), float(y))
        for name, series in indexed_series.items()
        for x, y in series.items()
    ]
    return make_df(spark, "name string, ds date, y double", rows)


def make_sparse_series(count: int, weekdays: int = 7) -> dict[int, float]:
    rng = np.random.default_rng(count)
    days = sorted(
        rng.choice(
            [day for day in range(90) if day % 7 < weekdays], count, replace=False
        )
    )
    return dict(zip(days, rng.uniform(0, 30, count)))


def compute_expected_rows(name: str, series: dict, predict) -> list[tuple]:
    margin = 1.96 * np.std([y - predict(x) for x, y in series.items()])
    return [
        (
            name,
            START_DATE + timedelta(int(x)),
            series.get(x),
            max(0, predict(x)),
            max(0, predict(x) - margin),
            predict(x) + margin,
        )
        for x in [*series, *range(max(series) + 1, max(series) + 15)]
    ]


def test_polynomial_forecast_matches_numpy_and_is_quadratic_from_twenty_days(spark):
    series_by_name = {
        f"n{count}": make_sparse_series(count) for count in (6, 7, 19, 20, 60)
    }
    expected = []
    for name, degree in {"n7": 1, "n19": 1, "n20": 2, "n60": 2}.items():
        series = series_by_name[name]
        expected += compute_expected_rows(
            name,
            series,
            np.polynomial.Polynomial.fit(list(series), list(series.values()), degree),
        )
    assert_rows(
        polynomial_forecast(make_series_df(spark, **series_by_name), ["name"]).drop(
            "is_forecast"
        ),
        expected,
    )


def test_seasonal_forecast_matches_least_squares_and_handles_unseen_weekdays(spark):
    short_series = make_sparse_series(13)
    long_series = make_sparse_series(14, weekdays=5)
    x = np.array(list(long_series))
    y = np.array(list(long_series.values()))
    observed_weekdays = sorted(set(x % 7))
    slope, *intercepts = np.linalg.lstsq(
        np.column_stack([x, *[x % 7 == day for day in observed_weekdays]]), y
    )[0]
    intercept_by_weekday = dict(zip(observed_weekdays, intercepts))
    expected = compute_expected_rows(
        "long",
        long_series,
        lambda d: intercept_by_weekday.get(d % 7, y.mean() - slope * x.mean())
        + slope * d,
    )
    expected += compute_expected_rows(
        "short",
        short_series,
        np.polynomial.Polynomial.fit(
            list(short_series), list(short_series.values()), 1
        ),
    )

    forecast_df = seasonal_forecast(
        make_series_df(spark, short=short_series, long=long_series), ["name"]
    )
    assert_rows(forecast_df.drop("is_forecast", "method"), expected)
    assert_rows(
        forecast_df.select("name", "method").distinct(),
        [("short", "linear"), ("long", "seasonal")],
    )


def test_only_upper_bound_can_be_negative(spark):
    forecast_df = polynomial_forecast(
        make_series_df(spark, falling=[60, 50, 40, 30, 20, 10, 0]), horizon=2
    ).where("is_forecast")
    assert_rows(
        forecast_df.select("y", "yhat", "yhat_lower", "yhat_upper"),
        [(None, 0, 0, -10), (None, 0, 0, -20)],
    )


def test_backtest_favors_method_matching_series_shape(spark):
    weekly = [10 + 8 * (day % 7 < 2) for day in range(42)]
    quadratic = [day**2 for day in range(42)]
    scores = backtest(
        make_series_df(spark, weekly=weekly, curved=quadratic, short=weekly[:27]),
        ["name"],
    ).collect()
    assert {row.train_days for row in scores} == {28} and len(scores) == 4
    exact_fits = {(row.name, row.method) for row in scores if row.rmse < 1e-6}
    assert exact_fits == {("weekly", "seasonal"), ("curved", "polynomial")}


@pytest.mark.parametrize(
    ("threshold", "verdicts"), [(2.0, ["drop", "spike"]), (2.3, ["normal", "normal"])]
)
def test_single_outlier_has_maximum_possible_z_score(spark, threshold, verdicts):
    series_df = make_series_df(
        spark,
        down=[9, 9, 9, 1, 9, 9, 9],
        up=[1, 1, 1, 100, 1, 1, 1],
        short=[1, 1, 1, 100, 1, 1],
    )
    outliers_df = (
        detect_anomalies(series_df, ["name"], threshold)
        .where("ds = '2026-01-04'")
        .select("z_score", "anomaly_type")
    )
    assert_rows(outliers_df, zip([-6 / 7**0.5, 6 / 7**0.5], verdicts))


def test_usage_growth_compares_halves_with_midpoint_rounded_down(spark):
    growth_df = usage_growth(
        make_series_df(spark, flat=[1] * 14, new=[0] * 7 + [3] * 8, short=[1] * 13),
        ["name"],
    )
    assert_rows(
        growth_df, [("flat", 1, 1, 1, 0, 30, 4.67), ("new", 1.6, 0, 3, 30000, 48, 8)]
    )


def assert_least_absolute_error(row, series: dict) -> None:
    x = np.array(list(series)) - min(series)
    y = np.array(list(series.values()))
    candidate_errors = [
        np.abs(y - y[i] - (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])).sum()
        for i, j in itertools.combinations(range(len(x)), 2)
    ]
    assert row.day_count == len(x)
    assert row.abs_error == pytest.approx(
        np.abs(y - row.intercept - row.slope * x).sum(), abs=1e-9
    )
    assert row.abs_error == pytest.approx(min(candidate_errors), abs=1e-9)


def test_robust_trend_minimizes_absolute_error(spark):
    series_by_name = {
        "spiked": {day: 1e6 if day == 12 else 5 + 2 * day for day in range(14)},
        "flat": dict.fromkeys(range(14), 3),
        "stepped": {day: day // 5 for day in range(20)},
        "odd": make_sparse_series(15),
        "even": make_sparse_series(40),
    }
    trends = {
        row.name: row
        for row in robust_trend(
            make_series_df(spark, short=[1] * 13, **series_by_name), ["name"]
        ).collect()
    }
    assert set(trends) == set(series_by_name)
    assert (trends["spiked"].intercept, trends["spiked"].slope) == pytest.approx((5, 2))
    for name, series in series_by_name.items():
        assert_least_absolute_error(trends[name], series)


def test_robust_cost_trend_covers_all_users_with_enough_history(spark, sample_dir):
    daily_costs = {
        user: {
            day: sum(row["cost_usd"] or 0 for row in rows)
            for day, rows in group_rows(
                requests, lambda row: row["timestamp"].toordinal()
            ).items()
        }
        for user, requests in group_rows(
            read_rows(sample_dir, "api_requests"), lambda row: row["user_email"]
        ).items()
    }
    trends = forecasts.robust_cost_trend(spark, sample_dir).collect()
    assert sorted(row.user_email for row in trends) == sorted(
        user for user, series in daily_costs.items() if len(series) >= 14
    )
    for row in trends:
        assert row.first_day.toordinal() == min(daily_costs[row.user_email])
        assert_least_absolute_error(row, daily_costs[row.user_email])


def test_changepoint_forecast_detects_slope_change_and_beats_linear_trend_on_holdout(
    spark,
):
    day = np.arange(104)
    noise = np.random.default_rng(5).normal(0, 2, 104)
    actuals = 100 + 3 * day - 4 * np.maximum(day - 50, 0) - 30 * (day % 7 < 2) + noise
    history_df = make_series_df(spark, bent=list(actuals[:90]))
    holdout = actuals[90:]
    forecast_pdf = changepoint_forecast(history_df).orderBy("ds").toPandas()
    baseline_pdf = seasonal_forecast(history_df).orderBy("ds").toPandas()

    assert list(forecast_pdf.is_forecast) == [False] * 90 + [True] * 14
    assert (
        np.abs(forecast_pdf.yhat[90:] - holdout).mean()
        < 3
        < 40
        < np.abs(baseline_pdf.yhat[90:] - holdout).mean()
    )
    assert forecast_pdf.slope_change[44:57].sum() == pytest.approx(-4, abs=0.3)
    assert (forecast_pdf.slope_change != 0).sum() <= 6
    assert (
        (forecast_pdf.yhat_lower[90:] <= holdout)
        & (holdout <= forecast_pdf.yhat_upper[90:])
    ).sum() >= 12
    assert (np.diff((forecast_pdf.yhat_upper - forecast_pdf.yhat_lower)[89:]) > 0).all()


def test_changepoint_forecast_is_linear_for_short_and_constant_series(spark):
    thursdays = {7 * week: 5 for week in range(14)}
    series_df = make_series_df(
        spark,
        line=[2 * day for day in range(8)],
        zero=[0] * 30,
        thursdays=thursdays,
        few=[1] * 6,
    )
    forecast_df = changepoint_forecast(series_df, ["name"], horizon=1).where(
        "is_forecast"
    )
    expected = [("line", 16, 16, 0), ("zero", 0, 0, 0), ("thursdays", 5, 5, 0)]
    assert_rows(forecast_df.select("name", "yhat", "yhat_upper", "weekly"), expected)


def test_changepoint_forecast_intervals_cover_total_cost_history(
    spark, sample_dir, empty_dir
):
    rows = forecasts.changepoint_forecast(spark, sample_dir).collect()
    fitted_rows = [row for row in rows if not row.is_forecast]
    history_df = (
        forecasts.forecast_costs(spark, sample_dir)
        .where("NOT is_forecast")
        .select("ds", "y")
    )
    assert_rows([(row.ds, row.y) for row in fitted_rows], history_df)
    assert len(rows) == len(fitted_rows) + 14 and all(
        0 <= row.yhat_lower <= row.yhat <= row.yhat_upper for row in rows
    )
    assert sum(
        row.yhat_lower <= row.y <= row.yhat_upper for row in fitted_rows
    ) >= 0.9 * len(fitted_rows)
    assert forecasts.changepoint_forecast(spark, empty_dir).isEmpty()


def test_changepoint_forecast_fits_each_practice_independently(spark, awkward_dir):
    tables = open_tables(spark, awkward_dir)
    all_practices_df = forecasts.changepoint_forecast_by_practice(spark, awkward_dir)
    for practice in ("Search", ""):
        series_df = practice_series(tables.usage(), tables["employees"]).where(
            col("practice") == practice
        )
        expected = changepoint_forecast(series_df).collect()
        assert len(expected) > 14
        assert_rows(
            all_practices_df.where(col("practice") == practice).drop("practice"),
            expected,
        )


@pytest.mark.parametrize(
    ("days", "noise"), [(365, 0.01), (365, 0.0), (30, 0.05), (14, 0.001)]
)
def test_slope_changes_satisfy_optimality_conditions_on_piecewise_linear_series(
    days, noise
):
    time = np.linspace(0, 1, days)
    linear_basis = np.column_stack([np.ones(days), time])
    residual_projection = np.eye(days) - linear_basis @ np.linalg.pinv(linear_basis)
    hinges = residual_projection @ np.maximum(
        time[:, None] - np.linspace(0.03, 0.8, 25), 0
    )
    y = residual_projection @ (
        2 * np.maximum(time - 0.43, 0) + np.random.default_rng(0).normal(0, noise, days)
    )

    slope_changes = fit_slope_changes(hinges, y, 0.5)
    residuals = y - hinges @ slope_changes
    correlations = hinges.T @ residuals
    penalty = np.mean(residuals**2) / 0.5
    active_mask = slope_changes != 0
    assert active_mask.any() and np.abs(correlations).max() <= penalty + 1e-9
    assert correlations[active_mask] == pytest.approx(
        penalty * np.sign(slope_changes[active_mask]), abs=1e-9
    )
