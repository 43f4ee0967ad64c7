"""Queries for cost forecasting, anomaly detection and token price estimation."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.models import anomalies, changepoints, forecast, growth, prices
from meterlake.models.anomalies import Z_THRESHOLD
from meterlake.models.forecast import HORIZON_DAYS
from meterlake.operators.costs import daily_series, practice_series
from meterlake.queries.shared_sql import EMPLOYEE_REQUESTS_SQL
from meterlake.plans.api_snapshot import validate_parameter_ranges
from meterlake.tables import open_tables


def _load_daily_series(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return daily_series(open_tables(spark, data_dir).usage(), keys)


def _series_sql(key: str = "0", min_days: int = 7, source: str = "api_requests") -> str:
    """Build the ``series(k, ds, y, n)`` CTE of daily costs for each ``key`` with at least ``min_days`` days."""
    return f"""series AS (
    SELECT *, count(*) OVER (PARTITION BY k) AS n
    FROM (SELECT {key} AS k, timestamp::DATE AS ds, coalesce(sum(cost_usd), 0) AS y FROM {source} GROUP BY ALL)
    QUALIFY n >= {min_days})"""


# The ``days`` CTE extends each series in ``series`` with 14 future rows that have a null y.
_WITH_FUTURE = """days AS (
    FROM series UNION ALL SELECT k, max(ds) + unnest(range(1, 15))::INT, NULL, max(n) FROM series GROUP BY k)"""

_CENTRED = "(SELECT *, epoch(ds) / 86400 - avg(epoch(ds) / 86400 + 0 * y) OVER (PARTITION BY k) AS x FROM days)"

# Both subqueries add a ``fit`` column to ``days``, training only on rows with a non-null y.
_POLYNOMIAL_FIT = f"""(
    WITH sums AS (
        SELECT k, regr_sxx(y, x) AS xx, regr_sxx(y, x * x) AS qq, regr_sxy(x * x, x) AS xq, regr_sxy(y, x) AS xy,
               regr_sxy(y, x * x) AS qy, avg(x * x) AS mean_q, avg(y) AS mean_y
        FROM {_CENTRED} WHERE y IS NOT NULL GROUP BY k)
    SELECT k, ds, y, n, 'polynomial' AS method,
           mean_y + if(n < 20, xy / xx * x,
                       ((xy * qq - qy * xq) * x + (qy * xx - xy * xq) * (x * x - mean_q)) / (xx * qq - xq * xq)) AS fit
    FROM {_CENTRED} JOIN sums USING (k))"""

_SEASONAL_FIT = f"""(
    WITH labelled AS (SELECT *, if(n < 14, 0, dayofweek(ds)) AS season FROM {_CENTRED}),
    seasons AS (
        SELECT k, season, count(*) AS size, avg(x) AS mean_x, avg(y) AS mean_y, regr_sxy(y, x) AS xy,
               regr_sxx(y, x) AS xx
        FROM labelled WHERE y IS NOT NULL GROUP BY k, season),
    overall AS (SELECT k, sum(xy) / sum(xx) AS slope, sum(size * mean_y) / sum(size) AS all_y FROM seasons GROUP BY k)
    SELECT k, ds, y, n, if(n < 14, 'linear', 'seasonal') AS method,
           coalesce(mean_y, all_y) + slope * (x - coalesce(mean_x, 0)) AS fit
    FROM labelled JOIN overall USING (k) LEFT JOIN seasons USING (k, season))"""

_FORECAST_COLUMNS = """ds, y, greatest(0, fit) AS yhat,
       greatest(0, fit - 1.96 * stddev_pop(y - fit) OVER (PARTITION BY k, method)) AS yhat_lower,
       fit + 1.96 * stddev_pop(y - fit) OVER (PARTITION BY k, method) AS yhat_upper, y IS NULL AS is_forecast"""


def anomaly_scores_sql(key: str = "0") -> str:
    """Build the ``scores`` CTE of daily cost anomaly scores for each ``key``."""
    return f"""{_series_sql(key)},
scores AS (
    SELECT k, ds, y, avg(y) OVER around AS rolling_mean, stddev_samp(y) OVER around AS rolling_std,
           (y - rolling_mean) / greatest(rolling_std, 0.001) AS z_score, abs(z_score) > 2 AS is_anomaly,
           CASE WHEN z_score > 2 THEN 'spike' WHEN z_score < -2 THEN 'drop' ELSE 'normal' END AS anomaly_type
    FROM series WINDOW around AS (PARTITION BY k ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING))"""


def forecast_costs(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast total daily cost with a polynomial trend and 95% bounds."""
    validate_parameter_ranges(horizon=horizon)
    return forecast.polynomial_forecast(
        _load_daily_series(spark, data_dir), horizon=horizon
    ).orderBy("ds")


FORECAST_COSTS_SQL = f"""
WITH {_series_sql()}, {_WITH_FUTURE}
SELECT {_FORECAST_COLUMNS} FROM {_POLYNOMIAL_FIT} ORDER BY ds
"""


def forecast_costs_by_user(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily cost with a separate polynomial trend for each user."""
    return forecast.polynomial_forecast(
        _load_daily_series(spark, data_dir, "user_email"), ["user_email"], horizon
    )


FORECAST_COSTS_BY_USER_SQL = f"""
WITH {_series_sql("user_email")}, {_WITH_FUTURE}
SELECT k AS user_email, {_FORECAST_COLUMNS} FROM {_POLYNOMIAL_FIT}
"""


def seasonal_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast total daily cost with a linear trend and weekly seasonality."""
    return forecast.seasonal_forecast(
        _load_daily_series(spark, data_dir), horizon=horizon
    ).orderBy("ds")


SEASONAL_FORECAST_SQL = f"""
WITH {_series_sql()}, {_WITH_FUTURE}
SELECT {_FORECAST_COLUMNS}, method FROM {_SEASONAL_FIT} ORDER BY ds
"""


def seasonal_forecast_by_model(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily cost per model with weekly seasonality, falling back to a linear trend for short series."""
    return forecast.seasonal_forecast(
        _load_daily_series(spark, data_dir, "model"), ["model"], horizon
    )


SEASONAL_FORECAST_BY_MODEL_SQL = f"""
WITH {_series_sql("model")}, {_WITH_FUTURE}
SELECT k AS model, {_FORECAST_COLUMNS}, method FROM {_SEASONAL_FIT}
"""


def changepoint_forecast(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast total daily cost with learned trend changepoints, weekly seasonality and widening bounds."""
    return changepoints.changepoint_forecast(
        _load_daily_series(spark, data_dir), horizon=horizon
    ).orderBy("ds")


def changepoint_forecast_by_practice(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Fit a changepoint forecast per practice to identify when its spending trend changed."""
    tables = open_tables(spark, data_dir)
    series_df = practice_series(tables.usage(), tables["employees"])
    return changepoints.changepoint_forecast(series_df, ["practice"], horizon)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the polynomial and seasonal forecasts on each practice's last 14 observed days."""
    tables = open_tables(spark, data_dir)
    return forecast.backtest(
        practice_series(tables.usage(), tables["employees"]), ["practice"]
    )


FORECAST_BACKTEST_SQL = f"""
WITH {_series_sql("practice", 28, EMPLOYEE_REQUESTS_SQL)},
days AS (
    SELECT k, ds, if(row_number() OVER (PARTITION BY k ORDER BY ds) <= n - 14, y, NULL) AS y, n - 14 AS n FROM series),
predicted AS (SELECT k, n, method, {_FORECAST_COLUMNS} FROM (FROM {_POLYNOMIAL_FIT} UNION ALL FROM {_SEASONAL_FIT}))
SELECT k AS practice, method, p.n AS train_days, avg(abs(s.y - yhat)) AS mae, sqrt(avg((s.y - yhat) ** 2)) AS rmse,
       count(*) FILTER (s.y BETWEEN yhat_lower AND yhat_upper) AS days_in_bounds
FROM predicted p JOIN series s USING (k, ds) WHERE is_forecast GROUP BY 1, 2, 3
"""


def detect_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Flag anomalies in total daily cost using a centred rolling z-score."""
    validate_parameter_ranges(threshold=threshold)
    return anomalies.detect_anomalies(
        _load_daily_series(spark, data_dir), threshold=threshold
    ).orderBy("ds")


DETECT_ANOMALIES_SQL = (
    f"WITH {anomaly_scores_sql()} SELECT * EXCLUDE (k) FROM scores ORDER BY ds"
)


def anomaly_details(
    spark: SparkSession, data_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the days on which total cost spiked or dropped, with values rounded for display."""
    return anomalies.anomaly_details(
        anomalies.detect_anomalies(
            _load_daily_series(spark, data_dir), threshold=threshold
        )
    )


ANOMALY_DETAILS_SQL = f"""
WITH {anomaly_scores_sql()}
SELECT ds, round_even(y, 2) AS y, round_even(rolling_mean, 2) AS rolling_mean, round_even(z_score, 2) AS z_score,
       anomaly_type, count(*) OVER () AS anomaly_count
FROM scores WHERE is_anomaly ORDER BY ds
"""


def anomaly_details_by_user(
    spark: SparkSession, data_dir: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Return the days on which each user's cost spiked or dropped."""
    scores = anomalies.detect_anomalies(
        _load_daily_series(spark, data_dir, "user_email"), ["user_email"], threshold
    )
    return anomalies.filter_anomalies(scores, ["user_email"])


ANOMALY_DETAILS_BY_USER_SQL = f"""
WITH {anomaly_scores_sql("user_email")}
SELECT k AS user_email, * EXCLUDE (k, is_anomaly), count(*) OVER (PARTITION BY k) AS anomaly_count
FROM scores WHERE is_anomaly
"""


def usage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cost growth between the first and second halves of the history, and the projected monthly cost."""
    return growth.usage_growth(_load_daily_series(spark, data_dir))


USAGE_GROWTH_SQL = f"""
WITH {_series_sql(min_days=14)},
means AS (
    SELECT avg(y) AS daily, list_avg(list(y ORDER BY ds)[:n // 2]) AS early,
           list_avg(list(y ORDER BY ds)[n // 2 + 1:]) AS late, sum(y) / count(DISTINCT weekofyear(ds)) AS weekly
    FROM series GROUP BY n)
SELECT round_even(daily, 2) AS daily_avg_cost, round_even(early, 2) AS first_half_daily_avg,
       round_even(late, 2) AS second_half_daily_avg,
       round_even(100 * (late - early) / greatest(0.01, early), 1) AS growth_rate_pct,
       round_even(30 * daily, 2) AS projected_monthly_cost, round_even(weekly, 2) AS weekly_avg_cost
FROM means
"""


def robust_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily cost trend per user that is robust to outliers."""
    return growth.robust_trend(
        _load_daily_series(spark, data_dir, "user_email"), ["user_email"]
    )


def token_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's price per token type and impute its missing request costs."""
    return prices.estimate_token_prices(open_tables(spark, data_dir)["api_requests"])
