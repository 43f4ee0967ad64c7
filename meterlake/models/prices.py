"""Estimate each model's price per token type from billed requests.

One aggregation builds the normal equations for every model, which are then solved with column expressions. All
models are fitted in a single pass, without shuffling all of a model's requests to one task.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterlake.functions.evaluation import with_columns_no_inline

TOKEN_KINDS = ("input", "output", "cache_read", "cache_creation")
MIN_TRAINING_ROWS = 30
TOKENS_PER_PRICE = 1_000_000

# A token count is treated as collinear if the others leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-12

# Regression terms, with the target last. Column <a>_by_<b> holds the sum of products of terms a and b.
_TERMS = {
    **{kind: f"double({kind}_tokens)" for kind in TOKEN_KINDS},
    "cost": "cost_usd",
}


def _normal_equations(requests: DataFrame) -> DataFrame:
    is_training_row = " AND ".join(
        ["cost_usd > 0", *[f"{kind}_tokens >= 0" for kind in TOKEN_KINDS]]
    )
    agg_exprs = [
        "count_if(trains) AS training_rows",
        "count_if(cost_usd IS NULL) AS unpriced_requests",
        *[
            f"sum(if(cost_usd IS NULL, greatest({_TERMS[kind]}, 0), 0)) AS unpriced_{kind}"
            for kind in TOKEN_KINDS
        ],
        *[
            f"sum(if(trains, {_TERMS[a]} * {_TERMS[b]}, 0)) AS {a}_by_{b}"
            for a, b in combinations_with_replacement(_TERMS, 2)
        ],
    ]
    return (
        requests.withColumn("trains", expr(is_training_row))
        .groupBy("model")
        .agg(*map(expr, agg_exprs))
    )


def _solve_normal_equations(equations: DataFrame) -> DataFrame:
    """Add each ``<kind>_rate`` and ``squared_error`` by Gaussian elimination. All are null for collinear counts."""
    df = equations.selectExpr(
        "*",
        *[
            f"{_COLLINEARITY_TOLERANCE} * {kind}_by_{kind} AS {kind}_floor"
            for kind in TOKEN_KINDS
        ],
    )
    for index, kind in enumerate(TOKEN_KINDS):
        pivot = expr(f"if({kind}_by_{kind} > {kind}_floor, {kind}_by_{kind}, NULL)")
        schur_complement = {
            f"{a}_by_{b}": expr(
                f"{a}_by_{b} - {kind}_by_{a} * {kind}_by_{b} / {kind}_pivot"
            )
            for a, b in combinations_with_replacement(list(_TERMS)[index + 1 :], 2)
        }
        df = df.withColumn(f"{kind}_pivot", pivot).withColumns(schur_complement)
    for index, kind in reversed(list(enumerate(TOKEN_KINDS))):
        solved_terms = "".join(
            f" - {kind}_by_{other} * {other}_rate" for other in TOKEN_KINDS[index + 1 :]
        )
        df = df.withColumn(
            f"{kind}_rate", expr(f"({kind}_by_cost{solved_terms}) / {kind}_pivot")
        )
    return with_columns_no_inline(df, squared_error=col("cost_by_cost"))


def estimate_token_prices(
    requests: DataFrame, min_training_rows: int = MIN_TRAINING_ROWS
) -> DataFrame:
    """Estimate each model's USD price per million tokens of each type, and the cost of its unpriced requests.

    Fits least squares without an intercept on requests with a positive cost and four non-negative token counts.
    Models with too few training rows or collinear token counts have no reliable estimate and are dropped.
    """
    solved = _solve_normal_equations(
        _normal_equations(requests).filter(col("training_rows") >= min_training_rows)
    )
    unpriced_cost = " + ".join(f"unpriced_{kind} * {kind}_rate" for kind in TOKEN_KINDS)
    return solved.filter("squared_error IS NOT NULL").selectExpr(
        "model",
        "training_rows",
        *[f"{kind}_rate * {TOKENS_PER_PRICE} AS {kind}_price" for kind in TOKEN_KINDS],
        "sqrt(greatest(squared_error, 0) / training_rows) AS rmse",
        "unpriced_requests",
        f"{unpriced_cost} AS estimated_unpriced_cost",
    )
