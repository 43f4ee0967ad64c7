"""Tests for token price estimation, user segmentation and the tool failure model."""

import math
from datetime import timedelta

import numpy as np
import pytest

from meterlake.models.failures import fit_failure_model, prepare_tool_runs
from meterlake.models.prices import TOKEN_KINDS, estimate_token_prices
from meterlake.models.segments import FEATURES, fit_segments
from meterlake.plans.training import load_failure_model, load_segment_model
from meterlake.queries import forecasts, tools, users
from meterlake.sources.store import TableStore
from tests.building import (
    time_at,
    make_decision,
    make_df,
    read_rows,
    make_request,
    result,
    write_tables,
)
from tests.by_hand import group_rows
from tests.comparing import assert_rows

TOKEN_COLUMNS = [f"{kind}_tokens" for kind in TOKEN_KINDS]
BEHAVIOUR_SCHEMA = "user_email string, request_count long, active_days long, total_cost double, tools_per_request double"


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_token_prices_match_numpy_least_squares(spark, data_dir):
    expected = []
    for model, rows in group_rows(
        read_rows(data_dir, "api_requests"), lambda row: row["model"]
    ).items():
        tokens = np.array(
            [[row[column] for column in TOKEN_COLUMNS] for row in rows], float
        )
        cost = np.array([row["cost_usd"] for row in rows], float)
        train_mask = (cost > 0) & (tokens >= 0).all(axis=1)
        unpriced_mask = np.isnan(cost)
        if train_mask.sum() >= 30 and np.linalg.matrix_rank(tokens[train_mask]) == 4:
            rates = np.linalg.lstsq(tokens[train_mask], cost[train_mask])[0]
            rmse = np.sqrt(
                np.mean((tokens[train_mask] @ rates - cost[train_mask]) ** 2)
            )
            imputed_cost = (np.nan_to_num(tokens[unpriced_mask]).clip(0) @ rates).sum()
            expected.append(
                (
                    model,
                    int(train_mask.sum()),
                    *rates * 1e6,
                    rmse,
                    int(unpriced_mask.sum()),
                    imputed_cost,
                )
            )
    assert_rows(forecasts.token_price_model(spark, data_dir), expected)


def test_token_prices_require_enough_requests_and_full_rank_token_counts(spark):
    token_counts = np.random.default_rng(6).integers(1, 100_000, (30, 4)).tolist()

    def make_priced_requests(model: str, rows: list) -> list[dict]:
        costs = np.dot(rows, [3, 15, 0.3, 4]) / 1e6
        return [
            make_request(model=model, cost_usd=cost, **dict(zip(TOKEN_COLUMNS, row)))
            for row, cost in zip(rows, costs)
        ]

    requests = make_priced_requests("exact", token_counts) + make_priced_requests(
        "few", token_counts[:29]
    )
    requests += make_priced_requests(
        "no cache", [(a, b, 0, d) for a, b, _, d in token_counts]
    )
    requests += make_priced_requests(
        "dependent", [(a, b, c, a + 3 * b) for a, b, c, _ in token_counts]
    )
    (row,) = estimate_token_prices(make_df(spark, "api_requests", requests)).collect()
    assert tuple(row) == pytest.approx(("exact", 30, 3, 15, 0.3, 4, 0, 0, 0), abs=1e-6)


def assert_good_segments(rows: list) -> None:
    points = np.log1p(
        np.array([[row[name] for name in FEATURES] for row in rows], float).clip(0)
    )
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf
    )
    labels = np.array([row.segment for row in rows])
    cost = np.array([row.total_cost for row in rows])
    clusters = [np.flatnonzero(labels == label) for label in (1, 2, 3, 4)]

    def compute_inertia(cluster_indices: list) -> float:
        return sum(
            ((points[indices] - points[indices].mean(axis=0)) ** 2).sum()
            for indices in cluster_indices
        )

    assert all(map(len, clusters))
    assert (np.diff([cost[indices].mean() for indices in clusters]) >= 0).all()
    distances = np.array(
        [
            np.linalg.norm(points - points[indices].mean(axis=0), axis=1)
            for indices in clusters
        ]
    )
    assert (distances.argmin(axis=0) + 1 == labels).mean() >= 0.99
    assert compute_inertia(clusters) < compute_inertia(
        np.array_split(np.argsort(cost, kind="stable"), 4)
    )


def test_segments_are_compact_and_saved_model_assigns_new_users(spark, sample_dir, out):
    rows = users.user_segments(spark, sample_dir, out).collect()
    assert_good_segments(rows)

    run_emails = [
        row["user_email"]
        for row in read_rows(sample_dir, "tool_events")
        if row["event_type"] == "result"
    ]
    expected = []
    for user, requests in group_rows(
        read_rows(sample_dir, "api_requests"), lambda row: row["user_email"]
    ).items():
        active_days = {row["timestamp"].date() for row in requests}
        cost = sum(row["cost_usd"] or 0 for row in requests)
        expected.append(
            (
                user,
                len(requests),
                len(active_days),
                cost,
                run_emails.count(user) / len(requests),
            )
        )
    assert_rows([row[:5] for row in rows], expected)

    new_users_df = make_df(
        spark,
        BEHAVIOUR_SCHEMA,
        [("light", 1, 1, 0.01, 1.0), ("heavy", 900, 60, 50.0, 1.2)],
    )
    assignments_df = load_segment_model(TableStore(spark, out).snapshot()).assign(
        new_users_df
    )
    assert_rows(
        assignments_df.select("user_email", "segment"), [("light", 1), ("heavy", 4)]
    )


def test_all_segments_are_used_even_when_most_users_are_identical(spark):
    rows = [(f"same{n}", 1, 1, 0.0, 1.0) for n in range(400)]
    rows += [(f"u{n}", 2 + n * n, 1 + n % 9, n / 2, 1.0) for n in range(60)]
    behaviour_df = make_df(spark, BEHAVIOUR_SCHEMA, rows)
    assert_good_segments(fit_segments(behaviour_df).assign(behaviour_df).collect())


def test_segmentation_handles_fewer_distinct_feature_vectors_than_segments(
    spark, empty_dir
):
    behaviour_df = make_df(
        spark,
        BEHAVIOUR_SCHEMA,
        [("a", 9, 1, 5.0, 0.0), ("b", 1, 1, -1.0, 0.0), ("c", 9, 1, 5.0, 0.0)],
    )
    assignments_df = fit_segments(behaviour_df).assign(behaviour_df)
    assert_rows(
        assignments_df.select("user_email", "segment"), [("a", 2), ("b", 1), ("c", 2)]
    )
    assert users.user_segments(spark, empty_dir).isEmpty()


def test_failure_model_beats_constant_baseline_on_holdout(spark, sample_dir, out):
    runs = [
        r
        for r in read_rows(sample_dir, "tool_events")
        if r["event_type"] == "result" and r["success"] is not None
    ]
    holdout_start = max(run["timestamp"] for run in runs).date() - timedelta(13)
    splits = group_rows(runs, lambda run: run["timestamp"].date() >= holdout_start)
    scores = tools.tool_failure_model(spark, sample_dir, out).collect()
    assert_rows(
        [row[:3] for row in scores],
        [(r["id"], r["tool_name"], not r["success"]) for r in splits[True]],
    )

    def log_loss(predict_proba) -> float:
        return -np.mean(
            [
                math.log(predict_proba(row) if row.failed else 1 - predict_proba(row))
                for row in scores
            ]
        )

    train_failure_rate = np.mean([not run["success"] for run in splits[False]])
    model_loss = log_loss(lambda row: row.failure_probability)
    baseline_loss = log_loss(lambda _: train_failure_rate)
    assert model_loss < 0.9 * baseline_loss
    snapshot = TableStore(spark, out).snapshot()
    assert_rows(snapshot.read("log_losses"), [(len(scores), model_loss, baseline_loss)])
    assert load_failure_model(snapshot).training_runs == len(splits[False])


def test_run_features_use_only_strictly_earlier_runs_in_same_session(spark):
    events = [result(id=1, success=False), result(id=2), result(time_at(days=14), id=3)]
    events += [result(time_at(days=1), id=4, session_id="x")]
    runs_df = prepare_tool_runs(
        make_df(
            spark,
            "tool_events",
            [
                *events,
                result(time_at(days=30), success=None),
                make_decision(success=False),
            ],
        )
    )
    assert_rows(
        runs_df.select("id", "earlier_runs", "earlier_failures", "is_scored"),
        [(1, 0, 0, False), (2, 0, 0, False), (3, 2, 1, True), (4, 0, 0, True)],
    )


@pytest.mark.parametrize(
    "training_outcomes", [[True] * 9, [False] * 9, [True, False, True] * 3]
)
def test_run_outcome_does_not_leak_into_its_score(spark, tmp_path, training_outcomes):
    training_runs = [
        result(time_at(minutes=n), success=success)
        for n, success in enumerate(training_outcomes)
    ]
    holdout_runs = [
        result(time_at(days=30), tool_name="unseen", success=ok, duration_ms=9 * ok)
        for ok in (True, False)
    ]
    first, second = tools.tool_failure_model(
        spark, write_tables(tmp_path, tool_events=training_runs + holdout_runs)
    ).collect()
    assert 0 < first.failure_probability == second.failure_probability < 1


def test_failure_model_returns_no_scores_without_training_runs(spark, tmp_path):
    holdout_only_dir = write_tables(
        tmp_path, tool_events=[result(), result(time_at(days=13))]
    )
    assert tools.tool_failure_model(spark, holdout_only_dir).isEmpty()


def test_unconverged_segments_are_not_published(spark, sample_dir, out, monkeypatch):
    monkeypatch.setattr("meterlake.models.segments.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        users.user_segments(spark, sample_dir, out)
    assert TableStore(spark, out).versions() == []


def test_failure_model_is_calibrated_on_scoring_features(spark):
    failure_counts = {"read": 13, "edit": 47, "run": 151}
    results = [
        result(tool_name=tool, session_id=f"{tool}{n}", success=n >= count)
        for tool, count in failure_counts.items()
        for n in range(300)
    ]
    runs_df = prepare_tool_runs(make_df(spark, "tool_events", results))
    predicted_failures = sum(
        row.failure_probability
        for row in fit_failure_model(runs_df).score(runs_df).collect()
    )
    assert predicted_failures == pytest.approx(sum(failure_counts.values()), abs=0.3)
