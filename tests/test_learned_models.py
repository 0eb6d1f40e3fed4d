"""Test invariants and holdout accuracy for ambulance post clustering and the two predictive models."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.models import regression
from blotter.models.centres import fit_centres
from blotter.models.regression import CategoricalRegression
from blotter.models.survival import estimate_survival_curves
from blotter.plans.fire.ambulances import transport_probabilities
from blotter.plans.requests.handling import closing_time_predictions
from blotter.sources.datasets import FIRE_CALLS, SERVICE_REQUESTS
from tests.comparison import assert_same_rows, fetch_sql_rows

parametrize_tables = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])

COORDINATE_SCHEMA = "latitude double, longitude double"


@parametrize_tables
@pytest.mark.parametrize("query", ["ambulance_post_locations"])
def test_post_clustering_converges_and_assigns_responses_to_nearest_post(
    result, query, tables, data_dirs
):
    sql = """
        SELECT latitude, longitude FROM responses
        WHERE unit_type = 'MEDIC' AND abs(latitude) <= 90 AND abs(longitude) <= 180
          AND (latitude <> 0 OR longitude <> 0)"""
    coordinates = fetch_sql_rows(sql, data_dirs[tables])
    posts = result.to_pandas().sort_values(["latitude", "longitude"])
    assert list(posts.post) == list(range(1, min(12, len(set(coordinates))) + 1))
    if coordinates:
        points = np.array(coordinates)
        squared_distances = (
            (points[:, None] - posts[["latitude", "longitude"]].to_numpy()) ** 2
        ).sum(axis=2)
        cluster_masks = [
            squared_distances.argmin(axis=1) == post for post in range(len(posts))
        ]
        costs = [
            squared_distances[mask, post].sum()
            for post, mask in enumerate(cluster_masks)
        ]
        assert list(posts.responses) == [mask.sum() for mask in cluster_masks]
        assert list(posts.squared_distance) == pytest.approx(costs)
        assert sum(
            points[mask].var(axis=0).sum() * mask.sum() for mask in cluster_masks
        ) >= 0.99 * sum(costs)
        assert sum(costs) <= 0.12 * points.var(axis=0).sum() * len(points)


def test_centres_are_independent_of_row_order_and_partitioning(frame):
    points = np.random.default_rng(1).uniform(0, 1, (400, 2)).tolist()
    centres_df = fit_centres(frame(COORDINATE_SCHEMA, points), 5)
    assert_same_rows(
        centres_df,
        fit_centres(frame(COORDINATE_SCHEMA, points[::-1]).repartition(7), 5),
    )


def test_points_in_single_grid_cell_yield_k_centres(frame):
    centres = fit_centres(
        frame(COORDINATE_SCHEMA, [(1 + step * 1e-6, 2.0) for step in range(20)]), 4
    ).collect()
    assert len(centres) == 4 and sum(centre.members for centre in centres) == 20


@parametrize_tables
@pytest.mark.parametrize("query", ["hospital_transport_classifier"])
def test_transport_classifier_is_comparable_to_call_type_baseline(
    result, query, tables, data_dirs
):
    sql = """
        SELECT call_number, unit_id, transported,
               coalesce(CASE WHEN call_type IS NOT NULL THEN avg(known) OVER (PARTITION BY call_type) END,
                        avg(known) OVER ())
        FROM (
            SELECT *, hospital_timestamp IS NOT NULL AS transported,
                   CASE WHEN received_timestamp < '2019-01-01' THEN transported::INT END AS known
            FROM responses WHERE unit_type = 'MEDIC'
        ) QUALIFY received_timestamp >= '2019-01-01'"""
    baseline = fetch_sql_rows(sql, data_dirs[tables])
    scored = [tuple(row.values()) for row in result.to_pylist()]
    assert_same_rows([row[:3] for row in scored], [row[:3] for row in baseline])
    assert all(0 <= probability <= 1 for *_, probability in scored)
    if tables == "sample":
        error, baseline_error = (
            sum((row[2] - row[3]) ** 2 for row in rows) for rows in (scored, baseline)
        )
        assert error <= 1.02 * baseline_error


@parametrize_tables
@pytest.mark.parametrize("query", ["request_closing_time_model"])
def test_closing_time_model_beats_category_baseline(result, query, tables, data_dirs):
    sql = """
        SELECT unique_key, hours,
               exp(coalesce(CASE WHEN category IS NOT NULL THEN avg(known) OVER (PARTITION BY category) END,
                            avg(known) OVER ()))
        FROM (
            SELECT *, CASE WHEN closed_date > created THEN epoch(closed_date - created) / 3600 END AS hours,
                   CASE WHEN closed_date < '2021-01-01' THEN ln(hours) END AS known
            FROM dated_requests
        ) QUALIFY created >= '2021-01-01'"""
    baseline = fetch_sql_rows(sql, data_dirs[tables])
    scored = [tuple(row.values()) for row in result.to_pylist()]
    assert_same_rows([row[:2] for row in scored], [row[:2] for row in baseline])
    assert all(0 < predicted < np.inf for *_, predicted in scored)
    if tables == "sample":
        error, baseline_error = (
            sum(
                abs(np.log(predicted / actual))
                for _, actual, predicted in rows
                if actual
            )
            for rows in (scored, baseline)
        )
        assert error <= baseline_error


@pytest.mark.parametrize(
    "model, dataset, outcome, is_later",
    [
        (
            transport_probabilities,
            FIRE_CALLS,
            "hospital_timestamp",
            "year(received_timestamp) >= 2019",
        ),
        (
            closing_time_predictions,
            SERVICE_REQUESTS,
            "closed_date",
            "year(closed_date) >= 2019",
        ),
    ],
)
def test_future_labels_do_not_leak_into_predictions(
    spark, data_dirs, model, dataset, outcome, is_later
):
    def get_predictions(df) -> dict:
        return {
            tuple(key): predicted
            for *key, _, predicted in model(df, date(2019, 1, 1)).collect()
        }

    original_df = dataset.load(spark, data_dirs["awkward"])
    masked_df = original_df.withColumn(
        outcome, F.expr(f"if({is_later}, null, {outcome})")
    )
    assert get_predictions(masked_df) == pytest.approx(get_predictions(original_df))


def test_regression_treats_null_as_category_and_predicts_mean_for_unseen_categories(
    frame,
):
    model = CategoricalRegression(main=["kind"], context=[])
    train_df = frame("kind string, hours double", [("slow", 10.0), (None, 2.0)] * 500)
    predictions = dict(
        model.means(
            train_df, "hours", frame("kind string", [("slow",), (None,), ("new",)])
        ).collect()
    )
    assert predictions == pytest.approx({"slow": 10, None: 2, "new": 6}, abs=0.05)


def test_regression_fits_high_cardinality_feature(spark):
    model = CategoricalRegression(main=["kind"], context=["shift"])
    train_df = spark.range(200_000).selectExpr(
        "id % 5000 as kind", "id div 5000 % 2 as shift", "id % 5000 % 3 as hours"
    )
    train_df, scoring_df = (
        train_df.withColumn("is_slow", F.col("hours") == 2),
        train_df.distinct(),
    )
    assert (
        model.means(train_df, "hours", scoring_df)
        .where("abs(prediction - hours) > 0.05")
        .isEmpty()
    )
    assert (
        model.probabilities(train_df, "is_slow", scoring_df)
        .where("abs(prediction - int(hours = 2)) > 0.1")
        .isEmpty()
    )


def test_regression_logs_non_convergence(frame, monkeypatch, caplog):
    monkeypatch.setattr(regression, "MAX_SWEEPS", 1)
    df = frame("kind string, flag boolean", [("a", True), ("b", False)])
    CategoricalRegression(main=["kind"], context=[]).probabilities(df, "flag", df)
    assert "not settled" in caplog.text


@pytest.mark.parametrize("outcome", [False, True])
def test_regression_predicts_constant_training_label(frame, outcome):
    model = CategoricalRegression(main=["kind"], context=[])
    df = frame(
        "kind string, flag boolean, number double",
        [(kind, outcome, float(outcome)) for kind in "aab"],
    )
    assert model.probabilities(df, "flag", df).first().prediction == outcome
    assert model.means(df, "number", df).first().prediction == outcome


def test_censored_cases_remain_at_risk_until_last_observed(frame):
    cases_df = frame(
        "age int, has_ended boolean",
        [(1, True), (2, False), (3, True), (3, False), (5, True)],
    )
    expected = [(1, 5, 1, 4 / 5), (3, 3, 1, 4 / 5 * 2 / 3), (5, 1, 1, 0.0)]
    assert_same_rows(
        estimate_survival_curves(cases_df, [], "age", "has_ended"), expected
    )
