"""A positive-unlabelled (PU) quality classifier, trained on trusted documents and the corpus without negative labels.

The corpus is a mixture of good (positive) and bad (negative) text. Given the class prior, the fraction of positives,
the negative risk is estimated as the negative-label loss on the corpus minus the prior times that loss on the trusted
documents. This estimate is unbiased, and is kept non-negative as in Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The prior is the best-bin estimate of Garg et al., "Mixture Proportion Estimation
and PU Learning" (2021).

The model is a sum of piecewise linear functions of the square roots of the text statistics. The square root keeps
extreme outliers from masking milder quality problems. The model is fitted on two bounded samples and applied as a
column expression, so scoring needs no shuffle or Python UDF.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.llm.documents import uniform, text_or_empty
from blotter.llm.expressions import bind, with_struct_fields
from blotter.llm.text_statistics import FEATURES, compute_text_statistics

SAMPLE_ROWS = 10_000
THRESHOLD = 0.3
# Corpus quantiles used as the knots of each feature's piecewise linear function.
_KNOT_QUANTILES = (0.0, 0.5)
_TRAINING_STEPS = 400
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
# Failure probability of the confidence bound used to estimate the prior.
_RISK = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Additive model of quality: log-odds = `intercept` + sum of weight * max(sqrt(feature) - knot, 0) over `terms`."""

    prior: float = 0.5
    intercept: float = 0.0
    terms: tuple[tuple[str, float, float], ...] = ()

    def score(self, text: Column) -> Column:
        def compute_log_odds(stats: Column) -> Column:
            sqrt_features = {name: F.sqrt(stats[name]) for name in FEATURES}
            terms = [
                weight * F.greatest(sqrt_features[name] - knot, F.lit(0.0))
                for name, knot, weight in self.terms
            ]
            return reduce(operator.add, terms, F.lit(self.intercept))

        return 1 / (1 + F.exp(-bind(compute_text_statistics(text), compute_log_odds)))


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or overwrite `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    The score depends only on the full text, so null ids and duplicate rows pass through.
    Null text is scored as an empty string.
    """

    def build_prediction(score: Column) -> Column:
        return named_struct(score=score, predicted=(score >= threshold).cast("int"))

    return with_struct_fields(
        documents, bind(model.score(text_or_empty()), build_prediction)
    )


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Fit a PU classifier on `documents`, using those whose `doc_id` is in `trusted` as positives.

    Up to `sample_rows` documents each are sampled by hash from the positive and unlabelled sets; only their statistics
    are collected to the driver. Null and duplicate ids in `trusted` are ignored. If either sample has fewer than two
    documents, the default model is returned, which scores every text 0.5.
    """
    trusted_ids = (
        trusted.select("doc_id")
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .distinct()
    )
    sampled_ids = trusted_ids.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    sample_key = uniform(F.col("doc_id"), F.col("text"))
    positives = _sample_features(
        documents.join(F.broadcast(sampled_ids), "doc_id", "left_semi"),
        sample_key,
        sample_rows,
    )
    unlabelled = _sample_features(
        documents.filter(sample_key * documents.count() < sample_rows),
        sample_key,
        sample_rows,
    )
    return (
        fit_features(positives, unlabelled)
        if min(len(positives), len(unlabelled)) >= 2
        else QualityModel()
    )


def fit_features(positives: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    """Fit the model to positive and unlabelled feature matrices with one column per entry in `FEATURES`."""
    positives, unlabelled = np.sqrt(positives), np.sqrt(unlabelled)
    feature_knots = [
        (column, float(knot))
        for column in range(len(FEATURES))
        for knot in np.unique(np.quantile(unlabelled[:, column], _KNOT_QUANTILES))
    ]
    columns, knots = map(list, zip(*feature_knots))
    positives, unlabelled = (
        np.maximum(sample[:, columns] - knots, 0) for sample in (positives, unlabelled)
    )
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0)
    std[np.isclose(std, 0)] = 1.0
    positives, unlabelled = (
        np.column_stack([np.ones(len(sample)), (sample - mean) / std])
        for sample in (positives, unlabelled)
    )

    prior = estimate_prior(positives, unlabelled)
    coefficients = _descend(
        lambda weights: _risk_gradient(weights, positives, unlabelled, prior),
        positives.shape[1],
    )
    slopes = coefficients[1:] / std
    terms = tuple(
        (FEATURES[column], knot, float(slope))
        for (column, knot), slope in zip(feature_knots, slopes)
    )
    return QualityModel(prior, float(coefficients[0] - slopes @ mean), terms)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives among the unlabelled rows using two-fold best-bin estimation.

    A positive-versus-unlabelled classifier is trained on one fold. On the other, the prior is the ratio of the
    unlabelled and positive fractions above a threshold that only good text reaches. The threshold is chosen to
    minimise the ratio's upper confidence bound. The folds are then swapped and the two estimates averaged.
    """

    def estimate_on_fold(train: slice, test: slice) -> float:
        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            return _logistic_gradient(
                weights, positives[train], 1
            ) + _logistic_gradient(weights, unlabelled[train], -1)

        weights = _descend(compute_gradient, positives.shape[1])
        pos_scores = np.sort(positives[test] @ weights)
        unl_scores = np.sort(unlabelled[test] @ weights)
        pos_tail, unl_tail = (
            1 - np.searchsorted(scores, pos_scores) / len(scores)
            for scores in (pos_scores, unl_scores)
        )
        margin = sum(
            np.sqrt(np.log(4 / _RISK) / (2 * len(scores)))
            for scores in (pos_scores, unl_scores)
        )
        return min(
            (unl_tail / pos_tail)[np.argmin((unl_tail + margin) / pos_tail)], 1.0
        )

    even, odd = slice(0, None, 2), slice(1, None, 2)
    return float(estimate_on_fold(even, odd) + estimate_on_fold(odd, even)) / 2


def _sample_features(
    documents: DataFrame, sample_key: Column, max_rows: int
) -> np.ndarray:
    vector = bind(
        compute_text_statistics(text_or_empty()),
        lambda stats: F.array(*[stats[name] for name in FEATURES]),
    )
    rows = (
        documents.select(
            sample_key.alias("draw"), F.explode(F.array(vector)).alias("vector")
        )
        .orderBy("draw")
        .take(max_rows)
    )
    return np.array([row.vector for row in rows])


def _error_probabilities(
    weights: np.ndarray, features: np.ndarray, label: int
) -> np.ndarray:
    """Return each row's predicted probability of the class opposite to `label` (1 or -1)."""
    return (1 - np.tanh(label * (features @ weights) / 2)) / 2


def _logistic_gradient(
    weights: np.ndarray, features: np.ndarray, label: int
) -> np.ndarray:
    return (
        -label
        * (_error_probabilities(weights, features, label) @ features)
        / len(features)
    )


def _sigmoid_loss(
    weights: np.ndarray, features: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean sigmoid loss and its gradient. The loss is bounded, so a few outliers cannot dominate it."""
    errors = _error_probabilities(weights, features, label)
    return errors.mean(), -label * ((errors * (1 - errors)) @ features) / len(features)


def _risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    _, pos_gradient = _sigmoid_loss(weights, positives, 1)
    unl_loss, unl_gradient = _sigmoid_loss(weights, unlabelled, -1)
    correction_loss, correction_gradient = _sigmoid_loss(weights, positives, -1)
    neg_gradient = unl_gradient - prior * correction_gradient
    # A negative-class risk estimate below zero indicates overfitting, so use gradient ascent to correct it.
    return (
        prior * pos_gradient + neg_gradient
        if unl_loss >= prior * correction_loss
        else -neg_gradient
    )


def _descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray], num_weights: int
) -> np.ndarray:
    """Run Adam from zero weights with linear learning rate decay. The intercept (index 0) has no weight decay."""
    weights, first_moment, second_moment = np.zeros((3, num_weights))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = gradient_fn(weights) + _WEIGHT_DECAY * np.r_[0, weights[1:]]
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _TRAINING_STEPS) * direction
    return weights
