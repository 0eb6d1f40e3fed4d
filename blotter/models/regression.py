"""Linear and logistic regression on categorical features of any cardinality.

Effects are stored in DataFrames rather than a local coefficient vector. They are fitted by backfitting: each
feature in turn gets a Newton update, computed in one grouped aggregation. Scoring takes one join per feature.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import join_lookup, broadcast_if_small
from blotter.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MAX_SWEEPS = 30
# Converged once a sweep over all features reduces the loss by less than this per training row.
TOLERANCE = 2e-4
# Clip logistic updates, as a full Newton step overshoots when far from the optimum.
_MAX_LOGISTIC_STEP = 2.0


@dataclass(frozen=True)
class CategoricalRegression:
    """Regression with an intercept and one effect per category, regularised by a normal prior.

    The prior standard deviation is 1 for `main` features and `context_deviation` for `context` features.
    Context effects therefore need much more evidence, which prevents overfitting on small training sets.
    Null is treated as its own category, and categories not seen in training have no effect.

    All rows are used for training, but they are pre-aggregated by feature combination, so each
    sweep reads only the aggregates.
    """

    main: Sequence[str]
    context: Sequence[str]
    context_deviation: float = 0.1

    def probabilities(
        self, training: DataFrame, label_col: str, df: DataFrame
    ) -> DataFrame:
        """Add `prediction` to `df`: the probability that `label_col` is true, or 0.5 without training rows."""
        cells, num_rows, positive_rate = self._cells(training, label_col)
        if not num_rows or positive_rate in (0, 1):
            return df.withColumn(
                "prediction", F.lit(positive_rate if num_rows else 0.5)
            )
        log_odds = self._predict(
            cells,
            num_rows,
            math.log(positive_rate / (1 - positive_rate)),
            df,
            logistic=True,
        )
        return log_odds.withColumn("prediction", _sigmoid("prediction"))

    def means(self, training: DataFrame, label_col: str, df: DataFrame) -> DataFrame:
        """Add `prediction` to `df`: the expected value of the numeric `label_col`, or 0 without training rows."""
        cells, num_rows, mean = self._cells(training, label_col)
        if not num_rows:
            return df.withColumn("prediction", F.lit(0.0))
        return self._predict(cells, num_rows, mean, df, logistic=False)

    def _cells(
        self, training: DataFrame, label_col: str
    ) -> tuple[DataFrame, int | None, float | None]:
        """Return `rows` and label `total` per feature combination, plus the overall row count and mean label."""
        label = F.col(label_col).cast("double")
        combinations = training.filter(label.isNotNull()).groupBy(
            *self.main, *self.context
        )
        cells = combinations.agg(
            F.count("*").alias("rows"), F.sum(label).alias("total")
        )
        cells, metrics = materialize_with_metrics(
            cells, rows=F.sum("rows"), mean=F.sum("total") / F.sum("rows")
        )
        return cells, metrics["rows"], metrics["mean"]

    def _predict(
        self, cells: DataFrame, rows: int, level: float, df: DataFrame, logistic: bool
    ) -> DataFrame:
        """Fit the effects with `level` as the intercept, and add the linear predictor to `df` as `prediction`."""
        penalties = dict.fromkeys(self.main, 1.0) | dict.fromkeys(
            self.context, self.context_deviation**-2
        )
        cells = cells.withColumns(
            {"fit": F.lit(level)}
            | {f"{feature}_effect": F.lit(0.0) for feature in penalties}
        )
        for _ in range(MAX_SWEEPS):
            gain = 0.0
            for feature, penalty in penalties.items():
                cells, metrics = materialize_with_metrics(
                    _newton_step(cells, feature, penalty, logistic), gain=F.sum("gain")
                )
                gain += metrics["gain"]
            if gain < TOLERANCE * rows:
                break
        else:
            log.warning(
                "The effects of %s have not settled after %d sweeps.",
                ", ".join(penalties),
                MAX_SWEEPS,
            )

        df = df.withColumn("prediction", F.lit(level))
        for feature in penalties:
            effects = cells.groupBy(feature).agg(
                F.first(f"{feature}_effect").alias("_effect")
            )
            row_bytes = (
                F.coalesce(F.octet_length(F.col(feature).cast("string")), F.lit(0)) + 16
            )
            df = join_lookup(
                df, broadcast_if_small(effects, row_bytes), [feature], "left"
            )
            df = df.withColumn(
                "prediction", F.col("prediction") + F.zeroifnull("_effect")
            ).drop("_effect")
        return df


def _sigmoid(log_odds_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds_col)))


def _newton_step(
    cells: DataFrame, feature: str, penalty: float, logistic: bool
) -> DataFrame:
    """Update the effects of `feature` and `fit` by one Newton step. `gain` is each cell's share of the loss reduction."""
    effect = F.col(f"{feature}_effect")
    expected = _sigmoid("fit") if logistic else F.col("fit")
    gradient = F.sum(F.col("total") - F.col("rows") * expected) - penalty * F.first(
        effect
    )
    step = gradient / (
        F.sum(F.col("rows") * (expected * (1 - expected) if logistic else 1)) + penalty
    )
    if logistic:
        step = F.signum(step) * F.least(F.abs(step), F.lit(_MAX_LOGISTIC_STEP))
    steps = cells.groupBy(feature).agg(
        step.alias("step"), (step * gradient / 2 / F.count("*")).alias("gain")
    )
    updates = {
        f"{feature}_effect": effect + F.col("step"),
        "fit": F.col("fit") + F.col("step"),
    }
    return (
        join_lookup(cells.drop("gain"), steps, [feature])
        .withColumns(updates)
        .drop("step")
    )
