"""ARIMA(1,1,1) without a constant, fitted by conditional least squares in Spark expressions.

For the differenced series d, the residuals are e(1) = 0 and e(t) = d(t) - phi d(t-1) - theta e(t-1).
For fixed theta they are linear in phi: e = a - phi b, where a and b are d(t) and d(t-1) passed
through the same recursion. The optimal phi therefore has a closed form, and only theta needs a grid search.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.operators.series import collect_ordered_values

COEFFICIENT_BOUND = 0.99
MIN_MONTHS = 10
# Theta is parameterised as bound * sin(angle), so grid points are densest near the bounds, where the residuals are most
# sensitive. Each grid is (spacing, steps per side): the first covers all angles, and the rest refine the best so far.
SEARCH_GRIDS = (
    (math.pi / 32, 16),
    (math.pi / 128, 3),
    (math.pi / 512, 3),
    (math.pi / 2048, 3),
)


def forecast_arima(series: DataFrame, keys: Sequence[str], horizon: int) -> DataFrame:
    """Return one row per key and `step`, with `month`, `months`, `last_count`, `phi`, `theta`, `sse` and `forecast`.

    The last four columns are null for a series shorter than `MIN_MONTHS` months.
    """
    step = F.col("step")
    last_count = F.element_at("counts", -1)
    previous_count = F.try_element_at("counts", F.lit(-2))
    next_diff = F.col("fit.phi") * (last_count - previous_count) + F.col(
        "fit.theta"
    ) * F.col("fit.last_error")
    # Each later difference is phi times the previous one, so they sum to next_diff * (1 + phi + phi**2 + ...).
    geometric_sum = F.aggregate(
        F.sequence(F.lit(1), step),
        F.lit(0.0),
        lambda acc, _: acc * F.col("fit.phi") + 1,
    )
    steps_df = _fit(series, keys).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(horizon), F.lit(1)))
    )
    return steps_df.select(
        *keys,
        "step",
        (F.col("last_month") + step).alias("month"),
        "months",
        last_count.alias("last_count"),
        "fit.phi",
        "fit.theta",
        "fit.sse",
        (last_count + next_diff * geometric_sum).alias("forecast"),
    )


def _fit(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = F.col("counts")
    diffs = F.transform(
        F.sequence(F.lit(2), F.col("months") - 1),
        lambda t: named_struct(
            now=(counts[t] - counts[t - 1]).cast("double"),
            before=(counts[t - 1] - counts[t - 2]).cast("double"),
        ),
    )
    return (
        series.groupBy(*keys)
        .agg(
            collect_ordered_values("month").alias("counts"),
            F.max("month").alias("last_month"),
        )
        .withColumn("months", F.array_size("counts"))
        .filter("months > 0")
        .withColumn("changes", F.when(F.col("months") >= MIN_MONTHS, diffs))
        .withColumn(
            "fit", F.when(F.col("changes").isNotNull(), _grid_search(F.col("changes")))
        )
    )


def _grid_search(diffs: Column) -> Column:
    def refine_fit(best: Column, grid: Column) -> Column:
        steps = F.sequence(-grid["steps"], grid["steps"])
        return F.array_min(
            F.transform(
                steps,
                lambda step: _fit_at_angle(
                    diffs, best["angle"] + step * grid["spacing"]
                ),
            )
        )

    grids = F.array(
        *[
            named_struct(spacing=F.lit(spacing), steps=F.lit(steps))
            for spacing, steps in SEARCH_GRIDS
        ]
    )
    return F.aggregate(
        grids,
        _zero_struct("sse", "size", "angle", "phi", "theta", "last_error"),
        refine_fit,
    )


def _fit_at_angle(diffs: Column, angle: Column) -> Column:
    """Return the best fit for the theta given by `angle`, as a struct that sorts by `sse`, then by abs(theta)."""
    theta = F.sin(angle) * COEFFICIENT_BOUND

    def accumulate(acc: Column, diff: Column) -> Column:
        a = diff["now"] - theta * acc["a"]
        b = diff["before"] - theta * acc["b"]
        return named_struct(
            a=a, b=b, aa=acc["aa"] + a * a, ab=acc["ab"] + a * b, bb=acc["bb"] + b * b
        )

    def solve(acc: Column) -> Column:
        phi = _clip_coefficient(
            F.when(acc["bb"] > 0, acc["ab"] / acc["bb"]).otherwise(0.0)
        )
        sse = F.greatest(
            acc["aa"] - 2 * phi * acc["ab"] + phi * phi * acc["bb"], F.lit(0.0)
        )
        last_error = acc["a"] - phi * acc["b"]
        return named_struct(
            sse=sse,
            size=F.abs(theta),
            angle=angle,
            phi=phi,
            theta=theta,
            last_error=last_error,
        )

    return F.aggregate(
        diffs, _zero_struct("a", "b", "aa", "ab", "bb"), accumulate, solve
    )


def _zero_struct(*fields: str) -> Column:
    return named_struct(**dict.fromkeys(fields, F.lit(0.0)))


def _clip_coefficient(coefficient: Column) -> Column:
    return F.greatest(
        F.least(coefficient, F.lit(COEFFICIENT_BOUND)), F.lit(-COEFFICIENT_BOUND)
    )
