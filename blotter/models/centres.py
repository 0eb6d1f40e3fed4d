"""K-means clustering of geographic coordinates."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import named_struct
from blotter.scratch import checkpoint, materialize_with_metrics

Point = tuple[float, float]
AXES = ("latitude", "longitude")

SEED = 1
# Decimal precision of the grid used to initialise the centres. Cells are about ten metres wide.
CELL_DECIMALS = 4
CELLS_PER_PARTITION = 100_000
# Round centres to this precision so that floating-point summation order does not affect the result.
DECIMALS = 9
# Converged once moving each centre to its cluster mean would reduce the cost by less than this fraction.
TOLERANCE = 0.002
MAX_REFINEMENTS = 200


def fit_centres(df: DataFrame, k: int) -> DataFrame:
    """Fit `k` cluster centres and return them with their `members` count and total `squared_distance`.

    With fewer than `k` distinct positions, each position becomes a centre. The `centre` ID starts at 1,
    ordered by latitude and then longitude. Rows are assigned to the nearest centre, with ties broken
    by lowest ID, and no cluster is empty. The result is independent of row order and partitioning.
    """
    positions, metrics = materialize_with_metrics(
        df.groupBy(*AXES).count(), positions=F.count("*")
    )
    if metrics["positions"] <= k:
        centres = _take_points(positions, k)
    else:
        centres = _refine_centres(positions, _initialise_centres(positions, k), k)
    return _aggregate_clusters(positions, centres).drop("mean")


def _initialise_centres(positions: DataFrame, k: int) -> list[Point]:
    """Compute initial centres by running Spark ML k-means on weighted grid cells.

    Aggregating to cells bounds the cost of each iteration by the map area. K-means initialisation is
    random, so the cells are partitioned and sorted deterministically to keep it reproducible.
    """
    by_cell = positions.groupBy(
        *[F.round(axis, CELL_DECIMALS).alias(axis) for axis in AXES]
    )
    cells, metrics = materialize_with_metrics(
        by_cell.agg(F.sum("count").alias("count")), cells=F.count("*")
    )
    if metrics["cells"] <= k:
        return _take_points(cells, k)
    sorted_cells = cells.repartition(
        math.ceil(metrics["cells"] / CELLS_PER_PARTITION), *AXES
    ).sortWithinPartitions(*AXES)
    points = checkpoint(
        sorted_cells.select(array_to_vector(F.array(*AXES)).alias("features"), "count")
    )
    model = KMeans(k=max(k, 2), seed=SEED, weightCol="count", tol=1e-6, maxIter=30).fit(
        points
    )
    return sorted({_round_point(centre) for centre in model.clusterCenters()})[:k]


def _refine_centres(positions: DataFrame, centres: list[Point], k: int) -> list[Point]:
    """Run Lloyd's algorithm to convergence, reseeding missing or empty clusters at the highest-cost positions."""
    for _ in range(MAX_REFINEMENTS):
        clusters = _aggregate_clusters(positions, centres).take(k)
        centres = sorted((cluster.latitude, cluster.longitude) for cluster in clusters)
        if len(clusters) < k:
            cost = _nearest_centre(centres)["distance"] * F.col("count")
            centres = sorted(
                centres
                + _take_points(positions.orderBy(cost.desc(), *AXES), k - len(clusters))
            )
            continue
        gain = sum(
            c.members * math.dist((c.latitude, c.longitude), _round_point(c.mean)) ** 2
            for c in clusters
        )
        if gain <= TOLERANCE * sum(cluster.squared_distance for cluster in clusters):
            return centres
        centres = sorted({_round_point(cluster.mean) for cluster in clusters})
    raise RuntimeError(f"The centres did not settle in {MAX_REFINEMENTS} steps.")


def _aggregate_clusters(positions: DataFrame, centres: list[Point]) -> DataFrame:
    weight = F.col("count")
    return (
        positions.withColumn("nearest", _nearest_centre(centres))
        .groupBy(
            "nearest.centre",
            *[F.col(f"nearest.{axis}").alias(f"centre_{axis}") for axis in AXES],
        )
        .agg(
            F.sum(weight).alias("members"),
            F.sum(weight * F.col("nearest.distance")).alias("squared_distance"),
            F.array(
                *[F.sum(weight * F.col(axis)) / F.sum(weight) for axis in AXES]
            ).alias("mean"),
        )
        .withColumnsRenamed({f"centre_{axis}": axis for axis in AXES})
    )


def _nearest_centre(centres: list[Point]) -> Column:
    def compute_distance(centre: Column, index: Column) -> Column:
        d_lat = F.col("latitude") - centre[0]
        d_lon = F.col("longitude") - centre[1]
        return named_struct(
            distance=d_lat * d_lat + d_lon * d_lon,
            centre=index + 1,
            latitude=centre[0],
            longitude=centre[1],
        )

    centres_array = F.lit([list(centre) for centre in centres]).cast(
        "array<array<double>>"
    )
    return F.array_min(F.transform(centres_array, compute_distance))


def _take_points(positions: DataFrame, count: int) -> list[Point]:
    return sorted(map(tuple, positions.select(*AXES).take(count)))


def _round_point(point: Sequence[float]) -> Point:
    return round(float(point[0]), DECIMALS), round(float(point[1]), DECIMALS)
