"""Graph traversal to arbitrary depth, with an iteration count logarithmic in the longest path."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import widen_integer
from blotter.operators.joins import join_lookup
from blotter.scratch import checkpoint, materialize_with_metrics

# Pointer jumps per pass of `find_roots`. Each pass multiplies the distance covered by JUMPS_PER_PASS + 1.
JUMPS_PER_PASS = 3


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Follow parent links to return each node's `root` and its `depth` below that root.

    A root is a node whose parent is null or not in `nodes`. Nodes on or leading into a cycle get nulls.
    Only parent nodes are resolved iteratively; leaves need a single lookup of their parent.
    """
    nodes = checkpoint(
        nodes.select(F.col(node_col).alias("node"), F.col(parent_col).alias("ancestor"))
    )
    children = nodes.filter("ancestor is not null")
    parents = nodes.join(
        children.select(F.col("ancestor").alias("node")).distinct(), "node", "left_semi"
    )
    roots = nodes.filter("ancestor is null").selectExpr(
        "node", "node as ancestor", "0 as depth", "true as done"
    )
    paths = _jump_pointers(
        children.withColumn("depth", F.lit(1)), _resolve_ancestors(parents)
    ).unionByName(roots)
    return paths.select(
        F.col("node").alias(node_col),
        F.when(F.col("done"), F.col("ancestor")).alias("root"),
        F.when(F.col("done"), F.col("depth")).alias("depth"),
    )


def _resolve_ancestors(nodes: DataFrame) -> DataFrame:
    """Advance each node's `ancestor` until it reaches a root, then mark the node `done`.

    If any unresolved nodes lead to a root, each pass resolves at least the nearest one. A pass
    that makes no progress therefore means that only cycles remain.
    """
    self_loops = nodes.selectExpr(
        "node", "node as ancestor", "0L as depth", "false as done"
    )
    paths = _jump_pointers(nodes.withColumn("depth", F.lit(1)), self_loops)
    num_unresolved = None
    while True:
        materialized, metrics = materialize_with_metrics(
            paths, unfinished=F.count_if(~F.col("done"))
        )
        if metrics["unfinished"] in (0, num_unresolved):
            return materialized
        paths = materialized
        num_unresolved = metrics["unfinished"]
        for _ in range(JUMPS_PER_PASS):
            paths = _jump_pointers(paths, materialized)


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with its ancestor's path in `known_paths`. A node whose ancestor has no match is a root."""
    next_hops = known_paths.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "depth", "done").alias("next"),
    )
    return join_lookup(paths, next_hops, ["ancestor"], "left").selectExpr(
        "node",
        "coalesce(next.ancestor, node) as ancestor",
        "coalesce(depth + next.depth, 0) as depth",
        "coalesce(next.done, true) as done",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`, the smallest node ID in that component.

    `edges` must have two integer columns. The smallest node of each component is omitted from the result.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Any change reduces the edge count or the sum of endpoint IDs, so unchanged
    metrics mean that the graph has converged to stars.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("lower")
    ).filter("node != lower")
    previous_metrics = None
    while True:
        edges, metrics = materialize_with_metrics(
            edges.distinct(),
            edges=F.count("*"),
            ends=F.sum(widen_integer("node") + F.col("lower")),
        )
        if metrics == previous_metrics or not metrics["edges"]:
            return edges.withColumnRenamed("lower", "component")
        edges = _small_star(_large_star(edges))
        previous_metrics = metrics


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return join_lookup(edges, min_neighbours, ["lower"], "left").select(
        "node", F.coalesce("least", "lower").alias("lower")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    source_node = F.when(F.col("lower") == F.col("least"), F.col("node")).otherwise(
        F.col("lower")
    )
    return join_lookup(edges, _min_neighbours(edges), ["node"]).select(
        source_node.alias("node"), F.col("least").alias("lower")
    )


def label_grid_regions(cells: DataFrame) -> DataFrame:
    """Add a `region` label to distinct grid cells (`y`, `x`), using 8-connectivity (shared sides or corners).

    Contiguous runs within a row are first collapsed into single nodes to reduce graph size and path length.
    """
    row_window = Window.partitionBy("y").orderBy("x")
    is_run_start = ~(F.col("x") - 1).eqNullSafe(F.lag("x").over(row_window))
    cell_id = F.col("y").cast("bigint") * 2**32 + F.col("x")
    with_run_starts = cells.withColumn("node", F.when(is_run_start, cell_id))
    runs = checkpoint(
        with_run_starts.withColumn("node", F.max("node").over(row_window))
    )

    neighbours = runs.select(
        (F.col("y") + 1).alias("y"),
        F.explode(F.sequence(F.col("x") - 1, F.col("x") + 1)).alias("x"),
        F.col("node").alias("neighbour"),
    )
    components = connected_components(
        runs.join(neighbours, ["y", "x"]).select("node", "neighbour")
    )
    return runs.join(components, "node", "left").select(
        *cells.columns, F.coalesce("component", "node").alias("region")
    )
