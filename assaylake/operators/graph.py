"""Root resolution and connected components for linked records, in O(log n) iterations.

Each iteration is materialized to shared storage, so executor loss recomputes at most one of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.skew import lookup
from assaylake.session import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each `node` to its root by following `target` to a node with no outgoing edge.

    `edges` has one row per node. Returns `node`, its `root` and the number of `hops` to it;
    `root` and `hops` are null for nodes that are on a cycle or lead into one.

    Uses pointer jumping, which doubles the distance covered in each iteration. Path lengths are
    contiguous, so if an iteration resolves no nodes, the remaining nodes can never be resolved.
    """
    state = materialize(
        edges.select(
            "node",
            "target",
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("arrived"),
        )
    )
    unresolved_count = state.count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        next_hops = state.select(
            F.col("node").alias("target"),
            F.struct("target", "hops", "arrived").alias("onward"),
        )
        updated = lookup(
            state.filter(~F.col("arrived")), next_hops, ["target"], spread_by=["node"]
        )
        updated = updated.select(
            "node",
            F.coalesce("onward.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
            F.coalesce("onward.arrived", F.lit(True)).alias("arrived"),
        )
        state = materialize(state.filter("arrived").unionByName(updated))
        unresolved_count, previous_count = (
            state.filter(~F.col("arrived")).count(),
            unresolved_count,
        )
    return state.select(
        "node",
        F.when(F.col("arrived"), F.col("target")).alias("root"),
        F.when(F.col("arrived"), F.col("hops")).alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the minimum node in its component.

    `edges` has two columns and is treated as undirected. Implements the alternating large-star
    and small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (SoCC 2014). Neighbours are aggregated to their minimum and never collected into a list, so
    there is no limit on node degree.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = lookup(edges, min_neighbours, ["root"], spread_by=["node"])
    return joined.select("node", F.coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), ["node"], spread_by=["root"])
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(node.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "member")
    degrees = endpoints.groupBy("member").agg(
        F.count("*").alias("edges"),
        F.bool_or(F.col("role") == "node").alias("has_root"),
    )
    return degrees.filter(F.col("has_root") & (F.col("edges") > 1)).isEmpty()
