"""Approximate nearest neighbour search by inner product, using Gaussian projections and a kd-tree.

An extra dimension maps vectors onto a unit sphere, where maximum inner product equals minimum
distance. They are then projected to a few dimensions, where a squared distance is the true one
times a chi-square variable. A search verifies candidates from the nearest leaf outwards, and stops
once a better neighbour would, with the given confidence, have been projected closer than any
remaining point (Sun et al., "SRS", VLDB 2014). How early it stops depends on the data: for
uniformly distributed high-dimensional vectors, more than half are verified.

The tree's upper levels partition the vectors into cells. Spark routes each query first to its
nearest cell and then to the cells that the same test cannot prune. Tasks build the lower levels.
"""

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.arrays import (
    expand_groups,
    list_array,
    list_sizes,
    positions_in_runs,
)
from assaylake.llm.kd_tree import (
    KdTree,
    LeafVisit,
    Splits,
    TreeTraversal,
    box_distances,
)
from assaylake.llm.steps import checkpoint_step
from assaylake.operators.dedup import keep_first

_ROUNDING_TOLERANCE = 1e-12
_SAMPLES_PER_CELL = 16
_ROUTING_BATCH_SIZE = 64
_TRAVERSAL_BATCH_SIZE = 512
_MULTIPLY_BATCH_SIZE = 1 << 17


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile at `probability`. Degrees of freedom `dof` must be even."""

    def tail_probability(value: float) -> float:
        terms = ((value / 2) ** n / math.factorial(n) for n in range(dof // 2))
        return math.exp(-value / 2) * sum(terms)

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if tail_probability(middle) > 1 - probability
            else (low, middle)
        )
    return high


@dataclasses.dataclass(frozen=True)
class _Projection:
    """A Gaussian random projection. `matrix` has an extra row for the unit-sphere dimension."""

    matrix: np.ndarray
    largest_norm: float

    def vectors(self, lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Convert Arrow lists to matrix rows, zero-padded or truncated to the index dimension."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        rows, cols = expand_groups(list_sizes(lists))
        vectors = np.zeros((len(lists), len(self.matrix) - 1))
        in_bounds = cols < vectors.shape[1]
        vectors[rows[in_bounds], cols[in_bounds]] = lists.flatten().to_numpy()[
            in_bounds
        ]
        return vectors

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.largest_norm
        extra_dim = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        return np.column_stack([scaled, extra_dim]) @ self.matrix

    def of_queries(self, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return (vectors / norms[:, None]) @ self.matrix[:-1]

    def squared_distance(self, score: np.ndarray | float, norm: np.ndarray | float):
        """Convert an inner product `score` and query `norm` to a squared distance on the sphere."""
        return 2 - 2 * score / (norm * self.largest_norm) + _ROUNDING_TOLERANCE


@dataclasses.dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their `cell`, plus each cell's bounding box and partition count."""

    rows: DataFrame
    projection: _Projection
    lows: np.ndarray
    highs: np.ndarray
    parts: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        projections: int = 16,
        part_rows: int = 8_192,
        sample_rows: int = 32_768,
        seed: int = 0,
    ) -> "VectorIndex":
        """Index the `vec_id` and `embedding` of every valid row.

        Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or
        non-finite component. Rows are deduplicated by id, keeping the vector that sorts first.
        Shorter vectors are padded with zeros.

        Cell boundaries are fitted on at most `sample_rows` vectors. A cell with more than
        `part_rows` rows, such as one skewed by duplicate vectors, is split into several partitions.
        """
        if projections < 2 or projections % 2:
            raise ValueError("projections must be a positive even number")
        valid_df = checkpoint_step(_clean_embeddings(embeddings))
        stats_df = valid_df.agg(F.count("*"), F.max(F.size("vector")), F.max("norm"))
        count, max_dim, max_norm = stats_df.first()
        matrix = np.random.default_rng(seed).standard_normal(
            ((max_dim or 0) + 1, projections)
        )
        projection = _Projection(matrix, max_norm or 1.0)
        sample_df = valid_df.orderBy(F.xxhash64("id"), "id").limit(sample_rows)
        single_cell = Splits.fit(matrix, 1)
        points = (
            _place(sample_df, projection, single_cell)
            .select("point")
            .toArrow()["point"]
        )
        points = points.combine_chunks().flatten().to_numpy().reshape(-1, projections)
        splits = Splits.fit(
            points, min(count / part_rows, len(points) / _SAMPLES_PER_CELL)
        )
        index_df = checkpoint_step(_place(valid_df, projection, splits))

        axes = [F.col("point")[axis] for axis in range(projections)]
        bounds_df = index_df.groupBy("cell").agg(
            F.array(*map(F.min, axes)),
            F.array(*map(F.max, axes)),
            F.ceil(F.count("*") / part_rows),
        )
        lows, highs = np.full((2, len(splits.axes), projections), np.inf)
        partition_counts = np.zeros(len(splits.axes), np.int64)
        for cell, low, high, num_partitions in bounds_df.collect():
            lows[cell], highs[cell], partition_counts[cell] = low, high, num_partitions
        return cls(index_df.drop("point"), projection, lows, highs, partition_counts)

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.98,
        block_rows: int = 512,
    ) -> DataFrame:
        """Return the approximate top `k` neighbours of each valid query, excluding its own id.

        The result has `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product of the
        original vectors in double precision. Ties go to the smaller id. Each true neighbour is
        found with a probability of at least `confidence`. Each task handles about `block_rows`
        queries at a time.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and confidence between 0 and 1")
        chi2_cutoff = chi_square_quantile(self.projection.matrix.shape[1], confidence)
        valid_df = checkpoint_step(_clean_embeddings(queries))
        unbounded = F.lit(-math.inf)

        primary_df = checkpoint_step(
            self._route(valid_df.withColumn("floor", unbounded), chi2_cutoff)
        )
        primary_df = primary_df.filter(F.size("cells") > 0).withColumn(
            "cell", F.col("home")
        )
        primary_df = primary_df.withColumn("part", self._own_part())
        initial_matches_df = checkpoint_step(
            self._visit(primary_df, k, chi2_cutoff, block_rows)
        )

        min_scores_df = initial_matches_df.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        min_scores_df = valid_df.join(min_scores_df, "id", "left")
        min_scores_df = min_scores_df.withColumn(
            "floor", F.coalesce("floor", unbounded)
        )
        probes_df = checkpoint_step(self._route(min_scores_df, chi2_cutoff)).withColumn(
            "cell", F.explode("cells")
        )
        probes_df = probes_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), _lookup_by_cell(self.parts) - 1))
        )
        probes_df = probes_df.filter(
            (F.col("cell") != F.col("home")) | (F.col("part") != self._own_part())
        )
        matches_df = initial_matches_df.union(
            self._visit(probes_df, k, chi2_cutoff, block_rows)
        )

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked_df = matches_df.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _route(self, queries: DataFrame, chi2_cutoff: float) -> DataFrame:
        """Add each query's nearest cell (`home`) and the `cells` that may score above `floor`."""
        projection = self.projection
        lows = self.lows
        highs = self.highs
        non_empty = self.parts > 0

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                for start in range(0, len(input_batch), _ROUTING_BATCH_SIZE):
                    batch = input_batch.slice(start, _ROUTING_BATCH_SIZE)
                    norms = batch["norm"].to_numpy()
                    min_scores = batch["floor"].to_numpy()
                    points = projection.of_queries(
                        projection.vectors(batch["vector"]), norms
                    )
                    distances = box_distances(points[:, None], lows, highs)
                    radius_sq = chi2_cutoff * projection.squared_distance(
                        min_scores, norms
                    )
                    in_radius = non_empty & (distances <= radius_sq[:, None])
                    cells = list_array(np.nonzero(in_radius)[1], in_radius.sum(axis=1))
                    nearest_cell = pa.array(distances.argmin(axis=1))
                    yield batch.append_column("home", nearest_cell).append_column(
                        "cells", cells
                    )

        routing_fields = "floor double, home bigint, cells array<bigint>"
        return queries.select("id", "vector", "norm", "floor").mapInArrow(
            route_batches,
            f"id bigint, vector array<double>, norm double, {routing_fields}",
        )

    def _visit(
        self, probes_df: DataFrame, k: int, chi2_cutoff: float, block_rows: int
    ) -> DataFrame:
        """Find the top `k` rows in each probed `cell` and `part`, one query block at a time."""
        projection = self.projection

        def search_group(rows: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_partition(rows, queries, projection, k, chi2_cutoff)

        block_counts = np.zeros(len(self.parts), np.int64)
        for cell, count in probes_df.groupBy("cell").count().collect():
            block_counts[cell] = math.ceil(count / self.parts[cell] / block_rows)
        num_blocks = _lookup_by_cell(block_counts)
        group_keys = ["cell", "part", "block"]
        index_df = self.rows.filter(num_blocks > 0).select(
            "id",
            "vector",
            "cell",
            self._own_part().alias("part"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        )
        block = F.pmod(F.xxhash64("id", "cell"), num_blocks).alias("block")
        queries_df = probes_df.select(
            "id", "vector", "norm", "floor", "cell", "part", block
        )
        cogrouped = index_df.groupBy(*group_keys).cogroup(
            queries_df.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            search_group, "query_id bigint, vec_id bigint, score double"
        )

    def _own_part(self) -> Column:
        return F.pmod(F.xxhash64("id"), _lookup_by_cell(np.maximum(self.parts, 1)))


def _lookup_by_cell(values: np.ndarray) -> Column:
    return F.from_json(F.lit(str(values.tolist())), "array<bigint>")[F.col("cell")]


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    df = embeddings.select(
        F.col("vec_id").cast("bigint").alias("id"),
        vector.alias("vector"),
        norm.alias("norm"),
    )
    valid_df = df.filter(
        F.isnotnull("id") & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )
    return keep_first(valid_df, ["id"], ["vector"])


def _place(df: DataFrame, projection: _Projection, splits: Splits) -> DataFrame:
    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = projection.of_rows(projection.vectors(batch["vector"]))
            point_lists = list_array(
                points.ravel(), np.full(len(points), points.shape[1])
            )
            cells = pa.array(splits.leaves(points))
            yield batch.append_column("point", point_lists).append_column("cell", cells)

    return df.select("id", "vector").mapInArrow(
        assign_cells,
        "id bigint, vector array<double>, point array<double>, cell bigint",
    )


def _search_partition(
    rows: pa.Table,
    queries: pa.Table,
    projection: _Projection,
    k: int,
    chi2_cutoff: float,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(rows):
        index = _PartitionIndex(rows, projection, k)
        for start in range(0, len(queries), _TRAVERSAL_BATCH_SIZE):
            results.append(
                index.search(queries.slice(start, _TRAVERSAL_BATCH_SIZE), chi2_cutoff)
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


class _PartitionIndex:
    """An in-memory kd-tree index for top-`k` search over the rows of one partition."""

    def __init__(self, rows: pa.Table, projection: _Projection, k: int):
        ids = rows["id"].to_numpy()
        vectors = projection.vectors(rows["vector"])
        order = np.lexsort((ids, (vectors * projection.matrix[:-1, 0]).sum(axis=1)))
        # Duplicate vectors tie, so keep their k smallest ids, plus one in case of a self-match.
        order = order[positions_in_runs(*vectors[order].T) <= k]
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._rough = (self._vectors / projection.largest_norm).astype(np.float32)
        self._tree = KdTree(projection.of_rows(self._vectors))
        self._projection, self._k = projection, k

    def search(self, queries: pa.Table, chi2_cutoff: float) -> tuple[np.ndarray, ...]:
        """Verify each query's projected neighbours until the chi-square stopping rule is met."""
        projection = self._projection
        ids, norms, min_scores = (
            np.array(queries[name]) for name in ("id", "norm", "floor")
        )
        query_vectors = projection.vectors(queries["vector"])
        unit_queries = (query_vectors / norms[:, None]).astype(np.float32)
        traversal = TreeTraversal(
            self._tree, projection.of_queries(query_vectors, norms)
        )
        pairs = np.zeros((2, 0), np.int64)
        scores = np.zeros(0)
        while not traversal.is_over(
            radius_sq := chi2_cutoff * projection.squared_distance(min_scores, norms)
        ):
            thresholds = min_scores / (norms * projection.largest_norm)
            new_pairs = np.hstack(
                [
                    self._hopeful(leaf, unit_queries, thresholds)
                    for leaf in traversal.step(radius_sq)
                ]
            )
            new_pairs = new_pairs[:, ids[new_pairs[0]] != self._ids[new_pairs[1]]]
            pairs = np.hstack([pairs, new_pairs])
            scores = np.append(scores, self._exact(query_vectors, *new_pairs))
            order = np.lexsort((self._ids[pairs[1]], -scores, pairs[0]))
            ranks = positions_in_runs(pairs[0, order]) + 1
            kth = order[ranks == self._k]
            top_k = order[ranks <= self._k]
            np.maximum.at(min_scores, pairs[0, kth], scores[kth])
            pairs, scores = pairs[:, top_k], scores[top_k]
        return ids[pairs[0]], self._ids[pairs[1]], scores

    def _hopeful(
        self, leaf: LeafVisit, unit_queries: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Return the (query, row) pairs in the search radius that pass a float32 prefilter."""
        margin = (unit_queries.shape[1] + 4) * float(np.finfo(np.float32).eps)
        approx_scores = unit_queries[leaf.queries] @ self._rough[leaf.rows].T
        passes = approx_scores >= (thresholds[leaf.queries, None] - margin).astype(
            np.float32
        )
        query_idx, row_idx = np.divmod(
            np.flatnonzero(leaf.in_reach & passes), len(leaf.rows)
        )
        return np.stack([leaf.queries[query_idx], leaf.rows[row_idx]])

    def _exact(
        self, query_vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        """Compute each pair's inner product, summing in order so equal vectors get equal scores."""
        scores = np.zeros(len(row_idx))
        batch_size = max(_MULTIPLY_BATCH_SIZE // query_vectors.shape[1], 1)
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            products = query_vectors[query_idx[batch]] * self._vectors[row_idx[batch]]
            scores[batch] = np.cumsum(products, axis=1)[:, -1]
        return scores
