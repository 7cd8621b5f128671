"""Exact near-duplicate clustering using a vertically partitioned Jaccard join on word shingles.

Shingles are ordered globally by hash and range-partitioned into fragments, which splits each
document's set into one segment per fragment. A pair's overlap is counted per fragment and then
summed (Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics",
ICDE 2017). Four filters prune the candidate pairs without causing false negatives:

1. Documents with identical sets are collapsed into one representative.
2. A set is pruned if its leading fragments alone contain too many shingles unique to it.
3. Prefix filtering: two sets are compared only if they share a shingle early enough in both when
   sorted rarest first.
4. When only clusters are needed, sets that are already connected are not compared, so a large
   cluster of near-duplicates costs a few comparisons per member instead of one per pair.
"""

import dataclasses
import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.llm.arrays import batch_slices, list_array, sorted_distinct
from assaylake.llm.hash_filter import HashFilter
from assaylake.llm.hashing import WHITE_SPACE, mix64, ngram_hashes, split_words
from assaylake.llm.steps import KEY_TYPE, document_key, checkpoint_step, keyed_texts
from assaylake.operators.graph import connected_components
from assaylake.operators.skew import lookup, tiled_join

# Enumerate all remaining pairs once there are at most this many per prefix entry.
_PAIRS_PER_ENTRY = 8
_CANDIDATES_PER_SET = 3
_BATCHES_PER_CONTRACTION = 100


class Links(NamedTuple):
    """All similarity links in a corpus. Each shingle set is identified by its smallest `doc_id`.

    `pairs` has one row per linked pair (`set_id` < `other_set_id`) with `overlap` and `similarity`.
    `members` maps each `doc_id` to its `set_id`, `n_shingles` and `n_links` to other documents.
    """

    pairs: DataFrame
    members: DataFrame


@dataclasses.dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `words`-word shingles have a Jaccard index of at least `similarity`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `words` words is
    a single shingle. A text that is null or has no words has an empty set and matches nothing.
    Shingles are compared by 64-bit hash. The number of `fragments` does not affect the result.

    Rows with the same `doc_id` are treated as one document. If their texts differ, the text with
    the smallest hash is used. Rows with a null `doc_id` are excluded from matching.
    """

    words: int = 5
    similarity: float = 0.8
    fragments: int = 16

    def __post_init__(self):
        if self.words < 1 or self.fragments < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "words and fragments must be positive, and similarity in (0, 1]"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return `n_shingles` and `component_id` (the smallest connected ID) for each `doc_id`."""
        return self._components(documents).drop("key")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row for the smallest ID in each component, plus all rows with a null `doc_id`."""
        representatives = self._components(documents).filter(
            F.col("doc_id") == F.col("component_id")
        )
        keyed_rows = documents.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        ranked_rows = keyed_rows.join(representatives, "key", "left_semi").withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        null_id_rows = documents.filter(F.isnull("doc_id"))
        return (
            ranked_rows.filter(F.col("copy") == 1).select("row.*").union(null_id_rows)
        )

    def links(self, documents: DataFrame) -> Links:
        """Return every link with its exact similarity. Identical sets are not expanded into pairs.

        The cost scales with the number of links, so `components` is cheaper for large clusters.
        """
        members, segments = self._sets(documents)
        prefixes = checkpoint_step(self._prefixes(segments))
        linked = self._linked(self._open_pairs(_initial_entries(prefixes)), segments)
        union_size = F.col("one_size") + F.col("other_size") - F.col("overlap")
        pairs = linked.select(
            F.least("one", "other").alias("set_id"),
            F.greatest("one", "other").alias("other_set_id"),
            "overlap",
            (F.col("overlap") / union_size).alias("similarity"),
        )
        pairs = checkpoint_step(pairs)
        return Links(pairs, _with_link_counts(members, pairs))

    def _sets(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the document-to-set mapping and the segments of the candidate sets."""
        texts = keyed_texts(documents.filter(F.isnotnull("doc_id")))
        profiles = checkpoint_step(self._profiles(texts))
        members = checkpoint_step(_with_representatives(profiles))
        return members, checkpoint_step(
            self._segments(texts, self._suspects(profiles, members))
        )

    def _components(self, documents: DataFrame) -> DataFrame:
        members, segments = self._sets(documents)
        roots = self._connect(checkpoint_step(self._prefixes(segments)), segments)
        roots = roots.withColumnRenamed("node", "set_id")
        return lookup(members, roots, ["set_id"], spread_by=["key"]).select(
            "key",
            "key.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("root", "set_id").alias("component_id"),
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Compute each set's `size`, `fingerprint` and shingles in the `leading` fragments."""
        shingle_length = self.words
        n_fragments = self.fragments
        # Cover somewhat more of the hash range than the fraction of a set that a match may lack.
        n_leading = min(n_fragments, int(1.5 * (1 - self.similarity) * n_fragments) + 2)

        def build_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batch_slices(batches):
                sets = _shingle_sets(batch["text"], shingle_length)
                leading = [
                    shingles[: _fragment_bounds(shingles, n_fragments)[n_leading]]
                    for shingles in sets
                ]
                yield pa.record_batch(
                    {
                        "key": batch["key"],
                        "size": [len(shingles) for shingles in sets],
                        "fingerprint": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "leading": _shingle_lists(
                            leading, [len(shingles) for shingles in leading]
                        ),
                    }
                )

        return texts.mapInArrow(
            build_profiles,
            f"key {KEY_TYPE}, size bigint, fingerprint binary, leading array<bigint>",
        )

    def _suspects(self, profiles: DataFrame, members: DataFrame) -> DataFrame:
        """Return the `key` of each representative that may share enough shingles to have a match."""
        sets = members.filter(
            (F.col("key.doc_id") == F.col("set_id")) & (F.col("size") > 0)
        )
        postings = profiles.join(sets, "key", "left_semi").select(
            F.explode("leading").alias("shingle"), F.col("key.doc_id").alias("owner")
        )
        shingle_counts = postings.groupBy("shingle").agg(
            F.min("owner").alias("set_id"), F.count("*").alias("owners")
        )
        unique_counts = (
            shingle_counts.filter(F.col("owners") == 1).groupBy("set_id").count()
        )
        max_overlap = F.col("size") - F.coalesce("count", F.lit(0))
        candidates = sets.join(unique_counts, "set_id", "left")
        return checkpoint_step(
            candidates.filter(
                self._links(max_overlap, max_overlap, F.col("size"))
            ).select("key")
        )

    def _segments(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return each candidate's `shingles` per `fragment`, without shuffling the texts."""
        shingle_length = self.words
        n_fragments = self.fragments
        candidate_filter = HashFilter(candidates.select(F.xxhash64("key")))

        def build_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filtered = (
                b.filter(candidate_filter.admits(b["hash"].to_numpy())) for b in batches
            )
            for batch in batch_slices(filtered):
                sets = _shingle_sets(batch["text"], shingle_length)
                counts = np.array(
                    [
                        np.diff(_fragment_bounds(shingles, n_fragments))
                        for shingles in sets
                    ]
                )
                row, fragment = np.nonzero(counts)
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(row),
                        "size": counts.sum(axis=1)[row],
                        "fragment": fragment.astype(np.int32),
                        "shingles": _shingle_lists(sets, counts[row, fragment]),
                    }
                )

        segments = texts.withColumn("hash", F.xxhash64("key")).mapInArrow(
            build_segments,
            f"key {KEY_TYPE}, size bigint, fragment int, shingles array<bigint>",
        )
        deduped = segments.join(candidates, "key", "left_semi").distinct()
        return deduped.select(
            F.col("key.doc_id").alias("set_id"), "size", "fragment", "shingles"
        )

    def _prefixes(self, segments: DataFrame) -> DataFrame:
        """Return each set's prefix: its rarest shared shingles, one of which any match must have.

        `rest` counts the set's shingles from the current one onwards, in rarest-first order. It is
        an upper bound on the overlap of two sets that share no earlier shingle. The smaller set of
        a pair must have the shingle within a shorter prefix, whose entries are flagged as `anchor`.
        """
        postings = segments.select(
            "set_id", "size", F.explode("shingles").alias("shingle")
        )
        shared_counts = checkpoint_step(
            postings.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        with_counts = lookup(
            postings, shared_counts, ["shingle"], "inner", spread_by=["set_id"]
        )
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("count"), "shingle"
        )
        remaining, size = F.col("rest"), F.col("size")
        return (
            with_counts.withColumn(
                "rest", F.row_number().over(frequency_window).cast("bigint")
            )
            .filter(self._links(remaining, remaining, size))
            .select(
                "shingle",
                "set_id",
                size,
                remaining,
                self._links(remaining, size, size).alias("anchor"),
            )
        )

    def _connect(self, prefixes: DataFrame, segments: DataFrame) -> DataFrame:
        """Map each linked non-root `node` to its `root`, the smallest set ID in its component.

        Each set is first compared with only a few anchors, which resolves most pairs in a cluster
        at once. This repeats while it at least halves the estimated join cost, then a final pass
        compares all unresolved pairs.
        """
        entries = _initial_entries(prefixes)
        roots = _compute_components(self._verify(self._proposals(entries), segments))
        cost = math.inf
        for iteration in itertools.count(1):
            unresolved = entries.select("shingle", "anchor", "entry.*").drop("root")
            with_roots = unresolved.join(
                roots, F.col("set_id") == F.col("node"), "left"
            )
            entries = checkpoint_step(
                _active_entries(with_roots, iteration, sample_from=entries)
            )
            previous_cost, (cost, budget) = cost, _estimate_join_cost(entries)
            if not cost:
                return roots
            is_final_pass = cost <= budget or 2 * cost > previous_cost
            pairs = (
                self._open_pairs(entries) if is_final_pass else self._proposals(entries)
            )
            roots = _compute_components(self._verify(pairs, segments).union(roots))
            if is_final_pass:
                return roots

    def _proposals(self, entries: DataFrame) -> DataFrame:
        """Pair each set with its top few shingle leaders, weighted by posting list size."""
        candidates = entries.filter(self._may_link("entry", "leader")).select(
            F.col("entry.set_id").alias("one"),
            F.col("leader.set_id").alias("other"),
            "members",
        )
        candidates = candidates.groupBy("one", "other").agg(
            F.sum("members").alias("weight")
        )
        rank = F.row_number().over(
            Window.partitionBy("one").orderBy(F.desc("weight"), "other")
        )
        top_pairs = candidates.withColumn("place", rank).filter(
            F.col("place") <= _CANDIDATES_PER_SET
        )
        return top_pairs.select("one", "other")

    def _open_pairs(self, entries: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs that pass the filters."""
        joined = tiled_join(*_build_join_sides(entries), ["shingle", "with_leader"])
        joined = joined.filter(
            (F.col("small") < F.col("large")) & self._may_link("small", "large")
        )
        return joined.select(
            F.col("large.set_id").alias("one"), F.col("small.set_id").alias("other")
        ).distinct()

    def _verify(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        return self._linked(pairs, segments).select("one", "other")

    def _linked(self, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        pairs = checkpoint_step(pairs)

        def join_segments(side: str) -> DataFrame:
            side_segments = segments.toDF(
                side, f"{side}_size", "fragment", f"{side}_shingles"
            )
            return lookup(
                pairs, side_segments, [side], "inner", spread_by=["one", "other"]
            )

        joined = join_segments("one").join(
            join_segments("other"), ["one", "other", "fragment"]
        )
        partial_overlap = F.size(F.array_intersect("one_shingles", "other_shingles"))
        overlaps = joined.groupBy("one", "other", "one_size", "other_size").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.filter(
            self._links(F.col("overlap"), F.col("one_size"), F.col("other_size"))
        )

    def _may_link(self, left_col: str, right_col: str) -> Column:
        left, right = F.col(left_col), F.col(right_col)
        max_overlap = F.least(left["rest"], right["rest"])
        return (left["root"] != right["root"]) & self._links(
            max_overlap, left["size"], right["size"]
        )

    def _links(self, overlap: Column, left_size: Column, right_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return (
            overlap * threshold.denominator
            >= (left_size + right_size - overlap) * threshold.numerator
        )


def _shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(texts, WHITE_SPACE)
    hashes = words.hashes()
    shingles = ngram_hashes(hashes, length)
    return [
        (
            sorted_distinct(shingles[start : end - length + 1])
            if end - start >= length
            else mix64(
                ngram_hashes(hashes[start:end], end - start) + np.uint64(end - start)
            )
        )
        for start, end in itertools.pairwise(words.bounds.tolist())
    ]


def _fragment_bounds(shingles: np.ndarray, n_fragments: int) -> np.ndarray:
    fragment_ids = ((shingles >> 32) * np.uint64(n_fragments) >> 32).view(np.int64)
    return np.searchsorted(fragment_ids, np.arange(n_fragments + 1))


def _shingle_lists(sets: list[np.ndarray], sizes: np.ndarray | list[int]) -> pa.Array:
    return list_array(np.concatenate(sets).view(np.int64), sizes)


def _with_representatives(profiles: DataFrame) -> DataFrame:
    """Return each document's `key`, `size` and `set_id` (the smallest ID with an identical set)."""
    min_profile = F.min(F.struct("key", "size", "fingerprint")).alias("chosen")
    documents = profiles.groupBy("key.doc_id").agg(min_profile).select("chosen.*")
    groups = documents.filter(F.col("size") > 0).groupBy("fingerprint")
    groups = groups.agg(
        F.min("key.doc_id").alias("first"), F.count("*").alias("copies")
    )
    groups = checkpoint_step(groups.filter(F.col("copies") > 1))
    joined = lookup(
        documents, groups, ["fingerprint"], spread_by=["key"], sample_from=profiles
    )
    return joined.select(
        "key", "size", F.coalesce("first", "key.doc_id").alias("set_id")
    )


def _with_link_counts(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `n_links`, the number of other documents with the same set or a linked set."""
    doc_counts = checkpoint_step(
        members.groupBy(F.col("set_id").alias("other_set_id")).count()
    )
    edges = pairs.select("set_id", "other_set_id").union(
        pairs.select("other_set_id", "set_id")
    )
    neighbour_counts = lookup(
        edges, doc_counts, ["other_set_id"], "inner", spread_by=["set_id"]
    )
    all_counts = neighbour_counts.select("set_id", "count").union(doc_counts)
    link_counts = checkpoint_step(
        all_counts.groupBy("set_id").agg((F.sum("count") - 1).alias("n_links"))
    )
    return lookup(members, link_counts, ["set_id"], spread_by=["key"]).select(
        "key.doc_id", "set_id", F.col("size").alias("n_shingles"), "n_links"
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, first contracting edges into star graphs within each task."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(itertools.islice(batches, _BATCHES_PER_CONTRACTION)):
            columns = pa.Table.from_batches(chunk).columns
            nodes, endpoints = np.unique(
                [col.to_numpy() for col in columns], return_inverse=True
            )
            roots = np.arange(len(nodes))
            endpoints = endpoints.reshape(2, -1)
            while (roots[endpoints[0]] != roots[endpoints[1]]).any():
                np.minimum.at(
                    roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch([nodes, nodes[roots]], ["node", "root"])

    rebalanced = edges.hint("rebalance", "other")
    return connected_components(
        checkpoint_step(rebalanced.mapInArrow(contract_edges, "node long, root long"))
    )


def _initial_entries(prefixes: DataFrame) -> DataFrame:
    """Return the initial active entries, with each set in its own component."""
    with_roots = prefixes.withColumn("root", F.col("set_id"))
    return checkpoint_step(_active_entries(with_roots, 0, sample_from=prefixes))


def _active_entries(
    prefixes_with_roots: DataFrame, iteration: int, sample_from: DataFrame
) -> DataFrame:
    """Return the entries whose shingle has an anchor and spans multiple components.

    Each entry includes its shingle's `leader`. In iteration 0 this is the anchor with the fewest
    rarer shingles, which is most likely the cluster's original. Later iterations pick a
    pseudo-random anchor.
    """
    entry = F.struct(
        "size", "set_id", "rest", F.coalesce("root", "set_id").alias("root")
    )
    entries = prefixes_with_roots.select("shingle", "anchor", entry.alias("entry"))
    n_rarer = F.col("entry.size") - F.col("entry.rest") if iteration == 0 else F.lit(0)
    sort_key = F.struct(
        n_rarer, F.xxhash64("shingle", "entry.set_id", F.lit(iteration))
    )
    shingles = entries.groupBy("shingle").agg(
        F.min_by("entry", F.when(F.col("anchor"), sort_key)).alias("leader"),
        F.count("*").alias("members"),
        (F.min("entry.root") < F.max("entry.root")).alias("is_open"),
    )
    shingles = shingles.filter(F.col("is_open") & F.isnotnull("leader")).drop("is_open")
    joined = lookup(
        entries,
        shingles,
        ["shingle"],
        "inner",
        spread_by=["entry"],
        sample_from=sample_from,
    )
    return joined.withColumn("with_leader", F.col("entry.root") == F.col("leader.root"))


def _build_join_sides(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the anchor and probe sides, keyed to exclude pairs within the leader's component."""
    anchors = entries.filter("anchor").select(
        "shingle", "with_leader", F.col("entry").alias("small")
    )
    probe_keys = F.when(F.col("with_leader"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    probes = entries.select(
        "shingle",
        F.explode(probe_keys).alias("with_leader"),
        F.col("entry").alias("large"),
    )
    return anchors, probes


def _estimate_join_cost(entries: DataFrame) -> tuple[float, int]:
    """Return the anchor-probe join's row count and the budget for enumerating all pairs."""
    anchor = F.col("anchor")
    with_leader = F.col("with_leader")
    n_pairs = F.count_if(anchor & ~with_leader).cast("double") * F.count("*")
    n_pairs += F.count_if(anchor & with_leader).cast("double") * F.count_if(
        ~with_leader
    )
    shingles = entries.groupBy("shingle").agg(
        n_pairs.alias("met"), F.count("*").alias("members")
    )
    cost, n_entries = shingles.agg(F.sum("met"), F.sum("members")).first()
    return cost or 0, _PAIRS_PER_ENTRY * (n_entries or 0)
