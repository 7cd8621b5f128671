"""Exact substring deduplication of a corpus using run-length Burrows-Wheeler indexes.

A single task cannot index the whole corpus, so Spark first co-locates identical strings. Each
window of `min_bytes` is anchored by its minimizer, the smallest of its n-gram hashes, and adjacent
windows with the same anchor form a passage. Identical windows have identical anchors, so indexing
the passages of a subset of anchors finds every duplicate of their windows. Hashes are only used
for partitioning; matches are determined by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import (
    batch_slices,
    binary_array,
    sizes_to_offsets,
    expand_groups,
    flatten_bytes,
    list_array,
    list_sizes,
    merge_spans,
    run_starts,
)
from assaylake.llm.hashing import byte_gram_hashes, winnow
from assaylake.llm.run_index import RunIndex
from assaylake.llm.steps import KEY_TYPE, checkpoint_step, keyed_texts
from assaylake.operators.skew import lookup

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_WINDOW_BATCH_SIZE = 1 << 16
_BLOCK_BYTES = 1 << 16


def remove_repeats(
    documents: DataFrame, min_bytes: int = 200, max_anchor_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that occurs more than once.

    Texts are treated as UTF-8 bytes, and null as empty. Matches never cross document boundaries,
    but may occur within one document and overlap. All occurrences are removed, including the
    first, and duplicate rows count as separate occurrences.

    Returns `doc_id`, `n_bytes`, the maximal `removed` spans (byte offsets, end exclusive) and the
    `kept` bytes for every row, even if its id is null. `kept` may begin or end mid-character.

    An anchor with more than `max_anchor_bytes` of distinct passages is split using longer n-grams
    until it is within the limit. This bounds the index size and never changes the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = keyed_texts(documents).withColumn("text", F.col("text").cast("binary"))
    ngram_size = (min_bytes + 1) // 2
    passages = checkpoint_step(
        _passages_with_shared_anchors(texts, min_bytes, ngram_size)
    )
    spans = None
    while True:
        distinct_passages = passages.groupBy("anchor", "text").agg(
            F.count("*").alias("copies")
        )
        distinct_passages = checkpoint_step(
            distinct_passages.withColumn("bytes", F.octet_length("text"))
        )
        anchor_sizes = distinct_passages.groupBy("anchor").agg(
            F.sum("bytes").alias("bytes")
        )
        is_skewed = (F.col("bytes") > max_anchor_bytes) & F.lit(ngram_size < min_bytes)
        skewed_anchors = checkpoint_step(
            anchor_sizes.filter(is_skewed).select("anchor")
        )
        indexable_passages = lookup(
            distinct_passages,
            skewed_anchors,
            ["anchor"],
            "left_anti",
            spread_by=["text"],
        )
        new_spans = checkpoint_step(
            _map_matches_to_documents(
                passages, _find_long_matches(indexable_passages, min_bytes)
            )
        )
        spans = new_spans if spans is None else spans.union(new_spans)
        if skewed_anchors.isEmpty():
            return _remove_spans(texts, spans)
        ngram_size = min_bytes - (min_bytes - ngram_size) // 6
        skewed_passages = lookup(
            passages,
            skewed_anchors,
            ["anchor"],
            "left_semi",
            spread_by=["key", "start"],
        )
        passages = checkpoint_step(
            _split_passages(skewed_passages, min_bytes, ngram_size)
        )


def _iter_anchored_passages(
    texts: pa.Array, window_size: int, ngram_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of passages that together contain each window of `texts` exactly once.

    Each passage has a row index, start, length, anchor, and a flag set if the anchor recurs in it.
    """
    data, bounds = flatten_bytes(texts)
    for batch_start in range(0, len(data) - window_size + 1, _WINDOW_BATCH_SIZE):
        hashes = byte_gram_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_size - 1],
            ngram_size,
        )
        anchor_indices = winnow(hashes, window_size - ngram_size + 1)
        positions = batch_start + np.arange(len(anchor_indices))
        rows = np.repeat(
            np.arange(len(texts)), np.diff(bounds.clip(batch_start, positions[-1] + 1))
        )
        in_bounds = positions + window_size <= bounds[1:][rows]
        rows = rows[in_bounds]
        positions = positions[in_bounds]
        anchor_indices = anchor_indices[in_bounds]
        run_offsets = run_starts(rows, hashes[anchor_indices])
        # Long runs of one anchor only occur in periodic text; chunk them to keep passages short.
        run_ids, chunk_indices = expand_groups(
            -(-np.diff(run_offsets, append=len(rows)) // window_size)
        )
        first_windows = run_offsets[run_ids] + chunk_indices * window_size
        window_counts = np.diff(first_windows, append=len(rows))
        yield (
            rows[first_windows],
            positions[first_windows] - bounds[rows[first_windows]],
            window_counts + window_size - 1,
            hashes[anchor_indices[first_windows]].view(np.int64),
            anchor_indices[first_windows]
            != anchor_indices[first_windows + window_counts - 1],
        )


def _passages_with_shared_anchors(
    texts: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Return passages whose anchor occurs more than once, without copying the others' bytes."""

    def locate_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            for rows, starts, lengths, *anchor_columns in _iter_anchored_passages(
                batch["text"], window_size, ngram_size
            ):
                span_columns = [starts.astype(np.int32), lengths.astype(np.int32)]
                columns = [batch["key"].take(rows), *span_columns, *anchor_columns]
                yield pa.record_batch(
                    columns, ["key", "start", "length", "anchor", "recurs"]
                )

    schema = f"key {KEY_TYPE}, start int, length int, anchor bigint, recurs boolean"
    locations = checkpoint_step(texts.mapInArrow(locate_passages, schema))
    anchor_counts = locations.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("times")
    )
    shared_anchors = checkpoint_step(
        anchor_counts.filter(F.col("times") > 1).select("anchor")
    )
    candidates = lookup(
        locations, shared_anchors, ["anchor"], "left_semi", spread_by=["key", "start"]
    )
    candidates = candidates.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "length", "anchor"))).alias(
            "places"
        )
    )
    spans_with_text = F.transform(
        "places",
        lambda span: span.withField(
            "text", F.substring("text", span.start + 1, span.length)
        ),
    )
    passages = texts.join(checkpoint_step(candidates), "key").select(
        "key", F.inline(spans_with_text)
    )
    return _with_content_hash(passages)


def _split_passages(
    passages: DataFrame, window_size: int, ngram_size: int
) -> DataFrame:
    """Regroup the same windows into shorter passages using longer, and therefore rarer, anchors."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            texts, offsets = batch["text"].to_pylist(), batch["start"].to_numpy()
            for rows, starts, lengths, anchors, _ in _iter_anchored_passages(
                batch["text"], window_size, ngram_size
            ):
                spans = zip(rows.tolist(), starts.tolist(), (starts + lengths).tolist())
                yield pa.record_batch(
                    {
                        "key": batch["key"].take(rows),
                        "start": (offsets[rows] + starts).astype(np.int32),
                        "anchor": anchors,
                        "text": pa.array(
                            [texts[row][start:end] for row, start, end in spans],
                            pa.binary(),
                        ),
                    }
                )

    schema = f"key {KEY_TYPE}, start int, anchor bigint, text binary"
    return _with_content_hash(
        passages.select("key", "start", "text").mapInArrow(split_batches, schema)
    )


def _with_content_hash(passages: DataFrame) -> DataFrame:
    return passages.select(
        "key", "start", "anchor", "text", F.xxhash64("text").alias("content")
    )


def _find_long_matches(distinct_passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the passage spans (`first` to `last`) covered by matches of at least `min_bytes`."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rebatch_by_anchor(batches):
            data, bounds = flatten_bytes(block["text"])
            match_lengths = RunIndex.of(data, bounds).matching_statistics()
            offsets = bounds[:-1] + np.arange(len(block))
            # Duplicate passages are indexed only once, so mark them as full-length matches.
            has_duplicates = block["copies"].to_numpy() > 1
            match_lengths[offsets[has_duplicates]] = np.diff(bounds)[has_duplicates]
            positions = np.flatnonzero(match_lengths >= min_bytes)
            starts, ends = merge_spans(positions, positions + match_lengths[positions])
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": block["anchor"].take(rows),
                    "content": block["content"].take(rows),
                    "first": (starts - offsets[rows]).astype(np.int32),
                    "last": (ends - offsets[rows]).astype(np.int32),
                }
            )

    partitioned = distinct_passages.select("anchor", "text", "copies").repartition(
        "anchor"
    )
    partitioned = partitioned.sortWithinPartitions("anchor").withColumn(
        "content", F.xxhash64("text")
    )
    return checkpoint_step(
        partitioned.mapInArrow(
            find_matches, "anchor bigint, content bigint, first int, last int"
        )
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted rows into blocks of about `_BLOCK_BYTES`, never splitting an anchor."""
    pending = None
    for batch in batch_slices(batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        anchor_starts = run_starts(rows["anchor"].to_numpy())
        block_starts = anchor_starts[
            run_starts(flatten_bytes(rows["text"])[1][anchor_starts] // _BLOCK_BYTES)
        ]
        yield from (
            rows.slice(start, size)
            for start, size in zip(block_starts, np.diff(block_starts))
        )
        pending = rows.slice(block_starts[-1])
    if pending is not None:
        yield pending


def _map_matches_to_documents(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Join matches to every occurrence of their passage and convert them to document offsets."""
    joined = lookup(
        passages.drop("text"),
        matches,
        ["anchor", "content"],
        "inner",
        spread_by=["key", "start"],
    )
    start = F.col("start") + F.col("first")
    end = F.col("start") + F.col("last")
    return joined.select(
        "key", F.struct(start.alias("start"), end.alias("end")).alias("span")
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    def remove_batch_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            data, bounds = flatten_bytes(batch["text"])
            # Pad each text by one position so that spans from adjacent texts are not merged.
            padded_offsets = bounds[:-1] + np.arange(len(batch))
            shifts = np.repeat(padded_offsets, list_sizes(batch["spans"]))
            endpoints = [
                endpoint.to_numpy() + shifts
                for endpoint in batch["spans"].flatten().flatten()
            ]
            starts, ends = merge_spans(*endpoints)
            rows = np.searchsorted(padded_offsets, starts, "right") - 1
            segment_lengths = np.diff(
                np.r_[0, np.c_[starts - rows, ends - rows].ravel(), len(data)]
            )
            keep_mask = np.repeat(
                np.arange(len(segment_lengths)) % 2 == 0, segment_lengths
            )
            removed_sizes = np.bincount(rows, ends - starts, len(batch)).astype(
                np.int64
            )
            merged_spans = pa.StructArray.from_arrays(
                [
                    (endpoint - padded_offsets[rows]).astype(np.int32)
                    for endpoint in (starts, ends)
                ],
                ["start", "end"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": np.diff(bounds),
                    "removed": list_array(
                        merged_spans, np.bincount(rows, minlength=len(batch))
                    ),
                    "kept": binary_array(
                        data[keep_mask], bounds - sizes_to_offsets(removed_sizes)
                    ),
                }
            )

    spans_by_key = spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    texts_with_spans = texts.join(spans_by_key, "key", "left")
    return texts_with_spans.select("key.doc_id", "text", "spans").mapInArrow(
        remove_batch_spans,
        f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary",
    )
