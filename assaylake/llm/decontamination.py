"""Benchmark contamination detection using winnowing.

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window
(Schleimer, Wilkerson and Aiken, SIGMOD 2003), so a shared window produces the same fingerprint in
both. The fingerprints are joined, and each match is extended word by word in both directions. Every
shared window is found, and hash collisions cannot cause false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import batch_slices, expand_groups, run_starts
from assaylake.llm.hash_filter import HashFilter
from assaylake.llm.hashing import (
    NOT_ALPHANUMERIC,
    Words,
    ngram_hashes,
    split_words,
    winnow,
)
from assaylake.llm.steps import (
    KEY_TYPE,
    document_key,
    checkpoint_step,
    keyed_texts,
    text_or_empty,
)
from assaylake.operators.skew import lookup

# A seed holds a fingerprint, its k-gram, and enough context on each side to complete a window.
_SEED_ARROW_SCHEMA = pa.schema(
    {
        "window": pa.int32(),
        "fingerprint": pa.int64(),
        "place": pa.int64(),
        "before": pa.binary(),
        "gram": pa.binary(),
        "after": pa.binary(),
    }
)
_SEED_SCHEMA = (
    "window int, fingerprint long, place long, before binary, gram binary, after binary"
)
_SEED_BATCH_SIZE = 10_000


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Measure each document's overlap with `benchmark`, which has `item_id` and `text` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null text
    has no words. An item's windows are its sequences of `window` consecutive words, or the whole
    item if it is shorter. A document word is a hit if it lies within an occurrence of any window.

    Returns one row per input row, including duplicates and rows with a null ID, with `doc_id`,
    `n_words`, `n_hit`, the maximal `hit_spans` (word indices, end exclusive), the sorted distinct
    `item_ids` as strings, and `contaminated`. A document is contaminated if it has any hits and
    they cover at least `min_percent` of its words. Items with a null ID count towards hits but are
    omitted from `item_ids`.
    """
    return _build_contamination_report(documents, benchmark, window, min_percent).drop(
        "key"
    )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the documents that `find_contamination` flags, preserving all columns."""
    report = _build_contamination_report(documents, benchmark, window, min_percent)
    contaminated_keys = checkpoint_step(
        report.filter("contaminated").select("key").distinct()
    )
    keyed_rows = documents.select(
        document_key().alias("key"), F.struct("*").alias("row")
    )
    return keyed_rows.join(contaminated_keys, "key", "left_anti").select("row.*")


def _build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, window: int, min_percent: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be positive")
    item_seeds = checkpoint_step(_item_seeds(benchmark, window))
    scanned = checkpoint_step(_document_seeds(keyed_texts(documents), item_seeds))
    matches = _extend(scanned.filter(F.isnull("n_words")).drop("n_words"), item_seeds)
    hits = matches.groupBy("key").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
    )
    hit_positions = F.transform(
        "spans", lambda span: F.sequence(span.start, span.end - 1)
    )
    hits = hits.select(
        "key",
        "item_ids",
        F.sort_array(F.array_distinct(F.flatten(hit_positions))).alias("hit"),
    )
    rows = (
        scanned.filter(F.isnotnull("n_words"))
        .select("key", "n_words")
        .join(hits, "key", "left")
    )
    rows = rows.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("item_ids", "hit")}
    )
    n_hit = F.size("hit").cast("bigint")
    return rows.select(
        "key.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        _maximal_spans(F.col("hit")).alias("hit_spans"),
        "item_ids",
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
        "key",
    )


def _ngram_length(window: int) -> int:
    return window // 2 + 1


def _fingerprints(
    hashes: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, word position and hash of each k-gram selected by winnowing."""
    ngrams = ngram_hashes(hashes, _ngram_length(window))
    rows, starts = expand_groups(np.maximum(np.diff(bounds) - window + 1, 0))
    positions = winnow(ngrams, window - _ngram_length(window) + 1)[
        bounds[rows] + starts
    ]
    selected = run_starts(positions)
    return (
        rows[selected],
        positions[selected],
        ngrams[positions[selected]].view(np.int64),
    )


def _build_seed_batches(
    metadata: pa.RecordBatch, words: Words, window: int, *fingerprints: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield batches of seeds for `fingerprints`, prefixed with each row's `metadata` columns."""
    data = words.data.tobytes()
    k = _ngram_length(window)

    def join_words(indices: range) -> bytes:
        return b" ".join(
            data[words.starts[index] : words.ends[index]] for index in indices
        )

    for offset in range(0, len(fingerprints[0]), _SEED_BATCH_SIZE):
        rows, positions, hashes = (
            arr[offset : offset + _SEED_BATCH_SIZE] for arr in fingerprints
        )
        context_starts = np.maximum(positions + k - window, words.bounds[rows])
        context_ends = np.minimum(positions + window, words.bounds[rows + 1])
        columns = [
            [window] * len(rows),
            hashes,
            positions - words.bounds[rows],
            [
                join_words(range(pos - 1, start - 1, -1))
                for pos, start in zip(positions, context_starts)
            ],
            [join_words(range(pos, pos + k)) for pos in positions],
            [
                join_words(range(pos + k, end))
                for pos, end in zip(positions, context_ends)
            ],
        ]
        schema = pa.unify_schemas([metadata.schema, _SEED_ARROW_SCHEMA])
        yield pa.record_batch([*metadata.take(rows).columns, *columns], schema=schema)


def _item_seeds(benchmark: DataFrame, window: int) -> DataFrame:
    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes()
            window_sizes = np.minimum(np.diff(words.bounds), window)
            for length in set(window_sizes.tolist()) - {0}:
                fingerprints = _fingerprints(hashes, words.bounds, length)
                mask = window_sizes[fingerprints[0]] == length
                yield from _build_seed_batches(
                    batch.select([0]),
                    words,
                    length,
                    *(arr[mask] for arr in fingerprints),
                )

    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    return (
        items.mapInArrow(extract_seeds, f"item_id string, {_SEED_SCHEMA}")
        .drop("place")
        .distinct()
    )


def _document_seeds(texts: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return one `n_words` row per text and one row per seed, in a single scan of the texts."""
    window_sizes = [
        row.window for row in item_seeds.select("window").distinct().collect()
    ]
    benchmark_filter = HashFilter(item_seeds.select("fingerprint"))

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            hashes = words.hashes()
            keys = batch.select(["key"])
            word_counts = keys.append_column("n_words", pa.array(np.diff(words.bounds)))
            for field in _SEED_ARROW_SCHEMA:
                word_counts = word_counts.append_column(
                    field, pa.nulls(len(batch), field.type)
                )
            yield word_counts
            metadata = keys.append_column("n_words", pa.nulls(len(batch), pa.int64()))
            for window in window_sizes:
                rows, positions, values = _fingerprints(hashes, words.bounds, window)
                mask = benchmark_filter.admits(values)
                yield from _build_seed_batches(
                    metadata, words, window, rows[mask], positions[mask], values[mask]
                )

    return texts.mapInArrow(
        extract_seeds, f"key {KEY_TYPE}, n_words bigint, {_SEED_SCHEMA}"
    )


def _extend(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join document and item seeds, extend each match, and keep spans that cover a full window."""
    item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    joined = lookup(
        doc_seeds,
        item_seeds,
        ["window", "fingerprint", "gram"],
        "inner",
        spread_by=["key"],
    )
    gram_end = F.col("place") + F.size(_words("gram"))
    spans = joined.withColumns(
        {
            "start": F.col("place") - _count_matching_words("before", "item_before"),
            "end": gram_end + _count_matching_words("after", "item_after"),
        }
    )
    return spans.filter(F.col("end") - F.col("start") >= F.col("window"))


def _words(col_name: str) -> Column:
    return F.array_remove(F.split(F.col(col_name).cast("string"), " "), "")


def _count_matching_words(left_col: str, right_col: str) -> Column:
    matches = F.zip_with(
        _words(left_col), _words(right_col), lambda x, y: x.eqNullSafe(y)
    )
    return F.array_position(F.array_append(matches, False), False) - 1


def _maximal_spans(positions: Column) -> Column:
    """Merge consecutive values in a sorted array into spans with `start` and exclusive `end`."""
    successors = F.transform(positions, lambda pos: pos + 1)
    starts = F.array_except(positions, successors)
    ends = F.array_except(successors, positions)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))
