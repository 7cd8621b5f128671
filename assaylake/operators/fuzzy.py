"""Exact edit-distance joins for up to two edits, without a cross join.

Each name is split into four segments. Two edits affect at most two segments, so matching names
are identical outside some pair of segments. Masking each pair produces one signature, and only
names that share a signature are compared. This extends the partition filter of Li, Deng,
Wang and Feng, "Pass-Join" (VLDB 2011).

Signatures can be skewed, for example by a common first name. Names that share a signature can
differ only in their masked halves, so those halves are recursively split into new signatures
until every signature is rare. No step introduces false negatives.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.operators.frames import union_by_name
from assaylake.operators.skew import lookup
from assaylake.session import materialize, shuffle_partitions

# Signatures shared by more names than this are refined instead of used as join keys.
CROWDED_ABOVE = 32

_NUM_SEGMENTS = 4

# Change in length, in characters, of each of the two masked segments.
LengthDelta = tuple[int, int]
_ZERO_DELTAS = [(0, 0)]


def find_fuzzy_matches(
    names: DataFrame, reference: DataFrame, max_edits: int
) -> DataFrame:
    """Match each name in `names` to every name in `reference` within `max_edits`.

    Both inputs must have a distinct `name` column. Returns `name`, `other` and `distance`.
    """
    deltas = _enumerate_length_deltas(max_edits)
    names = _expand_signatures(_with_block_signature(names, []), deltas)
    reference = _expand_signatures(_with_block_signature(reference, []), _ZERO_DELTAS)
    return _verified(_generate_candidates(names, reference, [], deltas), [], max_edits)


def find_fuzzy_pairs(
    names: DataFrame, block_cols: Sequence[str], max_edits: int
) -> DataFrame:
    """Return the unique pairs of different names in the same block within `max_edits`.

    `names` must have distinct rows of the non-null `block_cols` and `name`. Returns `block_cols`,
    `name`, `other` and `distance`. The blocking key is the initial signature.
    """

    def sort_key(col_name: str) -> Column:
        return F.struct(
            F.length(col_name).alias("length"), F.col(col_name).alias("text")
        )

    non_negative_deltas = [
        delta for delta in _enumerate_length_deltas(max_edits) if sum(delta) >= 0
    ]
    names = _with_block_signature(names, block_cols)
    candidates = _generate_candidates(names, names, block_cols, non_negative_deltas)
    canonical_pairs = candidates.filter(sort_key("name") > sort_key("other"))
    return _verified(canonical_pairs, block_cols, max_edits)


def _enumerate_length_deltas(max_edits: int) -> list[LengthDelta]:
    if not 0 <= max_edits <= 2:
        raise ValueError("Names can be matched across at most two edits")
    all_deltas = itertools.product((-1, 0, 1), repeat=2)
    return [
        (first, second)
        for first, second in all_deltas
        if abs(first) + abs(second) <= max_edits
    ]


def _generate_candidates(
    names: DataFrame,
    reference: DataFrame,
    block_cols: Sequence[str],
    deltas: Sequence[LengthDelta],
) -> DataFrame:
    """Pair each `name` with its candidate matches (`other`) in `reference`; pairs may repeat."""
    candidate_dfs = []
    while True:
        # Names that differ in at most two characters already match, so never need refining.
        signature_counts = (
            reference.filter(F.length("_rest") > 2).groupBy("_mark").count()
        )
        hot_signatures = materialize(
            signature_counts.filter(F.col("count") > CROWDED_ABOVE).select("_mark")
        )
        if hot_signatures.isEmpty():
            return union_by_name(
                [*candidate_dfs, _join_on_signature(names, reference, block_cols)]
            )
        candidate_dfs.append(
            _join_on_signature(
                *_filter_by_signatures([names, reference], hot_signatures, "left_anti"),
                block_cols,
            )
        )
        names, reference = map(
            materialize,
            _filter_by_signatures([names, reference], hot_signatures, "left_semi"),
        )
        names = _expand_signatures(names, deltas)
        reference = _expand_signatures(reference, _ZERO_DELTAS)


def _with_block_signature(names: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    signature = F.xxhash64(F.lit(0), *block_cols)
    return names.select(
        *block_cols, "name", signature.alias("_mark"), F.col("name").alias("_rest")
    )


def _filter_by_signatures(
    dfs: Sequence[DataFrame], marks: DataFrame, how: str
) -> list[DataFrame]:
    return [lookup(df, marks, ["_mark"], how, spread_by=["name"]) for df in dfs]


def _join_on_signature(
    names: DataFrame, reference: DataFrame, block_cols: Sequence[str]
) -> DataFrame:
    other_names = reference.select("_mark", *block_cols, F.col("name").alias("other"))
    # Force a sort-merge join: size estimates ignore the exploded rows, so a broadcast is unsafe.
    return names.drop("_rest").join(other_names.hint("merge"), ["_mark", *block_cols])


def _expand_signatures(names: DataFrame, deltas: Sequence[LengthDelta]) -> DataFrame:
    """Explode each name into one row per segment pair of `_rest` and length delta.

    The unmasked text is hashed into the signature `_mark`; the masked pair becomes the new `_rest`.
    """
    first, second, shift, total_delta = map(
        F.col, ("_first", "_second", "_shift", "_growth")
    )
    # Adjacent segments have no text between them to shift, so only their total delta matters.
    adjacent_deltas = {sum(delta): delta for delta in deltas}.values()
    masks_sql = ", ".join(
        f"({i}, {j}, {delta[0]}, {sum(delta)})"
        for i, j in itertools.combinations(range(_NUM_SEGMENTS), 2)
        for delta in (adjacent_deltas if j == i + 1 else deltas)
    )
    original_length = F.length("_rest") - total_delta

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * original_length / _NUM_SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return F.substring("_rest", start + 1, end - start)

    span_start = segment_start(first)
    span_end = segment_start(second + 1) + total_delta
    middle_start = segment_start(first + 1) + shift
    middle = substring(middle_start, segment_start(second) + shift)
    unmasked = (
        substring(F.lit(0), span_start),
        middle,
        substring(span_end, F.length("_rest")),
    )
    masked = F.overlay(
        substring(span_start, span_end),
        F.lit(""),
        middle_start - span_start + 1,
        F.length(middle),
    )
    mask_cols = F.inline(F.expr(f"array({masks_sql})")).alias(
        "_first", "_second", "_shift", "_growth"
    )
    return (
        names.repartition(shuffle_partitions(names.sparkSession), "name")
        .select("*", mask_cols)
        .filter(original_length >= 0)
        .withColumns(
            {
                "_mark": F.xxhash64("_mark", original_length, first, second, *unmasked),
                "_rest": masked,
            }
        )
        .select(*names.columns)
    )


def _verified(
    candidates: DataFrame, block_cols: Sequence[str], max_edits: int
) -> DataFrame:
    distance = F.levenshtein("name", "other", max_edits)
    scored = candidates.select(*block_cols, "name", "other", distance.alias("distance"))
    return scored.filter(F.col("distance") >= 0).distinct()
