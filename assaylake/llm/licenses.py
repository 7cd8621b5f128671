"""Detect license notices anywhere in a text using MinHash LSH and only built-in Spark functions.

Each text is split into sliding windows of word-bigram shingles, which are joined to the template
windows on their MinHash band signatures. A collision identifies a candidate template clause, which
is verified by counting its shingles exactly in that region of the text. Everything up to that
count runs map-side, so only the matches are shuffled.
"""

import dataclasses
import functools
import json
import math
import operator
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.license_templates import TEMPLATES, LICENSE_CATEGORIES, Template
from assaylake.llm.steps import keyed_texts

_CLAUSE_SHINGLES = 24
# Number of inserted words tolerated on either side of a window when matching a clause.
_SLACK = 6
# The LSH index for this much template text takes at most a few tens of megabytes when broadcast.
BROADCAST_CHARS = 40_000


@dataclasses.dataclass(frozen=True)
class LshBands:
    """MinHash LSH over windows of `window` shingles, `stride` apart, with `rows` hashes per band.

    The band count is chosen so that windows with Jaccard `similarity` fail to collide with a
    probability of at most `miss`. With the defaults, every exact copy of a template of at least
    three words has a window that meets this similarity. A copy of at least six words has an
    identical window, which always collides.
    """

    window: int = 4
    stride: int = 2
    rows: int = 2
    similarity: float = 0.5
    miss: float = 1e-4

    @property
    def count(self) -> int:
        return math.ceil(
            math.log(self.miss) / math.log1p(-(self.similarity**self.rows))
        )

    def windows(self, df: DataFrame, stride: int) -> DataFrame:
        """Return one row per sliding window over `shingles`, with its `start` offset."""
        size = F.size("shingles")
        last_start = F.greatest(size - self.window + stride - 1, F.lit(0))
        starts = F.sequence(F.lit(0), last_start, F.lit(stride))
        return df.withColumn("start", F.explode(F.when(size > 0, starts)))

    def members(self) -> list[Column]:
        """Return a window's shingles, padding a partial window by repeating its last shingle."""
        last = F.size("shingles") - 1
        return [
            F.col("shingles")[F.least(F.col("start") + n, last)]
            for n in range(self.window)
        ]

    def signed(self, windows_df: DataFrame) -> DataFrame:
        """Return one row per window and `band`, with the band's MinHash `signature`."""
        minhashes = []
        for row in range(self.rows):
            salt = (F.col("band") * self.rows + row).cast("bigint")
            minhashes.append(
                F.least(*(F.xxhash64(x.bitwiseXOR(salt)) for x in self.members()))
            )
        banded_df = windows_df.withColumn(
            "band", F.explode(F.lit(list(range(self.count))))
        )
        return banded_df.withColumn("signature", F.xxhash64(*minhashes))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.85,
    bands: LshBands = LshBands(),
) -> DataFrame:
    """Detect the licenses named or quoted anywhere in each document.

    Text is tokenized into lowercase alphanumeric words, so punctuation and line breaks are
    ignored. Containment is the fraction of a template's word bigrams found in the text, with each
    clause of up to 24 bigrams matched in a single region. Overlapping matches are resolved by
    highest containment, then longest template; ties are all kept.

    Returns one row per input row, including duplicates and null ids, with `doc_id`, the sorted
    `licenses`, their most restrictive `terms` (or null), and the `matches`, each with its
    containment and approximate first and last word offsets. Null or empty text has no matches.
    Templates are broadcast in batches of `BROADCAST_CHARS`, and each additional batch costs
    another scan of the documents.
    """
    texts_df = keyed_texts(documents)
    shingled_df = _with_shingles(texts_df)
    match_dfs = (
        _find_matches(
            shingled_df,
            _build_clauses(documents.sparkSession, batch),
            bands,
            min_containment,
        )
        for batch in _batch_templates(templates)
    )
    matches_by_key = functools.reduce(DataFrame.union, match_dfs).groupBy("key")
    matches_by_key = matches_by_key.agg(
        F.sort_array(F.collect_list("match")).alias("all")
    )
    best_matches = F.filter(
        "all", lambda x: ~F.exists("all", lambda other: _supersedes(other, x))
    )
    result_df = texts_df.select("key").join(matches_by_key, "key", "left")
    result_df = result_df.select(
        "key.doc_id", F.coalesce(best_matches, F.array()).alias("matches")
    )
    strictest_first = F.array_intersect(
        F.lit(list(reversed(LICENSE_CATEGORIES))), F.col("matches.terms")
    )
    return result_df.select(
        "doc_id",
        F.array_distinct("matches.license").alias("licenses"),
        F.get(strictest_first, 0).alias("terms"),
        "matches",
    )


def _batch_templates(templates: Sequence[Template]) -> Iterator[list[Template]]:
    batch, batch_chars = [], 0
    for template in templates:
        if batch and batch_chars + len(template.text) > BROADCAST_CHARS:
            yield batch
            batch, batch_chars = [], 0
        batch.append(template)
        batch_chars += len(template.text)
    yield batch


def _with_shingles(df: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, the hashes of its word bigrams in order."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    num_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    left_words, right_words = (F.slice("words", start, num_bigrams) for start in (1, 2))
    shingles = F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )
    return (
        df.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _build_clauses(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Split each template's shingles evenly into clauses; `total` sums their distinct counts."""
    payload = F.lit(json.dumps([template._asdict() for template in templates]))
    schema = "array<struct<license: string, terms: string, text: string>>"
    df = spark.range(1).select(
        F.posexplode(F.from_json(payload, schema)).alias("template", "own")
    )
    size = F.size("shingles")
    length = F.ceil(size / F.ceil(size / _CLAUSE_SHINGLES)).cast("int")
    starts = F.sequence(F.lit(1), size, length)
    clauses = F.when(
        size > 0, F.transform(starts, lambda pos: F.slice("shingles", pos, length))
    )
    total = F.aggregate(
        clauses, F.lit(0), lambda acc, x: acc + F.size(F.array_distinct(x))
    )
    shingled_df = _with_shingles(df.select("template", "own.*")).withColumn(
        "total", total
    )
    metadata = F.struct("template", "license", "terms", "total").alias("about")
    return shingled_df.select(
        metadata, F.posexplode(clauses).alias("clause", "shingles")
    )


def _find_matches(
    texts_df: DataFrame, clauses_df: DataFrame, bands: LshBands, least: float
) -> DataFrame:
    window = F.slice("shingles", F.col("start") + 1, bands.window)
    index_df = bands.signed(bands.windows(clauses_df, stride=1)).select(
        F.col("signature").alias("known_signature"),
        window.alias("known_window"),
        F.col("start").alias("offset"),
        F.col("shingles").alias("wording"),
        "about",
        "clause",
    )
    num_shared = F.size(F.array_intersect(window, "known_window"))
    is_similar = num_shared >= bands.similarity * F.size(
        F.array_union(window, "known_window")
    )
    # Identical windows collide in every band, so keep only the first band to avoid duplicates.
    is_candidate = F.when(
        window == F.col("known_window"), F.col("band") == 0
    ).otherwise(is_similar)
    # Windows that share no shingle with any template cannot collide, so drop them before hashing.
    vocab = {
        shingle
        for row in clauses_df.select("shingles").collect()
        for shingle in row.shingles
    }
    may_collide = functools.reduce(
        operator.or_, (x.isin(vocab) for x in bands.members())
    )
    collisions_df = bands.signed(
        bands.windows(texts_df, bands.stride).filter(may_collide)
    ).join(
        F.broadcast(index_df),
        (F.col("signature") == F.col("known_signature")) & is_candidate,
    )
    clause_start = F.greatest(F.col("start") - F.col("offset"), F.lit(0))
    region = F.slice(
        "shingles",
        F.greatest(clause_start - _SLACK, F.lit(0)) + 1,
        F.size("wording") + 2 * _SLACK,
    )
    alignment = F.struct(
        F.size(F.array_intersect("wording", region)).alias("held"),
        clause_start.alias("first"),
        (clause_start + F.size("wording")).alias("last"),
    )
    alignments_df = collisions_df.select(
        "key", "about", "clause", alignment.alias("place")
    )
    best_df = alignments_df.groupBy("key", "about", "clause").agg(
        F.max("place").alias("place")
    )
    match = F.struct(
        "about.license",
        "about.terms",
        (F.sum("place.held") / F.col("about.total")).alias("containment"),
        F.min("place.first").alias("first_word"),
        F.max("place.last").alias("last_word"),
        F.col("about.total").alias("shingles"),
    )
    matches_df = best_df.groupBy("key", "about").agg(match.alias("match"))
    return matches_df.filter(F.col("match.containment") >= least).select("key", "match")


def _supersedes(other: Column, match: Column) -> Column:
    overlap = F.least(match.last_word, other.last_word) - F.greatest(
        match.first_word, other.first_word
    )
    other_priority, priority = (
        F.struct(x.containment, x.shingles) for x in (other, match)
    )
    return (other_priority > priority) & (
        2 * overlap > match.last_word - match.first_word
    )
