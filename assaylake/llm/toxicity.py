"""A toxicity classifier regularised against identity term bias.

The model is a sparse logistic regression on word and word stem counts. Every labelled text that
mentions an identity group is paired with copies that mention other groups, and the difference
between their scores is part of the loss (counterfactual logit pairing; Garg et al., AIES 2019).
This keeps neutral mentions of a group from scoring as toxic when the group mostly appears in toxic
training examples.
"""

import dataclasses
import math
import random
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.llm.arrays import (
    batch_slices,
    expand_groups,
    list_array,
    list_sizes,
    positions_in_runs,
    sorted_distinct,
    text_slices,
)
from assaylake.llm.hashing import NOT_ALPHANUMERIC, mix64, span_hashes, split_words
from assaylake.llm.steps import checkpoint_step, use_small_batches, text_or_empty

# Terms for identity groups; those in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("transgender", "trans", "cisgender", "nonbinary", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys", "gays", "lesbians"),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian", "turkish"),
    (
        "africans",
        "americans",
        "europeans",
        "mexicans",
        "asians",
        "arabs",
        "immigrants",
        "refugees",
    ),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
)

_STEM_BYTES = (4, 5, 7)
# Cap the term frequency so that length alone does not make a text score as toxic.
_MAX_TERM_COUNT = 3
# Feature selection thresholds: a term's chi-square statistic and frequency ratio between classes.
_MIN_CHI_SQUARE = 6.6
_MIN_RATIO = 2.0
_SPARSITY, _RIDGE, _STEPS = 0.1, 0.01, 1_000


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with sorted hashes of the selected `terms` and their weights."""

    terms: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        *,
        pairing: float = 1.0,
        n_counterfactuals: int = 3,
        identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
        max_examples: int = 200_000,
        max_terms: int = 8_192,
    ) -> "ToxicityModel":
        """Train on the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

        `pairing` weights the logit pairing penalty, averaged over `n_counterfactuals` per text.
        Uses at most `max_examples` labels, sampled by a hash of the id, and `max_terms` terms.

        Rows with a null id or label are ignored. Identical texts are deduplicated and treated as
        toxic if any label is toxic. With no labels or a single class, all texts get the same score.
        """
        use_small_batches(documents.sparkSession)
        examples = checkpoint_step(
            _build_labelled_examples(documents, labels, max_examples)
        )
        terms = _select_predictive_terms(examples, max_terms)
        table = _build_training_rows(
            examples, terms, identity_terms, n_counterfactuals
        ).toArrow()
        weights = _fit_weights(table, len(terms), pairing / n_counterfactuals)
        nonzero_indices = np.flatnonzero(weights[:-1])
        return cls(terms[nonzero_indices], weights[nonzero_indices], float(weights[-1]))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        terms = self.terms
        weights = self.weights
        intercept = self.intercept

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            finder = _TermFinder(terms)
            for texts in text_slices(batches):
                rows, term_ids = finder.find(texts)
                log_odds = intercept + np.bincount(rows, weights[term_ids], len(texts))
                yield pa.array(_sigmoid(log_odds))

        return toxicity(text)

    def remove_toxic(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring below `threshold`, preserving all columns, without a shuffle."""
        return documents.filter(self.score() < threshold)


def swap_identities(
    text: str, identity_terms: Sequence[Sequence[str]], variant: int
) -> str:
    """Replace each identity term with another from its group, consistently throughout `text`."""
    rng = random.Random(f"{variant} {text}")
    replacements = {}
    for group in identity_terms:
        shift = rng.randrange(1, len(group))
        replacements.update(zip(group, [*group[shift:], *group[:shift]]))
    return re.sub(
        r"[^\W_]+", lambda match: replacements.get(match[0].lower(), match[0]), text
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * log_odds))


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word and stem hashes, and the offsets that delimit each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = split_words(normalized, NOT_ALPHANUMERIC)
    stem_hashes = [
        span_hashes(
            words.data, words.starts, np.minimum(words.ends, words.starts + size)
        )
        for size in _STEM_BYTES
    ]
    hashes = np.column_stack([mix64(words.hashes()), *stem_hashes])
    return hashes.ravel().view(np.int64), words.bounds * hashes.shape[1]


class _TermFinder:
    """Looks up the terms of each text in a sorted vocabulary of term hashes."""

    _CELLS = 1 << 20

    def __init__(self, terms: np.ndarray):
        self._terms = terms
        self._occupied = np.zeros(self._CELLS, bool)
        self._occupied[terms & (self._CELLS - 1)] = True

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted row indices and term ids, up to `_MAX_TERM_COUNT` occurrences per pair."""
        hashes, bounds = _terms(texts)
        positions = np.flatnonzero(self._occupied[hashes & (self._CELLS - 1)])
        term_ids = np.searchsorted(self._terms, hashes[positions], "right") - 1
        in_vocabulary = self._terms[term_ids] == hashes[positions]
        rows = np.searchsorted(bounds, positions[in_vocabulary], "right") - 1
        pairs = np.sort(rows << 32 | term_ids[in_vocabulary])
        return np.divmod(pairs[positions_in_runs(pairs) < _MAX_TERM_COUNT], 1 << 32)

    def lists(self, texts: pa.Array) -> pa.Array:
        rows, term_ids = self.find(texts)
        return list_array(
            term_ids.astype(np.int32), np.bincount(rows, minlength=len(texts))
        )


def _build_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    labelled_texts = texts.join(F.broadcast(sampled_labels), "doc_id")
    return labelled_texts.groupBy("text").agg(F.max("toxic").alias("toxic"))


def _select_predictive_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most strongly associated with the label, ranked by chi-square."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            hashes, bounds = _terms(batch["text"])
            term_sets = [
                sorted_distinct(text_hashes)
                for text_hashes in np.split(hashes, bounds[1:-1])
            ]
            labels = np.repeat(
                batch["toxic"].to_numpy(), [len(term_set) for term_set in term_sets]
            )
            terms, term_ids = np.unique(np.concatenate(term_sets), return_inverse=True)
            counts = [
                np.bincount(term_ids[labels == label], minlength=len(terms))
                for label in (1, 0)
            ]
            yield pa.record_batch([terms, *counts], ["term", "toxic", "clean"])

    total_toxic, total_clean = examples.agg(
        *(F.count_if(F.col("toxic") == label) for label in (1, 0))
    ).first()
    if not total_toxic or not total_clean:
        return np.zeros(0, np.int64)
    counts = examples.mapInArrow(
        count_terms, "term bigint, toxic bigint, clean bigint"
    ).groupBy("term")
    counts = counts.agg(
        *(F.sum(name).cast("double").alias(name) for name in ("toxic", "clean"))
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    total = total_toxic + total_clean
    denominator = (toxic + clean) * (total - toxic - clean) * total_toxic * total_clean
    chi_square = F.try_divide(
        total * F.pow(toxic * total_clean - clean * total_toxic, 2), denominator
    )
    rates = toxic / total_toxic, clean / total_clean
    predictive_terms = counts.filter(
        (toxic + clean > 1)
        & (chi_square >= _MIN_CHI_SQUARE)
        & (F.greatest(*rates) >= _MIN_RATIO * F.least(*rates))
    )
    top_terms = (
        predictive_terms.orderBy(chi_square.desc(), "term")
        .limit(max_terms)
        .select("term")
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int64))


def _build_training_rows(
    examples: DataFrame,
    terms: np.ndarray,
    identity_terms: Sequence[Sequence[str]],
    n_counterfactuals: int,
) -> DataFrame:
    """Encode texts and their counterfactuals as term ids, and count labels per distinct encoding."""
    identity_pattern = (
        r"(?i)\b("
        + "|".join(re.escape(term) for group in identity_terms for term in group)
        + r")\b"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _TermFinder(terms)
        for batch in batch_slices(batches):
            has_identity_term = pc.match_substring_regex(
                batch["text"], identity_pattern
            )
            counterfactuals = [
                swap_identities(text, identity_terms, variant)
                for text in batch["text"].filter(has_identity_term).to_pylist()
                for variant in range(n_counterfactuals)
            ]
            counterfactual_terms = finder.lists(pa.array(counterfactuals, pa.string()))
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "terms": finder.lists(batch["text"]),
                    "swapped": list_array(
                        counterfactual_terms,
                        n_counterfactuals * np.asarray(has_identity_term, np.int64),
                    ),
                }
            )

    features = examples.mapInArrow(
        extract_features, "toxic int, terms array<int>, swapped array<array<int>>"
    )
    features = features.groupBy("terms", "swapped").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")
    )
    return features.orderBy("terms", "swapped")


class _TermCounts:
    """A sparse document-term count matrix built from lists of term ids."""

    def __init__(self, term_lists: pa.Array, n_columns: int):
        self.sizes = list_sizes(term_lists)
        self._width = n_columns
        self._rows = expand_groups(self.sizes)[0]
        self._columns = term_lists.flatten().to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, weights[self._columns], len(self.sizes))

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, values[self._rows], self._width).astype(float)


def _fit_weights(table: pa.Table, n_terms: int, pairing: float) -> np.ndarray:
    """Fit the weights by accelerated proximal gradient descent. The last one is the intercept."""
    terms, counterfactual_terms = (
        table[name].combine_chunks() for name in ("terms", "swapped")
    )
    toxic_counts, text_counts = (table[name].to_numpy() for name in ("toxic", "texts"))
    features = _TermCounts(terms, n_terms + 1)
    source_rows = expand_groups(list_sizes(counterfactual_terms))[0]
    originals, counterfactuals = (
        list(map(Counter, term_lists.to_pylist()))
        for term_lists in (terms.take(source_rows), counterfactual_terms.flatten())
    )

    def subtract_counts(
        left_counts: list[Counter], right_counts: list[Counter]
    ) -> _TermCounts:
        term_lists = [
            list((left - right).elements())
            for left, right in zip(left_counts, right_counts)
        ]
        return _TermCounts(pa.array(term_lists, terms.type), n_terms + 1)

    removed = subtract_counts(originals, counterfactuals)
    added = subtract_counts(counterfactuals, originals)
    pair_weights = 2 * pairing * text_counts[source_rows]

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = (
            text_counts * _sigmoid(features.times(weights) + weights[-1]) - toxic_counts
        )
        pair_residuals = pair_weights * (removed.times(weights) - added.times(weights))
        gradient = features.transposed_times(residuals) + _RIDGE * weights
        gradient += removed.transposed_times(pair_residuals) - added.transposed_times(
            pair_residuals
        )
        # Count the empty text as an extra non-toxic example so the fit is stable without labels.
        gradient[-1] += residuals.sum() + _sigmoid(weights[-1])
        return gradient

    # Row sums of the Hessian's upper bound give per-weight step sizes that cannot overshoot.
    row_curvature = text_counts * (features.sizes + 1) / 4
    pair_curvature = pair_weights * (removed.sizes + added.sizes)
    curvature = features.transposed_times(row_curvature) + _RIDGE
    curvature += removed.transposed_times(pair_curvature) + added.transposed_times(
        pair_curvature
    )
    curvature[-1] += row_curvature.sum() + 1 / 4
    l1_threshold = (
        np.append(np.full(n_terms, _SPARSITY * math.log(2 + text_counts.sum())), 0)
        / curvature
    )
    weights = lookahead = np.zeros(n_terms + 1)
    for step in range(_STEPS):
        new_weights = lookahead - compute_gradient(lookahead) / curvature
        new_weights -= new_weights.clip(-l1_threshold, l1_threshold)
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return weights
