"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import itertools
import random

import pytest

from assaylake.llm import queries
from assaylake.llm.jaccard import JaccardJoin
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, run_sql, tuples


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            ([], ["the"], [f"new{rng.random()}"])
        )
    return " ".join(words)


@pytest.mark.parametrize(("words", "percent", "fragments"), [(3, 90, 16), (1, 60, 3)])
def test_components_match_brute_force_near_threshold(
    as_if_large, corpus, words, percent, fragments
):
    rng, texts = random.Random(words), []
    for seed, length in enumerate((12, 30, 60, 150)):
        variants = [generate_text(length, seed)]
        for _ in range(50):
            variants.append(
                apply_random_edits(
                    rng.choice(variants) + " end", rng.randint(0, 2), rng
                )
            )
        texts += variants
    rng.shuffle(texts)
    expected = brute_force.components(dict(enumerate(texts)), words, percent)
    join = JaccardJoin(words, percent / 100, fragments)
    assert_rows(join.components(corpus(enumerate(texts))), expected)


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(corpus):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c d e f g h i j k l"),
        (21, "A b c d e f g h i j\tk"),
        (22, "a b"),
    ]
    rows += [
        (23, "a b c d e f g h i j"),
        (24, "a\xa0b"),
        (25, EDGE_CASE_ROWS[-1][1] + " and more"),
    ]
    texts_by_id = {doc_id: text for doc_id, text in rows if doc_id is not None}
    expected = brute_force.components(texts_by_id, 3, 90)
    assert {(21, 9, 20), (23, 8, 23), (2, 0, 2), (5, 1, 4)} <= set(expected)
    assert_rows(JaccardJoin(3, 0.9).components(corpus(rows)), expected)


def test_links_returns_all_similar_pairs_and_link_counts(as_if_large, corpus):
    rng = random.Random(0)
    variants = [generate_text(40, 0)]
    for _ in range(60):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randint(0, 3), rng)
        )
    rows = [*EDGE_CASE_ROWS[:8], *enumerate(variants, start=100)]
    token_sets = {
        doc_id: set((text or "").encode().lower().split())
        for doc_id, text in rows
        if doc_id
    }
    links = {
        (left_id, right_id): (len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in itertools.combinations(
            token_sets.items(), 2
        )
        if left and 5 * len(left & right) >= 4 * len(left | right)
    }
    canonical_ids = {doc_id: doc_id for doc_id in token_sets}
    canonical_ids |= {
        right_id: left_id
        for (left_id, right_id), (_, similarity) in reversed(links.items())
        if similarity == 1
    }
    pairs_df, members_df = JaccardJoin(words=1).links(corpus(rows))
    assert_rows(
        pairs_df,
        [
            pair + links[pair]
            for pair in links
            if set(pair) <= {*canonical_ids.values()}
        ],
    )
    link_counts = {
        doc_id: sum(doc_id in pair for pair in links) for doc_id in token_sets
    }
    assert_rows(
        members_df,
        [
            (
                doc_id,
                canonical_ids[doc_id],
                len(token_sets[doc_id]),
                link_counts[doc_id],
            )
            for doc_id in token_sets
        ],
    )


def test_empty_input_returns_no_rows(corpus):
    assert tuples(JaccardJoin().components(corpus([]))) == []
    assert list(map(tuples, JaccardJoin().links(corpus([])))) == [[], []]


@pytest.mark.parametrize(("own_words", "groups"), [(1, 1), (8, 1_000)])
def test_large_cluster_avoids_all_pairs_comparison(
    corpus, monkeypatch, own_words, groups
):
    pair_counts = []
    original_verify = JaccardJoin._verify

    def count_and_verify(join, pairs, segments):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, segments)

    monkeypatch.setattr(JaccardJoin, "_verify", count_and_verify)
    template = generate_text(100, 0)
    suffixes = (
        " ".join(f"{doc_id}-{i}" for i in range(own_words)) for doc_id in range(1_000)
    )
    rows = enumerate(f"{template} {suffix}" for suffix in suffixes)
    components_df = JaccardJoin(3, 0.9).components(corpus(rows))
    assert (
        components_df.select("component_id").distinct().count() == groups
        and sum(pair_counts) < 5_000
    )


def test_query_components_match_brute_force(spark, hospital):
    texts_by_id = dict(tuples(run_sql("SELECT doc_id, text FROM documents", hospital)))
    expected = brute_force.components(texts_by_id, 3, 90)
    assert_rows(queries.near_duplicate_components(spark, hospital), expected)
