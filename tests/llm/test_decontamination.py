"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import hashlib
import random

import pytest

from assaylake.llm import hash_filter, queries
from assaylake.llm.decontamination import find_contamination
from assaylake.session import create_small_dataframe
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, run_sql, tuples


@pytest.fixture
def assert_exact(spark, corpus):
    def assert_matches_brute_force(
        rows: list[tuple], items: list[tuple]
    ) -> list[tuple]:
        benchmark_df = create_small_dataframe(
            spark, items, "item_id bigint, text string"
        )
        expected = brute_force.detect_contamination(rows, items)
        assert_rows(find_contamination(corpus(rows), benchmark_df), expected)
        return expected

    return assert_matches_brute_force


def test_handles_hash_ties_from_two_word_vocabulary(
    as_if_large, assert_exact, monkeypatch
):
    # A filter this small saturates and accepts every fingerprint, as it would for a huge benchmark.
    monkeypatch.setattr(hash_filter, "MOST_BITS", 64)
    rng = random.Random(0)
    rows = [(size, " ".join(rng.choices("ab", k=size))) for size in range(0, 200, 3)]
    items = [(size, "-".join(rng.choices("AB", k=size))) for size in range(7, 60)]
    assert sum(hit_count for _, _, hit_count, *_ in assert_exact(rows, items)) > 1_000


def test_handles_edge_case_rows_and_benchmark_items(assert_exact):
    passage = generate_text(13, 30)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, generate_text(20, 6)),
        (1, None),
        (2, "?!"),
    ]
    items += [(3, "One"), (3, "\U0001f9ea é"), (4, generate_text(500, 9))]
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{passage} {generate_text(247, 1)}"),
        (21, f"{generate_text(248, 2)} {passage}"),
    ]
    rows.append((22, generate_text(12, 30)))
    assert [
        (hit_count, is_contaminated)
        for _, _, hit_count, _, _, is_contaminated in assert_exact(rows, items)[-3:]
    ] == [
        (13, True),
        (13, False),
        (0, False),
    ]


def test_handles_empty_corpus_and_empty_benchmark(assert_exact):
    assert_exact([], [(1, "some words")])
    assert_exact([(1, "some words")], [])


def test_query_hashes_matched_item_ids(spark, hospital):
    rows = tuples(run_sql("SELECT doc_id, text FROM documents", hospital))
    items = tuples(run_sql("SELECT item_id, text FROM benchmark", hospital))
    expected = [
        (
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for doc_id, word_count, hit_count, _, item_ids, is_contaminated in brute_force.detect_contamination(
            rows, items
        )
    ]
    assert_rows(queries.benchmark_contamination(spark, hospital), expected)
