"""Test repeat removal and the run index against brute-force window counts and suffix comparison."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.arrays import sizes_to_offsets
from assaylake.llm.repeats import remove_repeats
from assaylake.llm.run_index import RunIndex
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import assert_rows, run_sql, tuples


def build_run_index(passages: list[bytes]) -> RunIndex:
    data = np.frombuffer(b"".join(passages), np.uint8)
    return RunIndex.of(data, sizes_to_offsets([len(passage) for passage in passages]))


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00", max_size=14).map(str.encode), min_size=2, max_size=4))
def test_matching_statistics(passages):
    index = build_run_index(passages)
    suffixes = [index.text[start:].tolist() for start in range(len(index.text))]
    assert index.matching_statistics().tolist() == [
        max(
            len(os.path.commonprefix([suffix, other]))
            for other in suffixes
            if other is not suffix
        )
        for suffix in suffixes
    ]


def test_repetitive_text_has_few_runs():
    index = build_run_index([generate_text(200, 1).encode()] * 30)
    assert index.run_lengths.sum() == len(index.text) > 20 * len(index.run_symbols)


def test_handles_edge_case_rows_and_min_length_boundary(corpus):
    shared_text = generate_text(99, 1).encode()[:200].decode(errors="ignore").ljust(200)
    short_text = "7" + "é" * 99
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"<{shared_text}>"),
        (21, f"[{shared_text}]"),
        (22, short_text),
        (23, short_text),
    ]
    rows += [(24, "a" * 200), (25, "b" * 201), (26, "xyz" * 50_000)]
    rows += [(27, shared_text[:100]), (28, shared_text[100:])]
    expected = brute_force.remove_repeated_spans(rows, 200)
    assert [retained_bytes for *_, retained_bytes in expected[-9:-7]] == [b"<>", b"[]"]
    assert_rows(remove_repeats(corpus(rows)), expected)


@pytest.mark.parametrize(("min_bytes", "anchor_bytes"), [(1, 10**5), (14, 100)])
def test_skewed_anchors_are_split_without_losing_matches(
    as_if_large, corpus, min_bytes, anchor_bytes
):
    rng = random.Random(min_bytes)
    rows = [
        (size, "".join(rng.choices("ab", k=size)) + chr(40 + size))
        for size in range(90)
    ]
    result_df = remove_repeats(corpus(rows), min_bytes, anchor_bytes)
    assert_rows(result_df, brute_force.remove_repeated_spans(rows, min_bytes))


def test_empty_input_returns_no_rows(corpus):
    assert tuples(remove_repeats(corpus([]))) == []


def test_query_counts_removed_bytes_and_spans(spark, few_documents):
    rows = tuples(run_sql("SELECT doc_id, text FROM documents", few_documents))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force.remove_repeated_spans(
            rows, 200
        )
    ]
    assert_rows(queries.repeated_bytes(spark, few_documents), expected)
