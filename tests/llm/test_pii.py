"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.boosting import BoostedTrees
from assaylake.llm.pii import PersonalDataModel
from assaylake.llm.pii_candidates import STRICT_KINDS, candidates, find_strict_spans
from assaylake.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.conftest import EDGE_CASE_ROWS
from tests.support import assert_rows, run_sql, tuples

PII_FRAGMENTS = [
    *"a@.-+ _(1é",
    "a.b",
    "1.",
    "0255",
    "256",
    "4111",
    "1111 ",
    "4111111111111111",
    "1.2.3.4",
]
REDACTION_CASES = {
    "\U0001f9ea ann.b@mail.example.org.": "\U0001f9ea [EMAIL].",
    "write to ann [at] example [dot] org today": "write to [EMAIL] today",
    "call (212) 555-0187, please": "call [PHONE], please",
    "+1 (826) 555-0181 192.0.2.14": "[PHONE] [IP]",
    "+1 192.0.2.14": "[PHONE]",
    "4111111111111111 5555555555554444": "[CARD] [CARD]",
    "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
    "my ssn is 078-05-1120": "my ssn is [SSN]",
    'token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"': 'token = "[SECRET]"',
    "from 2001:db8::8a2e:370:7334 on": "from [IP] on",
}
NON_PII_TEXTS = [
    "commit 0b96a8c8d79c4a5085c919698889f59b72ab7bb6",
    "order 4111111111111112 of 2024-03-15 10:30:00",
    "pi is 3.141592653 and version 1.2.3000.456",
    "the years 1990-2005 had 1 250 000 000 cases",
    "read it at example.com",
]


@pytest.fixture(scope="module")
def model(spark):
    return PersonalDataModel.fit(generate_synthetic_examples(spark))


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=20).map("".join))
def test_strict_spans_match_reference_patterns(text):
    assert find_strict_spans(text) == brute_force.find_strict_pii(text)


@pytest.mark.parametrize("unit", ["a", "1", "a.", "a@", "+1", "a-"])
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    text = unit * 100_000 + "@"
    start_time = time.process_time()
    assert find_strict_spans(text) == [] and len(list(candidates(text))) <= 1
    assert time.process_time() - start_time < 20


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = BoostedTrees.fit(features[:2_000], labels[:2_000])
    assert (
        np.mean((trees.probabilities(features[2_000:]) > 0.5) == labels[2_000:]) > 0.95
    )


def test_model_is_accurate_on_held_out_sentences(spark, model):
    total_spans = false_positives = false_negatives = 0
    held_out_df = generate_synthetic_examples(spark, 1_500, seed=7)
    for expected, predicted in held_out_df.select("spans", model.find()).collect():
        expected, predicted = set(map(tuple, expected)), {
            tuple(span[:3]) for span in predicted
        }
        total_spans += len(expected)
        false_positives += len(predicted - expected)
        false_negatives += len(expected - predicted)
    assert false_negatives < 0.05 * total_spans and false_positives < 0.05 * total_spans


def test_redacts_pii_and_preserves_similar_non_pii(model, corpus):
    expected = REDACTION_CASES | {text: text for text in NON_PII_TEXTS}
    assert (
        dict(tuples(corpus(enumerate(expected)).select("text", model.redact())))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(model, corpus):
    long_text = EDGE_CASE_ROWS[-1][1]
    redacted_df = corpus([*EDGE_CASE_ROWS, (20, f"{long_text} a@b.example")]).select(
        "doc_id", model.redact()
    )
    assert_rows(redacted_df, [*EDGE_CASE_ROWS, (20, f"{long_text} [EMAIL]")])
    assert tuples(corpus(EDGE_CASE_ROWS).select(model.find())) == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert tuples(corpus([]).select(model.find(), model.redact())) == []


def test_query_returns_all_strict_spans(spark, hospital):
    texts_by_id = dict(tuples(run_sql("SELECT doc_id, text FROM documents", hospital)))
    rows = tuples(queries.personal_data_spans(spark, hospital))
    assert len(rows) == len(texts_by_id)
    for doc_id, *counts, digest, spans in rows:
        strict_spans = brute_force.find_strict_pii(texts_by_id[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in strict_spans]
        assert counts == [
            sum(span_kind == kind for span_kind, *_ in strict_spans)
            for kind in STRICT_KINDS
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
