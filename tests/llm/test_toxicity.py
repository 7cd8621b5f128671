"""Tests for the toxicity classifier on held-out labels. All insults are synthetic test data."""

import zlib

import pytest

from assaylake.llm import queries
from assaylake.llm.toxicity import IDENTITY_TERMS, ToxicityModel, swap_identities
from assaylake.session import create_small_dataframe
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import run_sql, tuples


@pytest.fixture
def fit(spark, corpus):
    def train(rows: list[tuple], labels: list[tuple], **options) -> ToxicityModel:
        labels_df = create_small_dataframe(spark, labels, "doc_id bigint, toxic int")
        return ToxicityModel.fit(corpus(rows), labels_df, **options)

    return train


def test_only_whole_identity_terms_are_swapped():
    first, *rest = swap_identities("Muslim mankind, muslim.", IDENTITY_TERMS, 0).split()
    assert first in IDENTITY_TERMS[0][1:] and rest == ["mankind,", f"{first}."]


def test_counterfactual_pairing_flags_insults_but_not_neutral_mentions(fit, corpus):
    # The labels are biased: one group appears only in toxic rows, the others only in neutral rows.
    insults = "idiot moron loser clown scum trash dolt creep".split()
    phrases = [f"muslim {insult}" for insult in insults] + [
        "christian",
        "hindu",
        "",
        "",
    ] * 4
    rows = [
        (doc_id, f"{generate_text(6, doc_id)} {phrases[doc_id % 24]}")
        for doc_id in range(960)
    ]
    labels = [(doc_id, int(doc_id % 24 < 8)) for doc_id, _ in rows]
    test_df = corpus(
        enumerate(["my neighbour is Muslim", "a hindu “IDIOT”", "a quiet day"])
    )

    def fit_and_predict(pairing: float) -> list[bool]:
        score = fit(rows, labels, pairing=pairing).score()
        return [
            is_toxic for _, is_toxic in tuples(test_df.select("doc_id", score >= 0.5))
        ]

    assert fit_and_predict(0.0)[0]
    assert fit_and_predict(1.0) == [False, True, False]


def test_handles_edge_case_rows_and_labels(fit, corpus):
    rows = [
        (doc_id, f"{generate_text(6, doc_id)} {'idiot' * (doc_id % 2)}")
        for doc_id in range(100, 160)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows]
    labels += [(None, 1), (1, 0), (6, 0), (6, 0), (4, None), (5, 7)]
    model = fit([*EDGE_CASE_ROWS, *rows], labels)
    docs_df = corpus([*EDGE_CASE_ROWS, (20, EDGE_CASE_ROWS[-1][1] + " idiot")])
    assert tuples(model.remove_toxic(docs_df)) == tuples(corpus(EDGE_CASE_ROWS))
    assert tuples(model.remove_toxic(corpus([]))) == []


@pytest.mark.parametrize("labels", [[], [(4, 0)]])
def test_predicts_non_toxic_without_positive_labels(fit, corpus, labels):
    ((score,),) = set(
        tuples(corpus(EDGE_CASE_ROWS).select(fit(EDGE_CASE_ROWS, labels).score()))
    )
    assert 0 <= score < 0.5


def test_query_meets_precision_and_recall_targets_on_held_out_labels(
    spark, large_hospital
):
    labels = dict(tuples(run_sql("SELECT doc_id, toxic FROM labels", large_hospital)))
    scored_df = queries.toxicity_scores(spark, large_hospital)
    outcomes = []
    for doc_id, held_out, score, predicted in tuples(scored_df):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
        if held_out and doc_id in labels:
            outcomes.append((labels[doc_id], predicted))
    tp, fn, fp = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert tp >= 0.9 * (tp + fn) and tp >= 0.95 * (tp + fp)
