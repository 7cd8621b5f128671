"""Test license detection on notices injected into synthetic text and against substring search."""

import re

from assaylake.llm import licenses, queries
from assaylake.llm.license_templates import TEMPLATES, Template
from assaylake.llm.licenses import LshBands, scan_licenses
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text, uses_python_udf
from tests.support import assert_rows, run_sql, tuples

MIT_GRANT = next(
    template.text
    for template in TEMPLATES
    if template.text.startswith("Permission is hereby")
)


def test_lsh_bands_meet_false_negative_bound():
    bands = LshBands()
    assert (1 - bands.similarity**bands.rows) ** bands.count <= bands.miss


def test_each_template_matches_at_any_offset_and_outranks_similar_templates(corpus):
    cases = [(template, offset) for template in TEMPLATES for offset in (0, 1, 30)]
    texts = (
        f"{generate_text(offset, 1)} {template.text.upper()}\n{generate_text(offset, 2)}"
        for template, offset in cases
    )
    expected = [
        (doc_id, [template.license], template.terms)
        for doc_id, (template, _) in enumerate(cases)
    ]
    assert_rows(scan_licenses(corpus(enumerate(texts))).drop("matches"), expected)


def test_matches_near_duplicates_but_not_fragments(corpus):
    expected = {
        MIT_GRANT.replace("any person", "anyone").replace(" ", "\n * "): ["MIT"],
        MIT_GRANT[: len(MIT_GRANT) // 2]: [],
        f"all rights {generate_text(30, 1)} rights reserved": [],
        "GNU General Public License, version 7": [],
        "Released under the MIT License. All rights reserved.": [
            "All-Rights-Reserved",
            "MIT",
        ],
    }
    scanned_df = scan_licenses(corpus(enumerate(expected)))
    assert tuples(scanned_df, "doc_id", "licenses") == list(
        enumerate(expected.values())
    )


def test_handles_edge_case_rows_with_multiple_template_blocks(corpus, monkeypatch):
    monkeypatch.setattr(licenses, "BROADCAST_CHARS", 30)
    templates = [
        Template("A", "permissive", "use this as you like"),
        Template("void", "copyleft", ""),
    ]
    templates.append(Template("B", "reserved", "hands off this text"))
    rows = [
        *EDGE_CASE_ROWS,
        (6, f"Use this as you like. {EDGE_CASE_ROWS[-1][1]} Hands off this text!"),
    ]
    expected = [
        *((doc_id, [], None) for doc_id, _ in EDGE_CASE_ROWS),
        (6, ["A", "B"], "reserved"),
    ]
    assert_rows(scan_licenses(corpus(rows), templates).drop("matches"), expected)


def test_handles_empty_corpus_and_empty_template_list(corpus):
    assert tuples(scan_licenses(corpus([]))) == []
    assert tuples(scan_licenses(corpus([(1, MIT_GRANT)]), [])) == [(1, [], None, [])]


def test_query_matches_substring_search_without_python_udf(spark, hospital):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    license_by_notice = {
        normalize(template.text): template.license for template in TEMPLATES
    }
    expected = []
    for doc_id, text in tuples(run_sql("SELECT doc_id, text FROM documents", hospital)):
        normalized_text = normalize(text)
        names = {
            name
            for notice, name in license_by_notice.items()
            if notice in normalized_text
        }
        expected.append((doc_id, ",".join(sorted(names))))
    scanned_df = queries.document_licenses(spark, hospital)
    assert_rows(scanned_df.select("doc_id", "licenses"), expected)
    assert any(names for _, names in expected) and not uses_python_udf(scanned_df)
