"""Tests for the corpus job CLI. All texts, addresses and insults are synthetic."""

import pytest

from assaylake.llm.commands import main
from assaylake.session import create_small_dataframe
from tests.llm.brute_force import whole_text_tokenizer
from tests.llm.conftest import generate_text
from tests.support import assert_rows, tuples


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def stored(spark, tmp_path_factory):
    def write_input(rows, schema: str = "doc_id bigint, text string") -> str:
        path = f"{tmp_path_factory.mktemp('input')}/rows"
        create_small_dataframe(spark, list(rows), schema).coalesce(1).write.parquet(
            path
        )
        return path

    return write_input


@pytest.fixture
def output(spark, run, tmp_path_factory):
    def run_and_read_output(*args):
        output_path = f"{tmp_path_factory.mktemp('output')}/rows"
        assert run(*args, output_path) == 0
        return spark.read.parquet(output_path)

    return run_and_read_output


def test_saved_toxicity_model_filters_new_corpus(run, stored, output, tmp_path):
    train_path = stored(
        (i, f"{generate_text(6, i)} {'idiot' * (i % 2)}") for i in range(60)
    )
    labels_path = stored(((i, i % 2) for i in range(60)), "doc_id bigint, toxic int")
    assert run("train-toxicity", train_path, labels_path, tmp_path / "model") == 0
    docs_path = stored([(1, "a quiet day"), (2, "you idiot"), (3, None)])
    assert tuples(output("drop-toxic", docs_path, tmp_path / "model"), "doc_id") == [
        (1,),
        (3,),
    ]
    assert (
        output("drop-toxic", "--threshold", 1.5, docs_path, tmp_path / "model").count()
        == 3
    )
    assert run("redact", docs_path, tmp_path / "model", tmp_path / "redacted") == 1


def test_saved_pii_model_redacts_text(run, stored, output, tmp_path):
    assert run("train-personal-data", tmp_path / "model") == 0
    docs_path = stored([(1, "write to a@b.example or call (555) 010-4477"), (2, None)])
    redacted_df = output("redact", docs_path, tmp_path / "model")
    assert_rows(redacted_df, [(1, "write to [EMAIL] or call [PHONE]"), (2, None)])


def test_saved_vector_index_serves_new_queries(run, stored, output, tmp_path):
    schema = "vec_id bigint, embedding array<float>"
    vectors_path = stored([(1, [1, 0]), (2, [0, 1]), (3, [2, 2])], schema)
    assert run("index-vectors", vectors_path, tmp_path / "index") == 0
    queries_path = stored([(9, [3, 1])], schema)
    neighbours_df = output(
        "search-vectors", "--neighbours", 2, queries_path, tmp_path / "index"
    )
    assert tuples(neighbours_df) == [(9, 1, 3, 8.0), (9, 2, 1, 3.0)]


def test_saved_url_model_classifies_urls_without_matching_rule(
    run, stored, output, tmp_path
):
    train_urls = [
        f"http://{word}{suffix}.example/"
        for word in ("bad", "good")
        for suffix in "xyz"
    ]
    labels_path = stored(
        ((url, "bad" in url) for url in train_urls), "url string, blocked boolean"
    )
    assert run("train-url-filter", "--labelled", labels_path, tmp_path / "model") == 0
    urls = ["http://bad.example/", "http://bad.example/news", "http://good.example/"]
    pages_path = stored(enumerate(urls), "page_id bigint, url string")
    rules_path = stored(
        [("allow", "bad.example", "/news")], "verdict string, host string, path string"
    )
    verdicts = tuples(
        output("judge-urls", pages_path, rules_path, tmp_path / "model"),
        "page_id",
        "verdict",
    )
    assert verdicts == [(0, "block"), (1, "allow"), (2, "allow")]


def test_jobs_without_models_write_expected_output(stored, output, tmp_path):
    rows = [(1, "All rights reserved."), (2, "the same words"), (3, "the same words")]
    docs_path = stored(rows)
    benchmark_path = stored([(1, "same words")], "item_id bigint, text string")
    encode = whole_text_tokenizer().encode_ordinary
    assert_rows(
        output("tokenize", docs_path), [(doc_id, encode(text)) for doc_id, text in rows]
    )
    assert_rows(output("decontaminate", docs_path, benchmark_path), rows[:1])
    assert_rows(output("deduplicate", docs_path), rows[:2])
    assert (1, "reserved") in tuples(
        output("scan-licenses", docs_path), "doc_id", "terms"
    )
    assert (2, b"") in tuples(
        output("remove-repeats", "--min-bytes", 9, docs_path), "doc_id", "kept"
    )
    shards_df = output("shard", "--shards", 3, docs_path, tmp_path / "maps")
    assert tuples(shards_df, "shard", "position") == [(0, 0), (1, 0), (2, 0)]


def test_existing_target_is_rejected_and_unchanged(spark, run, stored, capsys):
    docs_path = stored([(1, "kept")])
    assert (
        run("link-similar", docs_path, docs_path) == 1
        and "exists already" in capsys.readouterr().err
    )
    assert tuples(spark.read.parquet(docs_path)) == [(1, "kept")]
