"""Test URL rules against fixed cases and SQL, and the model on held-out URLs (all synthetic)."""

import pytest
from pyspark.sql import functions as F

from assaylake.llm import queries
from assaylake.llm.duckdb_sql import PAGES_WITH_RULES
from assaylake.llm.url_examples import generate_synthetic_labels
from assaylake.llm.urls import UrlFilter
from assaylake.session import create_small_dataframe
from tests.support import assert_rows, run_sql, tuples


@pytest.fixture(scope="module")
def judge(spark):
    url_filter = UrlFilter.fit(generate_synthetic_labels(spark))

    def classify_urls(rows, rules=()):
        pages_df = create_small_dataframe(
            spark, list(rows), "page_id bigint, url string"
        ).coalesce(2)
        pages_df = pages_df.withColumns(
            {name: F.lit(1) for name in ("host", "features", "rules")}
        )
        return url_filter.judge(
            pages_df,
            create_small_dataframe(
                spark, rules, "verdict string, host string, path string"
            ),
        )

    return classify_urls


def test_applies_longest_matching_rule_and_falls_back_to_model(as_if_large, judge):
    long_path = "/" + "a/" * 100_000
    expected = {
        "https://WWW.Example.com/en/1?x=/#y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.example.com/EN/": (
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://Él.net:80/es/\n": ("Él.net:80", "/es/\n", None, "allow"),
        "http://tied.org/x": ("tied.org", "/x", "tied.org", "block"),
        "http://poker-jackpot.org/": ("poker-jackpot.org", "/", None, "block"),
        f"http://a.com{long_path}": ("a.com", long_path, "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *queries.URL_RULES * 2,
        ("allow", "tied.org", ""),
        ("block", "Tied.org", None),
    ]
    rules += [(None, "org", "/"), ("block", None, "/")]
    verdicts_df = judge([(None, url) for url in [*expected, *expected]], rules)
    assert_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), [*expected.values()] * 2
    )


def test_model_is_accurate_on_held_out_urls(spark, judge):
    labelled_urls = tuples(generate_synthetic_labels(spark, 900, seed=5))
    verdicts = sorted(
        tuples(judge(enumerate(url for url, _ in labelled_urls)), "page_id", "verdict")
    )
    is_correct = [
        (verdict == "block") == labelled_urls[page_id][1]
        for page_id, verdict in verdicts
    ]
    assert sum(is_correct) >= 0.95 * len(labelled_urls)


def test_accepts_empty_input_and_rejects_empty_training_set(spark, judge):
    assert tuples(judge([], queries.URL_RULES)) == []
    with pytest.raises(ValueError, match="blocked and allowed"):
        UrlFilter.fit(generate_synthetic_labels(spark, 0))


def test_query_rule_verdicts_match_sql(spark, large_hospital):
    verdicts_df = queries.url_verdicts(spark, large_hospital)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_rows(
        rule_verdicts_df.drop("score"),
        tuples(run_sql(PAGES_WITH_RULES, large_hospital)),
    )
