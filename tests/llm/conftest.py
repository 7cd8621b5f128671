"""Fixtures and helpers for the corpus operator tests. All texts are synthetic."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from assaylake.session import create_small_dataframe

# Column names the operators use internally, which may collide with a caller's input columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "score",
    "shard",
    "start",
    "spans",
    "shingles",
    "count",
    "copy",
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstéß", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )


def uses_python_udf(df) -> bool:
    """Return whether the DataFrame's physical plan sends any rows to Python workers."""
    return bool(
        re.search(
            "Python|Pandas|Arrow|RDD", df._jdf.queryExecution().sparkPlan().toString()
        )
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(80, 6)),
    (6, generate_text(80, 6)),
    (None, generate_text(60, 7)),
    (None, None),
    (-(2**62), "\x00 \U0001f9ea é İ \N{BOM}" * 30),
    (9, generate_text(40_000, 9)),
]


@pytest.fixture
def corpus(spark):
    """Return a factory for (`doc_id`, `text`) DataFrames with extra columns to test collisions."""

    def create_df(rows):
        docs_df = create_small_dataframe(
            spark, list(rows), "doc_id bigint, text string"
        ).coalesce(2)
        extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
        return docs_df.withColumns(
            extra_cols | {"record": F.create_map(F.lit("a.b"), F.lit(1))}
        )

    return create_df


@pytest.fixture(scope="session")
def few_documents() -> str:
    """Return a data directory whose corpus is small enough for the slowest comparisons."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
