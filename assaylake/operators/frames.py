"""Small helpers for shaping DataFrames."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like `union_by_name`, but prepend a `label_col` column holding each DataFrame's key."""
    return union_by_name(
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, and replace spaces with underscores."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Column names collide once they are normalized: {df.columns}")
    return df.toDF(*names)


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive `columns` so that downstream filters do not re-evaluate them.

    Predicate pushdown through a projection inlines the expression at every reference. A generator
    acts as a barrier, since Spark cannot push a filter below the generator that produces its input.
    """
    for name, expr in columns.items():
        df = df.withColumn(name, F.explode(F.array(expr)))
    return df


def where_computed(
    df: DataFrame, condition: Column, expensive_cols: Iterable[str]
) -> DataFrame:
    """Filter on `expensive_cols`, such as parsed timestamps, evaluating each only once."""
    return compute_once(df, **{name: F.col(name) for name in expensive_cols}).filter(
        condition
    )


def repeat_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times (at least once), with a 0-based index in `index_col`.

    Exploding in chunks keeps arrays small even when a bad date produces a count in the millions.
    """
    chunk_size = 10_000
    start = F.col("_start")
    chunks = df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), count - 1, F.lit(chunk_size)))
    )
    indices = F.sequence(start, F.least(start + chunk_size, count) - 1)
    return chunks.withColumn(index_col, F.explode(indices)).drop("_start")
