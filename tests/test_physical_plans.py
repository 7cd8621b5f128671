"""Test the physical plan properties that determine whether a job scales on a large cluster."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Window
from pyspark.sql import functions as F

from assaylake.analytics.queries import turnaround_percentiles
from assaylake.commands import named_queries
from assaylake.gold.summaries import by_day
from assaylake.operators.sequences import SkewAwareWindow
from assaylake.operators.skew import lookup
from assaylake.quality.queries import silver_quality_gate
from assaylake.silver.lab import clean_lab
from assaylake.sources.tables import read_table
from tests.support import settings

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
FORBIDDEN_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
    r"|windowspecdefinition\((?:specified|[\w#]+ (?:ASC|DESC))"
)


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_partition_fraction(df: DataFrame, column: str) -> float:
    sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id()).agg(F.count(column)).collect()
    ]
    return max(sizes) / sum(sizes)


def test_forbidden_plan_pattern_detects_unscalable_operators(spark):
    df = spark.range(9)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.udf(lambda value: value)("id")),
        df.select(F.row_number().over(Window.orderBy("id"))),
        df.select(F.sum("id").over(Window.partitionBy())),
    ):
        assert FORBIDDEN_PLAN_PATTERN.search(get_executed_plan(unscalable_df))


@pytest.mark.parametrize("name", named_queries())
def test_query_plans_have_no_unscalable_operators(spark, awkward, name):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_executed_plan(df))
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
        plans.append(get_executed_plan(named_queries()[name](spark, awkward)))
    assert not FORBIDDEN_PLAN_PATTERN.findall("\n".join(plans))


def test_plan_deduplicates_before_shuffle_and_prunes_columns(spark, hospital):
    plan = get_executed_plan(by_day(clean_lab(read_table(spark, hospital, "lab_feed"))))
    assert re.search(
        r"Exchange hashpartitioning\(lab_result_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "remark" not in plan


def test_quality_gate_uses_single_scan(spark, hospital):
    assert (
        get_executed_plan(silver_quality_gate(spark, hospital)).count("FileScan") == 1
    )


def test_percentile_passes_share_single_scan(spark, hospital):
    result = turnaround_percentiles(spark, hospital)
    result.collect()
    assert get_executed_plan(result).count("FileScan") == 1


@pytest.fixture
def half_one_key(as_if_large):
    with settings(as_if_large, {"spark.sql.adaptive.enabled": "false"}):
        yield as_if_large.range(40_000).withColumn(
            "key", F.col("id") * (F.col("id") % 2)
        )


def test_salted_join_spreads_hot_key_across_partitions(half_one_key):
    lookup_df = half_one_key.select(
        F.col("id").alias("key"), (-F.col("id")).alias("label")
    )
    assert (
        get_max_partition_fraction(half_one_key.join(lookup_df, "key"), "label") > 0.5
    )
    assert (
        get_max_partition_fraction(
            lookup(half_one_key, lookup_df, ["key"], spread_by=["id"]), "label"
        )
        < 0.25
    )


def test_skew_aware_window_spreads_hot_key_across_partitions(half_one_key):
    totals = SkewAwareWindow.of(half_one_key, ["key"], ["id"]).with_running_total(
        "total", F.col("id")
    )
    assert get_max_partition_fraction(totals.rows, "total") < 0.25
