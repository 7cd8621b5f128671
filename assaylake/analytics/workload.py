"""Laboratory workload reports. `facts` is the output of `gold.fact.get_latest_valid_results`."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions import times
from assaylake.operators.frames import repeat_rows, union_by_name
from assaylake.operators.sequences import SkewAwareWindow
from assaylake.operators.skew import lookup
from assaylake.schemas import LAB_KEYS, LAB_TIMES
from assaylake.session import materialize, create_small_dataframe

REPEAT_WITHIN_HOURS = 24

_PANEL_SCHEMA = "panel string, panel_size int, specimens bigint, support double"


def hourly_backlog(facts: DataFrame) -> DataFrame:
    """Count open tests (collected but not completed) per site at each hour boundary.

    Each test emits +1 at the first hour boundary it is open and -1 at the first it is complete.
    The backlog is a running sum of these deltas, so the cost per test is independent of duration.
    """
    boundaries = F.array(*(times.hour_ceiling(F.col(name)) for name in LAB_TIMES))
    delta = 1 - 2 * F.col("is_end")
    hourly_deltas = (
        facts.select(
            "lab_site", "priority", F.posexplode(boundaries).alias("is_end", "hour")
        )
        .groupBy("lab_site", "hour")
        .agg(
            F.sum(delta).alias("all"),
            F.sum(F.when(F.col("priority") == "stat", delta).otherwise(0)).alias(
                "stat"
            ),
        )
    )
    window = Window.partitionBy("lab_site").orderBy("hour")
    backlog = hourly_deltas.select(
        "lab_site",
        "hour",
        F.sum("all").over(window).alias("open_tests"),
        F.sum("stat").over(window).alias("open_stat_tests"),
        times.hours_between(F.col("hour"), F.lead("hour").over(window))
        .cast("int")
        .alias("lasts"),
    )
    return repeat_rows(
        backlog.filter(F.col("open_tests") > 0), F.col("lasts"), "later"
    ).select(
        "lab_site",
        (F.col("hour") + times.hours(F.col("later"))).alias("hour_mark"),
        "open_tests",
        "open_stat_tests",
    )


def stay_summaries(
    facts: DataFrame, admissions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Summarize test counts, time to first result and results pending at discharge per admission.

    Pass `sample_from` as the source for hot key sampling if `facts` is expensive to compute.
    """
    discharged = F.col("discharged_at")
    was_pending = (F.col("collected_time") <= discharged) & (
        F.col("completed_time") > discharged
    )
    admission_facts = lookup(
        facts,
        admissions.select("admission_id", "discharged_at"),
        ["admission_id"],
        "inner",
        spread_by=["lab_result_id"],
        sample_from=sample_from,
    )
    admission_stats = admission_facts.groupBy("admission_id").agg(
        F.count("*").alias("tests"),
        F.count_distinct("test_type").alias("distinct_test_types"),
        F.min("completed_time").alias("first_result"),
        F.count_if(was_pending).alias("pending_at_discharge"),
    )
    minutes_to_first_result = times.minutes_between(
        F.col("admitted_at"), F.col("first_result")
    )
    return (
        admissions.join(admission_stats, "admission_id", "left")
        .fillna(0, ["tests", "distinct_test_types", "pending_at_discharge"])
        .select(
            "admission_id",
            "ward_id",
            "admission_type",
            "tests",
            "distinct_test_types",
            minutes_to_first_result.alias("minutes_to_first_result"),
            "pending_at_discharge",
        )
    )


def ward_load(
    facts: DataFrame, admissions: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Compute test count, occupancy and tests per stay for each ward and day with tests or stays.

    The report covers every result date in `facts`, so an occupied ward can have 0 tests.
    A stay is active from its admission date through its discharge date. Occupancy is a running
    sum of admission and discharge deltas, which avoids exploding stays into daily rows. Pass
    `sample_from` as the source for hot key sampling if `facts` is expensive to compute.
    """
    ward_admissions = admissions.filter(F.col("ward_id").isNotNull())
    tests = lookup(
        facts,
        ward_admissions.select("admission_id", "ward_id"),
        ["admission_id"],
        "inner",
        spread_by=["lab_result_id"],
        sample_from=sample_from,
    ).select("ward_id", "result_date", F.lit(1).alias("test"))

    admitted = F.col("admitted_at")
    discharged = F.col("discharged_at")
    stay_events = F.stack(
        F.lit(2),
        admitted.cast("date"),
        F.lit(1),
        discharged.cast("date") + 1,
        F.lit(-1),
    )
    occupancy_deltas = ward_admissions.filter(
        F.coalesce(discharged, admitted) >= admitted
    ).select("ward_id", stay_events.alias("result_date", "change"))
    # Safe to collect to the driver: there is at most one entry per calendar day.
    (dates_json,) = facts.agg(
        F.to_json(F.collect_set(F.unix_date("result_date")))
    ).first()
    date_spine = (
        ward_admissions.select("ward_id")
        .distinct()
        .withColumn("day", F.explode(F.from_json(F.lit(dates_json), "array<int>")))
        .select("ward_id", F.date_from_unix_date("day").alias("result_date"))
    )
    occupancy = F.sum(F.sum("change")).over(
        Window.partitionBy("ward_id").orderBy("result_date")
    )
    return (
        union_by_name(
            [tests, date_spine.withColumn("test", F.lit(0)), occupancy_deltas]
        )
        .filter(F.col("result_date").isNotNull())
        .groupBy("ward_id", "result_date")
        .agg(
            F.sum("test").alias("tests"), F.coalesce(occupancy, F.lit(0)).alias("stays")
        )
        .filter(F.col("tests") + F.col("stays") > 0)
        .withColumn("tests_per_stay", F.try_divide("tests", "stays"))
    )


def find_repeat_tests(facts: DataFrame) -> DataFrame:
    """Find tests collected within 24 hours of the patient's previous test of the same type."""
    tests = materialize(
        facts.dropna(subset=list(LAB_KEYS)).select(*LAB_KEYS, *LAB_TIMES)
    )
    window = SkewAwareWindow.of(
        tests, ["patient_id", "test_type"], ["collected_time", "lab_result_id"]
    )
    lagged = window.with_previous("previous", ["lab_result_id", *LAB_TIMES])
    current_ts = F.col("collected_time")
    previous_ts = F.col("previous.collected_time")
    return lagged.rows.filter(
        current_ts <= previous_ts + times.hours(REPEAT_WITHIN_HOURS)
    ).select(
        *LAB_KEYS,
        F.col("previous.lab_result_id").alias("previous_result_id"),
        times.hours_between(previous_ts, current_ts).alias("hours_between"),
        (F.col("previous.completed_time") > current_ts).alias("previous_was_pending"),
    )


def frequent_panels(silver: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find sets of tests that co-occur in at least two specimens and `min_percent` of the total.

    A specimen is identified by patient and collection time. Tests below the minimum support are
    filtered out before each specimen's tests are aggregated, which bounds the basket size.
    """
    specimen_key = ["patient_id", "collected_time"]
    orders = materialize(silver.select(*specimen_key, "test_type").dropna().distinct())
    specimen_count = orders.select(*specimen_key).distinct().count()
    min_count = max(2, math.ceil(specimen_count * min_percent / 100))
    # Safe to collect: at most 100 times the mean number of tests per specimen can qualify.
    frequent = (
        orders.groupBy("test_type")
        .count()
        .filter(F.col("count") >= min_count)
        .collect()
    )
    baskets = materialize(
        orders.filter(F.col("test_type").isin([row.test_type for row in frequent]))
        .groupBy(*specimen_key)
        .agg(F.collect_list("test_type").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        return create_small_dataframe(silver.sparkSession, [], _PANEL_SCHEMA)
    # minSupport is a fraction; subtract 0.5 so rounding error cannot raise the minimum count.
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets).freqItemsets
    )
    return itemsets.filter(F.size("items") > 1).select(
        F.array_join(F.sort_array("items"), " + ").alias("panel"),
        F.size("items").alias("panel_size"),
        F.col("freq").alias("specimens"),
        (F.col("freq") / specimen_count).alias("support"),
    )
