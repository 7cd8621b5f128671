"""Turnaround time reports. `facts` is the output of `gold.fact.get_latest_valid_results`."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions import times, turnaround
from assaylake.operators.dedup import top_per_key
from assaylake.operators.quantiles import nearest_rank, percentiles, values_at_ranks
from assaylake.operators.skew import lookup
from assaylake.schemas import SOURCE_ORDER
from assaylake.session import materialize

_RESULT_KEY = ["lab_result_id"]

# Each cube task holds up to eight subtotals in memory per patient-level cell.
CUBE_CELLS_PER_TASK = 125_000


def _with_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("month_start", times.month_start(F.col("result_date")))


def _micros_to_minutes(name: str) -> Column:
    return F.col(name) / times.MICROS_PER_MINUTE


def with_targets(
    facts: DataFrame, catalog: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add `target_minutes` from the catalog, dropping facts with no turnaround target."""
    targets = catalog.select("test_type", "target_minutes").dropna()
    return lookup(
        facts,
        targets,
        ["test_type"],
        "inner",
        spread_by=_RESULT_KEY,
        sample_from=sample_from,
    )


def monthly_percentiles(facts: DataFrame) -> DataFrame:
    """Compute exact p50, p90, p99 and maximum turnaround per test type and month."""
    keys = ["test_type", "month_start"]
    measures = {
        "p50_minutes": 0.5,
        "p90_minutes": 0.9,
        "p99_minutes": 0.99,
        "max_minutes": 1.0,
    }
    return percentiles(_with_month(facts), keys, turnaround.micros(), measures).select(
        *keys,
        F.col("size").alias("tests"),
        *(_micros_to_minutes(name).alias(name) for name in measures),
    )


def breaches_by_ward(
    facts: DataFrame,
    catalog: DataFrame,
    admissions: DataFrame,
    wards: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Compute the target breach rate and average excess minutes per ward, priority and month.

    Results with no matching admission or ward are grouped under a null ward. Pass `sample_from`
    as the source for hot key sampling if `facts` is expensive to compute.
    """
    eligible = with_targets(_with_month(facts), catalog, sample_from)
    stays = admissions.select("admission_id", F.col("ward_id").alias("stay_ward"))
    joined = lookup(
        eligible,
        stays,
        ["admission_id"],
        spread_by=_RESULT_KEY,
        sample_from=sample_from,
    )
    excess = F.when(
        turnaround.misses_target(), turnaround.minutes() - F.col("target_minutes")
    )
    totals = joined.groupBy("stay_ward", "priority", "month_start").agg(
        F.count("*").alias("tests"),
        F.count(excess).alias("breaches"),
        F.sum(excess).alias("excess"),
    )
    return (
        totals.join(wards, F.col("stay_ward") == F.col("ward_id"), "left")
        .groupBy("ward_id", "priority", "month_start", "ward_name", "specialty")
        .agg(
            F.sum("tests").alias("tests"),
            F.sum("breaches").alias("breaches"),
            (F.sum("breaches") / F.sum("tests")).alias("breach_rate"),
            F.try_divide(F.sum("excess"), F.sum("breaches")).alias(
                "avg_excess_minutes"
            ),
        )
    )


def _repartition_by_patient(cells: DataFrame) -> DataFrame:
    num_partitions = math.ceil(cells.count() / CUBE_CELLS_PER_TASK)
    if num_partitions <= 1:
        return cells.repartition("patient_id")
    parallelism = cells.sparkSession.sparkContext.defaultParallelism
    return cells.repartition(max(parallelism, num_partitions), "patient_id")


def star_cube(facts: DataFrame, dates: DataFrame, tests: DataFrame) -> DataFrame:
    """Build a turnaround cube over month, weekend flag and test type. Null keys mark subtotals.

    `dates` and `tests` are the stored warehouse date and Gold test type dimensions. The patient
    dimension adds no attributes and covers every patient in `facts`, so it is not joined.

    `cube` with a distinct count would shuffle every row eight times. Instead, the pre-aggregated
    cells are repartitioned by patient once, then expanded and aggregated within each partition.
    Spark would size those partitions by input bytes, ignoring the expansion, so the partition
    count is derived from the number of cells.
    """
    dimensions = ["month_start", "is_weekend", "test_type"]
    calendar = _with_month(
        dates.select(F.col("full_date").alias("result_date"), "is_weekend")
    )
    valid_facts = facts.dropna(subset=["result_date", "patient_id", "test_type"])
    minutes = F.col("turnaround_minutes")
    aggs = [
        F.sum("tests").alias("tests"),
        F.sum("sum").alias("sum"),
        F.max("max").alias("max"),
    ]
    grouping_columns = {
        dimension: F.when(F.getbit("level", F.lit(bit)) == 0, F.col(dimension))
        for bit, dimension in enumerate(dimensions)
    }
    cells = materialize(
        lookup(valid_facts, calendar, ["result_date"], "inner", spread_by=_RESULT_KEY)
        .withColumns({"tests": F.lit(1), "sum": minutes, "max": minutes})
        .groupBy("patient_id", *dimensions)
        .agg(*aggs)
    )
    cube = (
        _repartition_by_patient(cells)
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(dimensions) - 1)))
        )
        .withColumns(grouping_columns)
        .groupBy("patient_id", *dimensions)
        .agg(*aggs)
        .groupBy(*dimensions)
        .agg(*aggs, F.count("*").alias("unique_patients"))
    )
    return cube.join(tests, "test_type", "left").select(
        *dimensions,
        "test_type_key",
        "tests",
        "unique_patients",
        (F.col("sum") / F.col("tests")).alias("avg_turnaround_minutes"),
        F.col("max").alias("max_turnaround_minutes"),
    )


def rolling_week(facts: DataFrame) -> DataFrame:
    """Compute daily turnaround per site with trailing-week and prior-week averages.

    Facts are pre-aggregated to one row per site and day before the windows are applied.
    """
    daily_totals = (
        facts.filter(F.col("result_date").isNotNull())
        .groupBy("lab_site", "result_date")
        .agg(F.count("*").alias("tests"), F.sum("turnaround_minutes").alias("total"))
        .withColumn("day", F.unix_date("result_date"))
    )
    date_window = Window.partitionBy("lab_site").orderBy("day")
    week = date_window.rangeBetween(-6, 0)
    prior = date_window.rangeBetween(-13, -7)
    return daily_totals.select(
        "lab_site",
        "result_date",
        "tests",
        (F.col("total") / F.col("tests")).alias("avg_minutes"),
        F.sum("tests").over(week).alias("week_tests"),
        (F.sum("total").over(week) / F.sum("tests").over(week)).alias(
            "week_avg_minutes"
        ),
        (F.sum("total").over(prior) / F.sum("tests").over(prior)).alias(
            "prior_week_avg_minutes"
        ),
    )


def hour_heatmap(facts: DataFrame) -> DataFrame:
    """Count total and slow tests per site, weekday and hour of collection.

    A test is slow if its turnaround exceeds the median for its type across all sites. This avoids
    penalizing sites that run inherently slow test types.
    """
    keys = ["lab_site", "day_of_week", "hour_of_day"]
    durations = materialize(
        facts.filter(F.col("test_type").isNotNull()).select(
            "test_type",
            "lab_site",
            times.iso_weekday(F.col("collected_time")).alias("day_of_week"),
            F.hour("collected_time").alias("hour_of_day"),
            turnaround.micros().alias("micros"),
        )
    )
    medians = values_at_ranks(
        durations, ["test_type"], F.col("micros"), {"median": nearest_rank(0.5)}
    )
    counts = (
        lookup(
            durations,
            materialize(medians),
            ["test_type"],
            "inner",
            spread_by=[*keys, "micros"],
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("tests"),
            F.count_if(F.col("micros") > F.col("median")).alias("slow_tests"),
        )
    )
    site_total = F.sum("tests").over(Window.partitionBy("lab_site"))
    return counts.withColumn("site_share", F.col("tests") / site_total)


def slowest(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest results per site, priority and month."""
    keys = ["lab_site", "priority", "month_start"]
    order_by = [turnaround.micros().desc(), *SOURCE_ORDER]
    return top_per_key(_with_month(facts), keys, order_by, top_n, "position").select(
        *keys,
        "position",
        "lab_result_id",
        "patient_id",
        "test_type",
        "turnaround_minutes",
    )


def find_outliers(facts: DataFrame) -> DataFrame:
    """Find results above Tukey's outer fence (Q3 + 3 * IQR) for their test type and priority."""
    keys = ["test_type", "priority"]
    output_columns = ["lab_result_id", *keys, "lab_site"]
    durations = materialize(
        facts.select(*output_columns, turnaround.micros().alias("micros"))
    )
    ranks = {"q1": nearest_rank(0.25), "q3": nearest_rank(0.75)}
    upper_fence = F.col("q3") + 3 * (F.col("q3") - F.col("q1"))
    quartiles = values_at_ranks(durations, keys, F.col("micros"), ranks)
    fences = materialize(quartiles.select(*keys, upper_fence.alias("fence")))
    return (
        lookup(durations, fences, keys, "inner", spread_by=_RESULT_KEY, null_safe=True)
        .filter(F.col("micros") > F.col("fence"))
        .select(
            *output_columns,
            _micros_to_minutes("micros").alias("turnaround_minutes"),
            _micros_to_minutes("fence").alias("fence_minutes"),
        )
    )
