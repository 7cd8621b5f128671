"""Entry points that run the dashboard reports against the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from assaylake.analytics import (
    completion,
    estimates,
    patients,
    stock,
    turnaround,
    workload,
)
from assaylake.gold.dimensions import date_dimension, lab_test_dimension
from assaylake.gold.fact import archive_facts, get_latest_valid_results
from assaylake.operators.sampling import stratified_sample
from assaylake.session import materialize, run_concurrently
from assaylake.silver.lab import coerce_lab
from assaylake.silver.stock import get_valid_stock_reports
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table
from assaylake.warehouse.star import conform_dates

AUDIT_ONE_IN = 50
ARCHIVE_END = datetime.datetime(2025, 2, 1)


def turnaround_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact turnaround percentiles per test type and month."""
    return turnaround.monthly_percentiles(archive_facts(spark, data_dir))


def turnaround_completion_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate completion rates at each turnaround threshold, accounting for pending results."""
    return completion.completion_curve(
        read_table(spark, data_dir, "lab_archive"), ARCHIVE_END
    )


def turnaround_target_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize turnaround target breaches per ward, priority and month."""
    silver, catalog, admissions, wards = (
        read_table(spark, data_dir, name)
        for name in ("lab_archive", "test_catalog", "admissions", "wards")
    )
    return turnaround.breaches_by_ward(
        get_latest_valid_results(silver), catalog, admissions, wards, silver
    )


def turnaround_star_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard cube over month, weekend flag and test type."""
    silver = read_table(spark, data_dir, "lab_archive")
    dimensions = {
        "dates": lambda: materialize(conform_dates(date_dimension(silver))),
        "tests": lambda: lab_test_dimension(silver),
    }
    return turnaround.star_cube(
        get_latest_valid_results(silver), **run_concurrently(spark, dimensions)
    )


def turnaround_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily turnaround per site with trailing-week and prior-week averages."""
    return turnaround.rolling_week(archive_facts(spark, data_dir))


def turnaround_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and slow tests per site, weekday and hour."""
    return turnaround.hour_heatmap(archive_facts(spark, data_dir))


def slowest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest results per site, priority and month."""
    return turnaround.slowest(archive_facts(spark, data_dir))


def turnaround_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results whose turnaround is a high outlier for their test type and priority."""
    return turnaround.find_outliers(archive_facts(spark, data_dir))


def lab_backlog_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open tests per site at each hour boundary."""
    return workload.hourly_backlog(archive_facts(spark, data_dir))


def admission_lab_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lab activity per hospital admission."""
    silver = read_table(spark, data_dir, "lab_archive")
    admissions = read_table(spark, data_dir, "admissions")
    return workload.stay_summaries(get_latest_valid_results(silver), admissions, silver)


def ward_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ward's daily test volume with its occupancy."""
    silver = read_table(spark, data_dir, "lab_archive")
    admissions = read_table(spark, data_dir, "admissions")
    return workload.ward_load(get_latest_valid_results(silver), admissions, silver)


def repeat_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests repeated for the same patient within 24 hours."""
    return workload.find_repeat_tests(archive_facts(spark, data_dir))


def frequent_test_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tests that are frequently ordered on the same specimen."""
    return workload.frequent_panels(read_table(spark, data_dir, "lab_archive"))


def patient_latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest value per test, with a normal-range flag."""
    catalog = read_table(spark, data_dir, "test_catalog")
    return patients.latest_values(archive_facts(spark, data_dir), catalog)


def drug_stock_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily drug inventory for each store."""
    return stock.daily_stock(
        get_valid_stock_reports(read_table(spark, data_dir, "drug_feed"))
    )


def reorder_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-stock periods per store and drug, with the time taken to restock."""
    return stock.low_stock_episodes(
        get_valid_stock_reports(read_table(spark, data_dir, "drug_feed"))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1-in-50 sample of results, stratified by site, for manual audit."""
    output_columns = [
        "lab_result_id",
        "lab_site",
        "test_type",
        "collected_time",
        "completed_time",
    ]
    facts = materialize(archive_facts(spark, data_dir).select(*output_columns))
    return stratified_sample(facts, ["lab_site"], ["lab_result_id"], AUDIT_ONE_IN)


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per site and month from stored daily sketches."""
    sketches = estimates.patient_sketches(
        coerce_lab(read_table(spark, data_dir, "lab_feed"))
    )
    stored_sketches = StoredTable.scratch(spark, "patient-sketches").overwrite(sketches)
    return estimates.estimate_monthly_patients(stored_sketches)


def approx_turnaround_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate turnaround percentiles per site and priority from the raw feed."""
    return estimates.estimate_turnaround_quantiles(
        coerce_lab(read_table(spark, data_dir, "lab_feed"))
    )


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter patient IDs in the feed, such as placeholder and control IDs."""
    return estimates.estimate_frequent_patients(
        coerce_lab(read_table(spark, data_dir, "lab_feed"))
    )
