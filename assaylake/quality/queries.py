"""Entry points that run the quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.gold.fact import archive_facts
from assaylake.quality import drift, feed, files, gate, lineage, mismatches
from assaylake.schemas import LAB_FEED_NAME
from assaylake.silver.lab import clean_lab, coerce_lab
from assaylake.sources.deliveries import CsvFiles, is_csv
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four quality gate checks on the stored Silver table."""
    return gate.gate_report(read_table(spark, data_dir, "lab_archive"))


def time_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered rows whose completion time precedes their collection time."""
    return gate.completed_before_collection(
        coerce_lab(read_table(spark, data_dir, "lab_feed"))
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column and record counts and the first failed check for each delivered lab file."""
    deliveries_df = read_table(spark, data_dir, "file_drops").filter(
        is_csv(LAB_FEED_NAME)
    )
    return files.check_headers(CsvFiles.of(deliveries_df))


def duplicate_file_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each CSV delivery as resent, changed, renamed or new."""
    return files.classify_redeliveries(read_table(spark, data_dir, "file_drops"))


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze rows Silver rejects, with reasons; the stored table also has the raw values."""
    rejected_df = lineage.find_dropped_rows(read_table(spark, data_dir, "lab_feed"))
    return (
        StoredTable.scratch(spark, "silver-rejects").overwrite(rejected_df).drop("raw")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file's row counts across Bronze, Silver and the fact table."""
    return lineage.reconcile_layers(read_table(spark, data_dir, "lab_feed"))


def result_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pending, final and corrected version of each result."""
    return lineage.build_version_history(read_table(spark, data_dir, "lab_feed"))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and distinct values per raw lab column and ingestion month."""
    return feed.profile_columns(read_table(spark, data_dir, "lab_feed"))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from result completion to Bronze ingestion, per lab site and week."""
    return feed.lag_by_week(clean_lab(read_table(spark, data_dir, "lab_feed")))


def delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over 36 hours between a lab site's deliveries."""
    return feed.find_delivery_gaps(coerce_lab(read_table(spark, data_dir, "lab_feed")))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver results whose patient, admission or test does not match the source database."""
    raw_df, patients_df, admissions_df, catalog_df = (
        read_table(spark, data_dir, name)
        for name in ("lab_feed", "patients", "admissions", "test_catalog")
    )
    return mismatches.find_orphans(
        clean_lab(raw_df), patients_df, admissions_df, catalog_df, coerce_lab(raw_df)
    )


def unit_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units that differ from the catalog unit, per site and test."""
    silver_df = clean_lab(read_table(spark, data_dir, "lab_feed"))
    return mismatches.find_unit_mismatches(
        silver_df, read_table(spark, data_dir, "test_catalog")
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's distinct column sets, with first and last seen times."""
    return files.summarize_column_sets(read_table(spark, data_dir, "file_drops"))


def correction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correction rate of completed results per site and month."""
    return lineage.corrections_by_month(read_table(spark, data_dir, "lab_feed"))


def delay_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the latency from collection to Bronze into lab turnaround and delivery time."""
    return feed.delay_by_stage(clean_lab(read_table(spark, data_dir, "lab_feed")))


def result_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each site's monthly test values against the test's historical baseline."""
    silver_df = clean_lab(read_table(spark, data_dir, "lab_feed"))
    return drift.compute_value_drift(silver_df, archive_facts(spark, data_dir))
