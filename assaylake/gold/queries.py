"""Gold jobs that read tables from a data directory and write to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.gold import incremental, summaries
from assaylake.gold.dimensions import build_dimension
from assaylake.gold.fact import FACT_COLUMNS, LOOKUP_KEYS, build_fact
from assaylake.gold.layer import build_gold
from assaylake.operators.addresses import with_row_addresses
from assaylake.operators.clustering import get_key_position_ranges
from assaylake.operators.frames import union_labelled
from assaylake.session import scratch_folder
from assaylake.silver.lab import clean_lab, get_valid_lab_rows
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table

_SUMMARY_MEASURES = (
    "total_tests",
    "unique_patients",
    "distinct_test_types",
    "first_test_date",
    "last_test_date",
    "avg_result_value",
    "min_result_value",
    "max_result_value",
    "avg_turnaround_minutes",
)


def fact_lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the turnaround fact table."""
    table = StoredTable.scratch(spark, "fact")
    build_fact(read_table(spark, data_dir, "lab_archive"), table.path)
    return table.read()


def fact_clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table clustered by date and test type, and return each key's row range."""
    table = StoredTable.scratch(spark, "fact")
    build_fact(read_table(spark, data_dir, "lab_archive"), table.path, ordered=True)
    return get_key_position_ranges(table.read(), LOOKUP_KEYS)


def fact_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the fact table in monthly batches and return the result."""
    table = StoredTable.scratch(spark, "fact")
    incremental.initialize_fact(
        with_row_addresses(read_table(spark, data_dir, "lab_archive")), table.path
    )
    incremental.merge_feed_by_month(read_table(spark, data_dir, "lab_feed"), table.path)
    return table.read().select(*FACT_COLUMNS, "origin")


def _build_scratch_dimension(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    silver = read_table(spark, data_dir, "lab_archive")
    return build_dimension(name, silver, scratch_folder(spark, name))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the date dimension table."""
    return _build_scratch_dimension(spark, data_dir, "dim_date")


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the patient dimension table."""
    return _build_scratch_dimension(spark, data_dir, "dim_patient")


def dim_test_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the test type dimension table."""
    return _build_scratch_dimension(spark, data_dir, "dim_test_type")


def gold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three summary tables from the Silver archive and return their union."""
    silver = read_table(spark, data_dir, "lab_archive")
    summary_dfs = build_gold(
        silver, scratch_folder(spark, "gold"), list(summaries.SUMMARIES)
    )
    keyed_dfs = {
        name.removesuffix("_summary"): df.withColumn("group_key", df[0].cast("string"))
        for name, df in summary_dfs.items()
    }
    return union_labelled(keyed_dfs, "summary").select(
        "summary", "group_key", *_SUMMARY_MEASURES
    )


def _build_feed_summary(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    feed = read_table(spark, data_dir, "lab_feed")
    summary = summaries.SUMMARIES[name](clean_lab(feed))
    return summaries.write_summary(
        summary, scratch_folder(spark, name), get_valid_lab_rows(feed)
    )


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and aggregate volume, patients, values and turnaround by day."""
    return _build_feed_summary(spark, data_dir, "daily_summary")


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and aggregate test counts, date ranges and averages by patient."""
    return _build_feed_summary(spark, data_dir, "patient_summary")


def test_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed and aggregate volume, patients, values and turnaround by test type."""
    return _build_feed_summary(spark, data_dir, "test_type_summary")


def daily_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dates with new or late-arriving results and return the daily summary."""
    history_df = read_table(spark, data_dir, "lab_archive")
    table = StoredTable.scratch(spark, "daily_summary")
    incoming_df = clean_lab(read_table(spark, data_dir, "lab_feed"))
    affected_dates = summaries.refresh_daily_summary(
        history_df, incoming_df, table.path
    )
    return (
        table.read()
        .join(affected_dates, "result_date", "left")
        .fillna({"state": "untouched"})
    )
