"""The lab turnaround fact table, with one row per result."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import turnaround
from assaylake.operators.clustering import cluster_by_keys
from assaylake.operators.dedup import keep_last
from assaylake.schemas import SILVER_COLUMNS, require_columns
from assaylake.silver.lab import VERSION_ORDER
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table

log = logging.getLogger(__name__)

FACT_COLUMNS = (
    "lab_result_id",
    "patient_id",
    "admission_id",
    "test_type",
    "result_date",
    "collected_time",
    "completed_time",
    "turnaround_minutes",
    "turnaround_hours",
)

# Fact table columns that dashboards filter on.
LOOKUP_KEYS = ("result_date", "test_type")


def with_turnaround(df: DataFrame) -> DataFrame:
    """Add turnaround columns in fractional minutes and hours."""
    with_minutes_df = df.withColumn("turnaround_minutes", turnaround.minutes())
    return with_minutes_df.withColumn(
        "turnaround_hours", F.col("turnaround_minutes") / 60
    )


def get_latest_valid_results(silver: DataFrame) -> DataFrame:
    """Return each result's latest version with a valid turnaround, keeping all Silver columns.

    Invalid rows are filtered out before deduplication, so an invalid correction never supersedes
    a valid earlier version.
    """
    valid_df = silver.filter(turnaround.is_valid())
    return with_turnaround(keep_last(valid_df, ["lab_result_id"], VERSION_ORDER))


def archive_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid results from the Silver archive in `data_dir`."""
    return get_latest_valid_results(read_table(spark, data_dir, "lab_archive"))


def turnaround_fact(silver: DataFrame) -> DataFrame:
    """Return the latest valid results in the Gold fact table schema."""
    require_columns(silver.columns, SILVER_COLUMNS)
    return get_latest_valid_results(silver).select(*FACT_COLUMNS)


def build_fact(silver: DataFrame, target: str, ordered: bool = False) -> int:
    """Overwrite the fact table at `target` and return the number of rows written.

    Setting `ordered` clusters the rows by date and test type. This costs a second shuffle but
    lets lookups on those columns skip most files.
    """
    fact_df = turnaround_fact(silver)
    if ordered:
        fact_df = cluster_by_keys(fact_df, LOOKUP_KEYS, split_by=["lab_result_id"])
    row_count = StoredTable(silver.sparkSession, target).overwrite(fact_df).count()
    log.info("Wrote %d facts to %s", row_count, target)
    return row_count
