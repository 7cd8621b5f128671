"""End-to-end pipelines that read tables from a data directory and write to a scratch lakehouse."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.gold.layer import build_gold
from assaylake.operators.addresses import with_row_addresses
from assaylake.plans import refresh
from assaylake.plans.publish import profile_exports, publish_lakehouse
from assaylake.schemas import (
    API_FEED_NAME,
    LAB_RAW_COLUMNS,
    LAB_FEED_NAME,
    STOCK_RAW_COLUMNS,
)
from assaylake.session import scratch_folder
from assaylake.silver.lab import clean_lab
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_feed_deliveries, read_table


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with quarantine; return table row counts and the quality gate result."""
    root = scratch_folder(spark, "lakehouse")
    feed = read_table(spark, data_dir, "lab_feed")
    LandedRecords(spark, f"{root}/{refresh.BRONZE}").adopt(feed, LAB_RAW_COLUMNS)
    deliveries = read_feed_deliveries(spark, data_dir, LAB_FEED_NAME)
    return refresh.refresh_lakehouse(deliveries, root, quarantine=True).report


def lakehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive and then the feed, and return column profiles of the final exports."""
    root = scratch_folder(spark, "lakehouse")
    output_dir = scratch_folder(spark, "published")
    archive, feed = (
        read_table(spark, data_dir, name) for name in ("lab_archive", "lab_feed")
    )
    for df in (archive, clean_lab(with_row_addresses(feed))):
        silver = StoredTable(spark, f"{root}/{refresh.SILVER}").overwrite(df)
        build_gold(with_row_addresses(silver), f"{root}/{refresh.GOLD}")
        exports = publish_lakehouse(spark, root, output_dir)
    return profile_exports(spark, exports)


def silver_refresh_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Silver refresh with the strict quality gate and return the status of each stage."""
    lab_feed, api_feed = (
        read_table(spark, data_dir, name) for name in ("lab_feed", "drug_feed")
    )
    return refresh.refresh_silver(
        lab_feed, api_feed, scratch_folder(spark, "lakehouse")
    ).report
