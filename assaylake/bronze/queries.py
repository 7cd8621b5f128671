"""Bronze ingestion queries that read from a data directory and write to the scratch directory."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.bronze.landing import land_new_files, upsert_files
from assaylake.operators.frames import union_by_name
from assaylake.schemas import (
    API_FEED_NAME,
    LAB_RAW_COLUMNS,
    LAB_FEED_NAME,
    LAB_REQUIRED,
    SOURCE_ORDER,
)
from assaylake.session import run_concurrently, scratch_folder
from assaylake.sources.deliveries import is_csv
from assaylake.sources.landed import LandedRecords
from assaylake.sources.tables import read_feed_deliveries, read_table

_LANDED_RECORDS = {LAB_FEED_NAME: "lab_feed", API_FEED_NAME: "drug_feed"}


def bronze_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest new files from both feeds and report which were uploaded or skipped."""
    deliveries = read_table(spark, data_dir, "file_drops")
    csv_deliveries = deliveries.filter(is_csv() & F.col("feed").isin(*_LANDED_RECORDS))
    feeds = [row.feed for row in csv_deliveries.select("feed").distinct().collect()]
    if not feeds:
        raise FileNotFoundError("No CSV file is offered for either feed")
    bronze_path = scratch_folder(spark, "bronze")

    def ingest_feed(feed: str) -> DataFrame:
        landed_df = read_table(spark, data_dir, _LANDED_RECORDS[feed])
        return land_new_files(deliveries, bronze_path, feed, landed_df)

    reports = run_concurrently(
        spark, {feed: functools.partial(ingest_feed, feed) for feed in feeds}
    )
    return union_by_name(reports.values())


def bronze_ingest_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze lab records after redelivered files replace their earlier versions."""
    target = scratch_folder(spark, "bronze")
    LandedRecords(spark, target).adopt(
        read_table(spark, data_dir, "lab_feed"), LAB_RAW_COLUMNS
    )
    bronze_df = upsert_files(
        read_feed_deliveries(spark, data_dir, LAB_FEED_NAME), target
    )
    return bronze_df.select(*SOURCE_ORDER, "drop_id", *LAB_REQUIRED)
