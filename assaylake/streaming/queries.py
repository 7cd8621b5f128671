"""Queries that run each streaming job over all available input in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from assaylake import schemas
from assaylake.session import scratch_folder
from assaylake.sources.folders import read_dataset
from assaylake.sources.tables import read_table, stream_table
from assaylake.streaming import emergency, layers, monitors
from assaylake.streaming.job import StreamJob


def _stream_lab_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "lab_feed", schemas.LAB_FEED_SCHEMA)


def _run_stream_and_read(
    spark: SparkSession, build_job: Callable[[str], StreamJob]
) -> DataFrame:
    scratch_dir = scratch_folder(spark, "stream")
    build_job(f"{scratch_dir}/table").catch_up(f"{scratch_dir}/checkpoint")
    return read_dataset(spark, f"{scratch_dir}/table")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze table after ingesting each delivered lab file name once."""
    deliveries_df = stream_table(
        spark, data_dir, "file_drops", schemas.DELIVERIES_SCHEMA
    )
    bronze_df = _run_stream_and_read(
        spark, lambda target: layers.land_files(deliveries_df, target)
    )
    return bronze_df.withColumnsRenamed(
        {"src_file": "file_name", "src_row": "record_no"}
    ).select("file_name", "record_no", "drop_id", "landed_at", *schemas.LAB_REQUIRED)


def stream_silver_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table with the first valid record to arrive for each result."""
    feed_df = _stream_lab_feed(spark, data_dir)
    silver_df = _run_stream_and_read(
        spark, lambda target: layers.first_arrivals(feed_df, target)
    )
    return silver_df.select(*schemas.SILVER_COLUMNS, *schemas.SOURCE_ORDER, "landed_at")


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the turnaround fact table after upserting the lab feed."""
    feed_df = _stream_lab_feed(spark, data_dir)
    fact_df = _run_stream_and_read(
        spark, lambda target: layers.upsert_fact(feed_df, target)
    )
    return fact_df.drop("origin", *schemas.SOURCE_ORDER)


def stream_drug_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current drug inventory per store, with reorder and expiry flags."""
    feed_df = stream_table(spark, data_dir, "drug_feed", schemas.STOCK_FEED_SCHEMA)
    inventory_df = _run_stream_and_read(
        spark, lambda target: layers.upsert_inventory(feed_df, target)
    )
    return inventory_df.drop(*schemas.SOURCE_ORDER)


def stream_hourly_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completion counts and turnaround metrics per site and hour."""
    feed_df = _stream_lab_feed(spark, data_dir)
    hourly_df = _run_stream_and_read(
        spark, lambda target: monitors.hourly_turnaround(feed_df, target)
    )
    return hourly_df.drop("total_minutes")


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and quality check failure counts per file and sending site."""
    feed_df = _stream_lab_feed(spark, data_dir)
    accepted_path = scratch_folder(spark, "accepted")
    quarantine_path = scratch_folder(spark, "quarantine")
    return _run_stream_and_read(
        spark,
        lambda target: monitors.check_rows(
            feed_df, target, accepted_path, quarantine_path
        ),
    )


def stream_pending_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results reported as pending, with their status: open, overdue or resolved."""
    feed_df = _stream_lab_feed(spark, data_dir)
    return _run_stream_and_read(
        spark, lambda target: monitors.track_pending(feed_df, target)
    )


def stream_target_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per urgent or stat result that missed its turnaround target."""
    feed_df = _stream_lab_feed(spark, data_dir)
    catalog_df = read_table(spark, data_dir, "test_catalog")
    return _run_stream_and_read(
        spark, lambda target: monitors.alert_on_breaches(feed_df, catalog_df, target)
    )


def stream_emergency_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results completed within 24 hours of an emergency admission."""
    feed_df = _stream_lab_feed(spark, data_dir)
    admissions_df = stream_table(
        spark, data_dir, "admissions", schemas.ADMISSIONS_SCHEMA
    )
    return _run_stream_and_read(
        spark,
        lambda target: emergency.first_day_results(feed_df, admissions_df, target),
    )
