"""Streaming jobs that maintain the Bronze, Silver, fact and drug inventory tables."""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.gold import incremental
from assaylake.operators.dedup import keep_first, keep_last
from assaylake.schemas import ARRIVAL_ORDER, LAB_RAW_COLUMNS, LAB_FEED_NAME
from assaylake.silver.lab import get_valid_lab_rows
from assaylake.silver.stock import (
    REPORT_ORDER,
    STOCK_KEY,
    needs_reorder,
    get_valid_stock_reports,
)
from assaylake.sources.deliveries import is_csv
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import CommitMarkers, StoredTable
from assaylake.streaming.job import StreamJob


def land_files(deliveries: DataFrame, target: str) -> StreamJob:
    """Ingest the earliest delivery of each lab file name into the Bronze table at `target`.

    Deliveries are ranked by delivery time and ID, even if the stream reads them out of order.
    """
    bronze_table = LandedRecords(deliveries.sparkSession, target)
    return StreamJob(
        deliveries.filter(is_csv(LAB_FEED_NAME)),
        store=lambda batch_df, _: bronze_table.land(
            batch_df, LAB_RAW_COLUMNS, keep_first, displaces=operator.lt
        ),
    )


def first_arrivals(feed: DataFrame, target: str) -> StreamJob:
    """Write the first valid record to arrive for each result to the Silver table at `target`.

    A backlog may not be stored in arrival order. A row that arrived before the existing one but is
    read in a later batch therefore replaces it, so the output does not depend on batch size.
    """
    silver_table = StoredTable(feed.sparkSession, target)
    keys = ["lab_result_id"]
    arrival_order = F.struct(*ARRIVAL_ORDER)

    def write_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        if not silver_table.exists():
            silver_table.append(batch_df, marks)
            return
        existing_df = silver_table.matching(batch_df.select(*keys)).select(
            *keys, arrival_order.alias("held")
        )
        changes_df = batch_df.join(existing_df, keys, "left").filter(
            F.isnull("held") | (arrival_order < F.col("held"))
        )
        silver_table.replace(
            changes_df.filter(F.isnotnull("held")).select(*keys),
            changes_df.drop("held"),
            marks,
        )

    return StreamJob(
        get_valid_lab_rows(feed),
        write_batch,
        reduce=lambda batch_df: keep_first(batch_df, keys, ARRIVAL_ORDER),
    )


def upsert_fact(feed: DataFrame, target: str) -> StreamJob:
    """Upsert the feed into the fact table at `target`. An older version never replaces a newer one."""
    fact_table = StoredTable(feed.sparkSession, target)
    return StreamJob(
        incremental.fact_versions(get_valid_lab_rows(feed), incremental.FEED),
        store=lambda batch_df, marks: incremental.merge_facts(
            fact_table, batch_df, marks
        ),
        reduce=incremental.winning_versions,
    )


def upsert_inventory(feed: DataFrame, target: str) -> StreamJob:
    """Upsert the latest report per store and drug into `target`, with reorder and expiry flags."""
    inventory_table = StoredTable(feed.sparkSession, target)
    is_expired = F.col("expiry_date") < F.col("updated_at").cast("date")
    reports_df = get_valid_stock_reports(feed).select(
        *STOCK_KEY,
        "quantity",
        "reorder_level",
        "expiry_date",
        *REPORT_ORDER,
        needs_reorder().alias("needs_reorder"),
        F.coalesce(is_expired, F.lit(False)).alias("expired"),
    )

    def get_latest_reports(df: DataFrame) -> DataFrame:
        return keep_last(df, STOCK_KEY, REPORT_ORDER)

    return StreamJob(
        reports_df,
        store=lambda batch_df, marks: inventory_table.upsert(
            batch_df, STOCK_KEY, get_latest_reports, marks
        ),
        reduce=get_latest_reports,
    )
