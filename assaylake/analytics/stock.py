"""Pharmacy inventory history. `reports` is the output of `silver.stock.get_valid_stock_reports`."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from assaylake.operators.dedup import keep_last
from assaylake.operators.frames import repeat_rows
from assaylake.silver.stock import REPORT_ORDER, STOCK_KEY, needs_reorder


def _latest_daily_reports(reports: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return the latest report per store, drug and `report_date`, and a date-ordered window.

    Deduplicating limits each window partition to one row per day, however often a store reports.
    """
    dated_reports = reports.withColumn("report_date", F.col("updated_at").cast("date"))
    daily_reports = keep_last(dated_reports, [*STOCK_KEY, "report_date"], REPORT_ORDER)
    return daily_reports, Window.partitionBy(*STOCK_KEY).orderBy("report_date")


def daily_stock(reports: DataFrame) -> DataFrame:
    """Forward-fill daily stock levels per store and drug, from the first report to the last."""
    day = F.col("report_date")
    daily_reports, date_window = _latest_daily_reports(reports)
    next_day = F.lead(day).over(date_window)
    intervals = daily_reports.withColumn(
        "days", F.coalesce(F.datediff(next_day, day), F.lit(1))
    )
    return repeat_rows(intervals, F.col("days"), "days_since_report").select(
        *STOCK_KEY,
        F.date_add(day, "days_since_report").alias("stock_date"),
        "quantity",
        "reorder_level",
        "days_since_report",
        needs_reorder().alias("needs_reorder"),
    )


def low_stock_episodes(reports: DataFrame) -> DataFrame:
    """Find runs of days with closing stock at or below the reorder level, per store and drug.

    `restocked_on` and `days_low` are null for ongoing episodes.
    """
    daily_reports, date_window = _latest_daily_reports(reports)
    with_episode_keys = daily_reports.withColumns(
        {
            "healthy_days": F.count_if(~needs_reorder()).over(date_window),
            "next_date": F.lead("report_date").over(date_window),
        }
    )
    return (
        with_episode_keys.filter(needs_reorder())
        .groupBy(*STOCK_KEY, "healthy_days")
        .agg(
            F.min("report_date").alias("low_since"),
            F.max_by("next_date", "report_date").alias("restocked_on"),
            F.min("quantity").alias("lowest_quantity"),
        )
        .withColumn("days_low", F.datediff("restocked_on", "low_since"))
        .drop("healthy_days")
    )
