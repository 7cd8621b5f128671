"""Streaming metrics and alerts for the lab feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.analytics.turnaround import with_targets
from assaylake.functions import times, turnaround
from assaylake.quality.gate import is_missing_patient_id
from assaylake.schemas import LAB_TIMES
from assaylake.session import run_concurrently
from assaylake.silver.lab import coerce_lab, filter_valid_times
from assaylake.sources.stored import CommitMarkers, StoredTable
from assaylake.streaming.job import StreamJob, deduplicate_stream

OVERDUE_AFTER_HOURS = 72
ALERTED_PRIORITIES = ("stat", "urgent")

_FEED_CLOCK_KEY = "latest landing"


def hourly_turnaround(feed: DataFrame, target: str) -> StreamJob:
    """Maintain completion counts and turnaround metrics per site and completion hour at `target`.

    Redelivered completions are deduplicated, and late arrivals count toward their completion hour.
    """
    hourly_table = StoredTable(feed.sparkSession, target)
    keys = ["lab_site", "window_start"]
    valid_df = filter_valid_times(
        coerce_lab(feed).filter(F.col("lab_result_id").isNotNull())
    )
    completions_df = deduplicate_stream(
        valid_df, ["lab_result_id", "lab_site", *LAB_TIMES]
    ).select(
        "lab_site",
        times.hour_floor(F.col("completed_time")).alias("window_start"),
        F.lit(1).alias("completions"),
        turnaround.minutes().alias("total_minutes"),
        turnaround.minutes().alias("max_turnaround_minutes"),
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("completions").alias("completions"),
            (F.sum("total_minutes") / F.sum("completions")).alias(
                "avg_turnaround_minutes"
            ),
            F.max("max_turnaround_minutes").alias("max_turnaround_minutes"),
            F.sum("total_minutes").alias("total_minutes"),
        )

    return StreamJob(
        completions_df,
        lambda df, marks: hourly_table.upsert(df, keys, aggregate_metrics, marks),
        aggregate_metrics,
    )


def check_rows(
    feed: DataFrame, target: str, accepted: str, quarantine: str
) -> StreamJob:
    """Route rows that fail the row-level quality checks to `quarantine` and the rest to `accepted`.

    The table at `target` accumulates counts per file and site, even when a file spans batches.
    """
    spark = feed.sparkSession
    keys = ["src_file", "lab_site"]
    is_invalid = is_missing_patient_id() | turnaround.is_negative()
    count_exprs = {
        "row_count": F.count("*"),
        "missing_patient_rows": F.count_if(is_missing_patient_id()),
        "time_order_rows": F.count_if(turnaround.is_negative()),
        "quarantined_rows": F.count_if(is_invalid),
    }

    def with_passed_flag(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("passed", F.col("quarantined_rows") == 0)

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
        return with_passed_flag(counts_df.groupBy(*keys).agg(*sum_exprs))

    def write_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        counts_df = batch_df.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
        write_tasks = {
            accepted: lambda: StoredTable(spark, accepted).append(
                batch_df.filter(~is_invalid), marks
            ),
            quarantine: lambda: StoredTable(spark, quarantine).append(
                batch_df.filter(is_invalid), marks
            ),
            target: lambda: StoredTable(spark, target).upsert(
                with_passed_flag(counts_df), keys, aggregate_counts, marks
            ),
        }
        run_concurrently(spark, write_tasks)

    return StreamJob(coerce_lab(feed), write_batch)


def track_pending(feed: DataFrame, target: str) -> StreamJob:
    """Track the status (open, overdue or resolved) of every result reported as pending at `target`.

    The feed's latest `landed_at` serves as the current time, so replaying history is deterministic.
    """
    pending_table = StoredTable(feed.sparkSession, target)
    landed_at = F.col("landed_at")
    is_pending = F.col("completed_time").isNull()
    result_state_df = (
        coerce_lab(feed)
        .groupBy("lab_result_id")
        .agg(
            F.min(F.when(is_pending, landed_at)).alias("pending_since"),
            F.min(F.when(~is_pending, landed_at)).alias("resolved_at"),
            F.max(landed_at).alias("last_landed"),
        )
    )

    def write_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        batch_max_micros = batch_df.agg(
            times.epoch_micros(F.max("last_landed"))
        ).first()[0]
        timestamps = [
            ts
            for ts in (batch_max_micros, pending_table.marks().get(_FEED_CLOCK_KEY))
            if ts is not None
        ]
        clock_marks = {_FEED_CLOCK_KEY: max(timestamps)} if timestamps else {}
        feed_time = times.from_epoch_micros(
            F.lit(clock_marks.get(_FEED_CLOCK_KEY)).cast("bigint")
        )
        status = (
            F.when(F.col("resolved_at").isNotNull(), "resolved")
            .when(
                F.col("pending_since") < feed_time - times.hours(OVERDUE_AFTER_HOURS),
                "overdue",
            )
            .otherwise("open")
        )

        def merge_result_state(df: DataFrame) -> DataFrame:
            min_exprs = (
                F.min(name).alias(name) for name in ("pending_since", "resolved_at")
            )
            return (
                df.groupBy("lab_result_id").agg(*min_exprs).withColumn("status", status)
            )

        changes_df = batch_df.dropna(subset=["lab_result_id", "pending_since"])
        changes_df = changes_df.drop("last_landed").withColumn("status", status)
        if pending_table.exists():
            open_df = pending_table.read().filter(F.col("status") == "open")
            changes_df = changes_df.unionByName(open_df.filter(status == "overdue"))
        pending_table.upsert(
            changes_df, ["lab_result_id"], merge_result_state, {**marks, **clock_marks}
        )

    return StreamJob(result_state_df, write_batch)


def alert_on_breaches(
    feed: DataFrame,
    catalog: DataFrame,
    target: str,
    priorities: Sequence[str] = ALERTED_PRIORITIES,
) -> StreamJob:
    """Append one alert to `target` per result in `priorities` that misses its turnaround target.

    Only breaches are kept in streaming state, so it stays small relative to the feed.
    """
    is_alert_eligible = F.col("lab_result_id").isNotNull() & F.col("priority").isin(
        *priorities
    )
    enriched_df = with_targets(coerce_lab(feed).filter(is_alert_eligible), catalog)
    breaches_df = enriched_df.filter(turnaround.misses_target())
    alert_columns = ["lab_result_id", "test_type", *LAB_TIMES]
    alerts_df = deduplicate_stream(
        breaches_df, [*alert_columns, "target_minutes"]
    ).select(
        *alert_columns,
        turnaround.minutes().alias("turnaround_minutes"),
        "target_minutes"
    )
    return StreamJob(alerts_df, StoredTable(feed.sparkSession, target).append)
