"""Join the lab result and admission streams, regardless of which side arrives first.

Without a watermark, Spark's stream-stream join would keep every result in state indefinitely,
with all results for one admission in a single task. Each admission occurs only once, so a result
only needs buffering until its admission arrives. Admissions and the few buffered results are kept
in stored tables. Each micro-batch is joined to the relevant key ranges, with hot keys salted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times
from assaylake.operators.skew import lookup
from assaylake.silver.lab import coerce_lab
from assaylake.sources.stored import CommitMarkers, StoredTable
from assaylake.streaming.job import StreamJob

FIRST_DAY_HOURS = 24

_RESULT_KEYS = ["admission_id", "lab_result_id", "completed_time"]


def first_day_results(feed: DataFrame, admissions: DataFrame, target: str) -> StreamJob:
    """Append to `target` each result completed within 24 hours of its emergency admission."""
    spark = feed.sparkSession
    target_table = StoredTable(spark, target)
    admissions_table, buffer_table = (
        StoredTable(spark, f"{target}/{name}") for name in ("_stays", "_waiting")
    )

    def write_batch(batch_df: DataFrame, marks: CommitMarkers) -> None:
        is_admission = F.col("stay").isNotNull()
        new_admissions_df = batch_df.filter(is_admission).select("admission_id", "stay")
        new_results_df = batch_df.filter(~is_admission).select(*_RESULT_KEYS)
        admissions_table.append(new_admissions_df, marks)

        # A buffered result can only match an admission that arrived in this batch.
        candidates_df = new_results_df
        if buffer_table.exists():
            candidates_df = candidates_df.unionByName(
                buffer_table.matching(new_admissions_df.select("admission_id"))
            )
        known_admissions_df = admissions_table.matching(
            batch_df.select("admission_id").distinct()
        )
        matched_df = lookup(
            candidates_df,
            known_admissions_df,
            ["admission_id"],
            "inner",
            spread_by=_RESULT_KEYS,
        )
        target_table.append(
            target_table.without_stored_keys(
                _filter_first_day_results(matched_df), _RESULT_KEYS
            ),
            marks,
        )

        # Update the buffer last, so that a replayed batch still finds the buffered results.
        unmatched_df = lookup(
            new_results_df,
            known_admissions_df,
            ["admission_id"],
            "left_anti",
            spread_by=_RESULT_KEYS,
        )
        buffer_table.replace(
            new_admissions_df.select("admission_id"), unmatched_df, marks
        )

    results_df = coerce_lab(feed).select(*_RESULT_KEYS).dropna()
    admission_events_df = admissions.select(
        "admission_id",
        F.struct("ward_id", "admission_type", "admitted_at").alias("stay"),
    )
    events_df = results_df.unionByName(admission_events_df, allowMissingColumns=True)
    return StreamJob(
        events_df, write_batch, reduce=lambda batch_df: batch_df.distinct()
    )


def _filter_first_day_results(matched_df: DataFrame) -> DataFrame:
    admitted_at = F.col("stay.admitted_at")
    completed_time = F.col("completed_time")
    return (
        matched_df.filter(F.col("stay.admission_type") == "emergency")
        .filter(
            completed_time.between(
                admitted_at, admitted_at + times.hours(FIRST_DAY_HOURS)
            )
        )
        .select(
            *_RESULT_KEYS,
            "stay.ward_id",
            times.minutes_between(admitted_at, completed_time).alias(
                "minutes_since_admission"
            ),
        )
        .distinct()
    )
