"""Match lab results to hospital stays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.intervals import find_covering_intervals


def backfill_stays(silver: DataFrame, admissions: DataFrame) -> DataFrame:
    """Match each result without an admission id to the stay that covers its collection time.

    If a patient's stays overlap, the latest admission is used. `covering_stays` counts the
    matching stays, so a value above 1 indicates an ambiguous match.
    """
    unlinked_df = silver.filter(
        F.col("admission_id").isNull() & F.col("collected_time").isNotNull()
    )
    results = unlinked_df.select("patient_id", "lab_result_id", "collected_time")
    stays = admissions.select(
        "patient_id", "admission_id", "admitted_at", "discharged_at"
    )
    joined_df = find_covering_intervals(
        results.toDF("key", "id", "time"), stays.toDF("key", "id", "start", "end")
    )
    return joined_df.select(
        F.col("id").alias("lab_result_id"),
        F.col("key").alias("patient_id"),
        F.col("time").alias("collected_time"),
        F.col("interval_id").alias("admission_id"),
        F.col("covering").alias("covering_stays"),
    )
