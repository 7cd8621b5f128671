"""Daily, patient and test type summaries of the Silver layer.

Unlike the fact table, the summaries count every input row and include negative turnaround times.
Result values are averaged regardless of unit. Exact distinct counts group by key and value first,
which distributes a skewed date, test type or patient across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import turnaround
from assaylake.functions.cells import nan_to_null
from assaylake.schemas import LAB_TIMES, MissingColumnsError
from assaylake.session import materialize
from assaylake.sources.stored import StoredTable

# Each daily summary file holds consecutive dates, so a backfill rewrites few unaffected dates.
DAYS_PER_FILE = 16

_INPUT_COLUMNS = (
    "lab_result_id",
    "patient_id",
    "result_value",
    "result_date",
    *LAB_TIMES,
)


def _prepare_summary_input(silver: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null `key` and add defaults for columns missing from older Silver files."""
    if "result_date" not in silver.columns:
        if "collected_time" not in silver.columns:
            raise MissingColumnsError(["result_date", "collected_time"])
        silver = silver.withColumn("result_date", F.col("collected_time").cast("date"))
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    columns = {name: null_timestamp for name in LAB_TIMES if name not in silver.columns}
    columns["result_value"] = nan_to_null(F.col("result_value"))
    return silver.withColumns(columns).filter(F.col(key).isNotNull())


def _aggregate_volume(silver: DataFrame, key: str) -> DataFrame:
    """Aggregate test counts, distinct patients, result values and turnaround by `key`.

    Each row is exploded into a patient-only row and a measures-only row. Partial aggregation then
    reduces the measures to one row per key and task, instead of shuffling them for every patient.
    """
    is_patient = F.col("_is_patient")
    measure_columns = ("lab_result_id", "result_value", *LAB_TIMES)
    return (
        _prepare_summary_input(silver, key)
        .withColumn("_is_patient", F.explode(F.lit([True, False])))
        .withColumn("patient_id", F.when(is_patient, F.col("patient_id")))
        .withColumns(
            {name: F.when(~is_patient, F.col(name)) for name in measure_columns}
        )
        .groupBy(key)
        .agg(
            F.count("lab_result_id").alias("total_tests"),
            F.count_distinct("patient_id").alias("unique_patients"),
            F.avg("result_value").alias("avg_result_value"),
            F.min("result_value").alias("min_result_value"),
            F.max("result_value").alias("max_result_value"),
            turnaround.mean_minutes().alias("avg_turnaround_minutes"),
        )
    )


def by_day(silver: DataFrame) -> DataFrame:
    """Aggregate tests, patients, values and turnaround by result date."""
    return _aggregate_volume(silver, "result_date")


def by_test_type(silver: DataFrame) -> DataFrame:
    """Aggregate tests, patients, values and turnaround for each spelling of a test type."""
    return _aggregate_volume(silver, "test_type")


def by_patient(silver: DataFrame) -> DataFrame:
    """Aggregate test count, date range, averages and distinct test types by patient."""
    return (
        _prepare_summary_input(silver, "patient_id")
        .groupBy("patient_id")
        .agg(
            F.count("lab_result_id").alias("total_tests"),
            F.min("result_date").alias("first_test_date"),
            F.max("result_date").alias("last_test_date"),
            F.avg("result_value").alias("avg_result_value"),
            turnaround.mean_minutes().alias("avg_turnaround_minutes"),
            F.count_distinct("test_type").alias("distinct_test_types"),
        )
    )


SUMMARIES = {
    "daily_summary": by_day,
    "patient_summary": by_patient,
    "test_type_summary": by_test_type,
}


def write_summary(
    summary: DataFrame, target_path: str, of_rows: DataFrame
) -> DataFrame:
    """Overwrite the CSV table at `target_path` with `summary`, sorted by key, and read it back.

    The write is skipped if `of_rows`, the summary's input, is empty: an empty Silver table
    indicates an upstream failure and should not blank the dashboards.
    """
    if of_rows.isEmpty():
        return summary
    key = summary.columns[0]
    rows_per_file = DAYS_PER_FILE if key == "result_date" else None
    table = StoredTable(summary.sparkSession, target_path, "csv", rows_per_file)
    return table.overwrite(summary.orderBy(key))


def refresh_daily_summary(
    history_df: DataFrame, incoming_df: DataFrame, target_path: str
) -> DataFrame:
    """Incrementally update the daily summary with incoming results not yet in `history_df`.

    Distinct patient counts are not additive, so each affected date is recomputed from all its
    rows; other dates are neither aggregated nor changed. Returns the affected dates with a `state`
    of `added` or `refreshed`. A missing summary table is first initialized from `history_df`.
    """
    existing_ids = history_df.select("lab_result_id").distinct()
    new_df = incoming_df.join(existing_ids, "lab_result_id", "left_anti").select(
        *_INPUT_COLUMNS
    )
    new_df = materialize(new_df.filter(F.col("result_date").isNotNull()))
    affected_dates = materialize(new_df.select("result_date").distinct())
    # Safe to collect: one value per date. Filtering on the list enables row group pruning.
    dates = [
        day
        for (day,) in affected_dates.select(
            F.col("result_date").cast("string")
        ).collect()
    ]
    existing_df = history_df.filter(F.col("result_date").isin(dates)).select(
        *_INPUT_COLUMNS
    )

    table = StoredTable(history_df.sparkSession, target_path, "csv", DAYS_PER_FILE)
    if not table.exists():
        table.overwrite(by_day(history_df).orderBy("result_date"))
    existing_dates = table.read().select(
        "result_date", F.lit("refreshed").alias("state")
    )
    table.replace(
        affected_dates,
        materialize(by_day(existing_df.unionByName(new_df)).orderBy("result_date")),
    )
    return affected_dates.join(existing_dates, "result_date", "left").fillna(
        {"state": "added"}
    )
