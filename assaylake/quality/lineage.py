"""Row-level lineage for Bronze lab records and version history for each result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import cells, times, turnaround
from assaylake.operators.dedup import keep_first, top_per_key
from assaylake.operators.sequences import SkewAwareWindow
from assaylake.schemas import ARRIVAL_ORDER, LAB_RAW_COLUMNS, LAB_KEYS, SOURCE_ORDER
from assaylake.silver.lab import clean_lab, coerce_lab, has_keys, get_valid_lab_rows

# A change to any of these columns creates a new version of the result.
VERSIONED_COLUMNS = (
    "patient_id",
    "test_type",
    "result_value",
    "unit",
    "collected_time",
    "completed_time",
)


def find_dropped_rows(raw_df: DataFrame) -> DataFrame:
    """Return every row that `clean_lab` drops, with its `raw` values and rejection `reason`.

    For duplicates, `kept_file` and `kept_row` identify the row retained in Silver.
    """
    keyed_df = raw_df.select(
        *SOURCE_ORDER,
        *(cells.text(F.col(name)).alias(name) for name in LAB_KEYS),
        F.struct(*LAB_RAW_COLUMNS).alias("raw"),
    )
    row_values, retained_values = (
        [cells.text(F.col(struct)[name]) for name in LAB_RAW_COLUMNS]
        for struct in ("raw", "kept.raw")
    )
    rejection_reason = F.coalesce(
        F.when(F.coalesce(*row_values).isNull(), "blank_row"),
        *(F.when(F.col(name).isNull(), f"missing_{name}") for name in LAB_KEYS),
    )
    id_columns = (*SOURCE_ORDER, "lab_result_id")
    invalid_df = keyed_df.filter(~has_keys()).select(
        *id_columns, rejection_reason.alias("reason"), "raw"
    )

    valid_df = keyed_df.filter(has_keys()).select(*id_columns, "raw")
    result_window = SkewAwareWindow.of(valid_df, ["lab_result_id"], SOURCE_ORDER)
    is_retained = (F.col("src_file") == F.col("kept.src_file")) & (
        F.col("src_row") == F.col("kept.src_row")
    )
    is_exact_duplicate = F.array(*row_values) == F.array(*retained_values)
    duplicates_df = (
        result_window.with_first("kept", [*SOURCE_ORDER, "raw"])
        .rows.filter(~is_retained)
        .select(
            *id_columns,
            F.when(is_exact_duplicate, "exact_repeat")
            .otherwise("conflicting_repeat")
            .alias("reason"),
            F.col("kept.src_file").alias("kept_file"),
            F.col("kept.src_row").alias("kept_row"),
            "raw",
        )
    )
    return duplicates_df.unionByName(invalid_df, allowMissingColumns=True)


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Reconcile Bronze, Silver and fact row counts per source file, with drop counts by reason."""
    bronze_counts_df = (
        coerce_lab(raw_df)
        .groupBy("src_file")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(~has_keys()).alias("missing_key_rows"),
        )
    )
    silver_counts_df = (
        clean_lab(raw_df)
        .groupBy("src_file")
        .agg(
            F.count("*").alias("silver_rows"),
            F.count_if(turnaround.is_valid().isNull()).alias("untimed_rows"),
            F.count_if(turnaround.is_negative()).alias("negative_rows"),
            F.count_if(turnaround.is_valid()).alias("fact_rows"),
        )
    )
    duplicate_count = (
        F.col("bronze_rows") - F.col("missing_key_rows") - F.col("silver_rows")
    )
    joined_df = bronze_counts_df.join(silver_counts_df, "src_file", "left").fillna(0)
    return joined_df.select(
        *bronze_counts_df.columns,
        duplicate_count.alias("repeat_rows"),
        *silver_counts_df.columns[1:],
    )


def build_version_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each result, with versions numbered in arrival order."""
    valid_df = get_valid_lab_rows(raw_df).select(
        "lab_result_id", *VERSIONED_COLUMNS, *ARRIVAL_ORDER
    )
    is_change = ~F.struct(*VERSIONED_COLUMNS).eqNullSafe(F.col("previous"))
    version_window = (
        SkewAwareWindow.of(valid_df, ["lab_result_id"], ARRIVAL_ORDER)
        .with_previous("previous", VERSIONED_COLUMNS)
        .with_next("next", ["landed_at"])
        .with_running_total("version_no", is_change.cast("int"))
    )
    is_superseded = F.count("next") == F.count("*")
    versions_df = version_window.rows.groupBy(
        "lab_result_id", "version_no", *VERSIONED_COLUMNS
    ).agg(
        F.count("*").alias("deliveries"),
        F.min("landed_at").alias("valid_from"),
        F.when(is_superseded, F.max("next.landed_at")).alias("valid_to"),
    )
    return versions_df.withColumn("version_no", F.col("version_no").cast("int"))


def corrections_by_month(raw_df: DataFrame) -> DataFrame:
    """Compute the correction rate and average time to first correction, per site and month.

    A correction is a later completed delivery that differs in any of `VERSIONED_COLUMNS`: patient,
    test, value, unit or either timestamp. Completing a pending result is not a correction. Site and
    month come from the first completed delivery.
    """
    completed_df = get_valid_lab_rows(raw_df).filter(
        F.col("completed_time").isNotNull()
    )
    versions_df = keep_first(
        completed_df, ["lab_result_id", *VERSIONED_COLUMNS], ARRIVAL_ORDER
    )
    rank = F.col("place")
    results_df = (
        top_per_key(versions_df, ["lab_result_id"], ARRIVAL_ORDER, 2, "place")
        .groupBy("lab_result_id")
        .agg(
            F.min_by("lab_site", rank).alias("lab_site"),
            times.month_start(F.min_by("result_date", rank)).alias("month_start"),
            F.min("landed_at").alias("reported_at"),
            F.max(F.when(rank == 2, F.col("landed_at"))).alias("corrected_at"),
        )
    )
    hours_to_correction = times.hours_between(
        F.col("reported_at"), F.col("corrected_at")
    )
    return results_df.groupBy("lab_site", "month_start").agg(
        F.count("*").alias("results"),
        F.count("corrected_at").alias("corrected"),
        (F.count("corrected_at") / F.count("*")).alias("correction_rate"),
        F.avg(hours_to_correction).alias("avg_hours_to_correction"),
    )
