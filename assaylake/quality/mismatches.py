"""Referential integrity and unit consistency checks against the source database."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.skew import lookup

_ID_COLUMNS = ("lab_result_id", "patient_id", "admission_id", "test_type")


def find_orphans(
    silver_df: DataFrame,
    patients_df: DataFrame,
    admissions_df: DataFrame,
    catalog_df: DataFrame,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Return results with an unknown patient, test or admission, or another patient's admission.

    All three join keys are skewed: by the placeholder patient, routine tests, and outpatients' null
    admission IDs. Pass `sample_from` to sample keys from it if `silver_df` is expensive to compute.
    """
    lookups_by_key = {
        "test_type": catalog_df.select("test_type", F.lit(True).alias("test")),
        "patient_id": patients_df.select("patient_id", F.lit(True).alias("patient")),
        "admission_id": admissions_df.select(
            "admission_id", F.struct("patient_id").alias("stay")
        ),
    }
    df = silver_df.select(*_ID_COLUMNS)
    sample_from = df if sample_from is None else sample_from
    for join_key, lookup_df in lookups_by_key.items():
        df = lookup(
            df,
            lookup_df,
            [join_key],
            spread_by=["lab_result_id"],
            sample_from=sample_from,
        )
    flags = {
        "unknown_patient": F.col("patient").isNull(),
        "unknown_test": F.col("test").isNull(),
        "unknown_admission": F.col("admission_id").isNotNull() & F.col("stay").isNull(),
        "other_patient": F.coalesce(
            F.col("stay.patient_id") != F.col("patient_id"), F.lit(False)
        ),
    }
    flagged_df = df.withColumns(flags).select(*_ID_COLUMNS, *flags)
    return flagged_df.filter(F.greatest(*flags))


def find_unit_mismatches(silver_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Summarize results whose unit differs from the catalog unit, per site, test and unit.

    Summary tables average values regardless of unit, so these rows distort them. `case_only` flags
    harmless case differences, and the normal range helps identify the values' actual unit.
    """
    observed_df = silver_df.groupBy("lab_site", "test_type", "unit").agg(
        F.count("*").alias("results"), F.avg("result_value").alias("avg_result_value")
    )
    expected_df = catalog_df.select(
        "test_type", F.col("unit").alias("catalog_unit"), "normal_low", "normal_high"
    )
    return (
        lookup(
            observed_df,
            expected_df,
            ["test_type"],
            "inner",
            spread_by=["lab_site", "unit"],
        )
        .filter(F.col("unit") != F.col("catalog_unit"))
        .withColumn("case_only", F.lower("unit") == F.lower("catalog_unit"))
    )
