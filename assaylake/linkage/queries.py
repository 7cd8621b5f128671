"""Record linkage reports that read tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.gold.summaries import by_patient
from assaylake.linkage import patients, spellings, stays
from assaylake.silver.lab import clean_lab, coerce_lab
from assaylake.sources.tables import read_table


def patient_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of registrations that are likely duplicates."""
    return patients.find_duplicate_candidates(read_table(spark, data_dir, "patients"))


def patient_merge_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registration's merge chain to its surviving record."""
    return patients.resolve_merges(read_table(spark, data_dir, "patients"))


def person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient summary, treating merged registrations as one patient."""
    raw_df, patients_df = (
        read_table(spark, data_dir, name) for name in ("lab_feed", "patients")
    )
    return by_patient(
        patients.apply_survivor_ids(clean_lab(raw_df), patients_df, sample_from=raw_df)
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the patient ids that share a result id or admission id in the raw feed."""
    return patients.identity_clusters(
        coerce_lab(read_table(spark, data_dir, "lab_feed"))
    )


def admission_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hospital stay for results with a missing admission id."""
    silver = clean_lab(read_table(spark, data_dir, "lab_feed"))
    return stays.backfill_stays(silver, read_table(spark, data_dir, "admissions"))


def test_type_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each test type spelling in the raw feed to its catalog name."""
    typed_df = coerce_lab(read_table(spark, data_dir, "lab_feed"))
    return spellings.standardize_tests(
        typed_df, read_table(spark, data_dir, "test_catalog")
    )
