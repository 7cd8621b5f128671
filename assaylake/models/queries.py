"""Entry points that train and apply the models on the tables in a data directory."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.analytics.turnaround import with_targets
from assaylake.functions.turnaround import misses_target
from assaylake.gold.fact import archive_facts, get_latest_valid_results
from assaylake.models import anomalies, segments, site_effects, turnaround, volume
from assaylake.silver.lab import coerce_lab
from assaylake.sources.tables import read_table

# Models train on data before this date and score data from this date onwards.
HOLDOUT_START = datetime.date(2025, 1, 1)


def _split_train_holdout(
    facts: DataFrame, start: datetime.date
) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("collected_time").cast("date") < F.lit(start)
    return facts.filter(is_train), facts.filter(~is_train)


def site_turnaround_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's turnaround multiplier, adjusted for test mix."""
    return site_effects.estimate_site_effects(archive_facts(spark, data_dir))


def predict_turnaround(
    spark: SparkSession, data_dir: str, start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Return predicted and actual turnaround for results collected on or after `start`."""
    scored = turnaround.predict_minutes(
        *_split_train_holdout(archive_facts(spark, data_dir), start)
    )
    actual = F.col("turnaround_minutes").alias("actual_minutes")
    return scored.select("lab_result_id", "test_type", actual, "predicted_minutes")


def predict_target_breach(
    spark: SparkSession, data_dir: str, start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Return target breach probability and outcome for results collected on or after `start`."""
    silver = read_table(spark, data_dir, "lab_archive")
    facts = with_targets(
        get_latest_valid_results(silver),
        read_table(spark, data_dir, "test_catalog"),
        silver,
    )
    scored = turnaround.predict_breach(*_split_train_holdout(facts, start))
    return scored.select(
        "lab_result_id", misses_target().alias("breached"), "probability"
    )


def forecast_test_volume(
    spark: SparkSession, data_dir: str, start: datetime.date = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual daily test counts per site for the two weeks from `start`."""
    return volume.forecast_volume(archive_facts(spark, data_dir), start)


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient to one of five lab usage segments."""
    return segments.segment_patients(archive_facts(spark, data_dir))


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed metrics per site, with anomalous days flagged."""
    daily = anomalies.compute_daily_site_metrics(
        coerce_lab(read_table(spark, data_dir, "lab_feed"))
    )
    return anomalies.flag_anomalies(daily)
