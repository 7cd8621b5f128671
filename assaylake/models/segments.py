"""K-means patient segmentation by the volume, variety and urgency of lab tests."""

import functools

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.session import materialize, run_concurrently

# Grid cell width in standard deviations. Patients in a cell form one weighted training point.
_GRID_STEP = 0.2

# K-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 4


def build_usage_profiles(facts: DataFrame) -> DataFrame:
    """Compute each patient's test count, distinct test types, mean log turnaround and STAT share."""
    return (
        facts.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("tests"),
            F.count_distinct("test_type").alias("test_types"),
            F.avg(F.log1p("turnaround_minutes")).alias("log_turnaround"),
            (F.count_if(F.col("priority") == "stat") / F.count("*")).alias(
                "stat_share"
            ),
        )
    )


def segment_patients(facts: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return `build_usage_profiles` output with a k-means `segment`, numbered by ascending usage."""
    profiles = materialize(build_usage_profiles(facts))
    features = _standardize_features(
        profiles,
        [
            F.log1p("tests"),
            F.log1p("test_types"),
            F.col("log_turnaround"),
            F.col("stat_share"),
        ],
    )
    distances = [
        sum(
            (feature - coord) * (feature - coord)
            for feature, coord in zip(features, centroid)
        )
        for centroid in _fit_centroids(profiles, features, num_segments)
    ]
    nearest = (
        F.array_position(F.array(*distances), F.array_min(F.array(*distances))) - 1
    )
    return profiles.withColumn("segment", nearest.cast("int"))


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance over `df`. Constant features become 0."""
    moments = df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev and stddev > 1e-12 else feature * 0.0
        for feature, (mean, stddev) in zip(features, moments)
    ]


def _fit_centroids(df: DataFrame, features: list[Column], k: int) -> list[list[float]]:
    grid = [F.floor(feature / _GRID_STEP) for feature in features]
    points = materialize(
        df.groupBy(*grid)
        .agg(
            F.array(*map(F.avg, features)).alias("point"),
            F.count("*").alias("patients"),
        )
        .select(array_to_vector("point").alias("features"), "patients")
    )
    if len(head := points.take(k + 1)) <= k:
        return sorted(point.features.tolist() for point in head) or [
            [0.0] * len(features)
        ]
    fit_jobs = {
        f"start {seed}": functools.partial(
            KMeans(k=k, weightCol="patients", seed=seed, maxIter=40, tol=0.01).fit,
            points,
        )
        for seed in range(_NUM_RESTARTS)
    }
    models = run_concurrently(df.sparkSession, fit_jobs).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
