"""Test the models against closed-form fits, holdout data and injected anomalies."""

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from assaylake.gold.duckdb_sql import FACTS
from assaylake.models import queries, turnaround, volume
from assaylake.sources.tables import read_table
from tests.awkward import write_tables
from tests.samples import noon_plus, make_lab_feed_row, make_lab_archive_row
from tests.support import assert_matches_sql, assert_rows, run_sql, tuples

START = pd.Timestamp(queries.HOLDOUT_START)


def load_facts(data_dir: str) -> pd.DataFrame:
    sql = f"""
        SELECT fact.*, target_minutes FROM ({FACTS}) fact LEFT JOIN test_catalog USING (test_type)
    """
    facts = run_sql(sql, data_dir).to_pandas()
    return facts.assign(log_minutes=np.log1p(facts.turnaround_minutes))


def fit_least_squares_slowness(facts: pd.DataFrame) -> list[tuple]:
    """Fit site effects for one connected component using dense weighted least squares."""
    cells = (
        facts.groupby(["lab_site", "test_type"])
        .log_minutes.agg(["mean", "size"])
        .reset_index()
    )
    design = pd.get_dummies(cells[["lab_site", "test_type"]]).to_numpy(float)
    weights = np.sqrt(cells["size"].to_numpy())
    solution = np.linalg.lstsq(design * weights[:, None], cells["mean"] * weights)[0]
    counts = cells.groupby("lab_site")["size"].sum()
    effects = solution[: len(counts)] - np.average(
        solution[: len(counts)], weights=counts
    )
    return list(zip(counts.index, counts.tolist(), np.exp(effects).tolist()))


@pytest.mark.parametrize("data", ["hospital", "awkward"])
def test_site_effects_match_dense_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = fit_least_squares_slowness(load_facts(data_dir))
    assert_rows(queries.site_turnaround_effects(spark, data_dir), expected)


def test_site_effects_are_centred_per_connected_component(as_if_large, tmp_path):
    rng = random.Random(5)
    chain = [
        (f"chain {site}", f"test {site + step}") for site in range(5) for step in (0, 1)
    ]
    cells = [*chain, ("pair a", "x"), ("pair b", "x"), ("alone", "y")]
    cells += [("chain 0", "test 0")] * 50
    rows = [
        make_lab_archive_row(
            f"L{i}", rng.uniform(1, 900), lab_site=site, test_type=test_type
        )
        for i, (site, test_type) in enumerate(cells + rng.choices(cells, k=200))
    ]
    data_dir = write_tables(tmp_path, {"lab_archive": rows})
    facts = load_facts(data_dir)
    fits = [
        fit_least_squares_slowness(group)
        for _, group in facts.groupby(facts.lab_site.str[:4])
    ]
    assert_rows(
        queries.site_turnaround_effects(as_if_large, data_dir), itertools.chain(*fits)
    )


def test_turnaround_model_beats_test_type_mean_baseline(spark, realistic):
    training = load_facts(realistic).query("collected_time < @START")
    scored = queries.predict_turnaround(spark, realistic).toPandas()
    means = training.groupby("test_type").log_minutes.mean()
    baseline = scored.test_type.map(means).fillna(training.log_minutes.mean())
    actual = np.log1p(scored.actual_minutes)
    mae = (np.log1p(scored.predicted_minutes) - actual).abs().mean()
    assert mae <= 0.9 * (baseline - actual).abs().mean()


def test_breach_model_meets_auc_and_brier_score_thresholds(spark, realistic):
    training = load_facts(realistic).query(
        "collected_time < @START and target_minutes.notna()"
    )
    base_rate = (training.turnaround_minutes > training.target_minutes).mean()
    scored = queries.predict_target_breach(spark, realistic).toPandas()
    positives = scored.breached.sum()
    negatives = (~scored.breached).sum()
    auc = (
        scored.probability.rank()[scored.breached].mean() - (positives + 1) / 2
    ) / negatives
    assert auc >= 0.70
    brier_scores = [
        ((p - scored.breached) ** 2).mean() for p in (scored.probability, base_rate)
    ]
    assert brier_scores[0] <= 0.95 * brier_scores[1]


def test_forecast_beats_seasonal_naive_baseline(spark, realistic):
    daily_counts = load_facts(realistic).groupby(["lab_site", "result_date"]).size()
    forecast = tuples(queries.forecast_test_volume(spark, realistic))
    assert (
        len(forecast) == 14 * daily_counts.index.get_level_values("lab_site").nunique()
    )
    error = naive_error = 0
    for site, day, actual, predicted in forecast:
        assert actual == daily_counts.get((site, day), 0)
        error += abs(predicted - actual)
        naive_error += abs(
            daily_counts.get((site, day - dt.timedelta(7 if day.day <= 7 else 14)), 0)
            - actual
        )
    assert error < naive_error


def test_holdout_labels_do_not_leak_into_predictions(spark, hospital, tmp_path):
    is_holdout = F.col("collected_time").cast("date") >= F.lit(queries.HOLDOUT_START)
    facts = spark.createDataFrame(run_sql(FACTS, hospital))
    delay = F.when(is_holdout, F.expr("INTERVAL 9 HOUR")).otherwise(
        F.expr("INTERVAL 0 HOUR")
    )
    is_forecast = F.col("result_date") >= F.lit(queries.HOLDOUT_START)
    shifted_columns = {
        "completed_time": F.col("completed_time") + delay,
        "result_date": F.date_add("result_date", is_forecast.cast("int") * 3),
    }
    facts.withColumns(shifted_columns).write.parquet(f"{tmp_path}/lab_archive.parquet")
    read_table(spark, hospital, "test_catalog").write.parquet(
        f"{tmp_path}/test_catalog.parquet"
    )
    for query, label_column in {
        queries.predict_turnaround: "actual_minutes",
        queries.predict_target_breach: "breached",
        queries.forecast_test_volume: "actual_tests",
    }.items():
        expected = tuples(query(spark, hospital).drop(label_column))
        assert_rows(query(spark, str(tmp_path)).drop(label_column), expected)


def test_patient_segments_form_compact_clusters(spark, realistic):
    patients = queries.patient_segments(spark, realistic).toPandas()
    features = np.c_[
        np.log1p(patients[["tests", "test_types"]]),
        patients[["log_turnaround", "stat_share"]],
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(patients.segment) == set(range(5))
    centroids = np.array(
        [features[patients.segment == i].mean(axis=0) for i in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == patients.segment).mean() >= 0.9
    assert (
        distances[patients.index, patients.segment].sum() <= 0.45 * (features**2).sum()
    )


@pytest.fixture(scope="module")
def one_past_result(tmp_path_factory) -> str:
    day = dt.datetime(2024, 12, 31)
    past = make_lab_archive_row(
        "past", collected_time=day, completed_time=day, result_date=day.date()
    )
    rows = [
        past,
        make_lab_archive_row("future", lab_site=None),
        make_lab_archive_row("unseen", test_type=None),
    ]
    catalog = [{"test_type": "glucose", "target_minutes": 30}]
    return write_tables(
        tmp_path_factory.mktemp("one"), {"lab_archive": rows, "test_catalog": catalog}
    )


@pytest.mark.parametrize("data", ["awkward", "vacant", "one_past_result"])
def test_models_score_every_row_of_sparse_and_edge_case_data(
    as_if_large, request, data
):
    spark = as_if_large
    data_dir = request.getfixturevalue(data)
    holdout_sql = f"(SELECT * FROM ({FACTS}) WHERE collected_time >= '2025-01-01')"
    checks = {
        queries.predict_turnaround: (
            "predicted_minutes BETWEEN 0 AND 1e12",
            f"""SELECT lab_result_id, test_type, turnaround_minutes AS actual_minutes
                FROM {holdout_sql}""",
        ),
        queries.predict_target_breach: (
            "probability BETWEEN 0 AND 1",
            f"""SELECT lab_result_id, turnaround_minutes > target_minutes AS breached
                FROM {holdout_sql} JOIN test_catalog USING (test_type) WHERE breached IS NOT NULL""",
        ),
        queries.forecast_test_volume: (
            "forecast_tests BETWEEN 0 AND 1e12",
            f"""SELECT lab_site, DATE '2025-01-01' + step::INT AS forecast_date,
                       count(*) FILTER (result_date = DATE '2025-01-01' + step::INT) AS actual_tests
                FROM ({FACTS}), range(14) days(step) WHERE lab_site IS NOT NULL
                GROUP BY 1, 2 HAVING min(result_date) < '2025-01-01'""",
        ),
        queries.patient_segments: (
            "segment BETWEEN 0 AND 4",
            f"""SELECT patient_id, count(*) AS tests, count(DISTINCT test_type) AS test_types,
                       avg(ln(1 + turnaround_minutes)) AS log_turnaround,
                       count(*) FILTER (priority = 'stat') / count(*) AS stat_share
                FROM ({FACTS}) WHERE patient_id IS NOT NULL GROUP BY ALL""",
        ),
    }
    for query, (range_check, expected_sql) in checks.items():
        result = query(spark, data_dir)
        assert result.where(range_check).count() == result.count()
        assert_matches_sql(result.drop(result.columns[-1]), expected_sql, data_dir)


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = random.Random(11)
    injected = {
        10: "low_volume",
        17: "high_volume",
        24: "missing_data",
        31: "slow_turnaround",
    }
    rows = []
    for day in range(70):
        anomaly = injected.get(day)
        baseline = 60 if noon_plus(days=day).weekday() >= 5 else 100
        count = {"low_volume": 0, "high_volume": 300}.get(
            anomaly, baseline + rng.randrange(-8, 9)
        )
        missing_rate = 0.6 if anomaly == "missing_data" else 0.05
        for _ in range(count):
            # Day 45 is dominated by an inherently slow test type and must not be flagged.
            is_culture = rng.random() < (0.9 if day == 45 else 0.1)
            factor = (20 if is_culture else 1) * (
                3 if anomaly == "slow_turnaround" else 1
            )
            minutes = 10 * factor * rng.lognormvariate(0, 0.2)
            overrides = {
                "test_type": "culture" if is_culture else "glucose",
                "collected_time": str(noon_plus(days=day, hours=-11)),
                "completed_time": str(noon_plus(days=day, hours=-11, minutes=minutes)),
                "landed_at": noon_plus(
                    days=day, hours=2 if day == 38 else -10, minutes=minutes
                ),
                "result_value": "NA" if rng.random() < missing_rate else "1",
            }
            rows.append(make_lab_feed_row(f"L{len(rows)}", row=len(rows), **overrides))
    result = queries.detect_feed_anomalies(
        spark, write_tables(tmp_path, {"lab_feed": rows})
    )
    expected = {
        noon_plus(days=day).date(): name
        for day, name in (injected | {38: "late_delivery"}).items()
    }
    assert result.count() == 70
    assert dict(tuples(result.where("is_anomaly"), "day", "reasons")) == expected


def test_turnaround_model_fits_high_cardinality_test_types(spark):
    facts = spark.range(60_000).selectExpr(
        "string(id % 1500) AS test_type",
        "'core' AS lab_site",
        "'routine' AS priority",
        "TIMESTAMP_NTZ '2025-03-01 12:00:00' AS collected_time",
        "exp(2 + id % 1500 % 7) AS turnaround_minutes",
    )
    error = F.abs(F.log(F.col("predicted_minutes") / F.col("turnaround_minutes")))
    assert turnaround.predict_minutes(facts, facts).agg(F.max(error)).first()[0] < 0.15


def test_forecast_uses_oldest_facts_and_is_robust_to_date_outliers(spark):
    def get_mean_forecast(*days_ago: int) -> float:
        ages = F.explode(F.lit([*list(range(1, 29)) * 20, *days_ago]))
        facts = spark.range(1).select(
            F.lit("core").alias("lab_site"), ages.alias("age")
        )
        facts = facts.withColumn("result_date", F.date_sub(F.lit(START.date()), "age"))
        return (
            volume.forecast_volume(facts, START.date())
            .agg(F.avg("forecast_tests"))
            .first()[0]
        )

    assert get_mean_forecast() == pytest.approx(20) and get_mean_forecast(
        36_500
    ) == pytest.approx(20)
    assert get_mean_forecast(29, 29) > get_mean_forecast(29)
