"""Turnaround and target breach prediction from features known at collection time.

Delays are multiplicative, so ln(1 + minutes) is a sum of test, site, priority, hour and weekend
effects. Facts with identical features are aggregated into one weighted row before training, so
the fit scans the facts only once. Effects are stored as DataFrames and applied with joins, so
every category gets its own coefficient. Unseen categories get a zero (average) effect.
"""

import dataclasses

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times, turnaround
from assaylake.functions.names import folded_label
from assaylake.operators.skew import lookup
from assaylake.session import materialize

# L2 penalty: shrinks each effect towards zero with the weight of about this many facts.
_RIDGE_PENALTY = 1.0

# The features are nearly independent, so backfitting converges quickly.
_BACKFIT_ITERATIONS = 2

_FEATURE_COLUMNS = ("_test", "_priority", "_site", "_shift")


@dataclasses.dataclass(frozen=True)
class _DurationModel:
    """Additive model of ln(1 + minutes): a global `mean` plus one `effects` table per feature."""

    mean: float
    effects: dict[str, DataFrame]

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the predicted `log_minutes` to `df`, which must have the feature columns."""
        scored = df.withColumn("log_minutes", F.lit(self.mean))
        spread_by = [name for name, dtype in df.dtypes if "map<" not in dtype]
        for name, effects in self.effects.items():
            scored = lookup(
                scored,
                effects,
                [name],
                spread_by=spread_by,
                null_safe=True,
                sample_from=df,
            )
            prediction = F.col("log_minutes") + F.coalesce("_effect", F.lit(0.0))
            scored = scored.withColumn("log_minutes", prediction).drop("_effect")
        return scored


def _with_features(facts: DataFrame) -> DataFrame:
    collected_time = F.col("collected_time")
    shift = F.hour(collected_time) + 24 * times.is_weekend(collected_time).cast("int")
    features = (
        folded_label(F.col("test_type")),
        F.col("priority"),
        F.col("lab_site"),
        shift,
    )
    return facts.withColumns(dict(zip(_FEATURE_COLUMNS, features)))


def _aggregate_training_data(facts: DataFrame, *extra_keys: str) -> DataFrame:
    return materialize(
        _with_features(facts)
        .groupBy(*_FEATURE_COLUMNS, *extra_keys)
        .agg(
            F.count("*").alias("facts"),
            F.avg(F.log1p("turnaround_minutes")).alias("label"),
        )
    )


def _fit_duration_model(aggregates: DataFrame) -> _DurationModel:
    """Fit a ridge regression by backfitting. With no training data, every prediction is 0."""
    weight = F.col("facts")
    mean = (
        aggregates.agg(F.sum(weight * F.col("label")) / F.sum(weight)).first()[0] or 0.0
    )
    residual_sum = F.sum(weight * (F.col("label") - F.col("log_minutes")))
    effect = (residual_sum / (F.sum(weight) + _RIDGE_PENALTY)).alias("_effect")
    effects = {}
    for name in _FEATURE_COLUMNS * _BACKFIT_ITERATIONS:
        effects.pop(name, None)
        partial_predictions = _DurationModel(mean, effects).apply(aggregates)
        effects[name] = materialize(partial_predictions.groupBy(name).agg(effect))
    return _DurationModel(mean, effects)


def _apply_model(model: _DurationModel, facts: DataFrame) -> DataFrame:
    return model.apply(_with_features(facts))


def predict_minutes(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `predicted_minutes` to `df`, using a model trained only on `train_df`."""
    predicted = F.greatest(F.expm1("log_minutes"), F.lit(0.0))
    model = _fit_duration_model(_aggregate_training_data(train_df))
    return _apply_model(model, df).select(
        *df.columns, predicted.alias("predicted_minutes")
    )


def predict_breach(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add to `df` the `probability` of breaching `target_minutes`, which both inputs must have.

    Durations are more informative than binary labels, so the duration model is fitted first.
    Logistic regression then maps the margin between prediction and target to a calibrated probability.
    """
    labelled = train_df.withColumn("missed", turnaround.misses_target().cast("double"))
    aggregates = _aggregate_training_data(labelled, "target_minutes", "missed")
    model = _fit_duration_model(aggregates)
    margin = F.col("log_minutes") - F.log1p(F.greatest("target_minutes", F.lit(0)))

    classes = [row.missed for row in aggregates.select("missed").distinct().collect()]
    if len(classes) < 2:
        probability = F.lit(classes[0] if classes else 0.5)
    else:
        margins = model.apply(aggregates).withColumn(
            "margin", array_to_vector(F.array(margin))
        )
        calibrator = LogisticRegression(
            featuresCol="margin",
            labelCol="missed",
            weightCol="facts",
            regParam=1e-4,
            tol=1e-4,
        ).fit(margins)
        log_odds = float(calibrator.coefficients[0]) * margin + calibrator.intercept
        probability = 1 / (1 + F.exp(-log_odds))
    return _apply_model(model, df).select(*df.columns, probability.alias("probability"))
