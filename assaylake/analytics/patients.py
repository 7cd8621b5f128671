"""Patient-level reports. `facts` is the output of `gold.fact.get_latest_valid_results`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.functions.cells import nan_to_null
from assaylake.operators.dedup import top_per_key
from assaylake.operators.skew import lookup
from assaylake.schemas import SOURCE_ORDER


def latest_values(facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each patient's latest and previous value per test, with a normal-range flag.

    The flag is `unknown` unless the catalog has a bound in the same unit as the result. Rows are
    limited to the latest two per patient and test before the shuffle, regardless of history size.
    """
    keys = ["patient_id", "test_type"]
    newest_first = [F.desc(name) for name in ("collected_time", *SOURCE_ORDER)]
    measurements = facts.dropna(subset=[*keys, "result_value"])
    previous_value = F.lead("result_value").over(
        Window.partitionBy(*keys).orderBy(*newest_first)
    )
    latest = (
        top_per_key(measurements, keys, newest_first, 2, "age")
        .withColumn("previous_value", previous_value)
        .filter(F.col("age") == 1)
    )
    normal_ranges = catalog.select(
        "test_type",
        "unit",
        nan_to_null(F.col("normal_low")).alias("low"),
        nan_to_null(F.col("normal_high")).alias("high"),
    )
    flag = (
        F.when(F.coalesce("low", "high").isNull(), "unknown")
        .when(F.col("result_value") < F.col("low"), "low")
        .when(F.col("result_value") > F.col("high"), "high")
        .otherwise("normal")
    )
    return lookup(
        latest, normal_ranges, ["test_type", "unit"], spread_by=["patient_id"]
    ).select(
        *keys,
        "collected_time",
        "result_value",
        "unit",
        "previous_value",
        flag.alias("flag")
    )
