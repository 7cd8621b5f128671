"""Standardize test names against the test catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions.names import folded_label
from assaylake.operators.dedup import keep_first
from assaylake.operators.fuzzy import find_fuzzy_matches
from assaylake.session import materialize


def standardize_tests(typed_df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each test type spelling in the typed feed to its unique catalog match, if any.

    `match_kind` is `folded` if only case and spaces differ and `near` at edit distance 1. A
    spelling that is equally close to several tests is `ambiguous` and gets a null `test_type`.
    """
    normalized_name = folded_label(F.col("test_type")).alias("name")
    spellings = materialize(
        typed_df.filter(F.col("test_type").isNotNull())
        .groupBy("test_type")
        .agg(F.count("*").alias("row_count"))
        .select(F.col("test_type").alias("raw_name"), normalized_name, "row_count")
    )
    catalog_names = catalog.select(normalized_name, "test_type")
    matches = find_fuzzy_matches(
        spellings.select("name").distinct(), catalog_names.select("name").distinct(), 1
    )
    candidates = (
        matches.join(catalog_names.withColumnRenamed("name", "other"), "other")
        .groupBy("name", "distance")
        .agg(F.count("*").alias("candidates"), F.min("test_type").alias("candidate"))
    )
    match_kind = (
        F.when(F.col("candidates").isNull(), "unknown")
        .when(F.col("candidates") > 1, "ambiguous")
        .when(F.col("distance") == 0, "folded")
        .otherwise("near")
    )
    return spellings.join(
        keep_first(candidates, ["name"], ["distance"]), "name", "left"
    ).select(
        "raw_name",
        F.when(F.col("candidates") == 1, F.col("candidate")).alias("test_type"),
        match_kind.alias("match_kind"),
        "row_count",
    )
