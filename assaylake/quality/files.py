"""Pre-load checks on delivered files and storage directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import csv_text
from assaylake.operators.skew import lookup
from assaylake.schemas import DELIVERY_ORDER, LAB_REQUIRED
from assaylake.session import materialize
from assaylake.silver.reading import typed_silver
from assaylake.sources.deliveries import (
    CsvFiles,
    is_csv,
    has_extra_cells,
    has_duplicate_columns,
)
from assaylake.sources.folders import read_folder

# Keys that must match an earlier delivery for each kind of redelivery, in order of precedence.
_MATCH_KEYS_BY_KIND = {
    "resent": ["feed", "file_name", "digest"],
    "changed": ["feed", "file_name"],
    "renamed": ["feed", "digest"],
}


def check_headers(
    csv_files: CsvFiles, required_columns: Sequence[str] = LAB_REQUIRED
) -> DataFrame:
    """Return each file's column and record counts, and a `status` naming its first failed check."""
    counts_df = (
        csv_files.records()
        .groupBy("drop_id")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(has_extra_cells()).alias("long_records"),
        )
    )
    missing_columns = F.array_except(F.lit(list(required_columns)), "header")
    status = (
        F.when(F.size("header") == 0, "empty")
        .when(has_duplicate_columns(), "name_collision")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .when(F.col("record_count") == 0, "no_rows")
        .when(F.col("long_records") > 0, "long_records")
        .otherwise("ok")
    )
    return (
        csv_files.files.join(counts_df, "drop_id", "left")
        .fillna(0, ["record_count", "long_records"])
        .select(
            "drop_id",
            "file_name",
            F.size("header").alias("column_count"),
            F.array_join(missing_columns, ",").alias("missing_columns"),
            "record_count",
            "long_records",
            status.alias("status"),
        )
    )


def summarize_column_sets(deliveries_df: DataFrame) -> DataFrame:
    """List each feed's distinct sets of normalized CSV columns, with first and last seen times.

    A new or rare column set indicates schema drift in a sender's export.
    """
    column_names = F.array_join(F.sort_array(csv_text.header(F.col("body"))), ",")
    return (
        deliveries_df.filter(is_csv())
        .groupBy("feed", column_names.alias("column_names"))
        .agg(
            F.count("*").alias("files"),
            F.min("dropped_at").alias("first_seen"),
            F.max("dropped_at").alias("last_seen"),
            F.min_by("drop_id", F.struct(*DELIVERY_ORDER)).alias("first_drop_id"),
        )
    )


def classify_redeliveries(deliveries_df: DataFrame) -> DataFrame:
    """Label each CSV delivery as resent, changed, renamed or new, with any earlier matching ID.

    `changed` matters most: deduplicating by file name would silently skip such a file. Contents are
    compared by SHA-256 digest, so they are read once and never shuffled.
    """
    digest = F.sha2("body", 256).alias("digest")
    digests_df = materialize(
        deliveries_df.filter(is_csv()).select(
            *DELIVERY_ORDER, "feed", "file_name", digest
        )
    )
    joined_df = digests_df
    for kind, match_keys in _MATCH_KEYS_BY_KIND.items():
        first_drop_id = F.min_by("drop_id", F.struct(*DELIVERY_ORDER)).alias(kind)
        earliest_df = digests_df.groupBy(*match_keys).agg(first_drop_id)
        joined_df = lookup(
            joined_df,
            earliest_df,
            match_keys,
            spread_by=["drop_id"],
            sample_from=digests_df,
        )
    matches = {kind: F.col(kind) != F.col("drop_id") for kind in _MATCH_KEYS_BY_KIND}
    label = F.coalesce(
        *(F.when(is_match, kind) for kind, is_match in matches.items()), F.lit("new")
    )
    earlier_drop_id = F.coalesce(
        *(F.when(is_match, F.col(kind)) for kind, is_match in matches.items())
    )
    return joined_df.select(
        "drop_id",
        "feed",
        "file_name",
        label.alias("kind"),
        earlier_drop_id.alias("earlier_drop_id"),
    )


def describe_silver_folder(spark: SparkSession, path: str) -> DataFrame:
    """Report the format and daily row counts Gold would read from a mixed-content Silver folder."""
    file_format, df = read_folder(spark, path)
    return (
        typed_silver(df)
        .groupBy("result_date")
        .agg(
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            F.max("completed_time").alias("last_completed"),
        )
    )
