"""Silver table maintenance: upserts, compaction and Parquet file ingestion."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from assaylake.functions.cells import nan_to_null
from assaylake.functions.names import column
from assaylake.operators.dedup import keep_last
from assaylake.schemas import LAB_FEED_NAME, SOURCE_ORDER, data_columns
from assaylake.session import materialize
from assaylake.silver.lab import VERSION_ORDER, has_keys
from assaylake.silver.reading import read_silver
from assaylake.sources.filesystem import place_files
from assaylake.sources.incoming import list_deliveries
from assaylake.sources.stored import StoredTable

log = logging.getLogger(__name__)

_KEY = ["lab_result_id"]


def get_current_results(silver_df: DataFrame) -> DataFrame:
    """Return the latest version of each result from unvalidated Silver rows."""
    return keep_last(silver_df.filter(has_keys()), _KEY, VERSION_ORDER)


def upsert_silver(changes_df: DataFrame, target: str) -> DataFrame:
    """Merge `changes_df`, one row per result, into the Silver table at `target`.

    A change replaces the existing row unless its `completed_time` is earlier; nulls sort first.
    Returns each change's `action`: inserted, updated or stale.
    """
    table = StoredTable(changes_df.sparkSession, target)
    previous_version = table.current()
    changes_df = materialize(changes_df) if previous_version else changes_df

    def keep_latest(df: DataFrame) -> DataFrame:
        return keep_last(df, _KEY, ["completed_time", "_is_change"]).drop("_is_change")

    table.upsert(changes_df.withColumn("_is_change", F.lit(True)), _KEY, keep_latest)

    existing_df = (
        table.read(previous_version) if previous_version else changes_df.limit(0)
    )
    existing_df = existing_df.select(*_KEY, F.struct("completed_time").alias("stored"))
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.struct("completed_time") >= F.col("stored"), "updated")
        .otherwise("stale")
    )
    return changes_df.join(existing_df, _KEY, "left").select(
        *_KEY, action.alias("action")
    )


def drop_exact_duplicates(silver_df: DataFrame) -> DataFrame:
    """Deduplicate on all data columns, keeping the last row in source order.

    The fact table also keeps the last row on a tie, so this leaves Gold unchanged.
    """
    silver_df = silver_df.withColumn("result_value", nan_to_null(F.col("result_value")))
    dedup_keys = [
        (
            F.sort_array(F.map_entries(column(name)))
            if isinstance(silver_df.schema[name].dataType, MapType)
            else column(name)
        )
        for name in data_columns(silver_df.columns)
    ]
    return keep_last(silver_df, dedup_keys, SOURCE_ORDER)


def compact_silver(spark: SparkSession, path: str) -> DataFrame:
    """Rewrite the Silver table at `path` in place, removing exact duplicates.

    A plain folder is converted to a stored table. Its files are left in place and recorded as
    compacted. Files added later are read together with the table.
    """
    table = StoredTable(spark, path)
    # List files before reading, so one that arrives mid-run is never wrongly marked as compacted.
    compacted_files = table.plain_files()
    return table.overwrite(
        drop_exact_duplicates(read_silver(spark, path)), compacted_files
    )


def land_parquet(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy the Parquet files under `source`, byte for byte, to the same names under `target`.

    Existing files with the same name are overwritten; others are unchanged. Returns each landed
    `file_name` with its `status`, added or replaced. Fails if there are no source files, or if a
    file with the same name has already been compacted into the table.
    """
    incoming_df = list_deliveries(spark, source, LAB_FEED_NAME, ".parquet").select(
        "path", "file_name"
    )
    version = StoredTable(spark, target).current()
    if version and (
        conflict := incoming_df.filter(
            F.col("file_name").isin(*version.absorbed)
        ).first()
    ):
        raise FileExistsError(
            f"{conflict.file_name} was compacted into {target}; give it a new name"
        )
    try:
        existing_df = list_deliveries(spark, target, LAB_FEED_NAME, ".parquet")
    except FileNotFoundError:
        existing_df = incoming_df.limit(0)
    status_df = existing_df.select("file_name", F.lit("replaced").alias("status"))
    landed_df = materialize(
        incoming_df.join(status_df, "file_name", "left").fillna({"status": "added"})
    )
    place_files(landed_df, target)
    log.info("Landed %d Parquet files in %s", landed_df.count(), target)
    return landed_df.drop("path")
