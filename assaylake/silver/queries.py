"""Silver job entry points that read from a data folder and write to scratch storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.bronze.landing import upsert_files
from assaylake.functions.names import column
from assaylake.operators.addresses import with_row_addresses
from assaylake.schemas import (
    API_FEED_NAME,
    LAB_RAW_COLUMNS,
    LAB_FEED_NAME,
    LAB_OPTIONAL,
    LAB_REQUIRED,
    RECORD_ORDER,
    SILVER_COLUMNS,
    SOURCE_ORDER,
    data_columns,
)
from assaylake.session import run_concurrently, scratch_folder
from assaylake.silver import changes, files, lab, maintenance
from assaylake.sources.deliveries import OTHER_CELLS, cell
from assaylake.sources.folders import read_csv_dataset
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_feed_files, read_feed_deliveries, read_table


def coerce_lab_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw lab row with typed columns; unparseable values become null."""
    typed_df = lab.coerce_lab(read_table(spark, data_dir, "lab_feed"))
    return typed_df.select(*SOURCE_ORDER, *SILVER_COLUMNS, *LAB_OPTIONAL)


def silver_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver table from each result's first valid delivery."""
    bronze_df = read_table(spark, data_dir, "lab_feed").drop("landed_at")
    return lab.build_silver_lab(bronze_df, scratch_folder(spark, "silver-lab"))


def silver_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's latest version by completion time, with its delivery count."""
    return lab.get_latest_lab_results_with_delivery_counts(
        read_table(spark, data_dir, "lab_feed")
    )


def silver_lab_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from source files and count each row's non-null values in extra columns."""
    silver_df = files.build_silver_lab_from_files(
        read_feed_files(spark, data_dir, LAB_FEED_NAME),
        scratch_folder(spark, "silver-lab"),
        scratch_folder(spark, "rejected-records"),
    )
    extra_columns = set(data_columns(silver_df.columns)) - {
        *SILVER_COLUMNS,
        OTHER_CELLS,
    }
    extra_cell_count = F.size(
        F.array_compact(F.array(*map(column, sorted(extra_columns))))
    )
    if OTHER_CELLS in silver_df.columns:
        extra_cell_count += F.greatest(F.size(OTHER_CELLS), F.lit(0))
    return silver_df.select(
        *SILVER_COLUMNS, extra_cell_count.alias("extra_cells"), *RECORD_ORDER
    )


def silver_strict_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each lab file's complete, deduplicated records to its own output and return them."""
    source_files = read_feed_files(spark, data_dir, LAB_FEED_NAME)
    cleaned_df, _ = files.clean_per_file(
        source_files, scratch_folder(spark, "silver-per-file")
    )
    lab_columns = [cell(name).alias(name) for name in LAB_REQUIRED]
    return cleaned_df.select("drop_id", "record_no", "file_name", *lab_columns)


def silver_any_schema_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean API files of any schema and return one row per non-null cell."""
    source_files = read_feed_files(spark, data_dir, API_FEED_NAME)
    records_df = files.build_silver_any_schema(
        source_files, scratch_folder(spark, "silver-api")
    )
    return records_df.select(
        "drop_id", "record_no", F.explode("cells").alias("column_name", "cell")
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lab feed into Silver and return the table with each result's merge action."""
    table = StoredTable.scratch(spark, "silver-lab")
    existing_df = maintenance.get_current_results(
        read_table(spark, data_dir, "lab_archive")
    )
    maintenance.upsert_silver(existing_df.select(*SILVER_COLUMNS), table.path)
    changes_df = lab.get_latest_lab_results(read_table(spark, data_dir, "lab_feed"))
    actions_df = maintenance.upsert_silver(
        changes_df.select(*SILVER_COLUMNS), table.path
    )
    merged_df = (
        table.read().select(*SILVER_COLUMNS).join(actions_df, "lab_result_id", "left")
    )
    return merged_df.fillna({"action": "untouched"})


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table after compacting it in place to remove exact duplicates."""
    table = StoredTable.scratch(spark, "silver-lab")
    table.overwrite(read_table(spark, data_dir, "lab_archive"))
    return maintenance.compact_silver(spark, table.path)


def silver_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync incoming lab files to Silver and return the resulting inserts, updates and deletes."""
    bronze_path, silver_path, log_path = (
        scratch_folder(spark, name) for name in ("bronze", "silver", "changes")
    )
    feed_df = read_table(spark, data_dir, "lab_feed")
    run_concurrently(
        spark,
        {
            bronze_path: lambda: LandedRecords(spark, bronze_path).adopt(
                feed_df, LAB_RAW_COLUMNS
            ),
            silver_path: lambda: lab.build_silver_lab(
                with_row_addresses(feed_df).drop("landed_at"), silver_path
            ),
        },
    )
    upsert_files(read_feed_deliveries(spark, data_dir, LAB_FEED_NAME), bronze_path)
    changes_df = changes.sync_silver_changes(spark, bronze_path, silver_path, log_path)
    return changes_df.select(
        "lab_result_id", "change_type", "changed_columns", *changes.COMPARED_COLUMNS
    )
