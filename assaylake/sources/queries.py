"""File scan and export queries that read a data folder's tables and write to the scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.schemas import LAB_RAW_COLUMNS, LAB_FEED_NAME
from assaylake.session import scratch_folder
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_feed_files, read_table


def scan_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered lab files into one DataFrame, quarantining rejected records."""
    files = read_feed_files(spark, data_dir, LAB_FEED_NAME)
    StoredTable.scratch(spark, "rejected-records").overwrite(files.rejected())
    return files.aligned(LAB_RAW_COLUMNS).select(
        "drop_id", "record_no", "file_name", *LAB_RAW_COLUMNS
    )
