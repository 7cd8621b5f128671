"""Readers for a data directory's input tables, each a file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from assaylake.sources.deliveries import CsvFiles, require_csv

BATCH_BYTES = 64 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_feed_deliveries(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the CSV deliveries for `feed` from the `file_drops` table. Fails if there are none."""
    return require_csv(read_table(spark, data_dir, "file_drops"), feed)


def read_feed_files(spark: SparkSession, data_dir: str, feed: str) -> CsvFiles:
    """Read the CSV records of the deliveries returned by `read_feed_deliveries`."""
    return CsvFiles.of(read_feed_deliveries(spark, data_dir, feed))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet file or directory at `path`, including files added later.

    A backlog is processed in micro-batches of about `batch_bytes`, oldest files first.
    """
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # The file source treats a plain path as a directory; a glob also matches a single file.
    parent, separator, basename = str(path).rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_parquet(spark, table_path(data_dir, table_name), schema, batch_bytes)
