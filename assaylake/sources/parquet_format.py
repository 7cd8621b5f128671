"""Parquet writer settings for the files that the library stores and publishes."""

from pyspark.sql import DataFrame, DataFrameWriter


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer using Zstandard, which compresses ids and timestamps better than Snappy."""
    return df.write.option("compression", "zstd")
