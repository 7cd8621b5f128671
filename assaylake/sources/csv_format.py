"""The library's CSV dialect, which uses RFC 4180 quoting and preserves values on a round trip.

Spark's defaults trim whitespace, escape with backslashes and truncate timestamps to milliseconds.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from assaylake.functions.names import column

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files cannot be split across tasks when read, so limit their size.
_RECORDS_PER_FILE = 1_000_000

# A null marker that never occurs in the data lets the reader tell quoted empty strings from nulls.
_UNUSED_NULL_MARKER = uuid.uuid4().hex


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for `df` in this dialect. Maps, arrays and structs are written as JSON.

    In a single-column table, a null would produce a blank line, which readers skip. It is written
    as an empty string instead, so such tables cannot distinguish nulls from empty strings.
    """
    df = flatten(df)
    if len(df.columns) == 1:
        (name,) = df.columns
        df = df.select(F.coalesce(column(name).cast("string"), F.lit("")).alias(name))
    return df.write.options(
        **_DIALECT,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=_RECORDS_PER_FILE,
    )


def flatten(df: DataFrame) -> DataFrame:
    """Serialize nested columns, which CSV does not support, as JSON strings."""
    nested_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns({name: F.to_json(column(name)) for name in nested_columns})


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read `csv_writer` output, applying `schema` by position. Malformed records fail the job."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    null_marker = _UNUSED_NULL_MARKER if len(schema) > 1 else ""
    reader = spark.read.options(**_DIALECT, mode="FAILFAST", nullValue=null_marker)
    return reader.csv(paths, schema, multiLine=True, lineSep="\n")
