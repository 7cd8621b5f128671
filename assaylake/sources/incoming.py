"""Discover and read incoming files of any size from a folder.

The folder is listed first, so a job can filter by file name and modification time and read only the
files it needs. Spark's CSV reader splits them into records, streaming each file through one task:
quoted cells may contain line breaks, so the files are not splittable.
"""

import posixpath
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import csv_text
from assaylake.functions.times import from_epoch_micros
from assaylake.operators.skew import lookup
from assaylake.session import materialize, scratch_folder, create_small_dataframe
from assaylake.sources.deliveries import FILE_COLUMNS, CsvFiles
from assaylake.sources.filesystem import Location, copy_files, scan_folder, literal_path
from assaylake.sources.stored import StoredTable

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILES_PER_BATCH = 10_000


def list_deliveries(
    spark: SparkSession, folder: str, feed: str, suffix: str = ".csv"
) -> DataFrame:
    """List the files under `folder` ending in `suffix` as deliveries with a `path` and no body.

    File names are relative to `folder`. The delivery time is the modification time, and the id is a
    hash of the name, time and size. Raise if no file matches.
    """
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"No such folder: {folder}")
    root = Location(spark, folder).absolute()
    files = scan_folder(spark, root, f"*{suffix}")
    paths = [unquote(uri) for uri in files.inputFiles()]
    depth = max(
        (_strip_scheme(path).count("/") for path in paths), default=0
    ) - _strip_scheme(root).count("/")
    for level in range(max(depth, 1) + 1):
        paths += Location(
            spark, f"{literal_path(root)}{'/*' * level}/_*{suffix}"
        ).matches()
    if not paths:
        raise FileNotFoundError(f"No {suffix} files under {folder}")

    # Spark skips empty files and names starting with `_`, so fetch their metadata separately.
    scanned_df = _select_file_metadata(files)
    listed_df = create_small_dataframe(
        spark,
        [(path, _strip_scheme(path)) for path in paths],
        "path string, plain string",
    )
    skipped_rows = [
        (path, schemeless_path, *Location(spark, path).time_and_size())
        for schemeless_path, path in listed_df.join(
            scanned_df, "plain", "left_anti"
        ).collect()
    ]
    skipped_df = create_small_dataframe(
        spark, skipped_rows, "path string, plain string, micros bigint, bytes bigint"
    )
    return _as_deliveries(scanned_df.unionByName(skipped_df), root, feed)


def stream_deliveries(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream the CSV files arriving under `folder`, with the same schema as `list_deliveries`.

    Spark's file source skips empty files and names starting with `_` or `.`.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files = reader.load(
        folder,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
        maxFilesPerTrigger=_FILES_PER_BATCH,
    )
    return _as_deliveries(
        _select_file_metadata(files), Location(spark, folder).absolute(), feed
    )


def open_deliveries(deliveries: DataFrame) -> CsvFiles:
    """Read each delivery's records from its inline `body` or from the file at its `path`."""
    if "body" in deliveries.columns:
        return CsvFiles.of(deliveries)
    deliveries = _with_readable_paths(
        materialize(deliveries.select(*FILE_COLUMNS, "path"))
    )
    paths = [literal_path(row.path) for row in deliveries.select("path").collect()]
    records = materialize(_records(deliveries.sparkSession, paths))
    # Aggregate only the positions: including the record text would force a sort-based aggregate.
    offsets = materialize(
        records.groupBy("plain").agg(F.min("place").alias("place")).drop("plain")
    )
    headers = records.join(offsets, "place", "left_semi")
    headers = materialize(
        headers.select("plain", F.struct("place", "record").alias("first"))
    )
    files = deliveries.withColumn("plain", _strip_scheme_column(F.col("path")))
    files = files.join(headers, "plain", "left").withColumn("top", F.col("first.place"))
    header = csv_text.header(F.coalesce("first.record", F.lit(""))).alias("header")
    files = materialize(files.select(*FILE_COLUMNS, header, "plain", "top"))
    chunks = lookup(records, files, ["plain"], "inner", spread_by=["place"]).select(
        *FILE_COLUMNS,
        "header",
        (F.col("place") - F.col("top")).alias("first_no"),
        F.array("record").alias("records"),
    )
    return CsvFiles(files.select(*FILE_COLUMNS, "header"), chunks)


def find_deliveries(spark: SparkSession, source: str, feed: str) -> DataFrame:
    """Return the deliveries at `source`, a folder of CSV files or a stored deliveries table."""
    table = StoredTable(spark, source)
    return table.read() if table.exists() else list_deliveries(spark, source, feed)


def read_csv_files(spark: SparkSession, source: str) -> CsvFiles:
    """Read the records of all CSV deliveries at `source`. Raise if there are no deliveries."""
    return open_deliveries(find_deliveries(spark, source, ""))


def read_csv_paths(spark: SparkSession, folder: str, paths: list[str]) -> CsvFiles:
    """Read the given files under `folder` as CSV, regardless of their extension."""
    file_rows = [(path, _strip_scheme(path), 0, 0) for path in paths]
    files = create_small_dataframe(
        spark, file_rows, "path string, plain string, micros bigint, bytes bigint"
    )
    return open_deliveries(
        _as_deliveries(files, Location(spark, folder).absolute(), "")
    )


def _strip_scheme(path: str) -> str:
    """Strip the URI scheme, since Spark and Hadoop follow it with different numbers of slashes."""
    return re.sub(r"\A[^/]*/+", "/", path)


def _strip_scheme_column(path: Column) -> Column:
    return F.regexp_replace(path, r"\A[^/]*/+", "/")


def _decoded_file_path() -> Column:
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _select_file_metadata(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        _decoded_file_path().alias("path"),
        _strip_scheme_column(_decoded_file_path()).alias("plain"),
        F.unix_micros("modificationTime").alias("micros"),
        F.col("length").alias("bytes"),
    )


def _as_deliveries(files: DataFrame, root: str, feed: str) -> DataFrame:
    relative_path = F.nullif(
        F.substr("plain", F.lit(len(_strip_scheme(root).rstrip("/")) + 2)), F.lit("")
    )
    file_name = F.coalesce(relative_path, F.lit(posixpath.basename(root)))
    return files.select(
        F.shiftrightunsigned(F.xxhash64(file_name, "micros", "bytes"), 1).alias(
            "drop_id"
        ),
        F.lit(feed).alias("feed"),
        file_name.alias("file_name"),
        from_epoch_micros(F.col("micros")).alias("dropped_at"),
        "path",
        "bytes",
    )


def _with_readable_paths(deliveries: DataFrame) -> DataFrame:
    """Point `path` at a scratch copy for `_`-prefixed files, which Spark's readers skip."""
    is_hidden = F.substring_index("path", "/", -1).startswith("_")
    folder = Location(
        deliveries.sparkSession, scratch_folder(deliveries.sparkSession, "unhidden")
    )
    copy_path = F.concat(
        F.lit(f"{folder.absolute()}/"), F.col("drop_id").cast("string")
    )
    if not deliveries.filter(is_hidden).isEmpty():
        folder.make_folder()
        copy_files(deliveries.filter(is_hidden).select("path", copy_path))
    return deliveries.withColumn(
        "path", F.when(is_hidden, copy_path).otherwise(F.col("path"))
    )


def _records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each raw `record` with its file path and a position (`place`) increasing in file order.

    The files share no schema, so they are read as a single column. The reader returns multi-cell
    records unparsed in the corrupt-record column, and single-cell records as the parsed value.
    """
    raw_df = spark.read.csv(
        paths,
        "only_cell string, written string",
        escape='"',
        multiLine=True,
        lineSep="\n",
        columnNameOfCorruptRecord="written",
    )

    def strip_bom_and_cr(column_name: str) -> Column:
        return F.regexp_replace(column_name, r"\A\x{FEFF}|\r\z", "")

    value = F.coalesce(strip_bom_and_cr("only_cell"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    is_blank_line = F.isnull("written") & F.isnotnull("only_cell") & (value == "")
    return raw_df.filter(~is_blank_line).select(
        _strip_scheme_column(_decoded_file_path()).alias("plain"),
        F.monotonically_increasing_id().alias("place"),
        F.coalesce(F.ltrim(strip_bom_and_cr("written"), F.lit("\n")), quoted).alias(
            "record"
        ),
    )
