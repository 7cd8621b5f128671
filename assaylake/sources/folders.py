"""Read folders written by other tools, handling mixed formats, marker files and schema drift."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assaylake.functions.names import column
from assaylake.operators.frames import normalize_columns, union_by_name
from assaylake.schemas import SOURCE_ORDER
from assaylake.sources.csv_format import read_csv
from assaylake.sources.deliveries import (
    CsvFiles,
    cell,
    non_null_cells,
    overflow_columns,
)
from assaylake.sources.filesystem import list_files, literal_path
from assaylake.sources.incoming import read_csv_paths
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable

ABSENT_COLUMNS = "absent_columns"

_OWN_FILE, _OWN_ROW = "_own_file", "_own_row"
# These values never occur in real data, so they can mark a column as missing from a file.
_MISSING_COLUMN_SENTINELS = {
    "string": uuid.uuid4().hex,
    "double": "-1.2345678901234e300",
    "bigint": "-9223372036854775807",
    "int": "-2147483647",
    **dict.fromkeys(("date", "timestamp", "timestamp_ntz"), "-9999-01-01"),
}


def read_folder(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Read the Parquet files in `folder`, falling back to CSV, and return the format and data.

    CSV columns are read as strings. Suffixes and `_success` marker files, which are skipped, are
    matched case-insensitively. Files are aligned by column name.
    """
    file_format, paths = _select_data_files(list_files(spark, folder), folder)
    return file_format, _drop_source_metadata(
        _READERS[file_format](spark, folder, paths, ())
    )


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read the Bronze table, stored table, plain folder or single file at `path`.

    Files added to a stored table's folder after the table was written are included.
    """
    return union_by_name(
        map(_drop_source_metadata, _read_dataset_parts(spark, path, ()))
    )


def read_records(
    spark: SparkSession, path: str, watched: Sequence[str] = ()
) -> DataFrame:
    """Read like `read_dataset`, with normalized column names and `src_file`/`src_row` lineage.

    Rows without both lineage columns get their source file and 1-based row number. A column missing
    from a file is indistinguishable from a stored null, so if `watched` is given, an added
    `absent_columns` array lists which of those columns are missing from each row's file.
    """

    def with_lineage(rows: DataFrame) -> DataFrame:
        if not set(SOURCE_ORDER) <= set(rows.columns):
            rows = rows.withColumns(
                {"src_file": F.col(_OWN_FILE), "src_row": F.col(_OWN_ROW)}
            )
        rows = rows.withColumn("src_row", F.col("src_row").cast("bigint"))
        return normalize_columns(rows.drop(_OWN_FILE, _OWN_ROW))

    rows = union_by_name(map(with_lineage, _read_dataset_parts(spark, path, watched)))
    return rows if watched else rows.drop(ABSENT_COLUMNS)


def read_csv_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the CSV table or folder at `path` as string columns named by the header.

    If `schema` is given, read only the leading columns and apply its names and types by position.
    """
    table = StoredTable(spark, path)
    if not table.exists():
        _, paths = _select_data_files(
            list_files(spark, table.path), table.path, ["csv"]
        )
        if schema is None:
            return _drop_source_metadata(_read_csv(spark, table.path, paths, ()))
        records = _read_validated_csv_files(spark, table.path, paths).accepted()
        values = (F.nullif(F.get("cells", i), F.lit("")) for i in range(len(schema)))
        return records.select(
            *(
                value.cast(field.dataType).alias(field.name)
                for value, field in zip(values, schema)
            )
        )
    string_fields = [StructField(name, StringType()) for name in table.read().columns]
    if schema is None:
        return read_csv(spark, table.data_paths(), StructType(string_fields))
    padding = [
        StructField(f"_{i}", StringType())
        for i in range(len(schema), len(string_fields))
    ]
    return read_csv(spark, table.data_paths(), StructType([*schema, *padding])).select(
        *schema.names
    )


def _read_dataset_parts(
    spark: SparkSession, path: str, watched: Sequence[str]
) -> list[DataFrame]:
    """Read the table and any untracked files at `path` separately, with source metadata."""
    bronze = LandedRecords(spark, path)
    table = StoredTable(spark, path)
    if bronze.exists():
        return [_with_absent_columns(bronze.read(), watched)]
    version = table.current()
    parts = []
    untracked_paths = table.loose_files(version)
    if version:
        is_parquet = version.file_format == "parquet"
        # A single task reads each CSV file sequentially, so increasing ids preserve record order.
        row_index = (
            F.col("_metadata.row_index")
            if is_parquet
            else F.monotonically_increasing_id()
        )
        lineage = {_OWN_FILE: F.col("_metadata.file_path"), _OWN_ROW: row_index + 1}
        parts.append(
            _with_absent_columns(table.read(version).withColumns(lineage), watched)
        )
    try:
        file_format, paths = _select_data_files(untracked_paths, table.path)
    except FileNotFoundError:
        if version:
            return parts
        raise
    return [*parts, _READERS[file_format](spark, table.path, paths, watched)]


def _with_absent_columns(rows: DataFrame, watched: Sequence[str]) -> DataFrame:
    absent = [name for name in watched if name not in rows.columns]
    return rows.withColumn(ABSENT_COLUMNS, F.lit(absent).cast("array<string>"))


def _drop_source_metadata(rows: DataFrame) -> DataFrame:
    return rows.drop(_OWN_FILE, _OWN_ROW, ABSENT_COLUMNS)


def _select_data_files(
    paths: Sequence[str], folder: str, formats: Sequence[str] = ("parquet", "csv")
) -> tuple[str, list[str]]:
    file_names = {path: path.rsplit("/", 1)[1].lower() for path in paths}
    for file_format in formats:
        data_paths = [
            path
            for path, name in file_names.items()
            if name.endswith(f".{file_format}") and "_success" not in name
        ]
        if data_paths:
            return file_format, data_paths
    raise FileNotFoundError(f"No {' or '.join(formats)} files under {folder}")


def _read_validated_csv_files(
    spark: SparkSession, folder: str, paths: list[str]
) -> CsvFiles:
    """Read the CSV files, raising on any rejected record since there is no quarantine table."""
    files = read_csv_paths(spark, folder, paths)
    if rejected_row := files.rejected().first():
        error_messages = {
            "long_record": "is longer than its header",
            "name_collision": "has names that collide",
        }
        location = f"Record {rejected_row.record_no} of {rejected_row.file_name} under {folder}"
        raise ValueError(f"{location} {error_messages[rejected_row.reason]}")
    return files


def _read_csv(
    spark: SparkSession, folder: str, paths: list[str], watched: Sequence[str]
) -> DataFrame:
    files = _read_validated_csv_files(spark, folder, paths)
    if not (names := files.column_names()):
        raise ValueError(f"The CSV files under {folder} have no header")
    absent = F.array_except(F.lit(list(watched)).cast("array<string>"), "header")
    return files.accepted(**{ABSENT_COLUMNS: absent}).select(
        *(F.nullif(cell(name), F.lit("")).alias(name) for name in names),
        *overflow_columns(non_null_cells(), names),
        F.col("file_name").alias(_OWN_FILE),
        F.col("record_no").alias(_OWN_ROW),
        ABSENT_COLUMNS,
    )


def _read_parquet(
    spark: SparkSession, folder: str, paths: list[str], watched: Sequence[str]
) -> DataFrame:
    """Read Parquet files, using sentinel defaults to detect missing columns in the same scan."""
    paths = list(map(literal_path, paths))
    merged_df = spark.read.option("mergeSchema", True).parquet(*paths)
    normalized_names = (
        normalize_columns(merged_df).columns if watched else merged_df.columns
    )
    fields = []
    is_absent = dict.fromkeys(watched, F.lit(True))
    cleaned = {}
    for name, field in zip(normalized_names, merged_df.schema):
        type_name = field.dataType.simpleString()
        if name in watched and type_name in _MISSING_COLUMN_SENTINELS:
            sentinel = f"CAST('{_MISSING_COLUMN_SENTINELS[type_name]}' AS {type_name})"
            field = StructField(
                field.name, field.dataType, metadata={"EXISTS_DEFAULT": sentinel}
            )
            is_absent[name] = column(field.name).eqNullSafe(F.expr(sentinel))
            cleaned[field.name] = F.when(~is_absent[name], column(field.name))
        elif name in watched:
            is_absent[name] = F.lit(False)
        fields.append(field)
    absent = F.array(*(F.when(is_absent[name], name) for name in watched)).cast(
        "array<string>"
    )
    lineage = {
        _OWN_FILE: F.col("_metadata.file_path"),
        _OWN_ROW: F.col("_metadata.row_index") + 1,
        ABSENT_COLUMNS: F.array_compact(absent),
    }
    return (
        spark.read.schema(StructType(fields))
        .parquet(*paths)
        .withColumns({**cleaned, **lineage})
    )


_READERS = {"parquet": _read_parquet, "csv": _read_csv}
