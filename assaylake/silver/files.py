"""Build Silver directly from source files with differing schemas."""

import functools
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import cells
from assaylake.operators.dedup import keep_first
from assaylake.operators.frames import union_by_name
from assaylake.operators.inference import (
    NUMERIC_TYPES,
    comparable_number,
    inferred_type,
)
from assaylake.operators.skew import lookup
from assaylake.schemas import (
    LAB_RAW_COLUMNS,
    LAB_REQUIRED,
    RECORD_ORDER,
    require_columns,
)
from assaylake.session import materialize, run_concurrently, shuffle_partitions
from assaylake.silver.lab import clean_lab
from assaylake.sources.csv_format import csv_writer
from assaylake.sources.deliveries import (
    OTHER_CELLS,
    CsvFiles,
    non_null_cells,
    has_duplicate_columns,
    expand_cells_to_columns,
    overflow_columns,
)
from assaylake.sources.stored import StoredTable

# Number of input records per output part file. Each part is written by one task.
RECORDS_PER_PART = 250_000
_OUTPUTS_PER_TASK = 8


def build_silver_lab_from_files(
    files: CsvFiles, target: str, rejects: str
) -> DataFrame:
    """Overwrite Silver with each result's first valid record, and `rejects` with rejected records.

    Each required column must appear in at least one file. Extra columns are preserved, and those
    that collide with a reserved column name get the prefix `delivered `.
    """
    column_names = files.column_names()
    other_cells = F.col(OTHER_CELLS)
    require_columns(column_names, LAB_REQUIRED)
    extra_columns = expand_cells_to_columns(
        other_cells,
        [name for name in column_names if name not in LAB_RAW_COLUMNS],
        ["result_date"],
    )
    extra_columns += overflow_columns(other_cells, column_names)
    raw_df = files.aligned(LAB_RAW_COLUMNS).select(
        *LAB_RAW_COLUMNS, *extra_columns, *RECORD_ORDER
    )
    spark = raw_df.sparkSession
    results = run_concurrently(
        spark,
        {
            target: lambda: StoredTable(spark, target).overwrite(
                clean_lab(raw_df, RECORD_ORDER)
            ),
            rejects: lambda: StoredTable(spark, rejects).overwrite(files.rejected()),
        },
    )
    return results[target]


def get_complete_unique_records(files: CsvFiles) -> DataFrame:
    """Return records with no missing values, keeping the first of any duplicates within a file.

    Values remain strings, and completeness is checked against each file's own header.
    """
    has_all_columns = F.size("cells") == F.col("width")
    has_missing_values = F.arrays_overlap("cells", F.lit(list(cells.MISSING_TOKENS)))
    return (
        files.accepted()
        .filter(has_all_columns & ~has_missing_values)
        .groupBy("drop_id", "file_name", "cells")
        .agg(F.min("record_no").alias("record_no"))
    )


def clean_per_file(files: CsvFiles, target: str) -> tuple[DataFrame, DataFrame]:
    """Write each file's complete, deduplicated records as CSV with its own normalized header.

    Each run creates a folder under `target`, with one output folder per file name and delivery id.
    Large files are split into ordered part files, each with the header. A file with no remaining
    records produces a header-only output. Headers are written as data rows, so one Spark write
    handles all files with the same number of columns.

    Returns the cleaned records, and the `drop_id`, `file_name` and `path` of every output.
    """
    spark = files.files.sparkSession
    headers_df = materialize(
        files.files.filter((F.size("header") > 0) & ~has_duplicate_columns())
    )
    records_df = materialize(
        _assign_output_partitions(get_complete_unique_records(files)),
        partition_by=["columns"],
    )
    run_dir = f"{target}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    last_parts_df = (
        records_df.filter("part > 0")
        .groupBy("drop_id")
        .agg(F.max("part").alias("last_part"))
    )
    header_rows_df = headers_df.withColumns(
        {"cells": F.col("header"), "record_no": F.lit(0)}
    )
    outputs_df = materialize(
        _assign_output_partitions(header_rows_df)
        .join(last_parts_df, "drop_id", "left")
        .fillna(0, "last_part")
    )
    header_rows_df = outputs_df.withColumn(
        "part", F.explode(F.sequence(F.lit(0), "last_part"))
    )

    def write_group(num_columns: int, num_files: int, last_part: int) -> None:
        base_partitions = min(
            shuffle_partitions(spark), num_files // _OUTPUTS_PER_TASK + 1
        )
        partition_id = (
            F.pmod(F.hash("drop_id"), F.lit(base_partitions)) + F.col("part")
        ).cast("int")
        sorted_df = (
            union_by_name([records_df, header_rows_df.select(*records_df.columns)])
            .filter(F.col("columns") == num_columns)
            .repartitionById(base_partitions + last_part, partition_id)
            .withColumn("file", _output_name())
            .sortWithinPartitions("file", "record_no")
            .select("file", *(F.col("cells")[i] for i in range(num_columns)))
        )
        csv_writer(sorted_df).partitionBy("file").csv(
            f"{run_dir}/columns={num_columns}", header=False
        )

    groups = (
        outputs_df.groupBy("columns").agg(F.count("*"), F.max("last_part")).collect()
    )
    run_concurrently(
        spark, {str(group): functools.partial(write_group, *group) for group in groups}
    )

    path = F.concat(
        F.lit(f"{run_dir}/columns="), "columns", F.lit("/file="), _output_name()
    )
    cleaned_df = lookup(
        records_df,
        headers_df.select("drop_id", "header"),
        ["drop_id"],
        spread_by=["record_no"],
    )
    return cleaned_df, outputs_df.select("drop_id", "file_name", path.alias("path"))


def _assign_output_partitions(df: DataFrame) -> DataFrame:
    part = F.floor(F.greatest(F.col("record_no") - 1, F.lit(0)) / RECORDS_PER_PART)
    return df.withColumns({"part": part, "columns": F.size("cells")})


def _output_name() -> Column:
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.csv\z", ""), r"[^\w.-]", "_"
    )
    return F.concat_ws(".", F.substring(stem, 1, 180), "drop_id", F.lit("csv"))


def clean_any_schema(files: CsvFiles) -> DataFrame:
    """Drop blank records and deduplicate across all files, keeping the first occurrence.

    Each record is a sparse `cells` map of non-null values, so its size does not grow with columns
    found only in other files. All-numeric columns are compared by numeric value.
    """
    records_df = materialize(
        files.accepted().select(*RECORD_ORDER, non_null_cells().alias("cells"))
    )
    types_df = (
        records_df.select(F.explode("cells").alias("name", "cell"))
        .groupBy("name")
        .agg(inferred_type(F.col("cell")).alias("kind"))
    )
    numeric_columns = [
        row.name
        for row in types_df.filter(F.col("kind").isin(*NUMERIC_TYPES)).collect()
    ]

    def normalize_value(name: Column, value: Column) -> Column:
        return F.when(name.isin(numeric_columns), comparable_number(value)).otherwise(
            value
        )

    dedup_key = F.sort_array(
        F.map_entries(F.transform_values("cells", normalize_value))
    )
    return keep_first(records_df.filter(F.size("cells") > 0), [dedup_key], RECORD_ORDER)


def build_silver_any_schema(files: CsvFiles, target: str) -> DataFrame:
    """Overwrite the CSV table at `target` with the cleaned records, using the merged schema.

    Returns the records in the same format as `clean_any_schema`.
    """
    column_names = files.column_names()
    records_df = materialize(clean_any_schema(files))
    if column_names:
        columns = (F.col("cells")[name].alias(name) for name in column_names)
        wide_df = records_df.select(
            *columns, *overflow_columns(F.col("cells"), column_names)
        )
        StoredTable(records_df.sparkSession, target, "csv").overwrite(wide_df)
    return records_df
