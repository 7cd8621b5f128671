"""Transform raw lab rows into Silver, with one row per result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import cells, turnaround
from assaylake.functions.names import column
from assaylake.operators.dedup import keep_first, keep_last
from assaylake.operators.frames import where_computed
from assaylake.schemas import (
    LAB_KEYS,
    LAB_OPTIONAL,
    LAB_REQUIRED,
    LAB_TIMES,
    SILVER_COLUMNS,
    SOURCE_ORDER,
    data_columns,
    require_columns,
)
from assaylake.sources.stored import StoredTable

# Sort key for versions of a result; the latest version sorts last.
VERSION_ORDER = ("completed_time", *SOURCE_ORDER)

COLUMN_PARSERS = {
    "result_value": cells.number,
    "collected_time": cells.lab_time,
    "completed_time": cells.lab_time,
}


def coerce_lab(raw_df: DataFrame) -> DataFrame:
    """Cast raw lab columns. Missing and unparseable values become null; no rows are dropped.

    Timestamps are in UTC, while `result_date` is the collection date as reported by the site.
    Extra columns follow the required ones in their original order.
    """
    require_columns(raw_df.columns, LAB_REQUIRED)
    string_columns = data_columns(
        name for name, dtype in raw_df.dtypes if dtype == "string"
    )
    cast_exprs = {name: cells.text(column(name)) for name in string_columns}
    cast_exprs |= {
        name: parse(F.col(name).cast("string"))
        for name, parse in COLUMN_PARSERS.items()
    }
    cast_exprs["result_date"] = cells.lab_date(F.col("collected_time").cast("string"))
    extra_columns = [name for name in raw_df.columns if name not in SILVER_COLUMNS]
    return raw_df.select(
        *(
            cast_exprs[name].alias(name) if name in cast_exprs else column(name)
            for name in (*SILVER_COLUMNS, *extra_columns)
        )
    )


def has_keys() -> Column:
    """Check that a typed row has non-null result, patient and test keys."""
    has_result, has_patient, has_test = (F.col(name).isNotNull() for name in LAB_KEYS)
    return has_result & has_patient & has_test


def get_valid_lab_rows(raw_df: DataFrame) -> DataFrame:
    """Return typed rows with non-null keys, including duplicates and corrections."""
    return coerce_lab(raw_df).filter(has_keys())


def filter_valid_times(typed_df: DataFrame) -> DataFrame:
    """Filter newly cast rows to those with both timestamps present and in chronological order."""
    return where_computed(typed_df, turnaround.is_valid(), LAB_TIMES)


def clean_lab(raw_df: DataFrame, order_by: Sequence[str] = SOURCE_ORDER) -> DataFrame:
    """Return each result's first row with valid keys, even if its value or times are invalid."""
    return keep_first(get_valid_lab_rows(raw_df), ["lab_result_id"], order_by)


def get_latest_lab_results(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each result, so corrections take precedence."""
    return keep_last(get_valid_lab_rows(raw_df), ["lab_result_id"], VERSION_ORDER)


def get_latest_lab_results_with_delivery_counts(raw_df: DataFrame) -> DataFrame:
    """Return the core columns of `get_latest_lab_results` with a count of valid `deliveries`."""
    version = F.struct(*SILVER_COLUMNS[1:], *SOURCE_ORDER)
    return (
        get_valid_lab_rows(raw_df)
        .groupBy("lab_result_id")
        .agg(
            F.max_by(version, F.struct(*VERSION_ORDER)).alias("latest"),
            F.count("*").alias("deliveries"),
        )
        .select("lab_result_id", "latest.*", "deliveries")
    )


def build_silver_lab(
    bronze_df: DataFrame,
    target: str,
    file_format: str = "parquet",
    keep_latest: bool = False,
) -> DataFrame:
    """Rebuild the Silver table at `target` from all of Bronze and return the written table.

    The table always starts with the same fourteen columns, so that it can be loaded by position.
    """
    silver_df = (
        get_latest_lab_results(bronze_df) if keep_latest else clean_lab(bronze_df)
    )
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in LAB_OPTIONAL
        if name not in silver_df.columns
    }
    column_order = dict.fromkeys(
        (*SILVER_COLUMNS, *LAB_OPTIONAL, *SOURCE_ORDER, *silver_df.columns)
    )
    output_df = silver_df.withColumns(missing_columns).select(
        *map(column, column_order)
    )
    return StoredTable(bronze_df.sparkSession, target, file_format).overwrite(output_df)
