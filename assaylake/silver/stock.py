"""Parse and validate pharmacy stock reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import cells
from assaylake.operators.frames import where_computed
from assaylake.schemas import SOURCE_ORDER, STOCK_RAW_COLUMNS, require_columns

STOCK_KEY = ("store_id", "drug_code")

# Sort key for reports on the same store and drug; the current report sorts last.
REPORT_ORDER = ("updated_at", *SOURCE_ORDER)

_COLUMN_PARSERS = {
    "quantity": cells.number,
    "reorder_level": cells.number,
    "unit_cost": cells.number,
    "refrigerated": cells.boolean,
    "expiry_date": cells.stock_date,
    "updated_at": cells.stock_time,
}


def coerce_stock(raw_df: DataFrame) -> DataFrame:
    """Cast raw stock columns. Missing and unparseable values become null; no rows are dropped.

    Adds `bad_column`, the first column that failed to parse, and a `raw` struct holding the
    original values.
    """
    require_columns(raw_df.columns, STOCK_RAW_COLUMNS)
    cast_exprs = {
        name: _COLUMN_PARSERS.get(name, cells.text)(F.col(name))
        for name in STOCK_RAW_COLUMNS
    }
    parse_errors = [
        F.when(F.col(name).isNull() & cells.text(F.col("raw")[name]).isNotNull(), name)
        for name in _COLUMN_PARSERS
    ]
    typed_df = raw_df.withColumns({**cast_exprs, "raw": F.struct(*STOCK_RAW_COLUMNS)})
    return typed_df.withColumn("bad_column", F.coalesce(*parse_errors))


def get_valid_stock_reports(raw_df: DataFrame) -> DataFrame:
    """Return typed rows with a non-null store, drug, quantity and update time."""
    valid_keys_df = coerce_stock(raw_df).dropna(subset=list(STOCK_KEY))
    has_quantity_and_time = (
        F.col("quantity").isNotNull() & F.col("updated_at").isNotNull()
    )
    return where_computed(
        valid_keys_df, has_quantity_and_time, ["quantity", "updated_at"]
    )


def needs_reorder() -> Column:
    """Check whether the quantity is at or below the reorder level; false if either is null."""
    return F.coalesce(F.col("quantity") <= F.col("reorder_level"), F.lit(False))
