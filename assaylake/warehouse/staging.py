"""Append-only bulk loads into typed staging tables."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assaylake.operators.frames import union_labelled
from assaylake.schemas import SOURCE_ORDER
from assaylake.session import materialize, run_concurrently
from assaylake.silver.stock import coerce_stock
from assaylake.sources.folders import read_csv_dataset, read_dataset
from assaylake.warehouse.catalog import TableSpec, Warehouse

_LAB_SCHEMA = (
    "lab_result_id string, patient_id string, admission_id string, test_type string, "
    "result_value double, unit string, collected_time timestamp_ntz, "
    "completed_time timestamp_ntz, result_date date, lab_site string, priority string, "
    "remark string, src_file string, src_row bigint"
)
_STOCK_SCHEMA = (
    "drug_code string, drug_name string, store_id string, quantity double, "
    "reorder_level double, unit_cost double, refrigerated boolean, expiry_date date, "
    "updated_at timestamp_ntz, src_file string, src_row bigint"
)

LAB_TABLES = (
    TableSpec("warehouse_lab_results", _LAB_SCHEMA),
    TableSpec("lab_results_clean", _LAB_SCHEMA),
)
DRUG_INVENTORY = TableSpec("drug_inventory", _STOCK_SCHEMA)
STOCK_TABLES = (TableSpec("warehouse_api_data", _STOCK_SCHEMA), DRUG_INVENTORY)


def copy_csv(warehouse: Warehouse, table_spec: TableSpec, source_path: str) -> None:
    """Append the CSV files at `source_path` by column position, failing on malformed values."""
    warehouse.append(
        table_spec, read_csv_dataset(warehouse.spark, source_path, table_spec.schema)
    )


def copy_parquet(warehouse: Warehouse, table_spec: TableSpec, source_path: str) -> None:
    """Append the Parquet files at `source_path` by column name."""
    warehouse.append(table_spec, read_dataset(warehouse.spark, source_path))


def load_staging(
    warehouse: Warehouse, lab_export_path: str, api_export_path: str
) -> DataFrame:
    """Append both Silver CSV exports to their staging tables and return per-table statistics.

    Each export is read once, by column position, before any write. A malformed lab value therefore
    fails the load and leaves all four tables unchanged. Unparseable stock values become null.
    """
    spark = warehouse.spark

    def read_lab_export() -> DataFrame:
        return materialize(
            read_csv_dataset(spark, lab_export_path, LAB_TABLES[0].schema)
        )

    def read_stock_export() -> DataFrame:
        string_fields = [
            StructField(name, StringType()) for name in DRUG_INVENTORY.schema.names
        ]
        typed_df = coerce_stock(
            read_csv_dataset(spark, api_export_path, StructType(string_fields))
        )
        return materialize(DRUG_INVENTORY.conform(typed_df))

    parsed_feeds = run_concurrently(
        spark, {"lab": read_lab_export, "stock": read_stock_export}
    )
    warehouse.create(*LAB_TABLES, *STOCK_TABLES)
    append_tasks = {
        table_spec.name: functools.partial(
            warehouse.append, table_spec, parsed_feeds[feed]
        )
        for feed, table_specs in {"lab": LAB_TABLES, "stock": STOCK_TABLES}.items()
        for table_spec in table_specs
    }
    run_concurrently(spark, append_tasks)
    lab_stats = _summarize_tables(warehouse, LAB_TABLES, "patient_id", "collected_time")
    stock_stats = _summarize_tables(warehouse, STOCK_TABLES, "drug_code", "updated_at")
    return union_labelled(lab_stats | stock_stats, "table_name")


def _summarize_tables(
    warehouse: Warehouse,
    table_specs: Sequence[TableSpec],
    subject_col: str,
    timestamp_col: str,
) -> dict[str, DataFrame]:
    return {
        table_spec.name: warehouse.read(table_spec).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(subject_col).alias("distinct_subjects"),
            F.count(timestamp_col).alias("timed_rows"),
            F.min(timestamp_col).alias("first_time"),
            F.max(timestamp_col).alias("last_time"),
        )
        for table_spec in table_specs
    }


def load_stock_reports(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Append valid reports to the inventory and quarantine malformed ones with their raw values.

    Returns all rows after type coercion, including `bad_column`.
    """
    is_invalid = F.col("bad_column").isNotNull()
    typed_df = materialize(
        coerce_stock(raw_df).withColumn("raw", F.when(is_invalid, F.col("raw")))
    )
    warehouse.create(DRUG_INVENTORY)
    rejected_df = typed_df.filter(is_invalid).select(
        *SOURCE_ORDER, "raw.*", "bad_column"
    )
    warehouse.rejects(DRUG_INVENTORY).append(rejected_df)
    warehouse.append(DRUG_INVENTORY, typed_df.filter(~is_invalid))
    return typed_df.drop("raw")
