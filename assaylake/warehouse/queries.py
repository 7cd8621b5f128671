"""Warehouse jobs that read tables from a data directory and load a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.gold.dimensions import date_dimension
from assaylake.gold.layer import STAR_TABLES, build_gold
from assaylake.operators.frames import union_labelled
from assaylake.schemas import SOURCE_ORDER, STOCK_RAW_COLUMNS
from assaylake.session import run_concurrently, scratch_folder
from assaylake.silver.lab import build_silver_lab, clean_lab
from assaylake.sources.tables import read_table, table_path
from assaylake.warehouse import staging, star
from assaylake.warehouse.catalog import Warehouse

REPORTING_URL_SETTING = "spark.assaylake.reporting.url"
REPORTING_SCHEMA_SETTING = "spark.assaylake.reporting.schema"


def _load_existing_patients(warehouse: Warehouse, data_dir: str) -> None:
    warehouse.create(star.DIM_PATIENT)
    warehouse.append(
        star.DIM_PATIENT, read_table(warehouse.spark, data_dir, "warehouse_patients")
    )


def warehouse_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold layer, load it into the star schema and return the fact table."""
    silver_df = read_table(spark, data_dir, "lab_archive")
    gold_tables = build_gold(silver_df, scratch_folder(spark, "gold"), STAR_TABLES)
    with Warehouse.scratch(spark) as warehouse:
        _load_existing_patients(warehouse, data_dir)
        star.load_star(warehouse, gold_tables)
        return warehouse.read(star.FACT)


def warehouse_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse date dimension from the Silver archive and return it."""
    with Warehouse.scratch(spark) as warehouse:
        warehouse.create(star.DIM_DATE)
        star.load_dates(
            warehouse, date_dimension(read_table(spark, data_dir, "lab_archive"))
        )
        return warehouse.read(star.DIM_DATE)


def dim_patient_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new patients from the lab feed and return the updated patient dimension."""
    silver_df = clean_lab(read_table(spark, data_dir, "lab_feed"))
    key_col = F.col("patient_key")
    with Warehouse.scratch(spark) as warehouse:
        _load_existing_patients(warehouse, data_dir)
        is_new = key_col > star.load_dimension_members(
            warehouse, star.DIM_PATIENT, silver_df
        )
        patients_df = warehouse.read(star.DIM_PATIENT)
    return patients_df.select(
        "patient_id",
        F.when(~is_new, key_col).alias("old_key"),
        key_col,
        is_new.alias("is_new"),
    )


def check_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse constraint violations in the Silver archive and the patient dimension."""
    checks = {
        "lab_archive": star.result_violations,
        "warehouse_patients": star.patient_violations,
    }
    reports = {
        name: check(read_table(spark, data_dir, name)) for name, check in checks.items()
    }
    return union_labelled(reports, "table_name")


def copy_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Silver archive's Parquet files to a staging table and return that table."""
    table_spec = staging.LAB_TABLES[0]
    with Warehouse.scratch(spark) as warehouse:
        warehouse.create(table_spec)
        staging.copy_parquet(warehouse, table_spec, table_path(data_dir, "lab_archive"))
        return warehouse.read(table_spec)


def copy_csv_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock report cast to the inventory types, with its first unparseable column."""
    raw_df = read_table(spark, data_dir, "drug_feed").select(
        *SOURCE_ORDER, *STOCK_RAW_COLUMNS
    )
    with Warehouse.scratch(spark) as warehouse:
        return staging.load_stock_reports(warehouse, raw_df)
