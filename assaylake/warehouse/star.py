"""Idempotent loads from the Gold layer into the warehouse star schema.

Gold regenerates its surrogate keys on every run, but warehouse keys must be stable. Dimensions
are therefore append-only with their own surrogate keys, and the fact table is fully refreshed.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times, turnaround
from assaylake.gold.fact import LOOKUP_KEYS
from assaylake.operators.constraints import (
    FitsInteger,
    MaxLength,
    NotNull,
    Unique,
    count_violations,
)
from assaylake.operators.keys import assign_surrogate_keys
from assaylake.session import materialize, run_concurrently
from assaylake.warehouse.catalog import TableSpec, Warehouse

log = logging.getLogger(__name__)

ID_BYTES, NAME_BYTES = 64, 255

RESULT_RULES = (
    NotNull("lab_result_id"),
    NotNull("patient_id"),
    NotNull("test_type"),
    MaxLength("lab_result_id", ID_BYTES),
    MaxLength("patient_id", ID_BYTES),
    MaxLength("admission_id", ID_BYTES),
    MaxLength("test_type", NAME_BYTES),
)

DIM_DATE = TableSpec(
    "dim_date",
    "date_key int, full_date date, year smallint, month smallint, day smallint, "
    "day_of_week smallint, week_of_year smallint, month_name string, day_name string, "
    "is_weekend boolean",
    sorted_by=["full_date"],
)
DIM_PATIENT = TableSpec(
    "dim_patient",
    "patient_key bigint, patient_id string",
    rules=[NotNull("patient_id"), MaxLength("patient_id", ID_BYTES)],
    sorted_by=["patient_id"],
)
DIM_TEST_TYPE = TableSpec(
    "dim_test_type",
    "test_type_key bigint, test_type string",
    rules=[NotNull("test_type"), MaxLength("test_type", NAME_BYTES)],
    sorted_by=["test_type"],
)
FACT = TableSpec(
    "fact_lab_turnaround",
    "fact_key bigint, lab_result_id string, patient_id string, admission_id string, "
    "test_type string, collected_time timestamp_ntz, completed_time timestamp_ntz, "
    "result_date date, turnaround_minutes int",
    rules=[*RESULT_RULES, FitsInteger("turnaround_minutes")],
    sorted_by=[*LOOKUP_KEYS, "lab_result_id"],
)


def conform_dates(gold_df: DataFrame) -> DataFrame:
    """Conform the Gold date dimension to the warehouse schema, adding ISO week and weekend flag."""
    date_col = F.col("full_date")
    renamed_df = gold_df.withColumnsRenamed(
        {"date": "full_date", "date_id": "date_key"}
    )
    new_cols = {
        "week_of_year": F.weekofyear(date_col),
        "is_weekend": times.is_weekend(date_col),
    }
    return DIM_DATE.conform(renamed_df.withColumns(new_cols))


def load_dates(warehouse: Warehouse, gold_df: DataFrame) -> None:
    """Append dates that are not already in the date dimension."""
    existing_df = warehouse.read(DIM_DATE)
    warehouse.append(
        DIM_DATE, conform_dates(gold_df).join(existing_df, "date_key", "left_anti")
    )


def load_dimension_members(
    warehouse: Warehouse, table_spec: TableSpec, df: DataFrame
) -> int:
    """Append new dimension members from `df` and quarantine those that violate a constraint.

    Returns the previous maximum surrogate key (at least 0). All new keys are greater.
    """
    key_col, id_col = table_spec.schema.names
    existing_df = warehouse.read(table_spec)
    incoming_df = df.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    new_df = materialize(
        incoming_df.join(existing_df.select(id_col).distinct(), id_col, "left_anti")
    )
    valid_df, rejected_df = table_spec.screen(new_df)
    max_key = max(existing_df.agg(F.max(key_col)).first()[0] or 0, 0)
    warehouse.rejects(table_spec).overwrite(rejected_df)
    warehouse.append(
        table_spec, assign_surrogate_keys(valid_df, [id_col], key_col, after=max_key)
    )
    return max_key


def load_fact(warehouse: Warehouse, gold_df: DataFrame) -> int:
    """Overwrite the fact table from Gold, quarantine invalid rows and return the loaded count."""
    offset_micros = turnaround.micros() + times.MICROS_PER_MINUTE // 2
    rounded_minutes = F.call_function(
        "div", offset_micros, F.lit(times.MICROS_PER_MINUTE)
    )
    valid_df, rejected_df = FACT.screen(
        gold_df.withColumn("turnaround_minutes", rounded_minutes)
    )
    rejected_count = warehouse.rejects(FACT).overwrite(rejected_df).count()
    expected_count = gold_df.count() - rejected_count
    # Generate keys in the write task so they stay unique if that task is retried.
    keyed_df = FACT.in_order(valid_df).withColumn(
        "fact_key", F.monotonically_increasing_id() + 1
    )
    warehouse.replace(FACT, keyed_df, expected_count)
    log.info("Loaded %d facts and set %d aside", expected_count, rejected_count)
    return expected_count


def load_star(warehouse: Warehouse, gold: Mapping[str, DataFrame]) -> int:
    """Load the persisted Gold tables, keyed by name, and return the number of fact rows loaded.

    Dimensions are loaded first so readers never see a fact row without its dimension rows.
    """
    warehouse.create(DIM_DATE, DIM_PATIENT, DIM_TEST_TYPE, FACT)
    run_concurrently(
        warehouse.spark,
        {
            "dates": lambda: load_dates(warehouse, gold[DIM_DATE.name]),
            "patients": lambda: load_dimension_members(
                warehouse, DIM_PATIENT, gold[DIM_PATIENT.name]
            ),
            "tests": lambda: load_dimension_members(
                warehouse, DIM_TEST_TYPE, gold[DIM_TEST_TYPE.name]
            ),
        },
    )
    return load_fact(warehouse, gold[FACT.name])


def result_violations(silver: DataFrame) -> DataFrame:
    """Count the Silver rows that violate each warehouse constraint on lab results."""
    return count_violations(silver, [*RESULT_RULES, Unique("lab_result_id")])


def patient_violations(dimension: DataFrame) -> DataFrame:
    """Count the rows that violate each patient dimension constraint."""
    rules = [*DIM_PATIENT.rules, Unique("patient_id"), Unique("patient_key")]
    return count_violations(dimension, rules)
