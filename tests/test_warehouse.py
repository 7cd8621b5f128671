"""Tests for warehouse loads: stable surrogate keys, rejected rows and idempotency."""

import datetime as dt
from unittest import mock

import pytest

from assaylake.gold.layer import STAR_TABLES, build_gold
from assaylake.silver.lab import build_silver_lab
from assaylake.sources.tables import read_table
from assaylake.warehouse import duckdb_sql, queries, staging, star
from assaylake.warehouse.catalog import TableSpec, Warehouse
from tests.samples import make_drug_feed_row, make_lab_archive_row
from tests.support import SimulatedCrash, assert_matches_sql, tuples, write_files

STAR = (star.DIM_DATE, star.DIM_PATIENT, star.DIM_TEST_TYPE, star.FACT)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    with Warehouse.scratch(spark) as scratch_warehouse:
        yield scratch_warehouse


def test_fact_table_matches_sql_and_has_unique_keys(as_if_large, any_data):
    fact_df = queries.warehouse_star_load(as_if_large, any_data)
    assert_matches_sql(fact_df.drop("fact_key"), duckdb_sql.LOADED_FACTS, any_data)
    keys = [key for (key,) in tuples(fact_df, "fact_key")]
    assert len(set(keys)) == len(keys) and all(key > 0 for key in keys)


def test_new_patients_match_sql_and_get_keys_above_existing_max(as_if_large, any_data):
    dim_patient_df = queries.dim_patient_append(as_if_large, any_data)
    assert_matches_sql(
        dim_patient_df.drop("patient_key"), duckdb_sql.APPENDED_PATIENTS, any_data
    )
    rows = tuples(dim_patient_df, "patient_key", "old_key")
    max_old_key = max([0, *(old_key for _, old_key in rows if old_key is not None)])
    assert len({key for key, _ in rows}) == len(rows)
    assert all(
        key > max_old_key if old_key is None else key == old_key
        for key, old_key in rows
    )


def test_star_load_is_idempotent_across_failures_and_reruns(
    spark, warehouse, awkward, tmp_path
):
    gold = build_gold(
        read_table(spark, awkward, "lab_archive"), str(tmp_path), STAR_TABLES
    )
    with mock.patch.object(
        star, "load_fact", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        star.load_star(warehouse, gold)
    dimensions = [tuples(warehouse.read(spec)) for spec in STAR[:3]]
    for _ in range(2):
        assert star.load_star(warehouse, gold) == warehouse.read(star.FACT).count() > 0
        assert [tuples(warehouse.read(spec)) for spec in STAR[:3]] == dimensions

    for dimension_rows, key_column in zip(
        dimensions, ["result_date", "patient_id", "test_type"]
    ):
        referenced_keys = {
            key for (key,) in tuples(warehouse.read(star.FACT), key_column)
        } - {None}
        assert referenced_keys <= {row[1] for row in dimension_rows}


def test_constraint_violations_are_rejected_with_reason(warehouse, table, tmp_path):
    rows = [
        make_lab_archive_row("half", 0.5),
        make_lab_archive_row("less", 0.499),
        make_lab_archive_row(None),
        make_lab_archive_row("bytes", patient_id="é" * 33),
        make_lab_archive_row("ages", completed_time=dt.datetime(9025, 1, 1)),
    ]
    star.load_star(
        warehouse, build_gold(table("lab_archive", rows), str(tmp_path), STAR_TABLES)
    )
    loaded_rows = tuples(
        warehouse.read(star.FACT), "lab_result_id", "turnaround_minutes"
    )
    assert loaded_rows == [("half", 1), ("less", 0)]
    assert dict(
        tuples(warehouse.rejects(star.FACT).read(), "lab_result_id", "reason")
    ) == {
        None: "lab_result_id: not_null",
        "bytes": "patient_id: max_length",
        "ages": "turnaround_minutes: integer_range",
    }
    assert tuples(warehouse.rejects(star.DIM_PATIENT).read(), "patient_id") == [
        ("é" * 33,)
    ]


def test_copy_maps_csv_columns_by_position_and_parquet_by_name(
    spark, warehouse, tmp_path
):
    spec = TableSpec("pairs", "id bigint, label string")
    warehouse.create(spec)
    staging.copy_csv(
        warehouse, spec, write_files(tmp_path / "csv", {"a.csv": "label,id\r\n1,a\r\n"})
    )
    spark.sql("SELECT 'b' AS label, 2 AS id").write.parquet(f"{tmp_path}/parquet")
    staging.copy_parquet(warehouse, spec, f"{tmp_path}/parquet")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        staging.copy_csv(
            warehouse, spec, write_files(tmp_path / "bad", {"a.csv": "a,b\n3,c\nx,d"})
        )
    assert tuples(warehouse.read(spec)) == [(1, "a"), (2, "b")]


def test_malformed_stock_reports_are_rejected_with_raw_values(warehouse, table):
    reports = [
        make_drug_feed_row(1),
        make_drug_feed_row(2, quantity="NA", expiry_date="31.02.2025"),
    ]
    staging.load_stock_reports(warehouse, table("drug_feed", reports))
    assert tuples(warehouse.read(staging.DRUG_INVENTORY), "src_row", "quantity") == [
        (1, 1)
    ]
    rejected_df = warehouse.rejects(staging.DRUG_INVENTORY).read()
    rejected_rows = tuples(rejected_df, "quantity", "expiry_date", "bad_column")
    assert rejected_rows == [("NA", "31.02.2025", "expiry_date")]


def test_scratch_warehouse_drops_schema_on_exit_but_data_stays_readable(spark):
    spec = TableSpec("numbers", "id bigint")
    with Warehouse.scratch(spark) as scratch_warehouse:
        scratch_warehouse.create(spec)
        scratch_warehouse.append(spec, spark.range(3))
        df = scratch_warehouse.read(spec)
    assert (
        not spark.catalog.databaseExists(scratch_warehouse.schema) and df.count() == 3
    )
