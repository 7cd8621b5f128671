"""End-to-end tests for the CLI jobs, from input files to the warehouse."""

import uuid

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from assaylake.cli import main
from assaylake.commands import named_queries
from assaylake.gold.layer import GOLD_TABLES
from assaylake.plans import refresh
from assaylake.sources.folders import read_dataset
from assaylake.sources.stored import StoredTable
from tests.awkward import write_table, write_tables
from tests.samples import (
    TWO_BATCHES,
    make_lab_csv,
    make_lab_feed_row,
    make_drug_feed_row,
    make_lab_archive_row,
)
from tests.support import stop_before_publishing, tuples, write_files

PUBLISHED_TABLES = [refresh.SILVER, *(f"{refresh.GOLD}/{name}" for name in GOLD_TABLES)]
STOCK_CSV = (
    "Drug Code,Drug Name,Store ID,Quantity,Reorder Level,Unit Cost,Refrigerated,Expiry Date,"
    "Updated At\nD1,Made Up,S1,12,5,1.5,True,20260101,03/01/2025\n"
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def read_published_tables(spark, root) -> dict:
    lineage_columns = ("drop_id", "landed_at")
    return {
        name: tuples(StoredTable(spark, root / name).read().drop(*lineage_columns))
        for name in PUBLISHED_TABLES
    }


def test_failed_quality_gate_leaves_silver_and_gold_unchanged(
    spark, run, tmp_path, capsys
):
    write_files(tmp_path / refresh.INCOMING, {"a.csv": make_lab_csv("L0")})
    assert run("refresh", tmp_path) == 0
    before = read_published_tables(spark, tmp_path)

    write_files(tmp_path / refresh.INCOMING, TWO_BATCHES)
    assert run("refresh", tmp_path) == 1
    assert "time_order" in capsys.readouterr().err
    assert read_published_tables(spark, tmp_path) == before

    assert run("refresh", tmp_path, "--quarantine") == 0
    quarantined_df = StoredTable(spark, tmp_path / refresh.QUARANTINE).read()
    assert tuples(quarantined_df, "lab_result_id") == [("L3",)]
    assert StoredTable(spark, tmp_path / refresh.SILVER).count() == 6


def test_refresh_recovers_from_interruption_at_any_stage(spark, run, tmp_path):
    for name in ("calm", "troubled"):
        write_files(tmp_path / name / refresh.INCOMING, TWO_BATCHES)
    for stage in ("_names", refresh.QUARANTINE, refresh.SILVER, "dim_patient"):
        with stop_before_publishing(stage):
            run("refresh", tmp_path / "troubled", "--quarantine")
    for name in ("calm", "troubled"):
        assert run("refresh", tmp_path / name, "--quarantine") == 0
    assert read_published_tables(spark, tmp_path / "troubled") == read_published_tables(
        spark, tmp_path / "calm"
    )


def test_quality_gate_reads_all_files_and_reports_first_failure(run, tmp_path, capsys):
    def write_and_check(**files: list[dict]) -> tuple[int, str]:
        for name, rows in files.items():
            write_table(tmp_path / f"{name}.parquet", "lab_archive", rows)
        return run("check-silver", tmp_path), capsys.readouterr().err

    for files, expected_code, expected_message in [
        ({}, 1, "No parquet or csv files"),
        ({"a": []}, 1, "not_empty"),
        ({"b": [make_lab_archive_row("L1", 0)]}, 0, ""),
        ({"c": [make_lab_archive_row("L2", -0.001)]}, 1, "time_order"),
        (
            {"d": [make_lab_archive_row("L3", patient_id=None)]},
            1,
            "patient_id_not_null",
        ),
    ]:
        exit_code, stderr = write_and_check(**files)
        assert exit_code == expected_code and expected_message in stderr

    assert (
        run("check-silver", write_files(tmp_path / "csv", {"a.csv": "unit\ng\n"})) == 1
    )
    assert "required_columns with 8" in capsys.readouterr().err


def test_columns_missing_from_some_files_are_reported_or_derived(
    spark, run, tmp_path, capsys
):
    silver_path = tmp_path / "silver"
    write_table(
        silver_path / "new.parquet", "lab_archive", [make_lab_archive_row("L1")]
    )
    legacy_table = pq.read_table(silver_path / "new.parquet").drop_columns(
        ["admission_id", "result_date"]
    )
    pq.write_table(legacy_table, silver_path / "old.parquet")
    assert run("check-silver", silver_path) == 1
    assert "2 violation(s): admission_id, result_date" in capsys.readouterr().err
    assert run("gold-summaries", silver_path, tmp_path / "gold") == 0
    assert tuples(
        read_dataset(spark, f"{tmp_path}/gold/daily_summary"), "total_tests"
    ) == [(2,)]


def test_refresh_lands_api_feed_and_cleans_it_only_after_gate_passes(
    spark, run, tmp_path
):
    write_files(tmp_path / refresh.INCOMING, TWO_BATCHES)
    write_files(
        tmp_path / refresh.INCOMING_API, {"a.csv": STOCK_CSV, "b.csv": "Quantity\n1\n"}
    )
    assert run("refresh", tmp_path) == 1
    assert read_dataset(spark, f"{tmp_path}/{refresh.BRONZE_API}").count() == 2
    assert not (tmp_path / refresh.SILVER_API).exists()

    write_files(
        tmp_path / refresh.INCOMING_API,
        {"b.csv": "Batch No.,Quantity,Src Row\nB7,2,x\n"},
    )
    for job in (["refresh", tmp_path, "--quarantine"], ["refresh-api", tmp_path]):
        assert run(*job) == 0
        typed_df = read_dataset(spark, f"{tmp_path}/{refresh.SILVER_API}")
        actual = tuples(
            typed_df, "src_file", "quantity", "batch_no.", "delivered src_row"
        )
        assert actual == [("a.csv", 12, None, None), ("b.csv", 2, "B7", "x")]


def test_incremental_jobs_update_gold_written_by_refresh(spark, run, tmp_path):
    write_files(
        tmp_path / "lake" / refresh.INCOMING, {"a.csv": make_lab_csv("L1", "L2", "L3")}
    )
    write_table(
        tmp_path / "late.parquet",
        "lab_feed",
        [make_lab_feed_row("L1", 90), make_lab_feed_row("L4", 20)],
    )
    write_table(
        tmp_path / "live.parquet",
        "lab_feed",
        [make_lab_feed_row("L2", 75), make_lab_feed_row("L3", 5)],
    )
    write_files(tmp_path / "public", {"notes.txt": "mine"})
    schema = f"dw_{uuid.uuid4().hex}"
    jobs = f"""
        refresh @lake
        publish @lake @public
        merge-fact @late.parquet @lake/gold/fact_lab_turnaround
        stream-fact @live.parquet @lake/gold/fact_lab_turnaround
        backfill-days @lake/silver/lab_results @late.parquet @lake/gold/daily_summary
        load-star @lake/gold {schema} @warehouse
        publish @lake @public
    """
    for job in jobs.strip().splitlines():
        assert run(*job.replace("@", f"{tmp_path}/").split()) == 0, job

    expected_minutes = [("L1", 90), ("L2", 75), ("L3", 60), ("L4", 20)]
    published_fact = pq.read_table(tmp_path / "public/gold/fact_lab_turnaround")
    for fact in (spark.table(f"{schema}.fact_lab_turnaround"), published_fact):
        assert tuples(fact, "lab_result_id", "turnaround_minutes") == expected_minutes
    daily_summary = ds.dataset(
        tmp_path / "public/gold/lab_results/daily_summary.csv", format="csv"
    )
    assert tuples(
        daily_summary.to_table(), "total_tests", "avg_turnaround_minutes"
    ) == [(4, 50)]
    assert (tmp_path / "public" / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize(("minutes", "exit_code"), [(5, 0), (-5, 1)])
def test_api_feed_is_converted_only_if_quality_gate_passes(
    spark, run, tmp_path, capsys, minutes, exit_code
):
    drug_rows = [
        make_drug_feed_row(row, drug_name=f"drug {row}") for row in range(1, 12)
    ]
    data_dir = write_tables(
        tmp_path,
        {"lab_feed": [make_lab_feed_row("L1", minutes)], "drug_feed": drug_rows},
    )
    root = tmp_path / "lake"
    feed_paths = f"{data_dir}/lab_feed.parquet", f"{data_dir}/drug_feed.parquet"
    assert run("refresh-silver", *feed_paths, root) == exit_code
    passed = exit_code == 0
    stdout = capsys.readouterr().out
    assert StoredTable(spark, root / refresh.SILVER).exists() == passed
    assert (root / refresh.SILVER_API).exists() == passed
    assert ("drug 5" in stdout) == passed and "drug 6" not in stdout


@pytest.mark.parametrize(
    "job",
    [
        "stream-silver #lab_feed @out",
        "stream-fact #lab_feed @out",
        "stream-stock #drug_feed @out",
        "stream-hours #lab_feed @out",
        "stream-pending #lab_feed @out",
        "stream-quality #lab_feed @out @accepted @quarantine",
        "stream-alerts #lab_feed #test_catalog @out",
        "stream-emergency #lab_feed #admissions @out",
    ],
)
def test_streams_process_available_data_and_stop(spark, run, awkward, tmp_path, job):
    tokens = job.replace("@", f"{tmp_path}/").split()
    args = [
        f"{awkward}/{token[1:]}.parquet" if token[0] == "#" else token
        for token in tokens
    ]
    assert run(*args) == 0
    assert StoredTable(spark, tmp_path / "out").count() > 0


def test_query_runs_by_name(spark, run, hospital, tmp_path):
    assert run("query", "silver_quality_gate", hospital, "--target", tmp_path) == 0
    assert StoredTable(spark, tmp_path).count() == 4
    assert all(query.__doc__ for query in named_queries().values())
    with pytest.raises(SystemExit, match="Choose from.*daily_summary"):
        run("query", "no_such_query", hospital)
