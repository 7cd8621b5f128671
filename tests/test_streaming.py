"""Tests for streaming jobs with incremental input, mid-batch failures and restarts."""

import dataclasses
import os
from collections.abc import Callable

import pytest

from assaylake import schemas
from assaylake.sources.folders import read_dataset
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table, stream_table
from assaylake.streaming import duckdb_sql as sql
from assaylake.streaming import emergency, layers, monitors
from tests.awkward import generate_edge_case_tables, write_table
from tests.samples import NOON, noon_plus, make_lab_feed_row
from tests.support import assert_rows, run_sql, settings, stop_before_publishing, tuples

SCHEMAS = {
    "lab_feed": schemas.LAB_FEED_SCHEMA,
    "drug_feed": schemas.STOCK_FEED_SCHEMA,
    "file_drops": schemas.DELIVERIES_SCHEMA,
    "admissions": schemas.ADMISSIONS_SCHEMA,
}
NUM_BATCHES = 3


@dataclasses.dataclass(frozen=True)
class StreamingCase:
    """A streaming job, the SQL for its expected output, and how many tables it writes per batch."""

    job: Callable
    expected: str
    streams: tuple[str, ...] = ("lab_feed",)
    tables_changed: int = 1


CASES = [
    StreamingCase(
        layers.land_files, sql.LANDED_RECORDS, ("file_drops",), tables_changed=3
    ),
    StreamingCase(layers.first_arrivals, sql.FIRST_ARRIVALS),
    StreamingCase(layers.upsert_fact, sql.FEED_FACT),
    StreamingCase(layers.upsert_inventory, sql.CURRENT_INVENTORY, ("drug_feed",)),
    StreamingCase(monitors.hourly_turnaround, sql.HOURLY_TURNAROUND),
    StreamingCase(monitors.check_rows, sql.FILE_QUALITY, tables_changed=3),
    StreamingCase(monitors.track_pending, sql.PENDING_RESULTS),
    StreamingCase(monitors.alert_on_breaches, sql.TARGET_ALERTS),
    StreamingCase(
        emergency.first_day_results,
        sql.FIRST_DAY_RESULTS,
        ("lab_feed", "admissions"),
        3,
    ),
]


@pytest.fixture
def spark_for_streams(as_if_large):
    with settings(as_if_large, {"spark.sql.shuffle.partitions": "2"}):
        yield as_if_large


def sort_by_arrival(rows: list[dict]) -> list[dict]:
    sort_columns = (*schemas.ARRIVAL_ORDER, *schemas.DELIVERY_ORDER)
    return sorted(
        rows, key=lambda row: [row[column] for column in sort_columns if column in row]
    )


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_output_is_unaffected_by_batching_failures_and_replays(
    spark_for_streams, awkward, tmp_path, case
):
    spark = spark_for_streams
    target = f"{tmp_path}/table"
    checkpoint = tmp_path / "checkpoint"
    job_args = {
        monitors.check_rows: [target, f"{tmp_path}/accepted", f"{tmp_path}/quarantine"],
        monitors.alert_on_breaches: [
            read_table(spark, awkward, "test_catalog"),
            target,
        ],
    }.get(case.job, [target])
    tables = generate_edge_case_tables(seed=1)

    def write_input_batch(batch_id: int) -> None:
        for name in case.streams:
            rows = sort_by_arrival(tables[name])
            start, stop = (
                len(rows) * i // NUM_BATCHES for i in (batch_id, batch_id + 1)
            )
            write_table(
                tmp_path / f"{name}.parquet" / f"{batch_id}.parquet",
                name,
                rows[start:stop],
            )

    def run_job() -> None:
        streams = [
            stream_table(spark, str(tmp_path), name, SCHEMAS[name])
            for name in case.streams
        ]
        case.job(*streams, *job_args).catch_up(str(checkpoint))

    write_input_batch(0)
    run_job()
    write_input_batch(1)
    with stop_before_publishing(after=case.tables_changed - 1):
        run_job()
    run_job()
    # Simulate a crash after the last table write but before Spark commits the batch.
    for commit_file in ("1", ".1.crc"):
        (checkpoint / "commits" / commit_file).unlink(missing_ok=True)
    write_input_batch(2)
    run_job()
    run_job()

    expected = run_sql(case.expected, awkward)
    actual_df = read_dataset(spark, target)
    if case.job is layers.land_files:
        actual_df = actual_df.withColumnsRenamed(
            {"src_file": "file_name", "src_row": "record_no"}
        )
    assert expected.num_rows > 0
    assert_rows(actual_df.select(*expected.column_names), tuples(expected))
    if case.job is monitors.check_rows:
        num_accepted, num_quarantined = (
            StoredTable(spark, path).count() for path in job_args[1:]
        )
        assert num_quarantined == sum(expected["quarantined_rows"].to_pylist())
        assert num_accepted + num_quarantined == len(tables["lab_feed"])


@pytest.mark.parametrize("case", CASES[:4], ids=lambda case: case.job.__name__)
def test_output_is_unaffected_by_out_of_order_micro_batches(
    spark_for_streams, awkward, tmp_path, case
):
    (name,) = case.streams
    rows = sort_by_arrival(generate_edge_case_tables(seed=1)[name])
    for i, batch_rows in enumerate((rows[len(rows) // 2 :], rows[: len(rows) // 2])):
        path = tmp_path / f"{name}.parquet" / f"{i}.parquet"
        write_table(path, name, batch_rows)
        os.utime(path, (i, i))
    stream = stream_table(
        spark_for_streams, str(tmp_path), name, SCHEMAS[name], batch_bytes=1
    )
    case.job(stream, f"{tmp_path}/table").catch_up(f"{tmp_path}/checkpoint")
    assert (tmp_path / "checkpoint" / "commits" / "1").exists()

    expected = run_sql(case.expected, awkward)
    actual_df = read_dataset(spark_for_streams, f"{tmp_path}/table")
    if case.job is layers.land_files:
        actual_df = actual_df.withColumnsRenamed(
            {"src_file": "file_name", "src_row": "record_no"}
        )
    assert_rows(actual_df.select(*expected.column_names), tuples(expected))


def test_pending_result_becomes_overdue_as_arrival_time_advances(
    spark_for_streams, tmp_path
):
    arrivals = [
        (make_lab_feed_row("L1", completed_time="pending", landed_at=NOON), "open"),
        (make_lab_feed_row("L2", landed_at=noon_plus(hours=72)), "open"),
        (
            make_lab_feed_row(None, landed_at=noon_plus(hours=72, microseconds=1)),
            "overdue",
        ),
        (
            make_lab_feed_row("L1", completed_time=None, landed_at=noon_plus(hours=1)),
            "overdue",
        ),
        (make_lab_feed_row("L1", landed_at=noon_plus(hours=2)), "resolved"),
    ]
    pending_table = StoredTable(spark_for_streams, tmp_path / "pending")
    for i, (row, expected_status) in enumerate(arrivals):
        write_table(tmp_path / "lab_feed.parquet" / f"{i}.parquet", "lab_feed", [row])
        feed = stream_table(
            spark_for_streams, str(tmp_path), "lab_feed", schemas.LAB_FEED_SCHEMA
        )
        monitors.track_pending(feed, pending_table.path).catch_up(
            f"{tmp_path}/checkpoint"
        )
        assert tuples(pending_table.read(), "lab_result_id", "status") == [
            ("L1", expected_status)
        ]


def test_streams_sharing_a_sink_track_replays_independently(
    spark_for_streams, tmp_path
):
    silver_table = StoredTable(spark_for_streams, tmp_path / "silver")
    for name in ("north", "south"):
        write_table(
            tmp_path / name / "lab_feed.parquet", "lab_feed", [make_lab_feed_row(name)]
        )
        feed = stream_table(
            spark_for_streams, f"{tmp_path}/{name}", "lab_feed", schemas.LAB_FEED_SCHEMA
        )
        layers.first_arrivals(feed, silver_table.path).catch_up(
            f"{tmp_path}/{name}/checkpoint"
        )
    assert tuples(silver_table.read(), "lab_result_id") == [("north",), ("south",)]


def test_running_stream_deduplicates_redelivered_records(spark_for_streams, tmp_path):
    (tmp_path / "lab_feed.parquet").mkdir()
    feed = stream_table(
        spark_for_streams, str(tmp_path), "lab_feed", schemas.LAB_FEED_SCHEMA
    )
    hourly_table = StoredTable(spark_for_streams, tmp_path / "hours")
    job = monitors.hourly_turnaround(feed, hourly_table.path)
    query = job.start(f"{tmp_path}/checkpoint", every="100 milliseconds")
    try:
        for i, (result_id, expected_completions) in enumerate(
            [("L1", 1), ("L1", 1), ("L2", 2)]
        ):
            write_table(
                tmp_path / "upload", "lab_feed", [make_lab_feed_row(result_id, row=i)]
            )
            (tmp_path / "upload").rename(tmp_path / "lab_feed.parquet" / f"{i}.parquet")
            # The first call can return early if a trigger listed files just before this one landed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert tuples(hourly_table.read(), "completions") == [
                (expected_completions,)
            ]
    finally:
        query.stop()
