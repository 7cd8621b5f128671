"""Tests for Bronze ingestion of files redelivered under the same name."""

import logging

from assaylake.bronze.landing import land_new_files, upsert_files
from assaylake.schemas import LAB_RAW_COLUMNS
from assaylake.sources import incoming
from assaylake.sources.incoming import list_deliveries
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable
from tests.samples import HEADER, delivery, make_lab_csv, make_lab_feed_row
from tests.support import (
    assert_rows,
    list_data_files,
    stop_before_publishing,
    tuples,
    write_files,
)


def test_new_files_land_once_and_byte_for_byte(spark, tmp_path, caplog):
    input_dir = tmp_path / "in"
    bronze_path = str(tmp_path / "bronze")
    input_dir.mkdir()
    # The second file is deliberately not valid UTF-8.
    initial_files = {"empty.csv": b"", "latin.csv": b"\xef\xbb\xbfname\r\ncaf\xe9"}
    for name, content in initial_files.items():
        (input_dir / name).write_bytes(content)

    def ingest() -> list[tuple]:
        report_df = land_new_files(
            list_deliveries(spark, str(input_dir), "api"), bronze_path, "api"
        )
        return tuples(report_df, "file_name", "status", "landed_bytes")

    assert ingest() == [("empty.csv", "uploaded", 0), ("latin.csv", "uploaded", 13)]

    (input_dir / "latin.csv").write_bytes(b"changed")
    (input_dir / "new.csv").write_bytes(b"x")
    with caplog.at_level(logging.INFO, "assaylake"):
        assert [status for _, status, _ in ingest()] == [
            "skipped",
            "skipped",
            "uploaded",
        ]
    assert "1 uploaded, 2 skipped" in caplog.text
    stored_files = {
        path.name: path.read_bytes()
        for path in (tmp_path / "bronze" / "api").glob("[!.]*")
    }
    assert stored_files == initial_files | {"new.csv": b"x"}


def test_new_deliveries_from_table_land_atomically(spark, table, tmp_path):
    deliveries_df = table(
        "file_drops", [delivery(1, "a.csv", "first"), delivery(2, "a.csv", "again")]
    )
    with stop_before_publishing():
        land_new_files(deliveries_df, str(tmp_path), "lab_results")
    for first_status in ("uploaded", "skipped"):
        report_df = land_new_files(deliveries_df, str(tmp_path), "lab_results")
        assert tuples(report_df, "drop_id", "status") == [
            (1, first_status),
            (2, "skipped"),
        ]
    assert tuples(StoredTable(spark, tmp_path / "lab_results").read(), "body") == [
        ("first",)
    ]


def test_redelivery_replaces_only_records_with_same_file_name(spark, table, tmp_path):
    def ingest(*deliveries: dict):
        return upsert_files(table("file_drops", deliveries), str(tmp_path))

    file_by_id = {"L1": "a.csv", "L2": "b.csv", "L3": "b.csv", "L4": "c.csv"}
    feed_df = table(
        "lab_feed",
        [make_lab_feed_row(key, src_file=name) for key, name in file_by_id.items()],
    )
    LandedRecords(spark, tmp_path).adopt(feed_df, LAB_RAW_COLUMNS)
    redeliveries = [
        delivery(4, "b.csv", make_lab_csv("old")),
        delivery(5, "b.csv", make_lab_csv("L5")),
    ]
    redeliveries.append(delivery(6, "c.csv", HEADER))
    with stop_before_publishing():
        ingest(*redeliveries)
    assert LandedRecords(spark, tmp_path).count() == 4
    for _ in range(2):
        bronze_df = ingest(*redeliveries)
        assert_rows(
            bronze_df.select("src_file", "lab_result_id"),
            [("a.csv", "L1"), ("b.csv", "L5")],
        )
    # Four initial rows, plus one each from the interrupted run and the retry; none was rewritten.
    assert (
        spark.read.parquet(*map(str, list_data_files(tmp_path / "_records"))).count()
        == 6
    )

    LandedRecords(spark, tmp_path).compact()
    assert StoredTable(spark, tmp_path / "_records").count() == 2
    assert tuples(
        ingest(delivery(7, "a.csv", make_lab_csv("L6"))), "lab_result_id"
    ) == [("L5",), ("L6",)]


def test_folder_ingestion_loads_all_files_then_only_changed_files(
    spark, tmp_path, monkeypatch
):
    id_by_file = {
        "north/results.csv": "L1",
        "south/results.csv": "L2",
        "_late.csv": "L3",
    }
    input_dir = write_files(
        tmp_path / "in", {name: make_lab_csv(key) for name, key in id_by_file.items()}
    )

    def ingest() -> dict:
        deliveries_df = list_deliveries(spark, input_dir, "lab_results")
        return dict(
            tuples(
                upsert_files(deliveries_df, f"{tmp_path}/bronze"),
                "src_file",
                "lab_result_id",
            )
        )

    assert ingest() == id_by_file
    written_files = list_data_files(tmp_path / "bronze")
    opened_paths = []
    original_records = incoming._records
    monkeypatch.setattr(
        incoming,
        "_records",
        lambda *args: opened_paths.extend(args[1]) or original_records(*args),
    )
    assert (
        ingest() == id_by_file
        and list_data_files(tmp_path / "bronze") == written_files
        and not opened_paths
    )

    write_files(
        tmp_path / "in", {"south/results.csv": make_lab_csv("L44") + "too,many" * 9}
    )
    assert ingest() == id_by_file | {"south/results.csv": "L44"}
    assert [path.rpartition("/in/")[2] for path in opened_paths] == [
        "south/results.csv"
    ]
    rejected_df = LandedRecords(spark, tmp_path / "bronze").rejected()
    assert tuples(rejected_df, "src_file", "src_row") == [("south/results.csv", 2)]
