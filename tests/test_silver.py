"""Test the outputs and failure modes of the Silver jobs."""

from pathlib import Path

import pytest

from assaylake.bronze.landing import upsert_files
from assaylake.gold.fact import turnaround_fact
from assaylake.schemas import SILVER_COLUMNS, MissingColumnsError
from assaylake.silver import changes, files, lab, maintenance
from assaylake.sources import deliveries
from assaylake.sources.incoming import read_csv_files
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import read_table
from tests.awkward import write_table
from tests.samples import HEADER, delivery, make_lab_csv, make_lab_feed_row
from tests.support import stop_before_publishing, tuples, write_files


@pytest.fixture
def delivered(spark, tmp_path):
    return lambda contents: read_csv_files(
        spark, write_files(tmp_path / "in", contents)
    )


def test_clean_lab_reports_all_missing_columns(table):
    with pytest.raises(MissingColumnsError, match="patient_id, unit"):
        lab.clean_lab(table("lab_feed", []).drop("unit", "patient_id"))


def test_silver_from_files_keeps_extra_columns_and_quarantines_rejects(
    spark, delivered, tmp_path
):
    contents = {
        "a.csv": HEADER.strip()
        + ",Temp (°C),File Name\nL1,P1,,k,1,,,,4,mine\nL9,,,,,,,,,,long\n",
        "b.csv": "test_type,PATIENT_ID,Lab Result Id,No.\nk,P2,L2,7\nk,P3,L1,8\n",
        "c.csv": "Keyless\n1\n",
    }
    rejects_path = f"{tmp_path}/rejects"
    silver = files.build_silver_lab_from_files(
        delivered(contents), f"{tmp_path}/silver", rejects_path
    )
    assert "keyless" in silver.columns
    extra_columns = ["temp_(°c)", "delivered file_name", "no."]
    assert tuples(silver, "lab_result_id", "patient_id", *extra_columns) == [
        ("L1", "P1", "4", "mine", None),
        ("L2", "P2", None, None, "7"),
    ]
    assert tuples(StoredTable(spark, rejects_path).read(), "record_no", "reason") == [
        (2, "long_record")
    ]


def test_silver_from_files_reports_columns_missing_from_all_files(delivered, tmp_path):
    contents = {
        "a.csv": "lab_result_id,patient_id,test_type\n",
        "b.csv": "unit,admission_id\n",
    }
    with pytest.raises(
        MissingColumnsError, match=": result_value, collected_time, completed_time"
    ):
        files.build_silver_lab_from_files(
            delivered(contents), f"{tmp_path}/a", f"{tmp_path}/b"
        )


def test_clean_per_file_writes_each_file_with_its_own_schema(
    delivered, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "RECORDS_PER_PART", 30)
    lines = [f"{i}\n" for i in range(40)]
    contents = {
        "a.csv": 'Id, Free Text \n1,"x, ""y"""\n2,NA\n1,"x, ""y"""\n1.0,pending\n',
        "b.csv": "Only\nNA\n",
        "c.csv": "N\n" + "".join(lines),
    }
    _, outputs = files.clean_per_file(delivered(contents), f"{tmp_path}/out")
    written = []
    for _, name, path in tuples(outputs):
        assert Path(path).name.startswith(f"file={name[0]}.")
        written.append(
            (name, [part.read_text() for part in sorted(Path(path).glob("*.csv"))])
        )
    assert sorted(written) == [
        ("a.csv", ['id,free_text\n1,"x, ""y"""\n1.0,pending\n']),
        ("b.csv", ["only\n"]),
        ("c.csv", ["n\n" + "".join(lines[:30]), "n\n" + "".join(lines[30:])]),
    ]


def test_columns_beyond_limit_go_to_overflow_column(delivered, tmp_path, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_COLUMNS", 9)
    wide_csv = HEADER.strip() + ",x,y,z\nL2,P1,,k,,,,,1,2,3\n"
    parsed = delivered({"a.csv": make_lab_csv("L1"), "junk.csv": wide_csv})
    silver = files.build_silver_lab_from_files(
        parsed, f"{tmp_path}/silver", f"{tmp_path}/rejects"
    )
    assert tuples(silver, "lab_result_id", "x", "other_cells") == [
        ("L1", None, None),
        ("L2", "1", [("y", "2"), ("z", "3")]),
    ]


def test_files_with_different_schemas_merge_into_one_wide_table(
    spark, delivered, tmp_path
):
    contents = {
        "a.csv": "Code,Qty\nx,12\n,\n",
        "b.csv": "qty,code,New.One\n12.0,x,\n3,y,z\n",
        "c.csv": "spare",
    }
    files.build_silver_any_schema(delivered(contents), f"{tmp_path}/wide")
    df = StoredTable(spark, tmp_path / "wide").read()
    assert tuples(df, *sorted(df.columns)) == [
        ("x", None, "12", None),
        ("y", "z", "3", None),
    ]


def test_upsert_is_atomic_and_idempotent(spark, table, tmp_path):
    def upsert(*rows: dict):
        updates_df = lab.get_latest_lab_results(table("lab_feed", rows)).select(
            *SILVER_COLUMNS
        )
        return dict(tuples(maintenance.upsert_silver(updates_df, str(tmp_path))))

    def read_values() -> dict:
        return dict(
            tuples(StoredTable(spark, tmp_path).read(), "lab_result_id", "result_value")
        )

    upsert(
        make_lab_feed_row("tie"),
        make_lab_feed_row("newer", 90),
        make_lab_feed_row("alone"),
    )
    updates = [
        make_lab_feed_row(key, result_value="9") for key in ("tie", "newer", "new")
    ]
    with stop_before_publishing():
        upsert(*updates)
    assert read_values() == {"tie": 5, "newer": 5, "alone": 5}
    assert upsert(*updates) == {"tie": "updated", "newer": "stale", "new": "inserted"}
    upsert(*updates)
    assert read_values() == {"tie": 9, "newer": 5, "alone": 5, "new": 9}


def test_changes_are_applied_to_silver_and_logged_exactly_once(spark, table, tmp_path):
    bronze, silver, change_log = (
        f"{tmp_path}/{name}" for name in ("bronze", "silver", "log")
    )

    def ingest_and_sync(*drops: dict) -> list[tuple]:
        upsert_files(table("file_drops", drops), bronze)
        changes_df = changes.sync_silver_changes(spark, bronze, silver, change_log)
        return tuples(changes_df, "lab_result_id", "change_type", "changed_columns")

    initial_drops = [
        delivery(1, "a.csv", make_lab_csv("gone", "moved")),
        delivery(2, "b.csv", make_lab_csv("moved")),
    ]
    lab.build_silver_lab(
        upsert_files(table("file_drops", initial_drops), bronze), silver
    )
    assert ingest_and_sync(*initial_drops) == []

    redelivery = delivery(3, "a.csv", make_lab_csv("new"))
    with stop_before_publishing("silver"):
        ingest_and_sync(redelivery)
    assert tuples(StoredTable(spark, silver).read(), "lab_result_id") == [
        ("gone",),
        ("moved",),
    ]
    assert ingest_and_sync(redelivery, delivery(4, "c.csv", make_lab_csv("later"))) == [
        ("gone", "delete", None),
        ("later", "insert", None),
        ("moved", "update", "src_file,src_row"),
        ("new", "insert", None),
    ]
    assert (
        ingest_and_sync(redelivery) == []
        and StoredTable(spark, change_log).count() == 4
    )
    assert tuples(StoredTable(spark, silver).read(), "lab_result_id", "src_file") == [
        ("later", "c.csv"),
        ("moved", "b.csv"),
        ("new", "a.csv"),
    ]
