"""Tests for parsing delivered files, checked against Python's CSV reader. All data is synthetic."""

import csv
import io
import random

import pytest

from assaylake.sources import deliveries, incoming
from assaylake.sources.deliveries import CsvFiles, require_csv
from tests.samples import delivery
from tests.support import assert_rows, planned_writes, settings, tuples, write_files

CELLS = [
    "",
    "plain",
    " padded ",
    "a,b",
    '"',
    '""',
    "\n",
    "\r\n\r\n",
    '",\n"',
    "\\",
    '\\"',
    "é\U0001f9ea",
]


def generate_random_csv(rng: random.Random, num_records: int) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["First", " Second\nName ", "third"])
    for _ in range(num_records):
        writer.writerow(rng.choices(CELLS, k=rng.randrange(5)))
        buffer.write(rng.choice([""] * 5 + ['a 5" tube,ends in 5",x\n']))
    return (
        rng.choice(["", "\N{BOM}", "\N{BOM}\n\n"])
        + buffer.getvalue()
        + rng.choice(["", "last"])
    )


def expected_records(files: dict[str, str]) -> list[tuple]:
    expected = []
    for name, body in files.items():
        reader = csv.reader(io.StringIO(body.removeprefix("\N{BOM}"), newline=""))
        records = [cells for cells in reader if cells][1:]
        header = ["first", "second\nname", "third"]
        expected += [
            (name, record_no, header, cells)
            for record_no, cells in enumerate(records, start=1)
        ]
    return expected


@pytest.fixture
def files() -> dict[str, str]:
    rng = random.Random(3)
    return {
        f"file +{size}%.csv": generate_random_csv(rng, size)
        for size in (0, 1, 2, 5, 40, 300, 900)
    }


def test_parsing_is_consistent_across_file_sizes(as_if_large, tmp_path, files):
    # The largest file is several times the size of the CSV reader's buffer.
    files["large.csv"] = generate_random_csv(random.Random(4), 200_000)
    input_dir = write_files(
        tmp_path, files | {"empty.csv": "", "other.CSV": "x\n1", "a.csv.tmp": "x\n1"}
    )
    with settings(as_if_large, {"spark.sql.files.maxPartitionBytes": "1000"}):
        csv_files = incoming.read_csv_files(as_if_large, input_dir)
        actual = tuples(
            csv_files.records(), "file_name", "record_no", "header", "cells"
        )
        assert_rows(csv_files.files.select("file_name"), zip([*files, "empty.csv"]))
    assert_rows(actual, expected_records(files))


def test_parsing_is_consistent_across_delivery_body_sizes(table, files, monkeypatch):
    monkeypatch.setattr(deliveries, "LARGE_BODY_BYTES", 500)
    monkeypatch.setattr(deliveries, "RECORDS_PER_PIECE", 7)
    deliveries_df = table(
        "file_drops",
        [delivery(drop_id, *file) for drop_id, file in enumerate(files.items())],
    )
    actual = tuples(
        CsvFiles.of(deliveries_df).records(),
        "file_name",
        "record_no",
        "header",
        "cells",
    )
    assert_rows(actual, expected_records(files))


def test_large_cell_does_not_cause_stack_overflow(table):
    cell = 'x,""\n' * 200_000
    csv_files = CsvFiles.of(
        table("file_drops", [delivery(1, "a.csv", f'a,b\n"{cell}",2')])
    )
    assert tuples(csv_files.records(), "cells") == [([cell.replace('""', '"'), "2"],)]


@pytest.mark.parametrize("lines_after", [3, 300_000])
def test_unterminated_quote_rejects_rest_of_file_at_any_size(
    spark, tmp_path, lines_after
):
    remainder = '2,"open' + "\n3,line" * lines_after
    csv_files = incoming.read_csv_files(
        spark, write_files(tmp_path, {"a.csv": f"a,b\n1,x\n{remainder}"})
    )
    assert tuples(csv_files.accepted(), "record_no", "cells") == [(1, ["1", "x"])]
    assert tuples(csv_files.rejected(), "record_no", "record") == [(2, remainder)]


def test_records_are_aligned_by_column_name_or_rejected(table):
    bodies = ["A,b\n1,NA\n1,2,3\n4\n", "B, a ,Note\n5,6,kept\n", "a,A\n7,8\n"]
    csv_files = CsvFiles.of(
        table(
            "file_drops",
            [delivery(drop_id, "f.csv", body) for drop_id, body in enumerate(bodies)],
        )
    )
    assert_rows(
        tuples(
            csv_files.aligned(["a", "b"]),
            "drop_id",
            "record_no",
            "a",
            "b",
            "other_cells",
        ),
        [
            (0, 1, "1", None, None),
            (0, 3, "4", None, None),
            (1, 1, "6", "5", [("note", "kept")]),
        ],
    )
    assert_rows(
        tuples(csv_files.rejected(), "drop_id", "record_no", "reason", "record"),
        [(0, 2, "long_record", "1,2,3"), (2, 1, "name_collision", "7,8")],
    )


def test_raises_when_no_csv_files_are_found(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError):
        require_csv(table("file_drops", [delivery(1, "a.CSV", "x")]), "lab_results")
    for input_dir in (write_files(tmp_path, {"a.txt": "x"}), f"{tmp_path}/absent"):
        with pytest.raises(FileNotFoundError):
            incoming.read_csv_files(spark, input_dir)


def test_headers_are_extracted_without_sorting_records(spark, tmp_path):
    bodies = {"a.csv": "x,y\n1,2\n3,4\n", "b.csv": "y,x\n5,6\n", "c.csv": ""}
    input_dir = write_files(tmp_path, bodies)
    with planned_writes(spark) as plan_nodes:
        csv_files = incoming.read_csv_files(spark, input_dir)
    assert not [
        columns
        for name, columns in plan_nodes
        if name == "Sort" and "record" in columns
    ]
    assert tuples(
        csv_files.aligned(["x", "y"]), "file_name", "record_no", "x", "y"
    ) == [
        ("a.csv", 1, "1", "2"),
        ("a.csv", 2, "3", "4"),
        ("b.csv", 1, "6", "5"),
    ]
