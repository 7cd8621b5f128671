"""Tests for reading folders that mix CSV, Parquet and non-data files. All data is synthetic."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from assaylake.sources.folders import read_folder, read_records
from tests.samples import noon_plus
from tests.support import tuples, write_files

NON_DATA_FILES = {
    "_SUCCESS": "",
    "a.csv.crc": "x",
    "notes.txt": "x",
    "run_Success.csv": "n\n9\n",
}


def test_prefers_parquet_and_reads_all_matching_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, NON_DATA_FILES | {"a.csv": "n\n1\n", "deep/b [1].CSV": "n\r\n2\r\n"}
    )
    file_format, df = read_folder(spark, input_dir)
    assert (file_format, tuples(df)) == ("csv", [("1",), ("2",)])

    for name, value in {"c.parquet": 3, "d 100%.PARQUET": 4}.items():
        pq.write_table(pa.table({"n": [value]}), tmp_path / name)
    file_format, df = read_folder(spark, input_dir)
    assert (file_format, tuples(df)) == ("parquet", [(3,), (4,)])


def test_csv_records_are_aligned_by_column_name_and_numbered_from_one(spark, tmp_path):
    bodies = {"a.csv": 'x,y\r\n1,"two\r\nlines"\r\nshort\r\n', "b.csv": "Y,x\n3,4\n"}
    df = read_records(spark, write_files(tmp_path, bodies))
    assert tuples(df, "src_file", "src_row", "x", "y") == [
        ("a.csv", 1, "1", "two\r\nlines"),
        ("a.csv", 2, "short", None),
        ("b.csv", 1, "4", "3"),
    ]
    with pytest.raises(ValueError, match="Record 2 of c.csv .* longer than its header"):
        read_records(spark, write_files(tmp_path, {"c.csv": "x\n1\n2,3\n"}))
