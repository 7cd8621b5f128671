"""Test which columns are shuffled when publishing a lakehouse from a small synthetic dataset."""

import pyarrow.parquet as pq

from assaylake.plans.queries import lakehouse_publish
from tests.awkward import write_tables
from tests.samples import make_lab_feed_row, make_lab_archive_row
from tests.support import planned_writes, get_shuffled_columns, tuples


def test_silver_and_fact_tables_are_built_without_shuffling_full_rows(spark, tmp_path):
    feed = [
        make_lab_feed_row("L1", 10, row=1),
        make_lab_feed_row("L1", 99, row=2),
        make_lab_feed_row("L2", 20, row=3),
    ]
    data_dir = write_tables(
        tmp_path, {"lab_archive": [make_lab_archive_row("L0")], "lab_feed": feed}
    )
    with planned_writes(spark) as steps:
        report = lakehouse_publish(spark, data_dir)
    assert "lab_result_id" in get_shuffled_columns(steps)
    assert not get_shuffled_columns(steps) & {
        "admission_id",
        "collected_time",
        "remark",
    }
    turnaround_stats = report.filter("column_name = 'turnaround_minutes'")
    assert tuples(turnaround_stats, "row_count", "total") == [(2, 30)]
