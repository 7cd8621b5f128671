"""Tests for the dashboard cube, using synthetic lab results."""

import re

from assaylake.analytics import turnaround
from assaylake.analytics.queries import turnaround_star_cube
from tests.awkward import write_tables
from tests.samples import make_lab_archive_row
from tests.support import tuples


def test_partition_count_scales_with_patient_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(turnaround, "CUBE_CELLS_PER_TASK", 2)
    num_patients = spark.sparkContext.defaultParallelism + 20
    archive_rows = [
        make_lab_archive_row(
            f"{test_type}{i}", minutes, patient_id=f"P{i}", test_type=test_type
        )
        for i in range(num_patients)
        for test_type, minutes in (("glucose", 10), ("sodium", 30))
    ]
    cube_df = turnaround_star_cube(
        spark, write_tables(tmp_path, {"lab_archive": archive_rows})
    )
    plan = cube_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(patient_id#\d+, (\d+)\)", plan) == [
        str(num_patients)
    ]
    grand_total_df = cube_df.filter(
        "month_start IS NULL AND is_weekend IS NULL AND test_type IS NULL"
    )
    assert tuples(grand_total_df) == [
        (None, None, None, None, 2 * num_patients, num_patients, 20, 30)
    ]
