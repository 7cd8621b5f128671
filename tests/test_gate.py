"""Tests for the quality gate on Silver data with missing columns."""

import pytest

from assaylake.quality.gate import gate_report
from tests.samples import make_lab_archive_row
from tests.support import tuples


@pytest.mark.parametrize(
    ("absent", "violations", "blocking"),
    [
        (["unit"], [0, 0, 1, 1], "patient_id_not_null"),
        (["patient_id"], [0, 1, 0, 1], "required_columns"),
        (["completed_time", "result_date"], [0, 2, 1, 0], "required_columns"),
    ],
)
def test_all_checks_are_reported_and_first_failure_blocks(
    table, absent, violations, blocking
):
    silver_df = table("lab_archive", [make_lab_archive_row("L1", -1, patient_id=None)])
    report_df = gate_report(silver_df.drop(*absent))
    assert tuples(report_df, "check_no", "violations") == list(
        enumerate(violations, start=1)
    )
    assert tuples(report_df.filter("blocking"), "check_name") == [(blocking,)]
