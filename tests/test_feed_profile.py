"""Tests for column profiling, using synthetic feed rows."""

import datetime as dt

from assaylake.quality.feed import profile_columns
from assaylake.schemas import LAB_RAW_COLUMNS
from assaylake.session import materialize
from tests.samples import make_lab_feed_row
from tests.support import planned_writes, tuples


def test_most_frequent_value_is_computed_without_sorting(spark, table):
    values = ["7", "7", "5", "5", "unclear", "NA", None]
    feed_rows = [
        make_lab_feed_row("L1", row=row, result_value=value)
        for row, value in enumerate(values)
    ]
    with planned_writes(spark) as plan_nodes:
        profile_df = materialize(profile_columns(table("lab_feed", feed_rows)))
    assert not [name for name, _ in plan_nodes if name.startswith("Sort")]
    assert profile_df.count() == len(LAB_RAW_COLUMNS)
    assert tuples(profile_df.filter("column_name IN ('remark', 'result_value')")) == [
        (dt.date(2025, 3, 1), "remark", 7, 7, 0, 0, None, None, 0),
        (dt.date(2025, 3, 1), "result_value", 7, 2, 1, 3, 7, "5", 2),
    ]
