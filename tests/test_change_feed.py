"""Tests for the shuffle cost of applying synthetic deliveries to the stored Silver table."""

from assaylake.silver.queries import silver_change_feed
from assaylake.sources.stored import StoredTable
from tests.awkward import write_tables
from tests.samples import delivery, make_lab_csv, make_lab_feed_row
from tests.support import assert_rows, planned_writes, get_shuffled_columns, tuples


def test_silver_is_built_and_updated_without_shuffling_rows(as_if_large, tmp_path):
    feed_rows = [
        make_lab_feed_row("gone", src_file="a.csv"),
        make_lab_feed_row("stays", src_file="b.csv"),
    ]
    tables = {
        "lab_feed": feed_rows,
        "file_drops": [delivery(1, "a.csv", make_lab_csv("new"))],
    }
    with planned_writes(as_if_large) as plan_nodes:
        changes_df = silver_change_feed(as_if_large, write_tables(tmp_path, tables))
    # Only the diff shuffles rows: new rows as columns, and old rows as a single struct.
    assert (
        sum(name == "Exchange" and "remark" in columns for name, columns in plan_nodes)
        == 1
    )
    change_types = tuples(changes_df, "lab_result_id", "change_type")
    assert change_types == [("gone", "delete"), ("new", "insert")]


def test_many_stale_keys_are_deleted_without_shuffling_rows(as_if_large, tmp_path):
    table = StoredTable(as_if_large, tmp_path)
    source_df = as_if_large.range(0, 5_000, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS key", "id AS payload"
    )
    stored_df = table.overwrite(source_df)
    with planned_writes(as_if_large) as plan_nodes:
        table.replace(
            stored_df.filter("payload < 2").select("key"),
            stored_df.filter("payload = 0"),
        )
    assert "payload" not in get_shuffled_columns(plan_nodes)
    assert_rows(
        table.read(), [(None, 0), *((2, payload) for payload in range(2, 5_000, 3))]
    )
