"""Tests for selecting rows by row address without shuffling their payload."""

import pytest

from assaylake.operators import addresses
from assaylake.operators.dedup import keep_last
from assaylake.session import materialize
from tests.support import assert_rows, planned_writes, get_shuffled_columns, tuples


@pytest.fixture
def versions(as_if_large):
    """Return versioned rows, each duplicated, in multi-block files and including a null key."""
    df = as_if_large.range(0, 5_000, 1, 1).selectExpr(
        "nullif(id % 3000, 7) AS key", "id AS version", "string(id) AS payload"
    )
    return materialize(df.union(df))


def test_deduplication_by_row_address_does_not_shuffle_payload(spark, versions):
    with planned_writes(spark) as plan_nodes:
        latest_df = materialize(
            keep_last(addresses.with_row_addresses(versions), ["key"], ["version"])
        )
    assert "key" in get_shuffled_columns(
        plan_nodes
    ) and "payload" not in get_shuffled_columns(plan_nodes)
    assert latest_df.columns == versions.columns
    assert_rows(latest_df, tuples(keep_last(versions, ["key"], ["version"])))


def test_result_is_unchanged_when_addresses_exceed_broadcast_limit(
    versions, monkeypatch
):
    monkeypatch.setattr(addresses, "BROADCAST_BLOCKS", 0)
    latest_df = keep_last(addresses.with_row_addresses(versions), ["key"], ["version"])
    assert_rows(latest_df, tuples(keep_last(versions, ["key"], ["version"])))
