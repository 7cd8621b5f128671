"""Tests for shard balance, contiguous positions and minimal data movement when rebalancing."""

import collections
import zlib

import pyarrow.parquet as pq

from assaylake.llm import queries
from assaylake.llm.sharding import SlotMapStore, assign_shards, write_shards
from tests.llm.conftest import EDGE_CASE_ROWS, uses_python_udf
from tests.support import assert_rows, run_sql, tuples


def assert_contiguous_positions(shard_positions: list[tuple]) -> None:
    sizes = collections.Counter(shard for shard, _ in shard_positions)
    assert sorted(shard_positions) == [
        (shard, n) for shard in sorted(sizes) for n in range(sizes[shard])
    ]


def test_rebalancing_moves_few_records_and_retains_slot_map_versions(
    spark, corpus, tmp_path
):
    texts_by_id = {doc_id: "x" * (doc_id % 300) for doc_id in range(4_000)}
    store = SlotMapStore(spark, str(tmp_path), slots=1_024)
    docs_df = corpus(texts_by_id.items())

    def assign_and_check_balance(num_shards: int) -> dict:
        assignments = dict(
            tuples(
                assign_shards(docs_df, store, num_shards).select(
                    "record.doc_id", "shard"
                )
            )
        )
        shard_bytes = collections.Counter()
        for doc_id, shard in assignments.items():
            shard_bytes[shard] += len(texts_by_id[doc_id]) + 16
        assert len(shard_bytes) == num_shards and max(
            shard_bytes.values()
        ) <= 1.02 * min(shard_bytes.values())
        return assignments

    initial = assign_and_check_balance(8)
    initial_slot_map = store.read()
    assert assign_and_check_balance(8) == initial and store.read().version == 1
    rebalanced = assign_and_check_balance(9)
    assert (
        sum(initial[doc_id] != rebalanced[doc_id] for doc_id in texts_by_id)
        < 1.2 * len(texts_by_id) / 9
    )
    assert sum(
        rebalanced[doc_id] not in (shard, 8)
        for doc_id, shard in assign_and_check_balance(8).items()
    ) < 0.02 * len(texts_by_id)
    assert store.read().version == 3 and store.read(1) == initial_slot_map


def test_edge_case_rows_are_all_assigned_and_written_in_order(spark, corpus, tmp_path):
    assigned_df = assign_shards(
        corpus(EDGE_CASE_ROWS), SlotMapStore(spark, f"{tmp_path}/map"), 3
    )
    assert_rows(assigned_df.select("record.*"), tuples(corpus(EDGE_CASE_ROWS)))
    assert_contiguous_positions(tuples(assigned_df, "shard", "position"))
    write_shards(assigned_df, f"{tmp_path}/shards")
    for shard in range(3):
        positions = pq.read_table(tmp_path / "shards" / f"shard={shard}")[
            "position"
        ].to_pylist()
        assert positions == list(range(len(positions)))


def test_empty_input_returns_no_rows(spark, corpus, tmp_path):
    assert (
        tuples(assign_shards(corpus([]), SlotMapStore(spark, str(tmp_path)), 4)) == []
    )


def test_query_balances_bytes_without_python_udf(spark, large_hospital):
    assigned_df = queries.balanced_shards(spark, large_hospital)
    encoded_docs = tuples(
        run_sql("SELECT doc_id, encode(text) FROM documents", large_hospital)
    )
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded_docs
    ]
    assert_rows(assigned_df.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_positions(tuples(assigned_df, "shard", "slot"))
    shard_bytes = [size for _, size in tuples(assigned_df.groupBy("shard").sum("size"))]
    assert len(shard_bytes) == 40 and max(shard_bytes) <= 1.01 * min(shard_bytes)
    assert not uses_python_udf(assigned_df)
