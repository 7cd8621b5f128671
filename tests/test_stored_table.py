"""Tests that StoredTable writes are atomic and rewrite only the affected files."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from assaylake.session import (
    discarding_intermediates,
    materialize,
    scratch_folder,
    create_small_dataframe,
)
from assaylake.sources.filesystem import Location
from assaylake.sources.stored import StoredTable
from tests.support import assert_rows, stop_before_publishing, tuples


@pytest.fixture
def counts(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key string, total bigint")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_failed_overwrite_preserves_existing_rows(spark, tmp_path, counts, file_format):
    table = StoredTable(spark, tmp_path / "with space", file_format)
    rows = [("", 1), (None, 2), ("NA", None)]
    table.overwrite(counts(*rows))
    with stop_before_publishing():
        table.overwrite(counts(("lost", 0)))
    with pytest.raises(Exception, match="bad row"):
        table.overwrite(
            spark.range(9).select(F.raise_error("bad row").cast("string").alias("key"))
        )
    assert_rows(table.read(), rows)

    table.overwrite(table.read().filter("total = 1"))
    assert_rows(table.read(), rows[:1])
    assert len(table.unused_folders()) >= 2
    assert not any(
        folder.endswith(table.current().parts[0]) for folder in table.unused_folders()
    )


def test_publish_rejects_stale_staged_version(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path)
    stale_version = table.stage(counts(("slow", 1)))
    table.overwrite(counts(("fast", 2)))
    with pytest.raises(FileExistsError):
        table.publish(stale_version)
    assert tuples(table.read()) == [("fast", 2)]


def test_upsert_rewrites_only_affected_files(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path / "with space")
    initial_df = counts(("a", 1), ("b", 2), ("c", 3), (None, 4)).repartitionByRange(
        4, "key"
    )
    initial_files = set(table.overwrite(initial_df).inputFiles())
    table.upsert(counts(("b", 10), (None, 10), ("new", 10)), ["key"], add_up)
    assert (
        len(initial_files) == 4
        and len(initial_files & set(table.read().inputFiles())) == 2
    )

    table.upsert(counts(("a", 10), ("new", 10)), ["key"], add_up)
    assert len(initial_files & set(table.read().inputFiles())) == 1
    assert_rows(table.read(), [("a", 11), ("b", 12), ("c", 3), (None, 14), ("new", 20)])


def test_small_batch_pushes_down_key_range_filters(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path)
    initial_df = spark.range(4_000).selectExpr(
        "format_string('k%04d', id) AS key", "id AS total"
    )
    initial_files = set(
        table.overwrite(initial_df.repartitionByRange(40, "key")).inputFiles()
    )
    batch_df = counts(("k0005", 1), ("k3990", 1))
    matched_df = table.matching(batch_df.select("key"))
    assert (
        "PushedFilters: [Or("
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    table.upsert(batch_df, ["key"], add_up)
    assert (
        len(initial_files - set(table.read().inputFiles())) == 2
        and table.count() == 4_000
    )
    assert tuples(table.matching(batch_df.select("key"))) == [
        ("k0005", 6),
        ("k3990", 3_991),
    ]


def test_replace_deletes_all_existing_rows_for_matching_keys(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path)
    unaffected_files = set(table.append(counts(("a", 1))).inputFiles())
    table.append(counts(("b", 1), ("b", 2), ("c", 3), ("d", 4)).coalesce(1))
    table.replace(counts(("b", 0), ("d", 0)).select("key"), counts(("b", 9)))
    assert_rows(table.read(), [("a", 1), ("b", 9), ("c", 3)])
    assert unaffected_files <= set(table.read().inputFiles())


def test_replayed_writes_are_skipped(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path)
    for _ in range(2):
        table.append(counts(("a", 1)), {"first": 0})
        table.upsert(counts(("a", 1)), ["key"], add_up, {"second": 0})
        table.replace(counts(("x", 0)).select("key"), counts(("b", 1)), {"third": 0})
    assert_rows(table.read(), [("a", 2), ("b", 1)])


def test_compaction_preserves_rows_and_committed_batch_ids(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path)
    for batch_id in range(3):
        table.append(counts(("a", batch_id)), {"stream": batch_id})
    table.merge_small_files()
    assert len(table.read().inputFiles()) == 1 and table.marks() == {"stream": 2}
    assert tuples(table.read()) == [("a", 0), ("a", 1), ("a", 2)]


def test_append_rejects_schema_mismatch(spark, tmp_path, counts):
    table = StoredTable(spark, tmp_path)
    table.append(counts(("a", 1)))
    with pytest.raises(ValueError, match="holds parquet rows"):
        table.append(counts(("b", 1)).withColumn("extra", F.lit(1)))


def test_append_rejects_plain_parquet_directory(spark, tmp_path, counts):
    counts(("a", 1)).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(ValueError, match="plain folder"):
        StoredTable(spark, tmp_path / "plain").append(counts(("b", 1)))


def test_intermediate_results_are_written_to_checkpoint_directory(spark):
    cluster_session = mock.Mock(conf={"spark.checkpoint.dir": "hdfs://lake/shared/"})
    assert scratch_folder(cluster_session, "step").startswith("hdfs://lake/shared/")
    scratch_dir_name = Path(scratch_folder(spark, "step")).parent.name
    assert all(
        f"/{scratch_dir_name}/" in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_cleanup_deletes_only_intermediates_created_inside_context(spark):
    outer_df = materialize(spark.range(1))
    with discarding_intermediates(spark):
        inner_df = materialize(spark.range(2))
        stored_df = StoredTable.scratch(spark, "kept").overwrite(inner_df)
    assert not any(Location(spark, file).exists() for file in inner_df.inputFiles())
    assert (outer_df.count(), stored_df.count()) == (1, 2)


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "step")


@pytest.mark.parametrize("changed", [(5, 2_047, 2_048), (63, 64, 3_000, 6_000, 9_999)])
def test_upsert_merges_only_rows_with_changed_keys(
    as_if_large, tmp_path, counts, changed
):
    def record_count_and_sum(rows):
        input_row_counts.append(rows.count())
        return add_up(rows)

    table = StoredTable(as_if_large, tmp_path / "with space")
    input_row_counts = []
    totals = {None: 0} | {f"k{i:04}": i for i in range(10_000)}
    table.overwrite(counts(*totals.items()).repartitionByRange(4, "key"))
    keys = [None, "new", *(f"k{i:04}" for i in changed)]
    table.upsert(counts(*((key, 1) for key in keys)), ["key"], record_count_and_sum)
    assert input_row_counts == [2 * len(keys) - 1]
    assert_rows(
        table.read(), (totals | {key: totals.get(key, 0) + 1 for key in keys}).items()
    )


def test_upsert_range_partitions_unsorted_table(as_if_large, tmp_path, counts):
    table = StoredTable(as_if_large, tmp_path)
    initial_df = counts(*((f"k{i:03}", 1) for i in range(400)))
    table.overwrite(initial_df.repartition(4, "key"))
    table.upsert(initial_df, ["key"], add_up)
    by_file = table.read().groupBy(F.input_file_name())
    bounds = tuples(
        by_file.agg(F.min("key").alias("low"), F.max("key").alias("high")),
        "low",
        "high",
    )
    assert len(bounds) > 1 and all(
        prev[1] < curr[0] for prev, curr in zip(bounds, bounds[1:])
    )
