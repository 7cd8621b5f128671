"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import contextlib
import itertools
import math
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from assaylake.sources.stored import StoredTable


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql))


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting `columns`."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return in_order(zip(*values))


def in_order(rows) -> list[tuple]:
    """Sort rows by non-float columns first, because floats may differ in their last digits."""

    def sort_key(row: tuple) -> tuple:
        exact_values = tuple(
            "" if isinstance(value, float) else repr(value) for value in row
        )
        return exact_values, tuple(
            f"{value + 0:.6e}" for value in row if isinstance(value, float)
        )

    return sorted(map(tuple, rows), key=sort_key)


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_rows(actual: DataFrame | list[tuple], expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual = tuples(actual) if isinstance(actual, DataFrame) else in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result of `sql`."""
    actual = rows.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        {field.name: str(field.type) for field in table.schema}
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert_rows(tuples(actual), tuples(expected, *actual.column_names))


@contextlib.contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    """Override Spark session config for the duration of a `with` block."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextlib.contextmanager
def planned_writes(spark: SparkSession):
    """Yield a list that captures (name, columns) for the physical plan nodes of each write."""
    plan_nodes = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer: DataFrameWriter, rows: DataFrame) -> None:
        plan = rows._jdf.queryExecution().executedPlan()
        for node in itertools.takewhile(bool, map(plan.p, itertools.count())):
            plan_nodes.append((node.nodeName(), list(node.schema().fieldNames())))
        original_init(writer, rows)

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        with mock.patch.object(DataFrameWriter, "__init__", capture_plan):
            yield plan_nodes


def get_shuffled_columns(plan_nodes: list[tuple]) -> set[str]:
    """Return the columns shuffled in any plan captured by `planned_writes`."""
    return {
        column
        for name, columns in plan_nodes
        if name == "Exchange"
        for column in columns
    }


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextlib.contextmanager
def stop_before_publishing(path_suffix: str = "", after: int = 0):
    """Allow `after` publishes of matching tables, then inject and expect a crash before the next."""
    original_publish = StoredTable.publish
    publish_counter = itertools.count()

    def publish_or_crash(table: StoredTable, version) -> None:
        if table.path.endswith(path_suffix) and next(publish_counter) >= after:
            raise SimulatedCrash("stopped on purpose")
        original_publish(table, version)

    with mock.patch.object(StoredTable, "publish", publish_or_crash):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def write_files(directory: Path, files: dict[str, str]) -> str:
    """Write each text to its named file in `directory`, without newline translation."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def list_data_files(directory: Path) -> set[Path]:
    """Return all Spark part files under `directory`, including unpublished ones."""
    return set(directory.rglob("part-*"))


def edit_distance(one: str, other: str) -> int:
    """Compute the Levenshtein distance over code points using dynamic programming."""
    row = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_row, row = row, [i]
        for j, other_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (char != other_char), prev_row[j + 1] + 1, row[-1] + 1
                )
            )
    return row[-1]
