"""Typed tables in a Spark catalog schema."""

from __future__ import annotations

import contextlib
import dataclasses
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake.operators.clustering import cluster_by_keys
from assaylake.operators.constraints import RowRule, first_violated_rule
from assaylake.session import scratch_folder
from assaylake.sources.filesystem import Location
from assaylake.sources.jdbc import LoadMismatchError
from assaylake.sources.stored import StoredTable


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """A table's name, column DDL, row validation rules and sort order."""

    name: str
    columns: str
    rules: Sequence[RowRule] = ()
    sorted_by: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from `df` by name, in schema order and cast to schema types."""
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def screen(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into valid rows and rejected rows, whose `reason` is the first violated rule."""
        reason = first_violated_rule(self.rules)
        rejected_df = df.withColumn("reason", reason).filter(
            F.col("reason").isNotNull()
        )
        return df.filter(reason.isNull()), rejected_df

    def in_order(self, df: DataFrame) -> DataFrame:
        return cluster_by_keys(df, self.sorted_by) if self.sorted_by else df


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """A catalog schema named `schema`, whose table data is stored under `folder`."""

    spark: SparkSession
    schema: str
    folder: str

    @classmethod
    @contextlib.contextmanager
    def scratch(cls, spark: SparkSession) -> Iterator[Warehouse]:
        """Yield a temporary warehouse in the shared scratch directory and drop its schema on exit.

        Table files are stored outside the schema location, so DataFrames read from them stay valid.
        """
        schema = f"scratch_{uuid.uuid4().hex[:12]}"
        cls(spark, schema, scratch_folder(spark, "schema")).create()
        try:
            yield cls(spark, schema, scratch_folder(spark, "warehouse"))
        finally:
            spark.sql(f"DROP SCHEMA `{schema}` CASCADE")

    def name_of(self, spec: TableSpec) -> str:
        return f"`{self.schema}`.`{spec.name}`"

    def create(self, *specs: TableSpec) -> None:
        """Create the schema and tables if they do not exist."""
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` LOCATION {self._place('')}"
        )
        for spec in specs:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name_of(spec)} ({spec.columns}) "
                f"USING parquet LOCATION {self._place(spec.name)}"
            )

    def read(self, spec: TableSpec) -> DataFrame:
        return self.spark.table(self.name_of(spec))

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        spec.in_order(spec.conform(df)).write.insertInto(self.name_of(spec))

    def replace(self, spec: TableSpec, df: DataFrame, expected_count: int) -> None:
        """Write `df` to a new directory and verify its row count before switching the table location."""
        load_subfolder = f"{spec.name}_loads/{uuid.uuid4().hex}"
        path = f"{self.folder}/{load_subfolder}"
        spec.conform(df).write.parquet(path)
        loaded_count = self.spark.read.schema(spec.schema).parquet(path).count()
        if loaded_count != expected_count:
            raise LoadMismatchError(
                f"{spec.name}: loaded {loaded_count} rows instead of {expected_count}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name_of(spec)} SET LOCATION {self._place(load_subfolder)}"
        )

    def rejects(self, spec: TableSpec) -> StoredTable:
        """Return the quarantine table for rows rejected while loading the given table."""
        return StoredTable(self.spark, f"{self.folder}/{spec.name}_rejects")

    def _place(self, subfolder: str) -> str:
        return _sql_string_literal(
            Location(self.spark, f"{self.folder}/{subfolder}").make_folder()
        )
