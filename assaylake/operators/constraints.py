"""Checks for not-null, length and unique constraints, which Parquet tables do not enforce."""

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class RowRule:
    """Base class for row-level constraints."""

    column: str

    def is_broken(self) -> Column:
        raise NotImplementedError

    def violations(self) -> Column:
        return F.count_if(self.is_broken())


@dataclasses.dataclass(frozen=True)
class NotNull(RowRule):
    """Require a non-null value. Empty strings are allowed."""

    name = "not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclasses.dataclass(frozen=True)
class MaxLength(RowRule):
    """Limit a string to `limit` UTF-8 bytes, unlike Spark's VARCHAR, which counts characters."""

    limit: int
    name = "max_length"

    def is_broken(self) -> Column:
        return F.octet_length(self.column) > self.limit


@dataclasses.dataclass(frozen=True)
class FitsInteger(RowRule):
    """Require a value within the signed 32-bit integer range."""

    name = "integer_range"

    def is_broken(self) -> Column:
        return ~F.col(self.column).between(-(2**31), 2**31 - 1)


@dataclasses.dataclass(frozen=True)
class Unique:
    """Require unique values, ignoring nulls."""

    column: str
    name = "unique"

    def violations(self) -> Column:
        return F.count(self.column) - F.count_distinct(self.column)


def first_violated_rule(rules: Sequence[RowRule]) -> Column:
    """Return `column: rule` for the first rule a row violates, or null if all pass."""
    return F.coalesce(
        *(F.when(rule.is_broken(), f"{rule.column}: {rule.name}") for rule in rules)
    )


def count_violations(df: DataFrame, rules: Sequence[RowRule | Unique]) -> DataFrame:
    """Count violations in a single scan, returning one row per rule."""
    rule_results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            rule.violations().alias("violations"),
        )
        for rule in rules
    ]
    report = df.agg(F.array(*rule_results).alias("findings")).select(
        F.inline("findings")
    )
    return report.withColumn("passed", F.col("violations") == 0)
