"""Build the Gold tables concurrently."""

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame

from assaylake.gold.dimensions import DIMENSIONS, build_dimension
from assaylake.gold.fact import build_fact
from assaylake.gold.summaries import SUMMARIES, write_summary
from assaylake.session import run_concurrently
from assaylake.sources.stored import StoredTable

FACT = "fact_lab_turnaround"
STAR_TABLES = (FACT, *DIMENSIONS)
GOLD_TABLES = (*STAR_TABLES, *SUMMARIES)


def build_gold(
    silver: DataFrame, folder: str, tables: Sequence[str] = GOLD_TABLES
) -> dict[str, DataFrame]:
    """Overwrite the given `tables` under `folder` and return each one read back from storage.

    `silver` should be stored as Parquet: with column pruning each table scans only the columns
    it needs, which is cheaper than caching all of them.
    """

    def build_table(name: str) -> DataFrame:
        target = f"{folder}/{name}"
        if name in DIMENSIONS:
            return build_dimension(name, silver, target)
        if name != FACT:
            return write_summary(SUMMARIES[name](silver), target, of_rows=silver)
        build_fact(silver, target)
        return StoredTable(silver.sparkSession, target).read()

    tasks = {name: functools.partial(build_table, name) for name in tables}
    return run_concurrently(silver.sparkSession, tasks)
