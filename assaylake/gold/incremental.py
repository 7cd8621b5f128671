"""Incremental updates to the fact table.

Stored rows retain the columns used to rank a result's versions. A merge keeps the highest-ranked
version, so it is idempotent and independent of how the input is batched or ordered. A fact table
built from Silver can be merged into directly: its rows default to the archive origin.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from assaylake.functions import times
from assaylake.gold.fact import FACT_COLUMNS, build_fact, with_turnaround
from assaylake.operators.dedup import keep_last
from assaylake.schemas import SOURCE_ORDER
from assaylake.session import materialize
from assaylake.silver.lab import get_valid_lab_rows, filter_valid_times
from assaylake.sources.stored import CommitMarkers, StoredTable

log = logging.getLogger(__name__)

# These values sort in precedence order, so the feed wins ties on `completed_time`.
ARCHIVE, FEED = "archive", "feed"

_KEY = ["lab_result_id"]
_PRECEDENCE = ("completed_time", "origin", *SOURCE_ORDER)
_PRECEDENCE_FIELDS = (
    StructField("origin", StringType(), metadata={"EXISTS_DEFAULT": f"'{ARCHIVE}'"}),
    StructField("src_file", StringType()),
    StructField("src_row", LongType()),
)


def fact_versions(df: DataFrame, origin: str, *extra_cols: str) -> DataFrame:
    """Return the valid rows of a typed DataFrame in the stored fact schema, plus `extra_cols`."""
    valid_df = with_turnaround(filter_valid_times(df))
    return valid_df.select(
        *FACT_COLUMNS, F.lit(origin).alias("origin"), *SOURCE_ORDER, *extra_cols
    )


def winning_versions(versions: DataFrame, *per: str) -> DataFrame:
    """Deduplicate by result ID and the `per` columns, keeping the highest-precedence version."""
    return keep_last(versions, [*per, *_KEY], _PRECEDENCE)


def merge_facts(
    table: StoredTable, updates: DataFrame, markers: CommitMarkers | None = None
) -> None:
    """Upsert `updates`, the stored or cached output of `winning_versions`, into the fact table."""
    if table.exists():
        table.add_columns(_PRECEDENCE_FIELDS)
    table.upsert(updates, _KEY, winning_versions, markers)


def initialize_fact(silver: DataFrame, target: str) -> None:
    """Create the fact table at `target` from stored Silver if it does not exist."""
    table = StoredTable(silver.sparkSession, target)
    if not table.exists():
        build_fact(silver, target)
        table.add_columns(_PRECEDENCE_FIELDS)


def merge_feed_by_month(feed_df: DataFrame, target: str) -> list[str]:
    """Merge the raw feed into the fact table in monthly batches by `landed_at`, oldest first.

    Each month's checksum is committed with its rows. A rerun skips months already applied and
    reprocesses any that have since received more rows. Returns the merged months.
    """
    table = StoredTable(feed_df.sparkSession, target)
    month = times.month_start(F.col("landed_at")).cast("string")
    versions = fact_versions(
        get_valid_lab_rows(feed_df).withColumn("month", month), FEED, "month"
    )
    batches = materialize(winning_versions(versions, "month"), partition_by=["month"])
    checksums = batches.groupBy("month").agg(F.bit_xor(F.xxhash64(*_KEY, *_PRECEDENCE)))

    committed = table.marks()
    pending = sorted(
        row for row in checksums.collect() if committed.get(row[0]) != row[1]
    )
    for month, checksum in pending:
        merge_facts(
            table,
            batches.filter(F.col("month") == month).drop("month"),
            {month: checksum},
        )
        log.info("Merged the rows landed in the month of %s", month)
    return [month for month, _ in pending]
