"""Bronze records, with one current delivery per file name.

Records are append-only, so ingestion cost scales with the new file and no other file is rewritten.
A small manifest table maps each file name to its current batch id (`landing`). Updating the
manifest commits the batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions import cells
from assaylake.functions.names import column
from assaylake.operators.addresses import RowAddressSet, with_row_addresses
from assaylake.operators.dedup import keep_last
from assaylake.operators.skew import fits_broadcast, lookup
from assaylake.schemas import DELIVERY_ORDER, SOURCE_ORDER
from assaylake.session import materialize, run_concurrently
from assaylake.sources.deliveries import FILE_COLUMNS, OTHER_CELLS
from assaylake.sources.incoming import open_deliveries
from assaylake.sources.stored import StoredTable

_LINEAGE_RENAMES = {
    "file_name": "src_file",
    "record_no": "src_row",
    "dropped_at": "landed_at",
}


class LandedRecords:
    """The Bronze table at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._records, self._names, self._rejects = (
            StoredTable(spark, f"{path}/{subdir}")
            for subdir in ("_records", "_names", "_rejects")
        )

    def exists(self) -> bool:
        return self._names.exists()

    def read(self) -> DataFrame:
        """Return the records of the current delivery for each file name."""
        return self._current(self._records).drop("landing")

    def rejected(self) -> DataFrame:
        """Return the records of current deliveries that could not be mapped to their headers."""
        return self._current(self._rejects).drop("landing")

    def names(self) -> DataFrame:
        """Return the manifest: each `src_file` with its current delivery and `landing` batch id."""
        return self._names.read()

    def count(self) -> int:
        return self.read().count() if self.exists() else 0

    def adopt(self, source_df: DataFrame, columns: Sequence[str]) -> None:
        """Import records that were ingested externally. Their `drop_id` is null."""
        null_drop_id = {"drop_id": F.lit(None).cast("bigint")}
        records = source_df.select(
            *SOURCE_ORDER,
            "landed_at",
            *(cells.text(F.col(name)).alias(name) for name in columns),
        ).withColumns(
            {**null_drop_id, OTHER_CELLS: F.lit(None).cast("map<string,string>")}
        )
        appended_df = self._records.append(
            records.withColumn("landing", self._next_landing())
        )
        grouped_by_file = appended_df.groupBy("src_file", "drop_id", "landing")
        self._make_current(grouped_by_file.agg(F.max("landed_at").alias("landed_at")))

    def land(
        self,
        deliveries: DataFrame,
        columns: Sequence[str],
        deduplicate: Callable[..., DataFrame],
        displaces: Callable[[Column, Column], Column],
    ) -> int:
        """Ingest one delivery per file name, aligned to `columns`, and return the number ingested.

        `deduplicate` selects one candidate per file name. `displaces` compares its time and id with
        the current delivery's to decide whether to replace it. Only then is the body read.
        """
        pending = deduplicate(
            deliveries.select(*FILE_COLUMNS), ["file_name"], DELIVERY_ORDER
        )
        if self.exists():
            manifest = self.names().withColumnsRenamed(
                {new: old for old, new in _LINEAGE_RENAMES.items()}
            )
            existing = manifest.select(
                "file_name", F.struct(*DELIVERY_ORDER).alias("held")
            )
            should_ingest = F.isnull("held") | displaces(
                F.struct(*DELIVERY_ORDER), F.col("held")
            )
            pending = (
                pending.join(existing, "file_name", "left")
                .filter(should_ingest)
                .drop("held")
            )
        pending = materialize(pending)
        delivery_count = pending.count()
        if delivery_count or not self.exists():
            files = open_deliveries(deliveries.join(pending, "drop_id", "left_semi"))
            batch_id = self._next_landing()

            def with_lineage(df: DataFrame) -> DataFrame:
                return df.withColumnsRenamed(_LINEAGE_RENAMES).withColumn(
                    "landing", batch_id
                )

            write_tasks = {
                "records": lambda: self._records.append(
                    with_lineage(files.aligned(columns))
                ),
                "rejects": lambda: self._rejects.append(with_lineage(files.rejected())),
            }
            run_concurrently(deliveries.sparkSession, write_tasks)
            self._make_current(with_lineage(pending))
        return delivery_count

    def compact(self) -> None:
        """Rewrite the current records into evenly sized files, dropping superseded records."""
        self._records.overwrite(self._current(self._records).hint("rebalance"))

    def _next_landing(self) -> Column:
        """Return a batch id that no previous run has used, including interrupted runs."""
        versions = filter(None, (self._records.current(), self._rejects.current()))
        return F.lit(1 + sum(version.number for version in versions)).cast("bigint")

    def _make_current(self, manifest_updates: DataFrame) -> None:
        key = ["src_file"]
        self._names.upsert(
            manifest_updates, key, lambda df: keep_last(df, key, ["landing"])
        )

    def _current(self, table: StoredTable) -> DataFrame:
        manifest = self.names().select("src_file", "landing")
        can_broadcast = fits_broadcast(manifest)
        records = table.read() if can_broadcast else with_row_addresses(table.read())
        current_df = lookup(
            records, manifest, manifest.columns, "left_semi", spread_by=["src_row"]
        )
        if can_broadcast:
            return current_df
        return RowAddressSet.of(current_df).inside(
            records.select(*map(column, current_df.columns))
        )
