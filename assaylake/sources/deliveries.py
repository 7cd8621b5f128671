"""Parse delivered CSV files with differing headers into a single table of records.

A delivery is a row of `schemas.DELIVERIES_SCHEMA`: an id, feed, file name, timestamp and the file
content in `body`. Deliveries are read from a table or, via `sources.incoming`, from a folder.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import cells, csv_text
from assaylake.operators.frames import compute_once
from assaylake.schemas import LINEAGE_COLUMNS

FILE_COLUMNS = ("drop_id", "file_name", "dropped_at")
OTHER_CELLS = "other_cells"

# Records of deliveries above this size are repartitioned before they are parsed into cells.
LARGE_BODY_BYTES = 4 * 2**20
RECORDS_PER_PIECE = 5_000

# Column limit for wide tables. Less common columns overflow into the `other_cells` map.
MAX_COLUMNS = 1_000

_RESERVED_NAMES = LINEAGE_COLUMNS | {OTHER_CELLS}


def is_csv(feed: str | None = None) -> Column:
    """Return a case-sensitive predicate for CSV deliveries, optionally restricted to `feed`."""
    has_csv_suffix = F.col("file_name").endswith(".csv")
    return has_csv_suffix if feed is None else has_csv_suffix & (F.col("feed") == feed)


def require_csv(deliveries: DataFrame, feed: str) -> DataFrame:
    """Return the CSV deliveries for `feed`. Raise if there are none (usually a wrong path)."""
    csv_deliveries = deliveries.filter(is_csv(feed))
    if csv_deliveries.isEmpty():
        raise FileNotFoundError(f"No CSV file is offered for the feed {feed}")
    return csv_deliveries


@dataclasses.dataclass(frozen=True)
class CsvFiles:
    """Delivered CSV files, split into records.

    `files` has one row per file, with `FILE_COLUMNS` and the normalized `header`. `pieces` has the
    same columns for each chunk of consecutive `records`, numbered from `first_no`. The header is
    record 0.
    """

    files: DataFrame
    pieces: DataFrame

    @classmethod
    def of(cls, deliveries: DataFrame) -> CsvFiles:
        """Split each delivery into records. Only very large deliveries are shuffled."""
        body, first_no = F.col("body"), F.col("first_no")

        def to_single_chunk(df: DataFrame) -> DataFrame:
            parsed = compute_once(
                df, header=csv_text.header(body), records=csv_text.records(body)
            )
            return parsed.select(
                *FILE_COLUMNS, "header", F.lit(0).alias("first_no"), "records"
            )

        is_large = F.octet_length(body) > LARGE_BODY_BYTES
        chunk_offsets = F.sequence(
            F.lit(0), F.size("records"), F.lit(RECORDS_PER_PIECE)
        )
        chunked_df = (
            to_single_chunk(deliveries.filter(is_large))
            .withColumn("first_no", F.explode(chunk_offsets))
            .withColumn("records", F.slice("records", first_no + 1, RECORDS_PER_PIECE))
            .repartition("drop_id", "first_no")
        )
        files = deliveries.select(*FILE_COLUMNS, csv_text.header(body).alias("header"))
        return cls(
            files, to_single_chunk(deliveries.filter(~is_large)).unionByName(chunked_df)
        )

    def records(self) -> DataFrame:
        """Return all non-header records with `record_no`, the raw `record` and parsed `cells`."""
        return _records(self.pieces)

    def accepted(self, **per_file_columns: Column) -> DataFrame:
        """Return the records whose cells can be mapped to column names.

        `per_file_columns` are computed from the header before the records are exploded.
        """
        valid_chunks = self.pieces.filter(~has_duplicate_columns()).withColumns(
            per_file_columns
        )
        return _records(valid_chunks).filter(~has_extra_cells())

    def rejected(self) -> DataFrame:
        """Return the raw rejected records, each with its rejection `reason`."""
        has_collision = F.col("collide")
        reason = F.when(has_collision, "name_collision").when(
            has_extra_cells(), "long_record"
        )
        # Prefilter on the comma count so that very few records have to be parsed into cells.
        comma_count = F.octet_length("record") - F.octet_length(
            F.replace("record", F.lit(","))
        )
        return (
            _records(self.pieces.withColumn("collide", has_duplicate_columns()))
            .filter(has_collision | (comma_count >= F.col("width")))
            .select(
                *FILE_COLUMNS, "record_no", reason.alias("reason"), "header", "record"
            )
            .filter(F.col("reason").isNotNull())
        )

    def aligned(self, names: Sequence[str]) -> DataFrame:
        """Return the accepted records with one string column per name and null for missing cells.

        Populated cells of any other column are kept in the `other_cells` map.
        """
        expected = F.lit(list(names))
        indices = {f"place_{i}": _place(name) for i, name in enumerate(names)}
        has_extra_columns = F.size(F.array_except("header", expected)) > 0
        overflow = F.map_filter(
            non_null_cells(), lambda name, _: ~F.array_contains(expected, name)
        )
        return self.accepted(**indices, has_others=has_extra_columns).select(
            *FILE_COLUMNS,
            "record_no",
            *(
                cells.text(F.get("cells", index)).alias(name)
                for index, name in zip(indices, names)
            ),
            F.when(F.col("has_others"), overflow).alias(OTHER_CELLS),
        )

    def column_names(self) -> list[str]:
        """Return the `most_common_names` across all headers without duplicate columns."""
        valid_df = compute_once(self.files, header=F.col("header")).filter(
            ~has_duplicate_columns()
        )
        return most_common_names(valid_df, F.col("header"))


def most_common_names(df: DataFrame, names: Column) -> list[str]:
    """Return the `MAX_COLUMNS` most frequent entries of `names`, ordered by mean array position."""
    name_stats = (
        df.select(F.posexplode(names).alias("place", "name"))
        .groupBy("name")
        .agg(F.avg("place").alias("place"), F.count("*").alias("uses"))
        .orderBy(F.desc("uses"), "place", "name")
        .take(MAX_COLUMNS)
    )
    return [name for _, name in sorted((row.place, row.name) for row in name_stats)]


def overflow_columns(cell_map: Column, names: Sequence[str]) -> list[Column]:
    """Return `other_cells` with the cells not in `names`, if `names` has reached `MAX_COLUMNS`."""
    if len(names) < MAX_COLUMNS:
        return []
    overflow = F.map_filter(cell_map, lambda name, _: ~name.isin(*names))
    return [F.when(F.size(overflow) > 0, overflow).alias(OTHER_CELLS)]


def expand_cells_to_columns(
    cell_map: Column, names: Sequence[str], extra_reserved: Sequence[str] = ()
) -> list[Column]:
    """Extract one column per name from `cell_map`, prefixing reserved names with `delivered `."""
    reserved = _RESERVED_NAMES.union(extra_reserved)
    return [
        cell_map[name].alias(f"delivered {name}" if name in reserved else name)
        for name in names
    ]


def _records(chunks: DataFrame) -> DataFrame:
    exploded_df = (
        chunks.withColumn("width", F.size("header"))
        .select("*", F.posexplode("records").alias("offset", "record"))
        .withColumn("record_no", (F.col("first_no") + F.col("offset")).cast("bigint"))
        .drop("records", "first_no", "offset")
    )
    return compute_once(
        exploded_df.filter("record_no > 0"), cells=csv_text.cells(F.col("record"))
    )


def has_duplicate_columns() -> Column:
    """Check whether a file's header has duplicate names, which makes its cells ambiguous."""
    return F.size(F.array_distinct("header")) < F.size("header")


def has_extra_cells() -> Column:
    """Check whether a record has more cells than its header."""
    return F.size("cells") > F.col("width")


def _place(name: str) -> Column:
    return (F.array_position("header", name) - 1).cast("int")


def cell(name: str) -> Column:
    """Return a record's cell for column `name`, or null if the header or record lacks it."""
    return F.get("cells", _place(name))


def non_null_cells() -> Column:
    """Return an accepted record as a map from column name to cell, omitting missing cells."""
    entries = F.arrays_zip("header", "cells")
    return F.map_from_entries(
        F.filter(entries, lambda entry: cells.text(entry.cells).isNotNull())
    )
