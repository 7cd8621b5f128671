"""Versioned Parquet and CSV tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so an interrupted run leaves nothing to
read, and a table cannot be overwritten from itself. Here each write goes to its own directory,
and a small manifest file then lists the directories that make up the table:

    <table>/_data/<write>/part-*       immutable data files
    <table>/_versions/<number>.json    manifests; the highest number is the current version

A table supports one writer at a time. Files from older versions remain until the storage
retention policy removes them; `StoredTable.unused_folders` lists them.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import operator
import posixpath
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from assaylake.operators.addresses import ADDRESS, RowAddressSet, with_row_addresses
from assaylake.operators.frames import union_by_name
from assaylake.operators.skew import fits_broadcast, join_null_safe, lookup
from assaylake.session import scratch_folder
from assaylake.sources.csv_format import csv_writer, flatten, read_csv
from assaylake.sources.filesystem import Location, scan_folder, list_files
from assaylake.sources.parquet_format import parquet_writer

# Records what has been applied to a table, such as a stream's last batch ID. Markers are committed
# atomically with the rows. A write whose markers are already committed is a replay and is skipped.
CommitMarkers = Mapping[str, int]

_NUM_KEY_RANGES = 16
_SAMPLE_STEP = 1_000


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A manifest of data directories and files, relative to `_data`, with their format and schema.

    `absorbed` maps the unmanaged files that this version supersedes to their modification times.
    """

    number: int
    file_format: str
    schema: dict
    parts: Sequence[str]
    marks: CommitMarkers
    absorbed: Mapping[str, int] = dataclasses.field(default_factory=dict)

    def carries(self, marks: CommitMarkers | None) -> bool:
        return bool(marks) and marks.items() <= self.marks.items()


class StoredTable:
    """A versioned table at `path`. `file_format` (parquet or csv) and `rows_per_file` apply to writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        rows_per_file: int | None = None,
    ):
        if file_format not in ("parquet", "csv"):
            raise ValueError(
                f"A table is stored as parquet or csv, not as {file_format}"
            )
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format
        self.rows_per_file = rows_per_file
        self._last_seen: TableVersion | None = None

    @classmethod
    def scratch(
        cls, spark: SparkSession, name: str, file_format: str = "parquet"
    ) -> StoredTable:
        """Return a new, empty table in the shared scratch directory."""
        return cls(spark, scratch_folder(spark, name), file_format)

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        version = self._last_seen
        if not version or self._version_file(version.number + 1).exists():
            latest_path = Location(
                self.spark, f"{self.path}/_versions/*.json"
            ).last_match()
            version = latest_path and TableVersion(
                **json.loads(Location(self.spark, latest_path).read_text())
            )
            self._last_seen = version
        return version

    def required(self) -> TableVersion:
        """Return the latest committed version, or raise FileNotFoundError if there is none."""
        if version := self.current():
            return version
        raise FileNotFoundError(f"No table has been published at {self.path}")

    def exists(self) -> bool:
        return self.current() is not None

    def marks(self) -> CommitMarkers:
        version = self.current()
        return version.marks if version else {}

    def data_paths(self, version: TableVersion | None = None) -> list[str]:
        """Return the paths of the data directories and files, for readers outside this library."""
        return [
            f"{self.path}/_data/{part}" for part in (version or self.required()).parts
        ]

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of `version`, by default the latest. Later commits do not affect it."""
        version = version or self.required()
        schema = StructType.fromJson(version.schema)
        if version.file_format == "csv":
            return read_csv(self.spark, self.data_paths(version), schema)
        return self.spark.read.schema(schema).parquet(*self.data_paths(version))

    def count(self) -> int:
        """Return the committed row count, or 0 if nothing has been committed."""
        version = self.current()
        return self.read(version).count() if version else 0

    def plain_files(self) -> dict[str, int]:
        """Map unmanaged files, written to the table directory by other tools, to modification times."""
        if not Location(self.spark, f"{self.path}/[^_.]*").last_match():
            return {}
        root_length = len(Location(self.spark, self.path).absolute())
        files_df = scan_folder(self.spark, self.path).select(
            "path", F.unix_micros("modificationTime")
        )
        return {path[root_length + 1 :]: mtime for path, mtime in files_df.collect()}

    def loose_files(self, version: TableVersion | None) -> list[str]:
        """Return the paths of the unmanaged files that `version` does not supersede."""
        if not version:
            return list_files(self.spark, self.path)
        unmanaged_files = self.plain_files()
        for name, mtime in unmanaged_files.items():
            if version.absorbed.get(name, mtime) != mtime:
                raise ValueError(
                    f"{name} has changed since {self.path} took over its rows"
                )
        root = Location(self.spark, self.path).absolute()
        return [
            f"{root}/{name}"
            for name in sorted(unmanaged_files)
            if name not in version.absorbed
        ]

    def matching(self, keys: DataFrame) -> DataFrame:
        """Semi-join the table to `keys` on all of its columns. `keys` should be stored or cached."""
        return _join_on_keys(_prune_by_key_ranges(self.read(), keys), keys, "left_semi")

    def without_stored_keys(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose `keys` are not yet in the table. Expects one row per key."""
        if not self.exists():
            return df
        return _join_on_keys(
            df, self.matching(df.select(*keys)).select(*keys), "left_anti"
        )

    def stage(
        self, df: DataFrame, superseded_files: Mapping[str, int] | None = None
    ) -> TableVersion:
        """Write a replacement version that can be read and validated before it is committed.

        It also replaces `superseded_files`, by default all unmanaged files currently present.
        """
        superseded_files = (
            self.plain_files() if superseded_files is None else superseded_files
        )
        return dataclasses.replace(
            self._write(df, self.current()), absorbed=superseded_files
        )

    def publish(self, version: TableVersion) -> None:
        """Commit `version`. Fails if another version has been committed since it was staged."""
        self._version_file(version.number).create(
            json.dumps(dataclasses.asdict(version))
        )
        self._last_seen = version

    def overwrite(
        self, df: DataFrame, superseded_files: Mapping[str, int] | None = None
    ) -> DataFrame:
        """Replace all rows with `df`, which may be derived from this table, and read them back."""
        version = self.stage(df, superseded_files)
        self.publish(version)
        return self.read(version)

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Add any missing `fields` to a Parquet table's schema without rewriting data."""
        base_version = self.required()
        schema = StructType.fromJson(base_version.schema)
        if new_fields := [field for field in fields if field.name not in schema.names]:
            new_schema = StructType([*schema, *new_fields]).jsonValue()
            self.publish(
                dataclasses.replace(
                    base_version, number=base_version.number + 1, schema=new_schema
                )
            )

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> DataFrame:
        """Append `df` and read back the appended rows."""
        base_version = self.current()
        if base_version and base_version.carries(marks):
            return self.read(base_version).limit(0)
        return self._change(
            base_version, df, base_version.parts if base_version else [], marks
        )

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame],
        marks: CommitMarkers | None = None,
    ) -> None:
        """Upsert `changes_df` into a table with one row per key, rewriting only the affected files.

        `merge_fn` reduces the union of existing and changed rows to one row per key. New files are
        range-partitioned by key, so changes to recent IDs leave old files untouched. Unmatched rows
        in affected files are copied without a shuffle, even with too many changed keys to broadcast.
        Unless the table is new, `changes_df` is read more than once and should be stored or cached.
        """
        base_version = self.current()
        if base_version and base_version.carries(marks):
            return

        def union_and_merge(*dfs: DataFrame) -> DataFrame:
            return merge_fn(union_by_name(dfs).repartitionByRange(*keys))

        if not base_version:
            self._change(base_version, union_and_merge(changes_df), [], marks)
            return
        matched_df, unmatched_df, retained_parts = self._split(
            base_version, changes_df.select(*keys)
        )
        # Recluster an unclustered table if every file is affected, so later upserts rewrite fewer files.
        if retained_parts or _is_range_clustered(self.read(base_version), keys[0]):
            merged_df = unmatched_df.unionByName(
                union_and_merge(matched_df, changes_df)
            )
        else:
            merged_df = union_and_merge(self.read(base_version), changes_df)
        self._change(base_version, merged_df, retained_parts, marks)

    def replace(
        self,
        delete_keys_df: DataFrame,
        df: DataFrame,
        marks: CommitMarkers | None = None,
    ) -> None:
        """Delete the rows matching `delete_keys_df` on its columns and insert `df`, in one commit.

        Files without a matching row are not rewritten.
        """
        base_version = self.current()
        if base_version and base_version.carries(marks):
            return
        retained_parts = []
        if base_version:
            _, unmatched_df, retained_parts = self._split(base_version, delete_keys_df)
            df = unmatched_df.unionByName(df)
        self._change(base_version, df, retained_parts, marks)

    def merge_small_files(self) -> None:
        """Compact the table into evenly sized files, preserving its rows and commit markers."""
        base_version = self.required()
        same_format_table = StoredTable(self.spark, self.path, base_version.file_format)
        same_format_table._change(
            base_version, self.read(base_version).hint("rebalance"), [], None
        )

    def unused_folders(self) -> list[str]:
        """List the data directories the current version does not reference, for retention cleanup."""
        version = self.required()
        referenced = set(map(posixpath.dirname, version.parts)).union(version.parts)
        folders = Location(self.spark, f"{self.path}/_data/*").matches()
        folder_names = {folder: posixpath.basename(folder) for folder in folders}
        # A directory with a higher version number may belong to a write that is still in progress.
        return [
            folder
            for folder, name in folder_names.items()
            if name not in referenced and int(name.split("-")[0]) <= version.number
        ]

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/_versions/{version_number:012d}.json")

    def _write(self, df: DataFrame, base_version: TableVersion | None) -> TableVersion:
        version_number = base_version.number + 1 if base_version else 1
        folder = f"{version_number:012d}-{uuid.uuid4().hex[:8]}"
        if self.file_format == "csv":
            df = flatten(df)
        writer = csv_writer(df) if self.file_format == "csv" else parquet_writer(df)
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        writer.format(self.file_format).save(f"{self.path}/_data/{folder}")
        return TableVersion(
            version_number, self.file_format, df.schema.jsonValue(), [folder], {}
        )

    def _change(
        self,
        base_version: TableVersion | None,
        df: DataFrame,
        retained_parts: Sequence[str],
        marks: CommitMarkers | None,
    ) -> DataFrame:
        if base_version:
            schema = StructType.fromJson(base_version.schema).toNullable()
            if base_version.file_format != self.file_format or set(df.columns) != set(
                schema.names
            ):
                raise ValueError(
                    f"{self.path} holds {base_version.file_format} rows of {schema.names}"
                )
            df = df.to(schema)
        superseded_files = base_version.absorbed if base_version else {}
        if self.plain_files().keys() - superseded_files.keys():
            raise ValueError(
                f"{self.path} has rows in a plain folder; compact it first"
            )
        new_version = self._write(df, base_version)
        all_marks = {**(base_version.marks if base_version else {}), **(marks or {})}
        parts = [*retained_parts, *new_version.parts]
        self.publish(
            dataclasses.replace(
                new_version, parts=parts, marks=all_marks, absorbed=superseded_files
            )
        )
        return self.read(new_version)

    def _split(
        self, version: TableVersion, keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return rows matching `keys_df`, unmatched rows in the same files, and unaffected parts."""
        keys = keys_df.columns
        pruned_df = _prune_by_key_ranges(self.read(version), keys_df)
        lookup_keys = functools.partial(
            lookup, table=keys_df, keys=keys, null_safe=True
        )
        if version.file_format == "parquet" and not fits_broadcast(keys_df):
            matches = RowAddressSet.of(
                lookup_keys(
                    with_row_addresses(pruned_df), how="left_semi", spread_by=[ADDRESS]
                )
            )
            affected_df, retained_parts = self._take_files(
                version, matches.files(self.read(version))
            )
            return (
                matches.inside(with_row_addresses(affected_df)),
                matches.outside(with_row_addresses(affected_df)),
                retained_parts,
            )
        file_keys_df = pruned_df.select(
            *keys, F.col("_metadata.file_path").alias("_file")
        ).distinct()
        files_df = _join_on_keys(file_keys_df, keys_df, "left_semi").select(
            F.col("_file").alias("file_path")
        )
        affected_df, retained_parts = self._take_files(version, files_df)
        hashable_columns = [
            name for name, dtype in affected_df.dtypes if "map<" not in dtype
        ]
        unmatched_df = lookup_keys(
            affected_df, how="left_anti", spread_by=hashable_columns
        )
        return (
            _join_on_keys(affected_df, keys_df, "left_semi"),
            unmatched_df,
            retained_parts,
        )

    def _take_files(
        self, version: TableVersion, files_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows from each `file_path` in `files_df`, and the remaining parts."""
        relative_paths_df = files_df.select(
            F.substring_index("file_path", "/", -2)
        ).distinct()
        affected_files = {row[0] for row in relative_paths_df.collect()}
        affected_folders = set(map(posixpath.dirname, affected_files)).intersection(
            version.parts
        )
        sibling_files = self.read(
            dataclasses.replace(version, parts=sorted(affected_folders))
        ).inputFiles()
        parts = {
            *version.parts,
            *("/".join(path.split("/")[-2:]) for path in sibling_files),
        }
        affected_df = self.read(
            dataclasses.replace(version, parts=sorted(affected_files))
        )
        return affected_df, sorted(parts - affected_folders - affected_files)


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return join_null_safe(df, keys, keys.columns, how)


def _is_range_clustered(table_df: DataFrame, key: str) -> bool:
    """Check, by sampling each file, whether at least two files have non-overlapping key ranges."""
    if len(table_df.inputFiles()) < 2:
        return False
    bounds = F.min(key).alias("low"), F.max(key).alias("high")
    file = F.col(ADDRESS)["file"]
    row_index = F.col(ADDRESS)["row_index"]
    sample_df = with_row_addresses(table_df).filter(
        (row_index < _SAMPLE_STEP) | (row_index % _SAMPLE_STEP == 0)
    )
    return bool(
        sample_df.groupBy(file)
        .agg(*bounds)
        .agg(F.min("high") < F.max("low"))
        .first()[0]
    )


def _prune_by_key_ranges(table_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter to a few ranges covering the first column of `keys`, so the scan can skip row groups."""
    if len(table_df.inputFiles()) <= _NUM_KEY_RANGES:
        return table_df
    key, dtype = keys.dtypes[0]
    partitioned_keys_df = (
        keys.select(key).dropna().distinct().repartitionByRange(_NUM_KEY_RANGES, key)
    )
    bounds = (agg_fn(key).cast("string") for agg_fn in (F.min, F.max))
    range_predicates = (
        F.col(key).between(F.lit(low).cast(dtype), F.lit(high).cast(dtype))
        for _, low, high in partitioned_keys_df.groupBy(F.spark_partition_id())
        .agg(*bounds)
        .collect()
    )
    return table_df.filter(
        functools.reduce(operator.or_, range_predicates, F.col(key).isNull())
    )
