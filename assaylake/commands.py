"""Job entry points for operators and schedulers. Jobs read from input paths and write tables.

A `source` may be a stored table, a plain folder of Parquet or CSV files, or a single file.
"""

import importlib
import inspect
import json
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from assaylake import schemas
from assaylake.bronze import landing, snapshot
from assaylake.gold import fact, incremental, layer, summaries
from assaylake.gold.dimensions import DIMENSIONS
from assaylake.plans import refresh as runs
from assaylake.plans.publish import profile_exports, publish_lakehouse
from assaylake.quality import gate
from assaylake.silver import api, changes, files, lab, maintenance
from assaylake.silver.reading import read_evolving_silver, read_silver
from assaylake.sources import export, incoming
from assaylake.sources.filesystem import Location
from assaylake.sources.folders import read_csv_dataset, read_dataset, read_records
from assaylake.sources.jdbc import Database
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable
from assaylake.sources.tables import stream_parquet
from assaylake.streaming import emergency, layers, monitors
from assaylake.streaming.job import StreamJob
from assaylake.warehouse import reporting, staging, star
from assaylake.warehouse.catalog import Warehouse

COMMANDS: list[Callable] = []

_QUERY_PACKAGES = (
    "bronze",
    "sources",
    "silver",
    "quality",
    "gold",
    "warehouse",
    "plans",
    "analytics",
    "linkage",
    "models",
    "streaming",
)


def command(function: Callable) -> Callable:
    COMMANDS.append(function)
    return function


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"assaylake.{name}.queries") for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def _open_database(
    spark: SparkSession, url: str, properties_file: str | None
) -> Database:
    properties = (
        json.loads(Path(properties_file).read_text()) if properties_file else {}
    )
    return Database(spark, url, properties)


def _find_api_files(spark: SparkSession, root: str) -> DataFrame:
    return incoming.find_deliveries(
        spark, f"{root}/{runs.INCOMING_API}", schemas.API_FEED_NAME
    )


def _raise_on_failure(result: runs.RefreshResult) -> None:
    result.report.show(truncate=False)
    if result.preview is not None:
        result.preview.show(truncate=False)
    if result.failure:
        raise result.failure


def _run_stream(job: StreamJob, target: str, every: str | None) -> None:
    job.start(f"{target}/_checkpoint", every).awaitTermination()


@command
def refresh(spark: SparkSession, root: str, quarantine: bool = False) -> None:
    """Ingest ROOT/incoming, rebuild Silver and, if the quality gate passes, Gold and the API feed."""
    lab_files = incoming.find_deliveries(
        spark, f"{root}/{runs.INCOMING}", schemas.LAB_FEED_NAME
    )
    has_api = Location(spark, f"{root}/{runs.INCOMING_API}").exists()
    api_files = _find_api_files(spark, root) if has_api else None
    _raise_on_failure(runs.refresh_lakehouse(lab_files, root, quarantine, api_files))


@command
def refresh_api(spark: SparkSession, root: str) -> None:
    """Ingest ROOT/incoming/api and rebuild the Silver API feed as CSV and typed Parquet."""
    runs.refresh_api(_find_api_files(spark, root), root)


@command
def publish(spark: SparkSession, root: str, target: str) -> None:
    """Export Silver and Gold to plain folders whose paths are stable across runs."""
    profile_exports(spark, publish_lakehouse(spark, root, target)).show(
        100, truncate=False
    )


@command
def refresh_silver(
    spark: SparkSession, lab_source: str, api_source: str, root: str
) -> None:
    """Rebuild Silver with the strict quality gate, then convert and preview the API feed."""
    feeds = read_records(spark, lab_source), read_records(spark, api_source)
    _raise_on_failure(runs.refresh_silver(*feeds, root))


@command
def land_new_files(spark: SparkSession, folder: str, target: str, feed: str) -> None:
    """Ingest a folder's CSV files unchanged, skipping file names already ingested for the feed."""
    landing.land_new_files(incoming.list_deliveries(spark, folder, feed), target, feed)


@command
def land_replacing(
    spark: SparkSession, folder: str, target: str, feed: str = schemas.LAB_FEED_NAME
) -> None:
    """Ingest a folder's new and changed CSV files, replacing existing records by file name."""
    columns = schemas.RAW_COLUMNS_BY_FEED.get(feed, ())
    landing.upsert_files(incoming.find_deliveries(spark, folder, feed), target, columns)


@command
def land_parquet(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder's Parquet files into the Silver folder, overwriting files of the same name."""
    maintenance.land_parquet(spark, source, target).groupBy("status").count().show()


@command
def compact_bronze(spark: SparkSession, path: str) -> None:
    """Compact a Bronze table, removing superseded deliveries."""
    LandedRecords(spark, path).compact()


@command
def snapshot_database(
    spark: SparkSession,
    url: str,
    schema: str,
    target: str,
    properties_file: str | None = None,
) -> None:
    """Copy every table in a database schema to Bronze. Credentials are read from a JSON file."""
    snapshot.snapshot_database(
        _open_database(spark, url, properties_file), schema, target
    )


@command
def silver_lab(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "parquet",
    corrections_win: bool = False,
) -> None:
    """Rebuild Silver lab results from Bronze records, as parquet or csv."""
    lab.build_silver_lab(
        read_records(spark, source), target, file_format, corrections_win
    )


@command
def silver_lab_from_files(
    spark: SparkSession, folder: str, target: str, rejects: str
) -> None:
    """Rebuild Silver lab results directly from CSV files with differing headers."""
    files.build_silver_lab_from_files(
        incoming.read_csv_files(spark, folder), target, rejects
    )


@command
def silver_per_file(spark: SparkSession, folder: str, target: str) -> None:
    """Clean each CSV file independently, write it to a new folder and print the output paths."""
    _, outputs = files.clean_per_file(incoming.read_csv_files(spark, folder), target)
    for output in outputs.toLocalIterator():
        print(output.path)


@command
def silver_api(spark: SparkSession, source: str, target: str) -> None:
    """Rebuild the Silver API feed from Bronze records."""
    api.build_silver_api(read_records(spark, source), target)


@command
def silver_any_schema(spark: SparkSession, folder: str, target: str) -> None:
    """Clean CSV files with arbitrary schemas and combine them into one wide Silver table."""
    files.build_silver_any_schema(incoming.read_csv_files(spark, folder), target)


@command
def csv_to_parquet(spark: SparkSession, source: str, target: str) -> None:
    """Convert CSV to Parquet with inferred types and show a summary of the output columns."""
    parquet_df = api.convert_to_parquet(read_csv_dataset(spark, source), target)
    api.describe_columns(parquet_df).show(len(parquet_df.columns), truncate=False)


@command
def preview(spark: SparkSession, source: str) -> None:
    """Show the first five rows in source order."""
    api.preview(read_silver(spark, source)).show(truncate=False)


@command
def upsert_silver(spark: SparkSession, source: str, target: str) -> None:
    """Upsert raw lab records into Silver and show the inserted, updated and stale row counts."""
    latest_df = lab.get_latest_lab_results(read_records(spark, source))
    maintenance.upsert_silver(latest_df, target).groupBy("action").count().show()


@command
def carry_changes(spark: SparkSession, bronze: str, silver: str, log: str) -> None:
    """Apply newly ingested files to Silver as inserts, updates and deletes, and log the changes."""
    changes.sync_silver_changes(spark, bronze, silver, log).groupBy(
        "change_type"
    ).count().show()


@command
def compact_silver(spark: SparkSession, path: str) -> None:
    """Compact Silver in place, removing exact duplicates."""
    maintenance.compact_silver(spark, path)


@command
def check_silver(spark: SparkSession, source: str) -> None:
    """Run the quality gate on every Silver file and exit with status 1 if a check fails."""
    if failure := gate.first_failure(read_silver(spark, source, gate.GATE_COLUMNS)):
        raise failure


@command
def gold_fact(
    spark: SparkSession, source: str, target: str, ordered: bool = False
) -> None:
    """Rebuild the turnaround fact table from Silver, optionally clustered by date and test type."""
    fact.build_fact(read_silver(spark, source), target, ordered)


@command
def gold_dimensions(spark: SparkSession, source: str, folder: str) -> None:
    """Rebuild the date, patient and test type dimensions from Silver."""
    layer.build_gold(read_silver(spark, source), folder, list(DIMENSIONS))


@command
def gold_summaries(spark: SparkSession, source: str, folder: str) -> None:
    """Rebuild the daily, patient and test type summaries from Silver."""
    layer.build_gold(
        read_evolving_silver(spark, source), folder, list(summaries.SUMMARIES)
    )


@command
def merge_fact(
    spark: SparkSession, source: str, target: str, archive: str | None = None
) -> None:
    """Merge raw lab records by month into the fact table, optionally seeded from a Silver archive."""
    if archive:
        incremental.initialize_fact(read_silver(spark, archive), target)
    incremental.merge_feed_by_month(read_records(spark, source), target)


@command
def backfill_days(spark: SparkSession, archive: str, source: str, target: str) -> None:
    """Refresh a Silver archive's daily summary for the dates affected by raw lab records."""
    incoming_df = lab.clean_lab(read_records(spark, source))
    summaries.refresh_daily_summary(read_silver(spark, archive), incoming_df, target)


@command
def export_csv(spark: SparkSession, source: str, target: str) -> None:
    """Overwrite a plain folder with a lossless CSV export that any CSV reader can open."""
    export.export_csv(read_dataset(spark, source), target)


@command
def table_files(spark: SparkSession, path: str, unused: bool = False) -> None:
    """Print a stored table's data paths, or the folders referenced only by older versions."""
    table = StoredTable(spark, path)
    for data_path in table.unused_folders() if unused else table.data_paths():
        print(data_path)


@command
def merge_small_files(spark: SparkSession, path: str) -> None:
    """Compact a stored table fragmented by many small batches."""
    StoredTable(spark, path).merge_small_files()


@command
def load_star(spark: SparkSession, gold: str, schema: str, folder: str) -> None:
    """Load the Gold tables into the warehouse star schema."""
    tables = {name: read_dataset(spark, f"{gold}/{name}") for name in layer.STAR_TABLES}
    star.load_star(Warehouse(spark, schema, folder), tables)


@command
def load_staging(
    spark: SparkSession, lab_csv: str, api_csv: str, schema: str, folder: str
) -> None:
    """Append both Silver CSV exports to the warehouse staging tables."""
    staging.load_staging(Warehouse(spark, schema, folder), lab_csv, api_csv).show(
        truncate=False
    )


@command
def load_stock(spark: SparkSession, source: str, schema: str, folder: str) -> None:
    """Append raw stock reports to the warehouse inventory, quarantining unparseable rows."""
    staging.load_stock_reports(
        Warehouse(spark, schema, folder), read_records(spark, source)
    )


@command
def replace_reporting(
    spark: SparkSession,
    lab_source: str,
    api_source: str,
    url: str,
    schema: str,
    rejects: str,
    properties_file: str | None = None,
) -> None:
    """Overwrite the database's lab and API reporting tables with the current Silver data."""
    exports = {reporting.LAB_TABLE: lab_source, reporting.API_TABLE: api_source}
    database = _open_database(spark, url, properties_file)
    reporting.replace_reporting_tables(database, schema, exports, rejects)


@command
def stream_bronze(
    spark: SparkSession, folder: str, target: str, every: str | None = None
) -> None:
    """Stream lab files from a folder into Bronze, ingesting each file name once."""
    deliveries = incoming.stream_deliveries(spark, folder, schemas.LAB_FEED_NAME)
    _run_stream(layers.land_files(deliveries, target), target, every)


@command
def stream_silver(
    spark: SparkSession, feed: str, target: str, every: str | None = None
) -> None:
    """Stream a Parquet lab feed into Silver, appending each result once."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    _run_stream(layers.first_arrivals(lab_df, target), target, every)


@command
def stream_fact(
    spark: SparkSession, feed: str, target: str, every: str | None = None
) -> None:
    """Stream upserts from a Parquet lab feed into the turnaround fact table."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    _run_stream(layers.upsert_fact(lab_df, target), target, every)


@command
def stream_stock(
    spark: SparkSession, feed: str, target: str, every: str | None = None
) -> None:
    """Stream upserts from a Parquet stock feed into the drug inventory."""
    stock_df = stream_parquet(spark, feed, schemas.STOCK_FEED_SCHEMA)
    _run_stream(layers.upsert_inventory(stock_df, target), target, every)


@command
def stream_hours(
    spark: SparkSession, feed: str, target: str, every: str | None = None
) -> None:
    """Maintain streaming aggregates of completions and turnaround per site and hour."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    _run_stream(monitors.hourly_turnaround(lab_df, target), target, every)


@command
def stream_pending(
    spark: SparkSession, feed: str, target: str, every: str | None = None
) -> None:
    """Track pending results in the lab stream as open, overdue or resolved."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    _run_stream(monitors.track_pending(lab_df, target), target, every)


@command
def stream_quality(
    spark: SparkSession,
    feed: str,
    target: str,
    accepted: str,
    quarantine: str,
    every: str | None = None,
) -> None:
    """Quarantine invalid rows in the lab stream and count them per file and site."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    _run_stream(
        monitors.check_rows(lab_df, target, accepted, quarantine), target, every
    )


@command
def stream_alerts(
    spark: SparkSession, feed: str, catalog: str, target: str, every: str | None = None
) -> None:
    """Append an alert for each urgent or stat result that exceeds its turnaround target."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    _run_stream(
        monitors.alert_on_breaches(lab_df, read_dataset(spark, catalog), target),
        target,
        every,
    )


@command
def stream_emergency(
    spark: SparkSession,
    feed: str,
    admissions: str,
    target: str,
    every: str | None = None,
) -> None:
    """Append the results completed on the first day of an emergency admission."""
    lab_df = stream_parquet(spark, feed, schemas.LAB_FEED_SCHEMA)
    admissions_df = stream_parquet(spark, admissions, schemas.ADMISSIONS_SCHEMA)
    _run_stream(
        emergency.first_day_results(lab_df, admissions_df, target), target, every
    )


@command
def query(
    spark: SparkSession, name: str, data_dir: str, target: str | None = None
) -> None:
    """Run a named query on the tables in a data directory and show or write its result."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(f"Unknown query {name}. Choose from: {', '.join(queries)}")
    result = queries[name](spark, data_dir)
    if target:
        StoredTable(spark, target).overwrite(result)
    else:
        result.show(truncate=40)
