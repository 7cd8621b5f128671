"""Refresh the lakehouse under a root directory, with a quality gate between layers.

Each stage atomically overwrites its tables from the previous stage's output, so an interrupted
run can be recovered by rerunning it.
"""

import dataclasses
import logging

from pyspark.sql import DataFrame

from assaylake.bronze.landing import upsert_files
from assaylake.functions import turnaround
from assaylake.gold.layer import GOLD_TABLES, build_gold
from assaylake.quality.gate import GateFailure, first_failure
from assaylake.schemas import STOCK_RAW_COLUMNS
from assaylake.session import materialize, run_concurrently, create_small_dataframe
from assaylake.silver import api
from assaylake.silver.lab import clean_lab
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable

log = logging.getLogger(__name__)

# Lakehouse paths, relative to the root directory.
INCOMING = "incoming/lab_results"
INCOMING_API = "incoming/api"
BRONZE = "bronze/lab_results"
BRONZE_API = "bronze/api"
QUARANTINE = "quarantine/lab_results"
SILVER = "silver/lab_results"
SILVER_API_CSV = "silver/api_csv"
SILVER_API = "silver/api"
GOLD = "gold"


@dataclasses.dataclass(frozen=True)
class RefreshResult:
    """The report of a refresh run, with an optional quality gate failure and data preview."""

    report: DataFrame
    failure: GateFailure | None
    preview: DataFrame | None = None


def publish_if_valid(
    df: DataFrame, target_path: str
) -> tuple[DataFrame, GateFailure | None]:
    """Stage `df`, run the quality gate on the staged files, and publish them only if they pass."""
    table = StoredTable(df.sparkSession, target_path)
    version = table.stage(df)
    staged_df = table.read(version)
    if failure := first_failure(staged_df):
        log.warning("%s; %s stays as it was", failure, target_path)
    else:
        table.publish(version)
    return staged_df, failure


def refresh_api(deliveries_df: DataFrame, root: str) -> DataFrame:
    """Upsert API files of any schema into Bronze, rebuild Silver, and return the typed table."""
    return _rebuild_api(
        upsert_files(deliveries_df, f"{root}/{BRONZE_API}", STOCK_RAW_COLUMNS), root
    )


def _rebuild_api(bronze_df: DataFrame, root: str) -> DataFrame:
    silver_csv = api.build_silver_api(bronze_df, f"{root}/{SILVER_API_CSV}")
    return api.convert_to_parquet(silver_csv, f"{root}/{SILVER_API}")


def refresh_lakehouse(
    deliveries_df: DataFrame,
    root: str,
    quarantine: bool = False,
    api_deliveries_df: DataFrame | None = None,
) -> RefreshResult:
    """Ingest deliveries and rebuild lab Silver, then Gold and API Silver if the gate passes.

    With `quarantine`, results completed before collection go to a quarantine table instead of
    failing the gate. The report lists each table's row count after the run.
    """
    spark = deliveries_df.sparkSession
    cleaned_df = clean_lab(upsert_files(deliveries_df, f"{root}/{BRONZE}"))
    if quarantine:
        cleaned_df = materialize(cleaned_df)
        quarantined_df = cleaned_df.filter(turnaround.is_negative())
        StoredTable(spark, f"{root}/{QUARANTINE}").overwrite(quarantined_df)
        cleaned_df = cleaned_df.filter(~turnaround.is_negative())
    silver_df, failure = publish_if_valid(cleaned_df, f"{root}/{SILVER}")
    if not failure:
        build_gold(silver_df, f"{root}/{GOLD}")

    tables = {"bronze": LandedRecords(spark, f"{root}/{BRONZE}")}
    paths = {"quarantine": QUARANTINE, "silver": SILVER}
    paths |= {name: f"{GOLD}/{name}" for name in GOLD_TABLES}
    if api_deliveries_df is not None:
        api_bronze_df = upsert_files(
            api_deliveries_df, f"{root}/{BRONZE_API}", STOCK_RAW_COLUMNS
        )
        if not failure:
            _rebuild_api(api_bronze_df, root)
        tables["bronze_api"] = LandedRecords(spark, f"{root}/{BRONZE_API}")
        paths["silver_api"] = SILVER_API
    tables |= {
        name: StoredTable(spark, f"{root}/{path}") for name, path in paths.items()
    }
    row_counts = run_concurrently(
        spark, {name: table.count for name, table in tables.items()}
    )
    report = [(name, count, failure is None) for name, count in row_counts.items()]
    schema = "table_name string, row_count bigint, gate_passed boolean"
    return RefreshResult(create_small_dataframe(spark, report, schema), failure)


def refresh_silver(
    lab_bronze_df: DataFrame, api_bronze_df: DataFrame, root: str
) -> RefreshResult:
    """Rebuild and validate Silver lab results without quarantine, then rebuild the typed API feed.

    If the quality gate fails, nothing is published and the API stages are skipped. The report has
    one row per stage.
    """
    silver_df, failure = publish_if_valid(clean_lab(lab_bronze_df), f"{root}/{SILVER}")
    stages = [("silver_lab", "done", silver_df.count())]
    preview_df = None
    if failure:
        stages += [
            ("gate", "failed", failure.violations),
            ("api_parquet", "skipped", None),
            ("api_preview", "skipped", None),
        ]
    else:
        typed_df = _rebuild_api(api_bronze_df, root)
        preview_df = api.preview(typed_df)
        stages += [
            ("gate", "done", 0),
            ("api_parquet", "done", typed_df.count()),
            ("api_preview", "done", preview_df.count()),
        ]
    report = [(stage_no, *stage) for stage_no, stage in enumerate(stages, start=1)]
    schema = "stage_no int, stage string, status string, row_count bigint"
    return RefreshResult(
        create_small_dataframe(silver_df.sparkSession, report, schema),
        failure,
        preview_df,
    )
