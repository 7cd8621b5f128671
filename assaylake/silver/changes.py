"""Incremental Bronze-to-Silver sync, with a change log for downstream loads.

Changes are written ahead to the log and then applied from it. The next run completes an
interrupted one, so no change is lost or logged twice.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.functions.names import column
from assaylake.operators.skew import lookup
from assaylake.schemas import LAB_OPTIONAL, SILVER_COLUMNS, SOURCE_ORDER
from assaylake.session import materialize
from assaylake.silver.lab import clean_lab
from assaylake.sources.landed import LandedRecords
from assaylake.sources.stored import StoredTable

COMPARED_COLUMNS = (*SILVER_COLUMNS[1:], *LAB_OPTIONAL, *SOURCE_ORDER)

_KEY = "lab_result_id"
_LANDING = "bronze landing"
_VERSION = "silver_version"


def sync_silver_changes(
    spark: SparkSession, bronze_path: str, silver_path: str, log_path: str
) -> DataFrame:
    """Update Silver from the files landed since the last run and return the changes.

    Each change has a `change_type` (insert, update or delete), `changed_columns` for updates, the
    new row (or the old row for deletes), and the `silver_version` it applies to. Only results in
    the previous or current delivery of a newly landed file name are reprocessed. If Silver was
    rebuilt since the last run, the full table is compared.
    """
    bronze = LandedRecords(spark, bronze_path)
    silver = StoredTable(spark, silver_path)
    change_log = StoredTable(spark, log_path)
    start_version = silver.required().number
    if change_log.marks().get(_VERSION) == start_version:
        _apply_change_log(change_log, silver)

    files_df = bronze.names()
    watermark = silver.marks().get(_LANDING, 0)
    latest_landing = files_df.agg(F.max("landing")).first()[0] or 0
    if latest_landing > watermark or not change_log.exists():
        version = silver.required().number
        new_files_df = files_df.filter(F.col("landing") > watermark).select("src_file")
        changes_df = _compute_changes(
            silver.read(), bronze.read(), new_files_df if watermark else None
        )
        change_log.append(
            changes_df.withColumn(_VERSION, F.lit(version)),
            {_VERSION: version, _LANDING: latest_landing},
        )
        _apply_change_log(change_log, silver)
    return change_log.read().filter(F.col(_VERSION) >= start_version)


def _apply_change_log(change_log: StoredTable, silver: StoredTable) -> None:
    watermarks = change_log.marks()
    changes_df = change_log.read().filter(F.col(_VERSION) == watermarks[_VERSION])
    silver_columns = map(column, silver.read().columns)
    upserts_df = changes_df.filter(F.col("change_type") != "delete").select(
        *silver_columns
    )
    silver.replace(
        changes_df.select(_KEY), upserts_df, {_LANDING: watermarks[_LANDING]}
    )


def _compute_changes(
    old_df: DataFrame, raw_df: DataFrame, new_files_df: DataFrame | None
) -> DataFrame:
    if new_files_df is not None:
        keys_df = old_df.select(_KEY, *SOURCE_ORDER).union(
            raw_df.select(_KEY, *SOURCE_ORDER)
        )
        affected_df = lookup(
            keys_df, new_files_df, ["src_file"], "left_semi", spread_by=["src_row"]
        )
        affected_df = materialize(affected_df.select(_KEY).distinct())
        old_df = old_df.join(affected_df, _KEY, "left_semi")
        raw_df = lookup(
            raw_df, affected_df, [_KEY], "left_semi", spread_by=SOURCE_ORDER
        )
    new_df = old_df.limit(0).unionByName(clean_lab(raw_df), allowMissingColumns=True)
    row = F.struct(*(column(name) for name in old_df.columns if name != _KEY))
    old_df, new_df = old_df.select(_KEY, row.alias("old")), new_df.select(
        _KEY, row.alias("new")
    )

    before, after = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in COMPARED_COLUMNS
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changes_df = old_df.join(new_df, _KEY, "full").select(
        _KEY,
        change_type.alias("change_type"),
        F.when(change_type == "update", F.concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
        F.coalesce(after, before).alias("row"),
    )
    return (
        changes_df.filter(~F.col("changed_columns").eqNullSafe(""))
        .select("*", "row.*")
        .drop("row")
    )
