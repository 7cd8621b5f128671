"""Publish Silver and Gold to fixed paths, where downstream tools see only the latest run."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from assaylake.gold.dimensions import DIMENSIONS
from assaylake.gold.fact import FACT_COLUMNS
from assaylake.gold.layer import FACT
from assaylake.gold.summaries import SUMMARIES
from assaylake.operators.profile import column_counts
from assaylake.plans.refresh import GOLD, SILVER
from assaylake.schemas import LAB_OPTIONAL, SILVER_COLUMNS
from assaylake.session import run_concurrently, create_small_dataframe
from assaylake.sources.export import export_csv, export_parquet
from assaylake.sources.folders import read_dataset
from assaylake.sources.stored import StoredTable

# Maps each export path to its source table and the columns to export.
EXPORTS = {
    "silver/lab_results/lab_results_clean.csv": (
        SILVER,
        (*SILVER_COLUMNS, *LAB_OPTIONAL),
    ),
    f"gold/{FACT}": (f"{GOLD}/{FACT}", FACT_COLUMNS),
    **{
        f"gold/dimensions/{name}.csv": (f"{GOLD}/{name}", ("*",)) for name in DIMENSIONS
    },
    **{
        f"gold/lab_results/{name}.csv": (f"{GOLD}/{name}", ("*",)) for name in SUMMARIES
    },
}

_REPORT_SCHEMA = (
    "path string, column_name string, position int, row_count bigint, filled_count bigint, "
    "distinct_count bigint, total double"
)


def publish_lakehouse(
    spark: SparkSession, root: str, output_dir: str
) -> dict[str, DataFrame]:
    """Export the Silver and Gold tables under `root` as CSV or Parquet to a separate `output_dir`.

    Returns a mapping from each export path, relative to `output_dir`, to the DataFrame read back
    from it. If Silver has always been empty, the summary tables do not exist and are skipped.
    """

    def publish_table(path: str) -> DataFrame:
        table, columns = EXPORTS[path]
        export_fn = export_csv if path.endswith(".csv") else export_parquet
        return export_fn(
            read_dataset(spark, f"{root}/{table}").select(*columns),
            f"{output_dir}/{path}",
        )

    summary_tables = (f"{GOLD}/{name}" for name in SUMMARIES)
    missing_tables = {
        table
        for table in summary_tables
        if not StoredTable(spark, f"{root}/{table}").exists()
    }
    paths = [
        path for path, (table, _) in EXPORTS.items() if table not in missing_tables
    ]
    return run_concurrently(
        spark, {path: functools.partial(publish_table, path) for path in paths}
    )


def profile_exports(spark: SparkSession, exports: dict[str, DataFrame]) -> DataFrame:
    """Return each column's row and non-null counts, plus `total` if numeric or a distinct count."""

    def profile_export(path: str) -> list[tuple]:
        df = exports[path]
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        sums = {name: F.sum(F.col(name).cast("double")) for name in numeric_cols}
        agg_exprs = (
            F.struct(F.count(name), sums.get(name, F.lit(None))) for name in df.columns
        )
        row_count, *column_stats = df.agg(F.count("*"), *agg_exprs).first()
        non_numeric_stats = column_counts(df.drop(*numeric_cols))
        distinct_counts = dict(
            non_numeric_stats.select("column_name", "distinct_count").collect()
        )
        return [
            (
                path,
                name,
                position,
                row_count,
                non_null_count,
                distinct_counts.get(name),
                total,
            )
            for position, (name, (non_null_count, total)) in enumerate(
                zip(df.columns, column_stats), start=1
            )
        ]

    reports = run_concurrently(
        spark, {path: functools.partial(profile_export, path) for path in exports}
    )
    return create_small_dataframe(
        spark, [row for report in reports.values() for row in report], _REPORT_SCHEMA
    )
