"""Date, patient and test type dimensions, built from all Silver rows, including invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.functions import times
from assaylake.operators.keys import assign_surrogate_keys
from assaylake.schemas import MissingColumnsError, require_columns
from assaylake.sources.stored import StoredTable

_DATE_SOURCE_COLUMNS = ("result_date", "collected_time", "completed_time")


def date_dimension(silver: DataFrame) -> DataFrame:
    """Return one row per distinct date in Silver's date columns. Gaps are not filled."""
    date_cols = [
        F.col(name).cast("date")
        for name in _DATE_SOURCE_COLUMNS
        if name in silver.columns
    ]
    if not date_cols:
        raise MissingColumnsError(_DATE_SOURCE_COLUMNS)
    date = F.col("date")
    dates_df = (
        silver.select(F.explode(F.array(*date_cols)).alias("date")).dropna().distinct()
    )
    return dates_df.select(
        date,
        times.date_key(date).alias("date_id"),
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day"),
        times.iso_weekday(date).alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.date_format(date, "MMMM").alias("month_name"),
    )


def _build_keyed_dimension(
    silver: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    require_columns(silver.columns, [natural_key])
    members_df = (
        silver.select(natural_key).filter(F.col(natural_key).isNotNull()).distinct()
    )
    return assign_surrogate_keys(members_df, [natural_key], surrogate_key)


def patient_dimension(silver: DataFrame) -> DataFrame:
    """Return the distinct patient IDs with surrogate keys 1 to N in code point order."""
    return _build_keyed_dimension(silver, "patient_id", "patient_key")


def lab_test_dimension(silver: DataFrame) -> DataFrame:
    """Return the distinct test type spellings with surrogate keys 1 to N in code point order."""
    return _build_keyed_dimension(silver, "test_type", "test_type_key")


DIMENSIONS = {
    "dim_date": date_dimension,
    "dim_patient": patient_dimension,
    "dim_test_type": lab_test_dimension,
}


def build_dimension(name: str, silver: DataFrame, target: str) -> DataFrame:
    """Overwrite the CSV table at `target` with one of `DIMENSIONS`, sorted by its natural key."""
    dimension_df = DIMENSIONS[name](silver)
    table = StoredTable(silver.sparkSession, target, "csv")
    return table.overwrite(dimension_df.orderBy(dimension_df.columns[0]))
