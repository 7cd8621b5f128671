"""Data quality checks that Silver must pass before downstream tables are built."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions import turnaround
from assaylake.schemas import LAB_TIMES, SILVER_COLUMNS, SOURCE_ORDER
from assaylake.sources.folders import ABSENT_COLUMNS

GATE_COLUMNS = tuple(name for name in SILVER_COLUMNS if name != "unit")


class GateFailure(RuntimeError):
    """Error describing the first quality check that Silver failed."""

    def __init__(self, check_name: str, violations: int, columns: Sequence[str] = ()):
        self.check_name = check_name
        self.violations = violations
        columns_suffix = f": {', '.join(columns)}" if columns else ""
        super().__init__(
            f"Silver failed the check {check_name} with {violations} violation(s){columns_suffix}"
        )


def is_missing_patient_id() -> Column:
    """Return a predicate matching typed rows with a null `patient_id`."""
    return F.col("patient_id").isNull()


def _missing_columns(silver_df: DataFrame) -> Column:
    """Build an aggregate listing required columns missing from the table or any source file."""

    def is_missing(name: str) -> Column:
        if name in silver_df.columns and ABSENT_COLUMNS in silver_df.columns:
            return F.bool_or(F.array_contains(ABSENT_COLUMNS, name))
        return F.lit(name not in silver_df.columns)

    return F.array_compact(
        F.array(*(F.when(is_missing(name), name) for name in GATE_COLUMNS))
    )


def gate_report(silver_df: DataFrame) -> DataFrame:
    """Count violations of all four checks in one scan, marking the first failure as `blocking`.

    Required columns are checked per file if the folder was read with `GATE_COLUMNS` tracked.
    A row-level check on a missing column reports zero violations, as the schema check fails first.
    """
    missing_columns = set(GATE_COLUMNS) - set(silver_df.columns)

    def count_violations(condition: Column, *required_columns: str) -> Column:
        return (
            F.lit(0)
            if missing_columns.intersection(required_columns)
            else F.count_if(condition)
        )

    checks = {
        "not_empty": F.count("*") == 0,
        "required_columns": F.size(_missing_columns(silver_df)),
        "patient_id_not_null": count_violations(is_missing_patient_id(), "patient_id"),
        "time_order": count_violations(turnaround.is_negative(), *LAB_TIMES),
    }
    counts_df = silver_df.agg(
        F.array(*(count.cast("bigint") for count in checks.values())).alias("all")
    )
    first_failed = F.array_position(F.transform("all", lambda count: count > 0), True)
    check_no = F.col("place") + 1
    return counts_df.select(
        "all", F.posexplode("all").alias("place", "violations")
    ).select(
        check_no.alias("check_no"),
        F.get(F.lit(list(checks)), "place").alias("check_name"),
        "violations",
        (F.col("violations") == 0).alias("passed"),
        (check_no == first_failed).alias("blocking"),
    )


def first_failure(silver_df: DataFrame) -> GateFailure | None:
    """Run the quality gate and return the blocking failure, or None if all checks pass."""
    failed_check = gate_report(silver_df).filter("blocking").first()
    if not failed_check:
        return None
    has_missing_columns = failed_check.check_name == "required_columns"
    columns = (
        silver_df.agg(_missing_columns(silver_df)).first()[0]
        if has_missing_columns
        else ()
    )
    return GateFailure(failed_check.check_name, failed_check.violations, columns)


def completed_before_collection(typed_df: DataFrame) -> DataFrame:
    """Return rows failing the `time_order` check, with identifiers the source site can trace."""
    return typed_df.filter(turnaround.is_negative()).select(
        *SOURCE_ORDER,
        "lab_result_id",
        "patient_id",
        "lab_site",
        "collected_time",
        "completed_time",
        (-turnaround.minutes()).alias("minutes_early"),
    )
