"""Synthetic sample inputs small enough to verify the expected results by hand."""

import datetime as dt

HEADER = (
    "Lab Result ID, Patient ID ,Admission ID,Test Type,Result Value,UNIT,"
    "Collected Time,Completed Time\n"
)

TWO_BATCHES = {
    "batch_01.csv": HEADER
    + "L1,P1,A1,glucose,5.5,mmol/L,2024-03-01 08:00:00,2024-03-01 09:30:30\n"
    + "L2,P2,,glucose,pending,mmol/L,2024-03-01 23:30:00,2024-03-02 00:15:00\n"
    + "L3,P1,A1,sodium,140,mmol/L,2024-03-03 10:00:00,2024-03-03 09:59:30\n"
    + "L4,,A2,sodium,138,mmol/L,2024-03-03 11:00:00,2024-03-03 12:00:00\n"
    + ",,,,,,,\n"
    + "L5,P3,A3,sodium,NA,,not-a-time,2024-03-05 07:00:00\n",
    "batch_02.csv": HEADER
    + "L1,P1,A1,glucose,6.5,mmol/L,2024-03-01 08:00:00,2024-03-01 10:00:00\n"
    + "L4,P2,A2,sodium,136,mmol/L,2024-03-03 11:00:00,2024-03-03 11:00:00\n"
    + "L6,P3,A3,,1.0,mmol/L,2024-03-03 12:00:00,2024-03-03 13:00:00\n"
    + "L7,P3,A3,glucose,4.5,mmol/L,2024-03-03 14:00:00,\n",
}

NOON = dt.datetime(2025, 3, 1, 12)


def noon_plus(**offset: float) -> dt.datetime:
    return NOON + dt.timedelta(**offset)


def march_date(day: int) -> dt.date:
    return dt.date(2024, 3, day)


def make_lab_csv(*result_ids: str) -> str:
    """Build a well-formed lab CSV with one valid record per ID."""
    other_fields = "P1,A1,glucose,5,mmol/L,2025-03-01 12:00,2025-03-01 13:00\n"
    return HEADER + "".join(f"{result_id},{other_fields}" for result_id in result_ids)


def delivery(
    drop_id: int, file_name: str, body: str, feed: str = "lab_results"
) -> dict:
    """Build a `file_drops` row; higher IDs get later delivery timestamps."""
    dropped_at = noon_plus(minutes=drop_id)
    return {
        "drop_id": drop_id,
        "feed": feed,
        "file_name": file_name,
        "dropped_at": dropped_at,
        "body": body,
    }


def make_lab_archive_row(
    result_id: str | None, minutes: float = 60, row: int = 1, **overrides
) -> dict:
    """Build a `lab_archive` row collected at noon and completed `minutes` later."""
    return {
        "lab_result_id": result_id,
        "patient_id": "P1",
        "test_type": "glucose",
        "result_value": 5.0,
        "collected_time": NOON,
        "completed_time": noon_plus(minutes=minutes),
        "result_date": NOON.date(),
        "lab_site": "core",
        "src_file": "stored.parquet",
        "src_row": row,
    } | overrides


def make_lab_feed_row(
    result_id: str | None, minutes: float = 60, row: int = 1, **overrides
) -> dict:
    """Build a `lab_feed` row from the stringified values of the equivalent `lab_archive` row."""
    raw_fields = {
        name: value and str(value)
        for name, value in make_lab_archive_row(result_id, minutes).items()
    }
    return (
        raw_fields
        | {"src_file": "feed.csv", "src_row": row, "landed_at": noon_plus(days=1)}
        | overrides
    )


def make_drug_feed_row(row: int, **overrides) -> dict:
    """Build a `drug_feed` row."""
    return {
        "drug_code": "D1",
        "store_id": "S1",
        "quantity": str(row),
        "updated_at": "01.03.2025 12:00:00",
        "src_file": "api.csv",
        "src_row": row,
        "landed_at": NOON,
    } | overrides
