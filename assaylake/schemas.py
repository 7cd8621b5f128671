"""Column names and table schemas shared across layers."""

from collections.abc import Iterable

LAB_FEED_NAME = "lab_results"
API_FEED_NAME = "api"

LAB_REQUIRED = (
    "lab_result_id",
    "patient_id",
    "admission_id",
    "test_type",
    "result_value",
    "unit",
    "collected_time",
    "completed_time",
)
LAB_OPTIONAL = ("lab_site", "priority", "remark")
LAB_RAW_COLUMNS = LAB_REQUIRED + LAB_OPTIONAL

# Lab rows missing any of these keys cannot be attributed and are excluded from Silver.
LAB_KEYS = ("lab_result_id", "patient_id", "test_type")

LAB_TIMES = ("collected_time", "completed_time")

SILVER_COLUMNS = (*LAB_REQUIRED, "result_date")

STOCK_RAW_COLUMNS = (
    "drug_code",
    "drug_name",
    "store_id",
    "quantity",
    "reorder_level",
    "unit_cost",
    "refrigerated",
    "expiry_date",
    "updated_at",
)

RAW_COLUMNS_BY_FEED = {LAB_FEED_NAME: LAB_RAW_COLUMNS, API_FEED_NAME: STOCK_RAW_COLUMNS}

# DataFrames are unordered, so "first" and "last" are always defined by explicit sort keys.
SOURCE_ORDER = ("src_file", "src_row")
ARRIVAL_ORDER = ("landed_at", *SOURCE_ORDER)
DELIVERY_ORDER = ("dropped_at", "drop_id")
RECORD_ORDER = ("file_name", "drop_id", "record_no")
LINEAGE_COLUMNS = frozenset(ARRIVAL_ORDER + DELIVERY_ORDER + RECORD_ORDER)


def _raw_feed_schema(columns: Iterable[str]) -> str:
    columns_ddl = ", ".join(f"{name} string" for name in columns)
    return f"{columns_ddl}, src_file string, src_row bigint, landed_at timestamp_ntz"


LAB_FEED_SCHEMA = _raw_feed_schema(LAB_RAW_COLUMNS)
STOCK_FEED_SCHEMA = _raw_feed_schema(STOCK_RAW_COLUMNS)
DELIVERIES_SCHEMA = "drop_id bigint, feed string, file_name string, dropped_at timestamp_ntz, body string"
ADMISSIONS_SCHEMA = (
    "admission_id string, patient_id string, ward_id bigint, admission_type string, "
    "admitted_at timestamp_ntz, discharged_at timestamp_ntz"
)


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""

    def __init__(self, missing: Iterable[str]):
        self.missing = list(missing)
        super().__init__(f"Missing required columns: {', '.join(self.missing)}")


def require_columns(columns: Iterable[str], required_columns: Iterable[str]) -> None:
    """Raise `MissingColumnsError` listing any `required_columns` that are not in `columns`."""
    columns = set(columns)
    if missing := [name for name in required_columns if name not in columns]:
        raise MissingColumnsError(missing)


def data_columns(columns: Iterable[str]) -> list[str]:
    """Return the data columns, excluding lineage metadata."""
    return [name for name in columns if name not in LINEAGE_COLUMNS]
