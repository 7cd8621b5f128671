"""DuckDB reference queries that compute the expected output of the warehouse jobs for tests.

Surrogate key assignment is unspecified, so generated key columns are excluded.
"""

from assaylake.gold.duckdb_sql import DATE_DIMENSION, FACTS
from assaylake.schemas import LAB_RAW_COLUMNS, LAB_KEYS, STOCK_RAW_COLUMNS
from assaylake.silver.duckdb_sql import CLEAN_API_FEED, SILVER, TYPED_STOCK

LOADED_FACTS = f"""
SELECT lab_result_id, patient_id, admission_id, test_type, collected_time, completed_time,
       result_date, minutes::INT AS turnaround_minutes
FROM (SELECT *, (micros + 30000000) // 60000000 AS minutes FROM ({FACTS}))
WHERE strlen(lab_result_id) <= 64 AND strlen(patient_id) <= 64 AND strlen(test_type) <= 255
  AND coalesce(strlen(admission_id), 0) <= 64 AND minutes <= 2147483647
"""

WAREHOUSE_DATES = f"""
SELECT date_id AS date_key, date AS full_date, year::SMALLINT AS year, month::SMALLINT AS month,
       day::SMALLINT AS day, day_of_week::SMALLINT AS day_of_week,
       weekofyear(date)::SMALLINT AS week_of_year, month_name, day_name,
       day_name IN ('Saturday', 'Sunday') AS is_weekend
FROM ({DATE_DIMENSION})
"""

APPENDED_PATIENTS = f"""
SELECT patient_id, patient_key AS old_key, false AS is_new FROM warehouse_patients
UNION ALL
SELECT DISTINCT patient_id, NULL, true
FROM ({SILVER}) ANTI JOIN warehouse_patients USING (patient_id)
WHERE strlen(patient_id) <= 64
"""

_MAX_LENGTHS = {
    "lab_result_id": 64,
    "patient_id": 64,
    "admission_id": 64,
    "test_type": 255,
}
_CHECKED_COLUMNS = {
    ("lab_archive", "not_null"): LAB_KEYS,
    ("lab_archive", "max_length"): _MAX_LENGTHS,
    ("lab_archive", "unique"): ["lab_result_id"],
    ("warehouse_patients", "not_null"): ["patient_id"],
    ("warehouse_patients", "max_length"): ["patient_id"],
    ("warehouse_patients", "unique"): ["patient_id", "patient_key"],
}
_VIOLATION_COUNT_SQL = {
    "not_null": "count(*) - count({name})",
    "max_length": "count(*) FILTER (strlen({name}) > {limit})",
    "unique": "count({name}) - count(DISTINCT {name})",
}

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
           {_VIOLATION_COUNT_SQL[rule].format(name=column, limit=_MAX_LENGTHS.get(column))} AS violations,
           violations = 0 AS passed
    FROM {table}
    """ for (table, rule), columns in _CHECKED_COLUMNS.items() for column in columns)

STAGING_CONTENTS = f"""
WITH lab AS (SELECT patient_id AS subject, collected_time AS time FROM ({SILVER})),
api AS (
    SELECT drug_code AS subject, updated_at AS time
    FROM ({TYPED_STOCK}) SEMI JOIN ({CLEAN_API_FEED}) USING (src_file, src_row))
""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(DISTINCT subject) AS distinct_subjects, count(time) AS timed_rows,
           min(time) AS first_time, max(time) AS last_time
    FROM {feed}
    """
    for table, feed in {
        "warehouse_lab_results": "lab",
        "lab_results_clean": "lab",
        "warehouse_api_data": "api",
        "drug_inventory": "api",
    }.items()
)

REPORTING_COLUMNS = (
    f"WITH lab_results_silver AS ({SILVER}), api_silver AS ({CLEAN_API_FEED})"
) + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count
    FROM {table} HAVING count(*) > 0
    """
    for table, columns in {
        "lab_results_silver": (*LAB_RAW_COLUMNS, "result_date"),
        "api_silver": STOCK_RAW_COLUMNS,
    }.items()
    for column in columns
)

LOADED_STOCK_REPORTS = TYPED_STOCK

STAGED_ARCHIVE = "SELECT * FROM lab_archive"
