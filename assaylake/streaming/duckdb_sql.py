"""DuckDB reference queries that the tests compare with the streaming jobs' final output."""

from assaylake.functions.duckdb_sql import MINUTES
from assaylake.gold.duckdb_sql import FACT_COLUMNS_SQL, facts_sql
from assaylake.silver.duckdb_sql import (
    SILVER_COLUMNS_SQL,
    STOCK_REPORTS,
    TYPED_FEED,
    VALID_FEED,
    deduplicate_results_sql,
)
from assaylake.sources.duckdb_sql import LAB_RECORDS

LANDED_RECORDS = f"""
SELECT * EXCLUDE (lab_site, priority, remark) FROM ({LAB_RECORDS}) JOIN (
    SELECT drop_id, dropped_at AS landed_at FROM file_drops WHERE feed = 'lab_results'
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY dropped_at, drop_id) = 1
) USING (drop_id)
"""

FIRST_ARRIVALS = deduplicate_results_sql(
    f"SELECT {SILVER_COLUMNS_SQL}, src_file, src_row, landed_at FROM ({VALID_FEED})",
    "landed_at, src_file, src_row",
)

FEED_FACT = f"SELECT {FACT_COLUMNS_SQL} FROM ({facts_sql(f'({VALID_FEED})')})"

CURRENT_INVENTORY = f"""
SELECT store_id, drug_code, quantity, reorder_level, expiry_date, updated_at, needs_reorder,
       coalesce(expiry_date < updated_at::DATE, false) AS expired
FROM ({STOCK_REPORTS})
QUALIFY row_number() OVER (
    PARTITION BY store_id, drug_code ORDER BY updated_at DESC, src_file DESC, src_row DESC) = 1
"""

HOURLY_TURNAROUND = f"""
SELECT lab_site, date_trunc('hour', completed_time) AS window_start, count(*) AS completions,
       avg({MINUTES}) AS avg_turnaround_minutes, max({MINUTES}) AS max_turnaround_minutes
FROM (SELECT DISTINCT lab_result_id, lab_site, collected_time, completed_time FROM ({TYPED_FEED}))
WHERE lab_result_id IS NOT NULL AND completed_time >= collected_time GROUP BY ALL
"""

FILE_QUALITY = f"""
SELECT src_file, lab_site, count(*) AS row_count,
       count(*) FILTER (patient_id IS NULL) AS missing_patient_rows,
       count(*) FILTER (completed_time < collected_time) AS time_order_rows,
       count(*) FILTER (patient_id IS NULL OR completed_time < collected_time) AS quarantined_rows,
       quarantined_rows = 0 AS passed
FROM ({TYPED_FEED}) GROUP BY src_file, lab_site
"""

PENDING_RESULTS = f"""
SELECT *, CASE WHEN resolved_at IS NOT NULL THEN 'resolved'
               WHEN (SELECT max(landed_at) FROM lab_feed) > pending_since + INTERVAL 72 HOUR
                   THEN 'overdue'
               ELSE 'open' END AS status
FROM (SELECT lab_result_id, min(landed_at) FILTER (completed_time IS NULL) AS pending_since,
             min(landed_at) FILTER (completed_time IS NOT NULL) AS resolved_at
      FROM ({TYPED_FEED}) GROUP BY ALL)
WHERE lab_result_id IS NOT NULL AND pending_since IS NOT NULL
"""

TARGET_ALERTS = f"""
SELECT DISTINCT lab_result_id, test_type, collected_time, completed_time,
       {MINUTES} AS turnaround_minutes, target_minutes
FROM ({TYPED_FEED}) JOIN test_catalog USING (test_type)
WHERE lab_result_id IS NOT NULL AND priority IN ('stat', 'urgent') AND {MINUTES} > target_minutes
"""

FIRST_DAY_RESULTS = f"""
SELECT DISTINCT admission_id, lab_result_id, completed_time, ward_id,
       date_diff('microsecond', admitted_at, completed_time) / 6e7 AS minutes_since_admission
FROM ({TYPED_FEED}) JOIN admissions USING (admission_id)
WHERE lab_result_id IS NOT NULL AND admission_type = 'emergency'
  AND completed_time BETWEEN admitted_at AND admitted_at + INTERVAL 24 HOUR
"""
