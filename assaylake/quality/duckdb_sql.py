"""DuckDB reference queries that tests use to verify the quality reports."""

from assaylake.functions.duckdb_sql import MINUTES, lab_time, number, text, texts
from assaylake.gold.duckdb_sql import FACTS
from assaylake.schemas import LAB_RAW_COLUMNS, LAB_REQUIRED
from assaylake.silver.duckdb_sql import (
    HAS_KEYS,
    SILVER,
    TYPED_FEED,
    VALID_FEED,
    deduplicate_results_sql,
)
from assaylake.sources.duckdb_sql import CSV_FILES

_CELLS = ", ".join(LAB_RAW_COLUMNS)
_VERSIONED_COLUMNS_SQL = (
    "patient_id, test_type, result_value, unit, collected_time, completed_time"
)

GATE_REPORT = """
SELECT *, violations = 0 AS passed,
       check_no IS NOT DISTINCT FROM min(check_no) FILTER (violations > 0) OVER () AS blocking
FROM (
    SELECT 1 AS check_no, 'not_empty' AS check_name, (count(*) = 0)::BIGINT AS violations
    FROM lab_archive
    UNION ALL
    SELECT 2, 'required_columns', 8 - count(*) FROM (DESCRIBE lab_archive)
    WHERE column_name IN ('lab_result_id', 'patient_id', 'admission_id', 'test_type',
                          'result_value', 'collected_time', 'completed_time', 'result_date')
    UNION ALL
    SELECT 3, 'patient_id_not_null', count(*) FROM lab_archive WHERE patient_id IS NULL
    UNION ALL
    SELECT 4, 'time_order', count(*) FROM lab_archive WHERE completed_time < collected_time)
"""

COMPLETED_BEFORE_COLLECTION = f"""
SELECT src_file, src_row, lab_result_id, patient_id, lab_site, collected_time, completed_time,
       -{MINUTES} AS minutes_early
FROM ({TYPED_FEED}) WHERE completed_time < collected_time
"""

HEADER_CHECKS = f"""
SELECT drop_id, file_name, len(header)::INT AS column_count,
       coalesce(array_to_string(
           list_filter({list(LAB_REQUIRED)}, lambda name: NOT list_contains(header, name)),
           ','), '') AS missing_columns,
       len(records) AS record_count,
       len(list_filter(records, lambda cells: len(cells) > len(header))) AS long_records,
       CASE WHEN column_count = 0 THEN 'empty' WHEN collide THEN 'name_collision'
            WHEN missing_columns <> '' THEN 'missing_columns' WHEN record_count = 0 THEN 'no_rows'
            WHEN long_records > 0 THEN 'long_records' ELSE 'ok' END AS status
FROM ({CSV_FILES}) WHERE feed = 'lab_results'
"""


def _earlier_drop_id_sql(match_keys: str) -> str:
    window = f"PARTITION BY feed, {match_keys} ORDER BY dropped_at, drop_id"
    return f"nullif(first_value(drop_id) OVER ({window}), drop_id)"


REDELIVERIES = f"""
SELECT drop_id, feed, file_name,
       CASE WHEN same_file IS NOT NULL THEN 'resent' WHEN same_name IS NOT NULL THEN 'changed'
            WHEN same_body IS NOT NULL THEN 'renamed' ELSE 'new' END AS kind,
       coalesce(same_file, same_name, same_body) AS earlier_drop_id
FROM (SELECT *, {_earlier_drop_id_sql("file_name, body")} AS same_file, {_earlier_drop_id_sql("file_name")} AS same_name,
             {_earlier_drop_id_sql("body")} AS same_body
      FROM file_drops WHERE ends_with(file_name, '.csv'))
"""

DROPPED_ROWS = f"""
WITH cells AS (SELECT src_file, src_row, {texts(LAB_RAW_COLUMNS)} FROM lab_feed),
kept AS (
    SELECT lab_result_id AS kept_id, src_file AS kept_file, src_row AS kept_row,
           [{_CELLS}] AS kept_cells
    FROM cells SEMI JOIN ({SILVER}) USING (src_file, src_row))
SELECT src_file, src_row, lab_result_id,
       CASE WHEN coalesce({_CELLS}) IS NULL THEN 'blank_row'
            WHEN lab_result_id IS NULL THEN 'missing_lab_result_id'
            WHEN patient_id IS NULL THEN 'missing_patient_id'
            WHEN test_type IS NULL THEN 'missing_test_type'
            WHEN [{_CELLS}] IS NOT DISTINCT FROM kept_cells THEN 'exact_repeat'
            ELSE 'conflicting_repeat' END AS reason,
       kept_file, kept_row
FROM cells LEFT JOIN kept ON CASE WHEN {HAS_KEYS} THEN lab_result_id END = kept_id
WHERE (src_file, src_row) IS DISTINCT FROM (kept_file, kept_row)
"""

LAYER_COUNTS = f"""
SELECT src_file, count(*) AS bronze_rows, count(*) FILTER (NOT {HAS_KEYS}) AS missing_key_rows,
       count(*) FILTER ({HAS_KEYS} AND kept IS NULL) AS repeat_rows, count(kept) AS silver_rows,
       count(kept) FILTER ({MINUTES} IS NULL) AS untimed_rows,
       count(kept) FILTER ({MINUTES} < 0) AS negative_rows,
       count(kept) FILTER ({MINUTES} >= 0) AS fact_rows
FROM ({TYPED_FEED})
LEFT JOIN (SELECT src_file, src_row, true AS kept FROM ({SILVER})) USING (src_file, src_row)
GROUP BY src_file
"""

VERSION_HISTORY = f"""
WITH marked AS (
    SELECT *, ({_VERSIONED_COLUMNS_SQL}) IS DISTINCT FROM lag(({_VERSIONED_COLUMNS_SQL})) OVER arrivals AS starts
    FROM ({VALID_FEED})
    WINDOW arrivals AS (PARTITION BY lab_result_id ORDER BY landed_at, src_file, src_row)),
numbered AS (
    SELECT *, (count(*) FILTER (starts) OVER (
        PARTITION BY lab_result_id ORDER BY landed_at, src_file, src_row))::INT AS version_no
    FROM marked)
SELECT lab_result_id, version_no, {_VERSIONED_COLUMNS_SQL}, count(*) AS deliveries,
       min(landed_at) AS valid_from,
       lead(min(landed_at)) OVER (PARTITION BY lab_result_id ORDER BY version_no) AS valid_to
FROM numbered GROUP BY lab_result_id, version_no, {_VERSIONED_COLUMNS_SQL}
"""

COLUMN_PROFILE = f"""
WITH cells AS (
    SELECT date_trunc('month', landed_at)::DATE AS month_start, column_name, {text("raw")} AS cell
    FROM lab_feed UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({_CELLS}))),
counted AS (
    SELECT *, count(cell) OVER (PARTITION BY month_start, column_name, cell) AS frequency,
           CASE WHEN column_name = 'result_value' THEN {number("cell")} IS NULL
                WHEN ends_with(column_name, '_time') THEN {lab_time("cell")} IS NULL
           END AS is_unread
    FROM cells)
SELECT month_start, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(cell) FILTER (is_unread) AS unreadable_count, count(DISTINCT cell) AS distinct_count,
       max(strlen(cell)) AS max_bytes, first(cell ORDER BY frequency DESC, cell) AS top_value,
       max(frequency) AS top_count
FROM counted GROUP BY ALL
"""

WEEKLY_LAG = f"""
SELECT lab_site, date_trunc('week', landed_at)::DATE AS week_start, count(*) AS results,
       quantile_cont(lag, 0.5) AS median_lag_minutes, quantile_cont(lag, 0.95) AS p95_lag_minutes,
       max(lag) AS max_lag_minutes, count(*) FILTER (lag > 24 * 60) AS late_results
FROM (SELECT *, date_diff('microsecond', completed_time, landed_at) / 6e7 AS lag FROM ({SILVER}))
WHERE lag IS NOT NULL GROUP BY ALL
"""

DELIVERY_GAPS = f"""
SELECT lab_site, lag(landed_at) OVER (PARTITION BY lab_site ORDER BY landed_at) AS gap_start,
       landed_at AS gap_end, date_diff('microsecond', gap_start, gap_end) / 3.6e9 AS gap_hours,
       catch_up_rows
FROM (SELECT lab_site, landed_at, count(*) AS catch_up_rows FROM ({TYPED_FEED})
      WHERE lab_site IS NOT NULL GROUP BY ALL)
QUALIFY gap_hours > 36
"""

ORPHANS = f"""
SELECT * FROM (
    SELECT lab_result_id, silver.patient_id, silver.admission_id, test_type,
           silver.patient_id NOT IN (SELECT patient_id FROM patients) AS unknown_patient,
           test_type NOT IN (SELECT test_type FROM test_catalog) AS unknown_test,
           silver.admission_id IS NOT NULL AND stay.admission_id IS NULL AS unknown_admission,
           coalesce(stay.patient_id <> silver.patient_id, false) AS other_patient
    FROM ({SILVER}) silver LEFT JOIN admissions stay ON stay.admission_id = silver.admission_id)
WHERE unknown_patient OR unknown_test OR unknown_admission OR other_patient
"""

UNIT_MISMATCHES = f"""
SELECT lab_site, test_type, silver.unit, catalog.unit AS catalog_unit, normal_low, normal_high,
       lower(silver.unit) = lower(catalog.unit) AS case_only, count(*) AS results,
       avg(result_value) AS avg_result_value
FROM ({SILVER}) silver JOIN test_catalog catalog USING (test_type)
WHERE silver.unit <> catalog.unit GROUP BY ALL
"""

COLUMN_SETS = f"""
SELECT feed, coalesce(array_to_string(list_sort(header), ','), '') AS column_names,
       count(*) AS files, min(dropped_at) AS first_seen, max(dropped_at) AS last_seen,
       first(drop_id ORDER BY dropped_at, drop_id) AS first_drop_id
FROM ({CSV_FILES}) GROUP BY ALL
"""

MONTHLY_CORRECTIONS = f"""
WITH completed AS (
    SELECT *, ({_VERSIONED_COLUMNS_SQL}) AS content FROM ({VALID_FEED}) WHERE completed_time IS NOT NULL),
waits AS (
    SELECT lab_site, date_trunc('month', result_date)::DATE AS month_start, (
        SELECT date_diff('microsecond', original.landed_at, min(later.landed_at)) / 3.6e9
        FROM completed later
        WHERE later.lab_result_id = original.lab_result_id
          AND later.content IS DISTINCT FROM original.content) AS wait
    FROM ({deduplicate_results_sql("FROM completed", "landed_at, src_file, src_row")}) original)
SELECT lab_site, month_start, count(*) AS results, count(wait) AS corrected,
       corrected / results AS correction_rate, avg(wait) AS avg_hours_to_correction
FROM waits GROUP BY lab_site, month_start
"""

DELAY_BY_STAGE = f"""
SELECT lab_site, priority, count(*) AS results, avg(lab) AS avg_lab_minutes,
       avg(delivery) AS avg_delivery_minutes, avg((delivery > lab)::INT) AS delivery_slower_share
FROM (SELECT *, {MINUTES} AS lab,
             date_diff('microsecond', completed_time, landed_at) / 6e7 AS delivery
      FROM ({SILVER}))
WHERE lab >= 0 AND delivery >= 0 GROUP BY ALL
"""

VALUE_DRIFT = f"""
WITH observed AS (
    SELECT lab_site, test_type, unit, date_trunc('month', result_date)::DATE AS month_start,
           result_value
    FROM ({SILVER}) WHERE isfinite(result_value)),
pooled AS (
    SELECT *, 1 AS is_current FROM observed
    UNION ALL
    SELECT own.*, past.result_value, 0
    FROM (SELECT DISTINCT * EXCLUDE (result_value) FROM observed) own JOIN ({FACTS}) past
      ON own.test_type = past.test_type AND own.unit IS NOT DISTINCT FROM past.unit
    WHERE isfinite(past.result_value)),
gaps AS (
    SELECT *, abs(sum(is_current) OVER up_to / sum(is_current) OVER whole
                  - sum(1 - is_current) OVER up_to / nullif(sum(1 - is_current) OVER whole, 0))
           AS gap
    FROM pooled
    WINDOW whole AS (PARTITION BY lab_site, test_type, unit, month_start),
           up_to AS (PARTITION BY lab_site, test_type, unit, month_start ORDER BY result_value))
SELECT lab_site, test_type, unit, month_start, sum(is_current)::BIGINT AS tests,
       sum(1 - is_current)::BIGINT AS baseline_tests, max(gap) AS distance,
       (distance > 1.95 * sqrt(1 / tests + 1 / baseline_tests)) IS TRUE AS drifted
FROM gaps GROUP BY lab_site, test_type, unit, month_start
"""
