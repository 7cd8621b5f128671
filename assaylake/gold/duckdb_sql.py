"""DuckDB reference SQL that tests use to verify the output of the Gold jobs."""

from assaylake.functions.duckdb_sql import MICROS, MINUTES
from assaylake.gold.fact import FACT_COLUMNS
from assaylake.silver.duckdb_sql import (
    NEWEST_FIRST,
    SILVER,
    VALID_FEED,
    deduplicate_results_sql,
)

FACT_COLUMNS_SQL = ", ".join(FACT_COLUMNS)

_VALUE = "CASE WHEN NOT isnan(result_value) THEN result_value END"


def facts_sql(source: str, order_by: str = NEWEST_FIRST) -> str:
    return deduplicate_results_sql(
        f"""SELECT *, {MICROS} AS micros, {MINUTES} AS turnaround_minutes,
                   {MINUTES} / 60 AS turnaround_hours,
                   date_trunc('month', result_date)::DATE AS month_start
            FROM {source} WHERE completed_time >= collected_time""",
        order_by,
    )


def date_dimension_sql(source: str) -> str:
    return f"""
    SELECT date, strftime(date, '%Y%m%d')::INT AS date_id, year(date)::INT AS year,
           month(date)::INT AS month, day(date)::INT AS day, isodow(date)::INT AS day_of_week,
           dayname(date) AS day_name, monthname(date) AS month_name
    FROM (SELECT DISTINCT unnest([result_date, collected_time::DATE, completed_time::DATE]) AS date
          FROM {source})
    WHERE date IS NOT NULL
    """


def keyed_dimension_sql(source: str, natural_key: str, surrogate_key: str) -> str:
    return f"""
    SELECT {natural_key}, row_number() OVER (ORDER BY {natural_key}) AS {surrogate_key}
    FROM (SELECT DISTINCT {natural_key} FROM {source} WHERE {natural_key} IS NOT NULL)
    """


def volume_summary_sql(source: str, group_key: str, also: str = "") -> str:
    return f"""
    SELECT {group_key}, count(lab_result_id) AS total_tests,
           count(DISTINCT patient_id) AS unique_patients, avg({_VALUE}) AS avg_result_value,
           min({_VALUE}) AS min_result_value, max({_VALUE}) AS max_result_value,
           avg({MINUTES}) AS avg_turnaround_minutes, {also}
    FROM {source} WHERE {group_key} IS NOT NULL GROUP BY {group_key}
    """


def patient_summary_sql(source: str) -> str:
    return f"""
    SELECT patient_id, count(lab_result_id) AS total_tests, min(result_date) AS first_test_date,
           max(result_date) AS last_test_date, avg({_VALUE}) AS avg_result_value,
           avg({MINUTES}) AS avg_turnaround_minutes,
           count(DISTINCT test_type) AS distinct_test_types
    FROM {source} WHERE patient_id IS NOT NULL GROUP BY patient_id
    """


FACTS = facts_sql("lab_archive")
TURNAROUND_FACT = f"SELECT {FACT_COLUMNS_SQL} FROM ({FACTS})"

DATE_DIMENSION = date_dimension_sql("lab_archive")
PATIENT_DIMENSION = keyed_dimension_sql("lab_archive", "patient_id", "patient_key")
LAB_TEST_DIMENSION = keyed_dimension_sql("lab_archive", "test_type", "test_type_key")

DAILY_SUMMARY = volume_summary_sql(f"({SILVER})", "result_date")
PATIENT_SUMMARY = patient_summary_sql(f"({SILVER})")
LAB_TEST_SUMMARY = volume_summary_sql(f"({SILVER})", "test_type")

ARCHIVE_SUMMARIES = f"""
SELECT 'daily' AS summary, result_date::VARCHAR AS group_key, * EXCLUDE (result_date)
FROM ({volume_summary_sql("lab_archive", "result_date")})
UNION ALL BY NAME
SELECT 'patient' AS summary, patient_id AS group_key, * EXCLUDE (patient_id)
FROM ({patient_summary_sql("lab_archive")})
UNION ALL BY NAME
SELECT 'test_type' AS summary, test_type AS group_key, * EXCLUDE (test_type)
FROM ({volume_summary_sql("lab_archive", "test_type")})
"""

FACT_RUNS = f"""
SELECT result_date, test_type, count(*) AS row_count, min(place) AS first_position,
       max(place) AS last_position
FROM (SELECT *, row_number() OVER (ORDER BY result_date NULLS LAST, test_type NULLS LAST) AS place
      FROM ({FACTS}))
GROUP BY ALL
"""

_ARCHIVE_AND_FEED_ROWS = f"""(
SELECT *, 'archive' AS origin FROM lab_archive
UNION ALL BY NAME SELECT *, 'feed' AS origin FROM ({VALID_FEED}))
"""
_MERGE_ORDER = "completed_time DESC, origin = 'feed' DESC, src_file DESC, src_row DESC"

MERGED_FACT = f"SELECT {FACT_COLUMNS_SQL}, origin FROM ({facts_sql(_ARCHIVE_AND_FEED_ROWS, _MERGE_ORDER)})"

_ARCHIVE_AND_NEW_ROWS = f"""(
SELECT *, false AS is_new FROM lab_archive
UNION ALL BY NAME
SELECT *, true AS is_new FROM ({SILVER}) ANTI JOIN lab_archive USING (lab_result_id))
"""

BACKFILLED_DAYS = volume_summary_sql(
    _ARCHIVE_AND_NEW_ROWS,
    "result_date",
    also="""CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'refreshed'
                 ELSE 'untouched' END AS state""",
)
