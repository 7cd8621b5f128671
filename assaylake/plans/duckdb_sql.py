"""DuckDB reference queries used by the tests to verify end-to-end pipeline reports."""

from assaylake.bronze.duckdb_sql import REPLACED_BRONZE
from assaylake.functions.duckdb_sql import number, text
from assaylake.gold import duckdb_sql as gold
from assaylake.gold.duckdb_sql import date_dimension_sql, facts_sql
from assaylake.schemas import LAB_OPTIONAL, SILVER_COLUMNS, STOCK_RAW_COLUMNS
from assaylake.silver.duckdb_sql import (
    CLEAN_API_FEED,
    HAS_KEYS,
    SILVER,
    deduplicate_results_sql,
    typed_lab,
)
from assaylake.sources.duckdb_sql import ACCEPTED_RECORDS

_VALID_BRONZE = f"SELECT * FROM ({typed_lab('bronze')}) WHERE {HAS_KEYS}"

REFRESHED_TABLES = f"""
WITH bronze AS ({REPLACED_BRONZE}),
cleaned AS ({deduplicate_results_sql(_VALID_BRONZE, "src_file, src_row")}),
silver AS (SELECT * FROM cleaned WHERE (completed_time < collected_time) IS NOT TRUE)
SELECT *, EXISTS (FROM silver) AS gate_passed FROM (
    SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
    UNION ALL SELECT 'quarantine', count(*) FROM cleaned WHERE completed_time < collected_time
    UNION ALL SELECT 'silver', count(*) FROM silver
    UNION ALL SELECT 'fact_lab_turnaround', count(*) FROM ({facts_sql("silver")})
    UNION ALL SELECT 'dim_date', count(*) FROM ({date_dimension_sql("silver")})
    UNION ALL SELECT 'dim_patient', count(DISTINCT patient_id) FROM silver
    UNION ALL SELECT 'dim_test_type', count(DISTINCT test_type) FROM silver
    UNION ALL SELECT 'daily_summary', count(DISTINCT result_date) FROM silver
    UNION ALL SELECT 'patient_summary', count(DISTINCT patient_id) FROM silver
    UNION ALL SELECT 'test_type_summary', count(DISTINCT test_type) FROM silver)
"""

GATED_STAGES = f"""
WITH run AS (
    SELECT count(*) AS lab, (SELECT count(*) FROM ({CLEAN_API_FEED})) AS api,
           if(lab = 0, 1, count(*) FILTER (completed_time < collected_time)) AS faults
    FROM ({SILVER}))
SELECT 1 AS stage_no, 'silver_lab' AS stage, 'done' AS status, lab AS row_count FROM run
UNION ALL SELECT 2, 'gate', if(faults = 0, 'done', 'failed'), faults FROM run
UNION ALL SELECT 3, 'api_parquet', if(faults = 0, 'done', 'skipped'),
                 if(faults = 0, api, NULL) FROM run
UNION ALL SELECT 4, 'api_preview', if(faults = 0, 'done', 'skipped'),
                 if(faults = 0, least(api, 5), NULL) FROM run
"""

TYPED_API_CELLS = rf"""
WITH winners AS (
    SELECT drop_id, file_name FROM file_drops WHERE feed = 'api' AND ends_with(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY dropped_at DESC, drop_id DESC) = 1),
filled AS (
    SELECT *, {number("cell")} AS value FROM (
        SELECT src_file, src_row, unnest({list(STOCK_RAW_COLUMNS)}) AS column_name,
               unnest([{", ".join(STOCK_RAW_COLUMNS)}]) AS cell
        FROM drug_feed WHERE src_file NOT IN (SELECT file_name FROM winners)
        UNION ALL
        SELECT file_name, record_no, unnest(header), unnest(cells)
        FROM ({ACCEPTED_RECORDS}) SEMI JOIN winners USING (drop_id))
    WHERE {text("cell")} IS NOT NULL),
comparable AS (
    SELECT *, if(bool_and(value IS NOT NULL) OVER (PARTITION BY column_name),
                 if(value = 0, '0', value::VARCHAR), cell) AS content
    FROM filled),
kept AS (
    SELECT src_file, src_row FROM (
        SELECT src_file, src_row, list([column_name, content] ORDER BY column_name) AS record
        FROM comparable GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY record ORDER BY src_file, src_row) = 1)
SELECT src_file, src_row, column_name,
       CASE WHEN count(TRY_CAST(cell AS BIGINT)) FILTER (regexp_full_match(cell, ' *[+-]?\d+ *'))
                 OVER own = (SELECT count(*) FROM kept) THEN 'bigint'
            WHEN bool_and(value IS NOT NULL) OVER own THEN 'double'
            WHEN bool_and(lower(cell) IN ('true', 'false')) OVER own THEN 'boolean'
            ELSE 'string' END AS data_type,
       CASE WHEN bool_and(value IS NOT NULL) OVER own THEN value END AS number_value,
       CASE WHEN bool_and(lower(cell) IN ('true', 'false')) OVER own THEN lower(cell)
            WHEN number_value IS NULL THEN cell END AS text_value
FROM filled JOIN kept USING (src_file, src_row) WINDOW own AS (PARTITION BY column_name)
"""

_EXPORT_QUERIES = {
    "silver/lab_results/lab_results_clean.csv": (
        f"SELECT {', '.join((*SILVER_COLUMNS, *LAB_OPTIONAL))} FROM silver"
    ),
    "gold/fact_lab_turnaround": f"SELECT {gold.FACT_COLUMNS_SQL} FROM ({facts_sql('silver')})",
    "gold/dimensions/dim_date.csv": date_dimension_sql("silver"),
    "gold/dimensions/dim_patient.csv": gold.keyed_dimension_sql(
        "silver", "patient_id", "patient_key"
    ),
    "gold/dimensions/dim_test_type.csv": gold.keyed_dimension_sql(
        "silver", "test_type", "test_type_key"
    ),
    "gold/lab_results/daily_summary.csv": gold.volume_summary_sql(
        "silver", "result_date"
    ),
    "gold/lab_results/patient_summary.csv": gold.patient_summary_sql("silver"),
    "gold/lab_results/test_type_summary.csv": gold.volume_summary_sql(
        "silver", "test_type"
    ),
}

PUBLISHED_COLUMNS = f"WITH silver AS MATERIALIZED ({SILVER})" + " UNION ALL ".join(f"""
    SELECT '{path}' AS path, column_name, (row_number() OVER ())::INT AS "position",
           own.row_count, own.filled AS filled_count,
           if(own.is_number, NULL, own.different) AS distinct_count,
           if(own.is_number, own.total, NULL) AS total
    FROM (UNPIVOT (
        SELECT {{row_count: count(*), filled: count(COLUMNS(*)),
                different: count(DISTINCT COLUMNS(*)), total: sum(TRY_CAST(COLUMNS(*) AS DOUBLE)),
                is_number: typeof(min(COLUMNS(*))) IN ('INTEGER', 'BIGINT', 'DOUBLE')}}
        FROM ({query})) ON COLUMNS(*) INTO NAME column_name VALUE own)
    WHERE EXISTS (FROM silver) OR path NOT LIKE '%summary.csv'
    """ for path, query in _EXPORT_QUERIES.items())
