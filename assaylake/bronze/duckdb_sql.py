"""DuckDB reference queries used by the tests to verify the Bronze jobs."""

from assaylake.functions.duckdb_sql import texts
from assaylake.schemas import LAB_RAW_COLUMNS
from assaylake.sources.duckdb_sql import LAB_RECORDS

LANDING_STATUS = """
WITH held AS (
    SELECT 'lab_results' AS feed, src_file AS file_name, true AS is_held FROM lab_feed
    UNION SELECT 'api', src_file, true FROM drug_feed)
SELECT drop_id, feed, file_name, if(is_new, 'uploaded', 'skipped') AS status,
       CASE WHEN is_new THEN strlen(body) END AS landed_bytes
FROM (
    SELECT *, is_held IS NULL AND row_number() OVER (
        PARTITION BY feed, file_name ORDER BY dropped_at, drop_id) = 1 AS is_new
    FROM file_drops LEFT JOIN held USING (feed, file_name)
    WHERE feed IN ('lab_results', 'api') AND ends_with(file_name, '.csv'))
"""

REPLACED_BRONZE = f"""
WITH winners AS (
    SELECT drop_id, file_name FROM file_drops
    WHERE feed = 'lab_results' AND ends_with(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY dropped_at DESC, drop_id DESC) = 1)
SELECT src_file, src_row, NULL::BIGINT AS drop_id, {texts(LAB_RAW_COLUMNS)}
FROM lab_feed WHERE src_file NOT IN (SELECT file_name FROM winners)
UNION ALL
SELECT file_name, record_no, drop_id, {", ".join(LAB_RAW_COLUMNS)}
FROM ({LAB_RECORDS}) WHERE drop_id IN (SELECT drop_id FROM winners)
"""

REPLACED_BRONZE_CELLS = (
    f"SELECT * EXCLUDE (lab_site, priority, remark) FROM ({REPLACED_BRONZE})"
)
