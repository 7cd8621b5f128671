"""DuckDB reference queries that the tests use to validate the linkage reports.

The two edit distance reports have no reference query because DuckDB counts edits in bytes.
"""

from assaylake.gold.duckdb_sql import patient_summary_sql
from assaylake.silver.duckdb_sql import SILVER, TYPED_FEED

MERGE_SURVIVORS = """
WITH RECURSIVE resolved(patient_id, survivor_id, hops) AS (
    SELECT patient_id, patient_id, 0 FROM patients
    WHERE merged_into IS NULL OR merged_into = patient_id
       OR merged_into NOT IN (SELECT patient_id FROM patients)
    UNION ALL
    SELECT merged.patient_id, survivor_id, hops + 1
    FROM resolved JOIN patients merged ON merged.merged_into = resolved.patient_id
    WHERE merged.merged_into <> merged.patient_id)
SELECT patient_id, survivor_id, hops, survivor_id IS NULL AS in_cycle
FROM patients LEFT JOIN resolved USING (patient_id)
"""

PERSON_SUMMARY = patient_summary_sql(f"""(
SELECT * REPLACE (coalesce(survivor_id, patient_id) AS patient_id)
FROM ({SILVER}) LEFT JOIN ({MERGE_SURVIVORS}) USING (patient_id))
""")

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT patient_id, unnest(['result ' || lab_result_id, 'stay ' || admission_id]) AS id
    FROM ({TYPED_FEED}) WHERE patient_id IS NOT NULL),
links AS (
    SELECT DISTINCT one.patient_id AS one, other.patient_id AS other
    FROM named one JOIN named other USING (id)),
reached(patient_id, one) AS (
    SELECT patient_id, patient_id FROM named
    UNION SELECT patient_id, other FROM reached JOIN links USING (one))
SELECT patient_id, min(one) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
"""

BACKFILLED_STAYS = f"""
SELECT lab_result_id, result.patient_id, collected_time,
       first(stay.admission_id ORDER BY admitted_at DESC, stay.admission_id DESC) AS admission_id,
       count(stay.admission_id) AS covering_stays
FROM ({SILVER}) result LEFT JOIN admissions stay
  ON stay.patient_id = result.patient_id AND admitted_at <= collected_time
 AND coalesce(discharged_at, 'infinity') >= collected_time
WHERE result.admission_id IS NULL AND collected_time IS NOT NULL GROUP BY ALL
"""
