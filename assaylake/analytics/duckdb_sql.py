"""DuckDB reference queries used by the tests to verify the exact dashboard reports."""

from assaylake.gold.duckdb_sql import FACTS, LAB_TEST_DIMENSION, PATIENT_DIMENSION
from assaylake.silver.duckdb_sql import HAS_KEYS, STOCK_REPORTS
from assaylake.warehouse.duckdb_sql import WAREHOUSE_DATES

MONTHLY_PERCENTILES = f"""
SELECT test_type, month_start, count(*) AS tests,
       quantile_cont(turnaround_minutes, 0.5) AS p50_minutes,
       quantile_cont(turnaround_minutes, 0.9) AS p90_minutes,
       quantile_cont(turnaround_minutes, 0.99) AS p99_minutes,
       max(turnaround_minutes) AS max_minutes
FROM ({FACTS}) GROUP BY ALL
"""

BREACHES_BY_WARD = f"""
SELECT wards.ward_id, priority, month_start, ward_name, specialty, count(*) AS tests,
       count(*) FILTER (turnaround_minutes > target_minutes) AS breaches,
       breaches / tests AS breach_rate,
       avg(turnaround_minutes - target_minutes) FILTER (turnaround_minutes > target_minutes)
           AS avg_excess_minutes
FROM ({FACTS}) JOIN test_catalog USING (test_type)
LEFT JOIN admissions USING (admission_id) LEFT JOIN wards ON wards.ward_id = admissions.ward_id
WHERE target_minutes IS NOT NULL GROUP BY 1, 2, 3, 4, 5
"""

STAR_CUBE = f"""
SELECT month_start, is_weekend, test_type,
       if(grouping(test_type) = 0, min(test_type_key), NULL) AS test_type_key, count(*) AS tests,
       count(DISTINCT patient_key) AS unique_patients,
       avg(turnaround_minutes) AS avg_turnaround_minutes,
       max(turnaround_minutes) AS max_turnaround_minutes
FROM ({FACTS}) JOIN ({WAREHOUSE_DATES}) ON full_date = result_date
JOIN ({PATIENT_DIMENSION}) USING (patient_id) JOIN ({LAB_TEST_DIMENSION}) USING (test_type)
GROUP BY CUBE (month_start, is_weekend, test_type) HAVING count(*) > 0
"""

ROLLING_WEEK = f"""
SELECT lab_site, result_date, count(*) OVER today AS tests,
       avg(turnaround_minutes) OVER today AS avg_minutes, count(*) OVER this_week AS week_tests,
       avg(turnaround_minutes) OVER this_week AS week_avg_minutes,
       avg(turnaround_minutes) OVER last_week AS prior_week_avg_minutes
FROM (SELECT *, result_date - DATE '1970-01-01' AS day_no FROM ({FACTS}))
WHERE result_date IS NOT NULL
WINDOW today AS (PARTITION BY lab_site, result_date),
       this_week AS (PARTITION BY lab_site ORDER BY day_no RANGE 6 PRECEDING),
       last_week AS (PARTITION BY lab_site ORDER BY day_no
                     RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)
QUALIFY row_number() OVER today = 1
"""

HOUR_HEATMAP = f"""
SELECT lab_site, isodow(collected_time)::INT AS day_of_week,
       hour(collected_time)::INT AS hour_of_day, count(*) AS tests,
       count(*) FILTER (micros > median) AS slow_tests,
       count(*) / sum(count(*)) OVER (PARTITION BY lab_site) AS site_share
FROM (SELECT *, quantile_disc(micros, 0.5) OVER (PARTITION BY test_type) AS median FROM ({FACTS}))
WHERE test_type IS NOT NULL GROUP BY 1, 2, 3
"""

SLOWEST_RESULTS = f"""
SELECT lab_site, priority, month_start,
       (row_number() OVER (PARTITION BY lab_site, priority, month_start
                           ORDER BY micros DESC, src_file, src_row))::INT AS "position",
       lab_result_id, patient_id, test_type, turnaround_minutes
FROM ({FACTS}) QUALIFY "position" <= 10
"""

OUTLIERS = f"""
SELECT lab_result_id, test_type, priority, lab_site, turnaround_minutes,
       (4 * q[2] - 3 * q[1]) / 6e7 AS fence_minutes
FROM (SELECT *, quantile_disc(micros, [0.25, 0.75]) OVER (PARTITION BY test_type, priority) AS q
      FROM ({FACTS}))
WHERE micros > 4 * q[2] - 3 * q[1]
"""

HOURLY_BACKLOG = f"""
SELECT lab_site, hour_mark, count(*) AS open_tests,
       count(*) FILTER (priority = 'stat') AS open_stat_tests
FROM (SELECT *, unnest(range(date_trunc('hour', collected_time), completed_time, INTERVAL 1 HOUR))
             AS hour_mark
      FROM ({FACTS}))
WHERE collected_time <= hour_mark GROUP BY ALL
"""

STAY_SUMMARIES = f"""
SELECT admission_id, ward_id, admission_type, count(micros) AS tests,
       count(DISTINCT test_type) AS distinct_test_types,
       min(date_diff('microsecond', admitted_at, completed_time)) / 6e7 AS minutes_to_first_result,
       count(*) FILTER (collected_time <= discharged_at AND completed_time > discharged_at)
           AS pending_at_discharge
FROM admissions LEFT JOIN ({FACTS}) USING (admission_id) GROUP BY ALL
"""

REPEATS = f"""
SELECT lab_result_id, patient_id, test_type, lag(lab_result_id) OVER series AS previous_result_id,
       date_diff('microsecond', lag(collected_time) OVER series, collected_time) / 3.6e9
           AS hours_between,
       lag(completed_time) OVER series > collected_time AS previous_was_pending
FROM ({FACTS}) WHERE {HAS_KEYS}
WINDOW series AS (PARTITION BY patient_id, test_type ORDER BY collected_time, lab_result_id)
QUALIFY hours_between <= 24
"""

FREQUENT_PANELS = """
WITH RECURSIVE orders AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY patient_id, collected_time) AS specimen, test_type
    FROM lab_archive WHERE COLUMNS('^(patient_id|collected_time|test_type)$') IS NOT NULL),
total AS (SELECT max(specimen) AS specimens FROM orders),
contained(specimen, tests) AS (
    SELECT specimen, [test_type] FROM orders
    UNION ALL
    SELECT specimen, list_append(tests, test_type) FROM contained JOIN orders USING (specimen)
    WHERE test_type > tests[-1]
    QUALIFY 100 * count(*) OVER (PARTITION BY tests, test_type) >= greatest(200, (FROM total)))
SELECT array_to_string(tests, ' + ') AS panel, len(tests)::INT AS panel_size,
       count(*) AS specimens, count(*) / (FROM total) AS support
FROM contained WHERE len(tests) > 1 GROUP BY tests
"""

LATEST_VALUES = f"""
SELECT patient_id, test_type, collected_time, result_value, fact.unit,
       lead(result_value) OVER newest_first AS previous_value,
       CASE WHEN (fact.unit = catalog.unit AND coalesce(low, high) IS NOT NULL) IS NOT TRUE
                THEN 'unknown'
            WHEN result_value < low THEN 'low' WHEN result_value > high THEN 'high'
            ELSE 'normal' END AS flag
FROM ({FACTS}) fact LEFT JOIN (
    SELECT test_type, unit, if(isnan(normal_low), NULL, normal_low) AS low,
           if(isnan(normal_high), NULL, normal_high) AS high
    FROM test_catalog) catalog USING (test_type)
WHERE patient_id IS NOT NULL AND test_type IS NOT NULL AND NOT isnan(result_value)
WINDOW newest_first AS (
    PARTITION BY patient_id, test_type ORDER BY collected_time DESC, src_file DESC, src_row DESC)
QUALIFY row_number() OVER newest_first = 1
"""

DAILY_STOCK = f"""
WITH reports AS ({STOCK_REPORTS}),
days AS (
    SELECT store_id, drug_code,
           unnest(generate_series(min(updated_at)::DATE, max(updated_at)::DATE, INTERVAL 1 DAY))
               ::DATE AS stock_date
    FROM reports GROUP BY store_id, drug_code)
SELECT store_id, drug_code, stock_date, quantity, reorder_level,
       (stock_date - updated_at::DATE)::INT AS days_since_report, needs_reorder
FROM days JOIN reports USING (store_id, drug_code) WHERE updated_at::DATE <= stock_date
QUALIFY row_number() OVER (PARTITION BY store_id, drug_code, stock_date
                           ORDER BY updated_at DESC, src_file DESC, src_row DESC) = 1
"""

LOW_STOCK_EPISODES = f"""
SELECT store_id, drug_code, min(stock_date) AS low_since, restocked_on,
       min(quantity) AS lowest_quantity, if(restocked_on IS NULL, NULL, count(*))::INT AS days_low
FROM (SELECT *, min(stock_date) FILTER (NOT needs_reorder) OVER (
          PARTITION BY store_id, drug_code ORDER BY stock_date DESC) AS restocked_on
      FROM ({DAILY_STOCK}))
WHERE needs_reorder GROUP BY store_id, drug_code, restocked_on
"""

WARD_LOAD = f"""
SELECT *, tests / nullif(stays, 0) AS tests_per_stay FROM (
    SELECT *, (
        SELECT count(*) FROM admissions stay
        WHERE stay.ward_id = busy.ward_id AND admitted_at::DATE <= result_date
          AND (discharged_at IS NULL
               OR discharged_at >= admitted_at AND discharged_at::DATE >= result_date)) AS stays
    FROM (SELECT ward_id, result_date, sum(test)::BIGINT AS tests FROM (
              SELECT ward_id, result_date, 1 AS test
              FROM ({FACTS}) JOIN admissions USING (admission_id)
              UNION ALL SELECT *, 0 FROM (SELECT DISTINCT ward_id FROM admissions),
                                         (SELECT DISTINCT result_date FROM ({FACTS})))
          WHERE ward_id IS NOT NULL AND result_date IS NOT NULL GROUP BY ALL) busy)
WHERE tests > 0 OR stays > 0
"""

COMPLETION_CURVE = f"""
WITH facts AS (SELECT * FROM ({FACTS}) WHERE lab_result_id IS NOT NULL),
waits AS (
    SELECT test_type, priority, micros AS wait, 1 AS done FROM facts
    UNION ALL
    SELECT test_type, priority, date_diff('microsecond', collected_time, TIMESTAMP '2025-02-01'), 0
    FROM lab_archive ANTI JOIN facts USING (lab_result_id)
    WHERE lab_result_id IS NOT NULL AND completed_time IS NULL AND collected_time < '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY lab_result_id ORDER BY src_file DESC, src_row DESC) = 1
),
steps AS (
    SELECT test_type, priority, wait, count(*) AS ids, sum(done) AS completed,
           sum(count(*)) OVER (PARTITION BY test_type, priority ORDER BY wait DESC) AS at_risk
    FROM waits GROUP BY test_type, priority, wait)
SELECT test_type, priority, within_minutes, sum(ids)::BIGINT AS tests,
       sum(ids - completed)::BIGINT AS pending_tests,
       1 - product(if(wait <= within_minutes * 6e7, 1 - completed / at_risk, 1)) AS completed_share
FROM steps, unnest([15, 30, 60, 120, 240, 480, 1440, 10080]) limits(within_minutes)
GROUP BY ALL
"""
