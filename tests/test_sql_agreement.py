"""Test every deterministic query against its reference SQL in DuckDB."""

import pytest

from assaylake.analytics import duckdb_sql as analytics_sql
from assaylake.analytics import queries as analytics
from assaylake.bronze import duckdb_sql as bronze_sql
from assaylake.bronze import queries as bronze
from assaylake.gold import duckdb_sql as gold_sql
from assaylake.gold import queries as gold
from assaylake.linkage import duckdb_sql as linkage_sql
from assaylake.linkage import queries as linkage
from assaylake.plans import duckdb_sql as plans_sql
from assaylake.plans import queries as plans
from assaylake.quality import duckdb_sql as quality_sql
from assaylake.quality import queries as quality
from assaylake.silver import duckdb_sql as silver_sql
from assaylake.silver import queries as silver
from assaylake.sources import duckdb_sql as sources_sql
from assaylake.sources import queries as sources
from assaylake.streaming import duckdb_sql as streaming_sql
from assaylake.streaming import queries as streaming
from assaylake.warehouse import duckdb_sql as warehouse_sql
from assaylake.warehouse import queries as warehouse
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    bronze.bronze_ingest_new_files: bronze_sql.LANDING_STATUS,
    bronze.bronze_ingest_replace: bronze_sql.REPLACED_BRONZE_CELLS,
    sources.scan_csv_files: sources_sql.LAB_RECORDS,
    silver.coerce_lab_feed: silver_sql.TYPED_CELLS,
    silver.silver_lab_results: silver_sql.FIRST_DELIVERIES,
    silver.silver_keep_latest: silver_sql.LATEST_VERSIONS,
    silver.silver_lab_from_files: silver_sql.SILVER_FROM_FILES,
    silver.silver_strict_per_file: silver_sql.STRICT_RECORDS,
    silver.silver_any_schema_files: silver_sql.ANY_SCHEMA_CELLS,
    silver.silver_upsert: silver_sql.UPSERTED_SILVER,
    silver.silver_compaction: silver_sql.COMPACTED_SILVER,
    silver.silver_change_feed: silver_sql.SILVER_CHANGES,
    quality.silver_quality_gate: quality_sql.GATE_REPORT,
    quality.time_order_violations: quality_sql.COMPLETED_BEFORE_COLLECTION,
    quality.check_file_headers: quality_sql.HEADER_CHECKS,
    quality.duplicate_file_drops: quality_sql.REDELIVERIES,
    quality.silver_rejects: quality_sql.DROPPED_ROWS,
    quality.layer_reconciliation: quality_sql.LAYER_COUNTS,
    quality.result_version_history: quality_sql.VERSION_HISTORY,
    quality.feed_column_profile: quality_sql.COLUMN_PROFILE,
    quality.ingestion_lag: quality_sql.WEEKLY_LAG,
    quality.delivery_gaps: quality_sql.DELIVERY_GAPS,
    quality.orphan_references: quality_sql.ORPHANS,
    quality.unit_mismatches: quality_sql.UNIT_MISMATCHES,
    quality.header_drift: quality_sql.COLUMN_SETS,
    quality.correction_rates: quality_sql.MONTHLY_CORRECTIONS,
    quality.delay_breakdown: quality_sql.DELAY_BY_STAGE,
    quality.result_value_drift: quality_sql.VALUE_DRIFT,
    gold.fact_lab_turnaround: gold_sql.TURNAROUND_FACT,
    gold.fact_clustered_write: gold_sql.FACT_RUNS,
    gold.fact_incremental_merge: gold_sql.MERGED_FACT,
    gold.dim_date: gold_sql.DATE_DIMENSION,
    gold.dim_patient: gold_sql.PATIENT_DIMENSION,
    gold.dim_test_type: gold_sql.LAB_TEST_DIMENSION,
    gold.gold_summaries: gold_sql.ARCHIVE_SUMMARIES,
    gold.daily_summary: gold_sql.DAILY_SUMMARY,
    gold.patient_summary: gold_sql.PATIENT_SUMMARY,
    gold.test_type_summary: gold_sql.LAB_TEST_SUMMARY,
    gold.daily_summary_backfill: gold_sql.BACKFILLED_DAYS,
    warehouse.warehouse_dim_date: warehouse_sql.WAREHOUSE_DATES,
    warehouse.check_warehouse_constraints: warehouse_sql.CONSTRAINT_VIOLATIONS,
    warehouse.copy_parquet: warehouse_sql.STAGED_ARCHIVE,
    warehouse.copy_csv_mixed_dates: warehouse_sql.LOADED_STOCK_REPORTS,
    plans.lakehouse_refresh: plans_sql.REFRESHED_TABLES,
    plans.silver_refresh_gated: plans_sql.GATED_STAGES,
    plans.lakehouse_publish: plans_sql.PUBLISHED_COLUMNS,
    analytics.turnaround_percentiles: analytics_sql.MONTHLY_PERCENTILES,
    analytics.turnaround_completion_curve: analytics_sql.COMPLETION_CURVE,
    analytics.turnaround_target_by_ward: analytics_sql.BREACHES_BY_WARD,
    analytics.turnaround_star_cube: analytics_sql.STAR_CUBE,
    analytics.turnaround_rolling_week: analytics_sql.ROLLING_WEEK,
    analytics.turnaround_hour_heatmap: analytics_sql.HOUR_HEATMAP,
    analytics.slowest_results: analytics_sql.SLOWEST_RESULTS,
    analytics.turnaround_outliers: analytics_sql.OUTLIERS,
    analytics.lab_backlog_hourly: analytics_sql.HOURLY_BACKLOG,
    analytics.admission_lab_summary: analytics_sql.STAY_SUMMARIES,
    analytics.repeat_tests: analytics_sql.REPEATS,
    analytics.frequent_test_panels: analytics_sql.FREQUENT_PANELS,
    analytics.patient_latest_results: analytics_sql.LATEST_VALUES,
    analytics.drug_stock_daily: analytics_sql.DAILY_STOCK,
    analytics.reorder_episodes: analytics_sql.LOW_STOCK_EPISODES,
    analytics.ward_daily_load: analytics_sql.WARD_LOAD,
    linkage.patient_merge_resolution: linkage_sql.MERGE_SURVIVORS,
    linkage.person_summary: linkage_sql.PERSON_SUMMARY,
    linkage.patient_identity_clusters: linkage_sql.IDENTITY_CLUSTERS,
    linkage.admission_backfill: linkage_sql.BACKFILLED_STAYS,
    streaming.stream_bronze_ingest: streaming_sql.LANDED_RECORDS,
    streaming.stream_silver_first_arrival: streaming_sql.FIRST_ARRIVALS,
    streaming.stream_fact_upsert: streaming_sql.FEED_FACT,
    streaming.stream_drug_stock: streaming_sql.CURRENT_INVENTORY,
    streaming.stream_hourly_turnaround: streaming_sql.HOURLY_TURNAROUND,
    streaming.stream_file_quality: streaming_sql.FILE_QUALITY,
    streaming.stream_pending_results: streaming_sql.PENDING_RESULTS,
    streaming.stream_target_alerts: streaming_sql.TARGET_ALERTS,
    streaming.stream_emergency_results: streaming_sql.FIRST_DAY_RESULTS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_hospital_tables(spark, hospital, query):
    assert_matches_sql(query(spark, hospital), SQL_BY_QUERY[query], hospital)


@parametrize_queries
def test_matches_sql_on_edge_cases_with_large_data_plans(as_if_large, awkward, query):
    assert_matches_sql(query(as_if_large, awkward), SQL_BY_QUERY[query], awkward)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, vacant, query):
    assert_matches_sql(query(spark, vacant), SQL_BY_QUERY[query], vacant)
