"""Tests that sketch estimates and the audit sample stay within their stated error bounds."""

import bisect
import collections
import math

from assaylake.analytics import queries
from assaylake.functions.duckdb_sql import MINUTES
from assaylake.gold.duckdb_sql import FACTS
from assaylake.silver.duckdb_sql import TYPED_FEED
from assaylake.sources.tables import read_table
from tests.support import run_sql, tuples


def index_by_group(rows) -> dict:
    return {row[:2]: row[2:] for row in tuples(rows)}


def test_approx_distinct_patients_are_within_five_percent(as_if_large, any_size):
    exact_sql = f"""
        SELECT lab_site, date_trunc('month', result_date)::DATE AS month_start, count(*),
               count(DISTINCT patient_id)
        FROM ({TYPED_FEED}) WHERE COLUMNS('^(patient_id|lab_site|result_date)$') IS NOT NULL
        GROUP BY CUBE (1, 2) HAVING count(*) > 0
    """
    expected = index_by_group(run_sql(exact_sql, any_size))
    actual = index_by_group(queries.approx_unique_patients(as_if_large, any_size))
    assert actual.keys() == expected.keys()
    for group, (row_count, patient_count) in expected.items():
        assert actual[group][0] == row_count
        assert actual[group][1] >= 1 and abs(actual[group][1] - patient_count) <= max(
            2, 0.05 * patient_count
        )


def test_quantile_rank_error_is_within_half_a_percent(as_if_large, any_size):
    exact_sql = f"""
        SELECT lab_site, priority, list({MINUTES} ORDER BY {MINUTES}) FROM ({TYPED_FEED})
        WHERE lab_site IS NOT NULL AND priority IS NOT NULL AND {MINUTES} >= 0
        GROUP BY CUBE (1, 2) HAVING count(*) > 0
    """
    expected = index_by_group(run_sql(exact_sql, any_size))
    actual = index_by_group(queries.approx_turnaround_quantiles(as_if_large, any_size))
    assert actual.keys() == expected.keys()
    for group, (values,) in expected.items():
        row_count, *estimates = actual[group]
        assert row_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert values[0] <= estimate <= values[-1]
            assert (
                bisect.bisect_left(values, estimate)
                <= (quantile + 0.005) * row_count + 1
            )
            assert (
                bisect.bisect_right(values, estimate)
                >= (quantile - 0.005) * row_count - 1
            )


def test_frequent_patients_include_all_heavy_hitters_and_no_rare_ids(
    as_if_large, any_size
):
    exact_sql = f"""
        SELECT patient_id, count(*) FROM ({TYPED_FEED}) WHERE patient_id IS NOT NULL GROUP BY 1
    """
    counts = dict(tuples(run_sql(exact_sql, any_size)))
    total = sum(counts.values())
    actual = tuples(queries.approx_frequent_patients(as_if_large, any_size))
    heavy_hitters = {
        patient_id for patient_id, count in counts.items() if count >= 0.002 * total
    }
    assert heavy_hitters <= {row[0] for row in actual}
    for patient_id, estimate, total_rows in actual:
        assert total_rows == total and counts[patient_id] >= 0.001 * total
        assert abs(estimate - counts[patient_id]) <= 0.001 * total


def test_audit_sample_has_exact_size_and_is_representative(as_if_large, any_size):
    columns = "lab_result_id, lab_site, test_type, collected_time, completed_time"
    facts = tuples(run_sql(f"SELECT {columns} FROM ({FACTS})", any_size))
    sample = tuples(queries.audit_sample(as_if_large, any_size))
    site_counts = collections.Counter(fact[1] for fact in facts)
    assert len(set(sample)) == len(sample) and set(sample) <= {
        (*fact, site_counts[fact[1]]) for fact in facts
    }
    sample_counts = collections.Counter(fact[1] for fact in sample)
    assert sample_counts == {
        site: math.ceil(count / 50) for site, count in site_counts.items()
    }

    all_times, sample_times = (
        sorted(fact[3] for fact in rows) for rows in (facts, sample)
    )
    for time in sample_times:
        cdf_values = [
            bisect.bisect_left(times, time) / len(times)
            for times in (all_times, sample_times)
        ]
        assert abs(cdf_values[0] - cdf_values[1]) <= 2.5 / math.sqrt(len(sample))


def test_audit_sample_is_independent_of_input_partitioning(spark, hospital, tmp_path):
    read_table(spark, hospital, "lab_archive").repartition(5).write.parquet(
        f"{tmp_path}/lab_archive.parquet"
    )
    samples = [
        tuples(queries.audit_sample(spark, data_dir))
        for data_dir in (hospital, str(tmp_path))
    ]
    assert samples[0] == samples[1]
