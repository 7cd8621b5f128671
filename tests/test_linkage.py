"""Tests for the edit-distance reports, checked against brute-force comparison in Python."""

import collections
import itertools
import re

from pyspark.sql import functions as F

from assaylake.functions.cells import MISSING_TOKENS
from assaylake.linkage import patients, queries
from tests.support import assert_rows, edit_distance, run_sql, tuples


def test_duplicate_candidates(as_if_large, any_data):
    patients_by_birth_date = collections.defaultdict(list)
    patient_rows = run_sql(
        "SELECT patient_id, birth_date, full_name FROM patients", any_data
    )
    for patient_id, birth_date, name in tuples(patient_rows):
        normalized_name = " ".join(
            sorted(filter(None, re.split("[ ,]", (name or "").lower())))
        )
        if birth_date and normalized_name:
            patients_by_birth_date[birth_date].append((patient_id, normalized_name))
    expected = [
        (left_id, right_id, birth_date, distance)
        for birth_date, group in patients_by_birth_date.items()
        for (left_id, left_name), (right_id, right_name) in itertools.combinations(
            sorted(group), 2
        )
        if (distance := edit_distance(left_name, right_name)) <= 2
    ]
    assert_rows(queries.patient_duplicate_candidates(as_if_large, any_data), expected)


def test_candidate_pairs_for_skewed_name_are_spread_across_partitions(as_if_large):
    same_name_df = as_if_large.range(3_000).selectExpr(
        "string(id) AS patient_id",
        "DATE '1970-01-01' AS birth_date",
        "'Made Up' AS full_name",
    )
    partition_counts_df = (
        patients.find_duplicate_candidates(same_name_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [count for _, count in partition_counts_df.collect()]
    assert (
        sum(pair_counts) == 3_000 * 2_999 // 2
        and max(pair_counts) < sum(pair_counts) / 4
    )


def test_standardized_names(as_if_large, any_data):
    def normalize(name: str) -> str:
        return re.sub(" +", " ", name.lower().strip(" "))

    catalog = [
        name
        for (name,) in tuples(run_sql("SELECT test_type FROM test_catalog", any_data))
    ]
    spelling_counts = run_sql(
        "SELECT test_type, count(*) FROM lab_feed GROUP BY ALL", any_data
    )
    expected = []
    for spelling, row_count in tuples(spelling_counts):
        if spelling is None or spelling in MISSING_TOKENS:
            continue
        distances = {
            name: edit_distance(normalize(spelling), normalize(name))
            for name in catalog
        }
        match_distance = min(1, *distances.values())
        match [
            name for name, distance in distances.items() if distance == match_distance
        ]:
            case []:
                expected.append((spelling, None, "unknown", row_count))
            case [name]:
                expected.append(
                    (spelling, name, "near" if match_distance else "folded", row_count)
                )
            case _:
                expected.append((spelling, None, "ambiguous", row_count))
    assert_rows(queries.test_type_standardize(as_if_large, any_data), expected)
