"""Test the generic operators against brute-force implementations on random, skewed data."""

import collections
import itertools
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.operators import dedup, fuzzy, graph, quantiles, skew
from assaylake.operators.frames import repeat_rows
from assaylake.operators.intervals import find_covering_intervals
from assaylake.operators.keys import assign_surrogate_keys
from assaylake.operators.sampling import stratified_sample
from assaylake.operators.sequences import SkewAwareWindow
from assaylake.session import create_small_dataframe
from tests.support import assert_rows, edit_distance, tuples

SKEWED_KEYS = ["hot"] * 40 + [None] * 10 + [f"key {i}" for i in range(50)]
SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture
def dice():
    return random.Random(7)


@pytest.fixture
def rows(dice) -> list[tuple]:
    values = [0, 0, 1, -1, 2**24 - 1, 2**24, -(2**40), 2**45]
    return [
        (
            dice.choice(SKEWED_KEYS),
            position,
            dice.choice([*values, dice.randrange(2**28)]),
        )
        for position in dice.sample(range(10_000), 400)
    ]


def group_by_key(rows: list[tuple]) -> dict:
    groups = collections.defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(group) for key, group in groups.items()}


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


def test_dedup_keeps_first_or_last_row_per_key(spark, rows):
    df = create_small_dataframe(spark, rows, SCHEMA)
    groups = group_by_key(rows).items()
    assert_rows(
        dedup.keep_first(df, ["key"], ["place"]),
        [(key, *group[0]) for key, group in groups],
    )
    assert_rows(
        dedup.keep_last(df, ["key"], ["place"]),
        [(key, *group[-1]) for key, group in groups],
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(as_if_large, rows, how, null_safe):
    df = create_small_dataframe(as_if_large, rows, SCHEMA)
    labels = [("hot", 1), ("hot", 2), (None, 3), ("key 1", 4), ("unused", 5)]
    lookup_df = create_small_dataframe(as_if_large, labels, "key string, label int")
    unsalted = (
        skew.join_null_safe(df, lookup_df, ["key"], how)
        if null_safe
        else df.join(lookup_df, "key", how)
    )
    salted = skew.lookup(
        df, lookup_df, ["key"], how, spread_by=["place"], null_safe=null_safe
    )
    assert_rows(salted, tuples(unsalted))


def test_find_hot_keys_flags_only_skewed_keys(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(300_000).withColumn("key", key)
    hot = skew.find_hot_keys(df, ["key"])
    assert tuples(df.filter(hot.is_hot | (hot.salts > 1)).select("key").distinct()) == [
        (-1,)
    ]
    assert skew.find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_skew_aware_window_matches_brute_force(request, rows, session):
    df = create_small_dataframe(request.getfixturevalue(session), rows, SCHEMA)
    window = (
        SkewAwareWindow.of(df, ["key"], ["place"])
        .with_previous("before", ["place"])
        .with_next("after", ["place"])
        .with_first("start", ["place"])
        .with_running_total("total", F.col("value"))
        .with_last_before("zero", F.when(F.col("value") == 0, F.col("place")))
    )
    expected = []
    for key, group in group_by_key(rows).items():
        positions = [None, *(pos for pos, _ in group), None]
        total = 0
        last_zero_pos = None
        for prev_pos, (pos, value), next_pos in zip(positions, group, positions[2:]):
            total += value
            expected.append(
                (key, pos, prev_pos, next_pos, positions[1], total, last_zero_pos)
            )
            last_zero_pos = pos if value == 0 else last_zero_pos
    assert window.sliced == (session == "as_if_large")
    position_columns = [
        F.col(f"{name}.place").alias(name) for name in ("before", "after", "start")
    ]
    assert_rows(
        window.rows.select("key", "place", *position_columns, "total", "zero"), expected
    )


@settings(max_examples=8, deadline=None, database=None)
@given(members=st.sets(st.text(), max_size=40), partitions=st.integers(1, 9))
def test_surrogate_keys_follow_code_point_order_for_any_partitioning(
    spark, members, partitions
):
    df = create_small_dataframe(spark, list(zip(members)), "member string").repartition(
        partitions
    )
    assert_rows(
        assign_surrogate_keys(df, ["member"], "key"),
        zip(sorted(members), itertools.count(1)),
    )


def test_surrogate_keys_are_contiguous_across_range_partitions(as_if_large):
    keyed_df = assign_surrogate_keys(
        as_if_large.range(5_000), ["id"], "key", after=2**40
    )
    assert keyed_df.filter(F.col("key") != F.col("id") + 2**40 + 1).isEmpty()
    assert keyed_df.count() == 5_000


def test_percentiles_match_numpy(as_if_large, rows):
    probabilities = {"least": 0.0, "median": 0.5, "tail": 0.95, "greatest": 1.0}
    df = create_small_dataframe(as_if_large, rows, SCHEMA)
    expected = [
        (
            key,
            len(group),
            *map(
                float,
                np.quantile([row[1] for row in group], list(probabilities.values())),
            ),
        )
        for key, group in group_by_key(rows).items()
    ]
    assert_rows(
        quantiles.percentiles(df, ["key"], F.col("value"), probabilities), expected
    )


def test_stratified_sample_takes_lowest_hashes_even_in_large_bucket(as_if_large):
    df = as_if_large.range(400_001).withColumn(
        "site", F.when(F.col("id") % 9 > 0, "core")
    )
    strata = group_by_key(
        tuples(df.select("site", F.xxhash64(F.lit(0), "id").alias("lot"), "id"))
    )
    expected = [
        (row_id, site, len(group))
        for site, group in strata.items()
        for _, row_id in group[: math.ceil(len(group) / 50)]
    ]
    assert_rows(stratified_sample(df, ["site"], ["id"], one_in=50), expected)


@pytest.mark.parametrize("point_count", [0, 60, 8_000])
def test_find_covering_intervals_matches_brute_force(as_if_large, dice, point_count):
    points = [
        (dice.choice(SKEWED_KEYS), row_id, dice.randrange(900))
        for row_id in range(point_count)
    ]
    intervals = [("hot", -1, None, 5)]
    for row_id in range(300):
        start = dice.randrange(0, 900, 5)
        end = dice.choice(
            [None, start, start - 1, *(start + dice.randrange(n) for n in (9, 90, 900))]
        )
        intervals.append((dice.choice(SKEWED_KEYS), row_id, start, end))
    valid_intervals = group_by_key(
        [interval for interval in intervals if None not in interval[:3]]
    )
    expected = []
    for key, row_id, time in points:
        covering = [
            (start, interval_id)
            for interval_id, start, end in valid_intervals.get(key, [])
            if start <= time and (end is None or time <= end)
        ]
        expected.append(
            (key, row_id, time, len(covering), max(covering, default=(0, None))[1])
        )
    result = find_covering_intervals(
        create_small_dataframe(as_if_large, points, "key string, id int, time int"),
        create_small_dataframe(
            as_if_large, intervals, "key string, id int, start int, end int"
        ),
    )
    assert_rows(result, expected)


def generate_random_words(dice, count: int, max_length: int) -> set[str]:
    return {
        "".join(dice.choices("aé\U0001f9ea", k=dice.randint(0, max_length)))
        for _ in range(count)
    }


@pytest.mark.parametrize("crowded_above", [0, 3, 32, 1_000])
def test_find_fuzzy_pairs_matches_brute_force(
    as_if_large, dice, monkeypatch, crowded_above
):
    monkeypatch.setattr(fuzzy, "CROWDED_ABOVE", crowded_above)
    long_names = {
        f"{word[:2]}a long shared{word[2:4]} stem{word[4:]}"
        for word in generate_random_words(dice, 90, 6)
    }
    blocks = {1: generate_random_words(dice, 300, 9), 2: long_names, 3: {"a"}}
    names = [(block, name) for block, words in blocks.items() for name in words]
    expected = [
        (block, *pair, distance)
        for block, words in blocks.items()
        for pair in itertools.combinations(sorted(words), 2)
        if (distance := edit_distance(*pair)) <= 2
    ]
    pairs = fuzzy.find_fuzzy_pairs(
        create_small_dataframe(as_if_large, names, "block int, name string"),
        ["block"],
        2,
    )
    assert_rows(
        [(block, *sorted(pair), edits) for block, *pair, edits in tuples(pairs)],
        expected,
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_fuzzy_join_matches_brute_force(spark, dice, monkeypatch, max_edits):
    monkeypatch.setattr(fuzzy, "CROWDED_ABOVE", 1)
    word_sets = generate_random_words(dice, 120, 8), generate_random_words(dice, 60, 8)
    dfs = [
        create_small_dataframe(spark, list(zip(words)), "name string")
        for words in word_sets
    ]
    scored_pairs = [
        (*pair, edit_distance(*pair)) for pair in itertools.product(*word_sets)
    ]
    expected = [match for match in scored_pairs if match[2] <= max_edits]
    assert_rows(fuzzy.find_fuzzy_matches(*dfs, max_edits), expected)


def test_common_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "_verified", lambda candidates, *_: candidates)
    names = spark.range(3_000).selectExpr(
        "'anonymous specimen ' || left(md5(string(id)), 8) name"
    )
    assert fuzzy.find_fuzzy_pairs(names, [], 2).count() < 50 * 3_000


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(as_if_large):
    chain = {node: node - 1 for node in range(1, 131)}
    cycle = {200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 300: 301, 301: 300}
    star = dict.fromkeys(range(400, 450), 64)
    edges = create_small_dataframe(
        as_if_large, list((chain | cycle | star).items()), "node int, target int"
    )
    expected = [(node, 0, node) for node in chain] + [(node, 0, 65) for node in star]
    assert_rows(
        graph.resolve_roots(edges), expected + [(node, None, None) for node in cycle]
    )


def test_connected_components_match_brute_force(as_if_large, dice):
    edges = list(itertools.pairwise(dice.sample(range(200), 200)))
    edges += [(999, leaf) for leaf in range(900, 950)] + [(7, 7), (800, 800)]
    edges += [(dice.randrange(300, 500), dice.randrange(300, 500)) for _ in range(110)]
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert_rows(
        graph.connected_components(
            create_small_dataframe(as_if_large, edges, "a int, b int")
        ),
        expected,
    )


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = [1, 10_000, 20_001]
    repeated = repeat_rows(
        create_small_dataframe(spark, list(zip(counts)), "n int"), F.col("n"), "step"
    )
    assert_rows(repeated, [(count, step) for count in counts for step in range(count)])
