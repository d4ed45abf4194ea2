"""Tests comparing the skew-aware operators with simple reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lead, lit, struct

from pitlake.operators.components import group_linked_nodes
from pitlake.operators.effects import fit_ridge_effects
from pitlake.operators.ordered import (
    Lead,
    GroupSum,
    OrderedGroups,
    Lag,
    RunningMax,
    RunningSum,
)
from pitlake.operators.ranks import exact_quantiles, with_rank
from pitlake.operators.skew import SALT, asof_join, skew_aware_join, salt_hot_keys
from pitlake.sources.workspace import materialize
from tests.support import sort_rows, reference_connected_components, collect_tuples

_rng = random.Random(3)
SKEWED_ROWS = [
    (_rng.choice(["hot"] * 6 + [None, "a", "b", f"k{n % 40}"]), n, _rng.randrange(30))
    for n in range(1000)
]


@pytest.fixture(scope="module")
def rows(at_scale):
    return materialize(
        at_scale.createDataFrame(SKEWED_ROWS, "key string, id int, value int")
    )


def test_salting_splits_only_hot_keys_into_even_buckets(rows):
    keys_df = rows.select("key").distinct()
    salted_df, replicated_df = salt_hot_keys(rows, keys_df, ["key"], rows_per_salt=150)
    bucket_sizes = Counter(collect_tuples(salted_df.select("key", SALT)))
    assert max(bucket_sizes.values()) < 200
    assert {key for key, salt in bucket_sizes if salt} == {"hot"}
    assert sort_rows(replicated_df) == sort_rows(list(bucket_sizes))


def test_salting_distributes_exact_duplicates(at_scale):
    duplicates_df = at_scale.range(4000, numPartitions=40).select(
        lit("hot").alias("key")
    )
    salted_df, _ = salt_hot_keys(
        duplicates_df, duplicates_df.distinct(), ["key"], rows_per_salt=200
    )
    assert max(Counter(collect_tuples(salted_df)).values()) <= 800


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_native_join(at_scale, rows, how):
    right_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4)]
    right_df = at_scale.createDataFrame(right_rows, "key string, n int")
    joined_df = skew_aware_join(rows, right_df, ["key"], how, rows_per_salt=20)
    assert sort_rows(joined_df) == sort_rows(rows.join(right_df, "key", how))


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_join_finds_the_nearest_event(at_scale, rows, direction):
    events = [
        (key, ts, None if ts == 12 else f"{key}{ts}")
        for key in ("hot", "a")
        for ts in (5, 12, 20)
    ]
    sign = 1 if direction == "forward" else -1

    def find_nearest_event(key: str, value: int) -> tuple:
        key_events = [event[1:] for event in events if event[0] == key]
        candidates = [event for event in key_events if sign * (event[0] - value) >= 0]
        return min(
            candidates, key=lambda event: abs(event[0] - value), default=(None, None)
        )

    events_df = at_scale.createDataFrame(events, "key string, at int, label string")
    joined_df = asof_join(
        rows.dropna(), events_df, ["key"], "value", "at", direction, rows_per_salt=20
    )
    expected = [
        row + find_nearest_event(row[0], row[2]) for row in SKEWED_ROWS if row[0]
    ]
    assert sort_rows(joined_df) == sort_rows(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_native_window_functions(rows, keys):
    value = col("value")
    value_struct = struct("value")
    groups = OrderedGroups.of(rows, keys, ["value", "id"])
    assert max(Counter(collect_tuples(groups.sliced.select("_slice"))).values()) < 300

    # The filter empties whole slices, so window state must propagate across the gaps.
    predicate = ~value.between(5, 24)
    result = groups.where(predicate).measure(
        a=RunningSum(value),
        b=GroupSum(value),
        c=Lag(value_struct),
        d=Lead(value_struct),
        e=RunningMax(col("id")),
    )
    group_window = Window.partitionBy(lit(0), *keys)
    ordered_window = group_window.orderBy("value", "id")
    window_exprs = [F.sum(value).over(ordered_window), F.sum(value).over(group_window)]
    window_exprs += [
        expr.over(ordered_window)
        for expr in (lag(value_struct), lead(value_struct), F.max("id"))
    ]
    assert sort_rows(result.rows) == sort_rows(
        rows.where(predicate).select("*", *window_exprs)
    )


def test_exact_quantiles_match_nearest_rank_method(rows):
    fractions = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for key in {row[0] for row in SKEWED_ROWS}:
        values = sorted(row[2] for row in SKEWED_ROWS if row[0] == key)
        ranks = (math.ceil(fraction * len(values)) for fraction in fractions.values())
        expected.append((key, *(values[rank - 1] for rank in ranks)))
    quantiles = exact_quantiles(rows, ["key"], "value", fractions)
    assert sort_rows(quantiles) == sort_rows(expected)


def test_ties_share_a_rank(rows):
    native_rank = F.rank().over(Window.partitionBy("key").orderBy(desc("value")))
    ranked_df = with_rank(rows.dropna(), ["key"], "value", "rank").select("id", "rank")
    assert sort_rows(ranked_df) == sort_rows(rows.dropna().select("id", native_rank))


def test_connected_components_handle_long_chains_and_high_degree_links(at_scale):
    chain_edges = [
        (node, f"chain{node + offset}") for node in range(150) for offset in (0, 1)
    ]
    hub_edges = [(node, "crowd") for node in range(1000, 1400)]
    rng = random.Random(4)
    random_edges = [
        (rng.randrange(1300, 1700), f"t{rng.randrange(300)}") for _ in range(500)
    ]
    edges = [*chain_edges, *hub_edges, *random_edges, (9999, "alone"), (9999, "alone")]
    expected = [
        (node, min(g), len(g))
        for g in reference_connected_components(edges)
        if len(g) > 1
        for node in g
    ]
    components = group_linked_nodes(
        at_scale.createDataFrame(edges, "node int, link string")
    )
    assert sort_rows(components) == sort_rows(expected)


def test_ridge_effects_match_dense_least_squares(spark):
    rng = random.Random(5)
    subjects = [subject for subject in range(8) for _ in range(3 + 9 * subject)]
    pairs = [(subject, rng.randrange(subject // 3, 4)) for subject in subjects]
    pairs += [(8, 4)]
    outcomes = [rng.randrange(5) + subject + 2 * stratum for subject, stratum in pairs]
    design = np.array(
        [np.eye(14)[subject] + np.eye(14)[9 + stratum] for subject, stratum in pairs]
    )
    solution = np.linalg.solve(
        design.T @ design + np.diag([10] * 9 + [0] * 5), design.T @ outcomes
    )

    observations = [(*pair, outcome) for pair, outcome in zip(pairs, outcomes)]
    cell_stats = materialize(
        spark.createDataFrame(observations, "subject int, stratum int, outcome int")
        .groupBy("subject", "stratum")
        .agg(count("*").alias("count"), F.sum("outcome").alias("total"))
    )
    effects = dict(collect_tuples(fit_ridge_effects(cell_stats, penalty=10)))
    assert effects == pytest.approx(dict(enumerate(solution[:9])), abs=1e-9)


@pytest.mark.parametrize("second_subject", [0, 1])
def test_ridge_effects_are_zero_without_shared_strata(spark, second_subject):
    # These means are not exact in binary, so the residuals are rounding noise rather than 0.
    cell_stats = [(0, 0, 49, 1), (second_subject, 1, 49, 4)]
    cell_stats = spark.createDataFrame(
        cell_stats, "subject int, stratum int, count long, total long"
    )
    effects = fit_ridge_effects(materialize(cell_stats), penalty=10, max_steps=3)
    assert {effect for _, effect in collect_tuples(effects)} == {0.0}
