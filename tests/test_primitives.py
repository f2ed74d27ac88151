"""Tests that compare the distributed primitives with brute-force implementations."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from offerlens.primitives import neighbours, quantiles
from offerlens.primitives.components import connected_components
from offerlens.primitives.joins import broadcast_if_small, null_safe_join
from offerlens.primitives.neighbours import nearest_neighbours
from offerlens.primitives.quantiles import (
    cumulative_counts,
    named_percentiles,
    percentiles,
)
from offerlens.primitives.ranking import top_per_group
from offerlens.primitives.running import running_max
from tests.compare import assert_same_rows, get_physical_plan
from tests.markets import make_df

PERCENTS = (0, 1, 33, 50, 95, 100)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 8) for _ in range(3000)],
        "narrow": [1 + rng.random() * 1e-4 for _ in range(500)],
        "tied": [0.5] * 2000 + [0.0, -0.0, 0.1, None, 9.0],
        "extreme": [-1e307, 1e307, 1e306, 5e-324],
        "lonely": [0.25],
        "blank": [None, None],
        None: [1.0, 2.0, 3.0, 10.0],
    }


@pytest.fixture(scope="module")
def readings(spark, groups):
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    return make_df(spark, rows, "name string, x double")


@pytest.mark.parametrize("weight", [None, "count"])
def test_percentiles_match_numpy(groups, readings, weight):
    expected = []
    for name, values in groups.items():
        non_null = [value for value in values if value is not None]
        pcts = (
            np.percentile(non_null, PERCENTS).tolist()
            if non_null
            else [None] * len(PERCENTS)
        )
        expected.append((name, len(values), *pcts))
    df = readings.groupBy("name", "x").count() if weight else readings
    result = percentiles(df, ["name"], "x", named_percentiles(PERCENTS), weight)
    assert_same_rows(result, expected)


def test_cumulative_counts_accumulate_in_value_order(groups, readings):
    expected = []
    for name, values in groups.items():
        counts = sorted(Counter(value for value in values if value is not None).items())
        totals = itertools.accumulate(n for _, n in counts)
        expected += [
            (name, i + 1, x, n, t) for i, ((x, n), t) in enumerate(zip(counts, totals))
        ]
    result = cumulative_counts(readings, ["name"], "x")
    assert_same_rows(result.select("name", "level", "x", "n", "cumulative"), expected)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_group_matches_full_sort(groups, readings, limit):
    expected = [
        (name, rank, x)
        for name, values in groups.items()
        for rank, x in enumerate(sorted(v for v in values if v is not None)[:limit], 1)
    ]
    top = top_per_group(
        readings.dropna(subset="x").repartition(7), ["name"], [col("x")], limit
    )
    assert_same_rows(top.select("name", "rank", "x"), expected)


def test_running_max_propagates_across_blocks_at_every_level(spark):
    rng = random.Random(2)
    positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 20, 41, 63)
        for _ in range(200)
    }
    rows, expected = [], []
    for name in "ab":
        previous_max = None
        for i, position in enumerate(sorted(positions)):
            value = i + rng.randrange(100)
            rows.append({"name": name, "position": position, "x": value})
            expected.append((name, position, value, previous_max))
            previous_max = max(previous_max or 0, value)
    df = make_df(spark, rows, "name string, position bigint, x bigint")
    assert_same_rows(running_max(df, ["name"], "position", "x"), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-100, 100), 200)
    edges = list(itertools.pairwise(chain)) + [
        (5000, leaf) for leaf in range(4800, 5200)
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ] * 2

    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    ]
    df = make_df(
        spark, [{"a": a, "b": b} for a, b in [*edges, (7, None)]], "a bigint, b bigint"
    )
    assert_same_rows(connected_components(df, "a", "b"), expected)


@pytest.mark.parametrize("shape", ["cloud", "grid", "few"])
def test_nearest_neighbours_are_exact(spark, shape):
    rng = np.random.default_rng(4)
    points = {
        "cloud": np.vstack(
            [rng.normal(size=(900, 3)), np.zeros((450, 3)), [[1e6, 0, 0]]]
        ),
        "grid": rng.integers(-4, 5, size=(1200, 3)).astype(float),
        "few": rng.normal(size=(3, 3)),
    }[shape]
    expected = []
    for i, point in enumerate(points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        nearest_ids = [
            j for j in np.argsort(distances, kind="stable")[:6].tolist() if j != i
        ]
        expected += [
            (i, rank, j, float(distances[j]))
            for rank, j in enumerate(nearest_ids[:5], 1)
        ]

    rows = [{"id": i, "point": point} for i, point in enumerate(points.tolist())]
    df = make_df(spark, rows, "id bigint, point array<double>")
    assert_same_rows(nearest_neighbours(df, 5, cell_points=40), expected)


def test_null_safe_join_matches_null_keys(spark):
    left = make_df(spark, [{"k": None, "a": 1}, {"k": 0, "a": 2}], "k int, a int")
    right = make_df(spark, [{"k": None, "b": 3}], "k int, b int")
    assert_same_rows(
        null_safe_join(left, right, ["k"], "left"), [(None, 1, 3), (0, 2, None)]
    )


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, configure, max_bytes, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined = spark.range(1000).join(
        broadcast_if_small(spark.range(100), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == broadcast
    assert joined.count() == 100


def test_tiny_sample_keeps_cells_bounded_and_neighbours_exact(spark, monkeypatch):
    original_closest = neighbours._closest

    def closest_with_size_check(origins, targets, k):
        if max(len(origins), len(targets)) > 160:
            raise ValueError("The group is too large.")
        return original_closest(origins, targets, k)

    monkeypatch.setattr(neighbours, "MAX_SAMPLE", 1)
    monkeypatch.setattr(neighbours, "_closest", closest_with_size_check)
    points = np.random.default_rng(4).integers(-9, 10, size=(700, 3)).astype(float)
    distances = np.linalg.norm(points[:, None] - points, axis=2) + np.diag(
        np.full(700, np.inf)
    )
    nearest_ids = np.argsort(distances, kind="stable")[:, :5].tolist()
    rows = [{"id": i, "point": point} for i, point in enumerate(points.tolist())]
    result = nearest_neighbours(
        make_df(spark, rows, "id bigint, point array<double>"), 5, 40
    )
    expected = [
        (i, rank, j) for i in range(700) for rank, j in enumerate(nearest_ids[i], 1)
    ]
    assert_same_rows(result.drop("distance"), expected)


def test_splitting_oversized_bands_keeps_percentiles_exact(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_BAND_VALUES", 50)
    scales = np.repeat([1, 1e-3, 1e-7], 200)
    values = 0.5 + scales * np.random.default_rng(0).random(len(scales))
    df = make_df(
        spark, [{"k": 1, "v": value} for value in [*values, None]], "k int, v double"
    )
    result = quantiles.percentiles(
        df, ["k"], "v", {"a": 10, "b": 50, "c": 95}, unrounded=True
    )
    assert_same_rows(
        result, [(1, 601, *np.percentile(values, [10, 50, 95]).tolist())], 1e-14
    )
