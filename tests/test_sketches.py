"""Tests that estimates from the stored daily sketches stay within their error bounds."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from offerlens.jobs import publish
from offerlens.operators import sketches
from offerlens.plans import prices, profiles
from offerlens.plans.inputs import HISTORY_CTE
from tests.compare import assert_same_rows, to_sorted_rows, run_sql
from tests.markets import add_arrival_seq, make_offer, make_offers_df, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with more distinct prices and machines than a sketch can store exactly."""
    values = np.random.default_rng(9).lognormal(size=120_000).tolist()
    rows = (
        make_offer("ask", 1440 * (0, 6, 7)[n % 3], n // 2, p, id=n)
        for n, p in enumerate(values)
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"), offers=add_arrival_seq(rows)
    )


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""{HISTORY_CTE} SELECT side, num_gpus, day, list(price_per_gpu ORDER BY price_per_gpu)
        FROM clean WHERE price_per_gpu IS NOT NULL GROUP BY side, num_gpus, ROLLUP (day)"""
    prices_by_group = {
        row[:3]: row[3] for row in to_sorted_rows(run_sql(sql, data_dir))
    }
    estimates = to_sorted_rows(prices.approx_price_ladder(spark, data_dir))
    assert len(estimates) == 7 * len(prices_by_group)
    for *group_key, pct, n, price in estimates:
        values = prices_by_group[tuple(group_key)]
        min_rank = max(math.floor((pct / 100 - 0.005) * n), 1)
        max_rank = min(math.ceil((pct / 100 + 0.005) * n) + 1, n)
        assert (
            n == len(values) and values[min_rank - 1] <= price <= values[max_rank - 1]
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""{HISTORY_CTE}, seen AS (
        SELECT side, day, unnest(['offer', 'machine', 'host']) AS entity,
            unnest([id, machine_id, host_id]) AS value
        FROM history
    )
    SELECT side, d.day, entity, count(value) FILTER (s.day = d.day),
        count(DISTINCT value) FILTER (s.day = d.day), count(DISTINCT value)
    FROM (SELECT DISTINCT side, day FROM history) d JOIN seen s USING (side)
    WHERE s.day BETWEEN d.day - 6 AND d.day GROUP BY ALL"""
    estimates = to_sorted_rows(profiles.approx_entity_counts(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_rows(run_sql(sql, data_dir)), strict=True
    ):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == pytest.approx(exact[4:], rel=0.05, abs=2)


def test_weekly_counts_merge_incrementally_stored_daily_sketches(spark, tmp_path):
    for day, machine_ids in enumerate([(1, 2), (2, 3)]):
        offers = make_offers_df(
            spark, [make_offer("ask", 1440 * day, n, 0.5) for n in machine_ids]
        )
        sketches_df = publish.store_entity_sketches(offers, str(tmp_path))
    counts = sketches.approx_entity_counts(sketches_df).filter("entity = 'machine'")
    assert_same_rows(
        counts.select("day", "n_day", "n_week"),
        [(dt.date(2024, 1, 1), 2, 2), (dt.date(2024, 1, 2), 2, 3)],
    )
