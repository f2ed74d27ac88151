"""Tests on a 17-row sample dataset whose expected results can be verified by hand."""

from __future__ import annotations

import pytest

from offerlens.operators import (
    changes,
    feed,
    matching,
    presence,
    pricing,
    profiling,
    spreads,
)
from offerlens.operators.cleaning import clean_offers, filter_by_gpu_count
from tests.compare import assert_same_rows
from tests.markets import timestamp_at, make_offer, make_offers_df

# Side, minute, offer ID, host ID, machine ID, GPU count and price.
ROWS = [
    ("ask", 0, 101, 1, 10, 1, 0.30),
    ("ask", 0, 201, 1, 20, 1, 0.40),
    ("ask", 0, 202, 1, 20, 1, 0.45),
    ("ask", 0, 301, 2, 30, 1, 0.70),
    ("ask", 0, 302, 2, 30, 2, 0.76),
    ("ask", 0, 401, 3, 40, 6, 2.40),
    ("ask", 0.5, 101, 1, 10, 1, 0.10),
    ("ask", 5, 102, 1, 10, 1, 0.36),
    ("ask", 5, 301, 2, 30, 1, 0.70),
    ("ask", 15, 101, 1, 10, 1, 0.30),
    ("ask", 15, 201, 1, 20, 1, 0.50),
    ("bid", 0.001, 101, 1, 10, 1, 0.20),
    ("bid", 0.001, 201, 1, 20, 1, 0.40),
    ("bid", 0.001, 302, 2, 30, 2, 0.50),
    ("bid", 0.001, 301, 2, 30, 1, 0.90),
    ("bid", 5.001, 501, 4, 50, 1, 0.15),
    ("bid", 5.001, 101, 1, 10, 1, 0.16),
]


@pytest.fixture(scope="module")
def offers(spark):
    rows = [
        make_offer(
            side,
            minute,
            machine_id,
            price,
            id=offer_id,
            host_id=host_id,
            num_gpus=num_gpus,
        )
        for side, minute, offer_id, host_id, machine_id, num_gpus, price in ROWS
    ]
    return make_offers_df(spark, rows)


@pytest.fixture(scope="module")
def clean(offers):
    return clean_offers(offers)


@pytest.fixture(scope="module")
def pairs(clean):
    return matching.matched_pairs(filter_by_gpu_count(clean))


@pytest.mark.parametrize("whole_rows", [False, True])
def test_cleaning_drops_nonstandard_gpu_count_and_later_duplicates(offers, whole_rows):
    cleaned_df = clean_offers(offers, whole_rows=whole_rows)
    assert_same_rows(
        offers.join(cleaned_df, "seq", "left_anti").select("seq"), [(2,), (5,), (6,)]
    )


def test_cleaning_is_idempotent_and_order_independent(offers, clean):
    assert_same_rows(clean_offers(clean).select(*clean.columns), clean)
    assert_same_rows(clean_offers(offers.union(offers).repartition(5)), clean)


def test_listing_premiums_for_matched_pairs(pairs):
    assert_same_rows(
        spreads.listing_premiums(pairs).drop("num_gpus", "ask_price", "bid_price"),
        [
            (timestamp_at(0), 10, 0.1, 50.0, "positive"),
            (timestamp_at(0), 20, 0.0, 0.0, "zero"),
            (timestamp_at(0), 30, -0.2, -200 / 9, "negative"),
            (timestamp_at(5), 10, 0.2, 125.0, "positive"),
        ],
    )


def test_match_by_offer_id_excludes_relisted_machine(clean):
    matched_df = matching.match_by_offer_id(clean).select("ts", "id")
    assert_same_rows(
        matched_df, [(timestamp_at(0), offer_id) for offer_id in (101, 201, 301, 302)]
    )


def test_price_percentiles_interpolate(clean):
    percentiles_df = (
        pricing.price_percentiles(filter_by_gpu_count(clean)).orderBy("ts").limit(2)
    )
    assert_same_rows(
        percentiles_df,
        [
            ("ask", timestamp_at(0), 0.302, 0.31, 0.32, 0.35, 0.40, 0.55, 0.67),
            ("bid", timestamp_at(0), 0.204, 0.22, 0.24, 0.30, 0.40, 0.65, 0.85),
        ],
    )


def test_spread_percentiles(pairs):
    assert_same_rows(
        spreads.spread_percentiles(pairs),
        [
            (timestamp_at(0), -0.16, -0.1, 0.0, 0.05, 0.08),
            (timestamp_at(5), 0.2, 0.2, 0.2, 0.2, 0.2),
        ],
    )


def test_supply_has_no_row_for_missed_poll(offers, clean):
    assert_same_rows(
        pricing.supply_for_side(filter_by_gpu_count(clean)),
        [(timestamp_at(0), 3), (timestamp_at(5), 2), (timestamp_at(15), 2)],
    )
    assert_same_rows(
        feed.feed_gaps(offers), [("ask", timestamp_at(5), timestamp_at(15), 1)]
    )


def test_median_spread_differs_from_spread_of_medians(clean, pairs):
    assert_same_rows(
        spreads.match_coverage(pairs), [(timestamp_at(0), timestamp_at(5), 2, 4)]
    )
    assert_same_rows(spreads.spread_stats(pairs), [(0.05, 0.025)])
    percentiles_df = pricing.percentile_ladder(
        filter_by_gpu_count(clean), percents=(50, 95)
    )
    assert_same_rows(percentiles_df, [(50, 0.4, 0.2, 0.2), (95, 0.7, 0.8, -0.1)])


def test_config_comparison(clean):
    assert_same_rows(
        pricing.config_comparison(clean),
        [(1, 4, 0.4, 0.2, 0.0, 0.0), (2, 1, 0.38, 0.25, -5.0, 25.0)],
    )


def test_volume_profile_and_entity_cardinality_include_all_rows(offers):
    volume_df = profiling.volume_profile(offers).select("side", "n_rows", "n_snapshots")
    assert_same_rows(volume_df, [("ask", 11, 4), ("bid", 6, 2)])
    assert_same_rows(
        profiling.entity_cardinality(offers), [("ask", 7, 4, 3), ("bid", 5, 4, 3)]
    )


def test_listing_presence_and_churn_summary(clean):
    ask_presence_df = (
        presence.listing_presence(clean).filter("side = 'ask'").drop("side")
    )
    assert_same_rows(
        ask_presence_df,
        [(10, 1, 3, 1.0), (20, 1, 2, 2 / 3), (30, 1, 2, 2 / 3), (30, 2, 1, 1 / 3)],
    )
    churn_df = presence.churn_summary(clean, high=3, low=2).filter("side = 'ask'")
    assert_same_rows(churn_df, [("ask", 4, 2.0, 2 / 3, 1, 1)])


def test_id_changes_flags_reused_offer_id(clean):
    assert_same_rows(
        changes.id_changes(clean),
        [
            ("ask", 10, 1, timestamp_at(5), 101, 102, False),
            ("ask", 10, 1, timestamp_at(15), 102, 101, True),
        ],
    )


def test_price_movers(clean):
    movers_df = changes.price_movers(clean).select("side", "machine_id", "n_changes")
    assert_same_rows(movers_df, [("ask", 10, 2), ("ask", 20, 1), ("bid", 10, 1)])
