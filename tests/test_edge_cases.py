"""Edge cases and boundary conditions of the analyses, each tested on a minimal dataset."""

from __future__ import annotations

import math
import random

import pytest

from offerlens.operators import (
    availability,
    feed,
    matching,
    pricing,
    search,
    shortlist,
    spot,
    spreads,
)
from offerlens.operators.cleaning import clean_offers, conform_offers, union_snapshots
from offerlens.schema import CSV_COLUMNS, MARKET_OFFERS_SCHEMA
from tests.compare import assert_same_rows
from tests.markets import timestamp_at, make_df, make_offer, make_offers_df

BOUNDARY_VALUES = {
    "gpu_name": "RTX 5090",
    "disk_space": 8.0,
    "duration": 21600.0,
    "reliability2": 0.9,
    "rentable": True,
    "verified": True,
    "resource_type": "gpu",
}


def make_clean_offers_df(spark, *rows):
    return clean_offers(make_offers_df(spark, rows))


def test_nearest_bid_matches_pair_split_by_minute_boundary(spark):
    clean_df = make_clean_offers_df(
        spark, make_offer("ask", 0.9999, 1, 0.5), make_offer("bid", 1.0001, 1, 0.2)
    )
    assert matching.matched_pairs(clean_df).isEmpty()
    assert_same_rows(
        matching.match_nearest_bid(clean_df),
        [(timestamp_at(0), 1, 1, timestamp_at(1.0001), 0.3)],
    )


def test_nearest_bid_tie_prefers_earlier_bid_even_with_null_price(spark):
    rows = [
        make_offer("bid", 0.5, 1, None),
        make_offer("ask", 1.5, 1, 0.5),
        make_offer("bid", 2.5, 1, 0.2),
    ]
    rows += [make_offer("ask", 3.5001, 1, 0.5)]
    assert_same_rows(
        matching.match_nearest_bid(make_clean_offers_df(spark, *rows)),
        [
            (timestamp_at(1), 1, 1, timestamp_at(0.5), None),
            (timestamp_at(3), 1, 1, None, None),
        ],
    )


@pytest.mark.parametrize("whole_rows", [False, True])
def test_deduplication_without_seq_orders_by_timestamp_then_price(spark, whole_rows):
    rows = [
        make_offer("ask", 0.5, 1, 0.1),
        *(make_offer("ask", 0, 1, p) for p in (None, 0.6, 0.5, 0.7)),
    ]
    offers_df = make_offers_df(spark, [*rows, make_offer("bid", 0, 1, 0.2)]).drop("seq")
    pairs_df = matching.matched_pairs(clean_offers(offers_df, whole_rows=whole_rows))
    assert_same_rows(pairs_df.select("dph_total_ask", "spread"), [(0.5, 0.3)])


def test_matching_is_null_safe_on_machine_id(spark):
    clean_df = make_clean_offers_df(
        spark, make_offer("ask", 0, None, 0.5), make_offer("bid", 0, None, 0.2)
    )
    assert_same_rows(
        matching.matched_pairs(clean_df).select("machine_id", "spread"), [(None, 0.3)]
    )


def test_missing_prices_count_as_supply_but_are_excluded_from_percentiles(spark):
    rows = [
        make_offer("ask", 0, 1, math.nan),
        make_offer("ask", 0, 1, 0.1),
        make_offer("ask", 0, 2, 0.4),
    ]
    clean_df = make_clean_offers_df(spark, *rows, make_offer("ask", 5, 1, None))
    assert_same_rows(
        pricing.price_bands(clean_df, percents=[50]),
        [("ask", timestamp_at(0), 2, 0.4), ("ask", timestamp_at(5), 1, None)],
    )


def test_spot_only_gpu_counts_are_excluded_and_zero_baseline_gives_null_delta(spark):
    clean_df = make_clean_offers_df(
        spark,
        make_offer("ask", 0, 1, 0.0, id=7),
        make_offer("ask", 5, 1, 0.0),
        make_offer("ask", 0, 1, 1.0, num_gpus=2, id=8),
        make_offer("bid", 0, 1, 1.0, num_gpus=4),
    )
    assert_same_rows(
        pricing.config_comparison(clean_df),
        [(1, 2, 0.0, None, None, None), (2, 1, 0.5, None, None, None)],
    )
    assert_same_rows(
        pricing.unit_price_series(clean_df).select("num_gpus").distinct(), [(1,), (2,)]
    )


def test_price_bands_include_lower_bound(spark):
    prices = [0.3999, 0.4, 0.6999, 0.7]
    clean_df = make_clean_offers_df(
        spark, *[make_offer("ask", 0, n, price) for n, price in enumerate(prices)]
    )
    bands_df = pricing.price_band_supply(clean_df).select("price_band", "share")
    assert_same_rows(bands_df, [("cheap", 0.25), ("mid", 0.5), ("expensive", 0.25)])


def test_episode_ends_on_gap_over_ten_minutes_or_zero_spread(spark):
    bids = {0: 0.9, 10: 0.7, 21: 0.6, 25: 0.5, 30: 0.8}
    rows = [
        make_offer(side, m, 1, p)
        for m in bids
        for side, p in (("ask", 0.5), ("bid", bids[m]))
    ]
    assert_same_rows(
        spreads.negative_spread_episodes(
            matching.matched_pairs(make_clean_offers_df(spark, *rows))
        ),
        [
            (1, timestamp_at(0), timestamp_at(10), 2, -0.4),
            (1, timestamp_at(21), timestamp_at(21), 1, -0.1),
            (1, timestamp_at(30), timestamp_at(30), 1, -0.3),
        ],
    )


def test_availability_spell_ends_on_absence_but_not_on_collection_gap(spark):
    rows = [make_offer("ask", minute, 1, 0.6) for minute in (0, 60, 90, 150)]
    clean_df = make_clean_offers_df(
        spark,
        *rows,
        make_offer("ask", 0, 2, 0.4, id=1),
        make_offer("ask", 150, 2, 0.9, id=2),
    )
    spells_df = availability.availability_spells(clean_df).select(
        "machine_id", "n_snapshots", "is_open"
    )
    assert_same_rows(spells_df, [(1, 4, True), (2, 1, False), (2, 1, True)])
    rentals_df = availability.inferred_rentals(clean_df)
    assert_same_rows(
        rentals_df, [(2, 1, timestamp_at(60), timestamp_at(150), 2, 0.4, 0.6, True)]
    )


def test_time_to_outbid_ignores_equal_prices_and_batch_boundaries(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rows = [
        make_offer("bid", 5 * n, 1, p)
        for n, p in enumerate([0.3, 0.3, 0.2, None, 0.4, 0.1])
    ]
    result_df = spot.spot_time_to_outbid(
        make_clean_offers_df(spark, *rows, make_offer("bid", 0, 2, 0.1))
    )
    assert_same_rows(
        result_df.select("machine_id", "ts", "minutes_held"),
        [
            (1, timestamp_at(0), 20),
            (1, timestamp_at(5), 15),
            (1, timestamp_at(10), 10),
            (1, timestamp_at(20), None),
            (1, timestamp_at(25), None),
        ]
        + [(2, timestamp_at(0), None)],
    )


def test_shortlist_keeps_tied_offers(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    metrics = [(0.3, 0.9, 100.0)] * 3 + [
        (0.3, 0.9, 99.0),
        (0.4, 0.9, 100.0),
        (0.4, 0.8, 200.0),
    ]
    rows = [
        make_offer(
            "ask", 0, machine_id, price, reliability2=reliability, inet_down=speed
        )
        for machine_id, (price, reliability, speed) in enumerate(metrics)
    ]
    shortlist_df = shortlist.best_value_offers(make_clean_offers_df(spark, *rows))
    assert_same_rows(shortlist_df.select("machine_id"), [(0,), (1,), (2,), (5,)])


def test_late_arrivals_count_only_out_of_order_rows(spark):
    rows = [make_offer("ask", minute, 1, 0.5) for minute in (0, 0, 5, 0, 10, 0, 10)]
    late_df = feed.late_arrivals(
        make_offers_df(spark, rows + [make_offer("bid", 0, 1, 0.5)])
    )
    assert_same_rows(late_df, [("ask", timestamp_at(0), 2, 600_000)])


def test_search_accepts_boundary_values_and_rejects_nan(spark):
    overrides = [
        {},
        {"disk_space": 7.99},
        {"duration": math.nan},
        {"gpu_name": "rtx 5090"},
    ]
    overrides += [{"verified": None}]
    rows = [
        make_offer("ask", 0, n, 0.5, **BOUNDARY_VALUES | override)
        for n, override in enumerate(overrides)
    ]
    market_df = make_df(spark, rows, MARKET_OFFERS_SCHEMA)
    assert_same_rows(search.search_offers(market_df).select("machine_id"), [(0,)])
    relaxed_criteria = search.SearchCriteria(gpu_names=None, verified=None)
    assert_same_rows(
        search.search_offers(market_df, relaxed_criteria).select("machine_id"),
        [(0,), (3,), (4,)],
    )
    assert search.search_offers(market_df, search.SearchCriteria(side="bid")).isEmpty()
    assert search.search_offers(
        market_df, search.SearchCriteria(gpu_names=[])
    ).isEmpty()


def test_cheapest_offers_drops_most_expensive_offer_over_limit(spark):
    market_df = make_df(
        spark,
        [make_offer("ask", 0, n, 1.0 + n) for n in range(513)],
        MARKET_OFFERS_SCHEMA,
    )
    cheapest_df = search.cheapest_offers(market_df).select("rank", "machine_id")
    assert_same_rows(cheapest_df, [(n + 1, n) for n in range(512)])


def test_conform_and_union_fill_missing_columns_with_null(spark):
    schema = "side string, timestamp timestamp, dph_total double, rack string"
    raw_df = make_df(spark, [make_offer("ask", 0, 1, 0.40625, rack="r1")], schema)
    conformed_df = conform_offers(raw_df)
    assert conformed_df.columns == ["side", *CSV_COLUMNS]
    union_df = union_snapshots(conformed_df, raw_df, raw_df).select(
        "dph_total", "id", "rack"
    )
    assert_same_rows(
        union_df, [(0.4063, None, None), (0.40625, None, "r1"), (0.40625, None, "r1")]
    )


def test_deduplication_without_seq_prefers_non_null_id(spark):
    offers_df = make_offers_df(
        spark, [make_offer("ask", 0, 1, 0.5), make_offer("ask", 0, 1, 0.5, id=7)]
    )
    assert_same_rows(clean_offers(offers_df.drop("seq")).select("id"), [(7,)])


def test_shortlist_matches_brute_force_pareto_front_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(0)
    pairs = [(rng.randrange(9), rng.randrange(9)) for _ in range(400)]
    metrics = [
        (n % 3, -1 - a - b - rng.randrange(3), a, b) for n, (a, b) in enumerate(pairs)
    ]
    rows = [
        make_offer(
            "ask",
            minute,
            machine_id,
            -negated_price,
            reliability2=reliability,
            inet_down=speed,
        )
        for machine_id, (minute, negated_price, reliability, speed) in enumerate(
            metrics
        )
    ]

    def dominates(left: tuple, right: tuple) -> bool:
        return (
            left != right
            and left[0] == right[0]
            and all(a >= b for a, b in zip(left, right))
        )

    expected = [
        (n,)
        for n, candidate in enumerate(metrics)
        if not any(dominates(m, candidate) for m in metrics)
    ]
    shortlist_df = shortlist.best_value_offers(
        make_clean_offers_df(spark, *rows), slices=2
    )
    assert_same_rows(shortlist_df.select("machine_id"), expected)


def test_search_limit_bias_depends_on_sort_order(spark):
    offers = [(0.2, 1, 0.91), (0.4, 1, 0.99), (0.9, 1, 0.95), (0.3, 2, 0.92)]
    rows = [
        make_offer("ask", 0, n, price, **BOUNDARY_VALUES)
        | {"num_gpus": num_gpus, "reliability2": reliability}
        for n, (price, num_gpus, reliability) in enumerate(offers)
    ]
    sort_orders = {
        "cheap": search.CHEAPEST_FIRST,
        "reliable": [search.SortKey("reliability2", True)],
    }
    criteria = search.SearchCriteria(max_offers=2)
    bias_df = search.search_limit_bias(
        make_df(spark, rows, MARKET_OFFERS_SCHEMA), criteria, sort_orders
    )
    assert_same_rows(
        bias_df.drop("side", "timestamp"),
        [("cheap", 4, 2, 3, 1, 0.4, 0.2), ("reliable", 4, 2, 3, 2, 0.4, 0.65)],
    )
