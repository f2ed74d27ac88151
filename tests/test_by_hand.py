"""Test named queries on small synthetic boundary cases against hand-computed results."""

from __future__ import annotations

import pytest

from offerlens.plans import get_query_catalogue
from tests.compare import assert_same_rows
from tests.markets import (
    timestamp_at,
    add_arrival_seq,
    make_offer,
    make_response,
    write_tables,
)

DAY = timestamp_at(0).date()


def make_asks(*observations: tuple, **fields) -> list[dict]:
    """Build ask offers from (minute, machine, price) tuples."""
    return [make_offer("ask", *observation, **fields) for observation in observations]


def make_bids(*observations: tuple) -> list[dict]:
    return [make_offer("bid", *observation) for observation in observations]


def history(*batches: list[dict]) -> dict[str, list[dict]]:
    return {"offers": add_arrival_seq(row for batch in batches for row in batch)}


# Query name -> (input tables, columns to compare, expected rows).
CASES = {
    # Two of four snapshots meet the threshold, one does not. Spot snapshots are counted separately.
    "high_availability_offers": (
        history(
            make_asks((0, 1, 1), (5, 1, None), (10, 2, 1), (15, 3, 1)),
            make_bids((20, 2, 1)),
        ),
        "side, ts, machine_id",
        [
            ("ask", timestamp_at(0), 1),
            ("ask", timestamp_at(5), 1),
            ("bid", timestamp_at(20), 2),
        ],
    ),
    # Quartiles of 0.4 and 0.6 give IQR outlier bounds of 0.1 and 0.9.
    "config_box_stats": (
        history(
            make_asks(
                *[(0, n, p) for n, p in enumerate([0.0999, 0.4, 0.5, 0.6, 0.9, None])]
            )
        ),
        "q1, median, q3, whisker_low, whisker_high, n_outliers",
        [(0.4, 0.5, 0.6, 0.4, 0.9, 1)],
    ),
    # At minute 61 the one-hour lookback has only five rows. Exactly 1.5x baseline is not a spike.
    "spot_price_spikes": (
        history(
            make_bids(*[(minute, n, 0.2) for minute in range(6) for n in (1, 2, 3)]),
            make_bids((60, 1, 0.31), (61, 2, 0.9), (60, 3, 0.3)),
        ),
        "machine_id, ts, baseline, n_history",
        [(1, timestamp_at(60), 0.2, 6)],
    ),
    "run_saved_searches": (
        {
            "market_offers": make_asks((0, 1, 0.5), (0, 2, 0.7), gpu_name="A1")
            + make_asks((0, 3, 0.1)),
            "saved_searches": [
                {"search_id": search_id, "gpu_names": names, "max_offers": 2}
                for search_id, names in enumerate(
                    [None, [], [None], ["A1", None, "A1"], ["a1"]]
                )
            ],
        },
        "search_id, rank, machine_id",
        [(0, 1, 3), (0, 2, 1), (3, 1, 1), (3, 2, 2)],
    ),
    # The bundles of machine 1 share four GPUs, which ties host 9 with host 5.
    "host_concentration": (
        history(
            *[
                make_asks((0, 1, 1), host_id=9, num_gpus=num_gpus)
                for num_gpus in (1, 2, 4)
            ],
            make_asks((0, 2, 1), (5, 2, 1), host_id=5, num_gpus=2),
            make_asks((0, 3, 1), (0, 4, 1), host_id=1),
            make_asks((0, 5, 1), num_gpus=8),
        ),
        "*",
        [(timestamp_at(0), 3, 5, 0.4, 0.36)],
    ),
    "market_depth": (
        history(
            make_asks((0, 1, 0.5), (0, 2, 0.25), (0, 3, None)),
            make_asks((0, 1, 1.0), num_gpus=2),
        ),
        "price_level, price_per_gpu, n_offers, cum_offers",
        [(1, 0.25, 1, 1), (2, 0.5, 2, 3)],
    ),
    # Price ratios of 4 and 1 give a link of 2. Relisted offers and zero prices are not matched.
    "chained_price_index": (
        history(
            make_asks((0, 1, 1), (0, 2, 1), (0, 3, 1), (5, 1, 4), (5, 2, 1)),
            make_asks((10, 3, 9), (10, 2, 0), (500, 3, 4.5)),
        ),
        "ts, n_matched, link, price_index",
        [
            (timestamp_at(0), 0, 1, 100),
            (timestamp_at(5), 2, 2, 200),
            (timestamp_at(10), 0, 1, 200),
            (timestamp_at(500), 1, 0.5, 100),
        ],
    ),
    "supply_flows": (
        history(make_asks((0, 1, 1), (0, 2, 1), (5, 2, 1), (5, 3, 1), (90, 1, 1))),
        "ts, n_listings, n_new, n_returned, n_left",
        [
            (timestamp_at(0), 2, 2, 0, 0),
            (timestamp_at(5), 2, 1, 0, 1),
            (timestamp_at(90), 1, 0, 1, 2),
        ],
    ),
    # Machines 3 and 4 are still listed at the end (right-censored): at risk, but with no exit event.
    "time_on_market_survival": (
        history(
            make_asks(
                (0, 1, 0.1),
                (0, 2, 0.1),
                (5, 2, 0.9),
                (10, 3, 0.1),
                (0, 5, 0.4),
                (0, 6, None),
            ),
            make_asks((0, 4, 0.1), (5, 4, 0.1), (10, 4, 0.1)),
        ),
        "*",
        [("cheap", 1, 4, 1, 0.75), ("cheap", 2, 2, 1, 0.375), ("cheap", 3, 1, 0, 0.375)]
        + [("mid", 1, 1, 1, 0.0)],
    ),
    "daily_market_rollup": (
        history(
            make_asks((0, 1, 0.2), (0, None, 0.4)), make_asks((0, 1, 1.8), num_gpus=2)
        ),
        "day, country, num_gpus, n_rows, n_machines, median_price_per_gpu",
        [
            (day, country, *values)
            for day in (DAY, None)
            for country in ("unknown", None)
            for values in [(1, 2, 1, 0.3), (2, 1, 1, 0.9), (None, 3, 1, 0.4)]
        ],
    ),
    # The single-GPU base price is zero for machine 3 and missing for machine 4.
    "bulk_discount_within_machine": (
        history(
            make_asks((0, 1, 0.5), (0, 2, 0.5), (0, 3, 0.0)),
            make_asks((0, 1, 0.8), (0, 2, 1.0), (0, 3, 1.0), (0, 4, 0.1), num_gpus=2),
        ),
        "*",
        [("ask", 2, 2, 2, 1, -10.0)],
    ),
    "machine_spec_changes": (
        history(
            make_asks((0, 1, 1), host_id=1, geolocation="Oslo, NO"),
            make_asks((5, 1, 1), cpu_ram=64000),
            make_asks(
                (10, 1, 1), host_id=1, geolocation="Oslo, no", cpu_ram=12_800_000_000
            ),
        ),
        "ts, attribute, old_value, new_value",
        [(timestamp_at(10), "geolocation", "Oslo, NO", "Oslo, no")]
        + [(timestamp_at(10), "cpu_ram", "64000", "12800000000")],
    ),
    "feed_health": (
        {
            "api_responses": [
                *[make_response(1, "ask", 0, [{}, {}])] * 2,
                make_response(2, "bid", 0.99, "{}"),
                make_response(3, "ask", 5, [{}]),
                make_response(4, "ask", 10, [{}]),
                make_response(5, "bid", 10, [{}], "status 502"),
            ]
        },
        "*",
        [
            (timestamp_at(0), 2, 0, 0, True),
            (timestamp_at(5), 1, 0, 0, False),
            (timestamp_at(10), 1, 0, 1, False),
        ],
    ),
    # Machine 1's second ID arrives in the same minute as its first, and machine 3 has a null ID.
    "id_stability": (
        history(
            make_asks((0, 1, 1), (0, 2, 1), id=7),
            make_asks((0.5, 1, 1), (5, 2, 1), id=8),
            make_asks((5, 1, 1), (5, 3, 1)),
        ),
        "*",
        [("ask", 3, 1, 1)],
    ),
    "segment_by_location": (
        history(
            make_asks((0, 1, 0.2), (0, None, 0.4), geolocation="Hall 3, Bavaria, DE "),
            make_asks((5, 1, None), geolocation="de"),
            make_asks((0, 2, 0.7), geolocation="Somewhere, "),
        ),
        "country, n_rows, n_machines, median_price",
        [("DE", 2, 1, 0.3), ("de", 1, 1, None), ("unknown", 1, 1, 0.7)],
    ),
    "segment_by_reliability": (
        history(
            *[
                make_asks((0, n, n), reliability2=score)
                for n, score in enumerate([None, 0.8999, 0.9, 0.9499, 0.95, 0.99])
            ]
        ),
        "tier, n_rows, median_price",
        [
            ("unknown", 1, 0),
            ("low", 1, 1),
            ("fair", 2, 2.5),
            ("good", 1, 4),
            ("top", 1, 5),
        ],
    ),
    # Renters bidding at least 20 cents start on machine 1, which wins the tie-break. Below 40 cents
    # they are outbid and, if they can afford it, move to machine 2, which is then delisted.
    "spot_bid_backtest": (
        history(
            make_bids(
                (0, 1, 0.2),
                (0, 2, 0.2),
                (5, 1, 0.4),
                (5, 2, 0.3),
                (90, 1, 0.6),
                (90, 3, 0.0),
            ),
            make_asks((0, 7, 1.0), (0, 8, 0.0), (5, 7, 2.0)),
        ),
        "max_bid_cents, n_snapshots, n_served, n_outbid, n_vanished, mean_paid, mean_on_demand",
        [(cents, 3, 0, 0, 0, None, None) for cents in (10, 15)]
        + [(cents, 3, 1, 1, 0, 0.2, 1.0) for cents in (20, 25)]
        + [(cents, 3, 2, 1, 1, 0.25, 1.5) for cents in (30, 35)]
        + [(cents, 3, 2, 1, 0, 0.3, 1.5) for cents in range(40, 60, 5)]
        + [(cents, 3, 3, 0, 0, 0.4, 1.5) for cents in range(60, 101, 5)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_results(spark, side_by_side, tmp_path, name):
    def check_query(name: str) -> None:
        tables, columns, expected = CASES[name]
        (tmp_path / name).mkdir()
        result_df = get_query_catalogue()[name](
            spark, write_tables(tmp_path / name, **tables)
        )
        assert_same_rows(result_df.select(columns.split(", ")), expected)

    side_by_side(check_query)
