"""Compare the bid backtest with a brute-force replay of every offer in every snapshot."""

from __future__ import annotations

from collections import Counter, defaultdict
from statistics import mean

from offerlens.operators.backtest import MAX_BIDS_CENTS
from offerlens.plans import tracking
from offerlens.plans.inputs import HISTORY_CTE
from tests.compare import assert_same_rows, run_sql


def run_reference_backtest(
    prices: dict, snapshots: list, num_gpus: int, max_bid_cents: int
) -> list[tuple]:
    counts = Counter()
    paid_prices = defaultdict(list)
    on_demand_prices = defaultdict(list)
    current_machine = None
    for ts in snapshots:
        day, bids, asks = (
            ts.date(),
            prices["bid", ts, num_gpus],
            prices["ask", ts, num_gpus],
        )
        affordable = {
            machine: p
            for machine, p in bids.items()
            if p / num_gpus <= max_bid_cents / 100
        }
        if current_machine is not None and current_machine not in affordable:
            counts[day, "outbid" if current_machine in bids else "vanished"] += 1
        if current_machine not in affordable:
            current_machine = min(sorted(affordable), key=affordable.get, default=None)
        if current_machine is not None:
            paid_prices[day].append(bids[current_machine])
            on_demand_prices[day] += sorted(asks.values())[:1]
    return [
        (
            num_gpus,
            max_bid_cents,
            day,
            n_snapshots,
            len(paid_prices[day]),
            counts[day, "outbid"],
            counts[day, "vanished"],
        )
        + tuple(
            mean(values[day]) if values[day] else None
            for values in (paid_prices, on_demand_prices)
        )
        for day, n_snapshots in Counter(ts.date() for ts in snapshots).items()
    ]


def test_backtest_matches_reference_implementation(spark, odd_dir):
    rows = run_sql(f"{HISTORY_CTE} FROM tracked", odd_dir).to_pylist()
    prices = defaultdict(dict)
    for row in rows:
        if (row["dph_total"] or 0) > 0:
            prices[row["side"], row["ts"], row["num_gpus"]][row["machine_id"]] = row[
                "dph_total"
            ]
    bids = [row for row in rows if row["side"] == "bid"]
    expected = [
        daily_result
        for num_gpus in {row["num_gpus"] for row in bids}
        for max_bid_cents in MAX_BIDS_CENTS
        for daily_result in run_reference_backtest(
            prices, sorted({row["ts"] for row in bids}), num_gpus, max_bid_cents
        )
    ]
    assert_same_rows(tracking.spot_bid_backtest(spark, odd_dir), expected)
