"""Test models using dense reference solutions, held-out accuracy and synthetic ground truth."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from offerlens.models import (
    absences,
    delisting,
    fair_price,
    forecast,
    hardware,
    negative_spread,
    price_index,
    shifts,
)
from offerlens.models.negative_spread import predict_negative_spread_probability
from offerlens.models.price_index import mix_adjusted_price_index
from offerlens.operators.cleaning import clean_offers
from offerlens.operators.matching import matched_pairs
from offerlens.plans import estimates
from offerlens.plans.inputs import HISTORY_CTE
from tests.compare import assert_same_rows, run_sql
from tests.markets import timestamp_at, make_offer, make_offers_df


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(f"{HISTORY_CTE} {sql}", data_dir).to_pandas()


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def get_latest_asks(data_dir: str, *positive_columns: str) -> pd.DataFrame:
    return select(
        f"""FROM history WHERE side = 'ask' AND num_gpus = 1 AND machine_id IS NOT NULL
            AND {" AND ".join(f"{name} > 0" for name in positive_columns)}
        QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC, seq) = 1
        ORDER BY machine_id""",
        data_dir,
    )


def log_transform(pdf: pd.DataFrame, columns) -> np.ndarray:
    return np.log(pdf[list(columns)].to_numpy(float))


def make_machine_offer(machine_id: int, spec_value: float, price: float = 0.5) -> dict:
    specs = dict.fromkeys(
        ("cpu_cores", "disk_bw", "inet_down", "pcie_bw", "pci_gen"), spec_value
    )
    return make_offer(
        "ask", 0, machine_id, price, cpu_ram=1000, reliability2=0.9, **specs
    )


def test_comparable_machines_match_exact_nearest_neighbours(spark, data_dir):
    machines_pdf = get_latest_asks(
        data_dir, "dph_total", *hardware.PROFILE_COLUMNS
    ).set_index("machine_id")
    features = log_transform(machines_pdf, hardware.PROFILE_COLUMNS)
    distances = np.linalg.norm(features[:, None] - features, axis=2)

    result_pdf = to_sorted_pandas(
        estimates.comparable_machines(spark, data_dir), "machine_id", "rank"
    )
    machine_idx, peer_idx = (
        machines_pdf.index.get_indexer(result_pdf[name])
        for name in ("machine_id", "peer_id")
    )
    assert (machine_idx != peer_idx).all()
    np.testing.assert_allclose(
        result_pdf.distance, np.sort(distances)[:, 1:6].ravel(), atol=1e-9
    )
    np.testing.assert_allclose(
        result_pdf.distance, distances[machine_idx, peer_idx], atol=1e-9
    )
    np.testing.assert_array_equal(
        result_pdf.peer_price, machines_pdf.dph_total.to_numpy()[peer_idx]
    )


def test_hardware_clusters_converge_with_low_inertia(spark, data_dir):
    features = log_transform(
        get_latest_asks(data_dir, *hardware.PROFILE_COLUMNS), hardware.PROFILE_COLUMNS
    )
    result_pdf = to_sorted_pandas(
        estimates.hardware_clusters(spark, data_dir), "machine_id"
    )
    assert set(result_pdf.cluster) == set(range(6))
    centroids = pd.DataFrame(features).groupby(result_pdf.cluster).mean().to_numpy()
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    np.testing.assert_allclose(result_pdf.distance, distances.min(axis=1), atol=1e-9)
    assert (result_pdf.distance**2).sum() <= 0.55 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "sizes", [[2.0], [2.0, 3.0], [1.0, 1.001, 1.002, 1.003, 50.0, 1e9]]
)
def test_cluster_count_matches_distinct_hardware_profiles(spark, sizes):
    rows = [
        make_machine_offer(n, size) for n, size in enumerate(sizes + sizes[:1] * 50)
    ]
    clusters_df = hardware.hardware_clusters(make_offers_df(spark, rows))
    assert_same_rows(
        clusters_df.select("cluster").distinct(), [(n,) for n in range(len(sizes))]
    )


def test_price_regression_matches_least_squares(spark, data_dir):
    asks_pdf = get_latest_asks(
        data_dir, "dph_total", *hardware.LOG_FEATURES, *hardware.LINEAR_FEATURES
    )
    terms = np.c_[
        log_transform(asks_pdf, hardware.LOG_FEATURES),
        asks_pdf[[*hardware.LINEAR_FEATURES]],
    ]
    design = np.c_[np.ones(len(asks_pdf)), terms]
    weights = np.linalg.lstsq(design, np.log(asks_pdf.dph_total))[0].tolist()
    terms = [
        "intercept",
        "ln_cpu_cores",
        "ln_cpu_ram",
        "ln_inet_down",
        "pci_gen",
        "reliability2",
    ]
    expected = [(term, weight, len(asks_pdf)) for term, weight in zip(terms, weights)]
    assert_same_rows(estimates.hardware_price_regression(spark, data_dir), expected)


def test_price_regression_fits_underdetermined_system_exactly(spark):
    offers_df = make_offers_df(
        spark, [make_machine_offer(1, 2.0, 0.3), make_machine_offer(2, 4.0, 0.8)]
    )
    weights = (
        hardware.hardware_price_regression(offers_df)
        .toArrow()["coefficient"]
        .to_numpy()
    )
    for size, price in [(2.0, 0.3), (4.0, 0.8)]:
        terms = [1, math.log(size), math.log(1000), math.log(size), size, 0.9]
        assert math.exp(weights @ terms) == pytest.approx(price)


def test_price_regression_with_constant_features_fits_only_intercept(spark):
    prices = np.random.default_rng(1).lognormal(size=777)
    offers_df = make_offers_df(
        spark, [make_machine_offer(n, 3.7, price) for n, price in enumerate(prices)]
    )
    weights_df = hardware.hardware_price_regression(
        offers_df.repartition(13, "machine_id")
    )
    assert_same_rows(
        weights_df.select("coefficient"), [(np.log(prices).mean(),)] + [(0.0,)] * 5
    )


def test_fair_prices_outperform_median_baseline(spark, sample_dir):
    result_pdf = to_sorted_pandas(
        estimates.fair_price_model(spark, sample_dir), "machine_id"
    )
    np.testing.assert_array_equal(
        result_pdf.dph_total, get_latest_asks(sample_dir, "dph_total").dph_total
    )
    error = np.log(result_pdf.dph_total / result_pdf.fair_price).abs().mean()
    assert (
        error
        <= 0.85
        * np.log(result_pdf.dph_total / result_pdf.dph_total.median()).abs().mean()
    )


def test_fair_prices_are_out_of_fold_and_handle_missing_features(spark):
    def predict_fold_prices(price_in_fold: float):
        rows = [
            make_machine_offer(n, 1.0 + n, 0.1 + n / 50 if n % 5 else price_in_fold)
            for n in range(20)
        ]
        offers_df = make_offers_df(
            spark, [*rows, make_offer("ask", 0, -5, price_in_fold, cpu_cores=0.0)]
        )
        return to_sorted_pandas(
            fair_price.fair_prices(offers_df).where("machine_id % 5 = 0"), "machine_id"
        )

    baseline_pdf = predict_fold_prices(0.3)
    outlier_pdf = predict_fold_prices(900.0)
    assert len(baseline_pdf) == 5 and baseline_pdf.fair_price.between(0.05, 1).all()
    np.testing.assert_allclose(baseline_pdf.fair_price, outlier_pdf.fair_price)


def test_mix_adjusted_index_matches_dense_solution(spark, data_dir):
    expected = []
    for side, side_pdf in select("FROM tracked WHERE dph_total > 0", data_dir).groupby(
        "side"
    ):
        hour_dummies = pd.get_dummies(side_pdf.hour_start, dtype=float)
        listing_dummies = pd.get_dummies(
            side_pdf.machine_id * 10 + side_pdf.num_gpus, dtype=float
        )
        design = np.c_[hour_dummies, listing_dummies]
        penalty = np.diag(
            [1.0] * hour_dummies.shape[1] + [0.0] * listing_dummies.shape[1]
        )
        log_prices = np.log(side_pdf.price_per_gpu)
        effects = np.linalg.solve(design.T @ design + penalty, design.T @ log_prices)
        expected += [
            (
                side,
                hour.to_pydatetime(),
                int(hour_dummies[hour].sum()),
                100 * math.exp(effect),
            )
            for hour, effect in zip(hour_dummies, effects)
        ]
    assert_same_rows(estimates.mix_adjusted_price_index(spark, data_dir), expected)


def test_price_index_is_invariant_to_listing_mix(spark):
    rows = [
        make_offer("ask", 60 * hour, n, 0.1 * n)
        for n in range(1, 6)
        for hour in (n, n + 1)
    ]
    index_df = mix_adjusted_price_index(clean_offers(make_offers_df(spark, rows)))
    assert_same_rows(index_df.select("price_index"), [(100.0,)] * 6)


def test_negative_spread_model_matches_newtons_method(spark, data_dir):
    pairs_pdf = select(
        """FROM pairs WHERE num_gpus = 1 AND machine_id IS NOT NULL AND spread IS NOT NULL
            AND cpu_cores > 0 AND cpu_ram > 0 AND inet_down > 0""",
        data_dir,
    )
    design = np.c_[
        np.ones(len(pairs_pdf)),
        log_transform(pairs_pdf, ["cpu_cores", "cpu_ram", "inet_down"]),
    ]
    label = pairs_pdf.spread < 0
    penalty = np.diag([0.0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probability * (1 - probability)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probability - label) + penalty @ weights
        )
    by_machine = pairs_pdf.assign(label=label, chance=probability).groupby("machine_id")
    expected = [
        (m, len(g), int(g.label.sum()), float(g.chance.mean())) for m, g in by_machine
    ]
    assert_same_rows(estimates.negative_spread_model(spark, data_dir), expected)


@pytest.mark.parametrize(("bid", "label"), [(0.1, 0), (0.9, 1)])
def test_probability_equals_label_for_single_class_input(spark, bid, label):
    offers_df = make_offers_df(
        spark, [make_machine_offer(1, 2.0), make_offer("bid", 0, 1, bid)]
    )
    probabilities_df = predict_negative_spread_probability(
        matched_pairs(clean_offers(offers_df))
    )
    assert_same_rows(probabilities_df, [(1, 1, label, float(label))])


def test_delisting_risk_scores_holdout_rows(spark, data_dir, sample_dir):
    expected_pdf = select(
        """, asks AS (
            SELECT ts, machine_id, dense_rank() OVER (ORDER BY ts) AS k,
                count(DISTINCT ts) OVER () AS n
            FROM tracked WHERE side = 'ask' AND num_gpus = 1
        )
        SELECT a.ts, a.machine_id, b.k IS NULL AS gone
        FROM asks a LEFT JOIN asks b ON b.machine_id = a.machine_id AND b.k = a.k + 1
        WHERE a.k > a.n * 4 // 5 AND a.k < a.n ORDER BY ALL""",
        data_dir,
    )
    result_pdf = to_sorted_pandas(
        estimates.delisting_risk_model(spark, data_dir), "ts", "machine_id"
    )
    pd.testing.assert_frame_equal(
        result_pdf[["machine_id", "gone"]], expected_pdf[["machine_id", "gone"]]
    )
    assert result_pdf.risk.between(0, 1).all()
    if data_dir == sample_dir:
        delisted_risk = result_pdf.risk[result_pdf.gone].to_numpy()
        listed_risk = result_pdf.risk[~result_pdf.gone].to_numpy()
        assert (delisted_risk[:, None] > listed_risk).mean() >= 0.58


def test_forecast_scores_holdout_rows(spark, data_dir, sample_dir):
    expected_pdf = select(
        """, hours AS (
            SELECT machine_id, hour_start, avg(dph_total) AS actual,
                dense_rank() OVER (ORDER BY hour_start) AS k,
                count(DISTINCT hour_start) OVER () AS n
            FROM tracked WHERE side = 'bid' AND num_gpus = 1 AND dph_total > 0
            GROUP BY machine_id, hour_start
        )
        SELECT a.machine_id, a.hour_start, b.actual AS previous, a.actual FROM hours a JOIN hours b
            ON b.machine_id = a.machine_id AND b.hour_start = a.hour_start - INTERVAL 1 HOUR
        WHERE a.k > a.n * 4 // 5 ORDER BY ALL""",
        data_dir,
    )
    result_pdf = to_sorted_pandas(
        estimates.spot_price_forecast(spark, data_dir), "machine_id", "hour_start"
    )
    columns = ["machine_id", "previous", "actual"]
    pd.testing.assert_frame_equal(result_pdf[columns], expected_pdf[columns])
    assert (result_pdf.forecast > 0).all()
    if data_dir == sample_dir:
        errors = (
            result_pdf[["forecast", "previous"]]
            .sub(result_pdf.actual, axis=0)
            .abs()
            .mean()
        )
        assert errors.forecast <= 0.97 * errors.previous


def test_predictions_do_not_leak_future_data(spark):
    def make_market_df(side: str, shock_factor: float):
        rng = random.Random(6)
        rows = [
            make_offer(
                side,
                30 * step,
                n,
                rng.uniform(0.2, 0.6) * (shock_factor if step >= 58 else 1),
            )
            for step in range(60)
            for n in range(8)
            if rng.random() < 0.8
        ]
        return clean_offers(make_offers_df(spark, rows))

    baseline_df, shocked_df = (
        forecast.spot_price_forecast(make_market_df("bid", f)).drop("actual")
        for f in (1, 9)
    )
    assert_same_rows(baseline_df, shocked_df)
    before_shock = f"ts < '{timestamp_at(30 * 58)}Z'"
    risk_dfs = (
        delisting.delisting_risk(make_market_df("ask", factor)) for factor in (1, 9)
    )
    baseline_df, shocked_df = (risk_df.where(before_shock) for risk_df in risk_dfs)
    assert baseline_df.count() > 0
    assert_same_rows(baseline_df, shocked_df, 1e-6)


def test_detects_level_shifts_and_ignores_seasonality_churn_and_spikes(spark):
    rng = random.Random(7)
    rows = []
    for hour in range(12 * 24):
        seasonality = 1 + 0.2 * math.sin(hour * math.pi / 12)
        # Add ten expensive machines to the asks from hour 100: more supply, but no price change.
        for n in range(30 if hour >= 100 else 20):
            rows.append(
                make_offer(
                    "ask", 60 * hour, n, (1 + n) * seasonality * rng.gauss(1, 0.01)
                )
            )
        # Spot prices spike for 12 hours, then rise permanently by 25% at hour 200.
        level = 1.5 if 60 <= hour < 72 else 1.25 if hour >= 200 else 1
        for n in rng.sample(range(30), 20):
            rows.append(
                make_offer(
                    "bid",
                    60 * hour,
                    n,
                    (1 + n) * seasonality * level * rng.gauss(1, 0.01),
                )
            )

    shifts_df = shifts.detect_shifts(
        shifts.market_levels(clean_offers(make_offers_df(spark, rows)))
    )
    assert_same_rows(
        shifts_df.where("is_shift").select("side", "metric", "hour_start", "shift_pct"),
        [
            ("ask", "supply", timestamp_at(6000), 50.0),
            ("bid", "price", timestamp_at(12000), 25.0),
        ],
        tolerance=0.1,
    )


def test_absence_model_recovers_simulated_causes(spark):
    rng = random.Random(8)
    n_steps, rows, ground_truth = 300, [], {}
    for host_id in range(10):
        outage_steps = range(40 + 20 * host_id, 52 + 20 * host_id)
        for machine_id in range(6 * host_id, 6 * host_id + 6):
            offer_id, rented_until = 1000 * machine_id, 0
            for step in range(n_steps):
                if (
                    rented_until < step < n_steps - 40
                    and step not in outage_steps
                    and rng.random() < 0.015
                ):
                    rented_until = step + rng.randrange(5, 30)
                    offer_id += rng.choice([0, 1])
                cause = (
                    "rental"
                    if step < rented_until
                    else "outage" if step in outage_steps else None
                )
                for side in ("bid", "ask"):
                    is_missed = 0 < step < n_steps - 1 and rng.random() < 0.02
                    ground_truth[machine_id, step] = cause or (
                        "missed" if is_missed else "listed"
                    )
                    if ground_truth[machine_id, step] == "listed":
                        rows.append(
                            make_offer(
                                side,
                                5 * step,
                                machine_id,
                                0.5,
                                id=offer_id,
                                host_id=host_id,
                            )
                        )
    clean_df = clean_offers(make_offers_df(spark, rows))

    result_pdf = to_sorted_pandas(absences.absence_causes(clean_df), "machine_id")
    step = (result_pdf.left_ts.dt.tz_localize(None) - timestamp_at(0)) // pd.Timedelta(
        minutes=5
    )
    true_causes = pd.Series(
        [ground_truth[key] for key in zip(result_pdf.machine_id, step)]
    )
    assert ((result_pdf.cause == true_causes).groupby(true_causes).mean() >= 0.9).all()

    state_counts = pd.Series(ground_truth.values()).value_counts()
    true_utilisation = state_counts.rental / (
        state_counts.rental + state_counts.listed + state_counts.missed
    )
    listings_pdf = to_sorted_pandas(
        absences.listing_utilisation(clean_df), "machine_id"
    )
    assert listings_pdf.utilisation.mean() == pytest.approx(true_utilisation, abs=0.01)
    assert listings_pdf.naive_utilisation.mean() > true_utilisation + 0.03


def test_solvers_raise_on_non_convergence(spark, sample_dir, monkeypatch):
    hourly_stats = pa.table(
        {"side": ["ask"] * 3, "n_rows": [1, 1, 1], "excess": [1.0, 2.0, -3.0]}
    )
    with pytest.raises(ArithmeticError):
        price_index._solve_hour_effects(
            hourly_stats, lambda effects: effects * np.nan, 1e-9
        )
    monkeypatch.setattr(negative_spread, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError):
        estimates.negative_spread_model(spark, sample_dir)
