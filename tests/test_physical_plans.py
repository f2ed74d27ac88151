"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from offerlens.jobs.history import CleanHistory
from offerlens.operators import changes, pricing, search, segments, shortlist, spreads
from offerlens.operators.cleaning import clean_offers
from offerlens.operators.matching import match_by_offer_id, matched_pairs
from offerlens.plans import get_query_catalogue, inputs
from offerlens.primitives import quantiles
from tests.compare import get_physical_plan
from tests.markets import make_offer, make_offers_df

N_ROWS = 120_000


def get_executed_plan(spark, query_name: str, data_dir: str) -> str:
    result = get_query_catalogue()[query_name](spark, data_dir)
    result.collect()
    return get_physical_plan(result)


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)


def test_spread_percentiles_prunes_columns_and_pushes_down_gpu_filter(
    spark, sample_dir
):
    plan = get_executed_plan(spark, "spread_percentiles", sample_dir)
    (columns,) = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert len(columns.split(",")) == 6
    assert "EqualTo(num_gpus,1)" in plan


def test_filters_after_cleaning_are_pushed_down(spark, sample_dir):
    plan = get_executed_plan(spark, "spot_price_spikes", sample_dir)
    assert "EqualTo(side,bid)" in plan and "IsNotNull(machine_id)" in plan


def test_search_pushes_down_filters_and_limits_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(spark, "search_offers", sample_dir)
    assert (
        "GreaterThanOrEqual(reliability2,0.9)" in plan
        and "EqualTo(gpu_name,RTX 5090)" in plan
    )
    plan = get_executed_plan(spark, "cheapest_offers", sample_dir)
    assert "row_number(), 512, Partial" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "name",
    [
        "price_percentiles",
        "market_depth",
        "config_comparison",
        "config_box_stats",
        "spread_summary",
        "segment_by_location",
        "spot_floor_gap",
        "best_value_offers",
        "supply_flows",
    ],
)
def test_branches_share_one_scan(spark, sample_dir, name):
    assert get_executed_plan(spark, name, sample_dir).count("FileScan") == 1


def test_all_subtotals_share_one_scan(spark, sample_dir):
    rollup = segments.daily_market_rollup(inputs.load_clean_offers(spark, sample_dir))
    rollup.collect()
    assert get_physical_plan(rollup).count("FileScan") == 1


def test_day_filter_prunes_history_partitions(spark, tmp_path):
    history = CleanHistory(spark, str(tmp_path))
    history.rebuild(make_offers_df(spark, [make_offer("ask", 0, 1, 0.5)]))
    plan = get_physical_plan(history.read().filter("day = DATE '2024-01-02'"))
    assert re.search(r"PartitionFilters: \[[^\]]*2024-01-02", plan)


def measure_shuffle_skew(df) -> float:
    """Run ``df`` and return its largest shuffle partition as a fraction of its largest shuffle."""
    df.collect()
    shuffle_sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "ShuffleQueryStage":
            shuffle_sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
    return max(map(max, shuffle_sizes)) / max(map(sum, shuffle_sizes))


@pytest.fixture(scope="module")
def skewed(spark):
    """Return offers with distinct prices, a third in one poll and a third on one machine."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id AS seq",
        "id",
        "if(id % 2 = 0, 'ask', 'bid') AS side",
        "timestamp_seconds(if(id % 3 = 0, 0, 300 * (id div 600))) AS timestamp",
        "CASE id % 3 WHEN 0 THEN id div 6 WHEN 1 THEN -1 ELSE id div 6 % 100 END AS machine_id",
        "1 AS num_gpus",
        "exp(randn(1) / 2) AS dph_total",
        "rand(2) AS reliability2",
        "rand(3) AS inet_down",
        "100D AS total_flops",
        "'Quebec, CA' AS geolocation",
    )


ANALYSES = {
    "price_percentiles": lambda df: pricing.price_percentiles(clean_offers(df)),
    "percentile_ladder": lambda df: pricing.percentile_ladder(clean_offers(df)),
    "market_depth": lambda df: pricing.market_depth(clean_offers(df)).agg(
        F.max("cum_offers")
    ),
    "spread_bands": lambda df: spreads.spread_bands(matched_pairs(clean_offers(df))),
    "segment_by_location": lambda df: segments.segment_by_location(clean_offers(df)),
    "price_movers": lambda df: changes.price_movers(clean_offers(df)),
    "best_value_offers": lambda df: shortlist.best_value_offers(clean_offers(df)),
    "cheapest_offers": lambda df: search.cheapest_offers(df).agg(F.max("rank")),
    "match_by_a_shared_id": lambda df: match_by_offer_id(
        clean_offers(df.filter("seq < 18000").withColumn("id", lit(7)))
    ).agg(F.max("dph_total_spot"), F.max("dph_total_ondemand")),
    "crowded_percentiles": lambda df: quantiles.percentiles(
        df, ["side"], 0.5 + col("reliability2") / 1000, {"median": 50}, unrounded=True
    ),
}


@pytest.mark.parametrize("name", ANALYSES)
def test_hot_keys_do_not_skew_shuffle_partitions(configure, monkeypatch, skewed, name):
    monkeypatch.setattr(quantiles, "MAX_BAND_VALUES", 1000)
    configure("spark.sql.shuffle.partitions", 64)
    assert measure_shuffle_skew(ANALYSES[name](skewed)) < 0.1


def test_skew_metric_detects_hot_key(configure, skewed):
    configure("spark.sql.shuffle.partitions", 64)
    assert measure_shuffle_skew(skewed.repartition("timestamp").select("seq")) > 0.25
