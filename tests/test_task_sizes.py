"""Tests that large inputs are repartitioned before being buffered, without redundant shuffles."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from offerlens.jobs import publish
from offerlens.jobs.compaction import compact_offers
from offerlens.jobs.history import CleanHistory
from offerlens.operators.cleaning import clean_offers, with_day
from offerlens.operators.matching import match_by_offer_id
from offerlens.plans import (
    collection,
    files,
    inputs,
    live,
    premiums,
    preparation,
    tracking,
)
from offerlens.primitives import dealing, joins
from offerlens.sources.stored_table import StoredTable
from offerlens.streaming.collector import COLLECTED_OFFERS_SCHEMA, PARTITION_COLUMNS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    list_data_files,
)
from tests.markets import make_offer, make_offers_df

pytestmark = pytest.mark.usefixtures("small_tasks")


def assert_repartitioned_before_sort_or_agg(plan: str) -> None:
    """Assert that the 2,100 input rows go to at least 21 tasks before any sort or aggregate."""
    first_stage = plan.rpartition("Exchange")[2]
    assert not re.search("Sort|Aggregate", first_stage)
    assert int(re.search(r"(\d+)\), REPARTITION_BY_NUM", first_stage)[1]) >= 21


def assert_join_reuses_partitioning(plan: str, n_rows: int) -> None:
    """Assert that both join sides have enough partitions for ``n_rows`` and are not reshuffled."""
    assert "SortMergeJoin" in plan and "ENSURE_REQUIREMENTS" not in plan
    n_tasks = re.search(
        r"(\d+)\), REPARTITION_BY_NUM", plan.partition("SortMergeJoin")[2]
    )[1]
    assert int(n_tasks) * dealing.ROWS_PER_TASK >= n_rows


@pytest.mark.parametrize(("rows_per_file", "n_files"), [(1000, 1), (200, 3)])
def test_compaction_shuffles_only_days_with_multiple_output_files(
    spark, tmp_path, busy_dir, written_plans, rows_per_file, n_files
):
    table = StoredTable(
        spark, f"{tmp_path}/offers", COLLECTED_OFFERS_SCHEMA, PARTITION_COLUMNS
    )
    offers = with_day(inputs.offers(spark, busy_dir)).withColumn(
        "batch", col("seq") % 5
    )
    table.append(offers)
    written_plans.clear()
    report = compact_offers(spark, str(tmp_path), rows_per_file=rows_per_file)
    assert {"Exchange" in plan for plan in written_plans} == {False, n_files > 1}
    assert_same_rows(
        report.drop("side", "day"), [(True, 5, n_files), (False, 5, 5)] * 2
    )
    assert_same_rows(
        table.read().drop("batch"), offers.select(*table.columns).drop("batch")
    )


def test_clean_table_is_ranked_in_bounded_tasks(spark, busy_dir, written_plans):
    result = preparation.clean_offers(spark, busy_dir)
    assert_matches_sql(result, preparation.CLEAN_OFFERS_SQL, busy_dir)
    assert_repartitioned_before_sort_or_agg(written_plans[0])


@pytest.mark.parametrize("whole_rows", [False, True])
def test_hot_listing_key_is_partially_deduplicated_before_shuffle(spark, whole_rows):
    rows = [make_offer("ask", 0, n if n % 2 else None, n / 100) for n in range(600)]
    result = clean_offers(make_offers_df(spark, rows), whole_rows=whole_rows)
    expected = [(None, 0.0), *((n, n / 100) for n in range(1, 600, 2))]
    assert_same_rows(result.select("machine_id", "dph_total"), expected)
    assert re.search(
        "partial_min|1, Partial", get_physical_plan(result).rpartition("Exchange")[2]
    )


def test_large_micro_batch_is_ranked_in_bounded_tasks(spark, busy_dir, written_plans):
    result = live.stream_clean_offers(spark, busy_dir)
    assert_matches_sql(result, live.STREAM_CLEAN_OFFERS_SQL, busy_dir)
    assert_repartitioned_before_sort_or_agg(written_plans[0])


@pytest.mark.parametrize("store", [CleanHistory.merge_offers, CleanHistory.rebuild])
def test_history_is_ranked_and_written_with_one_shuffle(
    spark, tmp_path, busy_dir, written_plans, store
):
    history = CleanHistory(spark, str(tmp_path))
    offers = inputs.offers(spark, busy_dir)
    store(history, offers)
    (plan,) = written_plans
    assert plan.count("Exchange") == 1
    row_counts = [pq.read_metadata(path).num_rows for path in list_data_files(tmp_path)]
    assert max(row_counts) < 2 * dealing.ROWS_PER_TASK
    expected = clean_offers(offers)
    assert_same_rows(history.read().select(*expected.columns), expected)


def test_merge_ranks_history_and_files_in_bounded_tasks(spark, busy_dir, written_plans):
    result = files.merge_files_into_history(spark, busy_dir)
    assert_matches_sql(result, files.MERGE_FILES_INTO_HISTORY_SQL, busy_dir)
    history_plan, files_plan = written_plans
    assert_repartitioned_before_sort_or_agg(history_plan)
    assert "REPARTITION_BY_NUM" in files_plan and "1, Partial" not in files_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_repartitioned_join_matches_null_and_duplicate_keys(spark, how):
    left = spark.range(90).selectExpr(
        "id AS l", "nullif(id % 7, 1) AS a", "nullif(id % 3, 1) AS b"
    )
    right = spark.range(40).selectExpr(
        "nullif(id % 2, 1) AS b", "nullif(id % 5, 1) AS a", "id"
    )
    result = joins.repartitioned_join(left, right, ["a", "b"], 130, how)
    expected = joins.null_safe_join(left, right, ["a", "b"], how)
    assert result.dtypes == expected.dtypes
    assert_same_rows(result, expected)


def test_upsert_joins_existing_rows_in_bounded_tasks(
    spark, tmp_path, configure, written_plans
):
    def make_df(n_rows: int, value: str):
        return spark.range(n_rows).selectExpr(
            "id % 2 AS part", "nullif(id, 4) AS k", f"{value} v"
        )

    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 200)
    table = StoredTable(spark, str(tmp_path), "part bigint, k bigint, v int", ["part"])
    table.append(make_df(1000, "0"))
    updates = make_df(1500, "int(id % 4 = 0)")
    table.upsert(updates, ["part", "k"])
    _, append_plan, rewrite_plan, _ = written_plans
    assert_join_reuses_partitioning(append_plan, 2500)
    assert_join_reuses_partitioning(rewrite_plan, 2500)
    assert_same_rows(table.read(), updates)


def test_export_deduplicates_and_sorts_with_one_shuffle(
    spark, tmp_path, busy_dir, written_plans
):
    offers = inputs.offers(spark, busy_dir)
    manifest = publish.export_history_csv(offers, str(tmp_path))
    assert_matches_sql(manifest, collection.EXPORT_HISTORY_CSV_SQL, busy_dir)
    (plan,) = written_plans
    assert plan.count("Exchange") == 1
    assert_repartitioned_before_sort_or_agg(plan)

    paths = sorted(list_data_files(tmp_path / "side=ask" / "day=2024-01-01"))
    ids = [
        int(line.split(",")[1])
        for path in paths
        for line in path.read_text().splitlines()[1:]
    ]
    day_df = (
        with_day(offers).filter("side = 'ask' AND day = DATE '2024-01-01'").distinct()
    )
    assert len(paths) > 1 and ids == [row.id for row in day_df.orderBy("seq").collect()]


def test_match_by_offer_id_cleans_in_bounded_tasks(spark, busy_dir):
    result = premiums.match_by_offer_id(spark, busy_dir)
    *plans_above_scans, _ = get_physical_plan(result).split("FileScan")
    assert len(plans_above_scans) == 2
    for plan in plans_above_scans:
        assert_repartitioned_before_sort_or_agg(plan)
    assert assert_matches_sql(result, premiums.MATCH_BY_OFFER_ID_SQL, busy_dir) > 0


def test_match_by_offer_id_counts_and_joins_in_bounded_tasks(
    spark, busy_dir, configure, monkeypatch
):
    def checkpoint_spy(df):
        count_plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    count_plans = []
    original_checkpoint = joins.checkpoint
    monkeypatch.setattr(joins, "checkpoint", checkpoint_spy)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    result = premiums.match_by_offer_id(spark, busy_dir)
    assert "ENSURE_REQUIREMENTS" not in count_plans[0]
    assert_join_reuses_partitioning(get_physical_plan(result), 2000)
    assert assert_matches_sql(result, premiums.MATCH_BY_OFFER_ID_SQL, busy_dir) > 0


def test_join_key_skewed_on_one_side_produces_all_pairs(spark):
    asks = [
        make_offer("ask", minute, n, 0.5, id=None)
        for minute in (0, 5)
        for n in range(600)
    ]
    bids = [make_offer("bid", 5, n, 0.2, id=None) for n in range(2)]
    matched = match_by_offer_id(clean_offers(make_offers_df(spark, asks + bids)))
    expected = [(ask, bid) for ask in range(600) for bid in range(2)]
    assert_same_rows(matched.select("machine_id_ondemand", "machine_id_spot"), expected)


def test_candles_are_cleaned_in_bounded_tasks(spark, busy_dir):
    result = tracking.hourly_price_candles(spark, busy_dir)
    assert_repartitioned_before_sort_or_agg(get_physical_plan(result))
    assert assert_matches_sql(result, tracking.HOURLY_PRICE_CANDLES_SQL, busy_dir) > 0
