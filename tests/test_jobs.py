"""Test batch job output, idempotency and recovery from interrupted runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.functions import udf

from offerlens.jobs import loading, publish, report
from offerlens.jobs.history import CleanHistory
from offerlens.jobs.summary import DailySummary
from offerlens.jobs.sync import FileMirror
from offerlens.jobs.timelines import PriceHistory
from offerlens.operators.matching import matched_pairs
from offerlens.operators.search import SearchCriteria
from offerlens.plans import premiums, prices
from offerlens.schema import CSV_HEADER, MARKET_OFFERS_SCHEMA
from offerlens.sources.stored_table import StoredTable
from tests import markets
from tests.compare import assert_matches_sql, assert_same_rows, list_data_files
from tests.faults import stopped_while_writing
from tests.markets import (
    timestamp_at,
    make_csv_lines,
    make_df,
    make_lines_df,
    make_offer,
    make_offers_df,
)

MINUTES_PER_DAY = 24 * 60


def make_daily_csv_lines(
    day: int, *machine_prices: float, side: str = "ask"
) -> list[str]:
    """Return CSV lines for a single poll on `day`, assigning the prices to machines 0, 1, ..."""
    return make_csv_lines(
        [
            make_offer(side, day * MINUTES_PER_DAY, n, price)
            for n, price in enumerate(machine_prices)
        ]
    )


def date(day: int) -> dt.date:
    return timestamp_at(day * MINUTES_PER_DAY).date()


def test_search_and_collect_writes_rounded_offers_partitioned_by_side_and_day(
    spark, tmp_path
):
    rows = [
        make_offer("bid", 0, n, 0.40625 + n, gpu_name="A1", cpu_ghz=1.005)
        for n in range(3)
    ]
    no_filters = dict.fromkeys(vars(SearchCriteria()))
    criteria = SearchCriteria(**no_filters | {"gpu_names": ["A1"], "max_offers": 2})
    for _ in range(2):
        publish.search_and_collect(
            make_df(spark, rows, MARKET_OFFERS_SCHEMA), str(tmp_path), criteria
        )
    stored_df = spark.read.parquet(str(tmp_path / "side=bid" / "day=2024-01-01"))
    assert_same_rows(
        stored_df.select("rank", "dph_total", "cpu_ghz"),
        [(1, 0.4063, 1.0), (2, 1.4063, 1.0)],
    )


def test_export_preserves_arrival_order_overwrites_output_and_matches_manifest(
    spark, tmp_path
):
    rows = [
        make_offer("ask", 9 - n, n, 0.5, geolocation="霧ヶ峰, JP") for n in range(9)
    ]
    offers_df = make_offers_df(spark, rows)
    for _ in range(2):
        manifest_df = publish.export_history_csv(
            offers_df.union(offers_df), str(tmp_path)
        )
    (path,) = list_data_files(tmp_path)
    header, *lines = path.read_bytes().splitlines(keepends=True)
    assert header.decode() == f"{CSV_HEADER}\n"
    assert [int(line.split(b",")[3]) for line in lines] == list(range(9))
    assert_same_rows(manifest_df, [("ask", date(0), 9, sum(map(len, lines)))])


def test_reload_upserts_new_and_previously_truncated_lines(spark, tmp_path):
    output_dir = str(tmp_path)
    asks = make_daily_csv_lines(0, 0.1, 0.2, 0.3)
    bids = make_daily_csv_lines(1, 0.4, 0.5, side="bid")
    # Simulate truncation: both files were copied while their third line was being written.
    truncated_files = {
        "0-asks.csv": [*asks[:2], asks[2][:28]],
        "1-bids.csv": [*bids[:2], bids[2][:9]],
    }
    loaded_df = loading.load_daily_csv(
        make_lines_df(spark, truncated_files), output_dir
    )
    assert_same_rows(loaded_df.select("dph_total"), [(0.1,), (None,), (0.4,)])
    assert_same_rows(
        loading.quarantine_table(spark, output_dir).read().drop("file_day"),
        [("1-bids.csv", 3, bids[2][:9], "bad_timestamp")],
    )

    complete_df = make_lines_df(spark, {"0-asks.csv": asks, "1-bids.csv": bids})
    loading.load_daily_csv(complete_df, output_dir)
    files_before = list_data_files(tmp_path / "offers")
    loaded_df = loading.load_daily_csv(complete_df, output_dir)
    assert list_data_files(tmp_path / "offers") == files_before
    assert_same_rows(
        loaded_df.select("dph_total"), [(0.1,), (0.2,), (0.3,), (0.4,), (0.5,)]
    )
    assert loading.quarantine_table(spark, output_dir).read().isEmpty()


def test_loading_replaced_file_deletes_stale_rows(spark, tmp_path):
    initial_files = {
        "a-asks.csv": make_daily_csv_lines(0, 0.1, 0.2, 0.3),
        "b-asks.csv": make_daily_csv_lines(0, 0.9),
    }
    loading.load_daily_csv(make_lines_df(spark, initial_files), str(tmp_path))
    replacement_df = make_lines_df(spark, {"a-asks.csv": make_daily_csv_lines(1, 0.4)})
    loaded_df = loading.load_daily_csv(replacement_df, str(tmp_path))
    assert_same_rows(
        loaded_df.select("file_path", "day", "dph_total"),
        [("a-asks.csv", date(1), 0.4), ("b-asks.csv", date(0), 0.9)],
    )


def test_interrupted_sync_can_be_retried_and_preserves_other_files(spark, tmp_path):
    current_files, old_files = markets.generate_corrupt_files()
    source_df = make_lines_df(spark, current_files)
    mirror = FileMirror(spark, str(tmp_path))
    mirror.seed(make_lines_df(spark, old_files))
    unchanged_files = list_data_files(tmp_path / "file_day=2024-01-01")

    with stopped_while_writing(mirror.table):
        mirror.sync(source_df)
    mirror.sync(source_df)
    expected = {
        path: lines for path, lines in current_files.items() if path.endswith(".csv")
    }
    expected |= {
        path: lines for path, lines in old_files.items() if not path.endswith(".csv")
    }
    assert_same_rows(mirror.read(), make_lines_df(spark, expected))
    assert unchanged_files and unchanged_files == list_data_files(
        tmp_path / "file_day=2024-01-01"
    )

    files_before = list_data_files(tmp_path)
    assert_same_rows(
        mirror.sync(source_df).select("action").distinct(), [("unchanged",)]
    )
    assert list_data_files(tmp_path) == files_before


def test_merge_files_backfills_history_without_changing_existing_rows(spark, tmp_path):
    history = CleanHistory(spark, str(tmp_path))
    history.rebuild(
        make_offers_df(
            spark,
            [make_offer("ask", 0, 0, 0.9), make_offer("ask", MINUTES_PER_DAY, 0, None)],
        )
    )
    files_before = list_data_files(tmp_path)
    files = {
        "a/1-asks.csv": make_daily_csv_lines(1, 0.1, 0.2, 0.3, 0.4, 0.5),
        "B/1-asks.csv": make_daily_csv_lines(1, 0.6, 0.7),
    }

    with stopped_while_writing(history.table):
        history.merge_files(make_lines_df(spark, files))
    history.merge_files(make_lines_df(spark, files))
    files_after = list_data_files(tmp_path)
    history.merge_files(make_lines_df(spark, files))

    assert files_before < files_after == list_data_files(tmp_path)
    assert_same_rows(
        history.read().select("machine_id", "dph_total", "source"),
        [(0, 0.9, "history"), (0, None, "history"), (1, 0.7, "file")]
        + [(2, 0.3, "file"), (3, 0.4, "file"), (4, 0.5, "file")],
    )


def test_file_rows_are_matched_and_history_rows_take_precedence(spark, tmp_path):
    history = CleanHistory(spark, str(tmp_path))
    files = {
        "0-asks.csv": make_daily_csv_lines(0, 0.5),
        "0-bids.csv": make_daily_csv_lines(0, 0.2),
    }
    history.merge_files(make_lines_df(spark, files))
    assert_same_rows(matched_pairs(history.read()).select("spread"), [(0.3,)])
    history.merge_offers(make_offers_df(spark, [make_offer("ask", 0, 0, 0.9)]))
    pairs_df = matched_pairs(history.read()).select(
        "spread", "source_ask", "source_bid"
    )
    assert_same_rows(pairs_df, [(0.7, "history", "file")])


@pytest.mark.parametrize("stop_at", [None, "days", "sources"])
def test_summary_reflects_added_changed_and_deleted_files(spark, tmp_path, stop_at):
    unchanged_files = {
        "a/0-asks.csv": make_daily_csv_lines(0, 0.1),
        "b/1-asks.csv": make_daily_csv_lines(1, 0.9, 0.4, 0.6),
    }
    old_files = unchanged_files | {
        "a/1-asks.csv": make_daily_csv_lines(1, 0.2),
        "a/2-asks.csv": make_daily_csv_lines(2, 0.3),
    }
    new_files = unchanged_files | {
        "a/1-asks.csv": make_daily_csv_lines(1, 0.2, 0.5),
        "a/3-bids.csv": make_daily_csv_lines(3, 0.7),
    }
    summary = DailySummary(spark, str(tmp_path))
    summary.update(make_lines_df(spark, old_files))
    first_day_files = list_data_files(
        tmp_path / "summary" / "side=ask" / "day=2024-01-01"
    )

    if stop_at:
        with stopped_while_writing(getattr(summary, stop_at), "overwrite"):
            summary.update(make_lines_df(spark, new_files))
    summary.update(make_lines_df(spark, new_files))
    assert_same_rows(
        summary.read(),
        [("ask", date(0), 1, 0.1), ("ask", date(1), 3, 0.5), ("bid", date(3), 1, 0.7)],
    )
    files_after = list_data_files(tmp_path)
    summary.update(make_lines_df(spark, new_files))
    assert first_day_files and first_day_files < files_after == list_data_files(
        tmp_path
    )


def test_summary_drops_rows_of_file_deleted_after_interrupted_update(spark, tmp_path):
    retained_files = {"0-asks.csv": make_daily_csv_lines(0, 0.1)}
    deleted_files = {
        "1-asks.csv": make_csv_lines(
            [make_offer("ask", day * MINUTES_PER_DAY, 7, 0.5) for day in range(8)]
        )
    }
    summary = DailySummary(spark, str(tmp_path))
    with stopped_while_writing(summary.days):
        summary.update(make_lines_df(spark, retained_files | deleted_files))
    assert summary.read().count() > 1
    summary.update(make_lines_df(spark, retained_files))
    assert_same_rows(summary.read(), [("ask", date(0), 1, 0.1)])


def test_report_from_csv_matches_reference_sql_on_history(spark, tmp_path):
    rows = sorted(markets.generate_edge_case_offers(), key=lambda row: row["seq"])
    columns = ["timestamp", "id", "machine_id", "num_gpus", "dph_total"]
    files = {
        f"all-{side}s.csv": [
            *make_csv_lines([row for row in rows if row["side"] == side], columns),
            "",
        ]
        for side in ("ask", "bid")
    }
    output_dir = str(tmp_path / "report")
    report.analyze_market(make_lines_df(spark, files), output_dir)

    data_dir = markets.write_tables(tmp_path, offers=rows)
    for name, sql in {
        "percentile_ladder": prices.PERCENTILE_LADDER_SQL,
        "config_comparison": prices.CONFIG_COMPARISON_SQL,
        "price_percentiles": prices.PRICE_PERCENTILES_SQL,
        "spread_percentiles": premiums.SPREAD_PERCENTILES_SQL,
        "supply_series": prices.SUPPLY_SERIES_SQL,
        "unit_price_series": prices.UNIT_PRICE_SERIES_SQL,
    }.items():
        report_df = spark.read.parquet(
            f"{report.latest_report(spark, output_dir)}/{name}"
        )
        assert assert_matches_sql(report_df, sql, data_dir) > 0
    assert loading.quarantine_table(spark, output_dir).read().count() == 2


def test_incremental_loads_close_split_and_merge_price_versions(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))

    def load(*observations):
        rows = [
            make_offer("ask", day * MINUTES_PER_DAY, 1, price, seq=seq)
            for seq, day, price in observations
        ]
        history.load(make_offers_df(spark, rows))
        return history.read().select(
            "valid_from", "valid_to", "dph_total", "n_sightings"
        )

    def make_versions(*intervals):
        return [
            (
                timestamp_at(start * MINUTES_PER_DAY),
                end and timestamp_at(end * MINUTES_PER_DAY),
                price,
                n,
            )
            for start, end, price, n in intervals
        ]

    assert_same_rows(
        load((1, 0, 0.5), (2, 1, 0.5), (3, 4, 0.5)), make_versions((0, None, 0.5, 3))
    )
    expected_closed = make_versions((0, 9, 0.5, 4), (9, None, 0.6, 1))
    for _ in range(2):
        assert_same_rows(load((4, 8, 0.5), (5, 9, 0.6)), expected_closed)
    expected_split = make_versions(
        (0, 3, 0.5, 2), (3, 4, 0.7, 1), (4, 9, 0.5, 2), (9, None, 0.6, 1)
    )
    assert_same_rows(load((7, 3, 0.7)), expected_split)
    # A row with a lower seq supersedes the existing row for that minute, even with a null price.
    assert_same_rows(load((6, 3, None)), expected_closed)


def test_load_rewrites_only_partitions_of_affected_listings(spark, tmp_path):
    history = PriceHistory(spark, str(tmp_path))
    observations = [(0, 1, 0.5), (2, 1, 0.6), (0, 2, 0.5), (3, 2, 0.7)]
    history.load(
        make_offers_df(
            spark,
            [make_offer("ask", d * MINUTES_PER_DAY, n, p) for d, n, p in observations],
        )
    )
    files_before = list_data_files(tmp_path)
    assert (
        history.load(
            make_offers_df(
                spark, [make_offer("ask", -MINUTES_PER_DAY, 1, 0.1, num_gpus=6)]
            )
        )
        is None
    )
    assert list_data_files(tmp_path) == files_before

    history.load(
        make_offers_df(spark, [make_offer("ask", MINUTES_PER_DAY, 1, 0.5, seq=9)])
    )
    rewritten_partitions = {
        path.parent.name for path in files_before - list_data_files(tmp_path)
    }
    assert rewritten_partitions == {"end_day=2024-01-03", "end_day=9999-12-31"}
    counts_df = history.read().select("machine_id", "n_sightings")
    assert_same_rows(counts_df, [(1, 2), (1, 1), (2, 1), (2, 1)])


def test_merge_is_independent_of_file_fetch_order_and_timing(spark, tmp_path):
    history = CleanHistory(spark, str(tmp_path))
    timestamp = markets.iso(timestamp_at(0))
    id_last_lines = ["timestamp,num_gpus,dph_total,machine_id", f"{timestamp},1,0.3,71"]
    price_last_lines = [
        "timestamp,num_gpus,machine_id,dph_total",
        f"{timestamp},1,5,0.25",
    ]
    complete_files = {
        "b/0-asks.csv": make_daily_csv_lines(0, 0.5),
        "c/0-asks.csv": id_last_lines,
        "d/0-asks.csv": price_last_lines,
    }
    # Simulate truncation: the files were fetched just before their last character was written.
    truncated_files = {
        path: [header, line[:-1]] for path, (header, line) in complete_files.items()
    }
    history.merge_files(make_lines_df(spark, truncated_files))
    history.merge_files(
        make_lines_df(
            spark, complete_files | {"a/0-asks.csv": make_daily_csv_lines(0, 0.1)}
        )
    )
    merged_df = history.read().select("machine_id", "dph_total")
    assert_same_rows(merged_df, [(0, 0.1), (5, 0.25), (71, 0.3)])


@pytest.mark.parametrize(
    "job", [loading.validate_daily_csv, loading.load_daily_csv, report.analyze_market]
)
def test_file_job_reads_headers_then_scans_each_line_once(spark, tmp_path, job):
    n_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda text: n_read.add(1) or text, "string", useArrow=False)
    lines_df = make_lines_df(
        spark,
        {"0-asks.csv": [*make_daily_csv_lines(0, 0.1, 0.2, 0.3), 'made-up "damage']},
    )
    job(
        lines_df.withColumn("line_text", count_reads_udf("line_text")), str(tmp_path)
    ).collect()
    assert n_read.value == 1 + 5


def test_incremental_load_reads_only_affected_partitions(spark, tmp_path, monkeypatch):
    files = {
        f"{date(day)}-asks.csv": make_daily_csv_lines(day, 0.5) for day in range(3)
    }
    loading.load_daily_csv(make_lines_df(spark, files), str(tmp_path))
    scopes, original_read = [], StoredTable.read

    def spy_read(table, scope=None):
        if table.path.endswith("/offers"):
            scopes.append(scope)
        return original_read(table, scope)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    updated_df = make_lines_df(
        spark, {f"{date(1)}-asks.csv": make_daily_csv_lines(1, 0.6, 0.7)}
    )
    assert loading.load_daily_csv(updated_df, str(tmp_path)).count() == 4
    *load_scopes, _ = scopes
    assert set().union(*load_scopes) == {("ask", str(date(1)))}


def test_strict_load_raises_on_invalid_timestamp_and_writes_nothing(spark, tmp_path):
    lines_df = make_lines_df(
        spark, {"0-asks.csv": [*make_daily_csv_lines(0, 0.1), "", "a made-up time,7"]}
    )
    with pytest.raises(ValueError, match="0-asks.csv, line 4"):
        loading.load_daily_csv(lines_df, str(tmp_path), strict=True)
    assert not list_data_files(tmp_path)
