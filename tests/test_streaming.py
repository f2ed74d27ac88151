"""Tests that streaming results match batch despite out-of-order data, restarts and crashes."""

from __future__ import annotations

import json
import random
from operator import attrgetter

import pyarrow.parquet as pq
import pytest

from offerlens.jobs.compaction import compact_offers
from offerlens.plans import live
from offerlens.schema import CSV_HEADER
from offerlens.sources.stored_table import StoredTable
from offerlens.sources.tables import stream_table
from offerlens.streaming import closed_minutes, collector, listings, series
from offerlens.streaming.liveness import LivenessAlerts
from tests import markets
from tests.compare import assert_same_rows, run_sql, list_data_files
from tests.faults import stopped_while_writing
from tests.markets import (
    timestamp_at,
    append_table_file,
    iso,
    make_offer,
    make_offers_df,
    make_response,
)

# (live table class, source table, attribute of the table whose write is made to fail, expected SQL)
LIVE_TABLES = [
    (listings.LiveCleanOffers, "offers", "history.table", live.STREAM_CLEAN_OFFERS_SQL),
    (listings.LiveListingState, "offers", "listings", live.STREAM_LISTING_STATE_SQL),
    (listings.LivePriceMoves, "offers", "moves", live.STREAM_PRICE_MOVES_SQL),
    (
        listings.LiveMachineSessions,
        "offers",
        "sessions.runs",
        live.STREAM_MACHINE_SESSIONS_SQL,
    ),
    (series.LivePriceBands, "offers", "series", live.STREAM_PRICE_PERCENTILES_SQL),
    (series.LiveSpreadBands, "offers", "log", live.STREAM_SPREAD_PERCENTILES_SQL),
    (series.LiveSlidingSupply, "offers", "series", live.STREAM_SLIDING_SUPPLY_SQL),
    (
        collector.TableCollector,
        "api_responses",
        "ledger",
        live.STREAM_COLLECT_OFFERS_SQL,
    ),
    (LivenessAlerts, "api_responses", "alerts", live.STREAM_LIVENESS_ALERTS_SQL),
]


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into an earlier batch, a later batch, and a batch of late rows and duplicates."""
    rng = random.Random(5)
    batches = [[], [], rng.sample(rows, len(rows) // 10)]
    for i, row in enumerate(sorted(rows, key=lambda row: row["timestamp"])):
        batches[2 if rng.random() < 0.25 else 2 * i // len(rows)].append(row)
    return batches


def assert_stream_matches_sql(
    spark, data_dir, table_cls, source, failing_table_attr, sql
):
    def read_stream():
        return stream_table(spark, str(data_dir), source)

    rows = (
        markets.generate_edge_case_offers()
        if source == "offers"
        else markets.generate_edge_case_responses()
    )
    for batch_index, batch in enumerate(split_into_three_batches(rows)):
        append_table_file(data_dir, source, batch)
        if batch_index == 1:
            live_table = table_cls(spark, str(data_dir / "live"))
            with stopped_while_writing(attrgetter(failing_table_attr)(live_table)):
                live_table.catch_up(read_stream())
        result = table_cls(spark, str(data_dir / "live")).catch_up(read_stream())
        expected = run_sql(sql, data_dir)
        assert_same_rows(result.select(*expected.column_names), expected)
    assert len(expected) > 0


@pytest.mark.parametrize("case", LIVE_TABLES, ids=lambda case: case[0].__name__)
def test_live_table_matches_batch_result_after_each_micro_batch(
    spark, side_by_side, tmp_path, case
):
    side_by_side(
        lambda case: assert_stream_matches_sql(
            spark, tmp_path / case[0].__name__, *case
        )
    )


def test_late_row_merges_sessions_across_midnight(spark, tmp_path):
    sessions = listings.LiveMachineSessions(spark, str(tmp_path))
    sessions.apply(
        make_offers_df(
            spark, [make_offer("ask", 830, 1, 0.5), make_offer("ask", 860, 1, 0.5)]
        ),
        0,
    )
    assert sessions.read().count() == 2
    sessions.apply(
        make_offers_df(spark, [make_offer("bid", 845, 1, None, num_gpus=6, seq=9)]), 1
    )
    assert_same_rows(sessions.read(), [(1, timestamp_at(830), timestamp_at(860), 3, 6)])


def test_late_row_retracts_price_move(spark, tmp_path):
    moves = listings.LivePriceMoves(spark, str(tmp_path))
    moves.apply(
        make_offers_df(
            spark, [make_offer("ask", 0, 1, 1.0), make_offer("ask", 9000, 1, 1.2)]
        ),
        0,
    )
    assert_same_rows(moves.read(), [("ask", 1, 1, timestamp_at(9000), 1.0, 1.2, 20.0)])
    moves.apply(make_offers_df(spark, [make_offer("ask", 4000, 1, 1.1, seq=9)]), 1)
    assert moves.read().isEmpty()


def test_liveness_alert_is_raised_closed_and_retracted(spark, tmp_path):
    alerts = LivenessAlerts(spark, str(tmp_path))

    def apply_responses(*minutes, body="{}"):
        rows = [
            make_response(0, side, minute, body)
            for minute in minutes
            for side in ("ask", "bid")
        ]
        alerts.apply(markets.make_responses_df(spark, rows), 0)
        return alerts.read()

    assert apply_responses(835).isEmpty()
    assert apply_responses(845, body=None).isEmpty()
    assert_same_rows(apply_responses(846, body=None), [(timestamp_at(835), None, 11)])
    assert_same_rows(apply_responses(850), [(timestamp_at(835), timestamp_at(850), 15)])
    assert apply_responses(840).isEmpty()
    apply_responses(3000, body=None)
    assert_same_rows(
        apply_responses(5000, body=None), [(timestamp_at(850), None, 4150)]
    )


def land_responses(landing_dir, name: str, *responses: dict) -> str:
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / name).write_text(
        "".join(json.dumps(row, default=iso) + "\n" for row in responses)
    )
    return str(landing_dir)


def test_csv_collector_appends_each_response_once_in_order(spark, tmp_path, caplog):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    first = make_response(
        1, "ask", 0, [{"id": 9, "dph_total": 0.40625}, {"id": 2, "cpu_ram": "n/a"}]
    )
    later = [make_response(n, "ask", 20 - n, [{"id": n}]) for n in range(10, 20)]

    def ingest(name, *responses):
        return collector.collect_daily_csv(
            spark, land_responses(landing_dir, name, *responses), str(output_dir)
        )

    assert ingest("0.json", make_response(0, "ask", 0, [])).isEmpty()
    assert not list_data_files(output_dir / "offers", "*")
    ingest(
        "1.json",
        *later,
        first,
        first,
        make_response(2, "bid", 0, None, "no answer"),
        {"side": 3},
    )
    (path,) = list_data_files(output_dir, "*.csv")
    header, *lines = path.read_text().splitlines()
    assert header == CSV_HEADER
    assert lines[:2] == [
        "2024-01-01T10:00:00.000Z,9,,,0.4063,,,,,,,,,,,,,,",
        "2024-01-01T10:00:00.000Z,2,,,,,,,,n/a,,,,,,,,,",
    ]
    assert [int(line.split(",")[1]) for line in lines[2:]] == list(range(19, 9, -1))

    assert (
        ingest("2.json", first, make_response(3, "ask", -5000, [{"id": 3}])).count()
        == 13
    )
    failure_report = collector.CsvCollector(spark, str(output_dir)).failures()
    failures = failure_report.select("response_id", "failure")
    assert_same_rows(failures, [(2, "no answer"), (None, "unreadable response record")])
    assert "2 responses failed" in caplog.text


def test_stream_ingest_processes_backlog_and_keeps_running(spark, tmp_path):
    landing_dir = land_responses(
        tmp_path / "landing", "0.json", make_response(1, "ask", 0, [{"id": 1}])
    )
    query = collector.stream_ingest(
        spark, landing_dir, str(tmp_path / "out"), interval="1 second"
    )
    try:
        query.processAllAvailable()
        land_responses(
            tmp_path / "landing", "1.json", make_response(2, "bid", 0, [{"id": 2}])
        )
        query.processAllAvailable()
    finally:
        query.stop()
    result = collector.TableCollector(spark, str(tmp_path / "out")).read()
    assert_same_rows(result.select("side", "id"), [("ask", 1), ("bid", 2)])


def test_late_row_rewrites_only_its_own_state_partition(spark, tmp_path):
    state = listings.LiveListingState(spark, str(tmp_path))
    state.apply(
        make_offers_df(spark, [make_offer("ask", 1440 * n, n, 0.5) for n in range(3)]),
        0,
    )
    files_before = list_data_files(tmp_path)
    late_df = make_offers_df(spark, [make_offer("ask", 1400, 1, 0.9, seq=9)])
    state.apply(late_df, 1)
    files_after = list_data_files(tmp_path)
    assert {path.parent.name for path in files_before ^ files_after} == {
        "day=2024-01-02"
    }
    state.apply(late_df, 1)
    assert list_data_files(tmp_path) == files_after


@pytest.mark.parametrize(
    "case",
    [
        (closed_minutes.LiveFirstArrivals, live.STREAM_DEDUPE_SQL),
        (series.LiveSpreadBands, live.STREAM_SPREAD_SQL),
    ],
    ids=lambda case: case[0].__name__,
)
def test_no_minutes_are_dropped_when_each_batch_spans_full_time_range(
    spark, side_by_side, sample_dir, tmp_path, case
):
    def check_case(case):
        (table_cls, sql), data_dir = case, tmp_path / case[0].__name__
        rows = pq.read_table(f"{sample_dir}/offers.parquet").to_pylist()
        for buckets in ([0, 1], [2]):
            for bucket in buckets:
                append_table_file(
                    data_dir,
                    "offers",
                    [r for r in rows if (r["machine_id"] or 0) % 3 == bucket],
                )
            table = table_cls(spark, str(data_dir / "live"))
            table.catch_up(
                stream_table(spark, str(data_dir), "offers", max_bytes_per_batch=1)
            )
        assert (data_dir / "live/checkpoint/commits/2").exists()
        result = closed_minutes.flag_open_minutes(table)
        expected = run_sql(sql, sample_dir)
        assert_same_rows(result.select(*expected.column_names), expected)
        assert set(expected["is_open"].to_pylist()) == {False, True}

    side_by_side(check_case)


def test_compaction_merges_closed_day_files_and_ingestion_continues(
    spark, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    table = collector.TableCollector(spark, output_dir)

    def ingest(*minutes: int) -> None:
        responses = [
            make_response(minute, "ask", minute, [{"id": minute}]) for minute in minutes
        ]
        landing_dir = land_responses(
            tmp_path / "landing", f"{minutes[0]}.json", *responses
        )
        collector.stream_ingest(
            spark, landing_dir, output_dir, interval=None
        ).awaitTermination()

    def compact() -> list[tuple]:
        return [
            tuple(row[2:])
            for row in sorted(compact_offers(spark, output_dir).collect())
        ]

    def truncate_partition_and_fail(self, staging_dir: str) -> None:
        spark.range(0).write.parquet(
            f"{self.path}/side=ask/day=2024-01-01", "overwrite"
        )
        raise RuntimeError("stopped by the test")

    ingest(0, 1440)
    ingest(5, 1445)
    open_day_files = list_data_files(tmp_path / "out/offers/side=ask/day=2024-01-02")
    assert compact() == [(True, 2, 1), (False, 2, 2)]
    files_after = list_data_files(tmp_path)
    assert compact() == [(True, 1, 1), (False, 2, 2)]
    assert open_day_files < files_after == list_data_files(tmp_path)

    ingest(10)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StoredTable, "_publish", truncate_partition_and_fail)
        compact()
    assert compact() == [(True, 1, 1), (False, 2, 2)]
    assert_same_rows(table.read().select("id"), [(0,), (5,), (10,), (1440,), (1445,)])
