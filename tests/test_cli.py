from __future__ import annotations

import json

from offerlens.cli import main
from offerlens.jobs.report import latest_report
from offerlens.plans import get_query_catalogue
from tests.compare import assert_same_rows
from tests.markets import (
    timestamp_at,
    make_csv_lines,
    append_table_file,
    add_arrival_seq,
    iso,
    make_offer,
    make_response,
)


def run_cli(*args) -> None:
    main([str(arg) for arg in args])


def test_list_prints_all_queries_with_descriptions(capsys):
    run_cli("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_query_catalogue())


def test_collect_and_analyze_build_report_from_raw_responses(spark, tmp_path):
    responses = [
        make_response(
            response_id, side, 0, [{"machine_id": 1, "num_gpus": 1, "dph_total": price}]
        )
        for response_id, (side, price) in enumerate([("ask", 0.50004), ("bid", 0.2)])
    ]
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/0.json").write_text(
        "\n".join(json.dumps(r, default=iso) for r in responses)
    )
    run_cli("collect", tmp_path / "landing", tmp_path / "data", "--once")
    run_cli("analyze", tmp_path / "data", tmp_path / "report")
    summary_df = spark.read.parquet(
        latest_report(spark, str(tmp_path / "report")) + "/summary"
    )
    assert_same_rows(
        summary_df, [(timestamp_at(0), timestamp_at(0), 1, 1, 0.3, 0.3, 0.5, 0.2)]
    )


def test_jobs_run_on_synced_daily_files(spark, tmp_path, capsys):
    (tmp_path / "data").mkdir()
    lines = make_csv_lines([make_offer("ask", 0, 1, 0.4321)])
    (tmp_path / "data/2024-01-01-asks.csv").write_text("\n".join(lines))
    run_cli("sync", tmp_path / "data", tmp_path / "copy")
    assert "added" in capsys.readouterr().out
    for command, expected in [
        ("validate", "true"),
        ("merge", "0.4321"),
        ("summarise", "0.4321"),
    ]:
        run_cli(command, tmp_path / "copy", tmp_path / command)
        assert expected in capsys.readouterr().out


def test_query_and_follow_read_same_data_directory(spark, tmp_path, capsys):
    append_table_file(
        tmp_path, "offers", add_arrival_seq([make_offer("ask", 0, 1, 0.4321)])
    )
    run_cli("query", "supply_series", tmp_path, "--output", tmp_path / "supply")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "supply")), [(timestamp_at(0), 1)]
    )
    run_cli("follow", "listing-state", tmp_path, tmp_path / "state", "--once")
    assert "0.4321" in capsys.readouterr().out
