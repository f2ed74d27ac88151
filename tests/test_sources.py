"""Tests for reading responses and daily files and writing CSV. All malformed input is synthetic."""

from __future__ import annotations

import json
import math

import pytest

from offerlens.operators.cleaning import conform_offers
from offerlens.schema import CSV_HEADER
from offerlens.sources import csv_sink, daily_files, responses
from tests.compare import assert_same_rows, list_data_files
from tests.markets import (
    timestamp_at,
    make_csv_lines,
    iso,
    make_lines_df,
    generate_edge_case_offers,
    make_offer,
    make_offers_df,
    make_response,
    make_responses_df,
)


def test_type_mismatch_nulls_only_the_affected_field(spark):
    elements = [
        {"id": 1, "dph_total": "n/a", "timestamp": 5, "fees": {"id": 9}},
        {"id": "2", "dph_total": 3, "num_gpus": 2.0, "rentable": "true"},
        {"id": 3.5, "num_gpus": 2**40, "geolocation": "5", "rentable": False},
        7,
        None,
    ]
    raw = [
        make_response(1, "ask", 0, elements),
        make_response(2, "bid", 0, [{"geolocation": 5, "id": 6}]),
    ]
    parsed = responses.parse_responses(make_responses_df(spark, raw))
    assert_same_rows(
        parsed.select(
            "response_id",
            "position",
            "id",
            "dph_total",
            "num_gpus",
            "geolocation",
            "rentable",
        ),
        [
            (1, 1, 1, None, None, None, None),
            (1, 2, None, 3.0, 2, None, None),
            (1, 3, None, None, None, "5", False),
            (1, 4, None, None, None, None, None),
            (1, 5, None, None, None, None, None),
            (2, 1, 6, None, None, None, None),
        ],
    )
    assert_same_rows(parsed.select("timestamp").distinct(), [(timestamp_at(0),)])


def test_empty_result_succeeds_and_malformed_body_fails(spark):
    valid = {
        '{"offers": [{}, 1]}': 2,
        '{"offers": []}': 0,
        '{"offers": null}': 0,
        "{}": 0,
    }
    invalid = [
        None,
        "",
        "<html>",
        "[]",
        '[{"offers": [{}]}]',
        '{"offers": [{}',
        '{"offers": {}}',
    ]
    invalid += [
        '{"offers": [{}]}{}',
        "{'offers': [{}]}",
        '{"offers": [{"id": NaN}]}',
        '{"offers": ""}',
    ]
    raw = [
        make_response(n, "ask", 0, body) for n, body in enumerate([*valid, *invalid])
    ]
    raw = make_responses_df(
        spark, raw + [make_response(len(raw), "ask", 0, [{}], "status 502")]
    )

    outcomes = responses.get_response_outcomes(raw)
    expected = [(n, True) for n in valid.values()] + [(0, False)] * (len(invalid) + 1)
    assert_same_rows(
        outcomes.selectExpr("response_id", "n_offers", "failure IS NULL"),
        [(response_id, *outcome) for response_id, outcome in enumerate(expected)],
    )
    assert responses.parse_responses(raw).count() == 2


def test_truncated_landing_record_does_not_affect_other_records(spark, tmp_path):
    record = json.dumps(make_response(1, "ask", 0, [{"id": 4}]), default=iso)
    (tmp_path / "poll.json").write_text(f"{record[:25]}\n{record}\n{record}\n")
    deduped = responses.dedupe_responses(responses.read_responses(spark, str(tmp_path)))
    assert_same_rows(
        responses.parse_responses(deduped).select("timestamp", "id"),
        [(timestamp_at(0), 4)],
    )


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 1)
    files = {
        "site a+b/big 100%.csv": [f"line {n}" * (n % 4) for n in range(900)],
        "x.csv": ["a"],
    }
    root = tmp_path / "daily files"
    for path, lines in (files | {"notes.txt": ["ignored"]}).items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text("".join(f"{line}\n" for line in lines))
    result = daily_files.read_lines(spark, str(root))
    assert_same_rows(result, make_lines_df(spark, files))
    assert_same_rows(
        result.filter("line_no = 802"), [("site a+b/big 100%.csv", 802, "line 801")]
    )


def test_classify_lines_assigns_first_matching_status(spark):
    time = iso(timestamp_at(0))
    statuses = {
        "id,timestamp,geolocation": "header_repeat",
        "": "empty",
        f'1,{time},"a,b,c': "open_quote",
        "1,no clock,a,b": "too_wide",
        "1": "bad_timestamp",
        f"1,{time}": "short",
        f'1,"{time}","a,b"': "complete",
        f"1,{time},": "complete",
    }
    lines = make_lines_df(
        spark, {"d-asks.csv": ["id,timestamp,geolocation", *statuses]}
    )
    classified = daily_files.classify_lines(lines).filter("line_no > 1")
    assert_same_rows(classified.select("line_text", "status"), list(statuses.items()))


def test_csv_output_matches_collector_format(spark, tmp_path):
    full = make_offer(
        "ask", 0.001, 10, 0.3, id=101, cpu_cores=64.0, cpu_ghz=3.7, disk_space=558.25
    )
    full |= {"geolocation": ' Isle "North", CA', "pci_gen": 5.0}
    sparse = make_offer("ask", 5, 20, math.nan, geolocation="")
    csv_sink.write_offer_csv(make_offers_df(spark, [sparse, full]), str(tmp_path))

    (path,) = list_data_files(tmp_path)
    assert path.parent == tmp_path / "side=ask" / "day=2024-01-01"
    assert path.read_bytes().decode() == (
        f"{CSV_HEADER}\n"
        '2024-01-01T10:00:00.060Z,101,,10,0.3000,,1,,64,,3.70,558.3,,,," Isle ""North"", CA",,5,\n'
        "2024-01-01T10:05:00.000Z,,,20,,,1,,,,,,,,,,,,\n"
    )


def test_empty_input_writes_no_files(spark, tmp_path):
    csv_sink.write_offer_csv(make_offers_df(spark, []), str(tmp_path))
    assert not list_data_files(tmp_path, "*")


def test_csv_round_trip_preserves_offers(spark, tmp_path):
    offers = make_offers_df(spark, generate_edge_case_offers())
    csv_sink.write_offer_csv(offers, str(tmp_path))
    # The CSV format writes both nulls and empty strings as empty fields.
    expected = conform_offers(offers).replace("", None)
    assert_same_rows(
        daily_files.read_offer_csv(spark, str(tmp_path)), expected, tolerance=0
    )


def test_daily_file_columns_are_resolved_by_name(spark, tmp_path):
    row = make_offer("ask", 0, 10, 0.284, id=7, rack="r1")
    headers = {
        "asks": ["timestamp", "id", "dph_total"],
        "bids": ["dph_total", "rack", "timestamp"],
    }
    for name, columns in headers.items():
        (tmp_path / f"2023-12-31-{name}.csv").write_text(
            "\n".join(make_csv_lines([row], columns))
        )
    result = daily_files.read_offer_csv(spark, str(tmp_path))
    assert_same_rows(
        result.select("side", "timestamp", "id", "dph_total"),
        [("ask", timestamp_at(0), 7, 0.284), ("bid", timestamp_at(0), None, 0.284)],
    )


def test_read_offer_csv_preserves_multiline_fields_and_reports_rejects(spark, tmp_path):
    time = iso(timestamp_at(0))
    lines = [
        "timestamp,id,geolocation",
        f'{time},1,"Three',
        "",
        'lines, ""US"""',
        "2024-01-01T10:00:00Z,2,",
        f'{time},3,"cut off',
        f'{time},4,"Two',
        'lines"',
        "noon,5,",
    ]
    input_dir = tmp_path / "data"
    quarantine_dir = str(tmp_path / "rejects")
    input_dir.mkdir()
    (input_dir / "2024-01-01-asks.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="line 6: open_quote"):
        daily_files.read_offer_csv(spark, str(input_dir))

    result = daily_files.read_offer_csv(spark, str(input_dir), quarantine_dir)
    assert_same_rows(
        result.select("timestamp", "id", "geolocation"),
        [
            (timestamp_at(0), 1, 'Three\n\nlines, "US"'),
            (timestamp_at(0), 2, None),
            (timestamp_at(0), 4, "Two\nlines"),
        ],
    )
    rejects = spark.read.parquet(quarantine_dir).select("line_no", "reason")
    assert_same_rows(rejects, [(6, "open_quote"), (9, "bad_timestamp")])


def test_part_files_are_parsed_only_under_folder_rules(spark, tmp_path):
    row = make_offer("bid", 0, 1, 0.5, geolocation="Two\nlines, US")
    csv_sink.write_offer_csv(make_offers_df(spark, [row]), str(tmp_path))
    lines = daily_files.read_lines(spark, str(tmp_path))
    assert daily_files.parse_files(lines, daily_files.RECORD_RULES).isEmpty()
    offers = daily_files.parsed_offers(
        daily_files.parse_files(lines, daily_files.FOLDER_RULES)
    )
    assert_same_rows(offers.select("side", "geolocation"), [("bid", "Two\nlines, US")])


def test_raw_values_use_decimal_notation_and_cannot_be_spoofed(spark):
    raw = [
        make_response(1, "ask", 0, [{"id": 0.00001, "host_id": 12345678.5}]),
        make_response(2, "ask", 0, [{"id": 1, "_as_sent": {"host_id": "X"}}]),
    ]
    parsed = responses.parse_responses_as_text(make_responses_df(spark, raw))
    assert_same_rows(
        parsed.select("id", "host_id"), [("0.00001", "12345678.5"), ("1", None)]
    )
