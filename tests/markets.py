"""Small market datasets for tests. All offers, responses and corrupt lines are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import math
import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from offerlens.schema import (
    CSV_COLUMNS,
    LINES_SCHEMA,
    OFFERS_SCHEMA,
    RESPONSES_SCHEMA,
    SIDES,
)
from offerlens.sources.tables import TABLE_SCHEMAS, replace_nan_with_null

START = dt.datetime(2024, 1, 1, 10, 0)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

LOCATIONS = [
    "Quebec, CA",
    "Hall 3, Bavaria, DE",
    ' Isle "North" ,  de ',
    "霧ヶ峰, JP",
    "Two\nlines, US",
    "Back\\slash,\tUS",
    "Nowhere",
    "Somewhere, ",
    ", JP",
    "",
    None,
]


def timestamp_at(minutes: float) -> dt.datetime:
    """Return the UTC timestamp ``minutes`` after ``START``, rounded to the millisecond."""
    return START + dt.timedelta(milliseconds=round(minutes * 60_000))


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from dictionaries, filling missing fields with null."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_offer(
    side: str, minutes: float, machine: int | None, price: float | None, **fields
) -> dict:
    """Build an offer observation with one GPU unless overridden in ``fields``."""
    base_fields = {
        "side": side,
        "timestamp": timestamp_at(minutes),
        "machine_id": machine,
        "dph_total": price,
    }
    return {**base_fields, "num_gpus": 1, **fields}


def add_arrival_seq(rows: Iterable[Mapping]) -> list[dict]:
    return [{"seq": seq, **row} for seq, row in enumerate(rows)]


def make_offers_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build an offer history DataFrame, defaulting ``seq`` to the input order."""
    return replace_nan_with_null(make_df(spark, add_arrival_seq(rows), OFFERS_SCHEMA))


def make_response(
    response_id: int, side: str, minutes: float, body, error: str | None = None
) -> dict:
    """Build a raw API response record. A list ``body`` is serialized as a JSON offers payload."""
    text = json.dumps({"offers": body}) if isinstance(body, list) else body
    return dict(
        response_id=response_id,
        side=side,
        timestamp=timestamp_at(minutes),
        body=text,
        error=error,
    )


def make_responses_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, rows, RESPONSES_SCHEMA)


def iso(time: dt.datetime) -> str:
    return time.isoformat(timespec="milliseconds") + "Z"


def make_csv_lines(
    rows: Iterable[Mapping], columns: Iterable[str] = CSV_COLUMNS
) -> list[str]:
    """Serialize rows as the lines of a daily CSV file, including the header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, list(columns), extrasaction="ignore", lineterminator="\n"
    )
    writer.writeheader()
    writer.writerows({**row, "timestamp": iso(row["timestamp"])} for row in rows)
    return buffer.getvalue().split("\n")[:-1]


def make_line_records(files: Mapping[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_lines_df(spark: SparkSession, files: Mapping[str, list[str]]) -> DataFrame:
    return make_df(spark, make_line_records(files), LINES_SCHEMA)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a table in ``folder``."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, TABLE_SCHEMAS[name]),
        table_dir / f"part-{part_index}.parquet",
    )


def _generate_edge_case_fields(
    rng: random.Random, machine: int, num_gpus: int | None, side: str
) -> dict:
    def randomly_nullify(value):
        if rng.random() > 0.06:
            return value
        return rng.choice([None, math.nan]) if isinstance(value, float) else None

    base_price = [0.4, 0.7, 0.35, 0.55][machine % 4]
    random_price = rng.choice([0.0, 0.2, 0.2, 0.22, 0.3, 0.4, 0.40625, 0.7, 0.9, 250.0])
    price = (
        base_price if rng.random() < (0.9 if side == "ask" else 0.4) else random_price
    )
    fields = {
        "id": machine // 2 * 100
        + (num_gpus or 0) * 10
        + rng.choice([0, 0, 0, machine % 3]),
        "host_id": machine // 3 + (machine in (2, 5, 11) and rng.random() < 0.1),
        "machine_id": machine - 2,
        "dph_total": price * (num_gpus or 1),
        "min_bid": 0.2 * (num_gpus or 1),
        "num_gpus": num_gpus,
        "gpu_ram": 32607,
        "cpu_cores": [8.0, 10.5, 64.0, 1 / 3][machine % 4],
        "cpu_ram": 16000 * (1 + machine % 5) + (rng.random() < 0.02),
        "cpu_ghz": [1.005, 0.125, 2.675, 3.999][machine % 4],
        "disk_space": [8.0, 7.96, 558.25, 1667.0][machine % 4],
        "disk_bw": 1000.45 + 400 * (machine % 6),
        "inet_up": 99.95 + machine,
        "inet_down": 100.0 * (1 + machine % 3),
        "geolocation": LOCATIONS[(machine + (rng.random() < 0.02)) % len(LOCATIONS)],
        "reliability2": [0.9, 0.95, 0.99, 0.89999, 1.0][machine % 5],
        "pci_gen": 3.0 + machine % 3,
        "pcie_bw": 0.25 + 3 * machine,
    }
    return {name: randomly_nullify(value) for name, value in fields.items()}


def generate_edge_case_offers(seed: int = 0) -> list[dict]:
    """Generate offers around three midnights with gaps, nulls, ties, duplicates, and late or one-sided polls."""
    rng = random.Random(seed)
    polls = []
    for day in (0, 1, 3):
        for step in range(-18, 18):
            if rng.random() < 0.15:
                continue
            minute = 840 + 1440 * day + 5 * step
            for offset in rng.choice([[0], [0], [0], [0, 0.5], [0.99997], [0, 1]]):
                for skew, side in enumerate(SIDES):
                    if rng.random() > 0.05:
                        polls.append((side, minute + offset + skew * 4 / 60_000))
    polls.sort(key=lambda poll: poll[1] + rng.choice([0] * 12 + [12, 1500]))

    rows, seq = [], -(2**41)
    for side, minute in polls:
        for machine in range(14):
            if rng.random() > [0.97, 0.7, 0.3][machine % 3]:
                continue
            for num_gpus in [[1], [1, 2], [1, 1, 4], [1, 2, 8], [0, 6, 1]][machine % 5]:
                seq += rng.choice([1, 1, 7, 2**19, 2**33])
                fields = _generate_edge_case_fields(rng, machine, num_gpus, side)
                rows += [
                    {
                        "seq": seq,
                        "side": side,
                        "timestamp": timestamp_at(minute),
                        **fields,
                    }
                ] * (3 if rng.random() < 0.03 else 1)
    rng.shuffle(rows)
    return rows


def _generate_edge_case_raw_offer(rng: random.Random, side: str) -> dict:
    return {
        **_generate_edge_case_fields(
            rng, rng.randrange(14), rng.choice([1, 2, 6]), side
        ),
        "gpu_name": rng.choice(
            ["RTX 5090"] * 12 + ["rtx 5090", "RTX 5090 ", "*", "A1", None]
        ),
        "duration": rng.choice([21600.0] * 9 + [1e6, 21599.9, math.nan, None]),
        "rentable": rng.choice([True] * 15 + [False, None]),
        "verified": rng.choice([True] * 15 + [False, None]),
        "total_flops": rng.choice([100.0, 104.25, math.nan, None]),
        "resource_type": rng.choice(["gpu"] * 15 + ["GPU", None]),
    }


def generate_edge_case_responses(seed: int = 0) -> list[dict]:
    """Generate responses around two midnights with failures, empty bodies, duplicates and type mismatches."""
    rng = random.Random(seed)
    empty_bodies = ["{}", '{"offers": null}', ' {\n"offers" : [ ] } ']
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        "null",
        '{"offers": [{"id": 1}',
        '{"offers": 5}',
    ]
    malformed_bodies += [
        '{"offers": {}}',
        '{"offers": "[]"}',
        '{"offers": [{"id": 1}]} and more',
    ]

    def generate_corrupt_offer(side: str) -> dict:
        fields = {
            k: v for k, v in _generate_edge_case_raw_offer(rng, side).items() if v == v
        }
        corrupt_value = rng.choice(["n/a", "12", 2.5, 7])
        fields[rng.choice(["cpu_ram", "dph_total", "cpu_cores"])] = corrupt_value
        fields |= rng.choice(
            [{}, {"timestamp": 1}, {"fees": {"id": 9}}, {"ID": 3}, {"rentable": "true"}]
            + [
                {"geolocation": 5},
                {"num_gpus": 2.0},
                {"num_gpus": 2**40},
                {"id": 2**62 + 1},
            ]
        )
        return dict(rng.sample(sorted(fields.items()), len(fields) - 1))

    rows = []
    for minute in [*range(780, 900, 5), *range(2250, 2320, 5)]:
        for side in rng.choice([SIDES] * 6 + [(*SIDES, "ask"), ["bid"], []]):
            body = rng.choice(
                [[generate_corrupt_offer(side) for _ in range(3)]] * 6
                + [rng.choice(empty_bodies)]
            )
            error = "status 502" if rng.random() < 0.08 else None
            rows += [
                make_response(len(rows), side, minute + 0.002, body, error)
            ] * rng.choice([1, 1, 2])
    rows += [
        make_response(-1 - n, "ask", 2320 + 5 * n, body)
        for n, body in enumerate(malformed_bodies)
    ]
    rng.shuffle(rows)
    return rows


def generate_corrupt_files(
    seed: int = 0,
) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """Generate deliberately corrupt daily CSV files and a stale mirror of them."""
    rng = random.Random(seed)
    offers = sorted(generate_edge_case_offers(seed + 1), key=lambda row: row["seq"])
    columns_by_site = {
        "site-a": CSV_COLUMNS,
        "Site-b": ("rack", *reversed(CSV_COLUMNS)),
        "site-é": CSV_COLUMNS[:7],
    }

    def randomly_corrupt(line: str, header: str) -> str:
        variants = [
            line[: rng.randrange(len(line))],
            line + line,
            "",
            header,
            line.replace("Z", ""),
        ]
        variants += [line.replace("-01-0", "-02-3"), line.replace(",1,", ",1.0,")]
        variants += [
            line.replace(",0.4,", value)
            for value in (',"0.4",', ",n/a,", ",4e-1,", ",inf,")
        ]
        return rng.choice(variants) if rng.random() < 0.15 else line

    files = {}
    for site, columns in columns_by_site.items():
        for side in SIDES:
            for day in (1, 2, 4):
                local_day_rows = [
                    row
                    for row in offers
                    if (row["side"], (row["timestamp"] - dt.timedelta(hours=5)).day)
                    == (side, day)
                ]
                header, *lines = make_csv_lines(
                    [row for row in local_day_rows if rng.random() < 0.3], columns
                )
                path = f"{site}/2024-01-0{day}-{side}s.csv"
                files[path] = [
                    header,
                    *(randomly_corrupt(line, header) for line in lines),
                ]
    files["site-a/2024-01-09-asks.csv"] = make_csv_lines([])
    files["site-a/clockless-bids.csv"] = ["id,num_gpus", "1,1"]
    files["site-a/2024-01-01-ASKS.csv"] = make_csv_lines(offers[:5])
    files["site-a/2024-01-01-asks.csv.bak"] = make_csv_lines(offers[:5])
    files["site-a/notes.txt"] = ["rack 3 is noisy"]

    mirror_files = {path: lines for path, lines in files.items() if "01-04" not in path}
    header, *lines = files["site-a/2024-01-02-asks.csv"]
    mirror_files["site-a/2024-01-02-asks.csv"] = [header, *reversed(lines)]
    mirror_files["Site-b/2024-01-02-asks.csv"] = files["Site-b/2024-01-02-asks.csv"][
        :40
    ]
    mirror_files["site-a/2023-12-01-bids.csv"] = make_csv_lines(
        [make_offer("bid", -44_000, 1, 0.5)]
    )
    mirror_files["site-a/todo.txt"] = ["ask about rack 3"]
    return files, mirror_files


# Out-of-order log records with a correction, a duplicate, an unchanged state and a null state.
EDGE_CASE_LOGS = [
    dict(
        log_id=log_id,
        timestamp=timestamp_at(minutes),
        machine_id=machine,
        num_gpus=num_gpus,
        state=state,
    )
    for log_id, minutes, machine, num_gpus, state in [
        (1, 9.5, 1, 1, "offline"),
        (4, 9.5, 1, 1, "rented"),
        (4, 9.5, 1, 1, "rented"),
        (5, 0, 1, 1, "listed"),
        (6, 20.1, 1, 1, "rented"),
        (7, 40, 1, 1, "offline"),
        (8, 44.9, 1, 1, None),
        (9, 44.2, 1, 1, "listed"),
        (12, 60, 1, 1, "rented"),
        (13, 5, 2, 6, "listed"),
    ]
]


def write_high_volume_market(folder: Path) -> str:
    """Write five hours of polls on each of two days: 2,100 rows, including duplicate rows and keys."""
    minutes = [day * 1440 + poll * 30 for day in range(2) for poll in range(10)]
    offers = [
        make_offer(side, minute, n or None, (minute + n) % 89 / 100, id=n * 7 % 50)
        for minute in minutes
        for side in SIDES
        for n in range(50)
    ]
    rows = add_arrival_seq(
        [*offers, *({**row, "dph_total": 9.0} for row in offers[::40])]
    )
    rows += rows[:2000:40]
    csv_lines = make_csv_lines(make_offer("ask", 1440, n, 0.5) for n in range(300))
    line_records = make_line_records({"2024-01-02-asks.csv": csv_lines})
    return write_tables(
        folder, offers=rows[::-1], market_offers=rows, csv_lines=line_records
    )


def write_edge_case_market(folder: Path, seed: int = 0) -> str:
    """Write a dataset in which every table contains edge cases seen in real ingestion."""
    rng = random.Random(seed)
    market_offers = [
        {
            "side": side,
            "timestamp": timestamp_at(minute),
            **_generate_edge_case_raw_offer(rng, side),
        }
        for side, minute, n_offers in [
            ("ask", 839.99999, 2500),
            ("bid", 840, 60),
            ("ask", 845, 1),
        ]
        for _ in range(n_offers)
    ]
    searches = [
        {"max_offers": 1500},
        {"max_offers": 0},
        {"max_offers": 5, "gpu_names": []},
        {"max_offers": 5, "gpu_names": [None]},
        {"max_offers": 7, "gpu_names": ["*"]},
        {"max_offers": 9, "gpu_names": ["A1", "A1", None, "rtx 5090"], "side": "ask"},
        {
            "max_offers": 40,
            "min_disk_space": 8.0,
            "min_duration": math.nan,
            "rentable": False,
        },
        {
            "max_offers": 40,
            "min_reliability": 0.95,
            "verified": True,
            "resource_type": "gpu",
        },
    ]
    files, mirror_files = generate_corrupt_files(seed)
    return write_tables(
        folder,
        offers=generate_edge_case_offers(seed),
        offer_archive=generate_edge_case_offers(seed + 2),
        host_logs=EDGE_CASE_LOGS,
        market_offers=market_offers + market_offers[::50],
        api_responses=generate_edge_case_responses(seed),
        csv_lines=make_line_records(files),
        mirror_lines=make_line_records(mirror_files),
        saved_searches=[
            {"search_id": n, **search} for n, search in enumerate(searches)
        ],
    )
