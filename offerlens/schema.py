"""Market data schemas and the key columns shared across analyses."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A column's name, SQL type, and the decimal places it is rounded to when stored."""

    name: str
    type: str
    decimals: int | None = None


ASK = "ask"
BID = "bid"
SIDES = (ASK, BID)

# GPU counts that are common enough to compare.
STANDARD_GPU_COUNTS = (1, 2, 4, 8)

# Stored offer fields in file order, with their decimal places.
OFFER_FIELDS = (
    Field("id", "bigint"),
    Field("host_id", "bigint"),
    Field("machine_id", "bigint"),
    Field("dph_total", "double", 4),
    Field("min_bid", "double", 4),
    Field("num_gpus", "int"),
    Field("gpu_ram", "bigint"),
    Field("cpu_cores", "double"),
    Field("cpu_ram", "bigint"),
    Field("cpu_ghz", "double", 2),
    Field("disk_space", "double", 1),
    Field("disk_bw", "double", 1),
    Field("inet_up", "double", 1),
    Field("inet_down", "double", 1),
    Field("geolocation", "string"),
    Field("reliability2", "double", 4),
    Field("pci_gen", "double"),
    Field("pcie_bw", "double", 1),
)

# Fields that searches filter or sort on, but that are not stored.
SEARCH_FIELDS = (
    Field("gpu_name", "string"),
    Field("duration", "double"),
    Field("rentable", "boolean"),
    Field("verified", "boolean"),
    Field("total_flops", "double"),
    Field("resource_type", "string"),
)

OFFER_COLUMNS = tuple(field.name for field in OFFER_FIELDS)
CSV_COLUMNS = ("timestamp", *OFFER_COLUMNS)
CSV_HEADER = ",".join(CSV_COLUMNS)

# Offer ids change on relisting, so the stable key uses the machine and GPU count instead.
LISTING_KEY = ("side", "machine_id", "num_gpus")
SNAPSHOT_KEY = ("side", "ts")
DEDUPE_KEY = ("side", "ts", "machine_id", "num_gpus")
PAIR_KEY = ("ts", "machine_id", "num_gpus")
LINE_KEY = ("file_path", "line_no")


def to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a Spark DDL schema string."""
    return ", ".join(f"{field.name} {field.type}" for field in fields)


OFFERS_SCHEMA = f"seq bigint, side string, timestamp timestamp, {to_ddl(OFFER_FIELDS)}"
DAILY_OFFERS_SCHEMA = (
    f"side string, day date, timestamp timestamp, {to_ddl(OFFER_FIELDS)}"
)
MARKET_OFFERS_SCHEMA = (
    f"side string, timestamp timestamp, {to_ddl(OFFER_FIELDS + SEARCH_FIELDS)}"
)
RESPONSES_SCHEMA = (
    "response_id bigint, timestamp timestamp, side string, body string, error string"
)
LINES_SCHEMA = "file_path string, line_no bigint, line_text string"
HOST_LOGS_SCHEMA = (
    "log_id bigint, timestamp timestamp, machine_id bigint, num_gpus int, state string"
)
SAVED_SEARCHES_SCHEMA = (
    "search_id bigint, side string, gpu_names array<string>, min_disk_space double, "
    "min_duration double, min_reliability double, rentable boolean, verified boolean, "
    "resource_type string, max_offers int"
)
