from __future__ import annotations

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, transform

from offerlens.functions import csv_text, decimals, labels, times
from tests.markets import make_df


def evaluate_column_function(spark, function, values, data_type):
    df = make_df(spark, [{"value": value} for value in values], f"value {data_type}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def assert_expected_outputs(spark, function, data_type, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


@pytest.mark.parametrize("places", [1, 2, 4])
def test_fixed_decimals_round_exact_binary_value(spark, places):
    rng = random.Random(places)
    midpoints = [
        (n + 0.5) / 10**places for n in (*range(2000), *rng.sample(range(10**10), 2000))
    ]
    values = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (0, midpoint, math.inf)
    ]
    values += [n / 64 for n in range(1, 500)] + [
        rng.lognormvariate(0, 5) for _ in range(2000)
    ]
    values += [-value for value in values[::7]]
    expected = [
        Decimal(v).quantize(Decimal(10) ** -places, ROUND_HALF_UP) for v in values
    ]

    formatted = evaluate_column_function(
        spark, lambda v: decimals.format_fixed(v, places), values, "double"
    )
    rounded = evaluate_column_function(
        spark, lambda v: decimals.round_fixed(v, places), values, "double"
    )
    assert formatted == [f"{value:f}" for value in expected]
    assert rounded == [float(value) for value in expected]


def test_fixed_decimals_handle_edge_cases(spark):
    cases = {
        1.005: "1.00",
        0.125: "0.13",
        9.999: "10.00",
        -0.0: "0.00",
        None: None,
        math.nan: None,
    }
    cases |= {1e20: "100000000000000000000.00"}
    assert_expected_outputs(
        spark, lambda v: decimals.format_fixed(v, 2), "double", cases
    )
    cases = {1e300: 1e300, None: None, math.nan: None}
    assert_expected_outputs(
        spark, lambda v: decimals.round_fixed(v, 2), "double", cases
    )


def test_format_plain_omits_trailing_zeros_and_exponent(spark):
    cases = {
        5.0: "5",
        10.5: "10.5",
        1 / 3: "0.3333333333333333",
        1e-5: "0.00001",
        -0.0: "0",
    }
    cases |= {
        12345678.5: "12345678.5",
        1e18: "1000000000000000000",
        math.nan: None,
        None: None,
    }
    assert_expected_outputs(spark, decimals.format_plain, "double", cases)


def test_timestamps_round_trip_including_dst_gap(spark):
    valid = [
        "2026-03-08T02:30:00.100Z",
        "2026-11-01T04:00:00.000Z",
        "1969-12-31T23:59:59.999Z",
    ]
    invalid = [
        "2026-02-30T00:00:00.000Z",
        "2026-01-01T24:00:00.000Z",
        "2026-01-01T00:00:00Z",
        "",
    ]
    invalid += [
        "2026-01-01T00:00:00.000Z\n",
        "2026-01-01 00:00:00.000Z",
        "2026-01-01T23:59:60.000Z",
    ]
    cases = dict(zip(valid, valid)) | dict.fromkeys(invalid)
    assert_expected_outputs(
        spark, lambda v: times.format_instant(times.parse_instant(v)), "string", cases
    )


def test_days_and_hours_are_utc(spark):
    late = dt.datetime(2024, 1, 1, 23, 59, 59, 999000)
    early = dt.datetime(1969, 12, 31, 0, 30)
    assert_expected_outputs(
        spark, times.utc_day, "timestamp", {late: late.date(), early: early.date()}
    )
    assert_expected_outputs(spark, times.hour_of_day, "timestamp", {late: 23, early: 0})


def test_split_fields_ignores_quoted_commas(spark):
    def split_and_unquote(line):
        return transform(csv_text.split_fields(line), csv_text.unquote)

    cases = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi"", then",c': ["a,b", 'say "hi", then', "c"],
        '"",' + '"x,' + '""' * 20_000 + '"': ["", "x," + '"' * 20_000],
    }
    assert_expected_outputs(spark, split_and_unquote, "string", cases)


def test_unparseable_fields_are_null(spark):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e999", "5d", "0x1p3", "1.2.3", ".", "-", None]
    )
    cases = {"0.284": 0.284, '"5"': 5.0, " 5. ": 5.0, "-1e-2": -0.01, **invalid_cases}
    assert_expected_outputs(
        spark, lambda v: csv_text.read_field(v, "double"), "string", cases
    )
    cases = {
        "8": 8,
        "-8": -8,
        "8.0": None,
        "8.": None,
        "1e1": None,
        "3000000000": None,
        **invalid_cases,
    }
    assert_expected_outputs(
        spark, lambda v: csv_text.read_field(v, "int"), "string", cases
    )


def test_country_is_extracted_after_last_comma(spark):
    cases = {
        "Hall 3, Bavaria, DE": "DE",
        ",jp ": "jp",
        "Nowhere": "Nowhere",
        "A,\tB": "\tB",
    }
    cases |= dict.fromkeys(["Somewhere, ", "", None], "unknown")
    assert_expected_outputs(spark, labels.country, "string", cases)


def test_reliability_tiers_include_lower_bound(spark):
    cases = {0.8999: "low", 0.9: "fair", 0.95: "good", 0.99: "top", None: "unknown"}
    assert_expected_outputs(spark, labels.reliability_tier, "double", cases)
