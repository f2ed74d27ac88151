"""Number rounding and formatting that match the daily files.

The files round the exact binary value of a double, with ties away from zero: 1.005 is really
1.00499999999999989 and gives 1.00, while 0.125 is an exact tie and gives 0.13. Spark's ``round``
differs on the first and ``format_number`` on the second, so the rounding is done arithmetically.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    floor,
    format_string,
    lit,
    nanvl,
    rint,
    signum,
    substring,
    when,
)

from offerlens.functions.binding import let

# Every integer of smaller magnitude is exactly representable as a double.
MAX_EXACT_INTEGER = 2.0**53
# Splits a double into two halves whose products with a small number are exact (Dekker, 1971).
VELTKAMP_FACTOR = 2.0**27 + 1


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(number, lit(None))


def _product_error(number: Column, scale: int) -> Column:
    """Return the floating-point error of ``number * scale`` (exact minus computed)."""
    scaled = number * VELTKAMP_FACTOR
    high = scaled - (scaled - number)
    return (high * scale - number * scale) + (number - high) * scale


def _round_scaled(magnitude: Column, scale: int) -> Column:
    """Round the exact product of ``magnitude`` and ``scale`` half up to an integer."""
    product = magnitude * scale
    nearest = rint(product)
    # Floating-point error only affects the result when the computed product is an exact tie.
    error = let(magnitude, lambda number: _product_error(number, scale))
    rounded_tie = product + when(error < 0, -0.5).otherwise(0.5)
    return (
        when(F.abs(product - nearest) == 0.5, rounded_tie)
        .otherwise(nearest)
        .cast("bigint")
    )


def round_fixed(number: Column, decimals: int) -> Column:
    """Round ``number`` to ``decimals`` places (at most 8), returning a double."""
    scale = 10**decimals
    magnitude = F.abs(number)
    rounded = signum(number) * _round_scaled(magnitude, scale) / scale
    return when(magnitude < MAX_EXACT_INTEGER / scale, rounded).otherwise(
        nan_to_null(number)
    )


def format_fixed(number: Column, decimals: int) -> Column:
    """Format ``number`` with exactly ``decimals`` places (1 to 8). NaN becomes null."""
    scale = 10**decimals
    magnitude = F.abs(number)
    integer_part = floor(magnitude)
    scaled_fraction = _round_scaled(magnitude - integer_part, scale)
    text = concat(
        when(number < 0, "-").otherwise(""),
        (integer_part + floor(scaled_fraction / scale)).cast("string"),
        lit("."),
        substring((scaled_fraction + scale).cast("string"), 2, decimals),
    )
    fallback = format_string(f"%.{decimals}f", number)
    return when(magnitude < MAX_EXACT_INTEGER, text).when(
        magnitude < float("inf"), fallback
    )


def format_plain(number: Column) -> Column:
    """Format a double in its shortest non-scientific form, e.g. 5.0 as ``5``. NaN becomes null."""
    is_integer = (F.abs(number) < MAX_EXACT_INTEGER) & (number == rint(number))
    formatted = call_function(
        "format_number", nan_to_null(number), lit("0." + "#" * 340)
    )
    return when(is_integer, number.cast("bigint").cast("string")).otherwise(formatted)
