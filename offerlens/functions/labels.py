"""Categorical labels used to segment offers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, try_divide, when

UNKNOWN = "unknown"

# Lower bounds of the mid and expensive price bands for 1-GPU offers, in dollars per hour.
MID_PRICE = 0.40
EXPENSIVE_PRICE = 0.70

# Lower bounds of the fair, good and top reliability tiers.
RELIABILITY_EDGES = (0.9, 0.95, 0.99)


def price_band(
    price: Column, low: float = MID_PRICE, high: float = EXPENSIVE_PRICE
) -> Column:
    """Bucket a price as ``cheap`` (< low), ``mid`` or ``expensive`` (>= high); null if missing."""
    return (
        when(price < low, "cheap")
        .when(price < high, "mid")
        .when(price >= high, "expensive")
    )


def regime(spread: Column) -> Column:
    """Label a spread by its sign. ``negative`` means spot costs more than on-demand."""
    return (
        when(spread > 0, "positive")
        .when(spread == 0, "zero")
        .when(spread < 0, "negative")
    )


def country(location: Column | str) -> Column:
    """Extract the trimmed country code after a location's last comma; ``unknown`` if missing."""
    code = trim(substring_index(location, ",", -1))
    return when(code != "", code).otherwise(UNKNOWN)


def reliability_tier(
    score: Column, edges: tuple[float, float, float] = RELIABILITY_EDGES
) -> Column:
    """Bucket a score as ``low``, ``fair``, ``good`` or ``top``; ``unknown`` if null."""
    fair, good, top = edges
    return (
        when(score >= top, "top")
        .when(score >= good, "good")
        .when(score >= fair, "fair")
        .when(score < fair, "low")
        .otherwise(UNKNOWN)
    )


def percent_above(value: Column | str, base: Column | str) -> Column:
    """Return the percentage by which ``value`` exceeds ``base``, or null if ``base`` is zero."""
    return (try_divide(value, base) - 1) * 100
