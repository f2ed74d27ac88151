"""Marketplace search applied to all polls at once. ``raw_offers`` retains the search fields."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnan,
    lit,
    struct,
    transform,
    when,
)

from offerlens.functions.decimals import nan_to_null
from offerlens.primitives.joins import broadcast_if_small
from offerlens.primitives.quantiles import percentiles
from offerlens.primitives.ranking import top_per_group
from offerlens.schema import SIDES

POLL_KEY = ("side", "timestamp")
LOWER_BOUND_FILTERS = {
    "min_disk_space": "disk_space",
    "min_duration": "duration",
    "min_reliability": "reliability2",
}
EQUALITY_FILTERS = ("rentable", "verified", "resource_type")


class SortKey(NamedTuple):
    """A sort field and direction. Null and NaN always sort last."""

    field: str
    descending: bool = False


CHEAPEST_FIRST = (SortKey("dph_total"), SortKey("total_flops"))
TIE_BREAKERS = tuple(map(SortKey, ("dph_total", "id", "machine_id", "num_gpus")))
COMPARED_ORDERS = {
    "cheapest": CHEAPEST_FIRST,
    "most_reliable": (SortKey("reliability2", descending=True),),
    "most_powerful": (SortKey("total_flops", descending=True),),
}


@dataclass(frozen=True)
class SearchCriteria:
    """Search settings; ``None`` disables a filter. The defaults match the collector's search."""

    gpu_names: Sequence[str] | None = ("RTX 5090",)
    min_disk_space: float | None = 8
    min_duration: float | None = 21600
    rentable: bool | None = True
    verified: bool | None = True
    min_reliability: float | None = 0.9
    max_offers: int = 512
    resource_type: str | None = "gpu"
    side: str | None = None
    order: Sequence[SortKey] | None = CHEAPEST_FIRST


DEFAULT_SEARCH = SearchCriteria()


def _build_search_predicate(get_setting: Callable[[str], Column]) -> Column:
    """Combine the lower-bound and equality filters, looking up each setting by name."""
    predicates = {
        name: (col(field) >= get_setting(name)) & ~isnan(field)
        for name, field in LOWER_BOUND_FILTERS.items()
    } | {name: col(name) == get_setting(name) for name in EQUALITY_FILTERS}
    return reduce(
        operator.and_,
        [
            get_setting(name).isNull() | predicate
            for name, predicate in predicates.items()
        ],
    )


def _build_sort_columns(
    raw_offers: DataFrame, order: Sequence[SortKey] | None
) -> list[Column]:
    def to_sort_column(key: SortKey) -> Column:
        value = (
            nan_to_null(key.field) if dtypes[key.field] == "double" else col(key.field)
        )
        return value.desc_nulls_last() if key.descending else value.asc_nulls_last()

    dtypes = dict(raw_offers.dtypes)
    return [
        to_sort_column(key) for key in dict.fromkeys([*(order or ()), *TIE_BREAKERS])
    ]


def search_offers(
    raw_offers: DataFrame, criteria: SearchCriteria = DEFAULT_SEARCH
) -> DataFrame:
    """Return offers matching all ``criteria``. Null and NaN values never match an active filter."""
    matches = raw_offers.filter(
        _build_search_predicate(lambda name: lit(getattr(criteria, name)))
    )
    if criteria.gpu_names is not None:
        matches = matches.filter(col("gpu_name").isin(list(criteria.gpu_names)))
    if criteria.side is not None:
        matches = matches.filter(col("side") == criteria.side)
    return matches


def top_k_offers(
    raw_offers: DataFrame, k: int, order: Sequence[SortKey] | None
) -> DataFrame:
    """Return the top ``k`` offers per poll and side by ``order``, with a ``rank`` column."""
    return top_per_group(
        raw_offers, POLL_KEY, _build_sort_columns(raw_offers, order), k
    )


def cheapest_offers(
    raw_offers: DataFrame, k: int = DEFAULT_SEARCH.max_offers
) -> DataFrame:
    """Return the ``k`` cheapest offers per poll and side, with a ``rank`` column.

    Ties are broken by ascending TFLOPS.
    """
    return top_k_offers(raw_offers, k, CHEAPEST_FIRST)


def search_limit_bias(
    raw_offers: DataFrame,
    criteria: SearchCriteria = DEFAULT_SEARCH,
    orders: Mapping[str, Sequence[SortKey]] = COMPARED_ORDERS,
) -> DataFrame:
    """Compare all matching offers with those collected under the result limit.

    Reports the offer count, 1-GPU supply and median 1-GPU price per sort order and poll.
    """

    def compute_metrics(offers: DataFrame, keys: list[str], suffix: str) -> DataFrame:
        is_single_gpu = col("num_gpus").eqNullSafe(1)
        offers = offers.withColumn("is_single", is_single_gpu)
        price = nan_to_null("dph_total")
        by_size = percentiles(
            offers,
            [*keys, "is_single"],
            when(is_single_gpu, price),
            {"median": 50},
            unrounded=True,
        )
        return by_size.groupBy(*keys).agg(
            F.sum("n_rows").alias(f"n_{suffix}"),
            expr("sum(if(is_single, n_rows, 0))").alias(f"supply_{suffix}"),
            F.max("median").alias(f"median_{suffix}"),
        )

    matches = search_offers(raw_offers, criteria)
    keys = ["sort_order", *POLL_KEY]
    collected_offers = reduce(
        lambda acc, df: acc.union(df),
        [
            top_k_offers(matches, criteria.max_offers, order).withColumn(
                "sort_order", lit(name)
            )
            for name, order in orders.items()
        ],
    )
    matching_metrics = compute_metrics(matches, list(POLL_KEY), "matching")
    comparison = compute_metrics(collected_offers, keys, "collected").join(
        matching_metrics, list(POLL_KEY)
    )
    metric_name_parts = product(("n", "supply", "median"), ("matching", "collected"))
    return comparison.select(*keys, *map("_".join, metric_name_parts))


def run_saved_searches(raw_offers: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each saved search's cheapest offers per poll, in a single pass over the offers.

    Searches are exploded by side and GPU model to form the join key, so an offer joins only to
    searches for its own model or for any model. Computing the size and maximum result limit of
    ``searches`` triggers Spark jobs.
    """
    wildcard_key = lit("*")

    def to_model_key(name: Column) -> Column:
        return concat(lit("="), name)

    sides = when(col("side").isNull(), lit(list(SIDES))).otherwise(array("side"))
    model_keys = coalesce(
        transform(array_distinct("gpu_names"), to_model_key), array(wildcard_key)
    )
    exploded_searches = searches.withColumn("side", explode(sides)).select(
        "search_id",
        "side",
        "max_offers",
        explode(model_keys).alias("model"),
        struct(*LOWER_BOUND_FILTERS, *EQUALITY_FILTERS).alias("settings"),
    )
    matches = (
        raw_offers.withColumn(
            "model", explode(array(to_model_key(col("gpu_name")), wildcard_key))
        )
        .join(broadcast_if_small(exploded_searches), ["side", "model"])
        .filter(_build_search_predicate(lambda name: col(f"settings.{name}")))
    )
    max_limit = searches.agg(F.max("max_offers")).first()[0] or 0
    keys = ["search_id", *POLL_KEY]
    sort_columns = _build_sort_columns(raw_offers, CHEAPEST_FIRST)
    return top_per_group(
        matches, keys, sort_columns, max_limit, col("max_offers")
    ).select(
        *keys, "rank", "id", "machine_id", nan_to_null("dph_total").alias("dph_total")
    )
