"""Test each named query against its reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

import inspect
import re

import pytest

from offerlens.plans import get_query_catalogue
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = get_query_catalogue()
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
# These queries use vectorised UDFs because column expressions cannot express their algorithms.
QUERIES_USING_PYTHON = (
    "best_value_offers",
    "comparable_machines",
    "spot_bid_backtest",
    "spot_time_to_outbid",
)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("market", ["sample", "odd", "empty"])
def test_query_returns_expected_result(
    spark, side_by_side, sample_dir, odd_dir, empty_dir, name, market
):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def check_query(name: str, market: str) -> int:
        result_df = QUERIES[name](spark, data_dirs[market])
        plan = get_physical_plan(result_df)
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
        assert name in QUERIES_USING_PYTHON or not re.search(
            "InArrow|InPandas|EvalPython", plan
        )
        sql = getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
        return (
            assert_matches_sql(result_df, sql, data_dirs[market])
            if sql
            else len(result_df.toArrow())
        )

    assert side_by_side(check_query) > 0 or market == "empty"
