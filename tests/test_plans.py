"""Tests that physical plans use scans, shuffles and joins that scale to large inputs."""

import re

import pytest

from tests.support import executed_plan
from tickstrata.catalog import get_named_queries
from tickstrata.jobs import load, models
from tickstrata.sinks.warehouse import Warehouse

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: executed_plan(QUERIES[name](spark, data_dir))


def test_deduplication_returns_and_averages_share_one_shuffle_and_sort(plan_of):
    plan = plan_of("sma_crossovers")
    assert plan.count("Exchange") == plan.count("Sort [") == 1
    assert "ReadSchema: struct<date:timestamp_ntz,ticker:string,close:double>" in plan


def test_ticker_filter_is_pushed_down_through_silver_model(plan_of):
    [scan_filter] = re.findall(
        r"Filter (.*)\n.*\n.*FileScan", plan_of("filter_one_ticker")
    )
    assert "ZORVA3.SA" in scan_filter


def test_top_movers_applies_partial_aggregation_and_group_limit_before_shuffle(plan_of):
    plan = plan_of("daily_top_movers")
    assert "partial_max" in plan and re.search(r"WindowGroupLimit.*Partial", plan)
    assert plan.count("FileScan") == 1


def test_event_study_uses_broadcast_join_to_avoid_shuffling_returns(plan_of):
    plan = plan_of("rate_change_event_study")
    assert re.search(r"BroadcastHashJoin \[day#.*Inner", plan)
    assert not re.search(
        r"(SortMerge|ShuffledHash)Join.*Inner|Cartesian|NestedLoop", plan
    )


def test_response_is_parsed_once_without_python_udfs(plan_of):
    plan = plan_of("scan_fallback_quotes")
    assert plan.count("from_json(StructField(body,") == 1
    assert "Python" not in plan and "EqualTo(http_status,200)" in plan


@pytest.mark.parametrize(("session", "passes"), [("spark", 1), ("strained", 2)])
def test_gold_shuffles_bars_once_and_skewed_tickers_twice(
    request, data_dir, session, passes
):
    warehouse = Warehouse(request.getfixturevalue(session))
    load.adopt_tables(warehouse, data_dir, "market_prices", "ticker_metadata")
    plan = executed_plan(models.build_market_daily(warehouse))
    assert len(re.findall(r"FileScan parquet \S*market_prices", plan)) == passes
    # The other exchanges shuffle ticker metadata and the few overlap rows between adjacent segments.
    assert plan.count("Exchange hashpartitioning") <= (2 if passes == 1 else 6)


@pytest.mark.parametrize(
    "name", ["fill_all_series", "bars_with_macro_asof", "sector_correlation_matrix"]
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, name):
    assert not re.search("Cartesian|NestedLoop", plan_of(name))
