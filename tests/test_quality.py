"""Tests for data quality checks and the matching rule that groups tickers by listing."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from tests.support import NAN, assert_rows, bar, table
from tickstrata.literals import create_local_dataframe
from tickstrata.quality import checks
from tickstrata.quality.listings import group_tickers_by_listing
from tickstrata.sinks.scratch import ScratchCopy

SCHEMA = "key INT, series STRING, value DOUBLE"
ROWS = [
    (1, "usd", 1.0),
    (1, "x", 0.0),
    (None, "x", -1.0),
    (None, None, None),
    (2, "usd", NAN),
]


@pytest.fixture(scope="module")
def failures(spark):
    accepted_df = create_local_dataframe(
        spark, [("usd",), ("usd",), (None,)], "series STRING"
    )
    return {
        checks.NotNull("key"): 2,
        checks.NotNull("value"): 2,
        checks.Unique("key"): 1,
        checks.UniqueCombination("key"): 2,
        checks.UniqueCombination("key", "series"): 0,
        checks.AcceptedValues("series", accepted_df): 1,
        checks.Between("value", low=0, strictly=True): 2,
        checks.Between("key", low=1, high=1): 1,
    }


def test_each_check_returns_its_violations(spark, failures):
    df = create_local_dataframe(spark, ROWS, SCHEMA)
    assert {check: check.violations(df).count() for check in failures} == failures


@pytest.mark.parametrize("rows", [ROWS, []])
def test_count_failures_matches_per_check_violation_counts(spark, failures, rows):
    counts_df = checks.count_failures(
        create_local_dataframe(spark, rows, SCHEMA), list(failures)
    )
    expected = [
        (check.name, ",".join(check.columns), n if rows else 0)
        for check, n in failures.items()
    ]
    assert_rows(counts_df, expected)


def brute_force_groups(bars):
    bars_by_ticker = defaultdict(set)
    for timestamp, ticker, *values in bars:
        bars_by_ticker[ticker].add((timestamp.date(), *values))
    group_by_ticker = {ticker: {ticker} for ticker in bars_by_ticker}
    for left, right in combinations(bars_by_ticker, 2):
        if len({day for day, *_ in bars_by_ticker[left] & bars_by_ticker[right]}) >= 3:
            merged = group_by_ticker[left] | group_by_ticker[right]
            group_by_ticker.update(dict.fromkeys(merged, merged))
    return [
        (ticker, min(members), len(members))
        for ticker, members in group_by_ticker.items()
    ]


def test_links_tickers_when_another_ticker_sorts_first_on_each_shared_day(spark):
    days = ["2020-01-01", "2020-01-02", "2020-01-03"]
    bars = [
        bar(day, ticker, 5)
        for day, first in zip(days, "ABC")
        for ticker in (first, "Y", "Z")
    ]
    bars += [
        bar(f"2020-02-01 0{hour}:00", ticker, hour)
        for hour in (1, 2, 3)
        for ticker in "AB"
    ]
    expected = [
        ("A", "A", 1),
        ("B", "B", 1),
        ("C", "C", 1),
        ("Y", "Y", 2),
        ("Z", "Y", 2),
    ]
    assert_rows(group_tickers_by_listing(table(spark, "market_prices", bars)), expected)


@pytest.mark.parametrize("few_holders", [2, 16])
def test_listing_groups_match_brute_force_with_duplicate_and_placeholder_bars(
    spark, few_holders
):
    rng = random.Random(1)
    tickers = [f"T{n:02}" for n in range(60)]
    bars = [
        bar(f"2020-01-{day:02}", ticker, rng.randint(1, 9))
        for ticker in tickers
        for day in rng.sample(range(1, 29), 9)
    ]
    bars += [bar("2020-02-01", ticker, 1) for ticker in tickers[:25]]
    bars += [
        bar(f"2020-03-0{day}", f"COPY{n}", day)
        for n in range(80)
        for day in (1, 2, 3, 4)
    ]
    expected = brute_force_groups(bars)
    assert len({size for *_, size in expected}) > 3
    assert_rows(
        group_tickers_by_listing(table(spark, "market_prices", bars), 3, few_holders),
        expected,
    )


def test_links_sparse_placeholder_bars_without_materializing_all_pairs(
    spark, monkeypatch
):
    materialized_counts = []

    def init_and_record_count(scratch_copy, df, original_init=ScratchCopy.__init__):
        original_init(scratch_copy, df)
        materialized_counts.append(scratch_copy.rows.count())

    rng = random.Random(0)
    days_by_ticker = {
        f"T{n:04}": frozenset(rng.sample(range(1, 29), 3)) for n in range(3000)
    }
    bars = [
        bar(f"2020-01-{day:02}", ticker, 1)
        for ticker in days_by_ticker
        for day in days_by_ticker[ticker]
    ]
    tickers_by_days = defaultdict(list)
    for ticker in days_by_ticker:
        tickers_by_days[days_by_ticker[ticker]].append(ticker)
    monkeypatch.setattr(ScratchCopy, "__init__", init_and_record_count)
    expected = [
        (ticker, group[0], len(group))
        for group in tickers_by_days.values()
        for ticker in group
    ]
    assert_rows(group_tickers_by_listing(table(spark, "market_prices", bars)), expected)
    assert max(materialized_counts) <= len(bars)
