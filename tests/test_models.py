"""Tests for the silver, gold and report models against hand-calculated results."""

import pytest

from tests.support import assert_rows, at, bar, reading, table, to_tuples
from tickstrata.plans import gold, reports, silver

DAYS = [
    "2024-05-28",
    "2024-05-29",
    "2024-05-30",
    "2024-05-31",
    "2024-06-03",
    "2024-06-04",
]
CLOSES = {"A.SA": [100, 110, 99, 99, 118.8, 59.4], "B.SA": [50, 0, 60, 66, 33, -1]}
RATES = {
    "selic_daily": [0.04, 0.04, None, 0.05, 0.05, 0.06],
    "usd_brl": [5, 5.5, 4.4, 4.4, 4, 5],
}


def make_rows(row_factory, values_by_name):
    return [
        row_factory(day, name, value)
        for name, values in values_by_name.items()
        for day, value in zip(DAYS, values, strict=True)
    ]


@pytest.fixture(scope="module")
def prices(spark):
    duplicates = [bar(DAYS[0], "A.SA", 90), bar(DAYS[3], "B.SA", None)]
    return table(spark, "market_prices", make_rows(bar, CLOSES) + duplicates)


@pytest.fixture(scope="module")
def daily(spark, prices):
    duplicate_ticker_rows = [("A.SA", "Alpha", "Energy"), ("A.SA", "Aardvark", None)]
    metadata_df = table(spark, "ticker_metadata", duplicate_ticker_rows)
    return gold.market_daily(
        silver.clean_bars(prices), metadata_df, gold.build_ticker_timeline(prices)
    )


@pytest.fixture(scope="module")
def wide(spark):
    rows = [*make_rows(reading, RATES), reading("2024-06-01", "ipca_monthly", 0.21)]
    macro_df = table(spark, "macro_indicators", rows)
    return gold.macro_wide(
        silver.clean_readings(macro_df), gold.build_date_timeline(macro_df)
    )


def test_returns_skip_dropped_bars_and_moving_averages_use_partial_windows(daily):
    assert_rows(
        daily.select("ticker", "company_name", "date", "daily_return", "sma_7"),
        [
            ("A.SA", "Alpha", at(DAYS[0]), None, 100.0),
            ("A.SA", "Alpha", at(DAYS[1]), 0.1, 105.0),
            ("A.SA", "Alpha", at(DAYS[2]), -0.1, 103.0),
            ("A.SA", "Alpha", at(DAYS[3]), 0.0, 102.0),
            ("A.SA", "Alpha", at(DAYS[4]), 0.2, 105.36),
            ("A.SA", "Alpha", at(DAYS[5]), -0.5, 97.7),
            ("B.SA", None, at(DAYS[0]), None, 50.0),
            ("B.SA", None, at(DAYS[2]), 0.2, 55.0),
            ("B.SA", None, at(DAYS[3]), 0.1, 176 / 3),
            ("B.SA", None, at(DAYS[4]), -0.5, 52.25),
        ],
    )


def test_moving_averages_use_row_based_windows(strained):
    bars = [bar(f"2024-01-{n:02}", "A", n) for n in range(1, 32)]
    indicators_df = gold.with_indicators(
        *gold.prepare_ordered_closes(table(strained, "market_prices", bars))
    )
    assert to_tuples(indicators_df.filter("close = 31").select("sma_7", "sma_30")) == [
        (28, 16.5)
    ]


def test_clean_bars_is_idempotent(prices):
    clean_df = silver.clean_bars(prices)
    assert_rows(silver.clean_bars(clean_df.union(clean_df)), to_tuples(clean_df))


def test_only_inflation_is_forward_filled(wide):
    assert_rows(
        wide.filter("date >= '2024-05-30' AND date < '2024-06-04'"),
        [
            (at("2024-05-30"), None, 4.4, None),
            (at("2024-05-31"), 0.05, 4.4, None),
            (at("2024-06-01"), None, None, 0.21),
            (at("2024-06-03"), 0.05, 4.0, 0.21),
        ],
    )


def test_missing_exchange_rate_also_excludes_next_observation(daily, wide):
    changes_df = gold.macro_changes(wide, gold.build_date_timeline(wide))
    correlation_df = gold.macro_market_correlation(daily, changes_df)
    assert to_tuples(correlation_df) == [
        pytest.approx((-0.901127, -0.706574, 4), abs=1e-6)
    ]
    assert dict(to_tuples(reports.headline_stats(correlation_df))) == {
        "corr_basket_selic": "-0.90",
        "corr_basket_usd_brl": "-0.71",
        "n_observations": "4",
    }


def test_latest_returns_excludes_ticker_without_bar_on_latest_day(daily):
    expected = [(1, at(DAYS[5]), DAYS[5], "A.SA", "Alpha", -50.0, "down")]
    assert_rows(reports.latest_returns(daily), expected)


def test_price_trend_is_empty_for_unknown_ticker(daily):
    bars_df = silver.filter_by_ticker(daily, "a.sa")
    assert reports.price_trend(bars_df, gold.build_ticker_timeline(bars_df)).isEmpty()
