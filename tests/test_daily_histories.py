"""Test that queries over daily closes scale their shuffle partitions with input size."""

from datetime import datetime, timedelta

from tests.support import (
    assert_rows,
    bar,
    executed_plan,
    write_input_tables,
    reading,
    shuffle_widths,
    to_tuples,
)
from tickstrata.analytics.queries import rolling_macro_correlation
from tickstrata.quality.queries import stale_price_runs

DAYS = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(70)]
TICKERS = [f"T{n}" for n in range(20)]


def test_rolling_correlation_partitions_scale_with_bar_count(spark, cramped, tmp_path):
    bars = [
        bar(day, ticker, 1.0 + n + day.day)
        for day in DAYS
        for n, ticker in enumerate(TICKERS)
    ]
    rates = [reading(day, "usd_brl", 4.0 + day.weekday()) for day in DAYS]
    input_dir = write_input_tables(tmp_path, market_prices=bars, macro_indicators=rates)
    expected = to_tuples(rolling_macro_correlation(spark, input_dir))
    assert len(expected) == 200

    correlations_df = rolling_macro_correlation(cramped, input_dir)
    # The two-partition shuffle is for the exchange rates, which have one row per day.
    assert sorted(shuffle_widths(correlations_df)) == [2, 7, 7]
    assert_rows(correlations_df, expected)

    write_input_tables(tmp_path, market_prices=bars[:1] * 600)
    assert_rows(rolling_macro_correlation(cramped, input_dir), expected)


def test_stale_run_partitions_scale_with_bar_count_without_hash_aggregation(
    cramped, tmp_path
):
    closes = [1.0] * 5 + [2.0] * 4 + [3.0 + n for n in range(55)] + [1.0] * 6
    bars = [
        bar(day, ticker, closes[n]) for n, day in enumerate(DAYS) for ticker in TICKERS
    ]
    input_dir = write_input_tables(tmp_path, market_prices=bars)
    runs_df = stale_price_runs(cramped, input_dir)
    assert shuffle_widths(runs_df) == [7, 7]
    assert "HashAggregate" not in executed_plan(runs_df)
    first_run = (DAYS[0].date(), DAYS[4].date(), 1.0, 5, False)
    last_run = (DAYS[-6].date(), DAYS[-1].date(), 1.0, 6, True)
    assert_rows(
        runs_df, [(ticker, *run) for ticker in TICKERS for run in (first_run, last_run)]
    )
    assert stale_price_runs(cramped, input_dir, min_days=1).count() == 58 * len(TICKERS)
