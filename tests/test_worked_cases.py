"""Tests for analytics and audit queries on small datasets with hand-computed expected results."""

import json
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import accumulate

import pytest

from tests.support import (
    LOADED_AT,
    NAN,
    assert_rows,
    at,
    bar,
    write_input_tables,
    reading,
    table,
)
from tickstrata.analytics import queries as analytics
from tickstrata.analytics import resampling
from tickstrata.maintenance import queries as maintenance
from tickstrata.plans import history
from tickstrata.quality import queries as audits
from tickstrata.sinks.warehouse import GOLD, Warehouse
from tickstrata.sources.queries import fetch_attempts

JANUARY, FEBRUARY, MARCH, APRIL, MAY = (date(2020, month, 1) for month in range(1, 6))


def time(day_offset):
    return datetime(2020, 1, 1) + timedelta(days=day_offset)


def day(day_offset):
    return time(day_offset).date()


def make_daily_bars(ticker, closes):
    return [
        bar(time(n), ticker, close)
        for n, close in enumerate(closes)
        if close is not None
    ]


def series(name, values):
    return [
        reading(time(n), name, value)
        for n, value in enumerate(values)
        if value is not None
    ]


def make_monthly_bars(ticker, closes):
    monthly_closes = enumerate(closes, 1)
    return [
        bar(datetime(2020, n, 15), ticker, close)
        for n, close in monthly_closes
        if close is not None
    ]


def compound_returns(returns):
    return list(accumulate(returns, lambda acc, ret: acc * (1 + ret), initial=1.0))


def make_primary_bar(day_offset, close, dividend=0.0, split=0.0):
    return (
        "A.SA",
        f"{time(day_offset)}-03:00",
        close,
        close,
        close,
        close,
        1,
        dividend,
        split,
    )


def make_fallback_response(closes):
    timestamps = (
        int(time(n).replace(tzinfo=UTC).timestamp()) for n in range(len(closes))
    )
    bars = [
        {"date": ts, "close": close}
        for ts, close in zip(timestamps, closes, strict=True)
    ]
    return (
        1,
        "A",
        LOADED_AT,
        200,
        json.dumps({"results": [{"historicalDataPrice": bars}]}),
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, prices=(), **tables):
        return query(
            spark, write_input_tables(tmp_path, market_prices=prices, **tables)
        )

    return run_query


def test_sma_crossovers_alternate_and_ignore_initial_signal(run):
    prices = make_daily_bars("A", [10] * 30 + [11] * 40 + [9] * 40 + [12])
    crossovers_df = run(analytics.sma_crossovers, prices).select("date", "direction")
    assert_rows(crossovers_df, [(time(70), "down"), (time(110), "up")])


def test_weight_above_cap_is_redistributed_proportionally(run):
    volumes = {"A": 900, "B": 2, "C": 1, "D": 1}
    prices = [bar(time(0), ticker, 1, volume) for ticker, volume in volumes.items()]
    weights_df = run(analytics.capped_basket_weights, prices).select("ticker", "weight")
    assert_rows(weights_df, [("A", 0.75), ("B", 0.125), ("C", 0.0625), ("D", 0.0625)])


def test_turnover_rollup_levels_sum_to_grand_total(run):
    prices = [
        bar(time(0), "A", 2, 10),
        bar(time(31), "A", 3, 20),
        bar(time(0), "B", 5, 1),
    ]
    companies = [("A", None, "Oil")]
    rollup_df = run(analytics.turnover_rollup, prices * 2, ticker_metadata=companies)
    assert_rows(
        rollup_df,
        [
            ("sector_month", "Oil", JANUARY, 1, 1, 10, 20.0),
            ("sector_month", "Oil", FEBRUARY, 1, 1, 20, 60.0),
            ("sector_month", "Unknown", JANUARY, 1, 1, 1, 5.0),
            ("sector", "Oil", None, 1, 2, 30, 80.0),
            ("sector", "Unknown", None, 1, 1, 1, 5.0),
            ("month", None, JANUARY, 2, 2, 11, 25.0),
            ("month", None, FEBRUARY, 1, 1, 20, 60.0),
            ("total", None, None, 2, 3, 31, 85.0),
        ],
    )


def test_volume_overflowing_int64_is_kept_exact_or_nulled_and_logged(
    spark, run, caplog
):
    prices = [bar(time(n), "A", 1, 2**62) for n in range(3)]
    exact_df = resampling.resample_bars_monthly(
        history.daily_bars(table(spark, "market_prices", prices))
    )
    assert exact_df.first().volume == 3 * 2**62
    assert run(analytics.monthly_bars, prices).first().volume is None
    assert str(3 * 2**62) in caplog.text


def test_monthly_bars_ignore_missing_values_and_earlier_intraday_snapshots(run):
    prices = [bar(time(0), "A", 5, 10, open=NAN), bar("2020-01-02 10:00", "A", 99, 5)]
    prices += [
        bar("2020-01-02 16:00", "A", 7, 20, open=6, high=8),
        bar(time(2), "A", 4, None),
    ]
    assert_rows(
        run(analytics.monthly_bars, prices), [("A", JANUARY, 3, 6.0, 8.0, 4.0, 4.0, 30)]
    )


def test_constant_returns_have_exactly_zero_volatility(run):
    prices = make_daily_bars("A", [3, *(2.0**n for n in range(31))])
    rows = run(analytics.rolling_volatility, prices).orderBy("day").collect()
    assert [row.volatility_30 for row in rows[:29]] == [None] * 29
    assert rows[29].volatility_30 == pytest.approx(5 / 3 * (252 / 30) ** 0.5)
    assert rows[30].volatility_30 == 0.0


def test_max_drawdown_breaks_ties_by_earliest_bar(run):
    prices = (
        make_daily_bars("A", [8, 8, 4, 4, 8, 16, 8])
        + make_daily_bars("B", [1, 1, 2])
        + make_daily_bars("C", [4, 3])
    )
    assert_rows(
        run(analytics.max_drawdown, prices),
        [
            ("A", 0.5, time(0), time(2), time(4)),
            ("B", 0.0, None, None, None),
            ("C", 0.25, time(0), time(1), None),
        ],
    )


def test_trailing_year_window_includes_365_day_boundary(run):
    prices = [bar(time(0), "A", 10), bar(time(365), "A", 5), bar(time(366), "A", 4)]
    ranges_df = run(analytics.trailing_year_range, prices).drop(
        "ticker", "date", "close"
    )
    assert_rows(
        ranges_df, [(1, 10.0, 10.0, 0.0), (2, 10.0, 5.0, 0.5), (2, 5.0, 4.0, 0.2)]
    )


def test_basket_index_compounds_mean_of_available_returns(run):
    prices = make_daily_bars("A", [10, 11, 22]) + make_daily_bars("B", [500, None, 250])
    index_df = run(analytics.basket_index, prices, ticker_metadata=[]).filter(
        "sector IS NULL"
    )
    expected = [
        (day(0), 0, None, 100.0),
        (day(1), 1, 0.1, 110.0),
        (day(2), 2, 0.25, 137.5),
    ]
    assert_rows(index_df.drop("sector"), expected)


def test_backtest_position_uses_signal_from_previous_close(spark, run, tmp_path):
    prices = make_daily_bars("A", [10, 20, 40, 20, None, 30, 15]) + make_daily_bars(
        "FLAT", [0.1] * 3
    )
    prices += make_daily_bars("NEW", [5])
    rates = series("selic_daily", [None, None, 1.0, NAN, 2.0])
    output_dir = str(tmp_path / "warehouse")
    backtest = partial(
        analytics.backtest_trend_signal, fast=1, slow=2, output_dir=output_dir
    )
    assert_rows(
        run(backtest, prices, macro_indicators=rates),
        [
            ("A", 5, 3, 2, 2 * 0.5 * 1.02 * 0.5, 1.5, 1.01**2 * 1.02**2),
            ("FLAT", 2, 0, 0, 1.01, 1.0, 1.01),
        ],
    )
    positions_df = (
        Warehouse(spark, output_dir)
        .table(GOLD, "trend_positions")
        .filter("ticker = 'A'")
    )
    assert_rows(
        positions_df.select("day", "invested", "strategy_growth"),
        [
            (day(1), False, 1.0),
            (day(2), True, 2.0),
            (day(3), True, 1.0),
            (day(5), False, 1.02),
            (day(6), True, 0.51),
        ],
    )


def test_event_study_rolls_to_next_session_and_uses_market_calendar(run):
    # Trading sessions are days 1, 2, 5 and 6, with basket returns of 0.5, 0.5, 0.25 and -0.25.
    prices = make_daily_bars("A", [1, 2, 3, None, None, 6, 6]) + make_daily_bars(
        "B", [4, 4, None, None, None, 2, 1]
    )
    rates = [reading(time(-1), "selic_daily", 9.0)]
    rates += series("selic_daily", [1.0, 2.0, 2.0, 3.0, 2.5, 2.5, 2.50005, 7.0])
    event_study = partial(analytics.rate_change_event_study, sessions=1)
    assert_rows(
        run(event_study, prices, macro_indicators=rates),
        [
            (day(1), "A", 1.0, 0, None, 0.5, 1, 0.0),
            (day(1), "B", 1.0, 0, None, -0.5, 0, None),
            (day(3), "A", 1.0, 1, 0.0, 0.75, 1, 0.25),
            (day(3), "B", 1.0, 0, None, -0.75, 1, -0.25),
            (day(4), "A", -0.5, 1, 0.0, 0.75, 1, 0.25),
            (day(4), "B", -0.5, 0, None, -0.75, 1, -0.25),
        ],
    )


def test_missing_sessions_are_reported_only_within_ticker_date_range(run):
    prices = make_daily_bars("A", [1, 1, 1, None, 1, 1, 1]) + make_daily_bars(
        "B", [None, 1, 0, None, None, 1]
    )
    assert_rows(run(audits.missing_sessions, prices), [("B", day(1), day(5), 2)])


def test_stale_price_run_spans_days_without_close(run):
    prices = make_daily_bars("A", [1, 1, None, 1, 1, 1, 2, 2, 2, 2, 1, 1, 1, 1, 1])
    expected = [
        ("A", day(0), day(5), 1.0, 5, False),
        ("A", day(10), day(14), 1.0, 5, True),
    ]
    assert_rows(run(audits.stale_price_runs, prices), expected)


def test_skipped_run_does_not_end_or_extend_failure_streak(run):
    statuses = ["pass", "fail", "skipped", "error", "pass", "fail"]
    payloads = [
        json.dumps({"results": [{"unique_id": "test.a", "status": status}]})
        for status in statuses
    ]
    runs = [(n, "main", time(n), payload) for n, payload in enumerate(payloads)]
    streaks_df = run(audits.check_failure_streaks, run_results=runs).drop(
        "deployment", "unique_id"
    )
    assert_rows(
        streaks_df, [(1, time(1), time(3), 2, time(4)), (5, time(5), time(5), 1, None)]
    )


def test_reverting_to_earlier_value_creates_new_version(run):
    values = [1.0, 1.0, NAN, 2.0, 1.0]
    observations = [
        reading(time(0), "rate", value, time(n)) for n, value in enumerate(values)
    ]
    versions_df = run(maintenance.macro_revision_history, macro_indicators=observations)
    expected = [
        (1, 1.0, time(0), time(3)),
        (2, 2.0, time(3), time(4)),
        (3, 1.0, time(4), None),
    ]
    assert_rows(versions_df.drop("date", "series"), expected)


def test_daily_bars_deduplicate_to_latest_valid_row(run):
    prices = [bar("2020-01-01 10:00", "A", 9, 5), bar("2020-01-01 16:00", "A", 7, None)]
    prices += [
        bar("2020-01-01 16:00", "A", 7, 20, high=NAN),
        bar("2020-01-01 17:00", "A", 0),
    ]
    expected = [(day(0), "A", at("2020-01-01 16:00"), 7.0, None, 7.0, 7.0, 20, 2)]
    assert_rows(run(analytics.daily_bars, prices), expected)


def test_monthly_change_is_null_when_base_month_is_missing_or_zero(run):
    values = [
        (0, 1.0),
        (0, 3.0),
        (1, -1.0),
        (31, 0.0),
        (60, 5.0),
        (121, 6.0),
        (366, 2.0),
    ]
    observations = [reading(time(n), "rate", value) for n, value in values]
    assert_rows(
        run(analytics.macro_monthly_summary, macro_indicators=observations).drop(
            "series"
        ),
        [
            (JANUARY, 2, 1.0, -1.0, 3.0, -1.0, None, None),
            (FEBRUARY, 1, 0.0, 0.0, 0.0, 0.0, -1.0, None),
            (MARCH, 1, 5.0, 5.0, 5.0, 5.0, None, None),
            (MAY, 1, 6.0, 6.0, 6.0, 6.0, None, None),
            (day(366), 1, 2.0, 2.0, 2.0, 2.0, None, -3.0),
        ],
    )


def test_forward_fill_calendar_includes_only_days_with_observations(run):
    observations = series("early", [1.0, None, None, 0.0]) + series(
        "late", [None, -2.0, NAN]
    )
    assert_rows(
        run(analytics.fill_all_series, macro_indicators=observations),
        [
            (day(0), "early", 1.0, day(0), 1),
            (day(1), "early", 1.0, day(0), 1),
            (day(3), "early", 0.0, day(3), 2),
            (day(0), "late", None, None, 0),
            (day(1), "late", -2.0, day(1), 1),
            (day(3), "late", -2.0, day(1), 1),
        ],
    )


def test_outlier_score_uses_medians_and_requires_thirty_returns(run):
    closes = [1, 2, 2] * 10 + [64]
    prices = (
        make_daily_bars("A", closes)
        + make_daily_bars("SHORT", closes[1:])
        + make_daily_bars("FLAT", [1] * 40 + [64])
    )
    assert_rows(
        run(analytics.return_outliers, prices), [("A", day(30), 31.0, 0.0, 0.5, 62.0)]
    )


def test_sector_correlation_uses_overlapping_days(run):
    prices = make_daily_bars("A", [1, 2, 2, 1]) + make_daily_bars("B", [1, 1, 3])
    companies = [("A", None, "Oil"), ("A", None, "Steel"), ("B", None, None)]
    assert_rows(
        run(analytics.sector_correlation_matrix, prices, ticker_metadata=companies),
        [
            ("Oil", "Oil", 3, 7 / 12, 1.0),
            ("Oil", "Unknown", 2, -1.0, -1.0),
            ("Unknown", "Unknown", 2, 2.0, 1.0),
        ],
    )


def test_best_and_worst_movers_break_ties_by_ascending_ticker(run):
    prices = (
        make_daily_bars("a", [1, 2])
        + make_daily_bars("B", [2, 4])
        + make_daily_bars("c", [2, 1])
        + make_daily_bars("D", [4, 2])
    )
    expected = [
        (day(1), "best", 1, "B", 4.0, 1.0),
        (day(1), "worst", 1, "D", 2.0, -0.5),
    ]
    assert_rows(run(partial(analytics.daily_top_movers, count=1), prices), expected)


def test_momentum_forward_return_requires_consecutive_months(run):
    prices = make_monthly_bars("A", [1, 2, 3]) + make_monthly_bars("B", [2, 1, None, 5])
    assert_rows(
        run(analytics.momentum_quintiles, prices),
        [
            (FEBRUARY, 1, 1, -0.5, 0, None),
            (FEBRUARY, 3, 1, 1.0, 1, 0.5),
            (MARCH, 1, 1, 0.5, 0, None),
        ],
    )


def test_asof_join_uses_last_finite_value_and_nulls_usd_close_for_zero_rate(run):
    observations = series("selic_daily", [0.5]) + series(
        "usd_brl", [None, 4.0, NAN, 0.0]
    )
    joined_df = run(
        analytics.bars_with_macro_asof,
        make_daily_bars("A", [8] * 4),
        macro_indicators=observations,
    )
    assert_rows(
        joined_df.drop("ticker", "close"),
        [
            (time(0), 0.5, None, None, None),
            (time(1), 0.5, 4.0, None, 2.0),
            (time(2), 0.5, 4.0, None, 2.0),
            (time(3), 0.5, 0.0, None, None),
        ],
    )


def test_late_revision_does_not_override_newer_inflation_period(run):
    arrivals = enumerate([(0, 0.1), (1, 0.2), (0, 0.9), (1, 0.15)], 1)
    observations = [
        reading(time(period), "ipca_monthly", value, time(n))
        for n, (period, value) in arrivals
    ]
    inflation_df = run(
        analytics.inflation_as_known,
        make_daily_bars("A", [1] * 5),
        macro_indicators=observations,
    )
    assert_rows(
        inflation_df.drop("ticker", "close"),
        [
            (time(0), None, None),
            (time(1), 0.1, time(0)),
            (time(2), 0.2, time(1)),
            (time(3), 0.2, time(1)),
            (time(4), 0.15, time(1)),
        ],
    )


def test_real_return_requires_inflation_for_same_month(run):
    prices = make_monthly_bars("A", [10, 15, 30, None, 60])
    observations = [
        reading(time(31), "ipca_monthly", 25.0),
        reading(time(121), "ipca_monthly", 1.0),
    ]
    assert_rows(
        run(analytics.monthly_real_returns, prices, macro_indicators=observations),
        [
            ("A", JANUARY, 10.0, None, None, None),
            ("A", FEBRUARY, 15.0, 0.5, 25.0, 0.2),
            ("A", MARCH, 30.0, 1.0, None, None),
            ("A", MAY, 60.0, None, 1.0, None),
        ],
    )


def test_correlations_are_null_for_tickers_without_pairs_or_variance(run):
    prices = (
        make_daily_bars("A", [1, 2, 2, 1])
        + make_daily_bars("FLAT", [3] * 4)
        + make_daily_bars("NEW", [1])
    )
    observations = series("usd_brl", [2, 4, 4, 2]) + series("selic_daily", [None, 1, 2])
    expected = [("A", 3, -1.0, 1.0), ("FLAT", 3, None, None), ("NEW", 0, None, None)]
    result_df = run(
        analytics.ticker_macro_correlation, prices, macro_indicators=observations
    )
    assert_rows(result_df, expected)


def test_first_return_of_quarter_uses_previous_quarter_close(run):
    from_march_30 = [None] * 89 + [1, 2, 2, 1]
    tables = {
        "macro_indicators": series("usd_brl", from_march_30),
        "ticker_metadata": [],
    }
    result_df = run(
        analytics.sector_macro_correlation,
        make_daily_bars("A", from_march_30),
        **tables,
    )
    assert_rows(
        result_df,
        [("Unknown", JANUARY, 1, None, None), ("Unknown", APRIL, 2, None, 1.0)],
    )


def test_factor_regression_recovers_known_coefficients(run):
    basket_returns = [n % 3 / 100 for n in range(30)]
    fx_returns = [n % 5 / 100 for n in range(30)]

    def make_factor_bars(ticker, sign):
        returns = (
            basket + sign * (0.01 + fx / 2)
            for basket, fx in zip(basket_returns, fx_returns, strict=True)
        )
        return make_daily_bars(ticker, compound_returns(returns))

    prices = make_factor_bars("A", 1) + make_factor_bars("B", -1)
    rates = series("usd_brl", compound_returns(fx_returns))
    regression_df = run(
        analytics.ticker_factor_regression, prices, macro_indicators=rates
    )
    assert_rows(
        regression_df,
        [("A", 30, 0.01, 1.0, 0.5, 1.0), ("B", 30, -0.01, 1.0, -0.5, 1.0)],
    )


def test_failing_row_is_reported_once_per_violated_rule(run):
    prices = [bar(None, None, -1, low=0), bar(time(0), "", 5, low=NAN, high=None)]
    violations_df = run(
        audits.check_failing_rows, prices, macro_indicators=series("rate", [NAN]) * 2
    )
    rules = ["null_date", "null_ticker", "close_not_positive", "close_outside_range"]
    expected = [(rule, -1.0) for rule in rules] + [("null_value", None)] * 2
    assert_rows(violations_df.select("rule", "value"), expected)


def test_reloaded_row_counts_as_duplicate_key_but_not_new_version(run):
    prices = (
        make_daily_bars("A", [1])
        + make_daily_bars("A", [2])
        + make_daily_bars("a", [1])
    )
    prices += [bar(time(0), "A", 1, loaded_at=time(9))]
    tables = {
        "macro_indicators": [reading(None, None, NAN), reading(None, None, None)],
        "ticker_metadata": [("A", "Alpha", "Oil"), ("A", "Alfa", "Oil")]
        + [(None, "X", "Oil")] * 2,
    }
    assert_rows(
        run(audits.check_duplicate_keys, prices, **tables),
        [
            ("market_prices", time(0), "A", 3, 2),
            ("macro_indicators", None, None, 2, 1),
            ("ticker_metadata", None, "A", 2, 2),
        ],
    )


def test_unknown_key_check_uses_exact_string_match(run):
    prices = (
        make_daily_bars("A", [1])
        + make_daily_bars("a ", [1, 1, 0]) * 2
        + make_daily_bars(None, [1])
    )
    tables = {
        "macro_indicators": series("rate", [1.0, NAN]),
        "series_catalog": [("RATE", 1)],
        "ticker_universe": [("A",)],
        "ticker_metadata": [("a ", None, None), (None, None, None)],
    }
    assert_rows(
        run(audits.check_unknown_keys, prices, **tables),
        [
            ("series_not_configured", "rate", 1),
            ("ticker_not_configured", "a ", 2),
            ("ticker_without_metadata", "A", 1),
        ],
    )


def test_layer_reconciliation_counts_each_bronze_row_in_one_category(run):
    prices = make_daily_bars("A", [NAN, 1, 2, 0]) + [
        bar(time(1), "A", 3),
        bar(None, "A", 1),
    ]
    observations = series("rate", [-1.0, 0.0])
    assert_rows(
        run(audits.layer_row_reconciliation, prices, macro_indicators=observations),
        [
            ("prices", "A", 6, 1, 1, 1, 3, time(1), time(2)),
            ("macro", "rate", 2, 0, 0, 0, 2, time(0), time(1)),
        ],
    )


def test_source_difference_is_relative_to_primary_close(run):
    feeds = {
        "primary_bars": [
            make_primary_bar(n, close) for n, close in enumerate([10, 20, 30, 0])
        ],
        "fallback_payloads": [make_fallback_response([None, 20, 33, 40, 50])],
    }
    assert_rows(
        run(audits.source_reconciliation, **feeds), [("A.SA", 2, 1, 2, 1, 0.05, 0.1)]
    )


def test_close_is_adjusted_only_for_later_splits_and_valid_dividends(run):
    corporate_actions = [
        make_primary_bar(1, 1, split=2),
        make_primary_bar(2, 1, dividend=5),
        make_primary_bar(3, 1, 20),
    ]
    feeds = {
        "primary_bars": corporate_actions,
        "fallback_payloads": [make_fallback_response([40, 20, 20, 20])],
    }
    assert_rows(
        run(audits.adjust_fallback_closes, **feeds),
        [
            ("A", day(0), 40.0, 0.375, 15.0),
            ("A", day(1), 20.0, 0.75, 15.0),
            ("A", day(2), 20.0, 1.0, 20.0),
            ("A", day(3), 20.0, 1.0, 20.0),
        ],
    )


def test_metadata_upsert_overwrites_existing_values_even_with_null(run):
    existing = [
        ("A", "Alpha", "Oil"),
        ("A", "Alfa", "Steel"),
        ("B", "Beta", "Oil"),
        ("C", "C", None),
    ]
    files = [
        ("new.csv", "ticker,company_name,sector\nA,Alpha,Oil\nB,Beta,\nD,Delta,Gas\n")
    ]
    merged_df = run(
        maintenance.merge_ticker_metadata,
        ticker_metadata=existing,
        metadata_files=files,
    )
    assert_rows(
        merged_df,
        [
            ("A", "Alpha", "Oil", "Alpha", "Oil", "unchanged"),
            ("B", "Beta", None, "Beta", "Oil", "updated"),
            ("C", "C", None, "C", None, "kept"),
            ("D", "Delta", "Gas", None, None, "inserted"),
        ],
    )


def test_excess_return_requires_rate_and_ratio_requires_twenty_returns(run):
    closes = [1, 2] * 11
    prices = make_daily_bars("A", closes) + make_daily_bars("SHORT", closes[:4])
    rates = series("selic_daily", [None, None, 5.0])
    assert_rows(
        run(analytics.excess_return_ratio, prices, macro_indicators=rates),
        [
            ("A", 2020, 20, 0.2, 0.2 / 0.75 * (252 * 19 / 20) ** 0.5),
            ("SHORT", 2020, 2, 0.2, None),
        ],
    )


def test_lead_lag_scan_detects_two_session_lead(run):
    returns = [n * n % 7 / 100 for n in range(22)]
    observations = series("early", accumulate(returns[2:], initial=0.0))
    prices = make_daily_bars("A", compound_returns(returns))
    scan_df = run(
        analytics.series_lead_lag_scan, prices, macro_indicators=observations
    ).drop("series")
    expected = [(2, 20, 1.0), (3, 19, None), (4, 18, None), (5, 17, None)]
    assert_rows(scan_df.filter("lag_sessions >= 2"), expected)


def test_attempts_to_success_stops_at_first_valid_response(run):
    body = '[{"data": "02/01/2020", "valor": "1"}]'
    attempts = enumerate([(5, 503), (5, None), (5, 200), (5, 500), (6, 404)])
    responses = [(n, code, LOADED_AT, status, body) for n, (code, status) in attempts]
    result_df = run(fetch_attempts, macro_payloads=responses, fallback_payloads=[])
    counts_df = result_df.select("n_attempts", "n_failed", "attempts_to_success")
    assert_rows(counts_df, [(4, 3, 3), (1, 1, None)])


def test_freshness_threshold_depends_on_series_frequency(run):
    days = {"daily": [28, 29, 30], "monthly": [0, 30], "unlisted": [40]}
    observations = [
        reading(time(n), name, 1.0) for name, offsets in days.items() for n in offsets
    ]
    catalog = [("daily", 1), ("monthly", 2), ("absent", 3)]
    assert_rows(
        run(
            audits.series_freshness,
            macro_indicators=observations,
            series_catalog=catalog,
        ),
        [
            ("daily", day(30), 1.0, 10, "overdue"),
            ("monthly", day(30), 30.0, 10, "fresh"),
            ("absent", None, None, None, "never_loaded"),
        ],
    )


def test_missing_exchange_rate_excludes_two_observations(run):
    observations = series("usd_brl", [1, 2, None, 2, 3]) + series(
        "selic_daily", [None, None, 1]
    )
    attrition_df = run(
        audits.correlation_attrition,
        make_daily_bars("A", [1] * 6),
        macro_indicators=observations,
    )
    exclusion_reasons = [
        "no_return",
        "no_exchange_rate",
        "no_previous_rate",
        "no_macro_row",
    ]
    assert_rows(
        attrition_df,
        [("counted", 2, 2), *((reason, 1, 1) for reason in exclusion_reasons)],
    )
