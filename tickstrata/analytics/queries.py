"""Named queries that analyse the price and macro histories."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tickstrata.analytics import (
    backtest,
    baskets,
    cross_section,
    events,
    exposure,
    resampling,
    risk,
    trading,
    trend,
    valuation,
)
from tickstrata.functions.dates import to_calendar_date, truncate_date
from tickstrata.operators.ranges import compute_trailing_range
from tickstrata.operators.smoothing import with_exponential_averages
from tickstrata.plans import gold, history
from tickstrata.settings import AVERAGE_LENGTHS
from tickstrata.sinks.scratch import materialize
from tickstrata.sinks.warehouse import GOLD, Warehouse
from tickstrata.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one bar per ticker and calendar day, regardless of the source's time of day."""
    return resampling.resample_bars_daily(read_table(spark, data_dir, "market_prices"))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one OHLCV bar per ticker and month."""
    prices = read_table(spark, data_dir, "market_prices")
    bars = resampling.resample_bars_monthly(history.daily_bars(prices))
    return _cast_volume_to_long(bars, "ticker", "month")


def macro_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each macro series by month, with month-over-month and year-over-year changes."""
    macro = read_table(spark, data_dir, "macro_indicators")
    return resampling.resample_series_monthly(history.daily_readings(macro))


def fill_all_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every macro series onto a shared calendar."""
    macro = read_table(spark, data_dir, "macro_indicators")
    return resampling.forward_fill_to_shared_calendar(history.daily_readings(macro))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the bars where a ticker's 7-bar moving average crosses its 30-bar moving average."""
    return trend.find_crossovers(
        *gold.prepare_ordered_closes(_read_valid_bars(spark, data_dir))
    )


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7- and 30-bar exponential moving averages."""
    closes, timeline = gold.prepare_ordered_closes(_read_valid_bars(spark, data_dir))
    spans = {f"ema_{length}": length for length in AVERAGE_LENGTHS}
    return with_exponential_averages(closes, timeline, "close", spans).select(
        "ticker", "date", "close", *spans
    )


def trailing_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low at each bar, and the close's drawdown from that high."""
    ranges = compute_trailing_range(
        _read_valid_bars(spark, data_dir), "ticker", "date", "close", days=365
    )
    renames = {"n_rows": "n_bars", "high": "year_high", "low": "year_low"}
    below_high = (col("high") - col("close")) / col("high")
    return ranges.withColumn("below_high", below_high).withColumnsRenamed(renames)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with peak, trough and recovery dates."""
    return trend.compute_max_drawdowns(
        *gold.prepare_ordered_closes(_read_valid_bars(spark, data_dir))
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's annualised volatility over its trailing 30 daily returns."""
    return risk.compute_rolling_volatility(_read_daily_returns(spark, data_dir))


def return_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 10
) -> DataFrame:
    """Find each ticker's outlier returns, such as decimal-point errors and unadjusted splits."""
    return risk.find_outliers(_read_daily_returns(spark, data_dir), threshold)


def excess_return_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean excess return and Sharpe ratio per ticker and year."""
    return risk.compute_sharpe_ratios(
        _read_daily_returns(spark, data_dir), _read_interest_rates(spark, data_dir)
    )


def backtest_trend_signal(
    spark: SparkSession,
    data_dir: str,
    fast: int = AVERAGE_LENGTHS[0],
    slow: int = AVERAGE_LENGTHS[1],
    output_dir: str | None = None,
) -> DataFrame:
    """Backtest each ticker's moving average crossover strategy against buy-and-hold and cash."""
    closes = history.daily_closes(read_table(spark, data_dir, "market_prices"))
    positions = backtest.compute_daily_positions(
        closes, _read_interest_rates(spark, data_dir), fast, slow
    )
    warehouse = Warehouse(spark, output_dir)
    stored = warehouse.replace_table(
        GOLD, "trend_positions", positions, ["ticker", "day"]
    )
    return backtest.outcomes(stored)


def rate_change_event_study(
    spark: SparkSession, data_dir: str, min_change: float = 0.0001, sessions: int = 5
) -> DataFrame:
    """Compute each ticker's abnormal returns against the basket around interest rate changes."""
    changes = events.find_rate_changes(
        read_table(spark, data_dir, "macro_indicators"), min_change
    )
    return events.compute_abnormal_returns(
        _read_daily_returns(spark, data_dir), changes, sessions
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return quantiles (historical value at risk) per sector and month."""
    return risk.compute_monthly_quantiles(_read_sector_returns(spark, data_dir))


def basket_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-weighted daily returns and index levels for the market and each sector."""
    prices, metadata = read_tables(spark, data_dir, "market_prices", "ticker_metadata")
    closes = history.with_daily_return(history.daily_closes(prices))
    return baskets.compute_index_levels(history.with_sector(closes, metadata))


def sector_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlation and covariance between equal-weighted sector baskets."""
    return baskets.compute_sector_correlations(_read_sector_returns(spark, data_dir))


def capped_basket_weights(
    spark: SparkSession, data_dir: str, cap_multiple: float = 3
) -> DataFrame:
    """Compute monthly basket weights by turnover, with a cap on each ticker's weight."""
    turnover = trading.compute_monthly_turnover(
        read_table(spark, data_dir, "market_prices")
    )
    return baskets.compute_capped_weights(turnover, cap_multiple)


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and turnover by sector and month, with subtotals and a grand total."""
    prices, metadata = read_tables(spark, data_dir, "market_prices", "ticker_metadata")
    turnover = history.with_sector(trading.compute_monthly_turnover(prices), metadata)
    return _cast_volume_to_long(
        trading.compute_turnover_totals(turnover), "level", "sector", "month"
    )


def approx_active_tickers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct traded tickers per day, month and year from stored daily sketches."""
    sketches = trading.daily_ticker_sketches(
        read_table(spark, data_dir, "market_prices")
    )
    stored = Warehouse(spark, output_dir).replace_table(
        GOLD, "daily_ticker_sketches", sketches
    )
    return trading.active_tickers(stored)


def daily_top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` best and worst performers for each day."""
    return cross_section.get_top_movers(_read_daily_returns(spark, data_dir), count)


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure momentum as the mean next-month return of each monthly return quintile."""
    prices = read_table(spark, data_dir, "market_prices")
    return cross_section.compute_momentum_quintiles(history.monthly_returns(prices))


def bars_with_macro_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the as-of interest rate, exchange rate, inflation and USD close."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    return valuation.with_latest_macro(prices, macro)


def inflation_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each bar with the point-in-time inflation reading available at its timestamp."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    return valuation.with_published_inflation(prices, macro)


def monthly_real_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's nominal and inflation-adjusted monthly returns."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    return valuation.compute_real_returns(history.monthly_returns(prices), macro)


def ticker_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each ticker's returns with the interest rate and exchange rate changes."""
    prices = read_table(spark, data_dir, "market_prices")
    closes = history.with_daily_return(history.daily_closes(prices))
    return exposure.compute_macro_correlations(
        closes, _read_fx_changes(spark, data_dir), "daily_return", "ticker"
    )


def sector_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sector returns with the interest rate and exchange rate changes by quarter."""
    sector_returns = gold.basket_returns(
        _read_sector_returns(spark, data_dir), "sector", "day"
    )
    quarter = truncate_date("quarter", "day").alias("quarter_start")
    fx_changes = _read_fx_changes(spark, data_dir)
    correlations = exposure.compute_macro_correlations(
        sector_returns, fx_changes, "basket_return", "sector", quarter
    )
    return correlations.filter(col("n_observations") > 0)


def rolling_macro_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's 60-session rolling correlation with exchange rate changes."""
    return exposure.compute_rolling_correlation(
        _read_daily_returns(spark, data_dir), _read_fx_changes(spark, data_dir)
    )


def series_lead_lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate changes in each macro series with same-day and subsequent basket returns."""
    readings = history.daily_readings(read_table(spark, data_dir, "macro_indicators"))
    return exposure.compute_lagged_correlations(
        _read_daily_returns(spark, data_dir), readings
    )


def ticker_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each ticker's returns on basket returns and exchange rate changes."""
    return exposure.fit_factor_regressions(
        _read_daily_returns(spark, data_dir), _read_fx_changes(spark, data_dir)
    )


def _read_valid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.valid_bars(read_table(spark, data_dir, "market_prices"))


def _read_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_returns(read_table(spark, data_dir, "market_prices"))


def _read_sector_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    metadata = read_table(spark, data_dir, "ticker_metadata")
    return history.with_sector(_read_daily_returns(spark, data_dir), metadata)


def _read_interest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    days = prices.select(to_calendar_date("date").alias("day"))
    return risk.get_rates_as_of(history.daily_rates(macro), days)


def _read_fx_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.exchange_rate_changes(
        read_table(spark, data_dir, "macro_indicators")
    )


def _cast_volume_to_long(totals: DataFrame, *keys: str) -> DataFrame:
    """Cast decimal volumes to long, setting overflowing values to null and logging a warning."""
    totals = materialize(totals)
    long_volume = col("volume").try_cast("long")
    overflows = totals.filter(col("volume").isNotNull() & long_volume.isNull())
    count, largest = overflows.agg(F.count("*"), F.max(struct("volume", *keys))).first()
    if count:
        log.warning(
            "%d volume totals exceed 64 bits and are left null, such as %s",
            count,
            largest,
        )
    return totals.withColumn("volume", long_volume)
