"""Named queries that compute the dashboard datasets directly from the bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from tickstrata.operators.reshape import pivot_series
from tickstrata.plans import gold, reports, silver
from tickstrata.settings import EXCHANGE_RATE, FEATURED_TICKER, INTEREST_RATE
from tickstrata.sources.tables import read_table, read_tables


def report_price_trend(
    spark: SparkSession, data_dir: str, ticker: str = FEATURED_TICKER
) -> DataFrame:
    """Return one ticker's closes and moving averages for the main chart."""
    prices = silver.filter_by_ticker(
        read_table(spark, data_dir, "market_prices"), ticker
    )
    closes, timeline = gold.prepare_ordered_closes(prices)
    return reports.price_trend(gold.with_indicators(closes, timeline), timeline)


def report_macro_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro charts' interest and exchange rates at every macro date, keeping nulls."""
    readings = silver.clean_readings(read_table(spark, data_dir, "macro_indicators"))
    return reports.macro_series(pivot_series(readings, [INTEREST_RATE, EXCHANGE_RATE]))


def report_latest_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ticker returns at the latest timestamp in descending order for the bar chart."""
    prices, metadata = read_tables(spark, data_dir, "market_prices", "ticker_metadata")
    returns = gold.compute_latest_returns(prices).join(
        gold.companies(metadata), "ticker", "left"
    )
    return reports.rank_returns(returns)


def report_headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both correlations and the observation count as strings for the three tiles."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    correlation = gold.macro_market_correlation(
        *gold.build_correlation_inputs(prices, macro)
    )
    return reports.headline_stats(correlation)
