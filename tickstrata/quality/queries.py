"""Named queries that audit the stored data, price sources and run history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickstrata.plans import gold, history
from tickstrata.quality import audits, continuity, incidents, listings, price_sources
from tickstrata.settings import START_DATE
from tickstrata.sinks.scratch import materialize
from tickstrata.sinks.warehouse import AUDIT, Warehouse
from tickstrata.sources import primary_feed
from tickstrata.sources.queries import scan_fallback_quotes
from tickstrata.sources.tables import read_table, read_tables


def check_failing_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bronze rows that violate a not-null or range rule to an audit table and return them."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    violations = audits.failing_rows(prices, macro)
    return Warehouse(spark, output_dir).replace_table(AUDIT, "failing_rows", violations)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in bronze and the ticker metadata, with their version counts."""
    tables = read_tables(
        spark, data_dir, "market_prices", "macro_indicators", "ticker_metadata"
    )
    return audits.find_duplicate_keys(*tables)


def check_unknown_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver series and tickers missing from the configuration or ticker metadata."""
    return audits.find_unknown_keys(
        *read_tables(spark, data_dir, "market_prices", "macro_indicators"),
        *read_tables(
            spark, data_dir, "series_catalog", "ticker_universe", "ticker_metadata"
        ),
    )


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze and silver row counts per ticker and series."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    return audits.reconcile_row_counts(prices, macro)


def correlation_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations used in the headline correlations, and exclusions by reason."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    return audits.count_observation_outcomes(
        *gold.build_correlation_inputs(prices, macro)
    )


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each configured macro series relative to its update frequency."""
    macro, catalog = read_tables(spark, data_dir, "macro_indicators", "series_catalog")
    return continuity.check_freshness(history.daily_readings(macro), catalog)


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ticker's history, where a return would span multiple sessions."""
    return continuity.find_session_gaps(read_table(spark, data_dir, "market_prices"))


def stale_price_runs(
    spark: SparkSession, data_dir: str, min_days: int = 5
) -> DataFrame:
    """Find runs of unchanged closes, which indicate a trading halt or a stale feed."""
    closes = history.daily_closes(read_table(spark, data_dir, "market_prices"))
    return continuity.find_stale_runs(closes, min_days)


def check_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the start, length and recovery time of failure streaks per check and deployment."""
    return incidents.find_failure_streaks(read_table(spark, data_dir, "run_results"))


def linked_ticker_histories(
    spark: SparkSession, data_dir: str, min_days: int = 3
) -> DataFrame:
    """Group tickers by listing to avoid double-counting renamed or misspelled tickers."""
    return listings.group_tickers_by_listing(
        read_table(spark, data_dir, "market_prices"), min_days
    )


def source_reconciliation(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Measure how much a failover would change each ticker's coverage and closes."""
    raw_primary = read_table(spark, data_dir, "primary_bars")
    invalid_date_tickers = materialize(
        primary_feed.find_invalid_date_tickers(raw_primary)
    )
    return price_sources.compare_sources(
        primary_feed.get_valid_bars(raw_primary, invalid_date_tickers, start_date),
        scan_fallback_quotes(spark, data_dir, start_date),
    )


def adjust_fallback_closes(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Adjust raw fallback closes for the splits and dividends reported by the primary source."""
    closes = price_sources.get_last_daily_closes(
        scan_fallback_quotes(spark, data_dir, start_date), "symbol"
    )
    actions = price_sources.extract_corporate_actions(
        read_table(spark, data_dir, "primary_bars")
    )
    return price_sources.adjust_closes(closes, actions)
