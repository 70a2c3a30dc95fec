"""Create the warehouse models: silver as views, gold as tables."""

from datetime import date

from pyspark.sql import DataFrame

from tickstrata.functions.dates import to_calendar_date, month_of
from tickstrata.plans import gold, silver
from tickstrata.sinks.warehouse import BRONZE, GOLD, SILVER, Warehouse

SILVER_MACRO = "stg_macro_indicators"
SILVER_PRICES = "stg_market_prices"
MACRO_WIDE = "gold_macro_wide"
MARKET_DAILY = "gold_market_daily"
CORRELATION = "gold_macro_market_correlation"


def publish_silver_macro(warehouse: Warehouse) -> DataFrame:
    """Publish the silver view of cleaned macro readings."""
    source_table = (BRONZE, "macro_indicators")
    query = silver.build_readings_sql(warehouse.table(*source_table))
    return warehouse.publish_view(SILVER, SILVER_MACRO, query, bronze=source_table)


def publish_silver_prices(warehouse: Warehouse) -> DataFrame:
    """Publish the silver view of cleaned price bars."""
    source_table = (BRONZE, "market_prices")
    query = silver.build_bars_sql(warehouse.table(*source_table))
    return warehouse.publish_view(SILVER, SILVER_PRICES, query, bronze=source_table)


def store_macro_wide(warehouse: Warehouse) -> DataFrame:
    """Build and write the wide macro table from the silver readings."""
    timeline = gold.build_date_timeline(warehouse.table(BRONZE, "macro_indicators"))
    macro_wide = gold.macro_wide(warehouse.table(SILVER, SILVER_MACRO), timeline)
    return warehouse.replace_table(GOLD, MACRO_WIDE, macro_wide, ["date"])


def build_market_daily(warehouse: Warehouse) -> DataFrame:
    """Compute returns and moving averages from cleaned bars, enriched with company metadata."""
    bronze_prices = warehouse.table(BRONZE, "market_prices")
    timeline = gold.build_ticker_timeline(bronze_prices)
    bars = silver.clean_bars_for_timeline(bronze_prices, timeline, with_volume=True)
    return gold.market_daily(bars, warehouse.table(BRONZE, "ticker_metadata"), timeline)


def store_market_daily(warehouse: Warehouse) -> DataFrame:
    """Write the `build_market_daily` result, partitioned by month and sorted for data skipping."""
    market_daily = build_market_daily(warehouse)
    month = month_of("date")
    return warehouse.replace_table(
        GOLD, MARKET_DAILY, market_daily, ["ticker", "date"], month
    )


def read_market_daily_for_date(warehouse: Warehouse, day: date) -> DataFrame:
    """Read the gold prices for one date, scanning only that month's partition."""
    return warehouse.period(GOLD, MARKET_DAILY, day.replace(day=1)).filter(
        to_calendar_date("date") == day
    )


def store_correlation(warehouse: Warehouse) -> DataFrame:
    """Build and write the single-row correlation table from the other two gold tables."""
    market_daily = warehouse.table(GOLD, MARKET_DAILY)
    macro_wide = warehouse.table(GOLD, MACRO_WIDE)
    changes = gold.macro_changes(macro_wide, gold.build_date_timeline(macro_wide))
    return warehouse.replace_table(
        GOLD, CORRELATION, gold.macro_market_correlation(market_daily, changes)
    )
