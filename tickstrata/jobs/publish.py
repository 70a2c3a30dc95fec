"""Publish the dashboard datasets."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickstrata.functions.dates import format_utc_minute, timestamp_ntz_literal
from tickstrata.jobs import models
from tickstrata.operators.reshape import union_all
from tickstrata.plans import gold, reports, silver
from tickstrata.session import run_concurrently
from tickstrata.settings import FEATURED_TICKER
from tickstrata.sinks.warehouse import DASHBOARD, GOLD, Warehouse


def publish_dashboard(
    warehouse: Warehouse, run_time: datetime, ticker: str = FEATURED_TICKER
) -> DataFrame:
    """Overwrite the four dashboard datasets from the stored gold tables.

    Returns the ``manifest``, which is written last and holds row counts, date ranges and run time.
    """
    market_daily = warehouse.table(GOLD, models.MARKET_DAILY)
    macro_wide = warehouse.table(GOLD, models.MACRO_WIDE)
    correlation = warehouse.table(GOLD, models.CORRELATION)
    latest_month = warehouse.latest_period(GOLD, models.MARKET_DAILY)
    featured_prices = silver.filter_by_ticker(market_daily, ticker)
    dataset_builders = {
        "report_price_trend": lambda: reports.price_trend(
            featured_prices, gold.build_ticker_timeline(featured_prices)
        ),
        "report_macro_series": lambda: reports.macro_series(macro_wide),
        "report_latest_returns": lambda: reports.latest_returns(latest_month),
        "report_headline_stats": lambda: reports.headline_stats(correlation),
    }

    def publish_dataset(name: str) -> DataFrame:
        return _summarise_dataset(
            name, warehouse.replace_table(DASHBOARD, name, dataset_builders[name]())
        )

    summaries = run_concurrently(
        warehouse.spark, *(partial(publish_dataset, name) for name in dataset_builders)
    )
    generated_at = format_utc_minute(timestamp_ntz_literal(run_time))
    manifest = union_all(summaries).withColumn("generated_at", generated_at)
    return warehouse.replace_table(DASHBOARD, "manifest", manifest)


def _summarise_dataset(name: str, df: DataFrame) -> DataFrame:
    date_col = col("date") if "date" in df.columns else lit(None).cast("timestamp_ntz")
    return df.agg(
        lit(name).alias("dataset"),
        count("*").alias("n_rows"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
    )
