"""Named queries that stream all available input and return the stored result.

Tables and checkpoints are written to ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a query with the same directory processes only new files.
``layout`` sets the partition granularity; the default depends on the shuffle partition count.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickstrata.settings import START_DATE
from tickstrata.sinks.scratch import resolve_output_folder
from tickstrata.sources.tables import read_table, stream_table
from tickstrata.streaming import health, macro, prices
from tickstrata.streaming.job import Layout


def stream_macro_ingest(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Ingest macro responses, replacing a series' bronze history with its latest usable one."""
    catalog_df = read_table(spark, data_dir, "series_catalog")
    folder = resolve_output_folder(spark, output_dir) / "macro_ingest"
    job = macro.MacroIngest(folder, catalog_df, start_date, layout)
    return job.catch_up(stream_table(spark, data_dir, "macro_payloads"))


def stream_silver_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Upsert valid bars into the silver price table, so later corrections replace stored bars."""
    job = prices.SilverPrices(
        resolve_output_folder(spark, output_dir) / "silver_prices", layout
    )
    return job.catch_up(stream_table(spark, data_dir, "market_prices"))


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Track each ticker's latest close, return and moving averages, handling out-of-order bars."""
    job = prices.LatestIndicators(
        resolve_output_folder(spark, output_dir) / "latest_indicators", layout
    )
    return job.catch_up(stream_table(spark, data_dir, "market_prices"))


def stream_weekly_closes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Aggregate closes by ticker and trading week, including all late-arriving bars."""
    job = prices.WeeklyCloses(
        resolve_output_folder(spark, output_dir) / "weekly_closes", layout
    )
    return job.catch_up(stream_table(spark, data_dir, "market_prices"))


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Count the price feed's total, invalid and late-arriving rows per ingestion hour."""
    job = prices.LoadMonitor(
        resolve_output_folder(spark, output_dir) / "load_monitor", layout
    )
    return job.catch_up(stream_table(spark, data_dir, "market_prices"))


def stream_price_fx_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Convert closes to USD at the same day's exchange rate, regardless of arrival order."""
    job = prices.DollarPrices(
        resolve_output_folder(spark, output_dir) / "dollar_prices", layout
    )
    bars_df = stream_table(spark, data_dir, "market_prices")
    readings_df = stream_table(spark, data_dir, "macro_indicators")
    return job.catch_up(job.events(bars_df, readings_df))


def stream_run_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Return each deployment's health badge and its count of consecutive unhealthy runs."""
    job = health.RunHealth(
        resolve_output_folder(spark, output_dir) / "run_health", layout
    )
    return job.catch_up(stream_table(spark, data_dir, "run_results"))
