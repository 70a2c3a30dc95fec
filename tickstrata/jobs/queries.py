"""Named queries that run a pipeline stage and return its stored output.

The warehouse root is ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
"""

import logging
from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tickstrata.jobs import load, models, status
from tickstrata.jobs.build import build_layers, get_built_models
from tickstrata.jobs.publish import publish_dashboard
from tickstrata.jobs.refresh import refresh
from tickstrata.literals import create_local_dataframe
from tickstrata.operators.reshape import pivot_series, union_all
from tickstrata.plans import gold, silver
from tickstrata.quality.suite import REQUIRED_COLUMNS, build_check_suite
from tickstrata.session import run_concurrently
from tickstrata.settings import INTEREST_RATE, SNAPSHOT_TIME, START_DATE
from tickstrata.sinks.scratch import resolve_output_folder
from tickstrata.sinks.warehouse import BRONZE, GOLD, Warehouse
from tickstrata.sources.run_results import COUNT_COLUMNS
from tickstrata.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

FEEDS = tuple(REQUIRED_COLUMNS)
LOAD_REPORT_SCHEMA = (
    "table_name STRING, status STRING, n_rows BIGINT, n_keys BIGINT, n_missing BIGINT"
)
REFRESH_REPORT_SCHEMA = """
    macro_rows BIGINT, price_rows BIGINT, market_daily_rows BIGINT, macro_wide_rows BIGINT,
    corr_basket_selic DOUBLE, corr_basket_usd_brl DOUBLE, n_observations BIGINT,
    tests_passed BIGINT, tests_total BIGINT, message STRING
"""


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
    gate: bool = False,
) -> DataFrame:
    """Run the full pipeline and return one summary row, or no rows if the load is rejected."""
    warehouse = Warehouse(spark, output_dir)
    empty_report = create_local_dataframe(spark, [], REFRESH_REPORT_SCHEMA)
    try:
        run_status = refresh(
            warehouse, data_dir, load.LoadOptions(start_date), run_time, gate
        )
    except load.IncompleteFeedError as error:
        log.warning("Load refused: %s", error)
        return empty_report
    metric_dfs = [
        run_status,
        warehouse.table(BRONZE, "macro_indicators").agg(count("*").alias("macro_rows")),
        warehouse.table(BRONZE, "market_prices").agg(count("*").alias("price_rows")),
    ]
    if models.CORRELATION in get_built_models(warehouse):
        metric_dfs.append(warehouse.table(GOLD, models.CORRELATION))
    metrics = {
        name: value for df in metric_dfs for name, value in df.first().asDict().items()
    }
    return create_local_dataframe(
        spark,
        [[metrics.get(name) for name in empty_report.columns]],
        REFRESH_REPORT_SCHEMA,
    )


def load_bronze(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite both bronze tables from the landed feeds and report load status and counts."""
    warehouse = Warehouse(spark, output_dir)
    try:
        load.load_feeds(warehouse, data_dir, load.LoadOptions(start_date))
    except load.IncompleteFeedError as error:
        log.warning("Load refused: %s", error)
        report_rows = [(feed, "refused", None, None, None) for feed in FEEDS]
        return create_local_dataframe(spark, report_rows, LOAD_REPORT_SCHEMA)
    return load.get_bronze_stats(warehouse).select(
        "table_name", lit("replaced").alias("status"), "n_rows", "n_keys", "n_missing"
    )


def load_ticker_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the company table from its CSV files."""
    files = read_table(spark, data_dir, "metadata_files")
    return load.load_companies(Warehouse(spark, output_dir), files)


def stg_macro_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver macro view: drop missing readings and deduplicate by date and series."""
    return models.publish_silver_macro(
        _create_warehouse_from_inputs(spark, data_dir, output_dir, "macro_indicators")
    )


def stg_market_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the silver price view: keep positive closes and deduplicate bars by date and ticker."""
    return models.publish_silver_prices(
        _create_warehouse_from_inputs(spark, data_dir, output_dir, "market_prices")
    )


def gold_market_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the gold price table: cleaned bars with company, sector, return and moving averages."""
    warehouse = _create_warehouse_from_inputs(
        spark, data_dir, output_dir, "market_prices", "ticker_metadata"
    )
    models.publish_silver_prices(warehouse)
    return models.store_market_daily(warehouse)


def gold_macro_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the gold macro table: interest rate, FX rate and forward-filled inflation per date."""
    warehouse = _create_warehouse_from_inputs(
        spark, data_dir, output_dir, "macro_indicators"
    )
    models.publish_silver_macro(warehouse)
    return models.store_macro_wide(warehouse)


def gold_macro_market_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate equal-weighted basket returns with interest rate and exchange rate changes."""
    prices, macro = read_tables(spark, data_dir, "market_prices", "macro_indicators")
    correlation = gold.macro_market_correlation(
        *gold.build_correlation_inputs(prices, macro)
    )
    return Warehouse(spark, output_dir).replace_table(
        GOLD, models.CORRELATION, correlation
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build in report-only mode and return the results of all 21 data quality checks."""
    warehouse = _create_warehouse_from_inputs(
        spark, data_dir, output_dir, *FEEDS, "ticker_metadata"
    )
    checks = build_check_suite(read_table(spark, data_dir, "series_catalog"))
    results = build_layers(warehouse, checks, gate=False).filter(
        col("check_name").isNotNull()
    )
    return results.select(
        "relation", "check_name", "column_names", "failures", "status"
    )


def gated_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run two builds with blocking checks: on raw bronze, and with incomplete rows quarantined."""
    root = resolve_output_folder(spark, output_dir)
    checks = build_check_suite(read_table(spark, data_dir, "series_catalog"))

    def build_variant(
        variant: str, register_feed: Callable[[Warehouse, str, str], None]
    ) -> DataFrame:
        warehouse = _create_warehouse_from_inputs(
            spark, data_dir, (root / variant).path, "ticker_metadata"
        )
        run_concurrently(
            spark,
            *(partial(register_feed, warehouse, data_dir, feed) for feed in FEEDS)
        )
        results = build_layers(warehouse, checks)
        return results.select(
            lit(variant).alias("variant"), "unique_id", "status", "failures"
        )

    variants = {"raw": load.adopt_tables, "screened": load.adopt_screened}
    return union_all(
        run_concurrently(
            spark, *(partial(build_variant, *item) for item in variants.items())
        )
    )


def publish_dashboard_data(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = SNAPSHOT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the gold tables, publish the four dashboard datasets, and return their manifest."""
    warehouse = _create_warehouse_from_inputs(
        spark, data_dir, output_dir, *FEEDS, "ticker_metadata"
    )
    build_layers(warehouse, checks={})
    return publish_dashboard(warehouse, run_time)


def write_run_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the status and badge files for the latest run in the history."""
    runs, prices, macro = read_tables(
        spark, data_dir, "run_results", "market_prices", "macro_indicators"
    )
    # Only row counts are needed, so these plans match the gold tables' rows with fewer columns.
    row_count_dfs = {
        models.MARKET_DAILY: silver.clean_closes(prices),
        models.MACRO_WIDE: pivot_series(silver.clean_readings(macro), [INTEREST_RATE]),
    }
    run_status = status.write_status(
        Warehouse(spark, output_dir), status.get_latest_run(runs), row_count_dfs
    )
    return run_status.select(
        "run_id",
        "last_run_utc",
        *COUNT_COLUMNS,
        *status.SIZE_COLUMNS.values(),
        "message",
        "color"
    )


def _create_warehouse_from_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None, *tables: str
) -> Warehouse:
    """Create a warehouse with the given input tables registered as its bronze layer."""
    warehouse = Warehouse(spark, output_dir)
    load.adopt_tables(warehouse, data_dir, *tables)
    return warehouse
