"""Named queries that write a table, update it and return the result.

Tables are written to ``output_dir``, by default a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tickstrata.maintenance import revisions
from tickstrata.maintenance.incremental import IncrementalIndicators
from tickstrata.session import run_concurrently
from tickstrata.settings import START_DATE
from tickstrata.sinks.scratch import resolve_output_folder
from tickstrata.sinks.warehouse import SILVER, Warehouse
from tickstrata.sources import company_files, macro_feed
from tickstrata.sources.tables import read_table, read_tables

BACKFILL_START = date(2020, 10, 1)
FIRST_BUILD_CUT_OFF = datetime(2020, 12, 1)


def incremental_market_daily(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = FIRST_BUILD_CUT_OFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Build indicators from rows loaded before ``cut_off``, then apply the rest incrementally."""
    prices_df = read_table(spark, data_dir, "market_prices")
    indicators = IncrementalIndicators(
        resolve_output_folder(spark, output_dir) / "market_indicators"
    )
    indicators.build(prices_df, cut_off)
    indicators.update(prices_df)
    return indicators.table.read()


def macro_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each macro reading with its validity interval."""
    versions_df = revisions.build_reading_history(
        read_table(spark, data_dir, "macro_indicators")
    )
    return Warehouse(spark, output_dir).replace_table(
        SILVER, "macro_revisions", versions_df
    )


def merge_ticker_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the newer company snapshot into the stored company list."""
    stored_df, files_df = read_tables(
        spark, data_dir, "ticker_metadata", "metadata_files"
    )
    snapshot_df = company_files.accepted(company_files.parse_records(files_df))
    merged_df = revisions.merge_companies(stored_df, snapshot_df)
    return Warehouse(spark, output_dir).replace_table(SILVER, "companies", merged_df)
