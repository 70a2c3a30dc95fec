"""Load the bronze layer."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.types import StructType

from tickstrata.operators.reshape import union_all
from tickstrata.quality.suite import REQUIRED_COLUMNS
from tickstrata.session import run_concurrently
from tickstrata.settings import START_DATE
from tickstrata.sinks.warehouse import (
    AUDIT,
    BRONZE,
    LANDING,
    QUARANTINE,
    TableFiles,
    Warehouse,
)
from tickstrata.sources import company_files, failover
from tickstrata.sources.extract import (
    MacroExtract,
    PriceExtract,
    extract_macro,
    extract_prices,
)
from tickstrata.sources.tables import BAR_COLUMNS, SCHEMAS, table_path

log = logging.getLogger(__name__)


class IncompleteFeedError(Exception):
    """Raised when the landed feeds are too incomplete to overwrite the bronze tables."""


@dataclass(frozen=True)
class LoadOptions:
    """Options for a bronze load.

    ``whole_days`` truncates bar timestamps to midnight. ``screen`` routes incomplete rows to
    quarantine instead of bronze, where a single one would fail a check and stop a gated build.
    """

    start_date: date = START_DATE
    whole_days: bool = False
    screen: bool = False


def load_feeds(warehouse: Warehouse, data_dir: str, options: LoadOptions) -> None:
    """Overwrite both bronze tables, or raise `IncompleteFeedError` and leave both unchanged.

    Both landed feeds are validated and staged before either table is swapped, so a failure
    does not leave new macro data with stale prices. A ticker without a source is skipped, but a
    missing series fails the load because it would silently leave a gold column null.
    """
    macro, prices = extract_validated_feeds(warehouse.spark, data_dir, options)

    def stage_feed(table: str, df: DataFrame) -> TableFiles:
        if options.screen:
            _quarantine_incomplete(warehouse, table, df)
            df = df.filter(_completeness_predicate(table))
        return warehouse.stage_table(BRONZE, table, df)

    staged_tables = run_concurrently(
        warehouse.spark,
        partial(stage_feed, "macro_indicators", macro.readings),
        partial(stage_feed, "market_prices", prices.bars.select(*BAR_COLUMNS)),
        partial(warehouse.stage_table, AUDIT, "source_outcomes", prices.outcomes),
    )
    for table in staged_tables:
        warehouse.switch_to(table)


def extract_validated_feeds(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> tuple[MacroExtract, PriceExtract]:
    """Extract both feeds, or raise `IncompleteFeedError` if either is too incomplete to load."""
    start_date = options.start_date
    macro, prices = run_concurrently(
        spark,
        lambda: _validate_macro(extract_macro(spark, data_dir, start_date)),
        lambda: _validate_prices(
            extract_prices(spark, data_dir, start_date, options.whole_days)
        ),
    )
    return macro, prices


def _validate_macro(extract: MacroExtract) -> MacroExtract:
    missing_count, example = extract.missing.agg(count("*"), F.min("series")).first()
    if missing_count:
        raise IncompleteFeedError(
            f"{missing_count} configured series have no readings, such as {example!r}."
        )
    if extract.readings.isEmpty():
        raise IncompleteFeedError("No macro series is configured.")
    return extract


def _validate_prices(extract: PriceExtract) -> PriceExtract:
    outcome_counts = dict(extract.outcomes.groupBy("outcome").count().collect())
    if set(outcome_counts) <= {failover.SKIPPED}:
        raise IncompleteFeedError("Neither price source served any configured ticker.")
    log.info("Tickers by source: %s", outcome_counts)
    return extract


def get_bronze_stats(warehouse: Warehouse) -> DataFrame:
    """Return row, distinct key and null value counts for both stored bronze tables."""
    return union_all(
        warehouse.table(BRONZE, table).agg(
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            count_distinct(key_col).alias("n_keys"),
            count_if(col(value_col).isNull()).alias("n_missing"),
        )
        for table, (_, key_col, value_col) in REQUIRED_COLUMNS.items()
    )


def load_companies(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the company table from CSV files, quarantining malformed records."""
    records = company_files.parse_records(files)
    companies, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_table(
            BRONZE, "ticker_metadata", company_files.accepted(records)
        ),
        lambda: warehouse.replace_table(
            QUARANTINE, "ticker_metadata", company_files.get_rejected_records(records)
        ),
    )
    return companies


def adopt_tables(
    warehouse: Warehouse, data_dir: str, *names: str, layer: str = BRONZE
) -> None:
    """Register existing tables from a data directory without copying their files."""
    for name in names:
        schema = StructType.fromDDL(SCHEMAS[name])
        warehouse.register_table(layer, name, table_path(data_dir, name), schema)


def adopt_screened(warehouse: Warehouse, data_dir: str, table: str) -> None:
    """Expose a stored feed's complete rows as a bronze view and quarantine the rest."""
    adopt_tables(warehouse, data_dir, table, layer=LANDING)
    _quarantine_incomplete(warehouse, table, warehouse.table(LANDING, table))
    query = f"SELECT * FROM {{landed}} WHERE {_completeness_predicate(table)}"
    warehouse.publish_view(BRONZE, table, query, landed=(LANDING, table))


def _completeness_predicate(table: str) -> str:
    """Return the predicate for complete rows as SQL, so it can also be used in a view."""
    time_col, key_col, value_col = REQUIRED_COLUMNS[table]
    return f"{time_col} IS NOT NULL AND {key_col} IS NOT NULL AND abs({value_col}) < double('inf')"


def _quarantine_incomplete(warehouse: Warehouse, table: str, df: DataFrame) -> None:
    warehouse.replace_table(
        QUARANTINE, table, df.filter(f"({_completeness_predicate(table)}) IS NOT TRUE")
    )
