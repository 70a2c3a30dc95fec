"""Named queries that parse landed responses and files into rows.

Reports and quarantined rows are written to ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstrata.operators.joins import join_lookup
from tickstrata.operators.profile import compute_date_coverage
from tickstrata.operators.reshape import union_all
from tickstrata.settings import START_DATE
from tickstrata.sinks.scratch import materialize
from tickstrata.sinks.warehouse import AUDIT, LANDING, QUARANTINE, Warehouse
from tickstrata.sources import (
    fallback_feed,
    macro_feed,
    primary_feed,
    responses,
    run_results,
)
from tickstrata.sources.tables import read_table

log = logging.getLogger(__name__)


def scan_primary_bars(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the primary source's CSV files as bronze bars, quarantining tickers with bad dates."""
    warehouse = Warehouse(spark, output_dir)
    source_df = read_table(spark, data_dir, "primary_bars")
    raw_df = primary_feed.read_csv(
        spark, primary_feed.write_landing_csv(source_df, warehouse.root / LANDING)
    )
    invalid_tickers_df = materialize(primary_feed.find_invalid_date_tickers(raw_df))
    quarantined_df = join_lookup(raw_df, invalid_tickers_df, "ticker", "left_semi")
    warehouse.replace_table(QUARANTINE, "primary_bars", quarantined_df)
    return primary_feed.get_valid_bars(raw_df, invalid_tickers_df, start_date)


def scan_fallback_quotes(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Return bars for every symbol the fallback source returned, including unconfigured ones."""
    payloads_df = read_table(spark, data_dir, "fallback_payloads")
    histories_df = fallback_feed.extract_symbol_histories(payloads_df, start_date)
    return fallback_feed.bars(histories_df, "symbol", "response_id")


def response_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed response from both JSON feeds and quarantine the unusable ones."""
    audit_df = _build_response_audit(spark, data_dir)
    quarantined_df = responses.filter_unusable_responses(audit_df).drop("n_elements")
    Warehouse(spark, output_dir).replace_table(QUARANTINE, "responses", quarantined_df)
    return responses.with_chosen_flag(audit_df).select(
        "feed", "response_id", "verdict", "n_elements", "chosen"
    )


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fetch attempts per series and symbol, to show whether retries are sufficient."""
    return responses.summarise_request_attempts(_build_response_audit(spark, data_dir))


def run_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test counts, model counts and health status for every past run."""
    summaries_df = run_results.summarise_runs(
        read_table(spark, data_dir, "run_results")
    )
    return run_results.with_health(summaries_df)


def _build_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    macro_df = macro_feed.judge_responses(read_table(spark, data_dir, "macro_payloads"))
    fallback_df = fallback_feed.validate_responses(
        read_table(spark, data_dir, "fallback_payloads")
    )
    return materialize(
        responses.build_audit_entries(macro_df, "macro", "code").unionByName(
            responses.build_audit_entries(fallback_df, "fallback", "symbol")
        )
    )


def _write_audit_table(warehouse: Warehouse, name: str, findings_df: DataFrame) -> None:
    if count := warehouse.replace_table(AUDIT, name, findings_df).count():
        folder = warehouse.root / AUDIT / name
        log.warning("%s %s, listed in %s", count, name.replace("_", " "), folder.path)
