"""Run the scheduled pipeline end to end."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickstrata.jobs import load, status
from tickstrata.jobs.build import build_layers
from tickstrata.jobs.publish import publish_dashboard
from tickstrata.quality.suite import build_check_suite
from tickstrata.settings import FEATURED_TICKER
from tickstrata.sinks.warehouse import Warehouse
from tickstrata.sources.run_results import SKIPPED
from tickstrata.sources.tables import read_table


def refresh(
    warehouse: Warehouse,
    data_dir: str,
    options: load.LoadOptions,
    run_time: datetime,
    gate: bool = True,
    ticker: str = FEATURED_TICKER,
) -> DataFrame:
    """Run a full refresh from the landed feeds and return the run status.

    A rejected load raises `load.IncompleteFeedError` before anything is overwritten. With
    ``gate``, if a failed check causes a model to be skipped, the dashboard keeps its previous
    data and the status reports the failure.
    """
    spark = warehouse.spark
    load.load_feeds(warehouse, data_dir, options)
    load.load_companies(warehouse, read_table(spark, data_dir, "metadata_files"))
    checks = build_check_suite(read_table(spark, data_dir, "series_catalog"))
    results = build_layers(warehouse, checks, gate)
    if results.filter(col("status") == SKIPPED).isEmpty():
        publish_dashboard(warehouse, run_time, ticker)
    run = status.get_last_build_run(warehouse, run_time)
    return status.write_status(warehouse, run, status.get_built_gold_tables(warehouse))
