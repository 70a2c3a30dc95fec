"""Publish the bronze, silver and gold layers as a single release."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickstrata.jobs import load
from tickstrata.jobs.build import build_layers
from tickstrata.quality.checks import Check
from tickstrata.quality.suite import build_check_suite
from tickstrata.session import run_concurrently
from tickstrata.sinks.releases import ReleaseStore
from tickstrata.sinks.warehouse import BRONZE, Warehouse
from tickstrata.sources.run_results import FAIL
from tickstrata.sources.tables import read_table


class ReleaseRejectedError(Exception):
    """Raised when a draft release fails a data quality check and is not published."""


def release_tables(
    releases: ReleaseStore,
    macro: DataFrame,
    prices: DataFrame,
    companies: DataFrame,
    checks: Mapping[str, Sequence[Check]] | None = None,
) -> Warehouse:
    """Publish the raw DataFrames as bronze, along with the derived silver views and gold tables.

    Any failure, including a failed check, leaves the current release unchanged.
    """
    bronze_tables = {
        "macro_indicators": macro,
        "market_prices": prices,
        "ticker_metadata": companies,
    }
    with releases.draft() as draft:
        write_tasks = (
            partial(draft.replace_table, BRONZE, *table)
            for table in bronze_tables.items()
        )
        run_concurrently(releases.spark, *write_tasks)
        _build_draft(draft, checks or {}, gate=True)
    return draft


def release_feeds(
    releases: ReleaseStore, data_dir: str, options: load.LoadOptions, gate: bool = True
) -> Warehouse:
    """Publish the landed feeds, unless the load is rejected or, with ``gate``, a check fails."""
    spark = releases.spark
    with releases.draft() as draft:
        load.load_feeds(draft, data_dir, options)
        load.load_companies(draft, read_table(spark, data_dir, "metadata_files"))
        _build_draft(
            draft,
            build_check_suite(read_table(spark, data_dir, "series_catalog")),
            gate,
        )
    return draft


def _build_draft(
    draft: Warehouse, checks: Mapping[str, Sequence[Check]], gate: bool
) -> None:
    failures = build_layers(draft, checks, gate).filter(col("status") == FAIL)
    if (
        gate
        and checks
        and (failed_ids := sorted(row.unique_id for row in failures.collect()))
    ):
        raise ReleaseRejectedError(
            f"Checks failed in {draft.root.path}: {', '.join(failed_ids)}."
        )
