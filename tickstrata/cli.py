"""Command-line interface for running a single stage, the full pipeline, or a named query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc

from tickstrata.catalog import get_named_queries
from tickstrata.jobs import load, status
from tickstrata.jobs.build import build_layers
from tickstrata.jobs.publish import publish_dashboard
from tickstrata.jobs.refresh import refresh
from tickstrata.jobs.release import ReleaseRejectedError, release_feeds
from tickstrata.maintenance import compaction
from tickstrata.quality.suite import build_check_suite
from tickstrata.session import start_session
from tickstrata.settings import FEATURED_TICKER, START_DATE
from tickstrata.sinks.releases import ReleaseStore
from tickstrata.sinks.warehouse import TableUnavailableError, Warehouse
from tickstrata.sources import raw_files
from tickstrata.sources.run_results import FAIL
from tickstrata.sources.tables import read_table
from tickstrata.streaming.job import Layout

log = logging.getLogger(__name__)

EXIT_SUCCESS = 0
EXIT_CHECKS_FAILED = 1
EXIT_INPUT_MISSING = 3

OPTIONS = {
    "--files": {
        "required": True,
        "help": "folder of the files that the sources delivered",
    },
    "--data": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--schema-prefix": {
        "help": "put before the schemas' names; derived from the folder if absent"
    },
    "--start-date": {
        "type": date.fromisoformat,
        "default": START_DATE,
        "help": "first day loaded",
    },
    "--whole-days": {"action": "store_true", "help": "move every bar to midnight"},
    "--screen": {
        "action": "store_true",
        "help": "quarantine incomplete rows while loading",
    },
    "--report-only": {
        "action": "store_true",
        "help": "let no failed check stop the build",
    },
    "--run-time": {
        "type": datetime.fromisoformat,
        "help": "time to record, in UTC; now if absent",
    },
    "--ticker": {
        "default": FEATURED_TICKER,
        "help": "ticker of the dashboard's main chart",
    },
    "--file-bytes": {
        "type": int,
        "default": compaction.TARGET_FILE_BYTES,
        "help": "target size",
    },
    "--output": {
        "help": "new folder to write the result to as Parquet, instead of showing it"
    },
}
PARAMETER_TYPES = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Layout | None: {"type": Layout.parse, "metavar": "PERIOD:BUCKETS"},
}
WAREHOUSE_FLAGS = ("--warehouse", "--schema-prefix")
FEED_FLAGS = ("--data", "--start-date", "--whole-days", "--screen")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickstrata").setLevel(logging.INFO)
    try:
        return arguments.run(start_session(), arguments)
    except (load.IncompleteFeedError, TableUnavailableError) as error:
        log.error("Cannot %s: %s", arguments.command, error)
        return EXIT_INPUT_MISSING
    except (ReleaseRejectedError, compaction.FingerprintMismatchError) as error:
        log.error("Cannot %s: %s", arguments.command, error)
        return EXIT_CHECKS_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., int], *options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(option, **OPTIONS[option])
        return command

    add_command("gather", _gather, "--files", "--data")
    add_command("load", _load, *WAREHOUSE_FLAGS, *FEED_FLAGS)
    add_command("build", _build, *WAREHOUSE_FLAGS, "--data", "--report-only")
    add_command("publish", _publish, *WAREHOUSE_FLAGS, "--run-time", "--ticker")
    add_command("status", _status, *WAREHOUSE_FLAGS, "--run-time")
    add_command(
        "refresh",
        _refresh,
        *WAREHOUSE_FLAGS,
        *FEED_FLAGS,
        "--report-only",
        "--run-time",
        "--ticker"
    )
    add_command("release", _release, *WAREHOUSE_FLAGS, *FEED_FLAGS, "--report-only")
    add_command("roll-back", _roll_back, *WAREHOUSE_FLAGS)
    add_command("compact", _compact, *WAREHOUSE_FLAGS, "--file-bytes")
    _add_query_subcommands(add_command("query", _query))
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add a subcommand per named query, with an option for each parameter that has a default."""
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for name, query in get_named_queries().items():
        command = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        for option in ("--data", "--output"):
            command.add_argument(option, **OPTIONS[option])
        _, _, *parameters = inspect.signature(query).parameters.values()
        command.set_defaults(
            query=query, parameters=[param.name for param in parameters]
        )
        for param in parameters:
            option = "--" + param.name.replace("_", "-")
            type_kwargs = PARAMETER_TYPES.get(param.annotation, {})
            command.add_argument(
                option, default=param.default, help="default %(default)s", **type_kwargs
            )


def _gather(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Ingest raw JSON and CSV files into input tables in a new data directory."""
    raw_files.gather(spark, arguments.files, arguments.data)
    return EXIT_SUCCESS


def _load(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Overwrite the bronze tables and company metadata with the landed data."""
    warehouse = _get_warehouse(spark, arguments)
    load.load_feeds(warehouse, arguments.data, _get_load_options(arguments))
    load.load_companies(warehouse, read_table(spark, arguments.data, "metadata_files"))
    load.get_bronze_stats(warehouse).show(truncate=False)
    return EXIT_SUCCESS


def _build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Build the silver and gold layers and run data quality checks."""
    checks = build_check_suite(read_table(spark, arguments.data, "series_catalog"))
    results = build_layers(
        _get_warehouse(spark, arguments), checks, gate=not arguments.report_only
    )
    results.select("unique_id", "status", "failures").sort("unique_id").show(
        100, truncate=False
    )
    passed = results.filter(col("status") == FAIL).isEmpty()
    return EXIT_SUCCESS if passed or arguments.report_only else EXIT_CHECKS_FAILED


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Publish the dashboard datasets from the gold layer."""
    warehouse = _get_warehouse(spark, arguments)
    publish_dashboard(warehouse, _get_run_time(arguments), arguments.ticker).show(
        truncate=False
    )
    return EXIT_SUCCESS


def _status(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Write the status and badge files for the last build."""
    warehouse = _get_warehouse(spark, arguments)
    run = status.get_last_build_run(warehouse, _get_run_time(arguments))
    status.write_status(warehouse, run, status.get_built_gold_tables(warehouse)).show(
        vertical=True
    )
    return EXIT_SUCCESS


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run the full pipeline: load, build, publish and write the run status."""
    run_status = refresh(
        _get_warehouse(spark, arguments),
        arguments.data,
        _get_load_options(arguments),
        _get_run_time(arguments),
        gate=not arguments.report_only,
        ticker=arguments.ticker,
    )
    run_status.show(vertical=True)
    return (
        EXIT_SUCCESS
        if run_status.first().all_passed or arguments.report_only
        else EXIT_CHECKS_FAILED
    )


def _release(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Load and build a new release, and make it current once it is complete."""
    releases = _get_releases(spark, arguments)
    options = _get_load_options(arguments)
    release = release_feeds(
        releases, arguments.data, options, gate=not arguments.report_only
    )
    log.info("The current release is %s", release.root.path)
    return EXIT_SUCCESS


def _roll_back(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Roll back to the previous release."""
    log.info(
        "The current release is %s",
        _get_releases(spark, arguments).roll_back().root.path,
    )
    return EXIT_SUCCESS


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Compact the gold price table into a few sorted files per monthly partition."""
    warehouse = _get_warehouse(spark, arguments)
    if compaction.compact_market_daily(warehouse, arguments.file_bytes):
        compaction.summarize_monthly_layout(warehouse).sort(desc("month")).show(
            truncate=False
        )
    else:
        log.info("The gold prices are compact already.")
    return EXIT_SUCCESS


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a named query. Use `query --help` to list the available queries."""
    parameters = {name: getattr(arguments, name) for name in arguments.parameters}
    result = arguments.query(spark, arguments.data, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
    return EXIT_SUCCESS


def _get_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.schema_prefix)


def _get_releases(spark: SparkSession, arguments: argparse.Namespace) -> ReleaseStore:
    return ReleaseStore(spark, arguments.warehouse, arguments.schema_prefix)


def _get_load_options(arguments: argparse.Namespace) -> load.LoadOptions:
    return load.LoadOptions(
        arguments.start_date, arguments.whole_days, arguments.screen
    )


def _get_run_time(arguments: argparse.Namespace) -> datetime:
    return arguments.run_time or datetime.now(UTC)
