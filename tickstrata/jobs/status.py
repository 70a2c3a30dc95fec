"""Write the status file and health badge for a pipeline run."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit, when

from tickstrata.functions.dates import format_utc_second, timestamp_ntz_literal
from tickstrata.jobs import models
from tickstrata.jobs.build import RESULTS_FILE, get_built_models
from tickstrata.literals import create_local_dataframe
from tickstrata.sinks.warehouse import AUDIT, GOLD, Warehouse
from tickstrata.sources import run_results

STATUS_FILE = "status/status.json"
BADGE_FILE = "status/badge.json"

# Maps each reported gold table to the column that holds its row count.
SIZE_COLUMNS = {
    models.MARKET_DAILY: "market_daily_rows",
    models.MACRO_WIDE: "macro_wide_rows",
}

# Static fields and colours for the badge endpoint file.
BADGE_FIELDS = {"schemaVersion": 1, "label": "pipeline"}
HEALTHY_COLOR = "brightgreen"
UNHEALTHY_COLOR = "red"


def get_latest_run(runs: DataFrame) -> DataFrame:
    """Return the most recently finished run, without parsing any results files."""
    return runs.orderBy(desc("finished_at"), desc("run_id")).limit(1)


def get_last_build_run(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return the last build as a run record; ``payload`` is null if it wrote no results."""
    payload = (warehouse.root / RESULTS_FILE).read_text()
    run = create_local_dataframe(warehouse.spark, [(payload,)], "payload STRING")
    return run.withColumn("finished_at", timestamp_ntz_literal(run_time))


def get_built_gold_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the gold tables in ``SIZE_COLUMNS`` that the last build produced."""
    built_models = get_built_models(warehouse).intersection(SIZE_COLUMNS)
    return {name: warehouse.table(GOLD, name) for name in built_models}


def run_status(run: DataFrame, gold_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a run's time, counts, health and gold row counts (null for a missing table)."""
    row_counts = {
        column: (
            gold_tables[name].agg(count("*")).scalar()
            if name in gold_tables
            else lit(None).cast("long")
        )
        for name, column in SIZE_COLUMNS.items()
    }
    return run_results.with_health(run_results.summarise_runs(run)).withColumns(
        {
            "last_run_utc": format_utc_second("finished_at"),
            "color": when(col("all_passed"), HEALTHY_COLOR).otherwise(UNHEALTHY_COLOR),
            **row_counts,
        }
    )


def write_status(
    warehouse: Warehouse, run: DataFrame, gold_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Save a run's status to the audit table and overwrite the status and badge files.

    If ``run`` is empty, the files are still overwritten and report an unknown status.
    """
    status_df = warehouse.replace_table(
        AUDIT, "run_status", run_status(run, gold_tables)
    )
    row = status_df.first()
    fields = (
        row.asDict()
        if row
        else {"message": run_results.UNKNOWN, "color": UNHEALTHY_COLOR}
    )
    status = {
        name: fields.get(name) for name in ("last_run_utc", *run_results.COUNT_COLUMNS)
    }
    status["row_counts"] = {
        name: fields.get(column) for name, column in SIZE_COLUMNS.items()
    }
    badge = {**BADGE_FIELDS, "message": fields["message"], "color": fields["color"]}
    for file, content in ((STATUS_FILE, status), (BADGE_FILE, badge)):
        (warehouse.root / file).write_text(json.dumps(content, indent=2) + "\n")
    return status_df
