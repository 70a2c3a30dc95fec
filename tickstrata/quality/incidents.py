"""Derive data quality incidents from the run history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, inline, struct, when

from tickstrata.operators.timeline import RunningAggregate, Timeline
from tickstrata.sources import run_results
from tickstrata.sources.run_results import ERROR, FAIL, PASS, TEST


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures of a check in a deployment.

    A run in which the check was skipped or absent neither extends nor ends a streak.
    Failures are grouped into streaks by the check's next passing run.
    """
    run_key = struct("finished_at", "run_id")
    check_results = (
        run_results.with_entries(runs)
        .select("deployment", "finished_at", "run_id", inline("entries"))
        .filter(
            (run_results.get_resource_type("unique_id") == TEST)
            & col("status").isin(PASS, FAIL, ERROR)
        )
        .groupBy("deployment", "unique_id", "finished_at", "run_id")
        .agg(bool_and(col("status") == PASS).alias("passed"))
    )
    timeline = Timeline.measure(runs, ["deployment"], "finished_at")
    next_pass = RunningAggregate(F.min, when(col("passed"), run_key), backward=True)
    return (
        timeline.within("unique_id")
        .then_by("run_id")
        .running(check_results, next_pass=next_pass)
        .filter(~col("passed"))
        .groupBy("deployment", "unique_id", "next_pass")
        .agg(
            F.min(run_key)["run_id"].alias("first_run_id"),
            F.min("finished_at").alias("started_at"),
            F.max("finished_at").alias("last_failed_at"),
            count("*").alias("n_runs"),
        )
        .withColumn("recovered_at", col("next_pass.finished_at"))
        .drop("next_pass")
    )
