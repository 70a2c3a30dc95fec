"""Streaming job that updates each deployment's health badge as run results arrive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, zeroifnull

from tickstrata.functions.dates import is_on_or_after
from tickstrata.sinks.partitioned import PartitionedTable
from tickstrata.sinks.scratch import materialize, persisted
from tickstrata.sources import run_results
from tickstrata.streaming.job import BatchLog, StreamJob

FAILURES_SCHEMA = "deployment STRING, finished_at TIMESTAMP_NTZ, run_id BIGINT"
RUN_POSITION_TYPE = "STRUCT<finished_at: TIMESTAMP_NTZ, run_id: BIGINT>"
BADGES_SCHEMA = f"""
    deployment STRING, n_runs BIGINT, n_healthy BIGINT, last_run {RUN_POSITION_TYPE}, message STRING,
    last_healthy {RUN_POSITION_TYPE}, unhealthy_streak BIGINT, batch BIGINT
"""


class RunHealth(StreamJob):
    """Maintain one badge per deployment, with its count of consecutive unhealthy runs.

    Each micro-batch updates the badges of the deployments it contains. Badges store the batch ID
    to make replays idempotent. Unhealthy runs are also appended to a failure log. Earlier batches
    in that log are read only when a late-arriving healthy run splits a streak, and then only from
    that run's finish time onwards.
    """

    @property
    def failures(self) -> BatchLog:
        return BatchLog(self.folder / "failures", FAILURES_SCHEMA)

    @property
    def badges(self) -> PartitionedTable:
        return self.table_by_key("badges", BADGES_SCHEMA, "deployment")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        health_df = run_results.with_health(run_results.summarise_runs(stream_df))
        return health_df.drop(*run_results.COUNT_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.badges.read().filter(col("batch") >= batch_id).isEmpty():
            return
        with persisted(batch_df) as runs_df:
            failed_df = runs_df.filter(~col("all_passed")).select(
                "deployment", "finished_at", "run_id"
            )
            self.failures.append(failed_df, batch_id)
            self.badges.merge(
                runs_df,
                lambda stored_df, new_df: self._advanced(stored_df, new_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.badges.read().select(
            "deployment",
            "n_runs",
            "n_healthy",
            col("last_run.run_id").alias("last_run_id"),
            col("last_run.finished_at").alias("last_run_at"),
            "message",
            "unhealthy_streak",
        )

    def _advanced(
        self, stored_df: DataFrame, runs_df: DataFrame, batch_id: int
    ) -> DataFrame:
        totals_df = materialize(_merge_badge_totals(stored_df, runs_df))
        streak_continues = col("last_healthy").eqNullSafe(col("before.last_healthy"))
        is_streak_split = ~streak_continues & (
            col("last_healthy") < col("before.last_run")
        )
        [earliest_split_at] = (
            totals_df.filter(is_streak_split)
            .agg(F.min("last_healthy.finished_at"))
            .first()
        )
        is_current_batch = scan_filter = col("batch") == batch_id
        if earliest_split_at:
            scan_filter |= is_on_or_after("finished_at", earliest_split_at)
        in_streak = col("last_healthy").isNull() | (_place() > col("last_healthy"))
        failure_counts_df = (
            self.failures.read()
            .filter(scan_filter)
            .join(totals_df, "deployment")
            .filter((is_current_batch | is_streak_split) & in_streak)
            .groupBy("deployment")
            .count()
        )
        previous_streak = when(streak_continues, col("before.unhealthy_streak"))
        streak = zeroifnull(previous_streak) + zeroifnull("count")
        joined_df = totals_df.join(failure_counts_df, "deployment", "left")
        return joined_df.withColumns(
            {"unhealthy_streak": streak, "batch": lit(batch_id)}
        )


def _place() -> Column:
    return struct("finished_at", "run_id")


def _merge_badge_totals(stored_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Merge new runs into the badge totals, except streaks, keeping prior state in ``before``."""
    previous_df = stored_df.withColumn(
        "before", struct("last_run", "last_healthy", "unhealthy_streak")
    )
    new_df = runs_df.select(
        "deployment",
        lit(1).alias("n_runs"),
        col("all_passed").cast("long").alias("n_healthy"),
        _place().alias("last_run"),
        "message",
        when(col("all_passed"), _place()).alias("last_healthy"),
    )
    combined_df = previous_df.unionByName(new_df, allowMissingColumns=True)
    return combined_df.groupBy("deployment").agg(
        *(F.sum(name).alias(name) for name in ("n_runs", "n_healthy")),
        max_by("message", "last_run").alias("message"),
        *(F.max(name).alias(name) for name in ("last_run", "last_healthy", "before")),
    )
