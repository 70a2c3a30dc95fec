"""Joins that tolerate key skew on the large side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tickstrata.operators.timeline import RunningAggregate, Timeline
from tickstrata.sinks.scratch import materialize


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table of unknown size that has one row per join key.

    AQE broadcasts the table if it is small enough at runtime, and otherwise splits skewed
    partitions. Skew handling only applies to a join that reads two shuffles directly, which a
    table straight from ``groupBy(key)`` would prevent; hence the rebalance hint.
    """
    return df.join(lookup_df.hint("rebalance"), on, how)


def join_calendar(
    df: DataFrame, calendar_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Join a table that has at most one row per calendar day, without shuffling ``df``.

    Such a table has at most 366 rows a year regardless of market size, so it is always broadcast.
    """
    return df.join(broadcast(calendar_df), on, how)


def build_as_of_table(
    timestamps_df: DataFrame, facts_df: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build an as-of join lookup table with each column's running maximum per distinct time.

    A row of ``facts_df`` takes effect at its ``time_col``. Each of its ``columns`` is aggregated
    independently and may be null; to get the latest value, use a struct whose first field is the
    time. An equi-join with the result on ``time_col`` replaces a range join.
    """
    merged_df = materialize(
        timestamps_df.select(time_col)
        .unionByName(facts_df.select(time_col, *columns), allowMissingColumns=True)
        .groupBy(time_col)
        .agg(*(F.max(name).alias(name) for name in columns))
    )
    max_aggs = {name: RunningAggregate(F.max, col(name)) for name in columns}
    return (
        Timeline.measure(merged_df, [], time_col)
        .running(merged_df, **max_aggs)
        .select(time_col, *columns)
    )
