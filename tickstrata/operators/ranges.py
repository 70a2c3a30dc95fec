"""Trailing window aggregates whose cost is independent of the window length.

Spark recomputes a sliding frame for every row. These operators split the history into blocks of
the window length, so that every window is a suffix of one block plus a prefix of the next. Each
part is computed as a running aggregate, and the two results are then combined.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    row_number,
    struct,
    timestamp_add,
    unix_date,
    var_pop,
    when,
)

from tickstrata.functions.dates import to_calendar_date
from tickstrata.functions.statistics import correlation_from_moments
from tickstrata.operators.timeline import RunningAggregate, Timeline


def compute_trailing_range(
    df: DataFrame, key_col: str, time_col: str, value_col: str, days: int
) -> DataFrame:
    """Return each value with ``n_rows``, ``high`` and ``low`` over its key's last ``days`` days.

    Both window bounds are inclusive, and duplicates per key and time keep the highest value.
    Each row is exploded into an arrival event and an expiry event. A window then consists of
    the earlier arrivals and the later expiries in the same block.
    """
    is_expiry = col("_expiry")
    events = (
        df.withColumn("_expiry", explode(lit([False, True])))
        .withColumn(
            time_col, timestamp_add("DAY", when(is_expiry, days).otherwise(0), time_col)
        )
        .withColumn("_block", floor(unix_date(to_calendar_date(time_col)) / days))
    )
    timeline = Timeline.measure(events, [key_col, "_block"], time_col).then_by(
        "_expiry"
    )
    arrival_value = when(~is_expiry, col(value_col))
    expiry_value = when(is_expiry, col(value_col))
    partial_aggregates = timeline.running(
        timeline.keep_highest(events, value_col),
        _new_count=RunningAggregate(F.sum, (~is_expiry).cast("long")),
        _new_high=RunningAggregate(F.max, arrival_value),
        _new_low=RunningAggregate(F.min, arrival_value),
        _old_count=RunningAggregate(F.sum, is_expiry.cast("long"), backward=True),
        _old_high=RunningAggregate(F.max, expiry_value, backward=True),
        _old_low=RunningAggregate(F.min, expiry_value, backward=True),
    )
    return partial_aggregates.filter(~is_expiry).select(
        key_col,
        time_col,
        value_col,
        (col("_new_count") + col("_old_count")).alias("n_rows"),
        greatest("_new_high", "_old_high").alias("high"),
        least("_new_low", "_old_low").alias("low"),
    )


def with_trailing_correlation(
    df: DataFrame, key_col: str, day_col: str, x: str, y: str, window_size: int
) -> DataFrame:
    """Add the rolling ``correlation`` and ``window_start`` of each key's last ``window_size`` rows.

    Requires one row per key and day, and no nulls. Rows without a full window are dropped.
    """
    key_window = Window.partitionBy(key_col).orderBy(day_col)
    block_window = Window.partitionBy(key_col, "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    # The block suffix after the row that has just left the window; empty for a block's last row.
    suffix_moments = _compute_moments(
        x,
        y,
        block_window.orderBy(desc(day_col)).rowsBetween(Window.unboundedPreceding, -1),
    )
    partial_aggregates = (
        df.withColumn(
            "_block", floor((row_number().over(key_window) - 1) / window_size)
        )
        .withColumns(
            {
                "_new": _compute_moments(x, y, block_window.orderBy(day_col)),
                "_rest": suffix_moments,
            }
        )
        .withColumns(
            {
                "_old": lag("_rest", window_size).over(key_window),
                "window_start": lag(day_col, window_size - 1).over(key_window),
            }
        )
    )
    new, old = col("_new"), col("_old")

    def comoment(a: str, b: str) -> Column:
        """Return the sum of products of deviations from the window's means (Chan et al., 1979)."""
        correction = (
            (new[a] - old[a]) * (new[b] - old[b]) * new["n"] / (new["n"] + old["n"])
        )
        return new["n"] * new[a + b] + coalesce(
            old["n"] * (old[a + b] + correction), lit(0.0)
        )

    def has_variance(a: str) -> Column:
        return (
            (new[a + a] > 0) | (old[a + a] > 0) | (new[f"max_{a}"] != old[f"max_{a}"])
        )

    correlation = correlation_from_moments(
        comoment("x", "y"), comoment("x", "x"), comoment("y", "y")
    )
    return partial_aggregates.filter(col("window_start").isNotNull()).select(
        *df.columns,
        "window_start",
        when(has_variance("x") & has_variance("y"), correlation).alias("correlation"),
    )


def _compute_moments(x: str, y: str, window: WindowSpec) -> Column:
    moments = {
        "n": count("*"),
        "x": avg(x),
        "y": avg(y),
        "xx": var_pop(x),
        "yy": var_pop(y),
        "xy": covar_pop(x, y),
        "max_x": F.max(x),
        "max_y": F.max(y),
    }
    return struct(
        *(moment.over(window).alias(name) for name, moment in moments.items())
    )
