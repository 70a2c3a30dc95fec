"""Time series continuity checks for gaps, stale prices and freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    lag,
    lead,
    lit,
    median,
    row_number,
    when,
)

from tickstrata.functions.dates import to_calendar_date
from tickstrata.operators.joins import join_calendar
from tickstrata.plans import history

# Extra days of delay allowed for a weekend and up to two holidays.
GRACE_DAYS = 4


def find_session_gaps(prices: DataFrame) -> DataFrame:
    """Return the periods in which the market traded but a listed ticker did not."""
    valid_bars = prices.filter(history.is_valid_bar())
    ticker_days = valid_bars.select(
        "ticker", to_calendar_date("date").alias("day")
    ).distinct()
    window = history.daily_window()
    n_missing = col("day_number") - lag("day_number").over(window) - 1
    return (
        join_calendar(ticker_days, history.number_days(ticker_days), "day")
        .select(
            "ticker",
            lag("day").over(window).alias("last_seen"),
            col("day").alias("next_seen"),
            n_missing.cast("long").alias("n_missing"),
        )
        .filter(col("n_missing") > 0)
    )


def find_stale_runs(closes: DataFrame, min_days: int) -> DataFrame:
    """Return runs of at least ``min_days`` identical daily closes, with an ``ongoing`` flag.

    Nearly all runs have a single row, so each is derived from its last row to avoid a group-by.
    """
    window = history.daily_window()
    boundary_cols = {
        "number": row_number().over(window),
        "starts": ~col("close").eqNullSafe(lag("close").over(window)),
        "ends": ~col("close").eqNullSafe(lead("close").over(window)),
        "ongoing": lead("day").over(window).isNull(),
    }
    run_start_cols = {
        f"first_{name}": F.max(when(col("starts"), col(name))).over(window)
        for name in ("day", "number")
    }
    return (
        closes.withColumns(boundary_cols)
        .withColumns(run_start_cols)
        .filter("ends")
        .select(
            "ticker",
            "first_day",
            col("day").alias("last_day"),
            "close",
            (col("number") - col("first_number") + 1).cast("long").alias("n_days"),
            "ongoing",
        )
        .filter(col("n_days") >= min_days)
    )


def check_freshness(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each configured series as 'fresh', 'overdue' or 'never_loaded'.

    A series is overdue when it lags the latest reading of any series by more than twice its median
    gap plus ``GRACE_DAYS``, so daily and monthly series need no separate thresholds. A series with
    a single reading has no median gap, so only the grace period applies.
    """
    gap = date_diff("day", lag("day").over(history.daily_window("series")))
    series_stats = (
        readings.withColumn("gap", gap)
        .groupBy("series")
        .agg(F.max("day").alias("last_day"), median("gap").alias("usual_gap_days"))
        .withColumn(
            "days_behind", date_diff(readings.agg(F.max("day")).scalar(), "last_day")
        )
    )
    max_lag_days = 2 * coalesce("usual_gap_days", lit(0)) + GRACE_DAYS
    status = (
        when(col("last_day").isNull(), "never_loaded")
        .when(col("days_behind") > max_lag_days, "overdue")
        .otherwise("fresh")
    )
    return (
        catalog.select("series")
        .join(series_stats, "series", "left")
        .withColumn("status", status)
    )
