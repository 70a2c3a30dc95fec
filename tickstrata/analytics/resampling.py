"""Resample prices and macro series to daily or monthly frequency, or to a shared calendar."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lead,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from tickstrata.functions.dates import to_calendar_date, month_of
from tickstrata.functions.numbers import relative_change
from tickstrata.operators.dedup import keep_highest
from tickstrata.operators.joins import join_calendar
from tickstrata.plans import history
from tickstrata.plans.silver import BAR_RANKING
from tickstrata.sources.tables import PRICE_COLUMNS


def resample_bars_daily(prices: DataFrame) -> DataFrame:
    """Return the last valid bar per ticker and day, with that day's distinct timestamp count."""
    bars = keep_highest(history.valid_bars(prices), ["ticker", "date"], BAR_RANKING)
    latest_bars = bars.groupBy(to_calendar_date("date").alias("day"), "ticker").agg(
        F.max(struct("date", *BAR_RANKING)).alias("bar"), count("*").alias("n_stamps")
    )
    bar_columns = (f"bar.{name}" for name in (*PRICE_COLUMNS, "volume"))
    return latest_bars.select(
        "day", "ticker", col("bar.date").alias("stamped_at"), *bar_columns, "n_stamps"
    )


def resample_bars_monthly(daily_bars: DataFrame) -> DataFrame:
    """Aggregate daily bars to one OHLCV bar per ticker and month, ignoring nulls.

    Volume is summed as a decimal so that it stays exact beyond 64 bits.
    """
    day_with_open = when(col("open").isNotNull(), col("day"))
    return daily_bars.groupBy("ticker", month_of("day").alias("month")).agg(
        count("*").alias("n_days"),
        min_by("open", day_with_open).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", "day").alias("close"),
        F.sum(col("volume").cast("decimal(19, 0)")).alias("volume"),
    )


def resample_series_monthly(readings: DataFrame) -> DataFrame:
    """Aggregate daily readings by month, with month-over-month and year-over-year changes."""
    monthly_stats = readings.groupBy("series", month_of("day").alias("month")).agg(
        count("*").alias("n_readings"),
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        max_by("value", "day").alias("end_value"),
    )
    return monthly_stats.withColumns(
        {
            f"change_{n}m": relative_change(
                "end_value", history.value_at_month_offset("end_value", "series", -n)
            )
            for n in (1, 12)
        }
    )


def forward_fill_to_shared_calendar(readings: DataFrame) -> DataFrame:
    """Forward-fill each series to every day on which any series has a reading.

    Each reading is exploded over the days for which it is the latest, avoiding a cross join of
    series and days. A series' first reading also generates the null rows for earlier days.
    """
    calendar = history.number_days(readings)
    calendar = calendar.withColumn(
        "last_number",
        F.max("day_number").over(history.calendar_window().orderBy(desc("day"))),
    )
    window = history.daily_window("series")
    range_start = when(col("n_readings") == 1, 1).otherwise(col("day_number"))
    range_end = coalesce(col("next_number") - 1, "last_number")
    exploded = (
        join_calendar(readings, calendar, "day")
        .withColumns(
            {
                "n_readings": row_number().over(window).cast("long"),
                "next_number": lead("day_number").over(window),
            }
        )
        .select(
            "series",
            "value",
            "n_readings",
            col("day").alias("reading_day"),
            explode(sequence(range_start, range_end)).alias("day_number"),
        )
    )
    has_reading = col("day") >= col("reading_day")
    return join_calendar(exploded, calendar, "day_number").select(
        "day",
        "series",
        when(has_reading, col("value")).alias("last_known"),
        when(has_reading, col("reading_day")).alias("reading_day"),
        when(has_reading, col("n_readings")).otherwise(0).alias("n_readings"),
    )
