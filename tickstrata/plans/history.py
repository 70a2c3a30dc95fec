"""Price and macro histories at bar, daily and monthly grain, used as inputs to analyses.

A ticker may have any number of bars, so windows over bars use a `Timeline`. The daily and
monthly tables are first aggregated to one row per key and period, so a plain window partitioned
by key is bounded by the number of calendar periods.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, row_number, when

from tickstrata.functions.dates import to_calendar_date, month_index, month_of
from tickstrata.functions.numbers import finite, is_finite, is_positive, relative_change
from tickstrata.operators.dedup import keep_highest
from tickstrata.operators.spreading import Grouping, repartition_by_keys
from tickstrata.plans.silver import BAR_RANKING
from tickstrata.settings import EXCHANGE_RATE, INTEREST_RATE
from tickstrata.sources.tables import PRICE_COLUMNS

UNKNOWN_SECTOR = "Unknown"


def daily_window(key_col: str = "ticker") -> WindowSpec:
    """Return a per-key window ordered by day, for tables with one row per key and day."""
    return Window.partitionBy(key_col).orderBy("day")


def calendar_window() -> WindowSpec:
    """Return an unpartitioned window ordered by day.

    Only use it on tables with one row per day, which are small enough for a single task.
    """
    return Window.orderBy("day")


def value_at_month_offset(value_col: str, key_col: str, offset: int) -> Column:
    """Return the key's value exactly ``offset`` calendar months away, or null if it is missing."""
    offset_window = (
        Window.partitionBy(key_col)
        .orderBy(month_index("month"))
        .rangeBetween(offset, offset)
    )
    return F.max(value_col).over(offset_window)


def number_days(df: DataFrame) -> DataFrame:
    """Return the distinct days in ``df`` with a 1-based ``day_number``."""
    days = df.select("day").distinct()
    return days.withColumn("day_number", row_number().over(calendar_window()))


def is_valid_bar() -> Column:
    """Check whether a bronze price row has a date, a ticker and a positive close; never null."""
    has_required_fields = (
        col("date").isNotNull() & col("ticker").isNotNull() & col("close").isNotNull()
    )
    return has_required_fields & is_positive("close")


def valid_bars(prices: DataFrame) -> DataFrame:
    """Return valid price rows, including duplicates, with non-finite prices set to null."""
    finite_prices = {name: finite(name) for name in PRICE_COLUMNS if name != "close"}
    return prices.filter(is_valid_bar()).withColumns(finite_prices)


def bar_closes(prices: DataFrame) -> DataFrame:
    """Return the highest ``close`` per ``ticker`` and exact ``date``."""
    return keep_highest(prices.filter(is_valid_bar()), ["ticker", "date"], ["close"])


def daily_bars(prices: DataFrame) -> DataFrame:
    """Return the latest full bar per ``ticker`` and ``day``; intraday snapshots are cumulative."""
    return daily_closes(valid_bars(prices), *BAR_RANKING[1:])


def daily_closes(prices: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``date``, ``close`` and ``extra_cols`` of the latest bar per ``ticker`` and ``day``.

    Large results are partitioned by ticker for downstream windows and aggregations.
    """
    bars = prices.withColumn("day", to_calendar_date("date"))
    keys = ["ticker", "day"]
    grouping = Grouping.measure(bars, keys)
    keep_latest = partial(
        keep_highest, keys=keys, ranking=["date", "close", *extra_cols]
    )
    return repartition_by_keys(
        grouping.apply(bars.filter(is_valid_bar()), keep_latest),
        grouping.partitions,
        "ticker",
    )


def with_daily_return(closes: DataFrame) -> DataFrame:
    """Add ``daily_return`` to daily closes; it is null on a ticker's first day."""
    previous_close = lag("close").over(daily_window())
    return closes.withColumn("daily_return", relative_change("close", previous_close))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Return ``ticker``, ``day``, ``close`` and ``daily_return``, dropping null returns."""
    returns = with_daily_return(daily_closes(prices)).filter(
        col("daily_return").isNotNull()
    )
    return returns.drop("date")


def monthly_returns(prices: DataFrame) -> DataFrame:
    """Return each ticker's last ``close`` per ``month`` and its nullable ``monthly_return``."""
    bars = prices.filter(is_valid_bar()).withColumn("month", month_of("date"))
    closes = keep_highest(bars, ["ticker", "month"], ["date", "close"]).drop("date")
    previous_close = value_at_month_offset("close", "ticker", -1)
    return closes.withColumn("monthly_return", relative_change("close", previous_close))


def with_sector(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``sector`` to a daily or coarser table, using the minimum if a ticker has several."""
    sectors = metadata.groupBy("ticker").agg(F.min("sector").alias("sector"))
    return df.join(sectors, "ticker", "left").fillna({"sector": UNKNOWN_SECTOR})


def valid_readings(macro: DataFrame) -> DataFrame:
    """Return macro rows that have a date, a series and a finite value, including duplicates."""
    has_required_fields = col("date").isNotNull() & col("series").isNotNull()
    return macro.filter(has_required_fields & is_finite("value"))


def daily_readings(macro: DataFrame) -> DataFrame:
    """Return the highest ``value`` per ``series`` and ``day``."""
    readings = valid_readings(macro).withColumn("day", to_calendar_date("date"))
    return keep_highest(readings, ["series", "day"], ["value"])


def daily_rates(macro: DataFrame) -> DataFrame:
    """Return ``interest_rate`` and positive ``exchange_rate`` per ``day`` with either series."""
    series, value = col("series"), col("value")
    return (
        valid_readings(macro)
        .filter(series.isin(INTEREST_RATE, EXCHANGE_RATE))
        .groupBy(to_calendar_date("date").alias("day"))
        .agg(
            F.max(when(series == INTEREST_RATE, value)).alias("interest_rate"),
            F.max(when((series == EXCHANGE_RATE) & (value > 0), value)).alias(
                "exchange_rate"
            ),
        )
    )


def exchange_rate_changes(macro: DataFrame) -> DataFrame:
    """Return each non-null ``exchange_change`` with its ``day`` and nullable ``interest_rate``."""
    change = relative_change(
        "exchange_rate", lag("exchange_rate").over(calendar_window())
    )
    return (
        daily_rates(macro)
        .filter(col("exchange_rate").isNotNull())
        .select("day", change.alias("exchange_change"), "interest_rate")
        .filter(col("exchange_change").isNotNull())
    )
