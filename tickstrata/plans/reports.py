"""Datasets for the dashboard's charts and tiles, derived from the gold layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from tickstrata.functions.dates import format_day
from tickstrata.functions.numbers import direction, two_decimals, with_thousands
from tickstrata.operators.ranking import filter_to_latest_time, with_position
from tickstrata.operators.timeline import RunningAggregate, Timeline
from tickstrata.plans.gold import AVERAGE_COLUMNS
from tickstrata.settings import EXCHANGE_RATE, INTEREST_RATE


def price_trend(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Return one ticker's closes and moving averages, numbered in date order."""
    numbered = timeline.running(bars, position=RunningAggregate(F.sum, lit(1)))
    return numbered.select("position", "date", "close", *AVERAGE_COLUMNS)


def macro_series(
    macro_wide: DataFrame, series_names: Sequence[str] = (INTEREST_RATE, EXCHANGE_RATE)
) -> DataFrame:
    """Unpivot the named series of the wide macro table to long format, keeping null values."""
    return macro_wide.unpivot("date", list(series_names), "series", "value")


def latest_returns(market_daily: DataFrame) -> DataFrame:
    """Rank the percentage returns at the latest timestamp in descending order."""
    return rank_returns(filter_to_latest_time(market_daily, "date"))


def rank_returns(bars: DataFrame) -> DataFrame:
    """Rank and format the returns of a single timestamp for the bar chart."""
    returns = bars.select(
        "date",
        "ticker",
        "company_name",
        (col("daily_return") * 100).alias("return_pct"),
    )
    order_by = [desc_nulls_last("return_pct"), asc_nulls_last("ticker")]
    return with_position(returns, order_by).select(
        "position",
        "date",
        format_day("date").alias("as_of"),
        "ticker",
        "company_name",
        "return_pct",
        direction("return_pct").alias("direction"),
    )


def headline_stats(correlation: DataFrame) -> DataFrame:
    """Format and unpivot the one-row correlation table into three ``metric``/``value`` rows."""
    formatted = correlation.select(
        two_decimals("corr_basket_selic").alias("corr_basket_selic"),
        two_decimals("corr_basket_usd_brl").alias("corr_basket_usd_brl"),
        with_thousands("n_observations").alias("n_observations"),
    )
    return formatted.unpivot([], formatted.columns, "metric", "value")
