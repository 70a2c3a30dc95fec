"""Enrich prices with as-of macro readings and adjust returns for inflation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, struct, when

from tickstrata.functions.dates import month_of
from tickstrata.functions.numbers import relative_change
from tickstrata.operators.dedup import keep_highest
from tickstrata.operators.joins import build_as_of_table, join_calendar, join_lookup
from tickstrata.plans import history
from tickstrata.settings import EXCHANGE_RATE, INFLATION, INTEREST_RATE


def with_latest_macro(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """As-of join bars to the latest reading of each gold-layer series and add the USD close."""
    series_names = [INTEREST_RATE, EXCHANGE_RATE, INFLATION]
    series = col("series")
    reading = struct("date", "value")
    readings = (
        history.valid_readings(macro)
        .filter(series.isin(series_names))
        .select(
            "date",
            *(when(series == name, reading).alias(name) for name in series_names)
        )
    )
    as_of_table = build_as_of_table(
        prices.filter(history.is_valid_bar()), readings, "date", series_names
    )
    macro_values = as_of_table.withColumns(
        {name: col(name)["value"] for name in series_names}
    )
    fx_rate = col(EXCHANGE_RATE)
    close_usd = when(fx_rate > 0, col("close") / fx_rate).alias("close_usd")
    bars = join_lookup(history.bar_closes(prices), macro_values, "date")
    return bars.select("date", "ticker", "close", *series_names, close_usd)


def with_published_inflation(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Join each bar to the latest inflation reading and revision available at its timestamp."""
    readings = _get_inflation_readings(macro).select(
        greatest("date", "loaded_at").alias("date"),
        struct("date", "loaded_at", "value").alias("figure"),
    )
    as_of_table = build_as_of_table(
        prices.filter(history.is_valid_bar()), readings, "date", ["figure"]
    ).select(
        "date",
        col("figure.value").alias("ipca_known"),
        col("figure.date").alias("ipca_date"),
    )
    return join_lookup(history.bar_closes(prices), as_of_table, "date")


def compute_real_returns(monthly_returns: DataFrame, macro: DataFrame) -> DataFrame:
    """Compute nominal and real monthly returns, adjusting for the same month's inflation."""
    readings = _get_inflation_readings(macro).withColumn("month", month_of("date"))
    inflation = keep_highest(readings, ["month"], ["date", "value"])
    real_return = relative_change(1 + col("monthly_return"), 1 + col("value") / 100)
    return join_calendar(monthly_returns, inflation, "month", "left").select(
        "ticker",
        "month",
        "close",
        col("monthly_return").alias("nominal_return"),
        col("value").alias("inflation_pct"),
        real_return.alias("real_return"),
    )


def _get_inflation_readings(macro: DataFrame) -> DataFrame:
    return history.valid_readings(macro).filter(col("series") == INFLATION)
