"""Reconcile the primary and fallback price sources and adjust closes for corporate actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    last,
    lit,
    product,
    when,
)

from tickstrata.functions.dates import to_calendar_date, parse_wall_clock
from tickstrata.functions.numbers import is_positive
from tickstrata.operators.dedup import keep_highest
from tickstrata.plans import history
from tickstrata.sources.fallback_feed import symbol_of


def get_last_daily_closes(bars: DataFrame, key_col: str) -> DataFrame:
    """Return the last positive ``close`` per ``day`` and ``key_col`` (ticker or symbol)."""
    valid_bars = bars.filter(is_positive("close")).withColumn(
        "day", to_calendar_date("date")
    )
    return keep_highest(valid_bars, [key_col, "day"], ["date", "close"]).drop("date")


def compare_sources(primary_bars: DataFrame, fallback_bars: DataFrame) -> DataFrame:
    """Compare date coverage and closes for each ticker present in both sources."""
    primary = get_last_daily_closes(primary_bars, "ticker").withColumn(
        "symbol", symbol_of("ticker")
    )
    fallback = get_last_daily_closes(fallback_bars, "symbol").withColumnRenamed(
        "close", "fallback_close"
    )
    fallback_days = fallback.groupBy("symbol").agg(
        count("fallback_close").alias("days_fallback")
    )
    relative_diff = F.abs(col("close") - col("fallback_close")) / col("close")
    return (
        primary.join(fallback, ["symbol", "day"], "left")
        .groupBy("ticker", "symbol")
        .agg(
            count(relative_diff).alias("days_both"),
            count_if(relative_diff.isNull()).alias("days_primary_only"),
            count_if(relative_diff > 0).alias("days_unequal"),
            avg(relative_diff).alias("mean_gap"),
            F.max(relative_diff).alias("max_gap"),
        )
        .join(fallback_days, "symbol")
        .select(
            "ticker",
            "days_both",
            "days_primary_only",
            (col("days_fallback") - col("days_both")).alias("days_fallback_only"),
            "days_unequal",
            "mean_gap",
            "max_gap",
        )
    )


def extract_corporate_actions(raw_primary: DataFrame) -> DataFrame:
    """Return the ``split`` and ``dividend`` for each ``symbol`` and ``day`` that has either."""
    split = col("stock_splits")
    dividend = col("dividends")
    return (
        raw_primary.filter(is_positive(split) | is_positive(dividend))
        .groupBy(
            symbol_of("ticker").alias("symbol"),
            to_calendar_date(parse_wall_clock("date")).alias("day"),
        )
        .agg(
            F.max(when(is_positive(split), split)).alias("split"),
            F.max(when(is_positive(dividend), dividend)).alias("dividend"),
        )
        .filter(col("day").isNotNull())
    )


def adjust_closes(closes: DataFrame, actions: DataFrame) -> DataFrame:
    """Back-adjust each raw daily close by the combined ``factor`` of its symbol's later actions."""
    preceding_window = history.daily_window("symbol").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Sort descending, because Spark recomputes an unbounded-following frame for every row.
    following_window = preceding_window.orderBy(desc("day"))
    prev_close = last("close", ignorenulls=True).over(preceding_window)
    dividend_yield = when(
        prev_close > col("dividend"), col("dividend") / prev_close
    ).otherwise(0)
    return (
        closes.unionByName(actions, allowMissingColumns=True)
        .repartition("symbol")
        .groupBy("symbol", "day")
        .agg(*(F.max(name).alias(name) for name in ("close", "split", "dividend")))
        .withColumn("multiplier", (1 - dividend_yield) / coalesce("split", lit(1.0)))
        .withColumn(
            "factor", coalesce(product("multiplier").over(following_window), lit(1.0))
        )
        .filter(col("close").isNotNull())
        .select("symbol", "day", "close", "factor")
        .withColumn("adjusted_close", col("close") * col("factor"))
    )
