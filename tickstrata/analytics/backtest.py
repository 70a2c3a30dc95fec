"""Backtest a moving average crossover strategy against buy-and-hold and cash benchmarks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    max_by,
    product,
    when,
    zeroifnull,
)

from tickstrata.analytics.trend import LEVEL_TOLERANCE
from tickstrata.operators.joins import join_calendar
from tickstrata.plans import history

GROWTH_COLUMNS = ("strategy_growth", "hold_growth", "cash_growth")


def compute_daily_positions(
    closes: DataFrame, rates: DataFrame, fast: int, slow: int
) -> DataFrame:
    """Compute the ``invested`` flag and cumulative growth for each ticker and day with a return.

    The strategy is invested when the ``fast``-period moving average exceeded the ``slow``-period
    one at the previous close, which avoids look-ahead bias. Other days earn the daily interest
    rate, or zero if it is missing from ``rates``. Transaction costs are ignored.

    All windows share one sort, and each ticker's partition has at most one row per calendar day.
    """
    if min(fast, slow) < 1:
        raise ValueError("A moving average needs at least one close.")
    window = history.daily_window()
    fast_sma, slow_sma = (
        avg("close").over(window.rowsBetween(1 - n, 0)) for n in (fast, slow)
    )
    positions = (
        history.with_daily_return(closes)
        .withColumn("signal", fast_sma - slow_sma > LEVEL_TOLERANCE * slow_sma)
        .withColumn("invested", lag("signal").over(window))
        .filter(col("daily_return").isNotNull())
    )

    invested = col("invested")
    hold_return = col("daily_return")
    cash_return = zeroifnull("interest_rate") / 100
    daily_returns = (
        when(invested, hold_return).otherwise(cash_return),
        hold_return,
        cash_return,
    )
    return join_calendar(positions, rates, "day", "left").select(
        "ticker",
        "day",
        "daily_return",
        "invested",
        (invested & ~lag(invested, 1, False).over(window)).alias("entered"),
        *(
            product(1 + daily_return).over(window).alias(name)
            for name, daily_return in zip(GROWTH_COLUMNS, daily_returns, strict=True)
        ),
    )


def outcomes(positions: DataFrame) -> DataFrame:
    """Summarise each ticker's total days, invested days, entry count and final growth."""
    return positions.groupBy("ticker").agg(
        count("*").alias("n_days"),
        count_if("invested").alias("n_invested"),
        count_if("entered").alias("n_entries"),
        *(max_by(name, "day").alias(name) for name in GROWTH_COLUMNS),
    )
