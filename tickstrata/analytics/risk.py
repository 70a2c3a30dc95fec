"""Risk metrics for daily returns: volatility, outliers, Sharpe ratios and quantiles."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    last,
    median,
    percentile_approx,
    row_number,
    stddev_samp,
    try_divide,
    when,
    year,
)

from tickstrata.functions.dates import month_of
from tickstrata.functions.statistics import varies
from tickstrata.operators.joins import join_calendar
from tickstrata.plans import history
from tickstrata.settings import SESSIONS_PER_YEAR

ANNUALISATION_FACTOR = math.sqrt(SESSIONS_PER_YEAR)
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def compute_rolling_volatility(returns: DataFrame, length: int = 30) -> DataFrame:
    """Compute annualised rolling ``volatility_<length>``; null until the window is full."""
    window = history.daily_window()
    stddev = stddev_samp("daily_return").over(window.rowsBetween(1 - length, 0))
    volatility = when(
        row_number().over(window) >= length, stddev * ANNUALISATION_FACTOR
    )
    return returns.select(
        "ticker", "day", "daily_return", volatility.alias(f"volatility_{length}")
    )


def find_outliers(
    returns: DataFrame, threshold: float, min_returns: int = 30
) -> DataFrame:
    """Find returns more than ``threshold`` median absolute deviations from the ticker's median.

    Medians are robust to outliers, unlike the mean and standard deviation.
    """
    window = Window.partitionBy("ticker")
    deviation = col("daily_return") - col("median_return")
    return (
        returns.withColumns(
            {
                "median_return": median("daily_return").over(window),
                "n_returns": count("*").over(window),
            }
        )
        .withColumn("mad", median(F.abs(deviation)).over(window))
        .withColumn("score", try_divide(deviation, "mad"))
        .filter((col("n_returns") >= min_returns) & (F.abs("score") > threshold))
        .select("ticker", "day", "daily_return", "median_return", "mad", "score")
    )


def get_rates_as_of(rates: DataFrame, days: DataFrame) -> DataFrame:
    """Forward-fill ``interest_rate`` to cover ``days``, dropping days before the first rate."""
    calendar = days.distinct().join(rates.select("day", "interest_rate"), "day", "full")
    latest_rate = last("interest_rate", ignorenulls=True).over(
        history.calendar_window()
    )
    return calendar.withColumn("interest_rate", latest_rate).filter(
        col("interest_rate").isNotNull()
    )


def compute_sharpe_ratios(
    returns: DataFrame, rates: DataFrame, min_days: int = 20
) -> DataFrame:
    """Compute the mean daily excess return and annualised Sharpe ratio per ticker and year."""
    excess_return = col("daily_return") - col("interest_rate") / 100
    sharpe = (
        try_divide(avg(excess_return), stddev_samp(excess_return))
        * ANNUALISATION_FACTOR
    )
    return (
        join_calendar(returns, rates, "day")
        .groupBy("ticker", year("day").alias("year"))
        .agg(
            count("*").alias("n_days"),
            avg(excess_return).alias("mean_excess"),
            when((count("*") >= min_days) & varies(excess_return), sharpe).alias(
                "sharpe"
            ),
        )
    )


def compute_monthly_quantiles(
    returns: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate median and tail returns per ``sector`` and month using mergeable sketches."""
    estimates = percentile_approx(
        "daily_return", list(QUANTILES.values()), int(1 / rank_error)
    )
    monthly_stats = returns.groupBy("sector", month_of("day").alias("month")).agg(
        count("*").alias("n_returns"), estimates.alias("estimates")
    )
    quantile_columns = {
        name: col("estimates")[index] for index, name in enumerate(QUANTILES)
    }
    return monthly_stats.withColumns(quantile_columns).drop("estimates")
