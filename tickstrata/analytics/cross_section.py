"""Cross-sectional rankings of tickers by return."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, floor, lit, when

from tickstrata.operators.joins import join_calendar
from tickstrata.operators.ranking import top_n_per_key, with_position
from tickstrata.plans import history

QUINTILES = 5


def get_top_movers(returns: DataFrame, count: int) -> DataFrame:
    """Return each day's ``count`` best and worst returns, breaking ties by ascending ticker."""
    daily_return = col("daily_return")
    candidates = returns.withColumn("side", explode(lit(["best", "worst"]))).withColumn(
        "rank_by", when(col("side") == "best", -daily_return).otherwise(daily_return)
    )
    top_movers = top_n_per_key(
        candidates, ["day", "side"], ["rank_by", "ticker"], count
    )
    return top_movers.select(
        "day", "side", "position", "ticker", "close", "daily_return"
    )


def compute_momentum_quintiles(returns: DataFrame) -> DataFrame:
    """Compute each month's ``monthly_return`` quintiles and their mean next-month return.

    Ranking uses one range-partitioned sort across all months, so no single task has to hold all
    of a month's tickers.
    """
    forward_returns = returns.withColumn(
        "next_return", history.value_at_month_offset("monthly_return", "ticker", 1)
    )
    ranked = with_position(
        forward_returns.filter(col("monthly_return").isNotNull()).drop("close"),
        ["month", "monthly_return", "ticker"],
    )
    month_stats = ranked.groupBy("month").agg(
        F.min("position").alias("first"), F.count("*").alias("n")
    )
    quintile = 1 + floor(QUINTILES * (col("position") - col("first")) / col("n"))
    return (
        join_calendar(ranked, month_stats, "month")
        .groupBy("month", quintile.cast("int").alias("quintile"))
        .agg(
            F.count("*").alias("n_tickers"),
            avg("monthly_return").alias("mean_return"),
            F.count("next_return").alias("n_followed"),
            avg("next_return").alias("mean_next_return"),
        )
    )
