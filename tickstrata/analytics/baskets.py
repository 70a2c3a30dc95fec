"""Index levels, weights and correlations for baskets of tickers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_samp,
    least,
    lit,
    product,
)

from tickstrata.functions.statistics import pearson
from tickstrata.operators.joins import join_calendar
from tickstrata.operators.timeline import RunningAggregate, Timeline
from tickstrata.plans import gold, history
from tickstrata.sinks.scratch import materialize

BASE_INDEX_LEVEL = 100


def compute_index_levels(returns: DataFrame) -> DataFrame:
    """Compute daily returns and index levels per sector; a null ``sector`` is the whole market."""
    baskets = returns.groupingSets([["sector", "day"], ["day"]], "sector", "day").agg(
        count("daily_return").alias("n_returns"),
        avg("daily_return").alias("basket_return"),
    )
    growth = product(1 + coalesce("basket_return", lit(0.0))).over(
        history.daily_window("sector")
    )
    return baskets.withColumn("index_level", BASE_INDEX_LEVEL * growth)


def compute_sector_correlations(returns: DataFrame) -> DataFrame:
    """Compute pairwise covariance and correlation of sector returns over their common days.

    Returns are aggregated to one row per sector and day before the self-join.
    """
    baskets = gold.basket_returns(returns, "day", "sector")
    return (
        baskets.toDF("day", "sector_a", "a")
        .join(baskets.toDF("day", "sector_b", "b"), "day")
        .filter(col("sector_a") <= col("sector_b"))
        .groupBy("sector_a", "sector_b")
        .agg(
            count("*").alias("n_days"),
            covar_samp("a", "b").alias("covariance"),
            pearson("a", "b").alias("correlation"),
        )
    )


def compute_capped_weights(turnover: DataFrame, cap_multiple: float = 3) -> DataFrame:
    """Compute monthly turnover weights, capped at ``cap_multiple`` times the equal weight.

    Iteratively capping weights and redistributing the excess converges to
    ``min(cap, k * turnover)``. For each candidate turnover cutoff, assume all tickers above it are
    capped and solve for k. Incorrect cutoffs underestimate k, so the maximum is the solution.
    This needs only a running sum rather than iteration.
    """
    if cap_multiple < 1:
        raise ValueError("Weights capped below the equal weight cannot sum to 1.")
    turnover = materialize(turnover.select("month", "ticker", "turnover"))
    ticker_counts = turnover.groupBy("month").agg(count("*").alias("n"))
    cutoffs = Timeline.measure(turnover, ["month"], "turnover").running(
        turnover.groupBy("month", "turnover").count(),
        n_free=RunningAggregate(F.sum, col("count")),
        free_turnover=RunningAggregate(F.sum, col("turnover") * col("count")),
    )
    uncapped_weight = 1 - cap_multiple * (col("n") - col("n_free")) / col("n")
    scale_factors = (
        join_calendar(cutoffs, ticker_counts, "month")
        .groupBy("month", "n")
        .agg(F.max(uncapped_weight / col("free_turnover")).alias("k"))
    )
    weight = least(cap_multiple / col("n"), col("k") * col("turnover")).alias("weight")
    return join_calendar(turnover, scale_factors, "month").select(
        *turnover.columns, weight
    )
