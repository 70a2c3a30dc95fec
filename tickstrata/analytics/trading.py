"""Trading activity metrics: volume, turnover and active ticker counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    get,
    grouping_id,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from tickstrata.functions.dates import to_calendar_date, month_of, truncate_date
from tickstrata.plans import history

# A sketch keeps 2**14 hashes: exact up to that many tickers, with about 1% error above that.
SKETCH_BITS = 14


def compute_monthly_turnover(prices: DataFrame) -> DataFrame:
    """Aggregate bar count, volume and turnover per ticker and month over days with trades."""
    return (
        history.daily_closes(prices, "volume")
        .filter(col("volume") > 0)
        .groupBy(month_of("day").alias("month"), "ticker")
        .agg(
            count("*").alias("n_bars"),
            F.sum(col("volume").cast("decimal(19, 0)")).alias("volume"),
            F.sum(col("close") * col("volume")).alias("turnover"),
        )
    )


def compute_turnover_totals(turnover: DataFrame) -> DataFrame:
    """Aggregate by ``sector`` and month, with subtotals for each and a grand total.

    Volume remains an exact decimal because market-wide totals can overflow 64 bits.
    """
    levels = lit(["sector_month", "sector", "month", "total"])
    return (
        turnover.cube("sector", "month")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            count_distinct("ticker").alias("n_tickers"),
            F.sum("n_bars").alias("n_bars"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
        .select("level", "sector", "month", "n_tickers", "n_bars", "volume", "turnover")
    )


def daily_ticker_sketches(prices: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the traded tickers for each ``day``.

    Unlike a HyperLogLog estimate, a theta estimate does not depend on input order.
    Tickers are hashed first because the sketch ignores empty strings.
    """
    return (
        prices.filter(history.is_valid_bar() & (col("volume") > 0))
        .groupBy(to_calendar_date("date").alias("day"))
        .agg(theta_sketch_agg(xxhash64("ticker"), SKETCH_BITS).alias("sketch"))
    )


def active_tickers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tickers per day, month, year and overall by merging daily sketches."""
    period_starts = {
        "day": col("day"),
        "month": month_of("day"),
        "year": truncate_date("year", "day"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(level).alias("level"), start.alias("period_start"))
        for level, start in period_starts.items()
    ]
    estimate = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        sketches.select(inline(array(*periods)), "sketch")
        .groupBy("level", "period_start")
        .agg(count("*").alias("n_days"), estimate.alias("active_tickers"))
    )
