"""Per-ticker trend analytics: moving average crossovers and maximum drawdown."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lit, struct, when

from tickstrata.operators.timeline import RunningAggregate, Timeline
from tickstrata.plans import gold

# Treat averages as equal within this fraction of the slow average, to ignore floating-point noise.
LEVEL_TOLERANCE = 1e-8


def find_crossovers(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Find the bars where the fast moving average crosses the slow moving average."""
    fast_sma, slow_sma = map(col, gold.AVERAGE_COLUMNS)
    tolerance = LEVEL_TOLERANCE * slow_sma
    direction = when(fast_sma - slow_sma > tolerance, "up").when(
        slow_sma - fast_sma > tolerance, "down"
    )
    signals = (
        gold.with_indicators(bars, timeline)
        .select(
            "ticker", "date", direction.alias("direction"), "close", fast_sma, slow_sma
        )
        .filter(col("direction").isNotNull())
    )
    with_previous = timeline.look_back(
        signals, 1, lambda window: {"before": lag("direction").over(window)}
    )
    return with_previous.filter(col("direction") != col("before")).select(
        *signals.columns
    )


def compute_max_drawdowns(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute each ticker's maximum drawdown, with peak, trough and recovery dates.

    Bars are grouped into drawdown periods by the latest preceding bar at the running peak. Every
    bar in a period closes below that peak, except for a final recovery bar, so one running
    aggregate pass and two aggregations are sufficient.
    """
    close, date = col("close"), col("date")
    with_peaks = timeline.running(
        bars,
        last_visit=RunningAggregate(F.max, struct(close, date), exclusive=True),
        first_visit=RunningAggregate(
            F.min, struct((-close).alias("rank"), date), exclusive=True
        ),
    )
    peak = col("last_visit.close")
    drawdowns = with_peaks.groupBy("ticker", col("last_visit.date").alias("since")).agg(
        F.min(struct((close / peak - 1).alias("change"), date)).alias("trough"),
        F.min("first_visit.date").alias("peak_date"),
        F.min(when(close >= peak, date)).alias("recovery_date"),
    )
    drawdown = when(
        col("trough.change") < 0, struct("trough", "peak_date", "recovery_date")
    )
    max_drawdowns = drawdowns.groupBy("ticker").agg(F.min(drawdown).alias("dip"))
    return max_drawdowns.select(
        "ticker",
        coalesce(-col("dip.trough.change"), lit(0.0)).alias("max_drawdown"),
        "dip.peak_date",
        col("dip.trough.date").alias("trough_date"),
        "dip.recovery_date",
    )
