"""The gold layer: returns and moving averages, the wide macro table, and their correlation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, struct, when

from tickstrata.functions.numbers import relative_change
from tickstrata.functions.statistics import pearson
from tickstrata.operators.dedup import deduplicate_by_rank
from tickstrata.operators.reshape import pivot_series
from tickstrata.operators.timeline import Timeline
from tickstrata.plans import silver
from tickstrata.session import run_concurrently
from tickstrata.settings import AVERAGE_LENGTHS, EXCHANGE_RATE, INFLATION, INTEREST_RATE

AVERAGE_COLUMNS = tuple(f"sma_{length}" for length in AVERAGE_LENGTHS)
INDICATOR_COLUMNS = ("daily_return", *AVERAGE_COLUMNS)
INDICATOR_SCHEMA = ", ".join(f"{name} DOUBLE" for name in INDICATOR_COLUMNS)
# Number of preceding bars needed to compute a bar's indicators.
INDICATOR_DEPTH = max(AVERAGE_LENGTHS) - 1


def build_ticker_timeline(prices: DataFrame) -> Timeline:
    """Build a per-ticker timeline ordered by date. Pass bronze, which needs no shuffle to read."""
    return Timeline.measure(prices, ["ticker"], "date")


def prepare_ordered_closes(prices: DataFrame) -> tuple[DataFrame, Timeline]:
    """Clean bronze prices into silver closes partitioned by their timeline, and return both."""
    timeline = build_ticker_timeline(prices)
    return silver.clean_bars_for_timeline(prices, timeline), timeline


def build_date_timeline(df: DataFrame) -> Timeline:
    """Build a global timeline over the distinct dates in ``df``."""
    return Timeline.measure(df.select("date").distinct(), [], "date")


def with_relative_change(
    df: DataFrame, timeline: Timeline, value_col: str, output_col: str
) -> DataFrame:
    """Add the relative change from the previous row, even if that row is stale or null."""
    return timeline.look_back(
        df, 1, lambda window: {output_col: _change_from_previous(value_col, window)}
    )


def with_returns(bars: DataFrame, timeline: Timeline) -> DataFrame:
    """Add ``daily_return``, which is null for a ticker's first bar."""
    return with_relative_change(bars, timeline, "close", "daily_return")


def compute_latest_returns(prices: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for each ticker that has a bar at the market's latest timestamp.

    Only the previous bar is needed, so this aggregates bronze instead of sorting the history.
    """
    bars = silver.drop_unpriced_bars(prices).filter(col("date").isNotNull())
    is_latest = col("is_latest")
    bar = struct("date", "close")
    latest_and_prior = (
        bars.withColumn("is_latest", col("date") == bars.agg(F.max("date")).scalar())
        .groupBy("ticker")
        .agg(
            F.max(when(is_latest, bar)).alias("last"),
            F.max(when(~is_latest, bar)).alias("prior"),
        )
    )
    daily_return = relative_change("last.close", "prior.close").alias("daily_return")
    return latest_and_prior.filter(col("last").isNotNull()).select(
        "ticker", "last.date", daily_return
    )


def indicators(
    window: WindowSpec, lengths: Sequence[int] = AVERAGE_LENGTHS
) -> dict[str, Column]:
    """Build expressions for ``daily_return`` and ``sma_<n>``, the mean of up to n latest closes."""
    averages = {
        f"sma_{n}": avg("close").over(window.rowsBetween(1 - n, 0)) for n in lengths
    }
    return {"daily_return": _change_from_previous("close", window), **averages}


def with_indicators(
    bars: DataFrame, timeline: Timeline, lengths: Sequence[int] = AVERAGE_LENGTHS
) -> DataFrame:
    """Add the `indicators` columns using a single sort of each ticker's bars."""
    return timeline.look_back(
        bars, max(2, *lengths) - 1, partial(indicators, lengths=lengths)
    )


def companies(metadata: DataFrame) -> DataFrame:
    """Deduplicate metadata by ticker so that joining it cannot duplicate bars."""
    valid_metadata = metadata.filter(col("ticker").isNotNull())
    deduplicated = deduplicate_by_rank(
        valid_metadata, ["ticker"], ["sector", "company_name"]
    )
    return deduplicated.select("ticker", "company_name", "sector")


def market_daily(bars: DataFrame, metadata: DataFrame, timeline: Timeline) -> DataFrame:
    """Enrich each clean bar with its company, sector, return and moving averages."""
    return timeline.attach(with_indicators(bars, timeline), companies(metadata)).select(
        "date",
        "ticker",
        "company_name",
        "sector",
        "close",
        "volume",
        *INDICATOR_COLUMNS,
    )


def macro_wide(
    readings: DataFrame,
    timeline: Timeline,
    exact_series: Sequence[str] = (INTEREST_RATE, EXCHANGE_RATE),
    ffill_series: Sequence[str] = (INFLATION,),
) -> DataFrame:
    """Pivot macro readings to one row per date on which any series has a reading.

    ``exact_series`` only have values on their own dates. Each of the ``ffill_series``, which
    are published less often, is forward-filled as ``<name>_last_known``.
    """
    last_known = {f"{name}_last_known": col(name) for name in ffill_series}
    wide_df = pivot_series(readings, [*exact_series, *ffill_series])
    if last_known:
        wide_df = timeline.fill_forward(wide_df, **last_known)
    return wide_df.select("date", *exact_series, *last_known)


def basket_returns(returns: DataFrame, *keys: str) -> DataFrame:
    """Compute the equal-weighted ``basket_return`` per key as the mean of non-null returns."""
    return returns.groupBy(*keys).agg(avg("daily_return").alias("basket_return"))


def macro_changes(wide_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Return both rates and ``usd_brl_change``, null if the current or prior FX rate is null."""
    rates = wide_df.select("date", INTEREST_RATE, EXCHANGE_RATE)
    changes = with_relative_change(rates, timeline, EXCHANGE_RATE, "usd_brl_change")
    return changes.select(*rates.columns, "usd_brl_change")


def build_correlation_inputs(prices: DataFrame, macro: DataFrame) -> list[DataFrame]:
    """Build returns and macro changes directly from bronze, reading only the required columns."""
    rates = pivot_series(silver.clean_readings(macro), [INTEREST_RATE, EXCHANGE_RATE])
    return run_concurrently(
        prices.sparkSession,
        lambda: with_returns(*prepare_ordered_closes(prices)),
        lambda: macro_changes(rates, build_date_timeline(macro)),
    )


def join_basket_with_macro(returns: DataFrame, changes: DataFrame) -> DataFrame:
    """Inner-join basket returns with macro changes on the exact timestamp."""
    return basket_returns(returns, "date").join(changes, "date")


def complete_pairs(joined: DataFrame) -> DataFrame:
    """Keep rows with both a basket return and an FX change; the interest rate may be null."""
    return joined.filter(
        col("basket_return").isNotNull() & col("usd_brl_change").isNotNull()
    )


def macro_market_correlation(returns: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row correlating the basket return with the interest rate and the FX change."""
    return complete_pairs(join_basket_with_macro(returns, changes)).agg(
        pearson("basket_return", INTEREST_RATE).alias("corr_basket_selic"),
        pearson("basket_return", "usd_brl_change").alias("corr_basket_usd_brl"),
        count("*").alias("n_observations"),
    )


def _change_from_previous(value_col: str, window: WindowSpec) -> Column:
    return relative_change(value_col, lag(value_col).over(window))
