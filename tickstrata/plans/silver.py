"""The silver layer: valid rows, deduplicated by date and ticker or series.

Rows are filtered before deduplication so that an invalid row never replaces a valid one.
The models are written in SQL because the catalog stores views as text; the DataFrame functions
reuse the same SQL.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickstrata.operators.spreading import Grouping
from tickstrata.operators.timeline import Timeline

# Deduplication keeps the bar that ranks highest by these columns for each date and ticker.
BAR_RANKING = ("close", "volume", "open", "high", "low")

# NaN sorts above infinity in Spark, so an upper bound of infinity excludes both.
HAS_VALUE = "value > double('-inf') AND value < double('inf')"
HAS_PRICE = "close > 0 AND close < double('inf')"

CLEAN_READINGS_SQL = f"""
    SELECT date, series, max(value) AS value
    FROM {{bronze}}
    WHERE {HAS_VALUE}
    GROUP BY date, series
"""

# All three max() aggregates select the same bar. They are separate to allow column pruning: a
# query for only close, or close and volume, neither scans nor shuffles the other prices.
CLEAN_BARS_SQL = f"""
    SELECT date, ticker, bar.open, bar.high, bar.low, close, volume
    FROM (
        SELECT
            date,
            ticker,
            max(close) AS close,
            max(struct(close, volume)).volume AS volume,
            max(struct(
                close,
                volume,
                if(abs(open) < double('inf'), open, NULL) AS open,
                if(abs(high) < double('inf'), high, NULL) AS high,
                if(abs(low) < double('inf'), low, NULL) AS low
            )) AS bar
        FROM {{bronze}}
        WHERE {HAS_PRICE}
        GROUP BY date, ticker
    )
"""


def build_readings_sql(bronze: DataFrame) -> str:
    """Return `CLEAN_READINGS_SQL` with its shuffle sized for the input table."""
    return Grouping.measure(bronze, ["date", "series"]).apply_sql(
        CLEAN_READINGS_SQL, "bronze"
    )


def build_bars_sql(bronze: DataFrame) -> str:
    """Return `CLEAN_BARS_SQL` with its shuffle sized for the input table."""
    return Grouping.measure(bronze, ["date", "ticker"]).apply_sql(
        CLEAN_BARS_SQL, "bronze"
    )


def clean_readings(bronze: DataFrame) -> DataFrame:
    """Return the highest finite value per date and series."""
    return bronze.sparkSession.sql(build_readings_sql(bronze), bronze=bronze)


def clean_bars(bronze: DataFrame) -> DataFrame:
    """Return one full bar with a positive close per date and ticker."""
    return bronze.sparkSession.sql(build_bars_sql(bronze), bronze=bronze)


def clean_closes(bronze: DataFrame) -> DataFrame:
    """Return ``ticker``, ``date`` and ``close`` of the clean bars."""
    return clean_bars(bronze).select("ticker", "date", "close")


def clean_bars_for_timeline(
    bronze: DataFrame, timeline: Timeline, with_volume: bool = False
) -> DataFrame:
    """Return clean closes, and optionally volumes, partitioned for the timeline's windows.

    Produces the same rows as `clean_bars`, but deduplicates within the shuffle and sort that
    the windows already need, which avoids an extra shuffle.
    """
    return timeline.keep_highest(
        drop_unpriced_bars(bronze), *BAR_RANKING[: 2 if with_volume else 1]
    )


def drop_missing_readings(bronze: DataFrame) -> DataFrame:
    """Drop null and non-finite readings; zero and negative values are valid."""
    return bronze.filter(HAS_VALUE)


def drop_unpriced_bars(bronze: DataFrame) -> DataFrame:
    """Drop bars without a positive, finite close; the other prices are not validated."""
    return bronze.filter(HAS_PRICE)


def filter_by_ticker(bars: DataFrame, ticker: str) -> DataFrame:
    """Return the rows that match ``ticker`` exactly."""
    return bars.filter(col("ticker") == ticker)
