"""The primary price source: adjusted daily bars, timestamped in the exchange's local time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if

from tickstrata.functions.dates import is_on_or_after, parse_wall_clock
from tickstrata.functions.numbers import finite
from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.files import Location
from tickstrata.sources.tables import BAR_COLUMNS, PRICE_COLUMNS, SCHEMAS

# Standard CSV options that let padded, empty and multi-line strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multi-line CSV files are not splittable, so limit their size.
ROWS_PER_FILE = 1_000_000


def write_landing_csv(raw_df: DataFrame, landing_dir: Location) -> str:
    """Write raw bars in the source's format (CSV with a header) and return the output path."""
    folder = (landing_dir / "primary_bars_csv").path
    writer = raw_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE)
    writer.csv(folder, mode="overwrite")
    return folder


def read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw bars from a directory of CSV files. Unparseable numbers become null."""
    reader = spark.read.schema(SCHEMAS["primary_bars"])
    raw_df = reader.options(**CSV_OPTIONS, multiLine=True).csv(folder)
    return raw_df.fillna("", ["ticker", "date"])


def standardise_bars(raw_df: DataFrame) -> DataFrame:
    """Convert raw bars to the bronze schema. ``date`` is local time, or null if unparseable."""
    prices = {name: finite(name) for name in PRICE_COLUMNS}
    return raw_df.withColumns({"date": parse_wall_clock("date"), **prices}).select(
        *BAR_COLUMNS
    )


def find_invalid_date_tickers(raw_df: DataFrame) -> DataFrame:
    """Return tickers with any unparseable date, since none of their bars can be trusted."""
    return (
        standardise_bars(raw_df)
        .filter(col("date").isNull())
        .select("ticker")
        .distinct()
    )


def filter_raw_since(raw_df: DataFrame, start_date: date) -> DataFrame:
    """Keep raw bars since ``start_date``. Valid dates sort as strings, enabling filter pushdown."""
    return raw_df.filter(col("date") >= str(start_date))


def get_valid_bars(
    raw_df: DataFrame, invalid_tickers_df: DataFrame, start_date: date
) -> DataFrame:
    """Return standardised bars since ``start_date``, excluding the given invalid tickers."""
    return standardise_bars(
        join_lookup(
            filter_raw_since(raw_df, start_date),
            invalid_tickers_df,
            "ticker",
            "left_anti",
        )
    )


def summarise_ticker_health(raw_df: DataFrame, start_date: date) -> DataFrame:
    """Return each ticker's ``bad_date`` flag and row count (``n_rows``) since ``start_date``."""
    return (
        standardise_bars(raw_df)
        .groupBy("ticker")
        .agg(
            bool_or(col("date").isNull()).alias("bad_date"),
            count_if(is_on_or_after("date", start_date)).alias("n_rows"),
        )
    )
