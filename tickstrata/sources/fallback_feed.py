"""The fallback price source: one nested JSON quote per symbol, with unadjusted prices."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, schema_of_variant, struct

from tickstrata.functions import ColumnOrName
from tickstrata.functions.dates import from_epoch_seconds, is_on_or_after
from tickstrata.functions.numbers import finite
from tickstrata.functions.text import strip_suffix
from tickstrata.settings import EXCHANGE_SUFFIX
from tickstrata.sources import responses
from tickstrata.sources.tables import BAR_VALUES_DDL, PRICE_COLUMNS

# JSON path to the bars; only the first result belongs to the requested symbol.
BARS_PATH = ("results", 0, "historicalDataPrice")
# Read the date as VARIANT to distinguish invalid values from missing ones.
RECORD_SCHEMA = f"date VARIANT, {BAR_VALUES_DDL}"


def symbol_of(ticker: ColumnOrName) -> Column:
    """Convert a ticker to this source's symbol by stripping the exchange suffix."""
    return strip_suffix(ticker, EXCHANGE_SUFFIX)


def is_invalid_timestamp(timestamp: Column) -> Column:
    """Check whether a VARIANT timestamp is neither an integer nor null."""
    return ~schema_of_variant(timestamp).isin("BIGINT", "VOID")


def _parse_record(record: Column) -> Column:
    return struct(
        record["date"].try_cast("bigint").alias("seconds"),
        *(record[name].alias(name) for name in (*PRICE_COLUMNS, "volume")),
        is_invalid_timestamp(record["date"]).alias("bad_date"),
    )


def validate_responses(payloads_df: DataFrame) -> DataFrame:
    """Add the parsed ``records`` and a validation ``verdict`` to each landed response."""
    return responses.judge(
        payloads_df,
        BARS_PATH,
        RECORD_SCHEMA,
        _parse_record,
        lambda record: record["bad_date"],
    )


def extract_symbol_histories(payloads_df: DataFrame, start_date: date) -> DataFrame:
    """Return the latest usable response per symbol, with its records since ``start_date``."""

    def is_in_date_range(record: Column) -> Column:
        return is_on_or_after(from_epoch_seconds(record["seconds"]), start_date)

    latest_df = responses.get_latest_usable_responses(
        validate_responses(responses.filter_successful_responses(payloads_df)), "symbol"
    )
    return latest_df.withColumn("records", F.filter("records", is_in_date_range))


def bars(histories_df: DataFrame, *id_columns: str) -> DataFrame:
    """Explode histories into one row per bar: ``id_columns``, UTC timestamp and OHLCV values."""
    timestamp = from_epoch_seconds("seconds").alias("date")
    prices = (finite(name).alias(name) for name in PRICE_COLUMNS)
    return histories_df.select(*id_columns, inline("records")).select(
        *id_columns, timestamp, *prices, "volume"
    )
