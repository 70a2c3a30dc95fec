"""The macro source: one JSON array of dated values per series code."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, inline, inline_outer, struct, when

from tickstrata.functions.dates import is_on_or_after, parse_day_first
from tickstrata.functions.numbers import parse_decimal
from tickstrata.sources import responses

# The source's field names for the date ("data") and value ("valor"), both sent as strings.
RECORD = "data STRING, valor STRING"


def _parse_record(record: Column) -> Column:
    return struct(
        parse_day_first(record["data"]).alias("date"), record["valor"].alias("text")
    )


def judge_responses(payloads_df: DataFrame) -> DataFrame:
    """Add the parsed ``records`` and a validation ``verdict`` to each landed response."""
    return responses.judge(
        payloads_df, (), RECORD, _parse_record, lambda record: record["date"].isNull()
    )


def extract_series_histories(
    validated_df: DataFrame, catalog_df: DataFrame, start_date: date
) -> DataFrame:
    """Return the latest usable response per configured series, with records since ``start_date``.

    ``response_id`` and ``records`` are null for a series without a usable response.
    """
    latest_df = responses.get_latest_usable_responses(validated_df, "code").withColumn(
        "records",
        F.filter("records", lambda record: is_on_or_after(record["date"], start_date)),
    )
    joined_df = catalog_df.join(latest_df, "code", "left")
    return joined_df.select("series", "code", "response_id", "records")


def readings(
    histories_df: DataFrame, *id_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode histories into one row per record: ``date``, ``id_columns`` and nullable ``value``.

    With ``keep_empty``, a history without records produces one row with a null date.
    """
    inline_fn = inline_outer if keep_empty else inline
    records_df = histories_df.select(*id_columns, inline_fn("records"))
    return records_df.select("date", *id_columns, parse_decimal("text").alias("value"))


def find_missing_series(histories_df: DataFrame) -> DataFrame:
    """Return the configured series that have no readings, with the reason in ``problem``."""
    reason = when(col("response_id").isNull(), "no_usable_response").otherwise(
        "before_start"
    )
    is_missing = col("response_id").isNull() | (array_size("records") == 0)
    return histories_df.filter(is_missing).select(
        "series", "code", reason.alias("problem")
    )
