"""Data quality checks that run on every build."""

from pyspark.sql import DataFrame

from tickstrata.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    NotNull,
    Unique,
    UniqueCombination,
)

# Columns that must be non-null for a bronze row to be usable.
REQUIRED_COLUMNS = {
    "macro_indicators": ("date", "series", "value"),
    "market_prices": ("date", "ticker", "close"),
}


def build_check_suite(series_catalog: DataFrame) -> dict[str, list[Check]]:
    """Return the 21 checks, keyed by the relation they validate."""
    macro_not_null = [
        NotNull(column) for column in REQUIRED_COLUMNS["macro_indicators"]
    ]
    prices_not_null = [NotNull(column) for column in REQUIRED_COLUMNS["market_prices"]]
    unique_date_ticker = UniqueCombination("date", "ticker")
    return {
        "macro_indicators": macro_not_null,
        "market_prices": prices_not_null,
        "stg_macro_indicators": [
            *macro_not_null,
            AcceptedValues("series", series_catalog),
            UniqueCombination("date", "series"),
        ],
        "stg_market_prices": [
            *prices_not_null,
            Between("close", low=0, strictly=True),
            unique_date_ticker,
        ],
        "gold_macro_wide": [NotNull("date"), Unique("date")],
        "gold_market_daily": [NotNull("date"), NotNull("ticker"), unique_date_ticker],
    }
