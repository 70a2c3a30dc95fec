"""Data quality audits that identify and count invalid rows and keys across layers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from tickstrata.functions.numbers import finite
from tickstrata.operators.reshape import union_all
from tickstrata.plans import silver
from tickstrata.quality.checks import AcceptedValues, Between, NotNull, RowCheck
from tickstrata.quality.suite import REQUIRED_COLUMNS
from tickstrata.settings import EXCHANGE_RATE
from tickstrata.sources.tables import PRICE_COLUMNS


def failing_rows(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Return one row per bronze row and violated rule, scanning each table once."""
    range_rules = {
        "close_not_positive": Between("close", low=0, strictly=True),
        "close_outside_range": Between("close", low=finite("low"), high=finite("high")),
    }
    return _find_rule_violations(macro, "macro_indicators", {}).unionByName(
        _find_rule_violations(prices, "market_prices", range_rules)
    )


def _find_rule_violations(
    df: DataFrame, relation: str, extra_rules: Mapping[str, RowCheck]
) -> DataFrame:
    date_col, key_col, value_col = REQUIRED_COLUMNS[relation]
    rules = {
        f"null_{column}": NotNull(column) for column in (date_col, key_col, value_col)
    } | dict(extra_rules)
    violated_rules = [when(check.is_broken(df), rule) for rule, check in rules.items()]
    return df.filter(coalesce(*violated_rules).isNotNull()).select(
        lit(relation).alias("relation"),
        explode(array_compact(array(*violated_rules))).alias("rule"),
        date_col,
        col(key_col).alias("name"),
        finite(value_col).alias("value"),
        "loaded_at",
    )


def find_duplicate_keys(
    prices: DataFrame, macro: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Return duplicate keys; ``n_versions`` is 1 if their values match and higher on conflict."""
    companies = metadata.filter(col("ticker").isNotNull()).withColumn(
        "date", lit(None).cast("timestamp_ntz")
    )
    bar_values = [*map(finite, PRICE_COLUMNS), "volume"]
    return union_all(
        [
            _count_duplicates(prices, "market_prices", "ticker", bar_values),
            _count_duplicates(macro, "macro_indicators", "series", [finite("value")]),
            _count_duplicates(
                companies, "ticker_metadata", "ticker", ["company_name", "sector"]
            ),
        ]
    )


def _count_duplicates(
    df: DataFrame, relation: str, key_col: str, value_cols: list[Column | str]
) -> DataFrame:
    versions = df.groupBy("date", key_col, *value_cols).count()
    return (
        versions.groupBy("date", col(key_col).alias("name"))
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_versions"))
        .filter(col("n_rows") > 1)
        .select(lit(relation).alias("relation"), "*")
    )


def find_unknown_keys(
    prices: DataFrame,
    macro: DataFrame,
    catalog: DataFrame,
    universe: DataFrame,
    metadata: DataFrame,
) -> DataFrame:
    """Return silver series and tickers missing from the configuration or ticker metadata."""
    series = silver.clean_readings(macro).groupBy("series").count()
    tickers = silver.clean_closes(prices).groupBy("ticker").count()
    violations_by_check = {
        "series_not_configured": AcceptedValues("series", catalog).unknown(series),
        "ticker_not_configured": AcceptedValues("ticker", universe).unknown(tickers),
        "ticker_without_metadata": AcceptedValues("ticker", metadata).unknown(tickers),
    }
    return union_all(
        violations.select(lit(check_name), "*").toDF("check_name", "name", "n_rows")
        for check_name, violations in violations_by_check.items()
    )


def reconcile_row_counts(prices: DataFrame, macro: DataFrame) -> DataFrame:
    """Reconcile bronze and silver row counts per ticker and series, counting drops by reason."""
    return _reconcile_feed(
        prices, "prices", "ticker", "close", col("close") <= 0
    ).unionByName(_reconcile_feed(macro, "macro", "series", "value", lit(False)))


def _reconcile_feed(
    df: DataFrame, feed: str, key_col: str, value_col: str, is_too_low: Column
) -> DataFrame:
    is_missing = finite(value_col).isNull()
    counts_by_date = df.groupBy(col(key_col).alias("name"), "date").agg(
        count("*").alias("total"),
        count_if(is_missing).alias("missing"),
        count_if(~is_missing & is_too_low).alias("too_low"),
    )
    valid_count = col("total") - col("missing") - col("too_low")
    valid_date = when(valid_count > 0, col("date"))
    return counts_by_date.groupBy(lit(feed).alias("feed"), "name").agg(
        F.sum("total").alias("bronze_rows"),
        F.sum("missing").alias("missing_rows"),
        F.sum("too_low").alias("not_positive_rows"),
        (F.sum(valid_count) - count_if(valid_count > 0)).alias("duplicate_rows"),
        count_if(valid_count > 0).alias("silver_rows"),
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
    )


def count_observation_outcomes(returns: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the timestamps and bars used in the headline correlations, and exclusions by reason."""
    counts_by_timestamp = returns.groupBy("date").agg(
        count("*").alias("n_bars"), count("daily_return").alias("n_returns")
    )
    outcome = (
        when(col("n_returns") == 0, "no_return")
        .when(col("macro_date").isNull(), "no_macro_row")
        .when(col(EXCHANGE_RATE).isNull(), "no_exchange_rate")
        .when(col("usd_brl_change").isNull(), "no_previous_rate")
        .otherwise("counted")
    )
    return (
        counts_by_timestamp.join(
            changes.withColumn("macro_date", col("date")), "date", "left"
        )
        .groupBy(outcome.alias("fate"))
        .agg(count("*").alias("n_timestamps"), F.sum("n_bars").alias("n_bars"))
    )
