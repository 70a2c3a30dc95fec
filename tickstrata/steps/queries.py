"""Named queries that expose individual pipeline steps.

Use them to inspect intermediate results when debugging a gold metric. They use the same
business rules and operators as the jobs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    when,
)

from tickstrata.functions import dates, numbers
from tickstrata.functions.statistics import pearson
from tickstrata.jobs import load
from tickstrata.operators import profile, ranking, reshape
from tickstrata.operators.dedup import keep_highest
from tickstrata.operators.documents import with_json_list
from tickstrata.operators.joins import join_lookup
from tickstrata.operators.timeline import RunningAggregate
from tickstrata.plans import gold, silver
from tickstrata.quality import checks
from tickstrata.settings import (
    EXCHANGE_RATE,
    FEATURED_TICKER,
    INFLATION,
    INTEREST_RATE,
    START_DATE,
)
from tickstrata.sinks.warehouse import BRONZE, Warehouse
from tickstrata.sources import (
    fallback_feed,
    macro_feed,
    primary_feed,
    responses,
    run_results,
)
from tickstrata.sources.tables import (
    BAR_COLUMNS,
    READING_COLUMNS,
    read_table,
    read_tables,
)

GOLD_SERIES = (INTEREST_RATE, EXCHANGE_RATE, INFLATION)

# Reading the macro feed


def scan_macro_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings from the latest usable response per series code, configured or not."""
    successful_df = responses.filter_successful_responses(
        read_table(spark, data_dir, "macro_payloads")
    )
    validated_df = macro_feed.judge_responses(successful_df)
    return macro_feed.readings(
        responses.get_latest_usable_responses(validated_df, "code"),
        "code",
        "response_id",
    )


def parse_day_first_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct date string in the macro responses with its count and parsed value."""
    raw_counts_df = _count_macro_raw_values(spark, data_dir, "data")
    return raw_counts_df.withColumn("date", dates.parse_day_first("text"))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw values in the macro responses that fail numeric parsing."""
    raw_counts_df = _count_macro_raw_values(spark, data_dir, "valor")
    return raw_counts_df.filter(numbers.parse_decimal("text").isNull())


# Reading the price feeds


def drop_time_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct local timestamp string from the primary source as wall-clock time."""
    raw_counts_df = _count_raw_values(
        read_table(spark, data_dir, "primary_bars"), "date"
    )
    return raw_counts_df.withColumn("date", dates.parse_wall_clock("text"))


def project_and_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the primary source's bars onto the seven bronze columns, without filtering."""
    return primary_feed.standardise_bars(read_table(spark, data_dir, "primary_bars"))


def filter_since(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Return the primary source's bars on or after the start date."""
    return project_and_tag(spark, data_dir).filter(
        dates.is_on_or_after("date", start_date)
    )


def restrict_to_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the primary source's bars to the configured tickers."""
    universe_df = read_table(spark, data_dir, "ticker_universe")
    configured_df = join_lookup(
        project_and_tag(spark, data_dir), universe_df, "ticker", "left_semi"
    )
    return configured_df.select(*BAR_COLUMNS)


def strip_exchange_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each configured ticker to the symbol used to query the fallback source."""
    tickers_df = read_table(spark, data_dir, "ticker_universe").distinct()
    return tickers_df.withColumn("symbol", fallback_feed.symbol_of("ticker"))


def extract_nested_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars in each fallback response's first result; null if the array is missing."""
    n_bars = array_size("records").cast("long").alias("n_bars")
    return _parse_fallback_responses(spark, data_dir).select(
        "response_id", "symbol", "well_formed", n_bars
    )


def from_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct epoch value in the fallback responses with its count and UTC time."""
    bars_df = _parse_fallback_responses(spark, data_dir).select(inline("records"))
    raw_timestamp = col("date")
    seconds = when(
        ~fallback_feed.is_invalid_timestamp(raw_timestamp),
        raw_timestamp.try_cast("bigint"),
    )
    counts_df = bars_df.groupBy(seconds.alias("seconds")).agg(
        count("*").alias("n_rows")
    )
    return counts_df.withColumn("date", dates.from_epoch_seconds("seconds"))


def scan_fallback_json(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Return fallback bronze bars for all configured tickers, regardless of primary coverage."""
    payloads_df = read_table(spark, data_dir, "fallback_payloads")
    histories_df = fallback_feed.extract_symbol_histories(payloads_df, start_date)
    configured_df = strip_exchange_suffix(spark, data_dir).join(histories_df, "symbol")
    return fallback_feed.bars(configured_df, "ticker").select(*BAR_COLUMNS)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the bars from both price sources, before a source is selected per ticker."""
    return reshape.union_all(
        [
            filter_since(spark, data_dir).withColumn("source", lit("primary")),
            scan_fallback_json(spark, data_dir).withColumn("source", lit("fallback")),
        ]
    )


# Storing and cleaning


def sink_full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse's bronze macro table with a copy of the stored readings."""
    readings_df = read_table(spark, data_dir, "macro_indicators").select(
        *READING_COLUMNS
    )
    cleaned_df = readings_df.withColumn("value", numbers.finite("value"))
    return Warehouse(spark, output_dir).replace_table(
        BRONZE, "macro_indicators", cleaned_df
    )


def scan_layer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register the ticker metadata in the bronze layer and read it back by table name."""
    warehouse = Warehouse(spark, output_dir)
    load.adopt_tables(warehouse, data_dir, "ticker_metadata")
    return warehouse.table(BRONZE, "ticker_metadata")


def filter_value_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze readings that have a value, before deduplication."""
    return silver.drop_missing_readings(read_table(spark, data_dir, "macro_indicators"))


def filter_positive_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze bars with a positive close, before deduplication."""
    priced_df = silver.drop_unpriced_bars(read_table(spark, data_dir, "market_prices"))
    return priced_df.select("date", "ticker", "close", "volume", "loaded_at")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate closes by date and ticker as in silver, with each kept bar's last load time."""
    priced_df = filter_positive_close(spark, data_dir)
    return keep_highest(priced_df, ["date", "ticker"], ["close", "volume", "loaded_at"])


def filter_one_ticker(
    spark: SparkSession, data_dir: str, ticker: str = FEATURED_TICKER
) -> DataFrame:
    """Return the silver bars for a single ticker."""
    return silver.filter_by_ticker(
        silver.clean_bars(read_table(spark, data_dir, "market_prices")), ticker
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts for the bronze and silver relations."""
    prices_df, macro_df = read_tables(
        spark, data_dir, "market_prices", "macro_indicators"
    )
    return profile.row_counts(
        {
            "market_prices": prices_df,
            "macro_indicators": macro_df,
            "stg_market_prices": silver.clean_bars(prices_df),
            "stg_macro_indicators": silver.clean_readings(macro_df),
        }
    )


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first date, last date and non-null date count for each ticker in bronze."""
    return profile.compute_date_coverage(
        read_table(spark, data_dir, "market_prices"), "ticker"
    )


# Gold price table


def join_metadata_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join company and sector onto the silver closes, keeping unmatched tickers."""
    prices_df, metadata_df = read_tables(
        spark, data_dir, "market_prices", "ticker_metadata"
    )
    return join_lookup(
        silver.clean_closes(prices_df), gold.companies(metadata_df), "ticker"
    )


def return_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each silver close's return relative to the ticker's previous close."""
    prices_df = read_table(spark, data_dir, "market_prices")
    returns_df = gold.with_returns(*gold.prepare_ordered_closes(prices_df))
    return returns_df.select("ticker", "date", "close", "daily_return")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver close with its two moving averages."""
    prices_df = read_table(spark, data_dir, "market_prices")
    indicators_df = gold.with_indicators(*gold.prepare_ordered_closes(prices_df))
    return indicators_df.select("ticker", "date", "close", *gold.AVERAGE_COLUMNS)


def relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change from open to close for each silver bar."""
    bars_df = silver.clean_bars(read_table(spark, data_dir, "market_prices"))
    change_pct = numbers.relative_change("close", "open") * 100
    return bars_df.select("date", "ticker", change_pct.alias("change_pct"))


def classify_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's returns by the dashboard's gain/loss classification."""
    direction = numbers.direction("daily_return").alias("direction")
    returns_df = return_by_key(spark, data_dir)
    return returns_df.groupBy("ticker", direction).agg(count("*").alias("n_bars"))


def rows_at_latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter returns to the latest timestamp across all tickers."""
    return ranking.filter_to_latest_time(return_by_key(spark, data_dir), "date")


def sort_returns_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all historical returns, from highest to lowest."""
    sort_order = [
        desc_nulls_last("daily_return"),
        *map(asc_nulls_last, ("ticker", "date")),
    ]
    return ranking.with_position(return_by_key(spark, data_dir), sort_order).drop(
        "shard"
    )


# Gold macro table


def sort_by_key_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the silver readings, ordered by series and date with nulls last."""
    readings_df = silver.clean_readings(read_table(spark, data_dir, "macro_indicators"))
    sort_order = [asc_nulls_last("series"), asc_nulls_last("date")]
    return ranking.with_position(readings_df, sort_order).drop("shard")


def pivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the gold series to one row per macro date, before inflation is forward-filled."""
    readings_df = silver.clean_readings(read_table(spark, data_dir, "macro_indicators"))
    return reshape.pivot_series(readings_df, GOLD_SERIES)


def running_non_null_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count of non-null inflation readings at each macro date."""
    has_reading = col(INFLATION).isNotNull().cast("long")
    timeline = gold.build_date_timeline(read_table(spark, data_dir, "macro_indicators"))
    counts_df = timeline.running(
        pivot_series(spark, data_dir), n_readings=RunningAggregate(F.sum, has_reading)
    )
    return counts_df.select("date", INFLATION, "n_readings")


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide macro table with all three series forward-filled, not just inflation."""
    macro_df = read_table(spark, data_dir, "macro_indicators")
    return gold.macro_wide(
        silver.clean_readings(macro_df),
        gold.build_date_timeline(macro_df),
        (),
        GOLD_SERIES,
    )


def change_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exchange rate changes between consecutive macro dates; a gap yields two nulls."""
    timeline = gold.build_date_timeline(read_table(spark, data_dir, "macro_indicators"))
    return gold.macro_changes(pivot_series(spark, data_dir), timeline)


# Correlation


def basket_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the equal-weighted basket return at each timestamp that has a bar."""
    return gold.basket_returns(return_by_key(spark, data_dir), "date")


def join_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join basket returns with macro rates on timestamp."""
    prices_df, macro_df = read_tables(
        spark, data_dir, "market_prices", "macro_indicators"
    )
    return gold.join_basket_with_macro(
        *gold.build_correlation_inputs(prices_df, macro_df)
    )


def filter_complete_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete observations used to compute the headline correlations."""
    return gold.complete_pairs(join_on_date(spark, data_dir))


def pearson_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Pearson correlation of basket returns and exchange rate changes."""
    by_month = filter_complete_pairs(spark, data_dir).groupBy(
        dates.month_of("date").alias("month")
    )
    return by_month.agg(
        count("*").alias("n_observations"),
        pearson("basket_return", "usd_brl_change").alias("correlation"),
    )


# Individual data quality checks


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze readings with a missing value."""
    macro_df = read_table(spark, data_dir, "macro_indicators")
    return checks.NotNull("value").violations(macro_df).drop("value")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate tickers in the ticker metadata."""
    return checks.Unique("ticker").violations(
        read_table(spark, data_dir, "ticker_metadata")
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (date, ticker) keys in the primary source."""
    return checks.UniqueCombination("date", "ticker").violations(
        project_and_tag(spark, data_dir)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze series that are missing from the series catalog."""
    macro_df, catalog_df = read_tables(
        spark, data_dir, "macro_indicators", "series_catalog"
    )
    return checks.AcceptedValues("series", catalog_df).violations(macro_df)


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze bars with a zero or negative close."""
    prices_df = read_table(spark, data_dir, "market_prices")
    violations_df = checks.Between("close", low=0, strictly=True).violations(prices_df)
    return violations_df.select("date", "ticker", "close", "loaded_at")


# Run results and display


def classify_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all run result entries by status and resource type (test, model or neither)."""
    runs_df = run_results.with_entries(read_table(spark, data_dir, "run_results"))
    resource_type = run_results.get_resource_type("unique_id").alias("kind")
    entries_df = runs_df.select(inline("entries"))
    return entries_df.groupBy(resource_type, "status").agg(
        count("*").alias("n_entries")
    )


def run_results_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test and model counts for each run."""
    return run_results.summarise_runs(read_table(spark, data_dir, "run_results"))


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's finish time in the four formats supported by the jobs."""
    return read_table(spark, data_dir, "run_results").select(
        "run_id",
        dates.format_day("finished_at").alias("day"),
        dates.format_day_first("finished_at").alias("day_first"),
        dates.format_utc_minute("finished_at").alias("utc_minute"),
        dates.format_utc_second("finished_at").alias("utc_second"),
    )


def format_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and volume, formatted for the dashboard."""
    priced_df = filter_positive_close(spark, data_dir)
    return keep_highest(priced_df, ["ticker"], ["date", "close", "volume"]).withColumns(
        {
            "close": numbers.two_decimals("close"),
            "volume": numbers.with_thousands("volume"),
        }
    )


def _count_raw_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("text")).agg(count("*").alias("n_rows"))


def _count_macro_raw_values(
    spark: SparkSession, data_dir: str, field: str
) -> DataFrame:
    payloads_df = read_table(spark, data_dir, "macro_payloads")
    parsed_df = with_json_list(payloads_df, "payload", (), macro_feed.RECORD)
    return _count_raw_values(parsed_df.select(inline("records")), field)


def _parse_fallback_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    payloads_df = read_table(spark, data_dir, "fallback_payloads")
    return with_json_list(
        payloads_df, "payload", fallback_feed.BARS_PATH, fallback_feed.RECORD_SCHEMA
    )
