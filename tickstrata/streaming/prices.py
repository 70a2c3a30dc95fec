"""Streaming jobs over the bronze price rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    col,
    collect_list,
    count,
    count_if,
    date_diff,
    desc,
    flatten,
    get,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from tickstrata.functions.dates import to_calendar_date, hour_of, truncate_date
from tickstrata.functions.numbers import is_positive, relative_change
from tickstrata.operators.dedup import keep_highest
from tickstrata.operators.joins import join_calendar
from tickstrata.operators.ranking import top_n_per_key
from tickstrata.plans import gold, history
from tickstrata.plans.silver import BAR_RANKING
from tickstrata.settings import AVERAGE_LENGTHS, EXCHANGE_RATE
from tickstrata.sinks.partitioned import PartitionedTable, by_period
from tickstrata.sinks.scratch import persisted
from tickstrata.sources.tables import SCHEMAS
from tickstrata.streaming.job import StreamJob

CLOSES_SCHEMA = "date TIMESTAMP_NTZ, ticker STRING, close DOUBLE"


def _select_valid_closes(prices_df: DataFrame) -> DataFrame:
    return prices_df.filter(history.is_valid_bar()).select("date", "ticker", "close")


def _merge_max_closes(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return history.bar_closes(
        _select_valid_closes(stored_df).unionByName(_select_valid_closes(new_df))
    )


class SilverPrices(StreamJob):
    """Keep the most recently loaded valid bar per date and ticker, and quarantine invalid rows."""

    @property
    def bars(self) -> PartitionedTable:
        return self.table_by_time("bars", SCHEMAS["market_prices"], "date")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_latest_bars(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            order_cols = ["loaded_at", *BAR_RANKING]
            return keep_highest(
                stored_df.unionByName(new_df), ["date", "ticker"], order_cols
            )

        self.quarantine(batch_df.filter(~history.is_valid_bar()), batch_id)
        self.bars.merge(history.valid_bars(batch_df), merge_latest_bars)

    def result(self) -> DataFrame:
        return self.bars.read()


class LatestIndicators(StreamJob):
    """Maintain each ticker's latest close, return and moving averages.

    Bars are never deleted, so a bar that leaves the longest moving average window cannot re-enter
    it. The only state needed per ticker is its ``recent`` bars, sorted newest first.
    """

    KEPT_BARS = gold.INDICATOR_DEPTH + 1
    TICKERS = f"""
        ticker STRING, date TIMESTAMP_NTZ, close DOUBLE, {gold.INDICATOR_SCHEMA},
        recent ARRAY<STRUCT<date: TIMESTAMP_NTZ, close: DOUBLE>>
    """

    @property
    def tickers(self) -> PartitionedTable:
        return self.table_by_key("tickers", self.TICKERS, "ticker")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_valid_closes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tickers.merge(batch_df, self._advance)

    def result(self) -> DataFrame:
        return self.tickers.read().drop("recent")

    def _advance(self, stored_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        latest_df = top_n_per_key(
            history.bar_closes(batch_df), ["ticker"], [desc("date")], self.KEPT_BARS
        )
        new_df = latest_df.select(
            "ticker", array(struct("date", "close")).alias("recent")
        )
        bars, recent = col("bars"), col("recent")
        deduplicated_bars = F.filter(
            bars,
            lambda bar, index: ~bar["date"].eqNullSafe(get(bars, index - 1)["date"]),
        )
        return (
            stored_df.select("ticker", "recent")
            .unionByName(new_df)
            .groupBy("ticker")
            .agg(sort_array(flatten(collect_list("recent")), asc=False).alias("bars"))
            .withColumn("recent", F.slice(deduplicated_bars, 1, self.KEPT_BARS))
            .withColumns(
                {
                    "date": recent[0]["date"],
                    "close": recent[0]["close"],
                    "daily_return": relative_change(
                        recent[0]["close"], get(recent, 1)["close"]
                    ),
                    **{
                        f"sma_{n}": _array_mean(F.slice(recent["close"], 1, n))
                        for n in AVERAGE_LENGTHS
                    },
                }
            )
        )


def _array_mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / array_size(values)


class WeeklyCloses(StreamJob):
    """Aggregate closes by ticker and trading week, updating past weeks when bars arrive late.

    A correction can replace a week's minimum close, so weeks are recomputed from stored bars.
    """

    WEEKS = """
        ticker STRING, week_start DATE, n_bars BIGINT,
        first_close DOUBLE, last_close DOUBLE, min_close DOUBLE, max_close DOUBLE
    """

    @property
    def bars(self) -> PartitionedTable:
        return self.table_by_time("bars", CLOSES_SCHEMA, truncate_date("week", "date"))

    @property
    def weeks(self) -> PartitionedTable:
        return self.table_by_time("weeks", self.WEEKS, "week_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _select_valid_closes(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        partitions = self.bars.partitions_of(batch_df)
        self.bars.replace_partitions(
            partitions, _merge_max_closes(self.bars.read(partitions), batch_df)
        )
        weekly_df = (
            self.bars.read(partitions)
            .groupBy("ticker", truncate_date("week", "date").alias("week_start"))
            .agg(
                count("*").alias("n_bars"),
                min_by("close", "date").alias("first_close"),
                max_by("close", "date").alias("last_close"),
                F.min("close").alias("min_close"),
                F.max("close").alias("max_close"),
            )
        )
        self.weeks.replace_partitions(partitions, weekly_df)

    def result(self) -> DataFrame:
        return self.weeks.read()


class LoadMonitor(StreamJob):
    """Count the feed's total, invalid and late-arriving rows per ingestion hour.

    Incrementing counts is not idempotent, so they are kept in Spark's state store, one row per
    hour, and only cumulative totals are upserted into the table.
    """

    output_mode = "update"
    HOURS = """
        hour_start TIMESTAMP_NTZ, n_rows BIGINT, n_invalid BIGINT, n_late BIGINT, max_delay_days INT
    """

    @property
    def hours(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder / "hours", self.HOURS, by_period("hour_start", "year")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_days = date_diff(to_calendar_date("loaded_at"), to_calendar_date("date"))
        return stream_df.groupBy(hour_of("loaded_at").alias("hour_start")).agg(
            count("*").alias("n_rows"),
            count_if(~history.is_valid_bar()).alias("n_invalid"),
            count_if(delay_days >= 1).alias("n_late"),
            F.max(delay_days).alias("max_delay_days"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as totals_df:
            self.hours.upsert(totals_df, ["hour_start"])

    def result(self) -> DataFrame:
        return self.hours.read()


class DollarPrices(StreamJob):
    """Convert closes to USD at the same day's exchange rate, regardless of arrival order.

    A stream-stream join cannot retract a row when either side is revised, so both streams are
    unioned into one query. Bars are stored with a null rate until the matching rate arrives.
    """

    RATES = f"day DATE, {EXCHANGE_RATE} DOUBLE"
    BARS = f"{CLOSES_SCHEMA}, {EXCHANGE_RATE} DOUBLE, close_usd DOUBLE"

    @property
    def rates(self) -> PartitionedTable:
        return PartitionedTable(
            self.folder / "rates", self.RATES, by_period("day", "year")
        )

    @property
    def bars(self) -> PartitionedTable:
        return self.table_by_time("bars", self.BARS, "date")

    @staticmethod
    def events(prices_df: DataFrame, macro_df: DataFrame) -> DataFrame:
        """Build the job's input stream, in which each row is either a bar or an exchange rate."""
        is_rate = (col("series") == EXCHANGE_RATE) & is_positive("value")
        rates_df = history.valid_readings(macro_df).filter(is_rate)
        return _select_valid_closes(prices_df).unionByName(
            rates_df.select("date", col("value").alias(EXCHANGE_RATE)),
            allowMissingColumns=True,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        rate = col(EXCHANGE_RATE)
        day = to_calendar_date("date").alias("day")
        self.rates.merge(
            batch_df.filter(rate.isNotNull()).select(day, rate),
            lambda stored_df, new_df: keep_highest(
                stored_df.unionByName(new_df), ["day"], [EXCHANGE_RATE]
            ),
        )

        def recompute_usd_closes(
            stored_df: DataFrame, events_df: DataFrame
        ) -> DataFrame:
            bars_df = _merge_max_closes(stored_df, events_df).select("*", day)
            joined_df = join_calendar(bars_df, self.rates.read(), "day", "left")
            return joined_df.withColumn("close_usd", col("close") / rate)

        self.bars.merge(batch_df, recompute_usd_closes)

    def result(self) -> DataFrame:
        return self.bars.read().filter(col(EXCHANGE_RATE).isNotNull())
