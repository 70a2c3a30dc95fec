"""Incremental updates of returns and moving averages."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, least, lit, when

from tickstrata.functions.dates import is_on_or_after, month_of
from tickstrata.plans import gold, history
from tickstrata.sinks.files import Location
from tickstrata.sinks.partitioned import PartitionedTable, by_period
from tickstrata.sinks.scratch import materialize, persisted, scratch_scope

KEY = ["ticker", "date"]
MONTH = ["ticker", "month"]
BAR_COUNTS_SCHEMA = "ticker STRING, month DATE, n_bars BIGINT"
SCHEMA = f"date TIMESTAMP_NTZ, ticker STRING, close DOUBLE, {gold.INDICATOR_SCHEMA}, is_new BOOLEAN"


class IncrementalIndicators:
    """An indicator table updated incrementally from bronze using a ``loaded_at`` watermark.

    ``is_new`` is true for bars added after the initial build. A small table of bar counts per
    ticker and month lets each update read only the monthly partitions it needs.
    """

    def __init__(self, folder: Location):
        self.table = PartitionedTable(folder, SCHEMA, by_period("date"))
        self._counts = PartitionedTable(
            folder / "counts", BAR_COUNTS_SCHEMA, col("month").cast("string")
        )
        self._mark = folder / "loaded_until.txt"

    def build(self, prices_df: DataFrame, loaded_before: datetime) -> None:
        """Rebuild the table from the bronze rows loaded before ``loaded_before``."""
        loaded_df = prices_df.filter(~is_on_or_after("loaded_at", loaded_before))
        indicators_df = gold.with_indicators(
            *gold.prepare_ordered_closes(history.valid_bars(loaded_df))
        )
        self._mark.write_text("")
        self.table.replace(indicators_df.withColumn("is_new", lit(False)))
        self._counts.replace(_count_monthly_bars(self.table.read()))
        self._mark.write_text(loaded_before.isoformat())

    def update(self, prices_df: DataFrame) -> None:
        """Apply the bronze rows loaded since the watermark, including late data of any age.

        Updates are idempotent, so the watermark advances last, and rows exactly at the watermark
        are reprocessed in case more have arrived with the same load time.
        """
        updates_df = prices_df.filter(history.is_valid_bar())
        if watermark := self._mark.read_text():
            updates_df = updates_df.filter(
                is_on_or_after("loaded_at", datetime.fromisoformat(watermark))
            )
        [max_loaded_at] = updates_df.agg(F.max("loaded_at")).first()
        if max_loaded_at is None:
            return
        with scratch_scope():
            bars_df = materialize(self._with_neighbours(updates_df))
            with persisted(_find_affected_rows(bars_df)) as affected_df:
                self.table.upsert(affected_df, KEY)
            months_df = updates_df.select(
                "ticker", month_of("date").alias("month")
            ).distinct()
            self._counts.upsert(
                materialize(_count_monthly_bars(bars_df).join(months_df, MONTH)), MONTH
            )
        self._mark.write_text(max_loaded_at.isoformat())

    def _stored_near(self, updates_df: DataFrame) -> DataFrame:
        """Read each ticker's stored months that are within a moving-average window of an update."""
        month = month_of("date").alias("month")
        update_keys_df = updates_df.select(
            "ticker", month, lit(True).alias("arrived")
        ).distinct()
        counts_df = self._counts.read().join(update_keys_df, "ticker", "left_semi")
        months_df = counts_df.join(update_keys_df, MONTH, "full").fillna({"n_bars": 0})
        asc_window = Window.partitionBy("ticker").orderBy("month")
        desc_window = asc_window.orderBy(desc("month"))
        start = col("end") - col("n_bars")
        end = col("end")
        has_updates = col("arrived")
        bars_between = least(
            start - F.max(when(has_updates, end)).over(asc_window),
            F.min(when(has_updates, start)).over(desc_window) - end,
        )
        nearby_df = materialize(
            months_df.withColumn("end", F.sum("n_bars").over(asc_window))
            .select(*MONTH, bars_between.alias("bars_between"))
            .filter(col("bars_between") < gold.INDICATOR_DEPTH)
        )
        stored_df = self.table.read(
            self.table.partitions_of(nearby_df.withColumnRenamed("month", "date"))
        )
        return stored_df.select("*", month).join(nearby_df, MONTH, "left_semi")

    def _with_neighbours(self, updates_df: DataFrame) -> DataFrame:
        """Merge updates with nearby months' stored bars, keeping ``close`` and ``stored_close``."""
        stored_df = self._stored_near(updates_df).withColumnRenamed(
            "close", "stored_close"
        )
        bars_df = stored_df.unionByName(
            updates_df.select(*KEY, "close"), allowMissingColumns=True
        )
        return bars_df.groupBy(*KEY).agg(
            greatest(F.max("close"), F.max("stored_close")).alias("close"),
            F.max("stored_close").alias("stored_close"),
            coalesce(F.max("is_new"), lit(True)).alias("is_new"),
        )


def _count_monthly_bars(df: DataFrame) -> DataFrame:
    return df.groupBy("ticker", month_of("date").alias("month")).agg(
        count("*").alias("n_bars")
    )


def _find_affected_rows(bars_df: DataFrame) -> DataFrame:
    """Recompute new bars, bars with a higher close, and later bars whose averages include them."""
    is_changed = ~col("close").eqNullSafe(col("stored_close"))
    recomputed_df = gold.build_ticker_timeline(bars_df).look_back(
        bars_df,
        gold.INDICATOR_DEPTH,
        lambda window: {
            **gold.indicators(window),
            "affected": F.max(is_changed).over(
                window.rowsBetween(-gold.INDICATOR_DEPTH, 0)
            ),
        },
    )
    affected_df = recomputed_df.filter(col("affected"))
    return affected_df.select(*KEY, "close", *gold.INDICATOR_COLUMNS, "is_new")
