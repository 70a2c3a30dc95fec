"""Streaming ingestion of macro responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tickstrata.operators.dedup import keep_highest
from tickstrata.sinks.files import Location
from tickstrata.sinks.partitioned import PartitionedTable
from tickstrata.sinks.scratch import persisted
from tickstrata.sources import macro_feed, responses
from tickstrata.streaming.job import BatchLog, Layout, StreamJob

READINGS_SCHEMA = "date TIMESTAMP_NTZ, series STRING, value DOUBLE, response_id BIGINT"
POINTERS_SCHEMA = "series STRING, response_id BIGINT, batch BIGINT"


class MacroIngest(StreamJob):
    """Maintain the bronze macro table; a newer usable response replaces a series' full history.

    Histories are written to an append-only log. A pointer table with one row per series tracks
    the latest version, so a batch's cost depends only on its own size and superseded batches are
    never read. A response with no readings on or after the start date still advances the pointer
    and supersedes older responses.
    """

    def __init__(
        self,
        folder: Location,
        catalog: DataFrame,
        start_date: date,
        layout: Layout | None = None,
    ):
        super().__init__(folder, layout)
        self.catalog = catalog
        self.start_date = start_date

    @property
    def readings(self) -> BatchLog:
        return BatchLog(self.folder / "readings", READINGS_SCHEMA)

    @property
    def pointers(self) -> PartitionedTable:
        return self.table_by_key("pointers", POINTERS_SCHEMA, "series")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return macro_feed.judge_responses(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df) as validated_df:
            self.quarantine(responses.filter_unusable_responses(validated_df), batch_id)
            histories_df = macro_feed.extract_series_histories(
                validated_df, self.catalog, self.start_date
            )
            self.readings.append(
                macro_feed.readings(histories_df, "series", "response_id"), batch_id
            )
            new_pointers_df = histories_df.select(
                "series", "response_id", lit(batch_id).alias("batch")
            )
            self.pointers.merge(
                new_pointers_df.dropna(subset="response_id"), _merge_latest_pointers
            )

    def result(self) -> DataFrame:
        pointers_df = self.pointers.read()
        [active_batch_ids] = pointers_df.agg(collect_set("batch")).first()
        readings_df = self.readings.read().filter(col("batch").isin(active_batch_ids))
        current_df = readings_df.join(pointers_df, ["series", "batch"], "left_semi")
        return current_df.select("date", "series", "value", "response_id")


def _merge_latest_pointers(stored: DataFrame, served: DataFrame) -> DataFrame:
    return keep_highest(
        stored.unionByName(served), ["series"], ["response_id", "batch"]
    )
