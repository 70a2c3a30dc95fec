"""Base class and storage helpers for streaming jobs.

Price corrections can arrive weeks later and late data must not be dropped, so the jobs use no
watermarks and keep history in partitioned tables instead of an unbounded state store.
Each micro-batch is either merged with an order-independent, idempotent operation, such as a
maximum per key, or stored under its batch ID. Replaying a batch after a restart therefore has
no effect.
"""

import json
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstrata.functions import ColumnOrName
from tickstrata.literals import create_local_dataframe
from tickstrata.session import shuffle_partitions
from tickstrata.sinks.files import Location
from tickstrata.sinks.partitioned import PartitionedTable, by_hash, by_period
from tickstrata.sinks.scratch import scratch_scope

# At this many shuffle partitions, a monthly partition of bars is too large to rewrite per batch.
LARGE_SESSION_THRESHOLD = 1000


@dataclass(frozen=True)
class Layout:
    """Partition granularity of a job's tables, which determines how much each batch rewrites.

    Time-based tables are partitioned by calendar ``period``, the others into hash ``buckets``.
    """

    period: str = "month"
    buckets: int = 8

    @classmethod
    def parse(cls, text: str) -> "Layout":
        """Parse a ``period:buckets`` string such as ``day:64``."""
        period, buckets = text.split(":")
        return cls(period, int(buckets))

    @classmethod
    def sized_for(cls, spark: SparkSession) -> "Layout":
        """Choose a layout using the shuffle partition count as a proxy for data volume."""
        n_partitions = shuffle_partitions(spark)
        return cls(
            "day" if n_partitions >= LARGE_SESSION_THRESHOLD else "month",
            max(cls.buckets, n_partitions // 8),
        )


@dataclass(frozen=True)
class BatchLog:
    """Append-only log partitioned by ``batch``. A replayed batch overwrites its own partition."""

    folder: Location
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows to its partition, leaving other partitions unchanged."""
        df.write.parquet((self.folder / f"batch={batch_id}").path, mode="overwrite")

    def read(self) -> DataFrame:
        """Read all rows with their ``batch`` column; filtering on it enables partition pruning."""
        spark = self.folder.spark
        schema = f"{self.schema}, batch BIGINT"
        if not self.folder.exists():
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(self.folder.path)


class StreamJob(ABC):
    """Base class for jobs that merge a stream into tables stored with a checkpoint in ``folder``.

    The ``layout`` cannot change after the first run, because partition lookups would miss
    existing rows.
    """

    output_mode = "append"

    def __init__(self, folder: Location, layout: Layout | None = None):
        layout_file = folder / "layout.json"
        if not layout_file.read_text():
            layout_file.write_text(
                json.dumps(asdict(layout or Layout.sized_for(folder.spark)))
            )
        self.folder = folder
        self.layout = Layout(**json.loads(layout_file.read_text()))
        if layout and layout != self.layout:
            raise ValueError(
                f"The tables in {folder.path} were made with {self.layout}."
            )

    def table_by_time(
        self, name: str, schema: str, time_col: ColumnOrName
    ) -> PartitionedTable:
        """Return a job table partitioned by the calendar period of ``time_col``."""
        return PartitionedTable(
            self.folder / name, schema, by_period(time_col, self.layout.period)
        )

    def table_by_key(self, name: str, schema: str, key: str) -> PartitionedTable:
        """Return a job table hash-partitioned by ``key``."""
        return PartitionedTable(
            self.folder / name, schema, by_hash(key, self.layout.buckets)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of the prepared stream into the tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint, passing keyword args to ``trigger``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._apply_and_tidy)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def quarantine(self, df: DataFrame, batch_id: int) -> None:
        """Write rejected rows to the quarantine log under their batch ID."""
        BatchLog(self.folder / "quarantine", df.schema.toDDL()).append(df, batch_id)

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
