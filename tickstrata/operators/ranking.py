"""Global row numbering and top-N selection per group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)
from pyspark.sql.types import LongType

from tickstrata.literals import array_literal
from tickstrata.sinks.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based ``position`` without moving all rows to a single partition.

    Rows are sorted and numbered within each range partition, whose ID is added as ``shard``,
    then offset by the row counts of the preceding partitions. Range boundaries can change
    between evaluations, so the sorted result is materialized before it is counted.
    """
    row_in_shard = monotonically_increasing_id().bitwiseAND(ROW_IN_PARTITION_MASK) + 1
    position_cols = {"shard": spark_partition_id(), "position": row_in_shard}
    sharded = materialize(df.orderBy(*order_by).withColumns(position_cols))
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    preceding_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))
    )
    offsets = array_literal(accumulate(preceding_sizes, initial=0), LongType())
    return sharded.withColumn("position", col("position") + get(offsets, "shard"))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with their ``position``.

    Spark also applies the limit before the shuffle, so even a skewed key shuffles few rows.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= count)


def filter_to_latest_time(df: DataFrame, time_col: str) -> DataFrame:
    """Return the rows at the latest timestamp in the whole table."""
    return df.filter(col(time_col) == df.agg(F.max(time_col)).scalar())
