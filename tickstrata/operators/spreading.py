"""Size shuffle partitions by row count.

A session's shuffle partition count is fixed, and adaptive query execution (AQE) only coalesces
partitions, based on their compressed size. Narrow rows take many times that size in a sort or a
hash table, so task memory would grow with the table. Large tables are therefore repartitioned by
row count, while small ones use Spark's default partitioning. Results are the same either way.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tickstrata.session import shuffle_partitions

ROWS_PER_TASK_SETTING = "spark.tickstrata.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# A partition above this multiple of the target rows per task is considered skewed by a hot key.
SKEW_FACTOR = 2


def estimate_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count needed for ``n_rows``, or None if Spark's default is enough."""
    required_partitions = math.ceil(n_rows / _get_rows_per_task(spark))
    # AQE coalesces partitions down to about one per core.
    guaranteed_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required_partitions if required_partitions > guaranteed_partitions else None


def repartition_by_keys(
    df: DataFrame, n_partitions: int | None, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` so that windows and aggregations on them need no further shuffle.

    Does nothing without keys or a partition count. Spark skips the shuffle if the data is
    already partitioned this way.
    """
    return df.repartition(n_partitions, *keys) if n_partitions and keys else df


@dataclass(frozen=True)
class Grouping:
    """Partitioning strategy for aggregating by high-cardinality, nearly unique ``keys``.

    Rows are hash-partitioned into ``partitions`` and then aggregated. Rows of the skewed
    partitions listed in ``flooded`` are aggregated separately with Spark's default plan, so
    that partial aggregation reduces hot keys before the shuffle.
    """

    keys: tuple[str, ...]
    partitions: int | None = None
    flooded: tuple[int, ...] = ()

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> "Grouping":
        """Count ``df``, which should be cheap to scan, and detect partition skew if it is large."""
        if df.isStreaming:
            return cls(tuple(keys))
        spark = df.sparkSession
        grouping = cls(tuple(keys), estimate_partitions(spark, df.count()))
        if grouping.partitions is None:
            return grouping
        partition_sizes = df.groupBy(expr(grouping._partition)).count()
        skewed = partition_sizes.filter(
            col("count") > SKEW_FACTOR * _get_rows_per_task(spark)
        ).collect()
        return replace(
            grouping, flooded=tuple(sorted(partition_id for partition_id, _ in skewed))
        )

    def apply(
        self, df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Compute ``aggregate(df)`` with this partitioning. It must group by the keys."""
        if not self.flooded:
            return aggregate(repartition_by_keys(df, self.partitions, *self.keys))
        non_skewed = repartition_by_keys(
            df.filter(f"NOT {self._is_flooded}"), self.partitions, *self.keys
        )
        return aggregate(non_skewed).union(aggregate(df.filter(self._is_flooded)))

    def apply_sql(self, query: str, source: str) -> str:
        """Like `apply`, but rewrite a query that groups the ``{source}`` placeholder by the keys."""
        if self.partitions is None:
            return query
        placeholder = f"{{{source}}}"
        repartition_sql = f"SELECT /*+ REPARTITION({self.partitions}, {self._key_list}) */ * FROM {placeholder}"
        subqueries = [repartition_sql]
        if self.flooded:
            subqueries = [
                f"{repartition_sql} WHERE NOT {self._is_flooded}",
                f"SELECT * FROM {placeholder} WHERE {self._is_flooded}",
            ]
        return " UNION ALL ".join(
            query.replace(placeholder, f"({subquery})") for subquery in subqueries
        )

    @property
    def _key_list(self) -> str:
        return ", ".join(f"`{key}`" for key in self.keys)

    @property
    def _partition(self) -> str:
        return f"pmod(hash({self._key_list}), {self.partitions})"

    @property
    def _is_flooded(self) -> str:
        return f"({self._partition} IN ({', '.join(map(str, self.flooded))}))"


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))
