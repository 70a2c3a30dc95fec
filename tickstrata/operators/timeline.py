"""Ordered window operations that stay parallel under key skew.

``Window.partitionBy(key)`` sends all of a key's rows to one task. A `Timeline` first profiles
the key distribution. If no key exceeds the target segment size, it uses that plain window.
Otherwise it splits the skewed keys into segments at quantiles of the order column, and evaluates
each segment independently after adding the few overlap rows it needs from its neighbours. Both
strategies give the same result, and in both, a chain of operations shuffles the table once, with
a partition count based on its row count.
"""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    asc_nulls_last,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    get,
    lag,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tickstrata.literals import array_literal
from tickstrata.operators import dedup
from tickstrata.operators.spreading import (
    Grouping,
    repartition_by_keys,
    estimate_partitions,
)
from tickstrata.session import shuffle_partitions

# Below this row count, splitting a key costs more than evaluating its window directly.
MIN_SEGMENT_ROWS_SETTING = "spark.tickstrata.minSegmentRows"
MIN_SEGMENT_ROWS = 50_000
SEGMENTS_PER_PARTITION = 4
BUCKETS_PER_SEGMENT = 4
SAMPLES_PER_SEGMENT = 100

OVERLAP_COLUMN = "_lent"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative ``F.sum``, ``F.max`` or ``F.min`` of a value along a timeline.

    The frame runs from the first row to the current row or, with ``backward``, from the current
    row to the last. ``exclusive`` excludes the current row.
    """

    fold: Callable[[str], Column]
    value: Column
    backward: bool = False
    exclusive: bool = False


@dataclass(frozen=True)
class Segments:
    """Expressions that flag rows of skewed keys and assign each row to one of ``count`` segments.

    ``flooded`` means that too many rows share one order value, so no boundary can split them.
    """

    is_heavy: Column
    number: Column
    count: int
    flooded: bool
    column: str = field(default_factory=lambda: f"_segment_{uuid.uuid4().hex[:8]}")


@dataclass(frozen=True)
class Timeline:
    """The ordering of rows within each key, ascending with nulls last.

    The ``order`` columns must be unique within a key; use `keep_highest` to deduplicate.
    Results may include a segment column that lets the next operation reuse their partitioning,
    so end a chain with a ``select`` to drop it.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    segments: Segments | None = None
    partitions: int | None = None

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order_col: str
    ) -> "Timeline":
        """Build a timeline by profiling ``rows`` for row count and key skew.

        ``order_col`` must be temporal or numeric. The profile only affects load balancing, never
        results, so use the cheapest table with a similar distribution, such as the raw input.
        """
        return cls(tuple(keys), (order_col,), *_plan_layout(rows, keys, order_col))

    def within(self, *keys: str) -> "Timeline":
        """Return a copy of this timeline with additional partition keys."""
        return replace(self, keys=(*self.keys, *keys))

    def then_by(self, *order_cols: str) -> "Timeline":
        """Return a copy of this timeline with additional sort columns to break ties."""
        return replace(self, order=(*self.order, *order_cols))

    def keep_highest(self, rows: DataFrame, *ranking: str) -> DataFrame:
        """Deduplicate by the key and order columns, keeping the highest row by ``ranking``.

        Of the other input columns, only ``ranking`` is retained. Deduplication reuses the sort
        that later operations need anyway. A separate aggregation and shuffle is only worthwhile
        when very many rows share one order value.
        """
        dedup_keys = [*self.keys, *self.order]
        if self.segments and self.segments.flooded:
            deduplicate = partial(dedup.keep_highest, keys=dedup_keys, ranking=ranking)
            if self.partitions is None:
                return deduplicate(rows)
            return Grouping.measure(rows, dedup_keys).apply(rows, deduplicate)
        sort_key = struct(*self.order)
        dedup_window = self._segment().orderBy(*self._sort_order(), *map(desc, ranking))
        return (
            self._dealt(self._segmented(rows.select(*dedup_keys, *ranking)))
            .withColumn(
                "_repeat", sort_key.eqNullSafe(lag(sort_key).over(dedup_window))
            )
            .filter(~col("_repeat"))
            .drop("_repeat")
        )

    def look_back(
        self,
        rows: DataFrame,
        max_lag: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add ``build_columns(window)``: lags or row frames at most ``max_lag`` rows back."""
        window_cols = dict(build_columns(self._segment().orderBy(*self._sort_order())))
        if self.segments is None:
            return self._dealt(rows).withColumns(window_cols)

        # Later segments only need a segment's last max_lag rows. Copy each of those rows to the
        # segments of the next max_lag rows, which may be several if the segments are short.
        segment_col = self.segments.column
        reverse_row_number = row_number().over(
            self._segment().orderBy(*self._sort_order(backward=True))
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*self._sort_order())
        target_segments = collect_set(segment_col).over(
            key_window.rowsBetween(0, max_lag)
        )
        overlap_rows = (
            self._segmented(rows)
            .filter(self.segments.is_heavy)
            .withColumn("_from_end", reverse_row_number)
            .filter(col("_from_end") <= max_lag)
            .withColumn("_borrowers", array_remove(target_segments, col(segment_col)))
            .withColumn(segment_col, explode("_borrowers"))
            .drop("_from_end", "_borrowers")
        )
        return self._with_lent_rows(rows, overlap_rows, window_cols)

    def running(self, rows: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add one cumulative aggregate column per keyword argument."""
        rows = rows.withColumns({name: agg.value for name, agg in aggregates.items()})
        if self.segments is None:
            return self._dealt(rows).withColumns(self._accumulate(aggregates))

        # Seed each segment with one overlap row that aggregates all preceding segments.
        subtotals = (
            self._segmented(rows)
            .filter(self.segments.is_heavy)
            .groupBy(*self.keys, self.segments.column)
            .agg(*(agg.fold(name).alias(name) for name, agg in aggregates.items()))
        )
        exclusive_aggregates = {
            name: replace(agg, exclusive=True) for name, agg in aggregates.items()
        }
        segment_timeline = Timeline(self.keys, (self.segments.column,))
        overlap_rows = subtotals.withColumns(
            segment_timeline._accumulate(exclusive_aggregates)
        )
        return self._with_lent_rows(
            rows, overlap_rows, self._accumulate(aggregates, desc(OVERLAP_COLUMN))
        )

    def fill_forward(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add forward-filled columns holding the last non-null value at or before each row."""
        sort_fields = [
            expr for name in self.order for expr in (col(name).isNull(), col(name))
        ]
        last_non_null = {
            name: RunningAggregate(
                F.max,
                when(value.isNotNull(), struct(*sort_fields, value.alias("_value"))),
            )
            for name, value in values.items()
        }
        filled = self.running(rows, **last_non_null)
        return filled.withColumns({name: col(name)["_value"] for name in values})

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join a lookup table with one row per key, replicating skewed keys across segments."""
        if self.segments is None:
            return rows.join(lookup, list(self.keys), "left")
        # Match the join key types: skewed keys are identified by hash, which depends on the type.
        lookup = lookup.withColumns(
            {k: col(k).cast(rows.schema[k].dataType) for k in self.keys}
        )
        last_segment = when(self.segments.is_heavy, self.segments.count - 1).otherwise(
            0
        )
        replicated = lookup.withColumn(
            self.segments.column, explode(sequence(lit(0), last_segment))
        )
        return self._segmented(rows).join(
            replicated, [*self.keys, self.segments.column], "left"
        )

    def _segment_keys(self) -> list[str]:
        return [*self.keys, *([self.segments.column] if self.segments else [])]

    def _segment(self) -> WindowSpec:
        return Window.partitionBy(*self._segment_keys())

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return repartition_by_keys(rows, self.partitions, *self._segment_keys())

    def _segmented(self, rows: DataFrame) -> DataFrame:
        if self.segments is None or self.segments.column in rows.columns:
            return rows
        return rows.withColumn(self.segments.column, self.segments.number)

    def _sort_order(self, backward: bool = False) -> list[Column]:
        direction = desc_nulls_first if backward else asc_nulls_last
        return [direction(name) for name in self.order]

    def _accumulate(
        self, aggregates: Mapping[str, RunningAggregate], *sort_prefix: Column
    ) -> dict[str, Column]:
        return {
            name: agg.fold(name).over(
                self._segment()
                .orderBy(*sort_prefix, *self._sort_order(agg.backward))
                .rowsBetween(Window.unboundedPreceding, -1 if agg.exclusive else 0)
            )
            for name, agg in aggregates.items()
        }

    def _with_lent_rows(
        self, rows: DataFrame, overlap_rows: DataFrame, window_cols: dict
    ) -> DataFrame:
        """Compute window columns over the input and overlap rows, then drop the overlap rows."""
        if self.segments.column in rows.columns:
            # A union preserves partitioning when both inputs are partitioned the same way.
            overlap_rows = (
                self._dealt(overlap_rows)
                if self.partitions
                else overlap_rows.repartition(*self._segment_keys())
            )
        input_rows = self._segmented(rows).withColumn(OVERLAP_COLUMN, lit(False))
        combined = input_rows.unionByName(
            overlap_rows.withColumn(OVERLAP_COLUMN, lit(True)), allowMissingColumns=True
        )
        return (
            self._dealt(combined)
            .withColumns(window_cols)
            .filter(~col(OVERLAP_COLUMN))
            .drop(OVERLAP_COLUMN)
        )


def _plan_layout(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    n_partitions: int | None = None,
) -> tuple[Segments | None, int | None]:
    """Determine the segments for any skewed keys and the required partition count.

    Keys are counted by hash bucket, and all skewed keys share one list of boundaries. The data
    collected to the driver is therefore bounded by the partition count, not by key cardinality.
    """
    spark = rows.sparkSession
    parallelism = max(shuffle_partitions(spark), n_partitions or 0)
    max_segments = parallelism * SEGMENTS_PER_PARTITION
    min_segment_rows = int(
        spark.conf.get(MIN_SEGMENT_ROWS_SETTING, str(MIN_SEGMENT_ROWS))
    )
    n_buckets = lit(max_segments * BUCKETS_PER_SEGMENT)
    bucket = pmod(xxhash64(*keys), n_buckets) if keys else lit(0)

    bucket_sizes = rows.select(bucket.alias("bucket")).groupBy("bucket").count()
    large_bucket_expr = when(col("count") > min_segment_rows, struct("bucket", "count"))
    n_rows, large_buckets = bucket_sizes.agg(
        F.sum("count"), collect_list(large_bucket_expr)
    ).first()
    if n_partitions is None:
        n_partitions = estimate_partitions(spark, n_rows or 0)
        if n_partitions and n_partitions > parallelism:
            # Smaller segments need finer buckets to distinguish a skewed key from many small ones.
            return _plan_layout(rows, keys, order_col, n_partitions)
    target_size = max(min_segment_rows, (n_rows or 0) / max_segments)
    skewed_buckets = {
        bucket_id: size for bucket_id, size in large_buckets if size > target_size
    }
    if not skewed_buckets:
        return None, n_partitions
    return (
        _split_skewed_keys(
            rows,
            bucket.isin(list(skewed_buckets)),
            order_col,
            sum(skewed_buckets.values()),
            target_size,
        ),
        n_partitions,
    )


def _split_skewed_keys(
    rows: DataFrame, is_skewed: Column, order_col: str, n_rows: int, target_size: float
) -> Segments:
    """Split the ``n_rows`` rows of skewed keys into segments of about ``target_size`` rows.

    As in Spark's range partitioning, a small sample per segment is enough to estimate boundaries.
    """
    sort_key = col(order_col)
    n_segments = math.ceil(n_rows / target_size)
    n_samples = min(n_rows, SAMPLES_PER_SEGMENT * n_segments)
    samples = rows.filter(is_skewed).select(sort_key).sample(n_samples / n_rows, seed=0)
    fractions = array_literal(
        (i / n_segments for i in range(1, n_segments)), DoubleType()
    )
    quantiles_expr = percentile_approx(sort_key, fractions, n_samples).cast(
        "array<string>"
    )
    quantiles, n_nulls = samples.agg(
        quantiles_expr, count_if(sort_key.isNull())
    ).first()
    boundaries = list(dict.fromkeys(quantiles or []))

    boundaries_below = _count_below(
        array_literal(boundaries, rows.schema[order_col].dataType),
        len(boundaries),
        sort_key,
    )
    segment_id = (
        when(~is_skewed, 0)
        .when(sort_key.isNull(), len(boundaries))
        .otherwise(boundaries_below)
    )
    has_sort_key_skew = (
        len(boundaries) + 1 < n_segments or n_nulls > n_samples / n_segments
    )
    return Segments(is_skewed, segment_id, len(boundaries) + 1, has_sort_key_skew)


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""
    steps = lit([1 << bit for bit in reversed(range(length.bit_length() or 1))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(sorted_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
