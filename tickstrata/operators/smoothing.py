"""Exponential moving averages computed without a sequential pass."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from tickstrata.operators.timeline import RunningAggregate, Timeline

# Natural logarithms of the largest weight used in a block and of the smallest positive double.
LOG_MAX_WEIGHT = 230
LOG_MIN_DOUBLE = -745
MAX_BLOCK_ROWS = 100_000


def with_exponential_averages(
    df: DataFrame, timeline: Timeline, value_col: str, spans: Mapping[str, float]
) -> DataFrame:
    """Add an exponential moving average per name in ``spans``, with ``alpha = 2 / (span + 1)``.

    With ``decay = 1 - alpha``, the recurrence unrolls to ``decay**i`` times a running sum of
    values weighted by ``decay**-j``. Those weights would overflow, so rows are processed in
    blocks, and each block's decayed total is carried over to later blocks until its weight
    underflows to zero in double precision. The history is not truncated, and no task processes
    more than one block of a key at a time.
    """
    if min(spans.values()) <= 1:
        raise ValueError("A span must be above 1.")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    block_size = min(
        MAX_BLOCK_ROWS, int(LOG_MAX_WEIGHT / -math.log(min(decays.values())))
    )
    n_carryover_blocks = math.ceil(
        LOG_MIN_DOUBLE / (block_size * math.log(max(decays.values())))
    )

    numbered = timeline.running(
        df,
        _number=RunningAggregate(F.sum, lit(1)),
        _least=RunningAggregate(F.min, col(value_col)),
        _greatest=RunningAggregate(F.max, col(value_col)),
    )
    index, step = col("_number") - 1, col("_step")
    weighted_terms = numbered.withColumns(
        {"_block": floor(index / block_size), "_step": index % block_size}
    ).withColumns(
        {
            name: when(index == 0, 1.0).otherwise(1 - decay)
            * col(value_col)
            * F.pow(decay, -step)
            for name, decay in decays.items()
        }
    )
    carryover = (
        weighted_terms.groupBy(*timeline.keys, "_block")
        .agg(count("*").alias("_size"), *(F.sum(name).alias(name) for name in decays))
        .filter(col("_size") == block_size)
        .withColumn("_ahead", explode(sequence(lit(1), lit(n_carryover_blocks))))
        .select(
            *timeline.keys,
            (col("_block") + col("_ahead")).alias("_block"),
            (-col("_ahead")).alias("_step"),
            *(
                (col(name) * F.pow(decay, col("_ahead") * block_size)).alias(name)
                for name, decay in decays.items()
            ),
        )
    )
    cumulative_window = (
        Window.partitionBy(*timeline.keys, "_block")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    averages = {
        name: F.pow(decay, step) * F.sum(name).over(cumulative_window)
        for name, decay in decays.items()
    }
    # Clamp to the running min and max, or rounding error would make a constant's average vary.
    clamped = (
        least(greatest(name, "_least"), "_greatest").alias(name) for name in decays
    )
    return (
        weighted_terms.unionByName(carryover, allowMissingColumns=True)
        .withColumns(averages)
        .filter(step >= 0)
        .select(*df.columns, *clamped)
    )
