"""Deduplication to one row per key.

Both operators are aggregations, so partial aggregation collapses duplicates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def keep_highest(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by descending ``ranking``, with nulls last.

    Only the ``keys`` and ``ranking`` columns are returned.
    """
    if len(ranking) == 1:
        return rows.groupBy(*keys).agg(F.max(ranking[0]).alias(ranking[0]))
    max_df = rows.groupBy(*keys).agg(F.max(struct(*ranking)).alias("_best"))
    return max_df.select(*keys, "_best.*")


def deduplicate_by_rank(
    rows: DataFrame, keys: Sequence[str], ranking: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ascending ``ranking``, with nulls last.

    Only the ``keys`` and ``ranking`` columns are returned.
    """
    sort_fields = [
        field for name in ranking for field in (col(name).isNull(), col(name))
    ]
    min_df = rows.groupBy(*keys).agg(F.min(struct(*sort_fields)).alias("_best"))
    return min_df.select(*keys, *(f"_best.{name}" for name in ranking))
