"""Operators for comparing and merging two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when


def join_old_and_new(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots, nesting the non-key columns in structs ``old`` and ``new``.

    A struct is null if its side lacks the key. Keys must be non-null and unique on each side.
    """
    values = struct(*(name for name in new_df.columns if name not in keys))
    return old_df.select(*keys, values.alias("old")).join(
        new_df.select(*keys, values.alias("new")), list(keys), "full"
    )


def upsert_snapshot(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows from ``new_df`` into ``old_df``, retaining unmatched existing rows.

    Adds ``old``, a struct of the previous values, and ``action``: 'inserted', 'kept',
    'unchanged' or 'updated'.
    """
    before, after = col("old"), col("new")
    action = (
        when(before.isNull(), "inserted")
        .when(after.isNull(), "kept")
        .when(before == after, "unchanged")
        .otherwise("updated")
    )
    merged_df = join_old_and_new(old_df, new_df, keys).withColumn(
        "merged", coalesce(after, before)
    )
    return merged_df.select(*keys, "merged.*", "old", action.alias("action"))
