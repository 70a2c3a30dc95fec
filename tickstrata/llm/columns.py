"""Text column expressions and helpers for adding columns to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

from tickstrata.operators.joins import join_lookup

DIGEST_BYTES = 16


def sanitise_text(column_name: str) -> Column:
    """Replace nulls with the empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column_name), lit("")))


def digest(text: Column) -> Column:
    """Return a truncated SHA-256 hash, wide enough to make collisions negligible in any corpus."""
    return substring(unhex(sha2(text, 256)), 1, DIGEST_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression inside a lambda for every element, and predicate pushdown may
    inline a named column there. Binding the value keeps the cost linear.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a column name not already in ``df``, ignoring the case of its columns."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = get_unused_column_name(df, "_record")
    struct_df = df.withColumn(temp_name, struct_column)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def attach(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per ``key``, adding its non-key columns.

    The key may be a struct, in which case its fields are compared null-safely. Spark splits the
    skewed partitions caused by hot keys.
    """
    join_key = get_unused_column_name(df, "_key")
    values_name = get_unused_column_name(df, "_found")
    values = struct(*lookup_df.drop("key").columns)
    packed_df = lookup_df.select(col("key").alias(join_key), values.alias(values_name))
    return with_struct_fields(
        join_lookup(df.withColumn(join_key, key), packed_df, join_key), col(values_name)
    ).drop(join_key, values_name)


def deduplicate_by_key(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Keep one arbitrary row per ``key`` listed in ``keys``, adding that table's non-key columns.

    Duplicates are dropped map-side before the only shuffle, which the join then reuses.
    """
    join_key = get_unused_column_name(df, "_key")
    deduplicated_df = df.withColumn(join_key, key).dropDuplicates([join_key])
    return deduplicated_df.join(keys.withColumnRenamed("key", join_key), join_key).drop(
        join_key
    )
