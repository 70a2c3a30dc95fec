"""Table profiling: row counts and date coverage."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tickstrata.operators.reshape import union_all


def row_counts(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name (``relation``) and row count (``n_rows``) of each table."""
    return union_all(
        df.agg(lit(name).alias("relation"), count("*").alias("n_rows"))
        for name, df in relations.items()
    )


def compute_date_coverage(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``first_date``, ``last_date`` and ``n_rows`` (rows with a non-null date) per key."""
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("date").alias("n_rows"),
    )
