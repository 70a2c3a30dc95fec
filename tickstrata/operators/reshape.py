"""Union tables and pivot series from long to wide format."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def pivot_series(readings: DataFrame, series_names: Sequence[str]) -> DataFrame:
    """Pivot the named series to columns, with one row per date on which any series has a reading.

    Dates and values are selected separately so that, if ``readings`` is a deduplicating view,
    Spark can skip deduplicating all the other series.
    """
    selected = readings.filter(col("series").isin(list(series_names))).select(
        "date", "series", "value"
    )
    dates = readings.select("date").distinct()
    pivot_cols = [
        F.max(when(col("series") == name, col("value"))).alias(name)
        for name in series_names
    ]
    return (
        selected.unionByName(dates, allowMissingColumns=True)
        .groupBy("date")
        .agg(*pivot_cols)
    )
