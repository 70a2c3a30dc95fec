"""Return profiles: per-ticker unit vectors, indexed by day, for computing cosine similarity."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    transform,
    unix_date,
)

from tickstrata.functions.statistics import varies

MIN_RETURNS = 60
ROWS_PER_MATRIX = 1024

MatrixBatcher = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]
]


def return_profiles(returns: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build each ticker's ``days`` (epoch days) and ``weights`` (centred, L2-normalised returns).

    Tickers with constant returns or fewer than ``min_returns`` returns are excluded.
    """
    entry = struct(unix_date("day").alias("day"), "daily_return")
    ticker_stats = returns.groupBy("ticker").agg(
        count("*").alias("n_returns"),
        avg("daily_return").alias("mean"),
        (stddev_pop("daily_return") * sqrt(count("*"))).alias("length"),
        varies("daily_return").alias("varies"),
        sort_array(collect_list(entry)).alias("entries"),
    )
    mean, norm = col("mean"), col("length")
    weights = transform("entries.daily_return", lambda x: (x - mean) / norm)
    return ticker_stats.filter(
        (col("n_returns") >= min_returns) & col("varies")
    ).select(
        "ticker",
        "n_returns",
        col("entries.day").alias("days"),
        weights.alias("weights"),
    )


def get_profile_calendar(profiles: DataFrame) -> np.ndarray:
    """Return the sorted, distinct epoch days across all profiles."""
    days = profiles.select(explode("days")).distinct().collect()
    return np.array(sorted(day for [day] in days), dtype=np.int32)


def make_matrix_batcher(calendar: np.ndarray, absent: float = 0.0) -> MatrixBatcher:
    """Return a function that splits profiles into chunks and yields each with its dense matrix.

    Spark serialises the closure by value, so executors do not need this package installed.
    """

    def iter_matrices(batches):
        for batch in batches:
            for offset in range(0, batch.num_rows, ROWS_PER_MATRIX):
                chunk = batch.slice(offset, ROWS_PER_MATRIX)
                row_indices = np.repeat(
                    np.arange(chunk.num_rows), chunk["days"].value_lengths()
                )
                column_indices = np.searchsorted(calendar, chunk["days"].flatten())
                matrix = np.full((chunk.num_rows, len(calendar)), absent)
                matrix[row_indices, column_indices] = chunk["weights"].flatten()
                yield chunk, matrix

    return iter_matrices
