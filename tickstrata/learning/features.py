"""Feature preprocessing helpers."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    stddev_pop,
    struct,
    when,
)

from tickstrata.functions import ColumnOrName
from tickstrata.functions.statistics import varies


def clip_symmetric(value: ColumnOrName, limit: float) -> Column:
    """Clip to ``[-limit, limit]`` so that a bad tick cannot skew a fit; nulls become 0."""
    return greatest(least(coalesce(value, lit(0.0)), lit(limit)), lit(-limit))


def standardise_columns(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Scale columns to zero mean and unit variance over ``df``, omitting constant columns."""
    moments = [
        when(varies(name), struct(avg(name), stddev_pop(name))) for name in columns
    ]
    row = df.agg(*moments).first()
    return {
        name: (col(name) - stats[0]) / stats[1]
        for name, stats in zip(columns, row)
        if stats
    }


def to_ml_vector(columns: Iterable[ColumnOrName]) -> Column:
    """Assemble numeric columns, which must be non-null, into a ``pyspark.ml`` vector."""
    return array_to_vector(array(*columns).cast("array<double>"))
