"""Aggregates that return null when undefined, instead of floating-point noise or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, signum, sqrt, try_divide, var_pop, when

from tickstrata.functions import ColumnOrName, as_column


def varies(value: ColumnOrName) -> Column:
    """Return whether the column has more than one distinct non-null value.

    Checking the variance is unreliable: merging partial aggregates introduces floating-point
    error, so a constant such as 0.1 can have nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation_from_moments(
    covariance: Column, x_variance: Column, y_variance: Column
) -> Column:
    """Compute the correlation from the covariance and variances, clamped to [-1, 1]."""
    ratio = try_divide(covariance, sqrt(x_variance) * sqrt(y_variance))
    return when(F.abs(ratio) > 1, signum(ratio)).otherwise(ratio)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null.

    Returns null if there are fewer than two such rows or either column is constant across them.
    """
    x, y = as_column(x), as_column(y)
    paired_x = when(y.isNotNull(), x)
    paired_y = when(x.isNotNull(), y)
    correlation = correlation_from_moments(
        covar_pop(x, y), var_pop(paired_x), var_pop(paired_y)
    )
    return when(varies(paired_x) & varies(paired_y), correlation)
