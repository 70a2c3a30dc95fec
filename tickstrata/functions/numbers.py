"""Parse, validate and format numbers."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import format_number, try_divide, when

from tickstrata.functions import ColumnOrName, as_column

# Stricter than Spark's cast, which also accepts "NaN", "1.5d" and hexadecimal floats.
DECIMAL_NUMBER_PATTERN = r"\A *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *\z"


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinities. Two comparisons allow Parquet predicate pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_positive(value: ColumnOrName) -> Column:
    """Return whether the value is finite and positive. ``> 0`` alone would also match NaN."""
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a decimal string to a finite double, or null if invalid."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_NUMBER_PATTERN), finite(text.try_cast("double")))


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``value / base - 1``, or null if either input is null or the base is 0."""
    return try_divide(value, base) - 1


def direction(change: ColumnOrName) -> Column:
    """Return 'up' if ``change >= 0`` and 'down' otherwise, including for null."""
    return when(as_column(change) >= 0, "up").otherwise("down")


def two_decimals(value: ColumnOrName) -> Column:
    """Format to two decimal places with half-even rounding, regardless of locale."""
    return format_number(value, 2)


def with_thousands(count: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators, regardless of locale."""
    return format_number(count, 0)
