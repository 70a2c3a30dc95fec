"""Declarative data quality checks. Each lists its violations and passes when there are none."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import DoubleType, FloatType

from tickstrata.functions.numbers import finite
from tickstrata.operators.reshape import union_all
from tickstrata.operators.spreading import repartition_by_keys


class Check(ABC):
    """Base class for a named validation rule on the given ``columns`` of a relation."""

    name: str

    def __init__(self, *columns: str):
        self.columns = columns
        self.column_names = ",".join(columns)

    @abstractmethod
    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per violation."""


class RowCheck(Check):
    """A check evaluated independently for each row."""

    @abstractmethod
    def is_broken(self, df: DataFrame) -> Column:
        """Return a predicate that is true for failing rows; null counts as passing."""

    def violations(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_broken(df))

    def _value(self, df: DataFrame) -> Column:
        [column] = self.columns
        is_float = isinstance(df.schema[column].dataType, DoubleType | FloatType)
        return finite(column) if is_float else col(column)


class NotNull(RowCheck):
    """Check that a column is not null, treating NaN and infinite values as null."""

    name = "not_null"

    def is_broken(self, df: DataFrame) -> Column:
        return self._value(df).isNull()


class Between(RowCheck):
    """Check that a column is within bounds. Each bound is a number, a column or None."""

    name = "between"

    def __init__(
        self,
        column: str,
        low: float | Column | None = None,
        high: float | Column | None = None,
        strictly: bool = False,
    ):
        super().__init__(column)
        self.low = low
        self.high = high
        self.strictly = strictly

    def is_broken(self, df: DataFrame) -> Column:
        value = self._value(df)
        low = lit(self.low)
        high = lit(self.high)
        if self.strictly:
            return (value <= low) | (value >= high)
        return (value < low) | (value > high)


class UniqueCombination(Check):
    """Check that the columns form a unique composite key, treating nulls as equal."""

    name = "unique_combination"

    def is_repeated(self) -> Column:
        """Return a predicate that flags duplicate keys based on their ``n_rows`` count."""
        return col("n_rows") > 1

    def violations(self, df: DataFrame) -> DataFrame:
        return _count_rows_per_group(df, self.columns).filter(self.is_repeated())


class Unique(UniqueCombination):
    """Check that a column's non-null values are unique."""

    name = "unique"

    def is_repeated(self) -> Column:
        [column] = self.columns
        return super().is_repeated() & col(column).isNotNull()


class AcceptedValues(Check):
    """Check non-null values against the same-named column of ``accepted``, a table of any size."""

    name = "accepted_values"

    def __init__(self, column: str, accepted: DataFrame):
        super().__init__(column)
        self.accepted = accepted.select(column)

    def violations(self, df: DataFrame) -> DataFrame:
        return self.unknown(_count_rows_per_group(df, self.columns))

    def unknown(self, distinct_values: DataFrame) -> DataFrame:
        """Return the violations in a DataFrame that already has one row per value."""
        [column] = self.columns
        return distinct_values.filter(col(column).isNotNull()).join(
            self.accepted, column, "left_anti"
        )


def count_failures(
    df: DataFrame, checks: Sequence[Check], num_partitions: int | None = None
) -> DataFrame:
    """Return ``check_name``, ``column_names`` and ``failures`` per check, even for empty input.

    The row checks and the first uniqueness check share one scan. For a large relation whose keys
    should be unique, set ``num_partitions`` to the number of tasks to use for counting them.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    key_check = next(
        (check for check in checks if isinstance(check, UniqueCombination)), None
    )
    failure_cols = {check: f"_broken_{index}" for index, check in enumerate(row_checks)}
    keys = key_check.columns if key_check else ()
    group_counts = _count_rows_per_group(
        repartition_by_keys(df, num_partitions, *keys),
        keys,
        *(
            count_if(check.is_broken(df)).alias(name)
            for check, name in failure_cols.items()
        ),
    )
    shared_aggs = {
        check: coalesce(F.sum(name), lit(0)) for check, name in failure_cols.items()
    }
    if key_check:
        shared_aggs[key_check] = count_if(key_check.is_repeated())

    scans = [(group_counts, shared_aggs)] if shared_aggs else []
    scans += [
        (check.violations(df), {check: count("*")})
        for check in checks
        if check not in shared_aggs
    ]
    return union_all(_aggregate_outcomes(scan_df, aggs) for scan_df, aggs in scans)


def _count_rows_per_group(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n_rows"), *extra_aggs)


def _aggregate_outcomes(
    df: DataFrame, failure_counts: dict[Check, Column]
) -> DataFrame:
    outcomes = [
        struct(
            lit(check.name).alias("check_name"),
            lit(check.column_names).alias("column_names"),
            failures.alias("failures"),
        )
        for check, failures in failure_counts.items()
    ]
    return df.agg(array(*outcomes).alias("outcomes")).select(inline("outcomes"))
