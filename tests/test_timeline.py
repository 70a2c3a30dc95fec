"""Tests that segmented windows handle skew and match a pure-Python reference implementation."""

from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, when

from tests.support import assert_rows, executed_plan
from tickstrata.literals import create_local_dataframe
from tickstrata.operators.timeline import RunningAggregate, Timeline

SCHEMA = "key STRING, time INT, value INT"
ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "cold"]),
        st.integers(0, 60).map(lambda time: time or None),
        st.none() | st.integers(-9, 9),
    ),
    min_size=30,
    max_size=120,
)


def drop_nulls(values):
    return [value for value in values if value is not None]


def compute_with_loops(rows):
    max_values = {}
    for key, time, value in rows:
        max_values[key, time] = max(
            drop_nulls([value, max_values.get((key, time))]), default=None
        )
    sorted_keys = sorted(
        max_values,
        key=lambda row_key: (str(row_key[0]), row_key[1] is None, row_key[1]),
    )
    for _, row_keys in groupby(sorted_keys, key=lambda row_key: row_key[0]):
        row_keys = list(row_keys)
        values = [max_values[row_key] for row_key in row_keys]
        for index, row_key in enumerate(row_keys):
            yield (
                *row_key,
                values[index - 1] if index else None,
                len(drop_nulls(values[max(0, index - 9) : index + 1])),
                index + 1,
                max(drop_nulls(values[:index]), default=None),
                min(drop_nulls(values[index:]), default=None),
                next(reversed(drop_nulls(values[: index + 1])), None),
            )


def compute_with_timeline(df):
    timeline = Timeline.measure(df, ["key"], "time")
    value_col = col("value")
    result_df = timeline.look_back(
        timeline.keep_highest(df, "value"),
        9,
        lambda window: {
            "before": lag(value_col).over(window),
            "recent": count(value_col).over(window.rowsBetween(-9, 0)),
        },
    )
    result_df = timeline.running(
        result_df,
        number=RunningAggregate(F.sum, lit(1)),
        record=RunningAggregate(F.max, value_col, exclusive=True),
        lowest_to_come=RunningAggregate(F.min, value_col, backward=True),
    )
    return timeline.fill_forward(result_df, known=value_col).select(
        "key", "time", "before", "recent", "number", "record", "lowest_to_come", "known"
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(ROWS)
@example([])
@example([("hot", None, value) for value in range(30)])
@example(
    [
        (key, time or None, time % 7 or None)
        for key in ("hot", None)
        for time in range(80)
    ]
)
def test_timeline_operations_match_reference_implementation(strained, rows):
    assert_rows(
        compute_with_timeline(create_local_dataframe(strained, rows, SCHEMA)),
        compute_with_loops(rows),
    )


@pytest.fixture
def skewed(strained):
    """Return a DataFrame whose hot key has a third of the rows, mostly in a narrow time range."""
    is_hot = col("id") % 3 == 0
    return strained.range(30_000).select(
        when(is_hot, -1).otherwise(col("id") % 1000).alias("key"),
        when(col("id") < 30, col("id") * -(10**9)).otherwise(col("id")).alias("time"),
        col("id").alias("value"),
    )


def test_segment_sizes_are_bounded_under_skew(skewed):
    segments = Timeline.measure(skewed, ["key"], "time").segments
    sizes_df = skewed.groupBy("key", segments.number).count()
    assert sizes_df.agg(F.max("count")).first()[0] < 30_000 / 20
    assert not segments.flooded


def test_evenly_distributed_keys_are_not_segmented(skewed):
    assert Timeline.measure(skewed.filter("key >= 0"), ["key"], "time").segments is None


def test_heavily_duplicated_key_uses_partial_aggregation(skewed):
    duplicates_df = skewed.withColumn(
        "time", when(col("key") < 0, 0).otherwise(col("time"))
    )
    plan = executed_plan(
        Timeline.measure(duplicates_df, ["key"], "time").keep_highest(
            duplicates_df, "value"
        )
    )
    assert "partial_max" in plan and "Window" not in plan


def test_skewed_join_includes_segment_in_join_key(strained, skewed):
    lookup_df = create_local_dataframe(
        strained, [(-1, "hot"), (1, "one")], "key BIGINT, name STRING"
    )
    joined_df = Timeline.measure(skewed, ["key"], "time").attach(skewed, lookup_df)
    assert_rows(
        joined_df.groupBy("name").count(),
        [("hot", 10_000), ("one", 20), (None, 19_980)],
    )
    [join_node] = [
        line for line in executed_plan(joined_df).splitlines() if "Join" in line
    ]
    assert "_segment" in join_node
