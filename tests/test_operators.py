"""Tests for the generic DataFrame operators against reference results computed in Python."""

import random
import statistics

from pyspark.sql.functions import col, desc, when

from tests.support import assert_rows, executed_plan, to_tuples
from tickstrata.literals import create_local_dataframe
from tickstrata.operators.components import connected_components
from tickstrata.operators.dedup import keep_highest, deduplicate_by_rank
from tickstrata.operators.documents import with_json_list
from tickstrata.operators.joins import join_lookup
from tickstrata.operators.ranges import with_trailing_correlation
from tickstrata.operators.ranking import with_position
from tickstrata.operators.smoothing import with_exponential_averages
from tickstrata.operators.timeline import Timeline


def test_deduplication_keeps_whole_rows_with_nulls_last(spark):
    rows = [
        (None, 1, None),
        (None, 1, 5),
        (None, None, 9),
        (None, 0, None),
        (None, 0, 7),
    ]
    df = create_local_dataframe(spark, rows, "key STRING, a INT, b INT")
    assert to_tuples(keep_highest(df, ["key"], ["a", "b"])) == [(None, 1, 5)]
    assert to_tuples(deduplicate_by_rank(df, ["key"], ["a", "b"])) == [(None, 0, 7)]


def test_positions_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked_df = with_position(session.range(1000).repartition(5), [desc("id")])
    assert ranked_df.select("shard").distinct().count() == 8
    assert_rows(
        ranked_df.select("id", "position"), [(n, 1000 - n) for n in range(1000)]
    )


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 500)
    df = session.range(100_000).withColumn("key", skewed_key)
    assert "skew=true" in executed_plan(
        join_lookup(df, df.groupBy("key").count(), "key")
    )


def test_exponential_averages_match_recurrence_across_blocks(strained):
    rng = random.Random(0)
    # The early spike is large enough to affect the averages several blocks later.
    values = [1e90 if time == 5 else rng.uniform(1, 100) for time in range(4000)]
    expected, fast, slow = [], values[0], values[0]
    for time, value in enumerate(values):
        fast = fast + (value - fast) * 2 / 8
        slow = slow + (value - slow) * 2 / 31
        expected.append(("a", time, value, fast, slow))
    expected.append(("b", 0, 3.0, 3.0, 3.0))

    df = create_local_dataframe(
        strained, [row[:3] for row in expected], "key STRING, time INT, x DOUBLE"
    )
    timeline = Timeline.measure(df, ["key"], "time")
    assert_rows(
        with_exponential_averages(df, timeline, "x", {"fast": 7, "slow": 30}), expected
    )


def test_trailing_correlation_handles_constant_windows_and_outliers(spark):
    rng = random.Random(0)
    xs = (
        [rng.random() for _ in range(23)]
        + [0.1] * 19
        + [0.3] * 9
        + [1e12]
        + [0.5, 0.6] * 9
    )
    ys = [rng.random() for _ in xs]

    def compute_expected_correlation(end):
        x = xs[end - 6 : end + 1]
        y = ys[end - 6 : end + 1]
        return statistics.correlation(x, y) if len(set(x)) > 1 else None

    rows = [("a", day, x, y) for day, (x, y) in enumerate(zip(xs, ys, strict=True))]
    df = create_local_dataframe(spark, rows, "key STRING, day INT, x DOUBLE, y DOUBLE")
    result_df = with_trailing_correlation(df, "key", "day", "x", "y", 7)
    assert_rows(
        result_df,
        [(*row, row[1] - 6, compute_expected_correlation(row[1])) for row in rows[6:]],
    )


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_nodes = random.Random(0).sample(range(100, 160), 60)
    star_edges = [(50, leaf) for leaf in range(10, 40)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:], strict=False),
        *star_edges,
        (1, 2),
        (2, 1),
        (7, 7),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a INT, b INT"), "a", "b"
    )
    expected = [(node, 100) for node in chain_nodes] + [
        (node, 10) for node in [50, *range(10, 40)]
    ]
    assert_rows(components_df, [*expected, (1, 1), (2, 1)])


def test_parses_only_complete_well_formed_json(spark):
    # Synthetic documents, many of them intentionally malformed.
    cases = {
        '{"rows": [{"n": 1}, {"n": "x", "s": "kept"}, 7]}': (True, [1, None, None]),
        ' {"other": 1, "rows": []}\n': (True, []),
        '{"rows": {"n": 1}}': (True, None),
        '[{"rows": [{"n": 1}]}]': (True, None),
        '{"rows": [{"n": 1}]} trailing': (False, None),
        '{"rows": [{"n": 1}]}, {}': (False, None),
        '{"rows": [{"n": 1}]}]}': (False, None),
        '{"rows": [{"n": 1}]}],"x":[1': (False, None),
        '{"rows": [{"n": 1}]},"x":1': (False, None),
        '{"rows": [{"n": 1}]},"x"]': (False, None),
        '{"rows": [{"n": 1, "k": 1, "k": 2}, {"n": "x"}]}': (True, [1, None]),
        '{"rows": [{"n": 500.0}, {"n": 5e2}, {"n": 500}]}': (True, [None, None, 500]),
        '{"rows": ["{\\"n\\": 1}", [{"n": 2}], {"s": ":", "n": 3}]}': (
            True,
            [None, None, 3],
        ),
        '{"rows": "[{\\"n\\": 1}]"}': (True, None),
        '{"rows": [{"n": 1}, {"n"': (False, None),
        '{"rows": [{"n": NaN}]}': (False, None),
        '{"rows": [{"n": one, "s": "x"}]}': (False, None),
        "{'rows': []}": (False, None),
        "": (False, None),
        None: (False, None),
    }
    raw_df = create_local_dataframe(spark, [(text,) for text in cases], "text STRING")
    parsed_df = with_json_list(raw_df, "text", ("rows",), "n INT, s STRING")
    expected = [(text, *outcome) for text, outcome in cases.items()]
    assert_rows(parsed_df.select("text", "well_formed", "records.n"), expected)
