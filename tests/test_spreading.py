"""Tests that shuffle partition counts scale with row count without changing results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_rows,
    bar,
    write_input_tables,
    reading,
    shuffle_widths,
    to_tuples,
)
from tests.test_timeline import SCHEMA, compute_with_loops, compute_with_timeline
from tickstrata.jobs import build, load, models, queries
from tickstrata.literals import create_local_dataframe
from tickstrata.operators.spreading import Grouping
from tickstrata.quality.checks import count_failures
from tickstrata.sinks.warehouse import Warehouse

DAYS = [datetime(2020, 1, 1) + timedelta(days=n) for n in range(10)]


@pytest.fixture
def bronze_dir(tmp_path):
    """Write 1,200 bars and 1,000 macro observations: six and five partitions of 200 rows."""
    series_names = [f"series_{n}" for n in range(100)]
    return write_input_tables(
        tmp_path,
        market_prices=[
            bar(day, f"T{n}", float(day.day)) for day in DAYS for n in range(120)
        ],
        macro_indicators=[
            reading(day, name, 1.0) for day in DAYS for name in series_names
        ],
        ticker_metadata=[("T1", "One", "Energy")],
        series_catalog=[(name, code) for code, name in enumerate(series_names)],
    )


@pytest.fixture
def key_checks(monkeypatch):
    """Capture ``count_failures`` results, keyed by the columns of each relation's last check."""
    captured = {}

    def spy_count_failures(df, checks, *args):
        counts_df = count_failures(df, checks, *args)
        captured.setdefault(checks[-1].column_names, []).append(counts_df)
        return counts_df

    monkeypatch.setattr(build, "count_failures", spy_count_failures)
    return captured


def test_gated_build_checks_silver_and_gold_with_single_scaled_shuffle(
    cramped, bronze_dir, key_checks
):
    results_df = queries.gated_build(cramped, bronze_dir)
    assert_rows(results_df.groupBy("status").count(), [("pass", 42), ("success", 10)])
    assert list(map(shuffle_widths, key_checks["date,ticker"])) == [[6]] * 4


def test_gold_price_windows_use_single_scaled_shuffle(spark, cramped, bronze_dir):
    def build_daily_prices(session):
        warehouse = Warehouse(session)
        load.adopt_tables(warehouse, bronze_dir, "market_prices", "ticker_metadata")
        return models.build_market_daily(warehouse)

    daily_df = build_daily_prices(cramped)
    # The two-partition shuffle is for the ticker metadata.
    assert sorted(shuffle_widths(daily_df)) == [2, 6]
    assert_rows(daily_df, to_tuples(build_daily_prices(spark)))


@pytest.mark.parametrize(
    "hot_times", [[], range(400), [None] * 500], ids=["even", "hot", "flood"]
)
def test_repartitioned_timeline_matches_reference_implementation(cramped, hot_times):
    rows = [
        (f"key {n % 90}" if n % 90 else None, n % 800, n % 7 or None)
        for n in range(900)
    ]
    rows += [("hot", time, n % 11) for n, time in enumerate(hot_times)] + rows[:50]
    assert_rows(
        compute_with_timeline(create_local_dataframe(cramped, rows, SCHEMA)),
        compute_with_loops(rows),
    )


def test_hot_key_is_aggregated_separately(cramped):
    df = cramped.range(2000).select(when(col("id") < 1000, col("id")).alias("key"))
    grouping = Grouping.measure(df, ["key"])
    query = grouping.apply_sql("SELECT key, count(*) FROM {rows} GROUP BY key", "rows")
    for counts_df in (
        grouping.apply(df, lambda subset_df: subset_df.groupBy("key").count()),
        cramped.sql(query, rows=df),
    ):
        assert shuffle_widths(counts_df) == [10, 2]
        assert_rows(counts_df, [(None, 1000), *((key, 1) for key in range(1000))])


def test_small_table_uses_default_partitioning(cramped):
    assert Grouping.measure(cramped.range(100), ["id"]).partitions is None


def test_quality_report_scales_shuffle_partitions_for_both_feeds(
    cramped, bronze_dir, key_checks
):
    write_input_tables(bronze_dir, market_prices=[bar(None, "T1", 1.0)] * 2)
    failed_df = queries.quality_report(cramped, bronze_dir).filter("status = 'fail'")
    null_counts = {"market_prices": 2, "stg_market_prices": 1, "gold_market_daily": 1}
    assert_rows(
        failed_df,
        [(name, "not_null", "date", n, "fail") for name, n in null_counts.items()],
    )
    assert list(map(shuffle_widths, key_checks["date,ticker"])) == [[7]] * 2
    [macro_counts_df] = key_checks["date,series"]
    assert shuffle_widths(macro_counts_df)[0] == 5
