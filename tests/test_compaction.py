"""Test that compaction changes the gold price table's file layout without changing its data."""

from datetime import date, datetime, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from tests.support import (
    assert_rows,
    bar,
    get_file_mtimes,
    count_scanned_files,
    shuffle_widths,
    table,
    to_tuples,
)
from tickstrata import cli
from tickstrata.jobs import models
from tickstrata.maintenance.compaction import (
    FingerprintMismatchError,
    compact_market_daily,
    summarize_monthly_layout,
)
from tickstrata.sinks.warehouse import GOLD, Warehouse

TICKERS = [" A", "A", "B", "a", "Ａ", "\U0001d400", None]
TIMES = [*(datetime(2020, 1, 1) + timedelta(days=n) for n in range(91)), None]
BARS = [bar(time, ticker, 2.0, None) for ticker in TICKERS for time in TIMES]
SMALL_FILES = 4000


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create a warehouse with gold prices in twelve files, each sorted by ticker descending."""
    warehouse = Warehouse(spark, str(tmp_path))
    fragmented_df = table(spark, "market_prices", BARS).repartition(12)
    warehouse.replace_table(GOLD, models.MARKET_DAILY, fragmented_df, [desc("ticker")])
    return warehouse


def test_files_in_each_month_partition_are_sorted_and_do_not_overlap(
    warehouse, tmp_path
):
    assert all(
        month.n_out_of_order
        for month in summarize_monthly_layout(warehouse).dropna().collect()
    )
    assert compact_market_daily(warehouse, SMALL_FILES)
    assert_rows(warehouse.table(GOLD, models.MARKET_DAILY), BARS)

    def read_sort_keys(file):
        rows = to_tuples(
            pq.read_table(file, columns=["ticker", "date"], partitioning=None)
        )
        return [(TICKERS.index(ticker), TIMES.index(time)) for ticker, time in rows]

    partitions = [
        sorted(map(read_sort_keys, path.glob("*.parquet")))
        for path in tmp_path.rglob("*=*")
    ]
    assert len(partitions) == 4 and max(map(len, partitions)) > 1
    for keys_per_file in partitions:
        assert all(key < next_key for key, next_key in pairwise(sum(keys_per_file, [])))

    layout_df = summarize_monthly_layout(warehouse)
    assert sorted(row.n_files for row in layout_df.collect()) == sorted(
        map(len, partitions)
    )
    days_per_month = {
        date(2020, 1, 1): 31,
        date(2020, 2, 1): 29,
        date(2020, 3, 1): 31,
        None: 1,
    }
    expected = [
        (month, 7 * n, 6, " A", TICKERS[-2], 14.0 * n, 0)
        for month, n in days_per_month.items()
    ]
    assert_rows(layout_df.drop("n_files"), expected)


def test_layout_check_splits_large_file_across_tasks(cramped, tmp_path):
    warehouse = Warehouse(cramped, str(tmp_path))
    prices_df = table(
        cramped, "market_prices", [bar(TIMES[0], f"T{n:03}", 2.0) for n in range(1000)]
    )
    warehouse.replace_table(
        GOLD, models.MARKET_DAILY, prices_df.coalesce(1), [desc("ticker")]
    )
    assert shuffle_widths(summarize_monthly_layout(warehouse))[-1] == 5
    expected = [(date(2020, 1, 1), 1000, 1000, "T000", "T999", 2000.0, 999, 1)]
    for block_rows in (1, 7, 1000):
        assert_rows(summarize_monthly_layout(warehouse, block_rows), expected)


def test_single_date_read_prunes_to_month_partition(warehouse):
    compact_market_daily(warehouse)
    day_df = models.read_market_daily_for_date(warehouse, date(2020, 2, 29))
    assert count_scanned_files(day_df) == 1
    assert_rows(day_df, [row for row in BARS if row[0] == datetime(2020, 2, 29)])


def test_recompacts_only_when_table_or_target_file_size_changes(warehouse, tmp_path):
    command = ["compact", "--warehouse", str(tmp_path)]
    assert cli.main(command) == cli.EXIT_SUCCESS
    mtimes = get_file_mtimes(tmp_path)
    assert cli.main(command) == cli.EXIT_SUCCESS and get_file_mtimes(tmp_path) == mtimes

    assert compact_market_daily(warehouse, SMALL_FILES)
    warehouse.replace_table(
        GOLD, models.MARKET_DAILY, table(warehouse.spark, "market_prices", [])
    )
    assert compact_market_daily(warehouse, SMALL_FILES)
    assert summarize_monthly_layout(warehouse).isEmpty()


# Injected faults: a write that fails, one that drops rows, and one that modifies values.
@pytest.mark.parametrize(
    ("spoil", "error", "message"),
    [
        (
            lambda df: df.filter("assert_true(ticker IS NULL) IS NULL"),
            Exception,
            "not true",
        ),
        (
            lambda df: df.filter("date IS NOT NULL"),
            FingerprintMismatchError,
            "n_rows=637",
        ),
        (lambda df: df.fillna({"volume": 0}), FingerprintMismatchError, "n_rows=644"),
    ],
)
def test_failed_rewrite_keeps_original_files_active(
    warehouse, monkeypatch, spoil, error, message
):
    original_files = warehouse.files(GOLD, models.MARKET_DAILY)
    stage_table = warehouse.stage_table

    def stage_with_fault(layer, relation, df, *args, **kwargs):
        return stage_table(layer, relation, spoil(df), *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(error, match=message):
        patch.setattr(warehouse, "stage_table", stage_with_fault)
        compact_market_daily(warehouse)
    assert warehouse.files(GOLD, models.MARKET_DAILY) == original_files
    assert_rows(warehouse.table(GOLD, models.MARKET_DAILY), BARS)
    assert compact_market_daily(warehouse)


def test_compaction_fails_when_table_is_missing(spark, tmp_path):
    assert cli.main(["compact", "--warehouse", str(tmp_path)]) == cli.EXIT_INPUT_MISSING
