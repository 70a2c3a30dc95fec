"""Tests that incremental updates are idempotent and match a full rebuild."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_tables
from tests.support import (
    assert_same_table,
    at,
    bar,
    run_sql_definition,
    write_input_tables,
    table,
    to_tuples,
)
from tickstrata.functions.dates import is_on_or_after
from tickstrata.maintenance.incremental import IncrementalIndicators
from tickstrata.sinks.files import Location
from tickstrata.sinks.scratch import CHECKPOINT_SETTING
from tickstrata.sources.tables import read_table


def test_incremental_updates_match_full_rebuild_after_interruption(
    spark, tmp_path, monkeypatch
):
    data_dir = awkward_tables.write(tmp_path / "data", seed=1)
    prices_df = read_table(spark, data_dir, "market_prices")
    indicators = IncrementalIndicators(Location(spark, str(tmp_path / "stored")))
    indicators.build(prices_df, datetime(2019, 9, 1))
    indicators.update(prices_df.filter(~is_on_or_after("loaded_at", at("2020-05-01"))))

    original_write_text = Location.write_text

    def fail_on_watermark_write(location, text):
        if "loaded_until" in location.path:
            raise InterruptedError
        original_write_text(location, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_text", fail_on_watermark_write)
        indicators.update(prices_df)
    indicators.update(prices_df)
    assert_same_table(
        indicators.table.read().drop("is_new"),
        run_sql_definition(data_dir, "bar_indicators"),
    )


def test_late_corrections_read_and_rewrite_only_affected_partitions(
    spark, tmp_path, folder
):
    days = [datetime(2019, 1, 1) + timedelta(days=3 * step) for step in range(200)]
    corrected_at = datetime(2021, 2, 1)
    bars = [bar(day, "A", 1 + step % 11) for step, day in enumerate(days)]
    bars += [
        bar("2019-03-30", "A", 50, loaded_at=corrected_at),
        bar(days[160], "A", 60, loaded_at=corrected_at),
    ]
    data_dir = write_input_tables(
        tmp_path / "data", market_prices=bars, ticker_metadata=[]
    )
    prices_df = read_table(spark, data_dir, "market_prices")

    indicators = IncrementalIndicators(folder)
    indicators.build(prices_df, corrected_at)
    files = Path(folder.path).glob("data_a/part=2019-1[01]*/*/*.parquet")
    original_contents = {file: file.read_bytes() for file in files}
    unaffected_files = set(Path(folder.path).glob("data_a/part=2019-1*/*/*.parquet"))
    checkpoints_before = set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*"))
    # Temporarily corrupt these monthly partitions to verify that the update never reads them.
    for file in original_contents:
        file.write_bytes(b"not parquet")
    indicators.update(prices_df)
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert set(Path(spark.conf.get(CHECKPOINT_SETTING)).glob("*")) == checkpoints_before
    assert_same_table(
        indicators.table.read().drop("is_new"),
        run_sql_definition(data_dir, "bar_indicators"),
    )
    assert (
        original_contents
        and set(Path(folder.path).glob("data_a/part=2019-1*/*/*.parquet"))
        == unaffected_files
    )
