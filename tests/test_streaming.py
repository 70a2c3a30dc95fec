"""Tests that streaming output is independent of arrival order, batch size and restarts."""

import json
import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tests import awkward_tables
from tests.support import (
    LOADED_AT,
    assert_rows,
    bar,
    write_input_tables,
    table,
    to_tuples,
)
from tickstrata.sources.tables import stream_table
from tickstrata.streaming import queries
from tickstrata.streaming.health import RunHealth
from tickstrata.streaming.job import Layout
from tickstrata.streaming.macro import MacroIngest
from tickstrata.streaming.prices import (
    DollarPrices,
    LatestIndicators,
    LoadMonitor,
    SilverPrices,
    WeeklyCloses,
)

STREAMED_TABLES = ("market_prices", "macro_indicators", "macro_payloads", "run_results")
JOBS = {
    "stream_macro_ingest": MacroIngest,
    "stream_silver_prices": SilverPrices,
    "stream_latest_indicators": LatestIndicators,
    "stream_weekly_closes": WeeklyCloses,
    "stream_load_monitor": LoadMonitor,
    "stream_price_fx_join": DollarPrices,
    "stream_run_health": RunHealth,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = awkward_tables.write(tmp_path_factory.mktemp("whole"), seed=2)
    table_names = (*STREAMED_TABLES, "series_catalog", "ticker_metadata")
    rows_by_table = {
        name: to_tuples(pq.read_table(f"{data_dir}/{name}.parquet"))
        for name in table_names
    }
    for name in STREAMED_TABLES:
        random.Random(0).shuffle(rows_by_table[name])
    return rows_by_table


def test_invalid_bars_are_quarantined_without_overwriting_valid_bars(
    spark, tmp_path, folder
):
    for row in [
        bar(None, "A", 1),
        bar("2020-01-02", "A", 5),
        bar("2020-01-02", "A", 0),
    ]:
        data_dir = write_input_tables(tmp_path / "data [1]", market_prices=[row])
    stream_df = stream_table(spark, data_dir, "market_prices", bytes_per_batch=1)
    assert_rows(
        SilverPrices(folder, Layout("day")).catch_up(stream_df).select("close"),
        [(5.0,)],
    )
    quarantined_df = spark.read.parquet((folder / "quarantine").path)
    assert_rows(quarantined_df.select("close"), [(0.0,), (1.0,)])
    assert quarantined_df.select("batch").distinct().count() == 2


def test_running_stream_processes_new_files(spark, tmp_path, folder):
    data_dir = write_input_tables(
        tmp_path / "data", market_prices=[bar("2020-01-03", "A", 6)]
    )
    job = LatestIndicators(folder)
    query = job.start(
        stream_table(spark, data_dir, "market_prices"), processingTime="1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(job.result().select("close", "daily_return"), [(6.0, None)])
        write_input_tables(data_dir, market_prices=[bar("2020-01-02", "A", 4)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result().select("close", "daily_return"), [(6.0, 0.5)])


def test_initial_layout_is_persisted_and_cannot_change(folder):
    LatestIndicators(folder, Layout(buckets=3))
    assert LatestIndicators(folder).layout.buckets == 3
    with pytest.raises(ValueError, match="buckets=3"):
        LatestIndicators(folder, Layout(buckets=4))


def test_response_without_data_since_start_date_supersedes_older_responses(
    spark, tmp_path, folder
):
    job = MacroIngest(
        folder, table(spark, "series_catalog", [("a", 1)]), date(2019, 1, 1)
    )
    for response_id, year, expected_count in [(1, 2019, 1), (3, 2018, 0), (2, 2019, 0)]:
        payload = json.dumps([{"data": f"1/2/{year}", "valor": "1"}])
        data_dir = write_input_tables(
            tmp_path / "data",
            macro_payloads=[(response_id, 1, LOADED_AT, 200, payload)],
        )
        assert (
            job.catch_up(stream_table(spark, data_dir, "macro_payloads")).count()
            == expected_count
        )


def test_fully_superseded_batch_is_not_read(spark, tmp_path, folder):
    job = MacroIngest(
        folder, table(spark, "series_catalog", [("a", 1)]), date(2019, 1, 1)
    )
    for response_id in (1, 2):
        payload = json.dumps([{"data": "1/2/2019", "valor": str(response_id)}])
        data_dir = write_input_tables(
            tmp_path / "data",
            macro_payloads=[(response_id, 1, LOADED_AT, 200, payload)],
        )
        job.catch_up(stream_table(spark, data_dir, "macro_payloads"))
    superseded_files = list(tmp_path.glob("stored/readings/batch=0/*.parquet"))
    for file in superseded_files:
        # Corrupt the file so that the test fails if it is read.
        file.write_text("not Parquet")
    assert superseded_files
    assert_rows(job.result().select("value"), [(2.0,)])


def test_late_healthy_run_breaks_streak_without_rewriting_history(
    spark, tmp_path, folder
):
    def make_run(day, status):
        results_json = json.dumps(
            {"results": [{"unique_id": "test.a", "status": status}]}
        )
        return (day, "main", datetime(2020, 1, day), results_json)

    job = RunHealth(folder, Layout.parse("month:2"))
    previous_files = set()
    first_batch = [make_run(2, "fail"), make_run(5, "fail"), make_run(6, "fail")]
    for runs, streak in [
        (first_batch, 3),
        ([make_run(3, "pass"), make_run(4, "fail")], 3),
        ([make_run(1, "fail")], 3),
    ]:
        data_dir = write_input_tables(tmp_path / "data", run_results=runs)
        health = job.catch_up(stream_table(spark, data_dir, "run_results")).first()
        assert (health.unhealthy_streak, health.last_run_id) == (streak, 6)
        current_files = set(job.failures.read().inputFiles())
        assert previous_files < current_files
        previous_files = current_files
