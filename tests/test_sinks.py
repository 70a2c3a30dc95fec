"""Tests for atomic table replacement, views and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, rand

from tests.support import assert_rows, at, to_tuples
from tickstrata.functions.dates import month_of
from tickstrata.literals import create_local_dataframe
from tickstrata.sinks.files import Location
from tickstrata.sinks.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from tickstrata.sinks.warehouse import GOLD, SILVER, TableUnavailableError, Warehouse

SCHEMA = "date TIMESTAMP_NTZ, value INT"
JANUARY = at("2020-01-05")
FEBRUARY = at("2020-02-05")
LATE_FEBRUARY = at("2020-02-25")


def test_replace_table_removes_all_previous_rows(spark, tmp_path):
    root = str(tmp_path / "it's a folder")
    Warehouse(spark, root).replace_table(GOLD, "numbers", spark.range(50))
    Warehouse(spark, root).replace_table(GOLD, "numbers", spark.range(2))
    assert_rows(
        Warehouse(spark, root, prefix="later_").table(GOLD, "numbers"), [(0,), (1,)]
    )


def test_view_is_not_materialized_and_reflects_table_updates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_table(GOLD, "numbers", spark.range(5))
    view_sql = f"SELECT max(id) AS top FROM {warehouse.name(GOLD, 'numbers')}"
    warehouse.publish_view(SILVER, "top", view_sql)
    warehouse.replace_table(GOLD, "numbers", spark.range(9))
    assert_rows(warehouse.table(SILVER, "top"), [(8,)])
    assert not list((tmp_path / SILVER).rglob("*.parquet"))


def failing(df):
    return df.filter(assert_true(rand() < 0, "stopped").isNull())


def test_failed_write_preserves_previous_table_state(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace_table(GOLD, "numbers", failing(spark.range(5)))
    with pytest.raises(TableUnavailableError, match="not been built"):
        warehouse.table(GOLD, "numbers")
    for row_count in (1, 2, 3):
        warehouse.replace_table(GOLD, "numbers", spark.range(row_count))
        with pytest.raises(Exception, match="stopped"):
            warehouse.replace_table(GOLD, "numbers", failing(spark.range(5)))
        for reader in (warehouse, Warehouse(spark, str(tmp_path), prefix="reader_")):
            assert reader.table(GOLD, "numbers").count() == row_count


def test_other_reader_resolves_view_against_latest_table_version(spark, tmp_path):
    writer = Warehouse(spark, str(tmp_path))
    reader = Warehouse(spark, str(tmp_path), "other_")
    writer.replace_table(GOLD, "numbers", spark.range(5))
    writer.publish_view(
        SILVER, "top", "SELECT max(id) AS top FROM {of}", of=(GOLD, "numbers")
    )
    assert_rows(reader.table(SILVER, "top"), [(4,)])
    for row_count in (7, 9):
        writer.replace_table(GOLD, "numbers", spark.range(row_count))
    assert_rows(reader.table(SILVER, "top"), [(8,)])


def test_latest_period_reads_only_latest_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = create_local_dataframe(
        spark, [(JANUARY, 1), (LATE_FEBRUARY, 3), (FEBRUARY, 2), (None, 4)], SCHEMA
    )
    stored_df = warehouse.replace_table(
        GOLD, "days", df.coalesce(1), ["date"], month_of("date")
    )
    assert stored_df.columns == df.columns and stored_df.count() == 4
    # Corrupt the January partition so that the test fails if it is read.
    [january_file] = tmp_path.rglob("*=2020-01-01/*.parquet")
    january_file.write_bytes(b"not parquet")
    assert to_tuples(warehouse.latest_period(GOLD, "days")) == [
        (FEBRUARY, 2),
        (LATE_FEBRUARY, 3),
    ]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_file, *_] = materialize(outer_df).inputFiles()
        assert Location(spark, scoped_file).exists()
    assert not Location(spark, scoped_file).exists() and outer_df.count() == 3


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
