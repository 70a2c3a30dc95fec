"""Tests for atomic release publishing and rollback."""

import uuid

import pytest
from pyspark.sql.functions import raise_error

from tests.support import bar, get_file_mtimes, reading, table
from tickstrata.jobs import models
from tickstrata.jobs.release import release_tables
from tickstrata.sinks.releases import ReleaseStore
from tickstrata.sinks.warehouse import BRONZE, GOLD, SILVER, TableUnavailableError

VALUE_COLUMNS = [
    (SILVER, models.SILVER_MACRO, "value"),
    (SILVER, models.SILVER_PRICES, "close"),
    (BRONZE, "macro_indicators", "value"),
    (BRONZE, "market_prices", "close"),
    (GOLD, models.MACRO_WIDE, "usd_brl"),
    (GOLD, models.MARKET_DAILY, "close"),
]


@pytest.fixture
def releases(spark, tmp_path):
    return ReleaseStore(spark, str(tmp_path))


def publish(store, value, close=None):
    """Publish a release with every macro value and close set to ``value``.

    If given, ``close`` is a column expression that overrides the close price.
    """
    spark = store.spark
    macro_df = table(
        spark, "macro_indicators", [reading("2020-01-02", "usd_brl", value)]
    )
    prices_df = table(spark, "market_prices", [bar("2020-01-02", "A", value)])
    if close is not None:
        prices_df = prices_df.repartition(1).withColumn("close", close)
    return release_tables(
        store, macro_df, prices_df, table(spark, "ticker_metadata", [])
    )


def get_release_values(release):
    return {
        release.table(layer, name).first()[column]
        for layer, name, column in VALUE_COLUMNS
    }


def read_current_values(store):
    # Simulate a new process: a unique prefix hides the tables registered by the writer.
    reader = ReleaseStore(
        store.spark.newSession(), store.root.path, f"p{uuid.uuid4().hex}_"
    )
    return get_release_values(reader.current())


def test_failed_releases_are_not_visible_and_are_cleaned_up(
    releases, tmp_path, monkeypatch
):
    publish(releases, 1.0)
    first_release = releases.current()

    with pytest.raises(Exception, match="disk full"):
        publish(releases, 2.0, close=raise_error("disk full").cast("double"))
    assert read_current_values(releases) == {1.0}
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(models, "store_correlation", lambda warehouse: 1 / 0)
        publish(releases, 3.0)
    assert read_current_values(releases) == {1.0}

    orphaned_files = list((tmp_path / "release_2").rglob("*.parquet"))
    publish(releases, 4.0)
    assert orphaned_files and not any(file.exists() for file in orphaned_files)
    assert read_current_values(releases) == {4.0} and get_release_values(
        first_release
    ) == {1.0}
    assert not list(tmp_path.glob(f"*/{SILVER}/**/*.parquet"))

    mtimes = [get_file_mtimes(folder) for folder in sorted(tmp_path.glob("release_*"))]
    releases.roll_back()
    assert read_current_values(releases) == {1.0}
    assert [
        get_file_mtimes(folder) for folder in sorted(tmp_path.glob("release_*"))
    ] == mtimes


def test_rollback_skips_previously_rolled_back_releases(releases):
    def publish_note(text):
        with releases.draft() as draft:
            (draft.root / "note").write_text(text)
        return draft.root / "note"

    publish_note("first")
    rolled_back_note = publish_note("second")
    releases.roll_back()
    publish_note("third")
    assert rolled_back_note.read_text() == "second"
    assert (releases.roll_back().root / "note").read_text() == "first"
    with pytest.raises(TableUnavailableError, match="no earlier release"):
        releases.roll_back()


def test_current_raises_before_first_release(releases):
    with pytest.raises(TableUnavailableError, match="No release"):
        releases.current()
