"""Change tracking between snapshots of the macro history and of the company list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from tickstrata.operators.dedup import keep_highest
from tickstrata.operators.merge import upsert_snapshot, join_old_and_new
from tickstrata.operators.timeline import RunningAggregate, Timeline
from tickstrata.plans import gold, history

READING_KEY = ["date", "series"]


def diff_readings(stored_df: DataFrame, fetched_df: DataFrame) -> DataFrame:
    """Return the readings added, removed or revised in ``fetched_df`` relative to ``stored_df``."""
    old_df, new_df = (
        keep_highest(history.valid_readings(df), READING_KEY, ["value"])
        for df in (stored_df, fetched_df)
    )
    before = col("old.value")
    after = col("new.value")
    change = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("revised")
    )
    changed_df = join_old_and_new(old_df, new_df, READING_KEY).filter(
        ~before.eqNullSafe(after)
    )
    return changed_df.select(
        *READING_KEY,
        change.alias("change"),
        before.alias("old_value"),
        after.alias("new_value")
    )


def build_reading_history(macro_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each reading, with validity intervals based on load time."""
    valid_df = history.valid_readings(macro_df)
    timeline = Timeline.measure(valid_df, READING_KEY, "loaded_at")
    deduped_df = timeline.keep_highest(valid_df, "value")
    lagged_df = timeline.look_back(
        deduped_df, 1, lambda w: {"was": lag("value").over(w)}
    )
    versions_df = timeline.running(
        lagged_df.filter(~col("value").eqNullSafe(col("was"))),
        version=RunningAggregate(F.sum, lit(1)),
        valid_to=RunningAggregate(
            F.min, col("loaded_at"), backward=True, exclusive=True
        ),
    )
    return versions_df.select(
        *READING_KEY,
        "version",
        "value",
        col("loaded_at").alias("valid_from"),
        "valid_to"
    )


def merge_companies(stored_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Upsert a snapshot into the company list, recording each ticker's previous name and sector."""
    merged_df = upsert_snapshot(
        gold.companies(stored_df), gold.companies(snapshot_df), ["ticker"]
    )
    return merged_df.select(
        "ticker",
        "company_name",
        "sector",
        col("old.company_name").alias("previous_name"),
        col("old.sector").alias("previous_sector"),
        "action",
    )
