"""Compaction of the gold price table into a few sorted files per month.

A build writes one file per month and task, each spanning the full ticker range. After compaction,
a date maps to one partition directory, and a (ticker, date) pair to one file within it.
"""

import math

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lag,
    struct,
    when,
    xxhash64,
)

from tickstrata.functions.dates import month_of
from tickstrata.jobs.models import MARKET_DAILY
from tickstrata.operators.spreading import repartition_by_keys, estimate_partitions
from tickstrata.session import run_concurrently
from tickstrata.sinks.warehouse import GOLD, PERIOD, Warehouse

TARGET_FILE_BYTES = 256 * 2**20
SORT_COLUMNS = ("ticker", "date")
BLOCK_ROWS = 10_000


class FingerprintMismatchError(Exception):
    """Raised when the compacted rows differ from the originals. The original files stay in use."""


def compact_market_daily(
    warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES
) -> bool:
    """Rewrite the table partitioned by month and sorted by ticker and date, with nulls last.

    A single range shuffle creates partitions of about ``file_bytes``, based on the current size
    on disk. A month's files therefore never overlap, and a large month or ticker is written by
    multiple tasks. The new files are staged and verified against the old ones before the table
    switches to them.

    Return False if the table is already compacted to this file size.
    """
    if file_bytes < 1:
        raise ValueError("The target file size must be positive.")
    current = warehouse.files(GOLD, MARKET_DAILY)
    if current.version.facts.get("file_bytes") == file_bytes:
        return False

    df = warehouse.table(GOLD, MARKET_DAILY)
    month = month_of("date")
    sort_order = [asc_nulls_last(name) for name in SORT_COLUMNS]
    n_partitions = max(1, math.ceil(current.folder.size() / file_bytes))
    partitioned_df = df.repartitionByRange(n_partitions, month, *sort_order)
    staged, expected = run_concurrently(
        warehouse.spark,
        lambda: warehouse.stage_table(
            GOLD, MARKET_DAILY, partitioned_df, sort_order, month, file_bytes=file_bytes
        ),
        lambda: _compute_fingerprint(df.withColumn(PERIOD, month)),
    )
    if (actual := _compute_fingerprint(staged.read())) != expected:
        raise FingerprintMismatchError(
            f"{staged.folder.path} holds {actual}, and not {expected}."
        )
    warehouse.switch_to(staged)
    return True


def summarize_monthly_layout(
    warehouse: Warehouse, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return the stored table's monthly counts of rows, tickers, files and out-of-order rows.

    A row is out of order if it sorts before the previous row in its file. Files are checked in
    blocks of ``block_rows``, each of which also includes the last row of the previous block.
    """
    sort_key = struct(
        *(field for name in SORT_COLUMNS for field in (isnull(name), name))
    )
    df = warehouse.files(GOLD, MARKET_DAILY).read()
    month = month_of("date").alias("month")
    block, next_row_block = (
        floor((col("row_index") + step) / block_rows) for step in (0, 1)
    )
    blocks = when(block == next_row_block, array(block)).otherwise(
        array(block, next_row_block)
    )
    layout_df = df.select(*SORT_COLUMNS, "_metadata.file_path", "_metadata.row_index")
    n_partitions = estimate_partitions(warehouse.spark, df.count())
    keys = ("file_path", "block")
    prev_sort_key = lag("place").over(Window.partitionBy(*keys).orderBy("row_index"))
    counts_df = (
        repartition_by_keys(
            layout_df.withColumn("block", explode(blocks)), n_partitions, *keys
        )
        .withColumn("place", sort_key)
        .withColumn("out_of_order", col("place") < prev_sort_key)
        .filter(col("block") == block)
        # Pre-aggregating per block needs no shuffle and shrinks the input to the distinct counts.
        .groupBy(*keys, month, "ticker")
        .agg(
            count("*").alias("n_rows"), count_if("out_of_order").alias("n_out_of_order")
        )
    )
    close_sums_df = df.groupBy(month).agg(F.sum("close").alias("close_sum"))
    return (
        close_sums_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("ticker").alias("n_tickers"),
            F.min("ticker").alias("first_ticker"),
            F.max("ticker").alias("last_ticker"),
            F.sum("close_sum").alias("close_sum"),
            F.sum("n_out_of_order").alias("n_out_of_order"),
            count_distinct("file_path").alias("n_files"),
        )
    )


def _compute_fingerprint(df: DataFrame) -> Row:
    """Return an order-independent fingerprint: the row count and the exact sum of row hashes."""
    # xxhash64 skips nulls, so add null flags to detect a value shifted into an adjacent column.
    hash_inputs = (
        field for name in sorted(df.columns) for field in (isnull(name), name)
    )
    digest = F.sum(xxhash64(*hash_inputs).cast("decimal(38, 0)"))
    return df.agg(count("*").alias("n_rows"), digest.alias("digest")).first()
