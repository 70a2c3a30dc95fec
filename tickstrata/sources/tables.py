"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from tickstrata.session import shuffle_partitions

BATCH_BYTES_PER_TASK = 128 * 2**20

BAR_VALUES_DDL = "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"
RESPONSE_DDL = "fetched_at TIMESTAMP_NTZ, http_status INT, payload STRING"

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("date", "ticker", *PRICE_COLUMNS, "volume")
READING_COLUMNS = ("date", "series", "value")

SCHEMAS = {
    "market_prices": f"date TIMESTAMP_NTZ, ticker STRING, {BAR_VALUES_DDL}, loaded_at TIMESTAMP_NTZ",
    "macro_indicators": "date TIMESTAMP_NTZ, series STRING, value DOUBLE, loaded_at TIMESTAMP_NTZ",
    "ticker_metadata": "ticker STRING, company_name STRING, sector STRING",
    "metadata_files": "file_name STRING, content STRING",
    "ticker_universe": "ticker STRING",
    "series_catalog": "series STRING, code BIGINT",
    "primary_bars": (
        f"ticker STRING, date STRING, {BAR_VALUES_DDL}, dividends DOUBLE, stock_splits DOUBLE"
    ),
    "fallback_payloads": f"response_id BIGINT, symbol STRING, {RESPONSE_DDL}",
    "macro_payloads": f"response_id BIGINT, code BIGINT, {RESPONSE_DDL}",
    "run_results": "run_id BIGINT, deployment STRING, finished_at TIMESTAMP_NTZ, payload STRING",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    A backlog is split into micro-batches sized for the session, so interruptions lose little work.
    """
    max_bytes = bytes_per_batch or BATCH_BYTES_PER_TASK * shuffle_partitions(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file stream source rejects a single file path but accepts a glob that matches one.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir))
    return reader.parquet(table_path(escaped_dir, "{" + name + "}"))
