"""Ingest the many small source files into the input tables for a load.

A delivery directory has the following layout, where later attempts have higher ids::

    series_catalog.csv                  series,code
    ticker_universe.csv                 ticker
    companies/*.csv                     ticker,company_name,sector
    primary/ticker=<ticker>/*.csv       Date,Open,High,Low,Close,Volume,Dividends,Stock Splits
    fallback/symbol=<symbol>/<id>.json  a response body
    macro/code=<code>/<id>.json         a response body
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substring_index
from pyspark.sql.types import StructType

from tickstrata.session import run_concurrently
from tickstrata.sources import primary_feed
from tickstrata.sources.responses import HTTP_OK
from tickstrata.sources.tables import SCHEMAS, table_path


def read_responses(spark: SparkSession, folder: str, partition_ddl: str) -> DataFrame:
    """Read one row per saved response body; ``partition_ddl`` defines the partition column."""
    reader = spark.read.schema(f"payload STRING, {partition_ddl}")
    payloads_df = reader.text(folder, wholetext=True, pathGlobFilter="*.json")
    modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
    return payloads_df.withColumns(
        {
            "response_id": substring_index("_metadata.file_name", ".", 1).cast("long"),
            "fetched_at": convert_timezone(None, lit("UTC"), modified_at),
            "http_status": lit(HTTP_OK),
        }
    )


def read_company_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name`` and ``content`` of every CSV file in a directory."""
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
    return files_df.select("_metadata.file_name", col("value").alias("content"))


def gather(spark: SparkSession, delivery_dir: str, data_dir: str) -> None:
    """Write a delivery's six tables to ``data_dir`` as Parquet. They must not already exist."""
    tables = {
        "metadata_files": read_company_files(spark, f"{delivery_dir}/companies"),
        "primary_bars": primary_feed.read_csv(spark, f"{delivery_dir}/primary"),
        "fallback_payloads": read_responses(
            spark, f"{delivery_dir}/fallback", "symbol STRING"
        ),
        "macro_payloads": read_responses(spark, f"{delivery_dir}/macro", "code BIGINT"),
    }
    for name in ("series_catalog", "ticker_universe"):
        tables[name] = spark.read.csv(
            f"{delivery_dir}/{name}.csv", SCHEMAS[name], header=True
        )

    def write_table(name: str) -> None:
        columns = StructType.fromDDL(SCHEMAS[name]).names
        tables[name].select(*columns).write.parquet(table_path(data_dir, name))

    run_concurrently(spark, *(partial(write_table, name) for name in tables))
