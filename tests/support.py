"""Helpers for building small test tables and comparing query results."""

import math
import re
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickstrata.definitions import definition
from tickstrata.literals import create_local_dataframe
from tickstrata.sources.tables import SCHEMAS

NAN = math.nan
INF = math.inf
LOADED_AT = datetime(2021, 1, 1)


def at(iso_timestamp):
    return iso_timestamp and datetime.fromisoformat(iso_timestamp)


def bar(time, ticker, close, volume=100, loaded_at=LOADED_AT, **prices):
    """Build a ``market_prices`` row. Open, high and low default to the close."""
    time = at(time) if isinstance(time, str) else time
    open_high_low = (prices.get(name, close) for name in ("open", "high", "low"))
    return (time, ticker, *open_high_low, close, volume, loaded_at)


def reading(time, series, value, loaded_at=LOADED_AT):
    """Build a ``macro_indicators`` row."""
    return (at(time) if isinstance(time, str) else time, series, value, loaded_at)


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def write_input_tables(data_dir, **tables):
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Spark ignores underscore-prefixed files, so a running stream never reads a partial file.
        temp_path = table_dir / "_landing"
        final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
        temp_path.rename(final_path)
    return str(data_dir)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view over each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory."""
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def replace_inputs(connection, **queries):
    """Replace each named input view with the result of its SQL query."""
    for name, query in queries.items():
        connection.execute(f"CREATE TABLE new_{name} AS {query}")
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM new_{name}")


def run_sql_definition(data_dir, name):
    """Run a SQL definition in DuckDB and return the result as an Arrow table."""
    return connect_duckdb(data_dir).sql(definition(name)).to_arrow_table()


def to_tuples(result):
    """Return the rows of a DataFrame or Arrow table as a list of tuples."""
    arrow_table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def assert_rows(actual, expected):
    """Assert that rows match in any order, comparing floats with a relative tolerance of 1e-9."""
    actual_rows = sorted(to_tuples(actual), key=_place)
    expected_rows = sorted(expected, key=_place)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value) for value in expected_row
            )
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual, expected):
    """Assert that column names, column types and rows match the expected Arrow table."""
    actual = actual if isinstance(actual, pa.Table) else actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, to_tuples(expected))


def executed_plan(rows):
    """Run the query and return its final physical plan, including AQE changes."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_widths(rows):
    """Run the query and return the partition count of each hash exchange, last shuffle first."""
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", executed_plan(rows)
    )
    return list(map(int, partition_counts))


def count_scanned_files(rows):
    """Run the query and count the files it reads. Requires a single scan and no shuffle."""
    rows.collect()
    scan = rows._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numFiles").value()


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _place(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
