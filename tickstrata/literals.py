"""Build DataFrames and columns from small collections of Python values, such as job results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, which avoids starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def array_literal(values: Iterable[object], element_type: DataType) -> Column:
    """Build a numeric or temporal array literal of any length, sent to the JVM as one string."""
    serialised = ",".join(map(str, values))
    return (split(lit(serialised), ",") if serialised else array()).cast(
        ArrayType(element_type)
    )
