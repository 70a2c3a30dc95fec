"""Parsing of record arrays from potentially malformed JSON documents."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    transform,
    when,
)

from tickstrata.functions import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
RAW_ARRAY_SCHEMA = "ARRAY<STRING>"
JSON_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
MEMBER_OR_ARRAY_STRING = rf'("{JSON_STRING_BODY}"\s*+:\s*+(?:"{JSON_STRING_BODY}")?)|("){JSON_STRING_BODY}(")'

# Field names and array indexes leading to an array; empty for a top-level array.
JsonPath = Sequence[str | int]


def with_non_inlined_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    The optimizer inlines a projection into every filter on it, but does not inline a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def with_json_list(
    df: DataFrame, json_col: ColumnOrName, path: JsonPath, record_schema: str
) -> DataFrame:
    """Parse the JSON array at ``path`` into ``records`` and add a ``well_formed`` flag.

    ``record_schema`` is a flat DDL schema. ``records`` is null if the document is malformed or
    has no array at ``path``. A field of the wrong type becomes null without affecting the others.
    Documents that match the schema are parsed whole; the rest fall back to per-record parsing.
    """
    schema = f"ARRAY<STRUCT<{record_schema}>>"
    for segment in reversed(path):
        schema = (
            f"ARRAY<{schema}>"
            if isinstance(segment, int)
            else f"STRUCT<{segment}: {schema}>"
        )

    parsed = col("_parsed")
    records = parsed["body"]
    for segment in path:
        records = (
            get(records, segment) if isinstance(segment, int) else records[segment]
        )

    text = when(col("well_formed"), as_column(json_col))
    # Wrap the document in an object, since only a struct can hold the corrupt record column.
    envelope = concat(lit('{"body":'), text, lit("}"))
    parse_expr = from_json(
        envelope, f"body {schema}, damaged STRING", STRICT_JSON_OPTIONS
    )
    fallback = _parse_records_individually(text, path, record_schema)
    flagged_df = with_non_inlined_column(
        df, "well_formed", _is_well_formed(as_column(json_col))
    )
    return (
        with_non_inlined_column(flagged_df, "_parsed", parse_expr)
        .withColumn(
            "records", when(parsed["damaged"].isNull(), records).otherwise(fallback)
        )
        .drop("_parsed")
    )


def _is_well_formed(text: Column) -> Column:
    """Check that ``text`` is exactly one valid JSON value.

    ``from_json`` ignores trailing content, so the text is wrapped in an array with a random
    sentinel. Only a single complete value leaves the sentinel as the second and last element.
    """
    sentinel = uuid.uuid4().hex
    values = from_json(
        concat(lit("["), text, lit(f',"{sentinel}"]')),
        RAW_ARRAY_SCHEMA,
        STRICT_JSON_OPTIONS,
    )
    return F.slice(values, 2, 2).eqNullSafe(array(lit(sentinel)))


def _parse_records_individually(
    text: Column, path: JsonPath, record_schema: str
) -> Column:
    """Parse each array element from its raw JSON, consistently with whole-document parsing.

    Strings in arrays are emptied first so that one containing JSON is not mistaken for an object.
    """
    text = regexp_replace(text, MEMBER_OR_ARRAY_STRING, "$1$2$3")
    fields = []
    for segment in path:
        if isinstance(segment, int):
            text = get(_extract_raw_elements(text, fields), segment)
            fields = []
        else:
            fields.append(segment)
    elements = _extract_raw_elements(text, fields)
    return transform(
        elements, lambda x: from_json(x, record_schema, STRICT_JSON_OPTIONS)
    )


def _extract_raw_elements(text: Column, fields: Sequence[str]) -> Column:
    schema = reduce(
        lambda inner, name: f"STRUCT<{name}: {inner}>",
        reversed(fields),
        RAW_ARRAY_SCHEMA,
    )
    return reduce(
        lambda outer, name: outer[name],
        fields,
        from_json(text, schema, STRICT_JSON_OPTIONS),
    )
