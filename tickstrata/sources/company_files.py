"""Parse the manually maintained company list, delivered as small CSV files.

Spark's CSV reader cannot reject an individual file for a bad header, or split text already in a
column when fields may contain line breaks. Records are therefore extracted with regexes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    get,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StructType

from tickstrata.sources.tables import SCHEMAS

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_TEXT = r'"(?:[^"]++|"")*+'
BARE_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
VALID_FIELD = rf'{QUOTED_TEXT}"|(?!"){BARE_TEXT}'
# Also matches malformed fields: text after the closing quote, or a missing closing quote.
ANY_FIELD = rf'(?:{QUOTED_TEXT}"?)?+{BARE_TEXT}'
RECORD = rf"({ANY_FIELD}(?:,{ANY_FIELD})*+)(?:\r?\n|\z)"
BYTE_ORDER_MARK = r"\A\x{FEFF}"


def parse_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data record, with its raw text, parsed fields and any ``problem``.

    If a file's header is invalid, all its records, including the header, are flagged 'bad_header'.
    """
    schema = StructType.fromDDL(SCHEMAS["ticker_metadata"])
    valid_record_pattern = r"\A" + ",".join([f"({VALID_FIELD})"] * len(schema)) + r"\z"

    def parse_fields(record: Column) -> list[Column]:
        return [
            _unquote_field(regexp_extract(record, valid_record_pattern, group_index))
            .try_cast(field.dataType)
            .alias(field.name)
            for group_index, field in enumerate(schema, start=1)
        ]

    text = regexp_replace("content", BYTE_ORDER_MARK, "")
    records = array_remove(regexp_extract_all(text, lit(RECORD), 1), "")
    has_valid_header = array(*parse_fields(get("records", 0))) == lit(schema.names)
    rejection_reason = when(~col("good_header"), "bad_header").when(
        ~col("record").rlike(valid_record_pattern), "bad_record"
    )
    return (
        files_df.select("file_name", records.alias("records"))
        .withColumn("good_header", has_valid_header)
        .select(
            "file_name", "good_header", posexplode("records").alias("number", "record")
        )
        .filter((col("number") > 0) | ~col("good_header"))
        .select(
            "file_name",
            "number",
            "record",
            rejection_reason.alias("problem"),
            *parse_fields(col("record")),
        )
    )


def accepted(records_df: DataFrame) -> DataFrame:
    """Return valid company records with their file name, without trimming or deduplicating."""
    return records_df.filter(col("problem").isNull()).drop(
        "number", "record", "problem"
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return invalid records with their file name, record number, raw text and rejection reason."""
    rejected_df = records_df.filter(col("problem").isNotNull())
    return rejected_df.select("file_name", "number", "record", "problem")


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
