"""Shared logic for both JSON feeds. Every attempt is landed; the latest usable one is loaded."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    exists,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from tickstrata.operators.documents import (
    JsonPath,
    with_non_inlined_column,
    with_json_list,
)
from tickstrata.operators.timeline import RunningAggregate, Timeline

HTTP_OK = 200
USABLE = "usable"
# Columns that identify the request an audit entry belongs to.
REQUEST_KEY_COLUMNS = ("feed", "asked_for")


def filter_successful_responses(responses_df: DataFrame) -> DataFrame:
    """Keep only HTTP 200 responses for parsing. The filter is pushed down to the scan."""
    return responses_df.filter(col("http_status") == HTTP_OK)


def judge(
    responses_df: DataFrame,
    records_path: JsonPath,
    record_schema: str,
    parse_record: Callable[[Column], Column],
    has_bad_date: Callable[[Column], Column],
) -> DataFrame:
    """Validate each response, adding ``records`` (parsed by ``parse_record``) and a ``verdict``.

    The verdict is the first match among 'http_error', 'malformed', 'no_data', 'bad_date' and
    'usable'. One bad date invalidates the response, since a partial history would look complete.
    """
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    parsed_df = with_json_list(
        responses_df, when(is_http_ok, col("payload")), records_path, record_schema
    )
    body = struct("well_formed", transform("records", parse_record).alias("records"))
    records = col("_body.records")
    verdict = (
        when(~is_http_ok, "http_error")
        .when(~col("_body.well_formed"), "malformed")
        .when(records.isNull() | (array_size(records) == 0), "no_data")
        .when(exists(records, has_bad_date), "bad_date")
        .otherwise(USABLE)
    )
    return with_non_inlined_column(parsed_df, "_body", body).select(
        *responses_df.columns, records.alias("records"), verdict.alias("verdict")
    )


def get_latest_usable_responses(validated_df: DataFrame, key_column: str) -> DataFrame:
    """Return the ``response_id`` and ``records`` of the latest usable response per key.

    The result carries a sort-merge join hint: the rows are already sorted by the key, and are far
    larger than the compressed file sizes the planner uses to decide whether to broadcast.
    """
    return (
        validated_df.filter(col("verdict") == USABLE)
        .groupBy(key_column)
        .agg(
            F.max("response_id").alias("response_id"),
            max_by("records", "response_id").alias("records"),
        )
        .hint("merge")
    )


def filter_unusable_responses(validated_df: DataFrame) -> DataFrame:
    """Return the raw responses that failed validation, with their ``verdict``."""
    return validated_df.filter(col("verdict") != USABLE).drop("records")


def build_audit_entries(
    validated_df: DataFrame, feed: str, key_column: str
) -> DataFrame:
    """Map a feed's responses to the shared audit schema. Only failed ones keep their payload."""
    is_usable = col("verdict") == USABLE
    return validated_df.select(
        lit(feed).alias("feed"),
        "response_id",
        col(key_column).cast("string").alias("asked_for"),
        "fetched_at",
        "http_status",
        when(~is_usable, col("payload")).alias("payload"),
        "verdict",
        when(is_usable, array_size("records")).cast("long").alias("n_elements"),
    )


def with_chosen_flag(audit_df: DataFrame) -> DataFrame:
    """Add ``chosen``, true for each request's latest usable response (the one a load would use)."""
    latest_df = (
        audit_df.filter(col("verdict") == USABLE)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(F.max("response_id").alias("response_id"))
        .select("feed", "response_id", lit(True).alias("chosen"))
    )
    return audit_df.join(latest_df, ["feed", "response_id"], "left").fillna(
        {"chosen": False}
    )


def summarise_request_attempts(audit_df: DataFrame) -> DataFrame:
    """Return attempt and failure counts, attempts to first success and last verdict per request."""
    is_usable = col("verdict") == USABLE
    timeline = Timeline.measure(audit_df, REQUEST_KEY_COLUMNS, "response_id")
    return (
        timeline.running(audit_df, attempt=RunningAggregate(F.sum, lit(1)))
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            count("*").alias("n_attempts"),
            count_if(~is_usable).alias("n_failed"),
            F.min(when(is_usable, col("attempt"))).alias("attempts_to_success"),
            max_by("verdict", "response_id").alias("last_verdict"),
        )
    )
