"""Parse a build's run results file, which has one entry per model and data quality check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, concat, lit, when

from tickstrata.functions import ColumnOrName, as_column
from tickstrata.operators.documents import with_non_inlined_column, with_json_list

ENTRY_SCHEMA = "unique_id STRING, status STRING"

# An entry's unique_id starts with its resource type and a dot.
TEST = "test"
MODEL = "model"

PASS = "pass"
FAIL = "fail"
ERROR = "error"
SUCCESS = "success"
SKIPPED = "skipped"
UNKNOWN = "unknown"

COUNT_COLUMNS = ("tests_passed", "tests_total", "models_succeeded", "models_total")


def get_resource_type(unique_id: ColumnOrName) -> Column:
    """Return 'test' or 'model' based on the id's prefix, or null for any other prefix."""
    unique_id = as_column(unique_id)
    return when(unique_id.startswith(f"{TEST}."), TEST).when(
        unique_id.startswith(f"{MODEL}."), MODEL
    )


def with_entries(runs_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with its parsed ``entries``, null if the file is missing or malformed."""
    parsed_df = with_json_list(runs_df, "payload", ("results",), ENTRY_SCHEMA)
    return with_non_inlined_column(parsed_df, "entries", col("records")).drop(
        "payload", "well_formed", "records"
    )


def summarise_runs(runs_df: DataFrame) -> DataFrame:
    """Replace ``payload`` with test and model counts, null if the file is missing or malformed."""

    def count_entries(resource_type: str, status: str | None = None) -> Column:
        def matches(entry: Column) -> Column:
            matches_type = get_resource_type(entry["unique_id"]) == resource_type
            return (
                matches_type
                if status is None
                else matches_type & (entry["status"] == status)
            )

        return array_size(F.filter("entries", matches)).cast("long")

    counts = (
        count_entries(TEST, PASS),
        count_entries(TEST),
        count_entries(MODEL, SUCCESS),
        count_entries(MODEL),
    )
    return (
        with_entries(runs_df)
        .withColumns(dict(zip(COUNT_COLUMNS, counts)))
        .drop("entries")
    )


def with_health(summaries_df: DataFrame) -> DataFrame:
    """Add ``all_passed`` and the badge's ``message``. A run without tests is not healthy."""
    passed = col("tests_passed")
    total = col("tests_total")
    has_tests = coalesce(total > 0, lit(False))
    badge_message = concat(passed, lit("/"), total, lit(" tests passing"))
    return summaries_df.withColumns(
        {
            "all_passed": has_tests & (passed == total),
            "message": when(has_tests, badge_message).otherwise(UNKNOWN),
        }
    )
