"""Rule-based quality filtering using text metrics and per-host boilerplate line removal.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickstrata.llm.columns import attach, let, get_unused_column_name, sanitise_text
from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 3


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and documents left too short by their removal.

    A line is removed if its document frequency within a host exceeds both ``max_documents`` and
    ``max_share`` of the host's documents, or exceeds ``max_documents_any_share`` regardless of
    host size. A document with removed lines is flagged as depleted if it retains fewer than
    ``min_chars_left`` characters, or less than ``min_share_left`` of its original length.
    """

    max_documents: int = 4
    max_share: float = 0.01
    min_chars_left: int = 100
    min_share_left: float = 0.3
    max_documents_any_share: int = 6


def apply_quality_rules(
    docs: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Add the columns from ``compute_text_metrics`` and ``remove_frequent_lines``, plus two flags.

    ``base_failed`` is true if the original text has fewer than ``min_words`` words (including null
    and empty texts), or more than ``max_repeat_percent`` of its words are repeats. ``kept`` is true
    if the document is neither failed nor depleted. A failed document is never chosen as the
    canonical copy among near-duplicates.
    """
    text, host, key = _build_text_host_key_columns(id_column, text_column, host_column)
    metric_columns = (
        metric.alias(name) for name, metric in compute_text_metrics(text).items()
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    metrics_df = materialize(
        docs.select(key.alias("key"), *metric_columns).withColumn("base_failed", failed)
    )
    removals_df = _find_lines_to_remove(
        _explode_lines(docs, text, host, key), limits, metrics_df.filter("base_failed")
    )
    cleaned_df = _apply_removals(
        docs, text, key, metrics_df.distinct().join(removals_df, "key", "left"), limits
    )
    return cleaned_df.withColumn("kept", ~col("base_failed") & ~col("depleted"))


def compute_text_metrics(text: Column) -> dict[str, Column]:
    """Return metric columns for detecting short, symbol-heavy or repetitive text.

    Metrics cover the full text, regardless of length. ``n_words`` and ``word_chars`` count words
    and their characters, and ``n_symbols`` counts markup characters. ``n_dup_lines`` counts
    non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by
    word trigrams that occur more than once.
    """
    words = regexp_extract_all(text, lit(WORD), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": let(
            lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    return {name: metric.cast("long") for name, metric in metrics.items()}


def remove_frequent_lines(
    docs: DataFrame,
    limits: BoilerplateThresholds = BoilerplateThresholds(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Remove boilerplate lines that recur across documents from the same host.

    Adds ``clean_text``, ``removed_lines`` (zero-based), ``n_chars_removed`` and ``depleted``.

    Line matching ignores case, whitespace, punctuation and numeric values; blank lines are always
    kept. Identical texts are counted once, so duplicate rows and exact copies do not turn their
    own lines into boilerplate. A count equal to a threshold does not trigger it. Rows with a null
    host are grouped as one host, null ids are processed normally, and null text becomes empty.

    Near-duplicates make their own lines frequent, so one canonical copy is preserved. A line is
    treated as near-duplicate content if most of the documents containing it, and more than
    ``max_documents``, consist mostly of frequent lines. Among those, it is kept in the document
    with the most characters in frequent lines (ties go to the lowest id) and its exact duplicates.

    Only hashes are counted, with partial aggregation before the shuffle, so large hosts and very
    common lines do not cause data skew.
    """
    text, host, key = _build_text_host_key_columns(id_column, text_column, host_column)
    return _apply_removals(
        docs,
        text,
        key,
        _find_lines_to_remove(_explode_lines(docs, text, host, key), limits),
        limits,
    )


def _build_text_host_key_columns(
    id_column: str, text_column: str, host_column: str
) -> tuple[Column, ...]:
    text = sanitise_text(text_column)
    host = xxhash64(host_column)
    key = struct(col(id_column).alias("id"), xxhash64(host, text).alias("content"))
    return text, host, key


def _explode_lines(
    docs: DataFrame, text: Column, host: Column, key: Column
) -> DataFrame:
    split_df = docs.select(
        key.alias("key"),
        host.alias("host"),
        length(text).alias("length"),
        split(text, "\n").alias("lines"),
    )
    exploded_df = split_df.select(
        "key", "host", "length", posexplode_outer("lines").alias("at", "raw")
    )
    return materialize(
        exploded_df.filter(col("raw").rlike(WORD)).select(
            "key",
            "host",
            "length",
            xxhash64(_normalize_line(col("raw"))).alias("line"),
            struct("at", (length("raw") + 1).alias("n_chars")).alias("place"),
        )
    )


def _find_lines_to_remove(
    lines_df: DataFrame,
    limits: BoilerplateThresholds,
    failed_df: DataFrame | None = None,
) -> DataFrame:
    """Return the positions and lengths (``places``) of the lines to remove for each ``key``.

    Documents in ``failed_df`` are never chosen as the canonical copy.
    """
    matches_df = materialize(
        lines_df.join(_find_frequent_lines(lines_df, limits), ["host", "line"])
    )
    return (
        matches_df.join(
            _select_canonical_documents(matches_df, limits, failed_df),
            ["host", "line"],
            "left",
        )
        .filter(~col("key.content").eqNullSafe(col("keeper")))
        .groupBy("key")
        .agg(sort_array(collect_set("place")).alias("places"))
    )


def _select_canonical_documents(
    matches_df: DataFrame, limits: BoilerplateThresholds, failed_df: DataFrame | None
) -> DataFrame:
    """Return the canonical document's content hash for each line shared by near-duplicates."""
    doc_stats_df = matches_df.groupBy("key", "host", "length").agg(
        _sum_chars(collect_set("place")).alias("shared"),
        collect_set(struct("line", "n_line")).alias("lines"),
    )
    candidates_df = doc_stats_df.filter(col("shared") > col("length") / 2)
    if failed_df is None:
        candidates_df = candidates_df.withColumn("failed", lit(False))
    else:
        failed_keys_df = (
            failed_df.select("key").distinct().withColumn("failed", lit(True))
        )
        candidates_df = candidates_df.join(failed_keys_df, "key", "left").fillna(
            False, "failed"
        )
    sort_key = struct("failed", -col("shared"), col("key.id").isNull(), "key")
    line_stats_df = (
        candidates_df.select("key", "host", sort_key.alias("rank"), inline("lines"))
        .groupBy("host", "line", "n_line")
        .agg(
            count_distinct("key.content").alias("n_copies"),
            F.min("rank").alias("first"),
        )
    )
    threshold = greatest(lit(limits.max_documents), col("n_line") / 2)
    duplicated_df = line_stats_df.filter(
        (col("n_copies") > threshold) & ~col("first.failed")
    )
    return materialize(
        duplicated_df.select("host", "line", col("first.key.content").alias("keeper"))
    )


def _sum_chars(line_spans: Column) -> Column:
    return aggregate(line_spans["n_chars"], lit(0), lambda acc, x: acc + x)


def _apply_removals(
    docs: DataFrame,
    text: Column,
    key: Column,
    removals_df: DataFrame,
    limits: BoilerplateThresholds,
) -> DataFrame:
    """Remove the lines listed in ``removals_df.places`` and join in that table's other columns."""
    spans_column = get_unused_column_name(docs, "_places")
    length_column = get_unused_column_name(docs, "_length")
    removals_df = removals_df.withColumnRenamed("places", spans_column)
    line_spans = coalesce(spans_column, array())
    removed_chars = least(_sum_chars(line_spans), col(length_column))
    min_chars = greatest(
        lit(limits.min_chars_left), limits.min_share_left * col(length_column)
    )
    output_columns = {
        "clean_text": _drop_lines(text, line_spans["at"]),
        "removed_lines": line_spans["at"],
        "n_chars_removed": removed_chars.cast("long"),
        "depleted": (removed_chars > 0)
        & (col(length_column) - removed_chars < min_chars),
    }
    # Compute the length before the join, so the text is shuffled only if the caller selects it.
    joined_df = attach(docs.withColumn(length_column, length(text)), key, removals_df)
    return joined_df.withColumns(output_columns).drop(spans_column, length_column)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting makes equal n-grams adjacent, which avoids an all-pairs comparison.
    """

    def build_ngram(start: Column) -> Column:
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            prev_phrase, next_phrase = (
                get(ngrams, index + offset)["phrase"] for offset in (-1, 1)
            )
            return (ngram["phrase"] == prev_phrase) | (ngram["phrase"] == next_phrase)

        starts = F.filter(ngrams, is_repeated)["start"]
        spans = transform(
            starts, lambda start: sequence(start, start + (WINDOW_WORDS - 1))
        )
        return size(array_distinct(flatten(spans)))

    last_start = size(words) - WINDOW_WORDS
    ngrams = sort_array(transform(sequence(lit(0), last_start), build_ngram))
    return when(last_start > 0, let(ngrams, count_covered_words)).otherwise(0)


def _normalize_line(line: Column) -> Column:
    """Lowercase a line, strip non-alphanumeric characters and replace each number with 0.

    Lines without letters, such as rows of figures, are left unchanged and only match exactly.
    """
    stripped = regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return when(
        line.rlike(r"\p{L}"), regexp_replace(stripped, r"\p{N}+", "0")
    ).otherwise(line)


def _find_frequent_lines(
    lines_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    doc_count = count_distinct("key.content")
    doc_frequency = col("n_line")
    host_counts_df = lines_df.groupBy("host").agg(doc_count.alias("n_host"))
    line_counts_df = lines_df.groupBy("host", "line").agg(doc_count.alias("n_line"))
    exceeds_cap = doc_frequency > limits.max_documents_any_share
    candidates_df = join_lookup(
        line_counts_df.filter(exceeds_cap | (doc_frequency > limits.max_documents)),
        host_counts_df,
        "host",
        "inner",
    )
    frequent_df = candidates_df.filter(
        exceeds_cap | (doc_frequency / col("n_host") > limits.max_share)
    )
    return materialize(frequent_df.select("host", "line", "n_line"))


def _drop_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return when(
        size(line_indices) > 0, let(split(text, "\n"), join_remaining)
    ).otherwise(text)
