"""Queries that run each corpus operator on a full table and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    struct,
    transform,
)

from tickstrata.llm.attention import AttentionModel
from tickstrata.llm.byte_bpe import decode_ids, encode_texts, read_ranks
from tickstrata.llm.embedding_dedup import embedding_components
from tickstrata.llm.licences import scan_licences
from tickstrata.llm.main_text import extract_main_text
from tickstrata.llm.near_duplicates import jaccard_classes
from tickstrata.llm.packing import pack_documents
from tickstrata.llm.personal_data import PII_KINDS, find_personal_data
from tickstrata.llm.quality_classifier import fit_quality_model, score_quality
from tickstrata.llm.quality_rules import apply_quality_rules
from tickstrata.llm.sharding import assign_shards
from tickstrata.llm.tables import read_corpus, resolve_vocabulary_path

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
N_FOLDS, HELD_OUT_FOLD = 3, 1


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol, repetition and boilerplate counts and filter result."""
    return apply_quality_rules(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_lines_removed"),
        "n_chars_removed",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of matching documents."""
    return jaccard_classes(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "class_id",
        "n_links",
        col("class_id").eqNullSafe(col("doc_id")).alias("kept"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of unobfuscated PII by kind, and all spans, obfuscated or not."""
    spans = col("pii_spans")
    unobfuscated = F.filter(spans, lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(unobfuscated, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(span_col: Column) -> Column:
        labels = transform(
            span_col, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        sha2(format_spans(unobfuscated), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the packed sequence, offset and token checksum of each document chunk."""
    vocab_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    docs_df = read_corpus(spark, data_dir, "documents")
    return pack_documents(docs_df, vocab_path, capacity).drop("ids")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    ranks = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    encoded_df = encode_texts(read_corpus(spark, data_dir, "documents"), ranks)
    token_ids = col("token_ids")
    return decode_ids(encoded_df, ranks).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("ARRAY<STRING>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "content_path",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether it is in the held-out fold."""
    model = trained_quality_model(spark, data_dir)
    return score_quality(read_corpus(spark, data_dir, "documents"), model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's full-text licence match and all its line or paragraph matches."""
    return scan_licences(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "licence",
        F.size("licences").cast("long").alias("n_licences"),
        array_join("licences", ",").alias("licences"),
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's size, checksum, shard and slot after a deterministic shuffle."""
    content = coalesce("text", lit("")).cast("binary")
    size = (length(content).cast("long") + 8).alias("size")
    checksum = crc32(content).alias("text_crc32")
    # Use a short tiebreaker for duplicate ids to keep full texts out of the range sort's sample.
    docs_df = read_corpus(spark, data_dir, "documents").withColumn(
        "tie", struct(size, checksum)
    )
    return assign_shards(docs_df, n_shards, order=("doc_id", "tie")).select(
        "doc_id",
        size,
        checksum,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each vector's near-duplicate count, connected component and whether it is kept."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return embedding_components(embeddings_df, threshold).select(
        "vec_id", "n_links", "component_id", "kept"
    )


def trained_quality_model(spark: SparkSession, data_dir: str) -> AttentionModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    train_labels_df = read_corpus(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_corpus(spark, data_dir, "documents"), train_labels_df)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)
