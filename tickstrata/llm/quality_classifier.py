"""Train a document quality classifier and score a corpus using passage-level features.

Spark draws a bounded sample of labelled documents and extracts the passage features on which a
small model is fitted. Scoring reads every passage of every document and requires no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    greatest,
    lit,
    regexp_count,
    xxhash64,
)

from tickstrata.llm.attention import AttentionModel
from tickstrata.llm.batches import binary_array, apply_in_slices, raw_bytes
from tickstrata.llm.columns import sanitise_text, with_struct_fields
from tickstrata.llm.passages import (
    N_FEATURES,
    PASSAGE_WORDS,
    Bags,
    extract_passage_features,
)
from tickstrata.sinks.scratch import materialize

MAX_DOCUMENTS = 6000
MAX_PASSAGES = 60_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = MAX_DOCUMENTS,
    max_passages: int = MAX_PASSAGES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AttentionModel:
    """Fit the quality model on a random sample of untruncated, labelled documents.

    The sample has at most ``max_documents`` documents and ``max_passages`` passages in total. Ids
    only determine the sample; features come from the text alone.

    Labels that are null, are not 0 or 1, or have no matching document are ignored. For duplicate
    ids, labels are averaged and the lexicographically smallest text is used.
    """
    label = col(label_column).cast("double")
    targets_df = (
        labels.filter(label.isin(0, 1))
        .groupBy(col(id_column).alias("id"))
        .agg(avg(label).alias("target"))
    )
    texts_df = docs.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    sampled_targets_df = (
        targets_df.join(texts_df.select("id").distinct(), "id")
        .withColumn("draw", xxhash64("id", lit(seed)))
        .orderBy("draw")
        .limit(max_documents)
    )
    n_passages = ceil(regexp_count("text", lit(r"\S+")) / PASSAGE_WORDS)
    sample_df = materialize(
        texts_df.join(broadcast(sampled_targets_df), "id")
        .groupBy("draw", "target")
        .agg(F.min("text").alias("text"))
        .withColumn("n_passages", greatest(n_passages, lit(1)))
    )
    features = apply_in_slices(_extract_packed_features, "BINARY", col("text")).alias(
        "features"
    )
    training_df = _limit_to_passage_budget(sample_df, max_passages).select(
        "draw", "target", features
    )
    examples = training_df.toArrow().sort_by("draw")
    data, bounds = raw_bytes(examples["features"].combine_chunks())
    bags = Bags(
        data.view(np.float32).reshape(-1, N_FEATURES), bounds // (4 * N_FEATURES)
    )
    return AttentionModel.fit(bags, examples["target"].to_numpy(), seed)


def score_quality(
    docs: DataFrame, model: AttentionModel, *, text_column: str = "text"
) -> DataFrame:
    """Add the ``score``, ``predicted`` and ``attention`` columns.

    ``score`` is the probability of label 1, and ``predicted`` is 1 when it is at least 0.5.
    ``attention`` holds the passage weights in text order, showing which passages drove the score.

    A null or empty text is scored as one empty passage, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        bags = extract_passage_features(texts)
        result = model.forward(bags)
        # Round off floating-point noise: the low bits of a matrix product vary with the batch.
        scores = result.scores.round(9)
        weights = pa.ListArray.from_arrays(
            bags.bounds, result.attention.astype(np.float32)
        )
        columns = [
            pa.array(scores),
            pa.array((scores >= 0.5).astype(np.int32)),
            weights,
        ]
        return pa.StructArray.from_arrays(columns, ["score", "predicted", "attention"])

    schema = "score DOUBLE, predicted INT, attention ARRAY<FLOAT>"
    return with_struct_fields(
        docs, apply_in_slices(score_batch, schema, sanitise_text(text_column))
    )


def _limit_to_passage_budget(sample_df: DataFrame, max_passages: int) -> DataFrame:
    """Greedily select documents in sample order, skipping any that exceed the remaining budget."""
    selected_keys, remaining = [], max_passages
    for sample_key, n_passages in sorted(
        sample_df.select("draw", "n_passages").collect()
    ):
        if n_passages <= remaining:
            selected_keys.append(sample_key)
            remaining -= n_passages
    selected_df = sample_df.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    return sample_df.join(broadcast(selected_df), "draw")


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features, bounds = extract_passage_features(texts)
    return binary_array(features, bounds * N_FEATURES)
