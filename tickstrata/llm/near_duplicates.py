"""Jaccard similarity self-join on word shingles and near-duplicate removal.

1. Exact duplicates are aggregated into one weighted node before any shuffle.
2. Chosen Path search groups potentially similar nodes into candidate clusters.
3. Texts are fetched for candidate nodes only, and each cluster is verified exactly, tile by tile.
   In a cluster too large for one tile, texts close enough to the cluster's consensus are
   guaranteed to match each other, so their links are counted without pairwise comparison.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tickstrata.llm.batches import binary_array, apply_in_slices, iter_slices
from tickstrata.llm.chosen_path import SearchConfig, find_candidate_edges
from tickstrata.llm.columns import attach, digest, deduplicate_by_key, sanitise_text
from tickstrata.llm.links import assign_components, count_clique_links, tally_in_tiles
from tickstrata.llm.shingles import SKETCH_SIZE, Shingling
from tickstrata.operators.components import connected_components
from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.scratch import materialize

BLOCK_TEXTS = 1024
BLOCK_BYTES = 2 * 2**20


def jaccard_classes(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    search: SearchConfig = SearchConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster documents by Jaccard similarity, adding ``n_links`` and ``class_id`` columns.

    ``n_links`` is the number of other rows with similarity at or above the threshold.
    ``class_id`` is the minimum id in the row's connected component, including its own.

    Every link is verified against the full texts. Null or blank texts match nothing. Repeated
    rows count as duplicates, but sharing an id alone does not link rows. ``class_id`` is null only
    if every id in the component is null.
    """
    classes_df = _cluster_texts(
        docs, shingling, search, block_texts, id_column, text_column
    )
    text_hash = digest(sanitise_text(text_column))
    joined_df = attach(docs, text_hash, classes_df.select("key", "class_id", "n_links"))
    return joined_df.withColumns(
        {"class_id": coalesce("class_id", id_column), "n_links": zeroifnull("n_links")}
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingling: Shingling = Shingling(),
    search: SearchConfig = SearchConfig(),
    *,
    block_texts: int = BLOCK_TEXTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``jaccard_classes`` class, choosing the minimum id.

    Rows with null or blank text belong to no class and are retained. Rows with the same id and
    text are deduplicated.
    """
    text = sanitise_text(text_column)
    key = _row_key(col(id_column), digest(text))
    classes_df = _cluster_texts(
        docs, shingling, search, block_texts, id_column, text_column
    )
    canonical_df = classes_df.filter("leads").select(
        _row_key(col("least_id"), col("key")).alias("key")
    )
    blank_df = docs.filter(~_has_words(text)).select(key.alias("key")).distinct()
    return deduplicate_by_key(docs, key, canonical_df.unionByName(blank_df))


def _cluster_texts(
    docs: DataFrame,
    shingling: Shingling,
    search: SearchConfig,
    block_texts: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * SKETCH_SIZE
        return binary_array(shingling.sketches(texts, search.seed), offsets)

    text = col("payload")
    texts_df = docs.select(
        col(id_column).alias("id"), sanitise_text(text_column).alias("payload")
    )
    texts_df = texts_df.filter(_has_words(text))
    nodes_df = materialize(
        texts_df.withColumns(
            {
                "key": digest(text),
                "sketch": apply_in_slices(compute_sketches, "BINARY", text),
            }
        )
        .groupBy("key", "sketch")
        .agg(F.min("id").alias("least_id"), count("*").alias("weight"))
        .withColumn("node", monotonically_increasing_id())
    )
    edges_df = find_candidate_edges(
        nodes_df.select("node", "sketch"), shingling.threshold, search
    )
    candidate_keys_df = nodes_df.join(
        connected_components(edges_df, "node", "leader"), "node"
    ).select(
        _row_key(col("least_id"), col("key")).alias("key"),
        col("root").alias("group"),
        "node",
        "weight",
    )
    load = greatest(
        lit(1 / block_texts), least(octet_length(text) / BLOCK_BYTES, lit(1))
    )
    candidate_texts_df = deduplicate_by_key(
        texts_df, _row_key(col("id"), digest(text)), candidate_keys_df
    )
    candidates_df = materialize(
        candidate_texts_df.select("group", "node", "weight", text, load.alias("load"))
    )
    return assign_components(
        nodes_df.drop("sketch"), _count_exact_links(candidates_df, shingling)
    )


def _count_exact_links(candidates_df: DataFrame, shingling: Shingling) -> DataFrame:
    core_df = materialize(_find_cluster_cores(candidates_df, shingling))
    members_df = (
        candidates_df.select("group", "node", "load")
        .join(core_df.select("node", lit(True).alias("guest")), "node", "left")
        .fillna({"guest": False})
    )
    link_counts_df = tally_in_tiles(
        members_df, candidates_df, lambda _, *tile: [shingling.linked_pairs(*tile)]
    )
    return link_counts_df.unionByName(count_clique_links(core_df))


def _find_cluster_cores(candidates_df: DataFrame, shingling: Shingling) -> DataFrame:
    """Return the members of each large cluster that are guaranteed to form a clique.

    The consensus is computed from one block of the cluster. The guarantee holds for any shingle
    set, so the choice of block affects only performance, never the result.
    """

    def compute_consensus(block: pa.Table) -> pa.Table:
        shingles = shingling.consensus(block["payload"].combine_chunks())
        return pa.table(
            {"group": block["group"][:1], "consensus": [shingles.tobytes()]}
        )

    @arrow_udf("BOOLEAN")
    def is_near_consensus(texts: pa.Array, consensuses: pa.Array) -> pa.Array:
        shingle_sets = (
            np.frombuffer(value.as_buffer(), np.uint64) for value in consensuses
        )
        mask = []
        for batch in iter_slices(texts):
            mask += shingling.near_consensus(
                batch, [next(shingle_sets) for _ in range(len(batch))]
            )
        return pa.array(mask, pa.bool_())

    sizes_df = candidates_df.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    large_clusters_df = candidates_df.join(
        materialize(sizes_df.filter(col("blocks") > 1)), "group"
    )
    consensus_df = materialize(
        large_clusters_df.filter(pmod(xxhash64("node"), "blocks") == 0)
        .groupBy("group")
        .applyInArrow(compute_consensus, "group BIGINT, consensus BINARY")
    )
    core_df = candidates_df.join(consensus_df, "group").filter(
        is_near_consensus("payload", "consensus")
    )
    return core_df.select("group", "node", "weight")


def _row_key(row_id: Column, content: Column) -> Column:
    return struct(row_id.alias("id"), content.alias("content"))


def _has_words(text: Column) -> Column:
    return text.rlike(r"\S")
