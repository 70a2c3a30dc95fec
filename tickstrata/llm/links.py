"""Shared similarity join helpers for counting links and assigning connected components.

A *node* is a distinct text or vector, and its *weight* is the number of rows with that value. A
group of n near duplicates has about n * n / 2 links (matching pairs), so links are aggregated in
the task that finds them. For each node, a task emits the number of linked rows and a ``leader``, a
representative node that it is connected to. The partial counts sum to the total link counts, and
the node-to-leader edges give the same connected components as the full set of links.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickstrata.llm.batches import rebatch_by_group
from tickstrata.operators.components import connected_components
from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.scratch import materialize

TILE_KEY = ("group", "low", "high")

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]
TileComparison = Callable[[int, pa.Array, int, int], Pairs]


def union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into a union-find array that maps each index to its component's minimum."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents[:] = grandparents


def count_clique_links(members: DataFrame) -> DataFrame:
    """Count links per node in groups known to be cliques, without enumerating pairs.

    ``members`` has the columns ``group``, ``node`` and ``weight``.
    """
    aggregates = F.sum("weight").alias("all"), F.min("node").alias("leader")
    return join_lookup(
        members, members.groupBy("group").agg(*aggregates), "group", "inner"
    ).select("node", (col("all") - col("weight")).alias("n_links"), "leader")


def tally_in_tiles(
    members: DataFrame,
    nodes: DataFrame,
    compare: TileComparison,
    two_sided: Column | bool = False,
) -> DataFrame:
    """Count links within each group, using tiles of bounded size regardless of group size.

    ``members`` has ``group``, ``node``, ``guest`` and ``load``, the fraction of a block that the
    node fills. ``nodes`` has ``node``, ``weight`` and ``payload``. Each group is hash-partitioned
    into blocks, and a tile consists of one or two blocks, so every pair falls in exactly one tile.

    Probe rows (``guest`` is true) are compared with the remaining build rows, but not with each
    other. In groups where ``two_sided`` is true, build rows are not compared with each other either.

    ``compare(group, payloads, left_end, right_start)`` yields a tile's matching pairs as two
    arrays of row indices, each pair once, with ``left < left_end`` and ``right >= right_start``.
    """
    is_probe = col("guest")
    build_blocks = col("host_blocks")
    probe_blocks = col("guest_blocks")
    block_counts = members.groupBy("group").agg(
        ceil(F.sum(when(~is_probe, col("load")).otherwise(0))).alias("host_blocks"),
        ceil(F.sum(when(is_probe, col("load")).otherwise(0))).alias("guest_blocks"),
    )
    node_hash = xxhash64("node")
    members_with_counts = join_lookup(
        members, block_counts.filter(build_blocks > 0), "group", "inner"
    )
    block_assignments = members_with_counts.filter(
        ~lit(two_sided) | (probe_blocks > 0)
    ).select(
        "group",
        "node",
        when(is_probe, build_blocks + pmod(node_hash, probe_blocks))
        .otherwise(pmod(node_hash, build_blocks))
        .alias("block"),
        when(~is_probe & two_sided, build_blocks).otherwise(0).alias("first_partner"),
        (when(is_probe, build_blocks).otherwise(build_blocks + probe_blocks) - 1).alias(
            "last_partner"
        ),
    )
    tiles = (
        block_assignments.join(nodes.select("node", "weight", "payload"), "node")
        .withColumn("partner", explode(sequence("first_partner", "last_partner")))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*TILE_KEY, "block", "node", "weight", "payload")
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, TILE_KEY):
            yield _count_tile_links(batch, bounds, compare)

    sorted_tiles = tiles.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, "block", "node"
    )
    return sorted_tiles.mapInArrow(
        count_links, "node BIGINT, n_links BIGINT, leader BIGINT"
    )


def assign_components(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``class_id``, ``n_links`` and ``leads`` to nodes that have ``weight`` and ``least_id``.

    ``class_id`` is the minimum id in the connected component. ``leads`` marks the node with that
    id, with ties broken by the smallest ``key``. ``n_links`` includes a row's exact duplicates.
    """
    link_counts = materialize(link_counts)
    totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    roots = connected_components(link_counts, "node", "leader")
    sort_key = struct(col("least_id").isNull(), "least_id", "key")
    representatives = (
        roots.join(nodes, "node").groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    linked_nodes = join_lookup(roots, representatives, "root", "inner").join(
        totals, "node"
    )
    return nodes.join(linked_nodes, "node", "left").select(
        *nodes.columns,
        coalesce("first.least_id", "least_id").alias("class_id"),
        (coalesce("n_links", lit(0)) + col("weight") - 1).alias("n_links"),
        coalesce(col("first.key") == col("key"), lit(True)).alias("leads"),
    )


def _count_tile_links(
    batch: pa.RecordBatch, bounds: np.ndarray, compare: TileComparison
) -> pa.RecordBatch:
    group, low, high, block, node, weight = (
        batch[name].to_numpy() for name in (*TILE_KEY, "block", "node", "weight")
    )
    n_links = np.zeros(len(batch), np.int64)
    leader = node.copy()
    for start, end in pairwise(bounds):
        tile = slice(start, end)
        left_end = np.searchsorted(block[tile], low[start], "right")
        right_start = np.searchsorted(block[tile], high[start], "left")
        parents = np.arange(end - start)
        for left, right in compare(
            group[start], batch["payload"][tile], left_end, right_start
        ):
            np.add.at(n_links[tile], left, weight[tile][right])
            np.add.at(n_links[tile], right, weight[tile][left])
            union_components(parents, left, right)
        leader[tile] = node[tile][parents]
    return pa.record_batch({"node": node, "n_links": n_links, "leader": leader}).filter(
        n_links > 0
    )
