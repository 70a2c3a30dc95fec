"""Chosen Path set similarity join: recursively partition sets on sampled tokens.

Implements Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). As in
the paper, each set is first embedded as a fixed-size sketch of its tokens. A bucket samples
1 / threshold sketch positions on average and, for each position, assigns its members to child
buckets by their token at that position. A pair at the threshold therefore shares one bucket in
expectation at every depth, while less similar pairs are quickly separated.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod, xxhash64

from tickstrata.llm.batches import (
    splitmix64,
    raw_bytes,
    run_bounds,
    expand_runs,
    rebatch_by_group,
)
from tickstrata.llm.links import union_components
from tickstrata.llm.shingles import SKETCH_SIZE
from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.scratch import materialize

LEVELS_PER_SHUFFLE = 3
RECALL_IN_TASK = 0.9
DENSITY_SAMPLE_SIZE = 256


@dataclass(frozen=True)
class SearchConfig:
    """Target recall and bucket size limits for the similarity search.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more
    similar pairs. Buckets of up to ``small_bucket`` sets are compared pairwise. Those of up to
    ``task_bucket`` are split further within a task, and larger ones are split by a shuffle.
    """

    recall: float = 0.9999
    small_bucket: int = 64
    task_bucket: int = 20_000
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.recall < 1 or not 1 <= self.small_bucket <= self.task_bucket:
            raise ValueError(
                "Recall must lie in (0, 1), and a small bucket must fit into a task."
            )


class PathTree:
    """Random bucket tree, with its collision probabilities and per-task traversal logic."""

    def __init__(self, threshold: float, search: SearchConfig):
        self.threshold, self.search = threshold, search
        self.agreement_odds = np.array(
            [
                math.comb(SKETCH_SIZE, n)
                * threshold**n
                * (1 - threshold) ** (SKETCH_SIZE - n)
                for n in range(SKETCH_SIZE + 1)
            ]
        )
        # Sketch filtering may use up to a quarter of the false negative budget.
        miss_probs = np.cumsum(self.agreement_odds)
        self.least_agreement = int(np.searchsorted(miss_probs, (1 - search.recall) / 4))

    def survival(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two sketches share a bucket at ``depth``.

        ``similarity`` is the fraction of sketch positions that match.
        """
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(depth):
            miss_prob = 1 - similarity * survival_prob
            survival_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return survival_prob

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed for the target recall if shuffles split to ``depth``."""
        match_counts = np.arange(self.least_agreement, SKETCH_SIZE + 1)
        miss_probs = 1 - RECALL_IN_TASK * self.survival(
            match_counts / SKETCH_SIZE, depth
        )
        match_probs = self.agreement_odds[match_counts]
        return next(
            n_runs
            for n_runs in count(1)
            if match_probs @ (1 - miss_probs**n_runs) >= self.search.recall
        )

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each node's buckets ``LEVELS_PER_SHUFFLE`` levels below those in its ``paths``."""
        for batch in batches:
            sketches = _sketches_to_matrix(batch["sketch"])
            path_lists = batch["paths"]
            paths = path_lists.flatten().to_numpy().view(np.uint64)
            rows, _ = expand_runs(path_lists.value_lengths().to_numpy())
            for _ in range(LEVELS_PER_SHUFFLE):
                paths, rows = self._split(paths, rows, sketches)
            yield pa.record_batch(
                {"path": paths.view(np.int64), "node": batch["node"].take(rows)}
            )

    def explore(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split complete buckets to their leaves and link each node to its component's leader."""
        for batch, _ in rebatch_by_group(batches, ["path"]):
            sketches = _sketches_to_matrix(batch["sketch"])
            nodes = batch["node"].to_numpy()
            leaders = np.arange(len(batch))
            rows = np.arange(len(batch))
            paths = batch["path"].to_numpy().view(np.uint64)
            paths, rows = self._settle(paths, rows, sketches, leaders)
            for start, end in pairwise(run_bounds(paths)):
                self._walk(paths[start:end], rows[start:end], sketches, leaders)
            edges = pa.record_batch({"node": nodes, "leader": nodes[leaders]})
            yield edges.filter(nodes != nodes[leaders])

    def judge_density(self, sample: pa.Table) -> pa.Table:
        """Estimate whether a bucket is dense from a random sample of its members."""
        sketches = _sketches_to_matrix(sample["sketch"].combine_chunks())
        n_matches = (sketches[1:] == sketches[:-1]).sum()
        is_dense = n_matches >= self.least_agreement * (len(sketches) - 1)
        return pa.table({"path": sample["path"][:1], "dense": [bool(is_dense)]})

    def _walk(
        self, root_paths: np.ndarray, members: np.ndarray, sketches, leaders
    ) -> None:
        """Split one bucket to its leaves, repeating until the estimated in-task recall is met."""
        miss_prob = 1.0
        while miss_prob > 1 - RECALL_IN_TASK:
            root_paths = splitmix64(~root_paths)
            paths, rows, depth = root_paths, members, 0
            while len(rows):
                paths, rows = self._settle(
                    *self._split(paths, rows, sketches), sketches, leaders
                )
                depth += 1
            miss_prob *= 1 - self.survival(self.threshold, depth)

    def _split(self, paths: np.ndarray, rows: np.ndarray, sketches: np.ndarray):
        path_hashes = splitmix64(paths)
        parents, branches = expand_runs(
            (1 / self.threshold + (path_hashes >> 11) / 2**53).astype(np.int64)
        )
        branch_hashes = splitmix64(path_hashes[parents] + branches.astype(np.uint64))
        rows = rows[parents]
        return (
            splitmix64(branch_hashes ^ sketches[rows, branch_hashes % SKETCH_SIZE]),
            rows,
        )

    def _settle(self, paths: np.ndarray, rows: np.ndarray, sketches, leaders):
        """Link candidates in small and dense buckets, and return the members of the other buckets.

        A bucket is dense if its average pair is a candidate. Splitting would not shrink it, so all
        of its members are merged into one component.
        """
        order = np.argsort(paths, kind="stable")
        paths, rows = paths[order], rows[order]
        sizes = np.diff(run_bounds(paths))
        buckets, positions = expand_runs(sizes)
        is_small = sizes[buckets] <= self.search.small_bucket

        def count_matches(members: np.ndarray, lag: int) -> np.ndarray:
            return (sketches[rows[members]] == sketches[rows[members - lag]]).sum(
                axis=1
            )

        members = np.flatnonzero(is_small)
        for lag in range(1, positions[is_small].max(initial=0) + 1):
            members = members[positions[members] >= lag]
            unlinked = members[leaders[rows[members]] != leaders[rows[members - lag]]]
            candidates = unlinked[count_matches(unlinked, lag) >= self.least_agreement]
            union_components(leaders, rows[candidates], rows[candidates - lag])

        members = np.flatnonzero(~is_small & (positions > 0))
        match_counts = np.bincount(
            buckets[members], count_matches(members, 1), len(sizes)
        )
        is_dense = (
            ~is_small & (match_counts >= self.least_agreement * (sizes - 1))[buckets]
        )
        members = np.flatnonzero(is_dense)
        union_components(leaders, rows[members], rows[members - positions[members]])
        return paths[~is_small & ~is_dense], rows[~is_small & ~is_dense]


def find_candidate_edges(
    sketches: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    """Return edges from ``node`` to ``leader`` connecting the pairs that may meet the threshold.

    ``sketches`` must have ``node`` and ``sketch`` columns. Runs repeat until the target recall is
    met for the depth actually reached. Runs known to be required are batched to share shuffles.
    """
    tree = PathTree(threshold, search)
    edge_dfs, n_runs, max_depth = [], 0, LEVELS_PER_SHUFFLE
    while n_runs < (required_runs := tree.runs_needed(max_depth)):
        roots = [
            xxhash64(lit(search.seed), lit(run)) for run in range(n_runs, required_runs)
        ]
        pending, n_runs = sketches.withColumn("paths", array(*roots)), required_runs
        for depth in count(LEVELS_PER_SHUFFLE, LEVELS_PER_SHUFFLE):
            round_edges, pending = _run_shuffle_round(pending, sketches, tree)
            edge_dfs.append(round_edges)
            if pending is None:
                max_depth = max(max_depth, depth)
                break
    return reduce(DataFrame.unionByName, edge_dfs)


def _run_shuffle_round(
    pending: DataFrame, sketches: DataFrame, tree: PathTree
) -> tuple[DataFrame, DataFrame | None]:
    """Descend ``LEVELS_PER_SHUFFLE`` levels and return the edges found and any rows left to split.

    Most buckets are singletons, so they are counted and filtered out before shuffling sketches.
    """
    members = pending.mapInArrow(tree.descend, "path BIGINT, node BIGINT")
    sizes = members.groupBy("path").agg(F.count("*").alias("size"))
    colliding_members = materialize(
        join_lookup(members, sizes.filter(col("size") > 1), "path", "inner")
    )
    fits_in_task = col("size") <= tree.search.task_bucket
    edges = (
        colliding_members.filter(fits_in_task)
        .join(sketches, "node")
        .select("path", "node", "sketch")
        .repartition("path")
        .sortWithinPartitions("path", "node")
        .mapInArrow(tree.explore, "node BIGINT, leader BIGINT")
    )
    oversized_df = colliding_members.filter(~fits_in_task)
    if oversized_df.isEmpty():
        return edges, None

    sample_df = oversized_df.filter(
        pmod(xxhash64("path", "node"), "size") < DENSITY_SAMPLE_SIZE
    )
    density_df = materialize(
        sample_df.join(sketches, "node")
        .groupBy("path")
        .applyInArrow(
            lambda sample: tree.judge_density(sample), "path BIGINT, dense BOOLEAN"
        )
        .join(oversized_df.groupBy("path").agg(F.min("node").alias("leader")), "path")
    )
    classified_df = oversized_df.join(density_df, "path")
    sparse_df = classified_df.filter(~col("dense")).select(
        "node", array("path").alias("paths")
    )
    edges = edges.unionByName(classified_df.filter("dense").select("node", "leader"))
    if density_df.filter(~col("dense")).isEmpty():
        return edges, None
    return edges, sparse_df.join(sketches, "node")


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return raw_bytes(sketches)[0].view(np.uint16).reshape(-1, SKETCH_SIZE)
