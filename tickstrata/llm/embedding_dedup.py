"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces.

Unit vectors with a cosine similarity of at least t lie within a squared distance of 2 - 2t. The
vectors are rotated, their dimensions are split into blocks, and each block gets a proportional
share of that distance budget: a matching pair cannot exceed its share in every block. Each
low-dimensional block is therefore range-joined on a grid, and candidates from any block are
verified on the full vectors. The rotation spreads differences evenly over the blocks, which keeps
all of them selective.

A grid cannot partition a large set of near-identical vectors. However, vectors within half the
threshold angle of a common centre all match each other, so the links in such a *dense cluster* are
counted without pairwise comparison. Each dense cluster is range-joined only with the non-members
close enough to its centre to possibly match a member.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    zeroifnull,
)

from tickstrata.llm.batches import splitmix64
from tickstrata.llm.columns import attach, digest
from tickstrata.llm.links import (
    Pairs,
    assign_components,
    count_clique_links,
    tally_in_tiles,
)
from tickstrata.sinks.scratch import materialize

GRID_SAMPLE_SIZE = 2000
# Minimum number of matching sample vectors in a dense cluster. This bounds the cluster count.
DENSE_CLUSTER_MIN_SAMPLES = 8
BATCH_ROWS = 256
BATCH_VALUES = 2**18
# Each filter is slightly looser than the next, so rounding errors cannot drop a matching pair.
BUDGET_TOLERANCE = 1e-9
SEARCH_TOLERANCE = 1e-5
# The low bits of a group id encode the block; the rest encode the cell and dense cluster.
BLOCK_BITS = 20


class Grid(NamedTuple):
    """Split points per rotated axis and dense cluster centres, for vectors of one dimension."""

    cuts: list[np.ndarray]
    centres: np.ndarray


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    *,
    block_dims: int = 8,
    cell_rows: int = 8192,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group vectors into connected components by cosine similarity.

    Adds ``n_links``, the number of other rows with a similarity of at least ``threshold``;
    ``component_id``, the minimum id in the row's component, including its own; and ``kept``,
    whether the row's id equals the component id.

    There are no false negatives, and the threshold is inclusive. A vector that is null, empty or
    zero, or has a null or non-finite element, matches nothing. Vectors of different dimensions
    never match. Duplicate rows match each other and get the same result. A null id is used as the
    component id only if the component has no non-null id.

    Identical vectors are deduplicated before the join. The grid targets ``cell_rows`` vectors per
    cell, and larger cells are compared in tiles of that size. The result does not depend on
    ``cell_rows``, ``block_dims`` or ``seed``.
    """
    vector = col(vector_column)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    key = digest(vector.cast("string"))
    nodes = materialize(
        vectors.filter(is_valid)
        .select(key.alias("key"), col(id_column).alias("id"), vector.alias("payload"))
        .groupBy("key")
        .agg(
            F.min("id").alias("least_id"),
            count("*").alias("weight"),
            first("payload").alias("payload"),
        )
        .withColumns({"node": monotonically_increasing_id(), "dims": size("payload")})
    )
    subspaces = Subspaces(threshold, block_dims, seed)
    grids = _fit_grids(nodes, Subspaces(threshold, block_dims, seed), cell_rows)
    members = materialize(
        nodes.select("node", "dims", "payload").mapInArrow(
            lambda batches: subspaces.place(batches, grids),
            "group BIGINT, node BIGINT, guest BOOLEAN, crowd BIGINT",
        )
    )
    # Probe rows (``guest``) outnumber a cell's own vectors, and cells are only roughly balanced.
    load = when(col("guest"), 1 / (4 * cell_rows)).otherwise(1 / (2 * cell_rows))
    tile_link_counts = tally_in_tiles(
        members.withColumn("load", load),
        nodes,
        subspaces.linked_pairs,
        col("crowd") > 0,
    )
    link_counts = tile_link_counts.unionByName(
        count_clique_links(_get_dense_cluster_members(members, nodes))
    )
    components = assign_components(nodes.drop("payload"), link_counts)
    component_lookup = components.select(
        "key", "n_links", col("class_id").alias("component_id")
    )
    component_id = coalesce("component_id", id_column)
    return attach(vectors, key, component_lookup).withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col(id_column)),
        }
    )


class Subspaces:
    """Splits rotated vectors into blocks, assigns them to grid cells and joins within each cell."""

    def __init__(self, threshold: float, block_dims: int, seed: int):
        self.threshold = threshold
        self.block_dims = block_dims
        self.seed = seed
        self._rotations: dict[int, np.ndarray] = {}

    def blocks(self, dims: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the block boundaries and each block's squared distance budget."""
        n_blocks = math.ceil(dims / self.block_dims)
        bounds = np.arange(n_blocks + 1) * dims // n_blocks
        return (
            bounds,
            (2 - 2 * self.threshold) * np.diff(bounds) / dims + BUDGET_TOLERANCE,
        )

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors to unit length and apply the seeded random rotation."""
        dims = vectors.shape[1]
        if dims not in self._rotations:
            gaussian_matrix = np.random.default_rng(self.seed).normal(size=(dims, dims))
            self._rotations[dims] = np.linalg.qr(gaussian_matrix).Q
        return (
            vectors
            @ self._rotations[dims]
            / np.linalg.norm(vectors, axis=1, keepdims=True)
        )

    def grid(self, sample: np.ndarray, n_cells: float) -> Grid:
        """Find dense clusters and fit a grid of about ``n_cells`` balanced cells per block."""
        centres, unclustered = _find_dense_clusters(
            self.rotated(sample), self.threshold
        )
        # Treat each dense cluster as a single point so that it does not skew the quantiles.
        points = np.vstack([centres, unclustered])
        cuts = []
        for start, end in pairwise(self.blocks(sample.shape[1])[0]):
            bins_per_axis = np.ones(end - start, np.int64)
            while bins_per_axis.prod() < n_cells:
                bins_per_axis[bins_per_axis.argmin()] += 1
            for axis, n_bins in enumerate(bins_per_axis, start):
                cuts.append(
                    np.unique(
                        np.quantile(points[:, axis], np.arange(1, n_bins) / n_bins)
                    )
                )
        return Grid(cuts, centres)

    def place(
        self, batches: Iterator[pa.RecordBatch], grids: dict[int, Grid]
    ) -> Iterator[pa.RecordBatch]:
        """Assign vectors to grid cells in every block. Each dense cluster has separate cells.

        Unclustered vectors share cluster id 0 (the ``crowd`` column). Each is assigned to its home
        cell and replicated as a probe row (``guest``) to every later cell within range. A cluster
        member is assigned only to its home cell in that cluster, where non-members probe it.
        """
        for batch in _split_batches_by_dimension(batches):
            points = self.rotated(_to_scaled_matrix(batch["payload"]))
            dims = points.shape[1]
            cuts, centres = grids.get(dims) or Grid(
                [np.empty(0)] * dims, np.empty((0, dims))
            )
            home_clusters, cluster_mask = self._crowds_entered(points, centres)
            bounds, budgets = self.blocks(dims)
            for block, (start, end) in enumerate(pairwise(bounds)):
                sq_radius = budgets[block] + SEARCH_TOLERANCE
                point_idx, cells, home_cells = _find_cells_in_radius(
                    points[:, start:end], cuts[start:end], sq_radius
                )
                entry_idx, cluster_ids = np.nonzero(cluster_mask[point_idx])
                point_idx = point_idx[entry_idx]
                cells = cells[entry_idx]
                is_non_member = cluster_ids != home_clusters[point_idx]
                cell_offsets = cells - home_cells[point_idx]
                is_probe = is_non_member | ((cluster_ids == 0) & (cell_offsets > 0))
                cell_keys = (cells * cluster_mask.shape[1] + cluster_ids).astype(
                    np.uint64
                )
                group_keys = splitmix64(np.array([dims], np.uint64)) + cell_keys
                assignments = {
                    "group": ((group_keys << BLOCK_BITS) | block).view(np.int64),
                    "node": batch["node"].take(point_idx),
                    "guest": is_probe,
                    "crowd": cluster_ids,
                }
                yield pa.record_batch(assignments).filter(
                    is_probe | (cell_offsets == 0)
                )

    def linked_pairs(
        self, group: int, tile: pa.Array, left_end: int, right_start: int
    ) -> Pairs:
        """Range-join a tile in its block, and verify the candidates in double precision.

        A pair found in several blocks is emitted only by the first, so no shuffle is needed to
        deduplicate candidates across blocks.
        """
        vectors = _to_scaled_matrix(tile)
        block = group % 2**BLOCK_BITS
        points = self.rotated(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        bounds, budgets = self.blocks(vectors.shape[1])
        points_f32 = points.astype(np.float32)
        block_points = points_f32[:, bounds[block] : bounds[block + 1]].copy()
        min_cosine = self.threshold - vectors.shape[1] * SEARCH_TOLERANCE
        batch_size = max(BATCH_VALUES // vectors.shape[1], 1)
        for left_indices, right_indices in _find_pairs_in_radius(
            block_points, left_end, right_start, budgets[block] + SEARCH_TOLERANCE
        ):
            for start in range(0, len(left_indices), batch_size):
                left = left_indices[start : start + batch_size]
                right = right_indices[start : start + batch_size]
                is_candidate = (
                    np.einsum("ij,ij->i", points_f32[left], points_f32[right])
                    >= min_cosine
                )
                if not is_candidate.any():
                    continue
                left = left[is_candidate]
                right = right[is_candidate]
                dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
                is_match = dot_products / (norms[left] * norms[right]) >= self.threshold
                left, right = left[is_match], right[is_match]
                sq_dists = np.add.reduceat(
                    (points[left] - points[right]) ** 2, bounds[:-1], axis=1
                )
                is_first_block = (sq_dists <= budgets).argmax(axis=1) == block
                yield left[is_first_block], right[is_first_block]

    def _crowds_entered(self, points: np.ndarray, centres: np.ndarray):
        """Return each point's dense cluster id and a mask of the clusters it is routed to.

        Ids start at 1, with 0 for unclustered points. When two clusters are within range, the one
        with the lower id probes the other.
        """
        angle = math.acos(np.clip(self.threshold, -1, 1))
        cosines = points @ centres.T
        cluster_ids = np.arange(1, len(centres) + 1)
        is_inside = cosines >= math.cos(angle / 2) + SEARCH_TOLERANCE
        is_near = cosines >= math.cos(min(1.5 * angle, math.pi)) - SEARCH_TOLERANCE
        labels = (is_inside * cluster_ids).max(axis=1, initial=0, keepdims=True)
        return labels[:, 0], np.hstack([labels == 0, is_near & (labels <= cluster_ids)])


def _find_dense_clusters(
    points: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sample's dense cluster centres (largest cluster last) and its unclustered points."""
    adjacency = points @ points.T >= threshold
    unassigned = np.ones(len(points), bool)
    centres = []
    n_links = adjacency.sum(axis=1)
    while n_links.max(initial=0) >= DENSE_CLUSTER_MIN_SAMPLES:
        in_cluster = adjacency[n_links.argmax()] & unassigned
        vector_sum = points[in_cluster].sum(axis=0)
        centres.insert(0, vector_sum / (np.linalg.norm(vector_sum) or 1))
        unassigned &= ~in_cluster
        n_links = (n_links - adjacency[:, in_cluster].sum(axis=1)) * unassigned
    return np.reshape(centres, (-1, points.shape[1])), points[unassigned]


def _get_dense_cluster_members(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per dense cluster member, using its assignment in the first block."""
    in_first_block = pmod("group", lit(2**BLOCK_BITS)) == 0
    cluster_members = members.filter(
        in_first_block & (col("crowd") > 0) & ~col("guest")
    )
    cluster_key = struct("dims", "crowd").alias("group")
    return cluster_members.join(nodes, "node").select(cluster_key, "node", "weight")


def _fit_grids(
    nodes: DataFrame, subspaces: Subspaces, cell_rows: int
) -> dict[int, Grid]:
    """Fit a grid for each vector dimension that needs more than one cell.

    Split points and centres are estimated from a sample. They affect performance, not results.
    """
    row_counts = (
        nodes.groupBy("dims").count().filter(col("count") > cell_rows).collect()
    )
    grids = {}
    for dims, n_rows in row_counts:
        sampled = nodes.filter(col("dims") == dims).sample(
            min(1.0, GRID_SAMPLE_SIZE / n_rows), 0
        )
        sample = _to_scaled_matrix(
            sampled.select("payload").toArrow()["payload"].combine_chunks()
        )
        grids[dims] = subspaces.grid(sample, n_rows / cell_rows)
    return grids


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so its squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents, out=values)


def _split_batches_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_dims = batch["dims"].to_numpy()
        for dims in np.unique(row_dims):
            rows = batch.filter(row_dims == dims)
            for start in range(0, len(rows), BATCH_ROWS):
                yield rows[start : start + BATCH_ROWS]


def _find_cells_in_radius(points: np.ndarray, cuts: list[np.ndarray], sq_radius: float):
    """Find the (point, cell) pairs within range, axis by axis, and each point's home cell."""
    point_idx = np.arange(len(points))
    remaining_budget = np.full(len(points), sq_radius)
    cells = np.zeros(len(points), np.int64)
    home_cells = np.zeros(len(points), np.int64)
    for values, axis_cuts in zip(points.T, cuts, strict=True):
        edges = np.concatenate([[-np.inf], axis_cuts, [np.inf]])
        sq_dists = (
            np.clip(values[:, None], edges[:-1], edges[1:]) - values[:, None]
        ) ** 2
        entry_idx, bins = np.nonzero(sq_dists[point_idx] <= remaining_budget[:, None])
        point_idx = point_idx[entry_idx]
        cells = cells[entry_idx] * sq_dists.shape[1] + bins
        remaining_budget = remaining_budget[entry_idx] - sq_dists[point_idx, bins]
        home_cells = home_cells * sq_dists.shape[1] + np.searchsorted(axis_cuts, values)
    return point_idx, cells, home_cells


def _find_pairs_in_radius(
    points: np.ndarray, left_end: int, right_start: int, sq_radius: float
) -> Pairs:
    """Yield pairs within a squared distance, using |x - y|^2 = |x|^2 - (2x, -1) . (y, |y|^2).

    The left side is split into compact bounding boxes, each compared only with points in range.
    """
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    left_matrix = np.hstack([2 * points, -np.ones_like(sq_norms)])
    right_matrix = np.hstack([points, sq_norms])
    boxes = list(_split_into_boxes(points, np.arange(left_end)))
    is_self_join = right_start < left_end
    right_rows = (
        np.concatenate(boxes) if is_self_join else np.arange(right_start, len(points))
    )
    right_coords = points[right_rows].T.copy()
    for rows in boxes:
        box = points[rows][:, :, None]
        deltas = (
            np.minimum(np.maximum(right_coords, box.min(axis=0)), box.max(axis=0))
            - right_coords
        )
        candidates = right_rows[np.einsum("ij,ij->j", deltas, deltas) <= sq_radius]
        in_radius = left_matrix[rows] @ right_matrix[candidates].T >= sq_norms[
            rows
        ] - np.float32(sq_radius)
        left, right = np.divmod(np.flatnonzero(in_radius), max(len(candidates), 1))
        if is_self_join:
            # This box's rows come first among the candidates, and later boxes can skip them.
            left, right = left[left < right], right[left < right]
            right_rows = right_rows[len(rows) :]
            right_coords = right_coords[:, len(rows) :]
        yield rows[left], candidates[right]


def _split_into_boxes(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    if len(rows) > BATCH_ROWS:
        split_axis = points[rows].var(axis=0).argmax()
        for half in np.array_split(rows[np.argsort(points[rows, split_axis])], 2):
            yield from _split_into_boxes(points, half)
    elif len(rows):
        yield rows
