"""Approximate similarity self-join of tickers using locality-sensitive hashing (LSH).

A ticker's hash code is the signed random direction, out of a few hundred, with the largest
projection (cross-polytope LSH; Andoni et al., 2015). Two tickers become a candidate pair only if
all codes in some band match. A random-hyperplane sketch (SimHash; Charikar, 2002) then filters out
accidental collisions, and exact similarity is computed for the few remaining pairs. Bands are
processed in rounds, so each shuffle holds a bounded number of copies of each sketch regardless of
the number of tickers.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from tickstrata.learning.profiles import make_matrix_batcher, get_profile_calendar
from tickstrata.operators.reshape import union_all
from tickstrata.session import shuffle_partitions
from tickstrata.sinks.scratch import ScratchCopy, materialize

# Probability that a pair exactly at the threshold collides in no band; lower for closer pairs.
FALSE_NEGATIVE_RATE = 0.001
LEAST_BAND_BITS, MOST_CODE_BITS = 8, 9
BANDS_PER_ROUND = 32
PROBABILITY_TRIALS = 10_000
SKETCH_WORDS = 16
SKETCH_BITS = 64 * SKETCH_WORDS
# Standard deviations by which a true pair's sketch Hamming distance may exceed its expected value.
SKETCH_SLACK = 3.5
# Buckets with more members than this are split into tiles and processed by multiple tasks.
TILE_MEMBERS = 1000
# Approximate number of pairs per tile when computing exact similarity.
TILE_PAIRS = 5000


@dataclass(frozen=True)
class Bands:
    """LSH banding parameters: ``count`` bands, each with ``codes`` hashes of ``code_bits`` bits."""

    count: int
    codes: int
    code_bits: int

    @classmethod
    def sized_for(cls, n_shapes: int, threshold: float) -> "Bands":
        """Size bands for a few profiles per bucket, with enough to meet `FALSE_NEGATIVE_RATE`."""
        band_bits = max(LEAST_BAND_BITS, n_shapes.bit_length() - 3)
        codes = math.ceil(band_bits / MOST_CODE_BITS)
        code_bits = round(band_bits / codes)
        # The collision probability at the threshold has no closed form, so simulate it.
        size = (2, PROBABILITY_TRIALS, 2 ** (code_bits - 1))
        x, noise = np.random.default_rng(0).standard_normal(size, dtype=np.float32)
        y = threshold * x + math.sqrt(1 - threshold**2) * noise
        collisions = np.hstack([x, -x]).argmax(axis=1) == np.hstack([y, -y]).argmax(
            axis=1
        )
        collision_prob = (collisions.sum() + 1) / (PROBABILITY_TRIALS + 2)
        return cls(
            math.ceil(
                math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(collision_prob**codes))
            ),
            codes,
            code_bits,
        )


def find_similar_pairs(
    profiles: DataFrame,
    threshold: float,
    tile_members: int = TILE_MEMBERS,
    tile_pairs: int = TILE_PAIRS,
) -> DataFrame:
    """Return nearly all pairs whose ``similarity`` meets the threshold, with no false positives."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    # Deduplicate profiles by fingerprint ("shape") for the search, then expand back to tickers.
    fingerprint = unhex(md5(to_json(struct("days", "weights"))))
    profiles = materialize(profiles.withColumn("shape", fingerprint))
    shapes = materialize(
        profiles.select("shape", "days", "weights").dropDuplicates(["shape"])
    )

    calendar = get_profile_calendar(profiles)
    bands = Bands.sized_for(shapes.count(), threshold)
    candidate_dfs = []
    for first_band in range(0, bands.count, BANDS_PER_ROUND):
        signatures = ScratchCopy(
            _compute_signatures(shapes, calendar, bands, first_band)
        )
        candidate_dfs.append(
            materialize(_find_candidate_pairs(signatures.rows, threshold, tile_members))
        )
        signatures.discard()
    scored_pairs = _with_exact_similarity(
        union_all(candidate_dfs).distinct(), shapes, calendar, tile_pairs
    )
    duplicate_pairs = (
        profiles.groupBy(
            col("shape").alias("one"), col("n_returns").alias("n_shared_days")
        )
        .count()
        .filter(col("count") > 1)
        .select(
            "one",
            col("one").alias("other"),
            lit(1.0).alias("similarity"),
            "n_shared_days",
        )
    )
    return _expand_to_ticker_pairs(
        scored_pairs.filter(col("similarity") >= threshold).unionByName(
            duplicate_pairs
        ),
        profiles,
    )


def _compute_signatures(
    shapes: DataFrame, calendar: np.ndarray, bands: Bands, first_band: int
) -> DataFrame:
    """Compute each shape's ``sketch`` and its ``buckets`` for the round starting at ``first_band``."""
    iter_matrices = make_matrix_batcher(calendar)
    codes = bands.codes
    code_bits = bands.code_bits
    band_ids = range(first_band, min(first_band + BANDS_PER_ROUND, bands.count))

    def hash_batches(batches):
        def sample_normal(seed, *size):
            return np.random.default_rng(seed).standard_normal(size, dtype=np.float32)

        hyperplanes = sample_normal(0, len(calendar), SKETCH_BITS)
        directions = sample_normal(
            first_band + 1, len(band_ids), codes, len(calendar), 2 ** (code_bits - 1)
        )
        for batch, raw_matrix in iter_matrices(batches):
            matrix = raw_matrix.astype(np.float32)
            buckets = np.tile(band_ids, (len(raw_matrix), 1))
            for band, code in np.ndindex(len(band_ids), codes):
                projections = matrix @ directions[band, code]
                nearest = np.hstack([projections, -projections]).argmax(axis=1)
                buckets[:, band] = (buckets[:, band] << code_bits) | nearest
            sketch = np.packbits(matrix @ hyperplanes > 0, axis=1).view(np.int64)
            yield pa.record_batch(
                {
                    "shape": batch["shape"],
                    "sketch": list(sketch),
                    "buckets": list(buckets),
                }
            )

    return shapes.mapInArrow(
        hash_batches, "shape BINARY, sketch ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
    )


def _find_candidate_pairs(
    signatures: DataFrame, threshold: float, tile_members: int
) -> DataFrame:
    """Return distinct shape pairs (``one``, ``other``) with a shared bucket and similar sketches.

    Oversized buckets are split into blocks, and a tile is a pair of blocks from one bucket. Both
    sides of the self-join reuse a single shuffle.
    """
    members = signatures.select("shape", "sketch", explode("buckets").alias("bucket"))
    oversized_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > tile_members)
    )
    n_blocks = coalesce(ceil(col("count") / tile_members), lit(1))
    tiled = (
        members.join(oversized_buckets, "bucket", "left")
        .withColumn("block", pmod(xxhash64("shape"), n_blocks))
        .withColumn("partner", explode(sequence(lit(0), n_blocks - 1)))
        .withColumn("tile", sort_array(array("block", "partner")))
        .select("bucket", "tile", "block", "shape", "sketch")
    )
    blocks_match_tile = (
        col("a.block") + col("b.block") == col("tile")[0] + col("tile")[1]
    )
    hamming_distance = sum(
        bit_count(col("a.sketch")[word].bitwiseXOR(col("b.sketch")[word]))
        for word in range(SKETCH_WORDS)
    )
    mismatch_prob = math.acos(threshold) / math.pi
    expected_distance = SKETCH_BITS * mismatch_prob
    max_distance = expected_distance + SKETCH_SLACK * math.sqrt(
        expected_distance * (1 - mismatch_prob)
    )
    return (
        tiled.alias("a")
        .join(tiled.alias("b").hint("merge"), ["bucket", "tile"])
        .filter(
            blocks_match_tile
            & (col("a.shape") < col("b.shape"))
            & (hamming_distance <= max_distance)
        )
        .select(col("a.shape").alias("one"), col("b.shape").alias("other"))
        .distinct()
    )


def _with_exact_similarity(
    pairs: DataFrame, shapes: DataFrame, calendar: np.ndarray, tile_pairs: int
) -> DataFrame:
    """Add the exact ``similarity`` and ``n_shared_days`` to pairs of shapes.

    Pairs are partitioned into a grid, so a profile is shuffled once per tile, not once per pair.
    """
    grid_size = lit(math.isqrt(pairs.count() // tile_pairs) + 1)
    tile = pmod(xxhash64("one"), grid_size) * grid_size + pmod(
        xxhash64("other"), grid_size
    )
    tiled = pairs.withColumn("tile", tile)
    tile_shapes = pairs.select(
        tile.alias("tile"), explode(array("one", "other")).alias("shape")
    )
    members = tile_shapes.distinct().join(
        shapes.select("shape", "days", "weights"), "shape"
    )
    iter_matrices = make_matrix_batcher(calendar, absent=np.nan)

    def score_pairs(pairs: pa.Table, members: pa.Table) -> pa.Table:
        matrix = np.vstack([block for _, block in iter_matrices(members.to_batches())])
        left, right = (
            matrix[pc.index_in(pairs[side], members["shape"])]
            for side in ("one", "other")
        )
        products = left * right
        return pa.table(
            {
                "one": pairs["one"],
                "other": pairs["other"],
                "similarity": np.nansum(products, axis=1),
                "n_shared_days": np.isfinite(products).sum(axis=1),
            }
        )

    schema = "one BINARY, other BINARY, similarity DOUBLE, n_shared_days BIGINT"
    return (
        tiled.groupBy("tile")
        .cogroup(members.groupBy("tile"))
        .applyInArrow(score_pairs, schema)
    )


def _expand_to_ticker_pairs(shape_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Expand shape pairs into the corresponding ticker pairs.

    The join is salted on ``slot`` to spread heavily duplicated shapes across many tasks.
    """
    n_partitions = shuffle_partitions(profiles.sparkSession)
    left_tickers = profiles.select(col("shape").alias("one"), col("ticker").alias("a"))
    right_tickers = left_tickers.toDF("other", "b").withColumn(
        "slot", pmod(xxhash64("b"), lit(n_partitions))
    )
    return (
        shape_pairs.join(left_tickers, "one")
        .join(right_tickers.select("other", "slot").distinct(), "other")
        .repartition(n_partitions, "other", "slot")
        .join(right_tickers, ["other", "slot"])
        .filter((col("one") != col("other")) | (col("a") < col("b")))
        .select(
            least("a", "b").alias("ticker_a"),
            greatest("a", "b").alias("ticker_b"),
            "similarity",
            "n_shared_days",
        )
    )
