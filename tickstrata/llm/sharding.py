"""Deterministically shuffle a table into shards whose row counts differ by at most one.

Rows are numbered in a total order, and a keyed Feistel network permutes the row numbers (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). No lookup table is needed: the permutation
and its inverse are computed from the seed and the row count alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    struct,
)

from tickstrata.llm.batches import splitmix64
from tickstrata.llm.columns import get_unused_column_name
from tickstrata.operators.ranking import with_position

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of the integers from 0 to ``size`` - 1."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row index."""
        return self._walk(indices, self._keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index at each shuffled position (``slot * n_shards + shard``)."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed_hash = splitmix64(np.array([self.seed % 2**64], np.uint64))
        return splitmix64(seed_hash + np.arange(FEISTEL_ROUNDS, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network, cycle-walking until every value is below ``size``.

        The network's domain is smaller than four times ``size``.
        """
        values = np.array(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} can be permuted.")
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = 2**half_bits - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in keys:
                left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    rows: DataFrame, n_shards: int, *, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (consecutive from 0 within each shard).

    The assignment depends on the ``order`` columns and the seed, not on the input partitioning.
    Nulls sort first. Tied rows, including duplicates, each get a distinct position. The set of
    those positions is deterministic, but their assignment among the tied rows is not.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    # A unique tiebreaker lets range partitioning split a skewed sort key across tasks.
    tiebreaker = monotonically_increasing_id().alias("arrival")
    packed_df = rows.select(struct("*").alias("row"), tiebreaker)
    numbered_df = with_position(
        packed_df, [*(col("row")[name] for name in order), "arrival"]
    )
    permutation = Permutation(numbered_df.count(), seed)

    @arrow_udf("BIGINT")
    def permute_positions(positions: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(positions.to_numpy() - 1))

    pos_col = get_unused_column_name(rows, "_place")
    permuted_df = numbered_df.select(
        "row.*", permute_positions("position").alias(pos_col)
    )
    shard = (col(pos_col) % n_shards).cast("int")
    slot = expr(f"{pos_col} DIV {n_shards}")
    return permuted_df.withColumns({"shard": shard, "slot": slot}).drop(pos_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard.

    Reading a shard's files in filename order yields its rows in slot order. Multiple tasks can
    write each shard, so the shard count does not limit parallelism.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
