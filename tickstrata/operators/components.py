"""Connected components using alternating large-star and small-star contractions.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a path of any length converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickstrata.operators.joins import join_lookup
from tickstrata.sinks.scratch import ScratchCopy


def connected_components(edges_df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each non-isolated ``node`` and its ``root``, the minimum node in its component."""
    checkpoint = ScratchCopy(
        edges_df.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))
        .distinct()
    )
    while not _has_converged(checkpoint.rows):
        previous = checkpoint
        checkpoint = ScratchCopy(_small_star(_large_star(checkpoint.rows)))
        previous.discard()
    leaves_df = checkpoint.rows.select(
        col("high").alias("node"), col("low").alias("root")
    )
    roots_df = leaves_df.select(col("root").alias("node"), "root").distinct()
    return leaves_df.unionByName(roots_df)


def _find_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_lookup(edges_df, _find_min_neighbours(edges_df, "low"), "low")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_lookup(
        edges_df, _find_min_neighbours(edges_df, "high"), "high", "inner"
    )
    node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("least").alias("low")).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees_df.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()
