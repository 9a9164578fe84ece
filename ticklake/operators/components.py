"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter, and no step
needs to collect all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.functions.columns import evaluate_once
from ticklake.storage.scratch import materialize_narrow


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component."""
    edges = materialize_narrow(_orient_edges(edges, src_col, dst_col))
    while not _is_star_forest(edges):
        edges = materialize_narrow(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("high"), F.least(
        src_col, dst_col
    ).alias("low")
    return edges.where(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours_df = edges.groupBy("high").agg(F.min("low").alias("least"))
    # AQE can only split a high-degree node's skewed partition if the join itself shuffles both sides.
    return min_neighbours_df.withColumn("high", evaluate_once(F.col("high")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    relinked_df = edges.join(min_neighbours_df, "low", "left").withColumn(
        "least", F.coalesce("least", "low")
    )
    return _orient_edges(relinked_df, "high", "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    relinked_df = edges.join(_find_min_neighbours(edges), "high").select(
        F.explode(F.array("high", "low")).alias("node"), "least"
    )
    return _orient_edges(relinked_df, "node", "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    violates_star = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
