"""Detect near-duplicate embeddings with multi-pass, sorted random-projection LSH.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002). In each
pass, a vector's sort key is the concatenated sign bits of its random projections. Similar vectors
tend to sort close together, so each is compared only with a sliding window of its successors.
Verified pairs are unioned across passes: a pair is counted in the first pass that places it within
a window.

Vectors with the same key prefix form a bucket. When many vectors are similar, linked or not, a
bucket can be wider than the window and is then compared exhaustively. A pair that shares a bucket
in any pass is therefore found regardless of the data distribution. Links within a dense cluster of
near duplicates are counted once, exactly, instead of in every pass. Pairs are only materialized
inside tasks of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.joins import materialize_lookup
from ticklake.operators.components import connected_components
from ticklake.operators.running import WindowFrame, with_running_measures, total
from ticklake.storage.scratch import materialize

KEY_BITS = 62

# Number of vectors per task, as a multiple of the window size.
_WINDOWS_PER_TILE = 8

# Buckets that differ only in this many trailing bits are merged if together they exceed a tile.
_SPARE_BITS = 2

_BUCKET_KEYS = ["length", "pass", "bucket"]


@dataclass(frozen=True)
class ProjectionPasses:
    """LSH settings. A candidate pair is linked if its cosine similarity is at least `min_cosine`.

    The number of passes is chosen so that a pair exactly at the threshold is found with
    probability `recall`, regardless of the data distribution. Recall is higher for closer pairs.
    """

    min_cosine: float = 0.9
    window: int = 256
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if self.window < 2 or not 0 < self.min_cosine < 1 or not 0 < self.recall < 1:
            raise ValueError(
                "The window is at least 2, and both shares lie between 0 and 1."
            )

    def deciding_bits(self, n_vectors: int) -> int:
        """Return the number of key prefix bits needed for the average bucket to fit in a window."""
        return math.ceil(math.log2(max(n_vectors / self.window, 2)))

    def passes_for(self, n_vectors: int) -> int:
        """Return the passes needed for `recall`. Pairs sharing a key prefix are always compared."""
        p_same_sign = 1 - math.acos(self.min_cosine) / math.pi
        return math.ceil(
            math.log(1 - self.recall, 1 - p_same_sign ** self.deciding_bits(n_vectors))
        )


def group_similar_vectors(
    rows: DataFrame,
    passes: ProjectionPasses = ProjectionPasses(),
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Return the integer `vec_id`, `n_links`, `component_id` and `kept` for each input row.

    `n_links` is the number of other directly linked vectors, including exact duplicates.
    `component_id` is the smallest id in the connected component, and `kept` flags that vector.
    Cosine similarity is computed in double precision.

    Null vectors, zero vectors and vectors with a null or non-finite element are never linked, nor
    are vectors of different dimensions. Rows with a null id have no links and a null component.
    Rows with the same id are treated as one vector, the minimum in sort order.
    """
    rows = rows.select(
        F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector")
    )
    valid = materialize(
        rows.where(F.col("id").isNotNull() & _is_finite_nonzero(F.col("vector")))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumns(
            {"digest": F.xxhash64("vector"), "check": F.xxhash64(F.lit(1), "vector")}
        )
    )
    hash_groups = valid.groupBy("digest", "check").agg(
        F.min("id").alias("original"), F.count("*").alias("copies")
    )
    valid = valid.join(
        materialize_lookup(hash_groups.where("copies > 1")), ["digest", "check"], "left"
    )
    valid = valid.withColumn("original", F.coalesce("original", "id")).fillna(
        {"copies": 1}
    )
    deduplicated = valid.where("id = original").select("id", "vector", "copies")

    ranked = materialize(deduplicated.join(_rank_vectors(deduplicated, passes), "id"))
    window_matches = materialize(_compare_windows(ranked.drop("buckets"), passes))
    link_stats = materialize(
        window_matches.groupBy("id")
        .agg(F.sum("partners").alias("partners"), F.sum("links").alias("links"))
        .join(
            connected_components(window_matches, "id", "root").toDF("id", "component"),
            "id",
            "left",
        )
        .withColumn("component", F.coalesce("component", "id"))
        .withColumn("in_crowd", F.col("partners") >= passes.window // 2)
    )
    exact_counts = _recount_dense_cluster_links(
        deduplicated.join(link_stats, "id"), passes
    )
    link_counts = link_stats.join(exact_counts, "id", "left").select(
        "id", "component", F.coalesce("exact", "links").alias("links")
    )
    bucket_matches = materialize(_compare_wide_buckets(ranked, link_stats, passes))
    component_roots = connected_components(bucket_matches, "component", "root").toDF(
        "component", "root"
    )
    assignments = (
        link_counts.unionByName(bucket_matches.drop("root"))
        .join(component_roots, "component", "left")
        .groupBy(
            F.col("id").alias("original"),
            F.coalesce("root", "component").alias("component"),
        )
        .agg(F.sum("links").alias("links"))
    )

    component = F.coalesce("component", "original", "id")
    return (
        rows.select("id")
        .join(valid.select("id", "original", "copies"), "id", "left")
        .withColumn("original", F.coalesce("original", "id"))
        .join(materialize_lookup(assignments), "original", "left")
        .fillna({"links": 0, "copies": 1})
        .select(
            F.col("id").alias("vec_id"),
            (F.col("links") + F.col("copies") - 1).alias("n_links"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check for a finite, nonzero vector. Spark sorts NaN above infinity, and nulls propagate."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _rank_vectors(deduplicated: DataFrame, passes: ProjectionPasses) -> DataFrame:
    """Compute each vector's per-pass `ranks` and `buckets`, partitioned by vector length."""
    n_vectors = deduplicated.count()
    n_passes = passes.passes_for(n_vectors)
    prefix_bits = passes.deciding_bits(n_vectors)

    @F.arrow_udf("array<long>")
    def compute_keys(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy()
        keys = np.zeros((len(vectors), n_passes), np.int64)
        for length in np.unique(lengths):
            matrix = _to_scaled_matrix(vectors.filter(lengths == length))
            rng = np.random.default_rng(passes.seed)
            for pass_idx in range(n_passes):
                signs = matrix @ rng.standard_normal((length, KEY_BITS)) > 0
                keys[lengths == length, pass_idx] = signs @ (1 << np.arange(KEY_BITS))
        return pa.FixedSizeListArray.from_arrays(keys.ravel(), n_passes).cast(
            pa.list_(pa.int64())
        )

    sort_keys = materialize(
        deduplicated.select(
            "id", F.size("vector").alias("length"), compute_keys("vector").alias("keys")
        )
    ).select("id", "length", F.posexplode("keys").alias("pass", "key"))
    measures = {"rank": total(F.lit(1), WindowFrame.EARLIER_ROWS)}
    ranked = with_running_measures(
        sort_keys, ["length", "pass"], ["key", "id"], measures
    ).fillna({"rank": 0})
    pass_entries = F.sort_array(F.collect_list(F.struct("pass", "rank", "bucket")))
    agg_exprs = pass_entries["rank"].alias("ranks"), pass_entries["bucket"].alias(
        "buckets"
    )
    return (
        _with_buckets(ranked, sort_keys, prefix_bits, passes)
        .groupBy("id")
        .agg(*agg_exprs)
    )


def _with_buckets(
    ranked: DataFrame, sort_keys: DataFrame, prefix_bits: int, passes: ProjectionPasses
) -> DataFrame:
    """Add `bucket`: the leading `prefix_bits` of the key, or a shorter prefix in dense regions.

    A hyperplane through a dense region separates many pairs at once, so their misses are
    correlated and do not average out. The shorter prefix adds a recall margin.
    """
    bucket = F.shiftright("key", KEY_BITS - prefix_bits)
    region = bucket.bitwiseAND(-(2**_SPARE_BITS))
    sizes = sort_keys.groupBy("length", "pass", region.alias("region")).agg(
        F.count("*").alias("held")
    )
    dense_regions = materialize_lookup(
        sizes.where(F.col("held") > _WINDOWS_PER_TILE * passes.window)
    )
    return (
        ranked.withColumn("region", region)
        .join(dense_regions, ["length", "pass", "region"], "left")
        .withColumn("bucket", F.when(F.col("held").isNull(), bucket).otherwise(region))
    )


def _compare_windows(ranked: DataFrame, passes: ProjectionPasses) -> DataFrame:
    """Compare vectors within sliding windows, returning a row per tile and matched `id`.

    `partners` counts newly found neighbors, `links` also includes their exact duplicates, and
    `root` is the smallest connected id in the tile. A tile is a contiguous range of one pass's
    sort order plus the window that follows it.
    """
    tile_size = _WINDOWS_PER_TILE * passes.window

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("rank")
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        pairs = np.hstack(
            list(_window_pairs(_to_scaled_matrix(tile["vector"]), tile_size, passes))
        )
        for prev_ranks in _to_pass_matrix(tile["ranks"])[: tile["pass"][0].as_py()]:
            pairs = pairs[
                :, np.abs(prev_ranks[pairs[0]] - prev_ranks[pairs[1]]) > passes.window
            ]
        degrees = np.bincount(pairs.ravel(), minlength=len(ids))
        links = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(ids)
        ).astype(np.int64)
        result = {
            "id": ids,
            "partners": degrees,
            "links": links,
            "root": _min_component_ids(ids, pairs),
        }
        return pa.table(result).filter(degrees > 0)

    lookback_start = F.greatest(F.col("rank") - passes.window, F.lit(0))
    tile_ids = F.sequence(
        F.floor(lookback_start / tile_size), F.floor(F.col("rank") / tile_size)
    )
    return (
        ranked.select("*", F.posexplode("ranks").alias("pass", "rank"))
        .select(
            "*", F.size("vector").alias("length"), F.explode(tile_ids).alias("tile")
        )
        .groupBy("length", "pass", "tile")
        .applyInArrow(compare_tile, "id long, partners long, links long, root long")
    )


def _window_pairs(
    matrix: np.ndarray, tile_size: int, passes: ProjectionPasses
) -> Iterator[np.ndarray]:
    """Yield linked pairs between each of the first `tile_size` rows and the rows in its window."""
    window = passes.window
    for start in range(0, min(tile_size, len(matrix)), window):
        cosines = _pairwise_cosines(
            matrix[start : start + window], matrix[start : start + 2 * window]
        )
        is_match = np.tril(np.triu(cosines >= passes.min_cosine, 1), window)
        yield start + np.array(np.nonzero(is_match))


def _compare_wide_buckets(
    ranked: DataFrame, link_stats: DataFrame, passes: ProjectionPasses
) -> DataFrame:
    """Find links missed by both the window comparison and the dense cluster recount.

    Returns the additional `links` and the `root` of the `component` per tile and `id`. A pair that
    never falls within a window is counted in the first pass where it shares a bucket.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        components = tile["component"].to_numpy()
        pass_idx, row, column = (
            tile[name][0].as_py() for name in ("pass", "row", "column")
        )
        left_idx = np.flatnonzero(blocks == row)
        right_idx = np.flatnonzero(blocks == column)
        matrix = _to_scaled_matrix(tile["vector"])
        is_match = (
            _pairwise_cosines(matrix[left_idx], matrix[right_idx]) >= passes.min_cosine
        )
        left_hits, right_hits = np.nonzero(
            np.triu(is_match, 1) if row == column else is_match
        )
        pairs = np.array([left_idx[left_hits], right_idx[right_hits]])
        for prev_buckets in _to_pass_matrix(tile["buckets"])[:pass_idx]:
            pairs = pairs[:, prev_buckets[pairs[0]] != prev_buckets[pairs[1]]]
        for ranks in _to_pass_matrix(tile["ranks"]):
            pairs = pairs[:, np.abs(ranks[pairs[0]] - ranks[pairs[1]]) > passes.window]
        src, dst = pairs.ravel(), pairs[::-1].ravel()
        is_new = ~tile["in_crowd"].to_numpy()[src] | (
            components[src] != components[dst]
        )
        copies = tile["copies"].to_numpy()[dst[is_new]]
        links = np.bincount(src[is_new], copies, len(tile)).astype(np.int64)
        roots = _min_component_ids(components, pairs)
        result = {
            "id": tile["id"],
            "component": components,
            "links": links,
            "root": roots,
        }
        return pa.table(result).filter(links > 0)

    bucketed = (
        ranked.join(
            materialize_lookup(link_stats.select("id", "component", "in_crowd")),
            "id",
            "left",
        )
        .withColumns(
            {"component": F.coalesce("component", "id"), "length": F.size("vector")}
        )
        .fillna({"in_crowd": False})
        .select("*", F.posexplode("ranks").alias("pass", "rank"))
        .withColumn("bucket", F.get("buckets", F.col("pass")))
    )
    return (
        _build_bucket_tiles(bucketed, passes)
        .groupBy(*_BUCKET_KEYS, "row", "column")
        .applyInArrow(compare_tile, "id long, component long, links long, root long")
    )


def _build_bucket_tiles(bucketed: DataFrame, passes: ProjectionPasses) -> DataFrame:
    """Assign wide-bucket vectors to a `block` and replicate them to its (`row`, `column`) tiles.

    A bucket's largest dense cluster occupies the last blocks. These are never compared with each
    other, because links within a dense cluster are already counted.
    """
    block_size = _WINDOWS_PER_TILE * passes.window / 2
    cluster_id = F.when(F.col("in_crowd"), F.col("component"))
    grids = (
        bucketed.groupBy(*_BUCKET_KEYS, cluster_id.alias("crowd"))
        .agg(
            F.min("rank").alias("first"),
            F.max("rank").alias("last"),
            F.count(cluster_id).alias("n"),
        )
        .groupBy(_BUCKET_KEYS)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max_by("crowd", F.struct("n", "crowd")).alias("largest"),
            F.ceil(
                (F.max("last") - F.min("first") + 1 - F.max("n")) / block_size
            ).alias("open_blocks"),
            F.ceil(F.max("n") / block_size).alias("crowd_blocks"),
        )
        .where(
            (F.col("last") - F.col("first") > passes.window)
            & (F.col("open_blocks") > 0)
        )
    )
    max_rank_distance = F.greatest(
        F.col("rank") - F.col("first"), F.col("last") - F.col("rank")
    )
    in_largest_cluster = cluster_id == F.col("largest")
    id_hash = F.xxhash64("id")
    other_blocks = F.col("open_blocks")
    cluster_blocks = F.col("crowd_blocks")
    block = F.when(in_largest_cluster, other_blocks + F.pmod(id_hash, cluster_blocks))
    n_tiles = F.when(in_largest_cluster, other_blocks).otherwise(
        other_blocks + cluster_blocks
    )
    tile_keys = F.least("block", "met").alias("row"), F.greatest("block", "met").alias(
        "column"
    )
    return (
        bucketed.join(materialize_lookup(grids), _BUCKET_KEYS)
        .where(max_rank_distance > passes.window)
        .withColumn("block", block.otherwise(F.pmod(id_hash, other_blocks)))
        .withColumn("met", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(*bucketed.columns, "block", *tile_keys)
    )


def _to_pass_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert per-vector lists to a matrix of shape (n_passes, n_vectors)."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1).T


def _min_component_ids(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the smallest id in each row's connected component, with row index `pairs` as edges."""
    sorted_ids, roots = np.unique(ids, return_inverse=True)
    parents = np.arange(len(ids))
    while (pairs := pairs[:, roots[pairs[0]] != roots[pairs[1]]]).size:
        np.minimum.at(parents, roots[pairs].max(0), roots[pairs].min(0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        roots = parents[roots]
    return sorted_ids[roots]


def _recount_dense_cluster_links(
    members: DataFrame, passes: ProjectionPasses
) -> DataFrame:
    """Count `exact` intra-component links for each `id` with at least `window // 2` neighbors.

    A dense cluster's core is the vectors within half the threshold angle of its center. By the
    triangle inequality all core pairs are linked, so only pairs with a vector outside the core
    are compared.
    """
    is_dense = F.col("in_crowd")
    centers = members.where(is_dense).groupBy("component")
    centers = centers.agg(
        F.max_by("vector", F.struct("partners", "id")).alias("centre")
    )
    core_cosine = math.cos(math.acos(passes.min_cosine) / 2) + 1e-9
    in_core = _cosine_similarity(F.col("vector"), F.col("centre")).between(
        core_cosine, 1 + 1e-9
    )
    members = materialize(
        members.join(materialize(centers), "component")
        .withColumn("in_core", F.coalesce(in_core, F.lit(False)))
        .drop("centre")
    )

    columns = ["component", "in_core", "id", "vector", "copies"]
    queries = members.where(is_dense).select(columns)
    query_core_flags = F.when(F.col("in_core"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    candidates = members.withColumn("in_core", F.explode(query_core_flags)).select(
        columns
    )
    core_sizes = members.where("in_core").groupBy("component", "in_core")
    core_sizes = materialize_lookup(core_sizes.agg(F.sum("copies").alias("core")))
    # Subtract self-matches, which are included in either the core size or the pairwise counts.
    adjustments = queries.join(core_sizes, ["component", "in_core"], "left").select(
        "id", F.coalesce("core", F.lit(0)) - F.col("copies")
    )
    pairwise_counts = _count_links(
        queries, candidates, ["component", "in_core"], passes
    )
    return (
        pairwise_counts.union(adjustments)
        .groupBy("id")
        .agg(F.sum("links").alias("exact"))
    )


def _count_links(
    queries: DataFrame,
    candidates: DataFrame,
    group_keys: list[str],
    passes: ProjectionPasses,
) -> DataFrame:
    """Count each query's `links` to candidates in its group, as partial counts per block pair."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        is_query = tile["asks"].to_numpy()
        query_rows = tile.filter(is_query)
        candidate_rows = tile.filter(~is_query)
        links = np.zeros(len(query_rows), np.int64)
        if len(query_rows) and len(candidate_rows):
            cosines = _pairwise_cosines(
                _to_scaled_matrix(query_rows["vector"]),
                _to_scaled_matrix(candidate_rows["vector"]),
            )
            links = (cosines >= passes.min_cosine) @ candidate_rows["copies"].to_numpy()
        return pa.table({"id": query_rows["id"], "links": links})

    def select_by_role(query_col: str, candidate_col: str) -> Column:
        return F.when(F.col("asks"), F.col(query_col)).otherwise(F.col(candidate_col))

    combined = queries.withColumn("asks", F.lit(True)).union(
        candidates.withColumn("asks", F.lit(False))
    )
    block_size = _WINDOWS_PER_TILE * passes.window / 2
    grids = combined.groupBy(group_keys).agg(
        F.ceil(F.count_if("asks") / block_size).alias("rows"),
        F.ceil(F.count_if(~F.col("asks")) / block_size).alias("columns"),
    )
    return (
        combined.join(
            materialize_lookup(grids.where("rows > 0 AND columns > 0")), group_keys
        )
        .withColumn("own", F.pmod(F.xxhash64("id"), select_by_role("rows", "columns")))
        .withColumn(
            "met",
            F.explode(F.sequence(F.lit(0), select_by_role("columns", "rows") - 1)),
        )
        .withColumns(
            {
                "row": select_by_role("own", "met"),
                "column": select_by_role("met", "own"),
            }
        )
        .groupBy(*group_keys, "row", "column")
        .applyInArrow(count_tile_links, "id long, links long")
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled losslessly by powers of two to avoid overflow."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    matrix = values.reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])


def _pairwise_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _cosine_similarity(u: Column, v: Column) -> Column:
    def dot(left: Column, right: Column) -> Column:
        products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    return F.try_divide(dot(u, v), F.sqrt(dot(u, u) * dot(v, v)))
