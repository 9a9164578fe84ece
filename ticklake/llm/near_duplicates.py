"""Group near-duplicate documents into connected components of MinHash matches.

1. Sketch every text in one pass, and deduplicate identical shingle sets by keeping the minimum id.
2. Assign texts that share an LSH bucket to size-bounded blocks, co-locating likely duplicates.
3. Compare each block with itself and with the representative (most central text) of each of its
   buckets. This resolves typical groups, and connects very large ones in linear time.
4. Find buckets that still span multiple blocks and components. Prune texts that have too many
   unique shingles to match, such as pages generated from the same template.
5. Compare the remaining texts with every block that holds a text from the same bucket but another
   component. As a result, no bucket is capped and no candidate pair is lost.

A tile is a set of texts compared together in one task. Pairs exist only within that task, which
emits at most one edge per text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.batches import apply_text_kernel
from ticklake.llm.joins import semi_join, materialize_lookup, anti_join
from ticklake.llm.minhash import SKETCH_SCHEMA, MinHash
from ticklake.operators.components import connected_components
from ticklake.storage.scratch import materialize, materialize_narrow

# A text's weight is its byte length plus a fixed overhead, which caps a block at about 1,000 texts.
BLOCK_BYTES = 2 * 2**20
_BYTES_PER_TEXT = 2**11


def group_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the integer `doc_id`, `n_shingles`, `component_id` and `kept` flag for each row.

    `component_id` is the minimum id in the connected component, and that document is kept. Texts
    without words never match. Neither do rows with a null id, whose component is null. Rows with
    the same id count as one document. `block_bytes` controls task size and does not affect results.
    """
    minhash = minhash or MinHash()
    texts = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")
    )
    weight = F.octet_length("text").cast("long") + _BYTES_PER_TEXT
    sketches = materialize(
        texts.select(
            "id",
            weight.alias("weight"),
            apply_text_kernel("text", minhash.sketches, SKETCH_SCHEMA).alias("sketch"),
        ).select("id", "weight", "sketch.*")
    )
    sketches = _with_canonical_ids(sketches)

    members = _find_bucket_members(sketches.where("id = original AND n_shingles > 0"))
    candidates = materialize_lookup(
        members.groupBy("id").agg(
            F.min("leader").alias("home"),
            F.max("weight").alias("weight"),
            F.sum("size").alias("centrality"),
        )
    )
    texts = materialize(semi_join(texts, "id", candidates).distinct())
    members = _with_representatives(
        members.join(_assign_blocks(candidates, F.col("home"), block_bytes), "id")
    )

    components = _find_components(
        _compare(_build_representative_tiles(members), texts, minhash)
    )
    if not (unresolved := _find_unresolved_members(members, components)).isEmpty():
        tiles = _build_cross_component_tiles(
            _prune_unmatchable_members(unresolved, texts, minhash), block_bytes
        )
        components = _find_components(components.union(_compare(tiles, texts, minhash)))

    component = F.coalesce("root", "original")
    return sketches.join(components, F.col("original") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, groups: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Deduplicate `docs` to one unchanged row per group, keeping all rows with a null id.

    If several rows share the kept id, an arbitrary one is retained.
    """
    duplicate_ids = materialize_lookup(
        groups.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    deduplicated = semi_join(docs, doc_id, duplicate_ids.where("kept")).dropDuplicates(
        [doc_id]
    )
    return anti_join(docs, doc_id, duplicate_ids).union(deduplicated)


def _with_canonical_ids(sketches: DataFrame) -> DataFrame:
    """Add `original`, the minimum id among texts with an identical shingle set."""
    exact_duplicates = (
        sketches.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("original"), F.count("id").alias("copies"))
        .where("copies > 1")
    )
    canonical_id = F.when(F.col("id").isNotNull(), F.coalesce("original", "id"))
    joined = sketches.join(
        materialize_lookup(exact_duplicates, extra_bytes=16), "fingerprint", "left"
    )
    return joined.withColumn("original", canonical_id)


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of shared buckets, with the bucket's `size` and minimum id (`leader`)."""
    entries = sketches.select(
        "id", "weight", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    return materialize(
        entries.join(materialize_lookup(buckets.where("size > 1")), "bucket")
    )


def _assign_blocks(texts: DataFrame, group_key: Column, block_bytes: int) -> DataFrame:
    """Assign each text a `block` and drop `weight`, salting groups larger than `block_bytes`."""
    grouped = texts.withColumn("group", group_key)
    splits = grouped.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_bytes).alias("parts")
    )
    block_id = F.xxhash64(
        "group", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    )
    joined = grouped.join(
        materialize_lookup(splits.where("parts > 1")), "group", "left"
    )
    return joined.withColumn("block", block_id).drop("group", "parts", "weight")


def _with_representatives(members: DataFrame) -> DataFrame:
    """Add each bucket's most central member as its representative (`envoy`).

    Texts that share more buckets tend to match more of the other members.
    """
    tiebreaker = F.hash("bucket", "id") / 2**32
    representatives = members.groupBy("bucket").agg(
        F.max_by("id", F.col("centrality") + tiebreaker).alias("envoy")
    )
    return members.join(materialize_lookup(representatives), "bucket")


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block from its texts and their bucket representatives.

    Each text gets its own `component` and `side`, so all pairs are eligible for comparison.
    """
    member_id = F.explode(F.array("id", "envoy"))
    assignments = members.select(
        F.col("block").alias("tile"), member_id.alias("id")
    ).distinct()
    return assignments.withColumns({"component": F.col("id"), "side": F.col("id")})


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return each bucket's non-representatives if they span multiple blocks and components."""
    candidates = materialize_narrow(
        members.where("id != envoy")
        .join(components, F.col("id") == F.col("node"), "left")
        .withColumn("component", F.coalesce("root", "id"))
        .select("bucket", "id", "weight", "n_shingles", "home", "block", "component")
    )
    is_unresolved = (F.min("block") != F.max("block")) & (
        F.min("component") != F.max("component")
    )
    buckets = candidates.groupBy("bucket").agg(
        is_unresolved.alias("scattered"), F.min("n_shingles").alias("smallest")
    )
    return candidates.join(materialize_lookup(buckets.where("scattered")), "bucket")


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members whose upper bound on Jaccard similarity is below the threshold.

    At best, another text in the bucket contains all of a member's shared shingles. Even then, the
    union holds the member's unique shingles plus at least as many as the bucket's `smallest` set.
    """

    def extract_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in minhash.shingle_sets(batch)]
        )

    unique_counts = (
        semi_join(texts, "id", materialize_lookup(members.select("id").distinct()))
        .select(
            "id",
            F.explode_outer(
                apply_text_kernel("text", extract_shingles, "array<long>")
            ).alias("shingle"),
        )
        .groupBy("shingle")
        .agg(F.min("id").alias("id"), F.count("*").alias("holders"))
        .groupBy("id")
        .agg(F.count_if(F.col("holders") == 1).alias("private"))
    )
    num_shared = F.col("n_shingles") - F.col("private")
    min_union = F.col("private") + F.greatest(num_shared, "smallest")
    return materialize_narrow(
        members.join(unique_counts, "id", "left")
        .fillna({"private": 0})
        .where(
            num_shared * minhash.threshold.denominator
            >= min_union * minhash.threshold.numerator
        )
    )


def _build_cross_component_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build a tile for each block pair with texts in the same bucket but different components.

    Large components get dedicated blocks, which do not need to be compared with each other.
    """
    texts = materialize_narrow(
        members.select("id", "weight", "home", "component").distinct()
    )
    size_flags = texts.groupBy("component").agg(
        (F.sum("weight") > block_bytes / 4).alias("is_heavy")
    )
    texts = texts.join(
        materialize_lookup(size_flags.where("is_heavy")), "component", "left"
    )
    group_key = F.when(F.col("is_heavy"), F.xxhash64("component")).otherwise(
        F.col("home")
    )
    blocks = _assign_blocks(texts, group_key, block_bytes).select(
        "id", F.col("block").alias("own")
    )
    assigned_members = members.join(blocks, "id")

    target_blocks = assigned_members.groupBy("bucket", F.col("own").alias("host")).agg(
        F.min("component").alias("least"), F.max("component").alias("greatest")
    )
    side = F.when(F.col("own") == F.col("host"), F.col("id")).otherwise(F.col("own"))
    tile_id = F.xxhash64(F.least("own", "host"), F.greatest("own", "host"))
    return (
        assigned_members.join(materialize_lookup(target_blocks), "bucket")
        .where("component != least OR component != greatest")
        .select(tile_id.alias("tile"), "id", "component", side.alias("side"))
        .distinct()
    )


def _compare(seats: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare texts within each tile and return edges between the matching components.

    `seats` assigns text ids to tiles.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        old_ids = tile["component"].to_numpy()
        new_ids = minhash.connect(
            tile["text"].combine_chunks(), old_ids, tile["side"].to_numpy()
        )
        nodes, first_indices = np.unique(old_ids[old_ids != new_ids], return_index=True)
        return pa.table(
            {"node": nodes, "root": new_ids[old_ids != new_ids][first_indices]}
        )

    tiles = seats.join(texts, "id").groupBy("tile")
    return tiles.applyInArrow(compare_tile, "node long, root long")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links, "node", "root")
