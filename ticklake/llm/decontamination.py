"""Find benchmark passages in training documents by spaced-seed hashing.

A mask such as 1110010111 hashes only the words at its 1 positions, so a passage with a few
substituted words still shares a seed with its original. Both sides are joined on the seed, and
each row carries the context words needed to verify the hit. The corpus is scanned once, and a
Bloom filter of the benchmark seeds drops nearly all corpus seeds before the join.

Words are case-insensitive runs of letters and digits, and are compared by hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklake.functions.columns import evaluate_once
from ticklake.llm.arrays import (
    Ragged,
    to_code_points,
    folded_alphanumeric,
    masked_hashes,
    translate,
    word_hashes,
)
from ticklake.llm.batches import slice_batches
from ticklake.llm.joins import materialize_lookup, anti_join, with_lookup_columns

# Caps the Bloom filter at 64 MiB. A larger benchmark only raises the false positive rate.
MAX_FILTER_WORDS = 2**23

# Padding for positions in a seed's context window that fall outside the text.
_NO_WORD = 0


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect every overlap.

    An overlap is `window` consecutive words of a benchmark item that appear in a document with at
    most `max_substitutions` substitutions. A shorter item must match exactly and in full. An item
    shorter than every mask never matches, since it could occur by chance.
    """

    window: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "11001110011")

    def __post_init__(self) -> None:
        if self.reach + self.window >= 64:
            raise ValueError("The words around a seed must fit the bits of a long.")
        placements = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.max_substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(f"No mask survives substitutions at {substituted}.")

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of an overlap that contains it."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find document passages that overlap the `text` of a benchmark item. Ids must be integers.

    Returns `doc_id`, `item_id` and the zero-based word range [`first_word`, `end_word`).
    Text shared by several items is attributed to the smallest `item_id`.
    """
    item_seeds = materialize_lookup(
        _generate_seed_rows(
            benchmark.select(F.col("item_id").alias("id"), "text"), seeds
        )
        .groupBy("seed", F.col("words").alias("item_words"))
        .agg(F.min("id").alias("item_id")),
        extra_bytes=4 * (seeds.reach + seeds.window) + 16,
    )
    bloom = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(item_seeds))
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    hits = _generate_seed_rows(texts, seeds, bloom).join(item_seeds, "seed")
    return _merged(_verify_hits(hits, seeds))


def mark_contaminated(
    docs: DataFrame, overlaps: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Add `contaminated`, `n_passages`, and the longest passage's `item_id` and `overlap_words`.

    Ties are broken by the smallest `item_id`. Rows with the same id, including null, are treated
    as one document.
    """
    length = F.col("end_word") - F.col("first_word")
    summaries = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_passages"),
        F.min_by("item_id", F.struct(-length, "item_id")).alias("item_id"),
        F.max(length).alias("overlap_words"),
    )
    return with_lookup_columns(
        docs,
        doc_id,
        materialize_lookup(summaries),
        lambda summary: {
            "contaminated": summary.isNotNull(),
            "n_passages": F.coalesce(summary["n_passages"], F.lit(0)),
            "item_id": summary["item_id"],
            "overlap_words": F.coalesce(summary["overlap_words"], F.lit(0)),
        },
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Drop the rows that `mark_contaminated` would flag and return the rest unchanged."""
    return anti_join(
        docs, doc_id, materialize_lookup(overlaps.select("doc_id").distinct())
    )


def _generate_seed_rows(
    texts: DataFrame, seeds: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Emit a row for each mask and word position whose seed passes the optional Bloom filter."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = word_hashes(
                translate(to_code_points(batch["text"]), folded_alphanumeric)
            )
            for mask in seeds.masks:
                hashes = masked_hashes(words, mask)
                candidate_idx = _probe_bloom_filter(
                    hashes.values, bloom.value if bloom else None
                )
                rows = np.searchsorted(hashes.offsets, candidate_idx, "right") - 1
                starts = candidate_idx - hashes.offsets[rows] - seeds.reach
                contexts = _extract_word_windows(
                    words, rows, starts, seeds.reach + seeds.window
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"].take(rows),
                        "seed": hashes.values[candidate_idx].view(np.int64),
                        "first_word": starts,
                        "words": contexts,
                    }
                )

    return texts.withColumn("id", F.col("id").cast("long")).mapInArrow(
        extract_seeds, "id long, seed long, first_word long, words array<int>"
    )


def _extract_word_windows(
    words: Ragged, rows: np.ndarray, starts: np.ndarray, count: int
) -> pa.ListArray:
    positions = starts[:, None] + np.arange(count)
    in_bounds = (positions >= 0) & (positions < words.sizes[rows, None])
    hashes = words.values.take(
        words.offsets[rows, None] + positions, mode="clip"
    ).astype(np.int32)
    values = np.where(in_bounds, hashes | 1, _NO_WORD).ravel()
    return Ragged.of_sizes(values, np.full(len(rows), count)).to_arrow()


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each seed sets four bits of one 64-bit block."""
    n_blocks = min(1 << (8 * item_seeds.count()).bit_length(), MAX_FILTER_WORDS)

    @F.arrow_udf("long")
    def compute_bloom_bits(hashes: pa.Array) -> pa.Array:
        return pa.array(_bloom_bits(hashes.to_numpy().view(np.uint64)).view(np.int64))

    blocks = (
        item_seeds.groupBy(F.col("seed").bitwiseAND(n_blocks - 1).alias("slot"))
        .agg(F.bit_or(compute_bloom_bits("seed")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(n_blocks, np.uint64)
    bloom[blocks["slot"].to_numpy()] = blocks["bits"].to_numpy().view(np.uint64)
    return bloom


def _bloom_bits(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (hashes >> shift & 63) for shift in (40, 46, 52, 58)]
    )


def _probe_bloom_filter(hashes: np.ndarray, bloom: np.ndarray | None) -> np.ndarray:
    if bloom is None:
        return np.arange(len(hashes))
    blocks = bloom.take(hashes.view(np.int64) & (len(bloom) - 1))
    candidate_idx = np.flatnonzero(blocks != 0)
    bits = _bloom_bits(hashes[candidate_idx])
    return candidate_idx[blocks[candidate_idx] & bits == bits]


def _verify_hits(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return the word span covered by overlaps around each hit, dropping hits that have none."""
    positions = range(seeds.reach + seeds.window)
    doc_words = F.col("words")
    item_words = F.col("item_words")
    match_masks = hits.select(
        F.col("id").alias("doc_id"),
        "item_id",
        "first_word",
        _pack_bits([doc_words[pos] == item_words[pos] for pos in positions]).alias(
            "equal"
        ),
        _pack_bits([doc_words[pos] != _NO_WORD for pos in positions]).alias("in_doc"),
        _pack_bits([item_words[pos] != _NO_WORD for pos in positions]).alias("in_item"),
    )
    length = F.least(F.bit_count("in_item"), F.lit(seeds.window))
    min_matches = F.when(length < seeds.window, length).otherwise(
        length - seeds.max_substitutions
    )

    def match_window_at(start: int) -> Column:
        window_mask = F.col("in_item").bitwiseAND((2**seeds.window - 1) << start)
        return F.when(
            (F.getbit(window_mask, F.lit(start)) == 1)
            & (F.bit_count(window_mask.bitwiseAND(F.col("in_doc"))) == length)
            & (F.bit_count(window_mask.bitwiseAND(F.col("equal"))) >= min_matches),
            F.col("first_word") + start,
        )

    starts = F.array(*map(match_window_at, range(seeds.reach + 1)))
    spans = match_masks.withColumn("starts", evaluate_once(starts)).select(
        "doc_id",
        "item_id",
        F.array_min("starts").alias("first_word"),
        (F.array_max("starts") + length).alias("end_word"),
    )
    return spans.dropna(subset="first_word").distinct()


def _pack_bits(flags: list[Column]) -> Column:
    return sum(F.shiftleft(flag.cast("long"), pos) for pos, flag in enumerate(flags))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each document and item."""
    window_spec = Window.partitionBy("doc_id", "item_id").orderBy(
        "first_word", "end_word"
    )
    prev_max_end = F.max("end_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", F.col("first_word") > prev_max_end)
        .withColumn("passage", F.count_if("is_apart").over(window_spec))
        .groupBy("doc_id", "item_id", "passage")
        .agg(
            F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
        )
        .drop("passage")
    )
