"""Shared text classifier training helpers: counts over all labelled rows and bounded sampling."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.arrays import Ragged
from ticklake.llm.batches import apply_text_kernel, text_slices
from ticklake.storage.scratch import materialize


@dataclass(frozen=True)
class SampleLimit:
    """Maximum number of rows and text bytes passed to a single-machine solver."""

    rows: int = 20_000
    text_bytes: int = 16 * 2**20


def count_buckets_by_class(
    df: DataFrame,
    n_classes: int,
    bucket_fn: Callable[[pa.Array], np.ndarray],
    bits: int,
) -> np.ndarray:
    """Count hash bucket occurrences in `text` per `label`. Labels must be less than `n_classes`.

    Counts are pre-aggregated per partition, so neither the shuffle nor the result grows with the
    number of rows in a class.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(partial(np.zeros, 2**bits, np.int64))
        for batch in batches:
            labels = batch["label"].to_numpy()
            for label in np.unique(labels).tolist():
                texts = batch["text"].filter(labels == label)
                for row_slice in text_slices(texts):
                    np.add.at(counts[label], bucket_fn(texts[row_slice]), 1)
        for label, class_counts in counts.items():
            buckets = np.flatnonzero(class_counts)
            yield pa.record_batch(
                {"cell": (label << bits) + buckets, "count": class_counts[buckets]}
            )

    partial_counts = df.select("text", "label").mapInArrow(
        count_partition, "cell long, count long"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(n_classes << bits)
    matrix[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return matrix.reshape(n_classes, 2**bits)


def text_fingerprint_columns() -> list[Column]:
    """Return the `text_hash` and `text_bytes` columns that identify a `text` during sampling."""
    return [
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("text_bytes"),
    ]


def collect_training_sample(
    texts: DataFrame,
    targets: DataFrame,
    feature_fn: Callable[[pa.Array], Ragged],
    limit: SampleLimit,
) -> tuple[Ragged, np.ndarray]:
    """Collect features and targets for a deterministic, stratified sample of distinct texts.

    `targets` holds each text's `text_fingerprint_columns` and a `target` from 0 to 1. Texts are
    deduplicated and their targets averaged. Each class is capped at half of `limit`, so the
    majority class cannot displace the minority class.
    """
    sampled_targets = texts.sparkSession.createDataFrame(
        _select_stratified_sample(targets, limit)
    )
    features = apply_text_kernel(
        "text", lambda batch: feature_fn(batch).to_arrow(), "array<int>"
    )
    sample = (
        texts.select("text", *text_fingerprint_columns())
        .join(F.broadcast(sampled_targets), "text_hash")
        .select("text_hash", "text", "target")
        .distinct()
        .select("text_hash", "target", features.alias("features"))
        .toArrow()
        .sort_by("text_hash")
    )
    return (
        Ragged.from_arrow(sample["features"].combine_chunks()),
        sample["target"].to_numpy(),
    )


def _select_stratified_sample(targets: DataFrame, limit: SampleLimit) -> pa.Table:
    """Select the texts with the smallest hashes, up to half of `limit` per class."""
    max_class_bytes = limit.text_bytes // 2
    deduplicated = materialize(
        targets.where(F.col("text_bytes") <= max_class_bytes)
        .groupBy("text_hash", "text_bytes")
        .agg(F.round(F.avg("target"), 9).alias("target"))
    )
    is_positive = F.col("target") >= 0.5
    class_samples = []
    for in_class in (is_positive, ~is_positive):
        candidates = (
            deduplicated.where(in_class)
            .orderBy("text_hash")
            .limit(limit.rows // 2)
            .toArrow()
        )
        n_rows = np.searchsorted(
            np.cumsum(candidates["text_bytes"].to_numpy()), max_class_bytes, "right"
        )
        class_samples.append(candidates.select(["text_hash", "target"])[:n_rows])
    return pa.concat_tables(class_samples).combine_chunks()
