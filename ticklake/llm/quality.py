"""Text quality classifier using a support vector machine over naive Bayes features.

The method is NBSVM, from Wang and Manning, "Baselines and Bigrams" (2012). Each n-gram indicator is
scaled by its log-count ratio between good and bad texts, using counts that Spark aggregates over
all labelled rows. The hinge loss is then minimised on a bounded sample by dual coordinate descent,
as in Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).

Features are n-grams of words and word shapes. Shapes capture vocabulary-independent signs of low
quality: all-caps text, runs of symbols, navigation menus and repetition.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.arrays import (
    SEPARATOR,
    Ragged,
    to_code_points,
    ngram_buckets,
    sigmoid,
    merge_sorted_buckets,
    translate,
    word_hashes,
)
from ticklake.llm.batches import apply_text_kernel
from ticklake.llm.training import (
    SampleLimit,
    count_buckets_by_class,
    text_fingerprint_columns,
    collect_training_sample,
)

WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3, 4)
BUCKET_BITS = 20
THRESHOLD = 0.3

# A text on the margin of its class gets a score of 0.95 or 0.05.
_LOG_ODDS_AT_MARGIN = 3.0


@dataclass(frozen=True)
class QualityModel:
    """NBSVM model with one weight per n-gram bucket (4 MiB total), scaled by log-count ratio."""

    weights: np.ndarray
    squared_ratios: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return a quality score from 0 to 1 for each text, where higher is better."""
        features = ngram_indicators(texts)
        dot_products = features.holding(self.weights.take(features.values)).sums()
        norms = _l2_norms(features.holding(self.squared_ratios.take(features.values)))
        return sigmoid(_LOG_ODDS_AT_MARGIN * (dot_products / norms + self.bias))


def fit_quality_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "quality",
    cost: float = 1.0,
    smoothing: float = 1.0,
    bound: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train on rows whose `label` is 1 (good) or 0 (bad), ignoring all others.

    `cost` is the SVM's C parameter, which trades off hinge loss against regularisation. `bound`
    limits the solver's training sample. With no labelled rows, the model scores every text 0.5.
    """
    labelled = docs.select(
        F.col(text).alias("text"), F.col(label).cast("int").alias("label")
    )
    labelled = labelled.where(F.col("label").isin(0, 1))
    counts = count_buckets_by_class(
        labelled, 2, lambda texts: ngram_indicators(texts).values, BUCKET_BITS
    )
    ratios = log_count_ratios(counts, smoothing)

    targets = labelled.select(
        *text_fingerprint_columns(), F.col("label").alias("target")
    )
    features, sample_labels = collect_training_sample(
        labelled, targets, ngram_indicators, bound
    )
    scaled = ratios.take(features.values)
    scaled /= features.spread(_l2_norms(features.holding(scaled**2)).astype(np.float32))
    weights, bias = dual_coordinate_descent(
        features, scaled, np.where(sample_labels >= 0.5, 1.0, -1.0), len(ratios), cost
    )
    return QualityModel((weights * ratios).astype(np.float32), ratios**2, bias)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`). Empty texts use only the bias."""
    scored = docs.withColumn("score", _score(docs, model, text))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep rows that score at least `threshold`, without adding columns."""
    return docs.where(_score(docs, model, text) >= threshold)


def ngram_indicators(texts: pa.Array) -> Ragged:
    """Return the distinct hash buckets of each text's word and word shape n-grams."""
    chars = to_code_points(texts)
    words = word_hashes(translate(chars, _normalize_char))
    char_shapes = translate(chars, _char_shape)
    shapes = word_hashes(char_shapes.where(~char_shapes.repeats()))
    shapes = shapes.holding(np.where(words.repeats(), np.uint64(1), shapes.values))
    buckets = merge_sorted_buckets(
        [ngram_buckets(words, length, BUCKET_BITS) for length in WORD_NGRAMS]
        + [ngram_buckets(shapes, length, BUCKET_BITS) for length in SHAPE_NGRAMS],
        BUCKET_BITS,
    )
    return buckets.where(~buckets.repeats())


def log_count_ratios(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return the log ratio of each bucket's relative frequency in class 1 to that in class 0.

    Smoothing is proportional to class size, so an unseen n-gram has a log ratio of 0.
    """
    totals = np.maximum(counts.sum(1, keepdims=True), 1)
    negative_freqs, positive_freqs = counts / totals + smoothing / totals.min()
    return np.log(positive_freqs / negative_freqs).astype(np.float32)


def dual_coordinate_descent(
    feature_indices: Ragged,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with hinge loss on sparse rows and return its weights and bias.

    `labels` are +1 or -1. Each step solves the dual problem exactly for one row's multiplier. Stops
    after a pass in which no projected gradient exceeds `tolerance`, or after `max_passes`.
    """
    rows = feature_indices.holding(values)
    hessian_diag = rows.holding(values**2).sums() + 1
    weights = np.zeros(num_features)
    bias = 0.0
    alphas = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            indices = feature_indices[row]
            row_values = rows[row]
            old_alpha = alphas[row]
            gradient = labels[row] * (weights.take(indices) @ row_values + bias) - 1
            new_alpha = min(max(old_alpha - gradient / hessian_diag[row], 0.0), cost)
            if new_alpha != old_alpha:
                max_gradient, alphas[row] = max(max_gradient, abs(gradient)), new_alpha
                weights[indices] += (new_alpha - old_alpha) * labels[row] * row_values
                bias += (new_alpha - old_alpha) * labels[row]
        if max_gradient <= tolerance:
            break
    return weights, float(bias)


def _score(docs: DataFrame, model: QualityModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_kernel(
        text, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )


def _l2_norms(squared_values: Ragged) -> np.ndarray:
    """Return smoothed L2 norms, used to keep margins from growing with text length."""
    return np.sqrt(squared_values.sums() + 1)


def _normalize_char(char: str) -> int:
    return SEPARATOR if char.isspace() else ord(char.lower()[0]) + 1


def _char_shape(char: str) -> int:
    """Return a character's shape code. With runs collapsed, "Hello!!" is "Aa!", "3rd" is "0a"."""
    if char.isalnum():
        char = "A" if char.isupper() else "a" if char.isalpha() else "0"
    return SEPARATOR if char.isspace() else ord(char) + 1
