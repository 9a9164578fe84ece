"""Test the quality classifier's held-out accuracy, solver and training sample limits."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SYLLABLES, create_documents_df, junk, prose
from tests.rows import values
from ticklake.llm import quality
from ticklake.llm.arrays import Ragged
from ticklake.llm.training import (
    SampleLimit,
    text_fingerprint_columns,
    collect_training_sample,
)


def generate_labeled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.85) for _ in range(count)]
    text_specs = ((rng.randrange(30, 300), rng.choice(list(SYLLABLES))) for _ in labels)
    return [
        (junk, prose)[label](rng, *spec) for label, spec in zip(labels, text_specs)
    ], labels


def test_classifies_held_out_texts_by_quality(spark):
    texts, labels = generate_labeled_texts(23, 800)
    table = pa.table(
        {"text": [*texts, None, "", "odd"], "quality": [*labels, 1, None, 5]}
    )
    model = quality.fit_quality_model(
        spark.createDataFrame(table), bound=SampleLimit(rows=300)
    )

    texts, labels = generate_labeled_texts(24, 400)
    rng = random.Random(25)
    docs = create_documents_df(
        spark, [*texts, prose(rng, 80_000), junk(rng, 80_000), None, ""]
    )
    scored = quality.score_quality(docs, model).orderBy("doc_id").toPandas()
    assert (scored["predicted"][:400] == labels).mean() >= 0.99
    assert scored["predicted"][400:402].tolist() == [1, 0]
    assert (
        scored["score"].between(0, 1).all()
        and scored["score"][402] == scored["score"][403]
    )
    accepted_ids = scored.query("predicted == 1")["doc_id"].tolist()
    assert values(quality.filter_by_quality(docs, model), "doc_id") == accepted_ids


@pytest.mark.parametrize(("label", "accepted"), [(None, 1), (1, 1), (0, 0)])
def test_training_handles_single_class_or_no_labels(spark, label, accepted):
    docs = create_documents_df(spark, ["some text"]).withColumn("quality", F.lit(label))
    assert (
        quality.filter_by_quality(docs, quality.fit_quality_model(docs)).count()
        == accepted
    )


def test_log_count_ratios_are_signed_by_class_and_zero_for_unseen_ngrams():
    ratios = quality.log_count_ratios(
        np.array([[8.0, 2, 0, 0], [0, 20, 80, 0]]), smoothing=1
    )
    assert ratios == pytest.approx([-np.log(9), 0, np.log(9), 0])


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(26)
    features = rng.standard_normal((80, 3))
    labels = np.sign(features @ [1, -2, 0] + 0.5 + rng.standard_normal(80))
    feature_indices = Ragged.of_sizes(np.tile(np.arange(3), 80), [3] * 80)
    weights, bias = quality.dual_coordinate_descent(
        feature_indices,
        features.ravel(),
        labels,
        3,
        cost=0.5,
        tolerance=1e-8,
        max_passes=5000,
    )

    def compute_loss(params: np.ndarray) -> float:
        hinge_losses = np.maximum(0, 1 - labels * (features @ params[:3] + params[3]))
        return params @ params / 2 + 0.5 * hinge_losses.sum()

    fitted_params = np.append(weights, bias)
    assert all(
        compute_loss(fitted_params) <= compute_loss(fitted_params + step)
        for step in rng.normal(0, 0.01, (500, 4))
    )


@pytest.mark.parametrize(
    ("bound", "per_class"),
    [(SampleLimit(rows=40), [20, 10]), (SampleLimit(text_bytes=48), [6, 6])],
)
def test_training_sample_respects_limits_and_retains_minority_class(
    spark, bound, per_class
):
    text_id = F.col("id") % 500
    df = spark.range(5000).select(
        F.format_string("%04d", text_id).alias("text"),
        (text_id < 10).cast("int").alias("target"),
    )
    targets = df.select(*text_fingerprint_columns(), "target")
    features, labels = collect_training_sample(
        df, targets, quality.ngram_indicators, bound
    )
    assert np.bincount(labels.astype(int)).tolist() == per_class
    assert len({tuple(features[row]) for row in range(len(features))}) == sum(per_class)
