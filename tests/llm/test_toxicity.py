"""Tests for weak supervision, using votes with a known distribution and held-out texts.

All abusive text here is synthetic test data.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import TOXIC_WORDS, SYLLABLES, abuse, create_documents_df, prose
from tests.rows import values
from ticklake.llm.arrays import Ragged, sigmoid
from ticklake.llm.label_model import fit_label_model
from ticklake.llm.toxicity import (
    THRESHOLD,
    fit_logistic,
    fit_toxicity_model,
    score_toxicity,
)
from ticklake.llm.training import SampleLimit
from ticklake.llm.voters import (
    ENGLISH_VOTERS,
    LexiconVoter,
    VoterEnsemble,
    mine_lexicons,
)


def generate_labeled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    return [
        ((prose, abuse)[y](rng, 60, rng.choice(list(SYLLABLES))), y) for y in labels
    ]


def create_labeled_df(spark, rows: list[tuple[str | None, int | None]]) -> DataFrame:
    texts, labels = zip(*rows)
    return spark.createDataFrame(
        pa.table({"text": texts, "label": pa.array(labels, pa.int32())})
    )


def test_label_model_recovers_accuracies_and_correlation_without_labels():
    rng = np.random.default_rng(3)
    true_labels = (rng.random(60_000) < 0.25).astype(int)
    flag_rates = np.array(
        [[0.02, 0.05, 0.01, 0.10, 0.03, 0.10], [0.7, 0.5, 0.4, 0.8, 0.6, 0.8]]
    )
    votes = (rng.random((len(true_labels), 6)) < flag_rates[true_labels]).astype(int)
    votes[:, 5] = np.where(rng.random(len(true_labels)) < 0.9, votes[:, 3], votes[:, 5])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(vote_patterns, counts, np.full(len(counts), np.nan))

    assert model.prior == pytest.approx(0.25, abs=0.01)
    assert model.flag_rates == pytest.approx(flag_rates, abs=0.02)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(0), abs=0.02
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 3]
    assert model.correlations[3, [0, 3, 5]] == pytest.approx([0, 1, 0.9], abs=0.02)
    correlated_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 1, 0, 1], [1, 0, 0, 1, 0, 1]])
    )
    assert correlated_posterior < 0.2 < 0.8 < independent_posterior


def test_partial_labels_prevent_latent_label_from_tracking_language():
    english_votes = [
        [*flags, 1, 1, 1, 0, 0, 0]
        for flags in ([1, 1, 1], [1, 1, 0], [0, 1, 1], [1, 0, 1])
    ]
    non_english_votes = [
        [0, 0, 0, 1, 1, 1, *flags] for flags in ([1, 1, 1], [1, 0, 1], [0, 0, 0])
    ]
    votes = np.array([[0] * 9, [0, 0, 1, *[0] * 6], *english_votes, *non_english_votes])
    true_labels = votes[:, 3]
    labeled_counts = np.array([3000, 20, 80, 40, 40, 20, 50, 50, 30])
    labels = np.append(true_labels, np.full(len(votes), np.nan))
    model = fit_label_model(
        np.vstack([votes, votes]),
        np.append(labeled_counts, 20 * labeled_counts),
        labels,
    )
    assert model.posteriors(votes) == pytest.approx(true_labels, abs=0.01)


def test_voters_flag_whole_words_stems_and_patterns():
    ensemble = VoterEnsemble(
        [*ENGLISH_VOTERS, LexiconVoter("stem", ["zorgado"], stem=5)]
    )
    cases = {
        "You are such an IDIOT!": {"stupidity", "personal attack"},
        "Scumble is a way of painting.": set(),
        "Shut up, id1ot.": {"dismissal", "masked abuse"},
        "Zorgas": {"stem"},
        "zorg": set(),
        None: set(),
    }
    votes = ensemble.votes(ensemble.ballots(pa.array(list(cases))).to_numpy())
    flags = [
        {voter.name for voter, vote in zip(ensemble.voters, row) if vote}
        for row in votes
    ]
    assert flags == list(cases.values())


def test_lexicon_mining_is_robust_to_near_duplicates(spark):
    repeated_text = abuse(random.Random(4), 100, "south")
    near_duplicates = [(f"{repeated_text} {i}", 1) for i in range(300)]
    lexicons = mine_lexicons(
        create_labeled_df(spark, generate_labeled_texts(4, 900) + near_duplicates)
    )
    texts, labels = zip(*generate_labeled_texts(5, 500))
    ensemble = VoterEnsemble(
        [lexicon for lexicon in lexicons if lexicon.name.startswith("leading")]
    )
    assert (ensemble.ballots(pa.array(texts)).to_numpy() > 0).tolist() == list(labels)


def test_learns_languages_not_covered_by_voters_from_partial_labels(spark):
    rows = [
        (text, y if i < 500 else None)
        for i, (text, y) in enumerate(generate_labeled_texts(6, 1500))
    ]
    rows += [(None, 1), ("", 0), ("odd label", 7)]
    model = fit_toxicity_model(
        create_labeled_df(spark, rows), label="label", bound=SampleLimit(400)
    )
    holdout_texts, labels = zip(*generate_labeled_texts(7, 400))
    assert (
        (model.scores(pa.array(holdout_texts)) >= THRESHOLD) == labels
    ).mean() >= 0.99

    long_text = prose(random.Random(8), 30_000)
    toxic_suffix_text = " ".join([long_text, *TOXIC_WORDS["east"] * 10])
    scored_df = score_toxicity(
        create_documents_df(spark, [None, "", long_text, toxic_suffix_text]), model
    )
    assert values(scored_df, "doc_id", "predicted") == list(enumerate([0, 0, 0, 1]))


def test_learns_toxic_words_too_rare_to_sample_from_full_dataset(spark):
    rng = random.Random(11)
    # Synthetic random strings simulate a long tail of toxic words.
    rare_words = ["".join(rng.choices("qxzjvw", k=9)) for _ in range(60)]
    rows = [(f"{prose(rng, 40)} {word}", 1) for word in rare_words * 10]
    rows += [(prose(rng, 40), 0) for _ in range(2400)]
    model = fit_toxicity_model(
        create_labeled_df(spark, rows), label="label", bound=SampleLimit(200)
    )
    toxic_scores = model.scores(
        pa.array([f"{prose(rng, 40)} {word}" for word in rare_words])
    )
    clean_scores = model.scores(pa.array([prose(rng, 40) for _ in range(300)]))
    assert ((toxic_scores >= THRESHOLD).sum(), (clean_scores >= THRESHOLD).sum()) == (
        len(rare_words),
        0,
    )


def test_learns_out_of_lexicon_words_without_labels(spark):
    rng = random.Random(9)
    known_terms = ["idiot", "moron", "scum", "loser", "bastard", "you idiot"]
    texts = [prose(rng, 40) for _ in range(800)]
    texts += [
        f"{prose(rng, 40)} {' '.join(rng.sample(known_terms, 3))} gronk"
        for _ in range(200)
    ]
    model = fit_toxicity_model(create_documents_df(spark, texts), label=None)
    clean_score, out_of_lexicon_score = model.scores(
        pa.array([prose(rng, 40), f"{prose(rng, 40)} gronk"])
    )
    assert clean_score < THRESHOLD < out_of_lexicon_score


def test_logistic_regression_recovers_weights_from_soft_targets():
    features = np.random.default_rng(10).random((4000, 3)) < 0.3
    feature_indices = Ragged.of_sizes(np.nonzero(features)[1], features.sum(1))
    targets = sigmoid(features @ [2.0, 0.0, 1.0] - 1)
    weights, bias = fit_logistic(
        feature_indices, np.ones(features.sum()), targets, 3, penalty=0
    )
    assert [*weights, bias] == pytest.approx([2, 0, 1, -1], abs=0.02)
