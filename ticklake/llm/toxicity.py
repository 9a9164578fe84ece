"""A toxicity classifier trained by weak supervision.

1. Mine lexicons from most of the labelled rows, if any, and add them to the hand-written voters.
2. Apply all voters to every training text, labelled or not, and count each ballot (vote pattern).
3. Fit a label model to those counts to learn the voters' accuracies and correlations. Rows used
   for mining are excluded, since they would overstate the accuracy of the mined lexicons.
4. Count words and stems over all texts to select the terms associated with the posterior labels.
5. Fit a logistic regression over these terms on a bounded sample. Terms too rare for it get
   count-based weights. Scoring uses only this classifier, so it detects terms that no voter lists.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.arrays import (
    Ragged,
    to_code_points,
    folded_alphanumeric,
    ngram_buckets,
    sigmoid,
    merge_sorted_buckets,
    translate,
    word_hashes,
)
from ticklake.llm.batches import apply_text_kernel, slice_batches
from ticklake.llm.joins import materialize_lookup
from ticklake.llm.label_model import LabelModel, fit_label_model
from ticklake.llm.training import (
    SampleLimit,
    text_fingerprint_columns,
    collect_training_sample,
)
from ticklake.llm.voters import (
    ENGLISH_VOTERS,
    STEM_LENGTHS,
    VoterEnsemble,
    Voter,
    mine_lexicons,
)
from ticklake.storage.scratch import materialize

BUCKET_BITS = 31
THRESHOLD = 0.3

# One in this many labelled texts is held out from lexicon mining to anchor the label model.
_ANCHOR_INTERVAL = 4

# Select a term if the mean label of its texts is this many standard errors above the base rate.
_MIN_STANDARD_ERRORS = 4.0

# Empty non-toxic texts added to every sample, so the bias is defined even for an empty sample.
_EMPTY_TEXT_PSEUDO_COUNT = 3

# Number of text slices whose term counts a task pre-aggregates before emitting them.
_SLICES_PER_AGGREGATION = 16

_COUNT_COLUMNS = ("texts", "toxic", "strength")


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier, with the voters and label model used to train it.

    Only terms associated with toxic training texts have weights.
    """

    terms: np.ndarray
    weights: np.ndarray
    bias: float
    voters: tuple[Voter, ...]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where higher means more likely toxic."""
        columns, values = _build_features(term_buckets(texts), self.terms)
        return sigmoid(
            columns.holding(self.weights[columns.values] * values).sums() + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    text: str = "text",
    label: str | None = "toxic",
    voters: Sequence[Voter] = ENGLISH_VOTERS,
    penalty: float = 0.5,
    bound: SampleLimit = SampleLimit(),
) -> ToxicityModel:
    """Train a model on all texts. Rows whose `label` is not 0 or 1 are treated as unlabelled.

    `penalty` is the classifier's L1 regularisation strength, and `bound` limits its sample size.
    If the training data has no toxic examples, every text scores low.
    """
    raw_label = F.lit(None).cast("int") if label is None else F.col(label).cast("int")
    train_df = docs.select(
        F.col(text).alias("text"),
        F.when(raw_label.isin(0, 1), raw_label).alias("label"),
    )
    is_mined = F.col("label").isNotNull() & (F.xxhash64("text") % _ANCHOR_INTERVAL != 0)
    ensemble = VoterEnsemble([*voters, *mine_lexicons(train_df.where(is_mined))])

    ballot = apply_text_kernel("text", ensemble.ballots, "int")
    ballots_df = materialize(
        train_df.select(
            *text_fingerprint_columns(),
            "label",
            is_mined.alias("mined"),
            ballot.alias("ballot"),
        )
    )
    label_model = _fit_label_model(ballots_df.where("NOT mined"), ensemble)

    target = F.coalesce("label", _posterior(F.col("ballot"), ensemble, label_model))
    targets_df = materialize_lookup(
        ballots_df.withColumn("target", target)
        .groupBy("text_hash", "text_bytes")
        .agg(F.round(F.avg("target"), 9).alias("target"), F.count("*").alias("copies"))
    )
    texts = train_df.select("text", *text_fingerprint_columns()).join(
        targets_df, ["text_hash", "text_bytes"]
    )
    n_toxic, n_texts = targets_df.agg(F.round(F.sum("target"), 6), F.count("*")).first()
    base_rate = ((n_toxic or 0) + 1) / (n_texts + 2)
    significant_terms = materialize(
        _aggregate_term_stats(texts).where(_is_significant(base_rate))
    )
    terms = np.sort(significant_terms.select("term").toArrow()["term"].to_numpy())

    buckets, targets = collect_training_sample(
        train_df, targets_df, term_buckets, bound
    )
    weights, bias = fit_logistic(
        *_build_features(buckets, terms), targets, len(terms), penalty
    )
    # Correct for oversampling the minority class, which shifts all log odds by the same amount.
    bias += _log_odds(label_model.prior) - _log_odds(_smoothed_mean(targets))
    nonzero = weights > 0
    model = ToxicityModel(
        terms[nonzero], weights[nonzero], bias, ensemble.voters, label_model
    )
    return _add_rare_term_weights(model, texts, significant_terms, base_rate)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `score` and `predicted` (1 if `score >= threshold`). Empty texts score lowest."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    score = apply_text_kernel(
        text, lambda texts: pa.array(model_bc.value.scores(texts)), "double"
    )
    scored = docs.withColumn("score", score)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def term_buckets(texts: pa.Array) -> Ragged:
    """Return the sorted hash buckets of each text's words and stems, one per occurrence."""
    code_points = translate(to_code_points(texts), folded_alphanumeric)
    buckets_by_kind = []
    for stem in (None, *STEM_LENGTHS):
        terms = word_hashes(code_points, stem)
        buckets_by_kind.append(
            ngram_buckets(terms.holding(terms.values + (stem or 0)), 1, BUCKET_BITS)
        )
    return merge_sorted_buckets(buckets_by_kind, BUCKET_BITS)


def fit_logistic(
    columns: Ragged,
    values: np.ndarray,
    targets: np.ndarray,
    n_features: int,
    penalty: float,
    max_iter: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse rows and soft targets by Newton coordinate descent.

    Weights are constrained to be non-negative, so benign words cannot offset abusive ones.
    """
    column_order = np.argsort(columns.values, kind="stable")
    column_sizes = np.bincount(columns.values, minlength=n_features)
    rows = Ragged.of_sizes(
        columns.spread(np.arange(len(columns)))[column_order], column_sizes
    )
    entries = rows.holding(values[column_order])
    targets = np.append(targets, np.zeros(_EMPTY_TEXT_PSEUDO_COUNT))
    weights, bias, margins = np.zeros(n_features), 0.0, np.zeros(len(targets))

    def newton_step(
        indices: np.ndarray | slice, inputs: np.ndarray | float, l1_penalty: float
    ) -> float:
        probs = sigmoid(margins[indices])
        gradient = np.sum((probs - targets[indices]) * inputs) + l1_penalty
        return -gradient / max(
            np.sum(probs * (1 - probs) * inputs**2), abs(gradient), 1e-12
        )

    for _ in range(max_iter):
        prev_margins = margins.copy()
        margins += (step := newton_step(slice(None), 1.0, 0.0))
        bias += step
        neg_gradients = rows.holding(
            (targets - sigmoid(margins))[rows.values] * entries.values
        ).sums()
        active_set = np.flatnonzero((weights > 0) | (neg_gradients > penalty))
        for column in active_set[
            np.argsort(-neg_gradients[active_set], kind="stable")
        ].tolist():
            step = max(
                newton_step(rows[column], entries[column], penalty), -weights[column]
            )
            weights[column] += step
            margins[rows[column]] += step * entries[column]
        if np.abs(margins - prev_margins).max() < 1e-3:
            break
    return weights, float(bias)


def _fit_label_model(ballots_df: DataFrame, ensemble: VoterEnsemble) -> LabelModel:
    """Fit the label model on ballot counts, counting duplicate texts once.

    At most three rows per possible ballot are collected to the driver.
    """
    counts = ballots_df.groupBy("ballot", "label").agg(
        F.count_distinct("text_hash").alias("texts")
    )
    counts = counts.toArrow().sort_by([("ballot", "ascending"), ("label", "ascending")])
    labels = counts["label"].cast(pa.float64()).to_numpy()
    votes = ensemble.votes(counts["ballot"].to_numpy())
    return fit_label_model(votes, counts["texts"].to_numpy(), labels)


def _posterior(
    ballot: Column, ensemble: VoterEnsemble, label_model: LabelModel
) -> Column:
    @F.arrow_udf("double")
    def posterior(ballots: pa.Array) -> pa.Array:
        return pa.array(label_model.posteriors(ensemble.votes(ballots.to_numpy())))

    return posterior(ballot)


def _aggregate_term_stats(
    texts: DataFrame, missed_by: ToxicityModel | None = None
) -> DataFrame:
    """Return the text count (`texts`), target sum (`toxic`) and feature sum (`strength`) per term.

    Rows are weighted by `1 / copies`, so duplicate texts count once. If `missed_by` is given, only
    texts that it classifies as non-toxic are included. Scoring them here avoids a second Python
    worker per task.
    """

    def sum_by_term(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("term", use_threads=False).aggregate(
            [(c, "sum") for c in _COUNT_COLUMNS]
        )
        return pa.table(
            {"term": sums["term"], **{c: sums[f"{c}_sum"] for c in _COUNT_COLUMNS}}
        )

    def count_slice(batch: pa.RecordBatch) -> pa.Table:
        buckets = term_buckets(batch["text"])
        terms, frequencies = _compute_term_frequencies(buckets, buckets.sizes)
        weights = terms.spread(1 / batch["copies"].to_numpy())
        counts = (
            weights,
            weights * terms.spread(batch["target"].to_numpy()),
            weights * frequencies,
        )
        return sum_by_term(pa.table([terms.values, *counts], ["term", *_COUNT_COLUMNS]))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        if missed_by is not None:
            slices = (
                batch.filter(missed_by.scores(batch["text"]) < THRESHOLD)
                for batch in slices
            )
        partial_counts = map(count_slice, filter(len, slices))
        while chunk := list(islice(partial_counts, _SLICES_PER_AGGREGATION)):
            yield from sum_by_term(pa.concat_tables(chunk)).to_batches()

    return (
        texts.select("text", "target", "copies")
        .mapInArrow(
            count_partition, "term int, texts double, toxic double, strength double"
        )
        .groupBy("term")
        .agg(*(F.round(F.sum(name), 6).alias(name) for name in _COUNT_COLUMNS))
    )


def _is_significant(base_rate: float) -> Column:
    """Test whether a term's toxic rate (`toxic / texts`) is significantly above `base_rate`.

    Uses the deviance in place of the squared z-score, which one text of a rare class can inflate.
    """

    def deviance_term(observed: Column, rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (F.col("texts") * rate))
        ).otherwise(0)

    n_toxic = F.col("toxic")
    n_clean = F.col("texts") - F.col("toxic")
    deviance = 2 * (
        deviance_term(n_toxic, base_rate) + deviance_term(n_clean, 1 - base_rate)
    )
    return (n_toxic > F.col("texts") * base_rate) & (
        deviance >= _MIN_STANDARD_ERRORS**2
    )


def _add_rare_term_weights(
    model: ToxicityModel,
    texts: DataFrame,
    significant_terms: DataFrame,
    base_rate: float,
) -> ToxicityModel:
    """Add count-based weights for significant terms that were too rare in the training sample.

    Only the model's false negatives count as evidence for a term, so benign words that co-occur
    with known abuse gain no weight. If a term's false negatives outnumber its non-toxic texts, it
    is weighted so that the term alone raises a text's predicted odds to that ratio.
    """
    clean_counts = significant_terms.select(
        "term", (F.col("texts") - F.col("toxic")).alias("clean")
    )
    margin = F.log((F.col("toxic") + 1) / (F.col("clean") + 1)) - model.bias
    rare_terms = (
        _aggregate_term_stats(texts.where("target >= 0.5"), missed_by=model)
        .join(clean_counts, "term")
        .withColumn("strength", F.col("strength") / F.col("texts"))
        .withColumn("texts", F.col("toxic") + F.col("clean"))
        .where(_is_significant(base_rate) & (F.col("toxic") > F.col("clean")))
        .select("term", (margin / F.col("strength")).alias("weight"))
        .toArrow()
    )
    terms, indices = np.unique(
        np.append(model.terms, rare_terms["term"].to_numpy()), return_inverse=True
    )
    weights = np.zeros(len(terms))
    np.maximum.at(
        weights, indices, np.append(model.weights, rare_terms["weight"].to_numpy())
    )
    return replace(model, terms=terms, weights=weights)


def _smoothed_mean(targets: np.ndarray) -> float:
    return (targets.sum() + 1) / (len(targets) + 2)


def _log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))


def _build_features(buckets: Ragged, terms: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return sparse feature rows as indices into `terms` and their scaled term frequencies."""
    indices = pc.index_in(buckets.values, pa.array(terms)).fill_null(-1).to_numpy()
    return _compute_term_frequencies(
        buckets.holding(indices).where(indices >= 0), buckets.sizes
    )


def _compute_term_frequencies(
    term_ids: Ragged, text_sizes: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct terms and square-root counts, with mild length normalisation."""
    is_first = ~term_ids.repeats()
    columns = term_ids.where(is_first)
    counts = np.diff(np.flatnonzero(is_first), append=len(is_first))
    return columns, np.sqrt(counts) * columns.spread((1 + text_sizes / 300) ** -0.25)
