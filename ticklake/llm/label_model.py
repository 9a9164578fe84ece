"""Generative label model that combines noisy labelling function votes into a posterior label.

Based on Ratner et al., "Data Programming" (2016). Each labelling function (LF) flags a text or
abstains, with probabilities conditioned on the latent label. To avoid double-counting correlated
errors, each LF may also depend on one other LF. The dependencies form a Chow-Liu tree (1968) and
are learned jointly with the probabilities by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np

from ticklake.llm.arrays import sigmoid

_PSEUDO_COUNT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Fitted vote statistics and dependency structure of the labelling functions.

    `joint[y, i, j, a, b]` is the expected number of texts with label `y` where LF `i` votes `a`
    and LF `j` votes `b`. `parents[i]` is the LF that `i` depends on, or `i` itself for a root.
    """

    joint: np.ndarray
    parents: np.ndarray

    @property
    def prior(self) -> float:
        """Prior probability of label 1."""
        return float(self.joint[1].sum() / self.joint.sum())

    @property
    def flag_rates(self) -> np.ndarray:
        """Flag probability by label and LF: false positive rates, then true positive rates."""
        vote_counts = np.einsum("yiiab->yia", self.joint)
        return vote_counts[..., 1] / vote_counts.sum(-1)

    @property
    def accuracies(self) -> np.ndarray:
        """Precision of each LF: the fraction of its flags that are correct."""
        false_pos, true_pos = self.flag_rates * [[1 - self.prior], [self.prior]]
        return true_pos / (true_pos + false_pos)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise LF correlations, conditioned on the label."""
        joint_rates = self.joint[..., 1, 1] / self.joint.sum((-2, -1))
        class_covariances = (
            joint_rates - self.flag_rates[:, :, None] * self.flag_rates[:, None, :]
        )
        covariances = np.tensordot([1 - self.prior, self.prior], class_covariances, 1)
        stddevs = np.sqrt(
            [1 - self.prior, self.prior] @ (self.flag_rates - self.flag_rates**2)
        )
        return covariances / np.outer(stddevs, stddevs)

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of binary votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parents):
            counts = self.joint[:, lf, parent]
            if parent == lf:
                counts = np.repeat(counts.sum(-1, keepdims=True), 2, axis=-1)
            likelihoods = (counts / counts.sum(1, keepdims=True))[
                :, votes[:, lf], votes[:, parent]
            ]
            log_odds += np.log(likelihoods[1] / likelihoods[0])
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, num_iterations: int = 200
) -> LabelModel:
    """Fit the model by EM on distinct rows of `votes`, weighted by `counts`.

    `labels` holds each row's true label, or NaN if unknown. Unguided, EM would fit the latent label
    to whatever best explains the votes, such as the language. To prevent this, it initially treats
    every flag as correct and propagates known labels to unlabelled rows with the same votes.
    """
    num_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], axis=-1).reshape(len(votes), 2 * num_lfs)
    posteriors = votes.any(1).astype(float)
    pattern_ids = np.unique(votes, axis=0, return_inverse=True)[1]
    num_labelled, num_pos = (
        np.bincount(pattern_ids, counts * mask)[pattern_ids]
        for mask in (labels >= 0, labels == 1)
    )
    for _ in range(num_iterations):
        posteriors = np.where(
            np.isnan(labels), (num_pos + posteriors) / (num_labelled + 1), labels
        )
        class_weights = counts * (1 - posteriors), counts * posteriors
        pair_counts = np.stack(
            [one_hot.T * weights @ one_hot for weights in class_weights]
        )
        joint = (
            pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).swapaxes(2, 3)
            + _PSEUDO_COUNT
        )
        model = LabelModel(joint, _fit_dependency_forest(joint))
        posteriors = model.posteriors(votes)
    return model


def _fit_dependency_forest(joint: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum-likelihood forest, using Prim's algorithm.

    Each edge adds two parameters and is penalised by the Bayesian information criterion.
    Negatively correlated LFs do not double-count evidence, so they are treated as independent.
    """
    totals = joint.sum((-2, -1), keepdims=True)
    independent_joint = (
        joint.sum(-1, keepdims=True) * joint.sum(-2, keepdims=True) / totals
    )
    gains = (joint * np.log(joint / independent_joint)).sum((0, -2, -1))
    positively_correlated = (joint - independent_joint)[..., 1, 1].sum(0) > 0
    gains = gains * positively_correlated - np.log(totals[:, 0, 0].sum())

    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        lf = np.where(unvisited, best_gains, -1).argmax()
        unvisited[lf] = False
        improved = unvisited & (gains[lf] > best_gains)
        parents[improved], best_gains[improved] = lf, gains[lf, improved]
    return parents
