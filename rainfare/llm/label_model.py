"""A generative label model that infers posterior labels from noisy labelling functions (LFs).

Each LF fires with a probability that depends on a latent label. Assuming independence would
double-count LFs that rely on the same evidence, so each may also depend on one other LF. The
dependencies form the tree with maximum mutual information given the label (Chow and Liu, 1968).
The tree and probabilities are estimated by expectation maximization from vote pattern counts, as
in data programming (Ratner et al., 2016); ground-truth labels help but are not required.
"""

from dataclasses import dataclass

import numpy as np

_EM_ITERATIONS = 100
# Pseudocounts for each LF firing correctly and incorrectly.
_PRIOR_RIGHT, _PRIOR_WRONG = 0.5, 0.1


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters. Labels are 0 or 1, and a vote indicates whether an LF fired."""

    prior: float
    """The prior probability of label 1."""
    parents: np.ndarray
    """Per LF: its parent in the dependency tree, or -1 for the root."""
    firing: np.ndarray
    """The probability of firing, indexed by label, parent vote and LF."""
    accuracies: np.ndarray
    """Per LF: the probability that it is correct when it fires."""
    correlations: np.ndarray
    """Per pair of LFs: the correlation of their votes, conditional on the label."""

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        fire_probs = self.firing[
            :, _get_parent_votes(votes, self.parents), np.arange(votes.shape[1])
        ]
        log_likelihood = np.log(np.where(votes, fire_probs, 1 - fire_probs)).sum(axis=2)
        return sigmoid(
            log_likelihood[1]
            - log_likelihood[0]
            + np.log(self.prior / (1 - self.prior))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Fit the model to distinct vote patterns and the number of texts with each pattern.

    ``labels`` is NaN for unlabelled rows. Their total weight is capped at that of the labelled
    rows, if there are any. ``polarities`` holds the label that each LF votes for.
    """
    labelled = ~np.isnan(labels)
    if counts[labelled].sum() and counts[~labelled].sum() > counts[labelled].sum():
        counts = np.where(
            labelled, counts, counts * counts[labelled].sum() / counts[~labelled].sum()
        )
    # EM cannot escape a hard initialization, so start from soft labels favouring a clear majority.
    posteriors = sigmoid(2 * (votes @ (2 * polarities - 1)) - 4.0)
    for _ in range(_EM_ITERATIONS):
        posteriors = np.where(labelled, labels, posteriors)
        model = _run_m_step(
            votes, counts * np.stack([1 - posteriors, posteriors]), polarities
        )
        posteriors = model.posterior(votes)
    return model


def _get_parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(int)


def _run_m_step(
    votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Return the most likely model given the weight of each vote pattern under each label."""
    outcomes = np.stack([~votes, votes]).astype(float)
    joint = (
        np.einsum("yn,ani,bnj->yabij", weights, outcomes, outcomes, optimize=True)
        + 1e-9
    )
    label_totals = joint.sum(axis=(1, 2), keepdims=True)
    independent = (
        joint.sum(axis=1, keepdims=True)
        * joint.sum(axis=2, keepdims=True)
        / label_totals
    )
    parents = _build_max_spanning_tree(
        (joint * np.log(joint / independent)).sum(axis=(0, 1, 2))
    )

    parent_votes = _get_parent_votes(votes, parents)
    support = np.stack([weights @ (1 - parent_votes), weights @ parent_votes], axis=1)
    fire_counts = np.stack(
        [weights @ (votes * (1 - parent_votes)), weights @ (votes * parent_votes)],
        axis=1,
    )
    is_correct = np.arange(2)[:, None] == polarities
    pseudocounts = np.where(is_correct, _PRIOR_RIGHT, _PRIOR_WRONG)
    marginal_counts = fire_counts.sum(axis=1) + pseudocounts
    marginal_probs = marginal_counts / (support.sum(axis=1) + 1)
    covariances = (joint - independent)[:, 1, 1].sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-3))
    return LabelModel(
        prior=(weights[1].sum() + _PRIOR_WRONG) / (weights.sum() + 1),
        parents=parents,
        firing=(fire_counts + marginal_probs[:, None]) / (support + 1),
        accuracies=(marginal_counts * is_correct).sum(axis=0)
        / marginal_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _build_max_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
