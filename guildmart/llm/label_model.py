"""A generative label model that estimates the accuracies and correlations of noisy labelling functions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from guildmart.llm.learning import sigmoid

_SMOOTHING = 0.05


class LabelModel(NamedTuple):
    """Models labelling functions that fire or abstain, independent given the latent label except for ``pairs``.

    The correlated pairs form a forest (Chow and Liu, 1968), so a function that duplicates another adds no evidence.
    ``joint[y, a, b, i, j]`` is the joint probability of label y, function i voting a and function j voting b.
    """

    joint: np.ndarray
    pairs: list[tuple[int, int]]

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = 50
    ) -> LabelModel:
        """Fit by expectation-maximisation over distinct rows of boolean ``votes``; unknown ``labels`` are NaN.

        After each fit, add the strongest unmodelled correlation if its gain exceeds the penalty for two parameters.
        """
        one_hot = np.stack([~votes, votes]).astype(np.float64)
        posterior = 1 - 0.3 ** votes.sum(axis=1)
        pairs = []
        component_ids = np.arange(votes.shape[1])
        while True:
            for _ in range(steps):
                posterior = np.where(np.isnan(labels), posterior, labels)
                weights = counts * np.stack([1 - posterior, posterior])
                joint = _SMOOTHING + np.array(
                    [
                        [[(a.T * w) @ b for b in one_hot] for a in one_hot]
                        for w in weights
                    ]
                )
                model = cls(joint / joint.sum(axis=(0, 1, 2)), pairs)
                posterior = model.posterior(votes)
            gains = (
                counts.sum()
                * model.correlations
                * (component_ids[:, None] < component_ids)
            )
            if gains.max() <= np.log1p(counts.sum()):
                return model
            i, j = sorted(divmod(int(gains.argmax()), len(gains)))
            pairs.append((i, j))
            component_ids[component_ids == component_ids[j]] = component_ids[i]

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated precision of each labelling function: the probability of label 1 given that it fires."""
        p_fired = self.joint[:, 1, :, :, 0].sum(axis=1)
        return p_fired[1] / p_fired.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The conditional mutual information of each pair of labelling functions, given the label."""
        return (self.joint * self._log_lifts()).sum(axis=(0, 1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        vote_idx = votes.astype(np.int64)
        marginals = self.joint[..., 0].sum(axis=2)
        log_lifts = self._log_lifts()
        prior = marginals[:, :, :1].sum(axis=1, keepdims=True)
        log_joint = np.log(prior[:, 0]) + np.log(marginals / prior)[
            :, vote_idx, range(vote_idx.shape[1])
        ].sum(axis=2)
        for i, j in self.pairs:
            log_joint += log_lifts[:, vote_idx[:, i], vote_idx[:, j], i, j]
        return sigmoid(log_joint[1] - log_joint[0])

    def _log_lifts(self) -> np.ndarray:
        """Return the pointwise mutual information of each pair of votes, conditional on the label."""
        marginal_i, marginal_j, prior = (
            self.joint.sum(axis=axes, keepdims=True) for axes in (2, 1, (1, 2))
        )
        return np.log(self.joint * prior / (marginal_i * marginal_j))
