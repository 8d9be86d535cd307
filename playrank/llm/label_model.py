"""Estimate the accuracy of noisy labeling functions from their agreement alone (Dawid and Skene, 1979).

Each row has a latent class, good or bad. Labeling functions are assumed conditionally independent given that class,
each with its own probabilities of voting bad, abstaining and voting good. These are fit by expectation-maximization.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, lit

BAD, ABSTAIN, GOOD = -1, 0, 1
# With three possible votes per labeling function, this caps the number of distinct vote patterns at 531,441.
MAX_LABELING_FUNCTIONS = 12
MAX_ROUNDS, TOLERANCE = 500, 1e-9
# Prior probability of each vote given a bad row, then given a good row. The prior is asymmetric because a bad row
# usually has just a few of the possible defects, while a good row rarely has any.
PRIOR_VOTE_PROBS = np.array([[0.4, 0.2, 0.4], [0.005, 0.195, 0.8]])
# Weight of the prior, as a pseudo-count of rows.
PRIOR_STRENGTH = 5


@dataclass(frozen=True)
class LabelModel:
    """Class priors (``shares``) and vote probabilities (``chances[class, labeling function, vote]``).

    Index 0 is bad in both arrays.
    """

    shares: np.ndarray
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """Accuracy of each labeling function, excluding abstentions."""
        joint = self.shares[:, None, None] * self.chances
        return (joint[0, :, 0] + joint[1, :, 2]) / joint[:, :, ::2].sum(axis=(0, 2))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row with these votes is good."""
        log_odds = lit(math.log(self.shares[1] / self.shares[0]))
        for lf_index, weights in enumerate(
            np.log(self.chances[1] / self.chances[0]).tolist()
        ):
            log_odds = log_odds + array(*map(lit, weights))[votes[lf_index] - BAD]
        return 1 / (1 + exp(-log_odds))


def fit_label_model(df: DataFrame, voters: int) -> LabelModel:
    """Fit a label model on the ``votes`` array column. Only the counts of distinct vote patterns are collected."""
    if not 1 <= voters <= MAX_LABELING_FUNCTIONS:
        raise ValueError(
            f"There must be 1 to {MAX_LABELING_FUNCTIONS} voters, not {voters}."
        )
    vote_patterns = sorted(df.groupBy("votes").count().collect())
    counts = np.array([count for _, count in vote_patterns], float)
    one_hot_votes = np.array([votes for votes, _ in vote_patterns]).reshape(
        -1, voters, 1
    ) == (BAD, ABSTAIN, GOOD)

    model = LabelModel(
        np.array([0.5, 0.5]), np.repeat(PRIOR_VOTE_PROBS[:, None], voters, axis=1)
    )
    for _ in range(MAX_ROUNDS):
        joint = model.shares * np.exp(
            np.einsum("bvc,kvc->bk", one_hot_votes, np.log(model.chances))
        )
        expected_counts = counts[:, None] * joint / joint.sum(axis=1, keepdims=True)
        class_counts = expected_counts.sum(axis=0) + PRIOR_STRENGTH
        vote_counts = (
            np.einsum("bvc,bk->kvc", one_hot_votes, expected_counts)
            + PRIOR_STRENGTH * PRIOR_VOTE_PROBS[:, None]
        )
        model, previous = (
            LabelModel(
                class_counts / class_counts.sum(),
                vote_counts / class_counts[:, None, None],
            ),
            model,
        )
        if np.abs(model.chances - previous.chances).max() < TOLERANCE:
            break
    return model
