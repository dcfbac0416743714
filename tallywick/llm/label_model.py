"""Estimate labeling function accuracies without ground truth (Dawid and Skene 1979).

Each labeling function (LF) votes good (1) or bad (-1), or abstains (0). LFs are assumed to be
conditionally independent given the true label. Spark counts the rows per vote pattern, and
expectation-maximisation runs on those counts alone. With n LFs there are at most 3**n patterns.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_LABELING_FUNCTIONS = 12

# These priors initialize the estimates and smooth them as pseudo-counts. Each LF detects a single
# kind of defect, so it is expected to accept most good rows and many bad ones too.
_PRIOR_PSEUDO_COUNT = 2.0
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.3
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each LF's accuracy per class, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of good and each LF's log-odds weights for good and bad votes.

        An LF that performs worse than chance gets zero weight rather than having its votes flipped.
        """
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)).clip(min=0),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad).clip(max=0),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        prior_log_odds, good_weights, bad_weights = self.evidence()
        log_odds = F.lit(prior_log_odds)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            log_odds += (
                F.when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(df: DataFrame, num_lfs: int) -> LabelModel:
    """Fit LF accuracies to the ``votes`` array column, running EM until convergence."""
    if not 0 < num_lfs <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"there must be 1 to {MAX_LABELING_FUNCTIONS} voters")
    patterns = sorted(df.groupBy("votes").count().collect())
    votes = np.array([votes for votes, _ in patterns]).reshape(-1, num_lfs)
    counts = np.array([count for _, count in patterns], float)
    voted_good = votes == GOOD
    voted_bad = votes == BAD
    has_voted = votes != ABSTAIN

    prior = np.repeat(
        [_PRIOR_GOOD_SHARE, _PRIOR_ON_GOOD, _PRIOR_ON_BAD], [1, num_lfs, num_lfs]
    )
    params, prev_objective = prior, -np.inf
    while True:
        (good_share,), acc_good, acc_bad = np.split(params, [1, 1 + num_lfs])
        log_joint_good = (
            np.log(good_share)
            + voted_good @ np.log(acc_good)
            + voted_bad @ np.log1p(-acc_good)
        )
        log_joint_bad = (
            np.log1p(-good_share)
            + voted_bad @ np.log(acc_bad)
            + voted_good @ np.log1p(-acc_bad)
        )
        log_marginal = np.logaddexp(log_joint_good, log_joint_bad)
        log_prior = prior @ np.log(params) + (1 - prior) @ np.log1p(-params)
        objective = counts @ log_marginal + _PRIOR_PSEUDO_COUNT * log_prior
        if objective - prev_objective <= _TOLERANCE * abs(objective):
            return LabelModel(float(good_share), acc_good, acc_bad)
        prev_objective = objective
        expected_good = counts * np.exp(log_joint_good - log_marginal)
        expected_bad = counts * np.exp(log_joint_bad - log_marginal)
        successes = np.hstack(
            [expected_good.sum(), expected_good @ voted_good, expected_bad @ voted_bad]
        )
        trials = np.hstack(
            [counts.sum(), expected_good @ has_voted, expected_bad @ has_voted]
        )
        params = (successes + _PRIOR_PSEUDO_COUNT * prior) / (
            trials + _PRIOR_PSEUDO_COUNT
        )
