"""Weak supervision: labelling functions vote or abstain, and their accuracies are estimated from their agreement.

Uses the Dawid-Skene (1979) model. Each document is either good or bad, and each labelling function has a
separate accuracy for each class. Class-conditional accuracies matter because a function detects only one type
of low-quality text: a bad vote is strong evidence, while a good vote is weak evidence.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count_distinct, exp, expr, lit, when

from curbside.execution import collect_bounded

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior accuracies, and the weight of the prior as a fraction of the corpus size.
# The prior keeps both classes well defined when the corpus contains only one of them.
_PRIOR_ON_GOOD = 0.99
_PRIOR_ON_BAD = 0.4
_PRIOR_WEIGHT = 0.01
# No heuristic detects every type of bad text. Without this cap, functions that detect the most common
# type would appear perfectly accurate, and their good votes would outweigh all bad votes on rarer types.
_MAX_ACCURACY_ON_BAD = 0.6
# Heuristics rarely reject good text. Without this floor, the most common type in an all-bad corpus would pass as good.
_MIN_ACCURACY_ON_GOOD = 0.98
# EM initialises P(good) to this value raised to the number of bad votes.
_INITIAL_ESTIMATE = 0.25
_MAX_STEPS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes bad if the SQL condition `bad` holds, else good if `good` holds, and otherwise abstains."""

    name: str
    bad: str
    good: str


def apply_labelling_functions(labellers: Sequence[LabellingFunction]) -> Column:
    """Return an array column with one vote per labelling function."""
    return array(
        *(
            when(expr(lf.bad), BAD).when(expr(lf.good), GOOD).otherwise(ABSTAIN)
            for lf in labellers
        )
    )


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and the class-conditional accuracies of each labelling function."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for i, (good_weight, bad_weight) in enumerate(
            zip(*self.evidence(), strict=True)
        ):
            log_odds += (
                when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))

    def evidence(self) -> tuple[list[float], list[float]]:
        """Return the log-likelihood ratios that each function's good and bad votes add to the log-odds of good."""
        acc_good = np.array(self.accuracy_on_good)
        acc_bad = np.array(self.accuracy_on_bad)
        return (
            np.log(acc_good / (1 - acc_bad)).tolist(),
            np.log((1 - acc_good) / acc_bad).tolist(),
        )


def fit_label_model(votes_df: DataFrame, n_labellers: int) -> LabelModel:
    """Fit the label model to the `votes` column using expectation-maximisation (EM).

    Documents are deduplicated by `text_hash` so that a heavily duplicated text cannot form its own class.
    Spark aggregates the corpus to a count per vote pattern, which is a sufficient statistic for EM. There are
    at most `3 ** n_labellers` patterns, regardless of corpus size.
    """
    pattern_counts = votes_df.groupBy("votes").agg(count_distinct("text_hash"))
    patterns = sorted(collect_bounded(pattern_counts, "patterns of votes"))
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, n_labellers)
    counts = np.array([count for _, count in patterns], float)
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    p_good = _INITIAL_ESTIMATE ** bad_votes.sum(axis=1)
    for _ in range(_MAX_STEPS):
        model = _maximisation_step(
            good_votes, bad_votes, counts * p_good, counts * (1 - p_good)
        )
        good_weights, bad_weights = model.evidence()
        odds = (
            model.good_share
            / (1 - model.good_share)
            * np.exp(good_votes @ good_weights + bad_votes @ bad_weights)
        )
        p_good, prev_p_good = odds / (1 + odds), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
            break
    return model


def _maximisation_step(
    good_votes: np.ndarray, bad_votes: np.ndarray, n_good: np.ndarray, n_bad: np.ndarray
) -> LabelModel:
    """Run the M-step, given the expected counts of good and bad documents for each vote pattern."""
    total = n_good.sum() + n_bad.sum()
    pseudocount = 1 + _PRIOR_WEIGHT * total
    has_vote = good_votes + bad_votes
    acc_good = np.maximum(
        (n_good @ good_votes + pseudocount * _PRIOR_ON_GOOD)
        / (n_good @ has_vote + pseudocount),
        _MIN_ACCURACY_ON_GOOD,
    )
    acc_bad = np.minimum(
        (n_bad @ bad_votes + pseudocount * _PRIOR_ON_BAD)
        / (n_bad @ has_vote + pseudocount),
        _MAX_ACCURACY_ON_BAD,
    )
    # A labelling function may be uninformative, but its votes are never inverted.
    acc_bad = np.maximum(acc_bad, 1 - acc_good)
    return LabelModel(
        float((n_good.sum() + pseudocount) / (total + 2 * pseudocount)),
        tuple(acc_good.tolist()),
        tuple(acc_bad.tolist()),
    )
