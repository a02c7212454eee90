"""A model of the probability that two leads are the same person, given their field agreement.

Each pair of leads has one agreement level per field. The model is a logistic regression on those
levels. Unlike independent match weights, it does not double-count correlated fields: two people
with the same name at one company agree on two fields but are not a match. It is fitted on pair
counts per agreement pattern, and there are at most a few hundred patterns regardless of data size.

Training labels are heuristic: a pair is a match if at least two personal fields agree strongly.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import product

import numpy as np

FIELDS = ("full_name", "email", "phone", "company")

# Agreement levels, in order: either lead has no value; all values differ; two values are one edit
# apart; the leads share a high-frequency value; the leads share a rare value.
MISSING, DIFFERENT, TYPO, COMMON, EQUAL = LEVELS = (
    "missing",
    "different",
    "typo",
    "common",
    "equal",
)

# Colleagues can share a company, an inbox or a switchboard number, so those are not strong evidence.
_STRONG_AGREEMENT_LEVELS = {
    "full_name": (TYPO, COMMON, EQUAL),
    "email": (TYPO, EQUAL),
    "phone": (EQUAL,),
}

# Keeps the weights finite under perfect separation, and zero for levels that never occur.
L2_PENALTY = 0.003
NEWTON_STEPS = 100

AgreementPattern = tuple[str, ...]


@dataclass(frozen=True)
class MatchModel:
    """Fitted coefficients. A pair's log odds are ``intercept`` plus each field's level weight."""

    intercept: float
    weights: Mapping[tuple[str, str], float]


def has_strong_agreement(pattern: AgreementPattern) -> bool:
    return (
        sum(
            level in _STRONG_AGREEMENT_LEVELS.get(field, ())
            for field, level in zip(FIELDS, pattern)
        )
        >= 2
    )


def fit(pattern_counts: Mapping[AgreementPattern, int]) -> MatchModel:
    features = list(product(FIELDS, LEVELS))
    patterns = sorted(pattern_counts)
    one_hot_rows = [
        [True, *[feature in zip(FIELDS, pattern) for feature in features]]
        for pattern in patterns
    ]
    design_matrix = np.array(one_hot_rows, float).reshape(
        len(patterns), 1 + len(features)
    )
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    labels = np.array([has_strong_agreement(pattern) for pattern in patterns], float)

    weights = np.zeros(1 + len(features))
    for _ in range(NEWTON_STEPS):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        gradient = (
            design_matrix.T @ (counts * (labels - probabilities)) - L2_PENALTY * weights
        )
        hessian = (
            design_matrix.T
            * (counts * probabilities * (1 - probabilities))
            @ design_matrix
        )
        step = np.linalg.solve(hessian + L2_PENALTY * np.eye(len(weights)), gradient)
        weights += step / max(1, np.abs(step).max())
    return MatchModel(float(weights[0]), dict(zip(features, weights[1:].tolist())))
