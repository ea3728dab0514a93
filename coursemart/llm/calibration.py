"""Calibrate raw model scores into probabilities using Platt scaling.

See Platt, "Probabilistic Outputs for Support Vector Machines" (1999).
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, tanh

_NEWTON_STEPS = 50
_RIDGE = 1e-3


class Sigmoid(NamedTuple):
    """A logistic function that maps a score to the positive-class probability."""

    slope: float
    intercept: float

    def probability(self, score: Column) -> Column:
        """Return a probability in [0, 1], or null for a null score."""
        return (1 + tanh((score * self.slope + self.intercept) / 2)) / 2


def fit_sigmoid(examples: DataFrame) -> Sigmoid | None:
    """Fit a sigmoid to held-out ``score`` and ``positive`` columns; None if a class is absent.

    Spark aggregates the examples into score bins of width 0.01. Scores are per character and so
    have a narrow range, which keeps the histogram small regardless of the number of examples.
    Examples with a missing score or label are ignored.
    """
    score_counts = (
        examples.groupBy(F.round("score", 2))
        .agg(count_if("positive"), count_if(~col("positive")))
        .collect()
    )
    # Filtering in Spark would evaluate a Python UDF score twice, using two workers per task. Both
    # would stay alive, doubling the Python memory of every later job on that executor.
    histogram = [
        (score, n_pos, n_neg)
        for score, n_pos, n_neg in score_counts
        if score is not None and not math.isnan(score) and n_pos + n_neg > 0
    ]
    positives, negatives = (sum(row[column] for row in histogram) for column in (1, 2))
    if not positives or not negatives:
        return None
    # Smooth the targets away from 0 and 1 to keep the slope finite when the classes are separable.
    pos_target = (positives + 1) / (positives + 2)
    neg_target = 1 / (negatives + 2)
    bins = [
        (score, n_pos + n_neg, n_pos * pos_target + n_neg * neg_target)
        for score, n_pos, n_neg in sorted(histogram)
    ]
    sigmoid = Sigmoid(0.0, 0.0)
    for _ in range(_NEWTON_STEPS):
        sigmoid = _newton_step(sigmoid, bins)
    return sigmoid


def _newton_step(sigmoid: Sigmoid, bins: list[tuple[float, int, float]]) -> Sigmoid:
    slope, intercept = sigmoid
    grad_slope = _RIDGE * slope
    grad_intercept = _RIDGE * intercept
    hess_slope = _RIDGE
    hess_intercept = _RIDGE
    hess_cross = 0.0
    for score, count, target in bins:
        prob = (1 + math.tanh((slope * score + intercept) / 2)) / 2
        error = count * prob - target
        variance = count * prob * (1 - prob)
        grad_slope += error * score
        grad_intercept += error
        hess_slope += variance * score * score
        hess_intercept += variance
        hess_cross += variance * score
    determinant = hess_slope * hess_intercept - hess_cross * hess_cross
    return Sigmoid(
        slope
        - (hess_intercept * grad_slope - hess_cross * grad_intercept) / determinant,
        intercept
        - (hess_slope * grad_intercept - hess_cross * grad_slope) / determinant,
    )
