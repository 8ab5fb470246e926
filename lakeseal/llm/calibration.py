"""Derive candidate filter thresholds from the acceptable false negative rate for similar pairs."""

import math


def binomial_lower_bound(trials: int, success_prob: float, max_miss_prob: float) -> int:
    """Return the largest ``k`` such that ``P(X < k) <= max_miss_prob`` for a binomial ``X``."""
    cdf = 0.0
    for k in range(trials):
        cdf += (
            math.comb(trials, k) * success_prob**k * (1 - success_prob) ** (trials - k)
        )
        if cdf > max_miss_prob:
            return k
    return trials
