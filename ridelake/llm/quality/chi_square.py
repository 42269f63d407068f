"""Chi-square distribution functions, for squared Mahalanobis distances of Gaussian data."""

import math


def cdf(value: float, dof: int) -> float:
    """Compute the CDF by recurrence from one or two degrees of freedom, in steps of two."""
    half = value / 2
    probability = math.erf(math.sqrt(half)) if dof % 2 else -math.expm1(-half)
    for k in range(2 - dof % 2, dof, 2):
        probability -= half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1)
    return probability


def quantile(probability: float, dof: int) -> float:
    if not 0 < probability < 1:
        raise ValueError("a probability between 0 and 1 is needed")
    low, high = 0.0, 200.0 + 10 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid, dof) < probability else (low, mid)
    return high
