"""Scalar statistics computed from per-column aggregates."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

_PRECISION = 1e-15


@dataclass(frozen=True)
class Quartiles:
    q1: float
    median: float
    q3: float

    def fences(self, multiplier: float) -> tuple[float, float]:
        """Return the Tukey fences ``q1 - multiplier * IQR`` and ``q3 + multiplier * IQR``."""
        margin = multiplier * (self.q3 - self.q1)
        return self.q1 - margin, self.q3 + margin


def interpolated_quantile(p: float, n: int, value_at: Callable[[int], float]) -> float:
    """Return quantile ``p`` of ``n`` sorted values by linear interpolation at position ``p * (n - 1)``."""
    position = p * (n - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    return low + (high - low) * (position % 1)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return P(X >= statistic) for a chi-square variable, using the regularised upper incomplete gamma function.

    For fast convergence, uses the lower tail's power series below the mean and a continued fraction above it.
    """
    if dof == 0 or statistic <= 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:
        term = total = 1 / a
        for i in count(1):
            term *= x / (a + i)
            total += term
            if term < total * _PRECISION:
                return max(0.0, 1 - scale * total)
    b = x + 1 - a
    c, d = math.inf, 1 / b
    fraction = d
    for i in count(1):
        numerator = i * (a - i)
        b += 2
        c, d = b + numerator / c, 1 / (b + numerator * d)
        fraction *= c * d
        if abs(c * d - 1) < _PRECISION:
            return scale * fraction
