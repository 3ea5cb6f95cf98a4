"""Chi-square upper tail probability, for the one-row results of the tests.

Computed as the regularised upper incomplete gamma function Q(dof/2, x/2) by
the series of its complement (x < a + 1) or a sum of its own (otherwise). Both
have falling positive terms and run until these no longer count.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-16


def _weight(a: float, x: float) -> float:
    """x**a * exp(-x) / gamma(a); for large a by Stirling's series, whose
    terms don't cancel."""
    if a < 1000:
        return math.exp(-x + a * math.log(x) - math.lgamma(a))
    off = (x - a) / a
    return math.sqrt(a / (2 * math.pi)) * math.exp(a * (math.log1p(off) - off) - 1 / (12 * a) + 1 / (360 * a**3))


def _lower(a: float, x: float) -> float:
    term = total = 1.0 / a
    n = a
    while term > total * _EPS:
        n += 1.0
        term *= x / n
        total += term
    return total * _weight(a, x)


def _upper(a: float, x: float) -> float:
    """A finite sum, since a is a multiple of one half."""
    rest = math.erfc(math.sqrt(x)) if a % 1 else 0.0
    term, total, left = 1.0, 0.0, a
    while left >= 1 and term > total * _EPS:
        total += term
        left -= 1.0
        term *= left / x
    return total * _weight(a, x) / x + rest


def chi2_sf(statistic: float, dof: int) -> float:
    """P(X > statistic) for X chi-square with ``dof`` degrees of freedom."""
    if statistic is None or dof is None or (isinstance(statistic, float) and math.isnan(statistic)):
        return None
    if dof <= 0:
        return 1.0
    if statistic <= 0:
        return 1.0
    a = dof / 2.0
    x = statistic / 2.0
    if x < a + 1.0:
        return max(0.0, 1.0 - _lower(a, x))
    return min(1.0, _upper(a, x))


@F.pandas_udf(T.DoubleType())
def chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorised wrapper for the per-test p-value column."""
    return pd.Series(
        [chi2_sf(float(s), int(d)) if pd.notna(s) and pd.notna(d) else None
         for s, d in zip(statistic, dof)],
        dtype="float64",
    )
