"""Scalers over fixed-length array<double> columns.

Fitting is one aggregation over the data with two or three statistics per
slot; the fitted statistics (model-sized) are applied as literal arithmetic so
scoring stays a narrow, code-generated projection.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_stats(df: DataFrame, col: str, n: int, stats: Sequence[str]) -> dict[str, list[float]]:
    fns = {
        "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max,
        "maxabs": lambda c: F.max(F.abs(c)),
    }
    x = F.col(col)
    aggs = [fns[s](x[i]).alias(f"{s}_{i}") for s in stats for i in range(n)]
    row = df.agg(*aggs).first()
    return {s: [row[f"{s}_{i}"] for i in range(n)] for s in stats}


def _arr(col: str, n: int, fn) -> Column:
    x = F.col(col)
    return F.array(*[fn(x[i], i) for i in range(n)])


def standard_scale(col: str, mean: Sequence[float], std: Sequence[float], with_mean: bool) -> Column:
    """(x - m) / s or x / s per slot; a slot with s = 0 (or undefined) gives 0.0."""
    def f(v, i):
        s = std[i]
        if s is None or s == 0.0:
            return F.lit(0.0)
        return ((v - F.lit(float(mean[i]))) if with_mean else v) / F.lit(float(s))
    return _arr(col, len(std), f)


def min_max_scale(col: str, lo: Sequence[float], hi: Sequence[float]) -> Column:
    def f(v, i):
        if hi[i] == lo[i]:
            return F.lit(0.5)
        return (v - F.lit(float(lo[i]))) / F.lit(float(hi[i] - lo[i]))
    return _arr(col, len(lo), f)


def max_abs_scale(col: str, a: Sequence[float]) -> Column:
    def f(v, i):
        if not a[i]:
            return F.lit(0.0)
        return v / F.lit(float(a[i]))
    return _arr(col, len(a), f)


def fixed_standardise(col: str, mean: Sequence[float], std: Sequence[float]) -> Column:
    """Standardise with supplied statistics; nothing is fitted on the data."""
    return _arr(col, len(std), lambda v, i: (v - F.lit(float(mean[i]))) / F.lit(float(std[i])))


def slice_slots(col: str, names: Sequence[str], indices: Sequence[int], by_name: Sequence[str]) -> Column:
    """Pick slots by position, then by name; selecting one slot both ways is rejected."""
    named = []
    for nm in by_name:
        if nm not in names:
            raise ValueError(f"no slot named {nm!r}")
        named.append(names.index(nm))
    picked = list(indices) + named
    if len(set(picked)) != len(picked):
        raise ValueError("slots selected by position and by name must not overlap")
    x = F.col(col)
    return F.array(*[x[i] for i in picked])


def decorrelation(df: DataFrame, col: str) -> np.ndarray:
    """The matrix M for which the slots of x M have mean square one and mean
    products zero over all rows.

    A linear model without intercept has the same predictions on x M as on x,
    but its solver needs far fewer steps. Directions in which no row differs
    from zero (up to rounding) are left out.
    """
    x = df.select(array_to_vector(F.col(col)).alias("x")).persist()
    try:
        s = x.select(Summarizer.metrics("count", "mean", "std").summary(F.col("x")).alias("s")).select("s.*").first()
        n, mean, std = s["count"], s["mean"].toArray(), s["std"].toArray()
        if n < 2:
            return np.eye(len(mean))
        corr = np.nan_to_num(Correlation.corr(x, "x").first()[0].toArray())
    finally:
        x.unpersist()
    products = corr * np.outer(std, std) * (n - 1) / n + np.outer(mean, mean)
    size = np.sqrt(np.diag(products))
    size[size == 0] = 1.0
    power, directions = np.linalg.eigh(products / np.outer(size, size))
    kept = power > 1e-9 * power.max()
    directions = directions[:, kept]
    return (directions / np.sqrt(power[kept])) @ directions.T / size[:, None]
