"""Array-of-double expressions used in place of per-row vector code.

Everything is written as explicit arithmetic on array elements so it stays
inside generated code; model data (centres, fixed matrices) enters as
literals, which is bounded by the model size, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def double_array(columns: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in columns])


def all_not_null(columns: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def squared_distance(x, centre: Sequence[float]) -> Column:
    x = _col(x)
    total = None
    for j, c in enumerate(centre):
        d = x[j] - F.lit(float(c))
        term = d * d
        total = term if total is None else total + term
    return total


def squared_distances(x, centres: Sequence[Sequence[float]]) -> Column:
    """Squared Euclidean distance to each centre, in centre order.

    Written with higher-order functions over a literal array of centres so
    the plan stays the same size however many centres and slots there are.
    """
    x = _col(x)
    lit_centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    return F.transform(
        lit_centres,
        lambda c: F.aggregate(
            F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        ),
    )


def squared_distances_batched(x, centres: Sequence[Sequence[float]]) -> Column:
    """The same distances computed on whole Arrow batches with NumPy.

    For many centres and slots this is several times faster than the
    element-wise expression; the centres travel with the function (model
    sized).
    """
    c = np.asarray(centres, dtype=float)

    def run(col: pd.Series) -> pd.Series:
        valid = np.nonzero(col.notna().to_numpy())[0]
        out = [None] * len(col)
        if len(valid):
            xs = np.stack(col.iloc[valid].to_numpy()).astype(float)
            d = np.empty((xs.shape[0], c.shape[0]))
            for j in range(c.shape[0]):
                diff = xs - c[j]
                d[:, j] = np.einsum("ij,ij->i", diff, diff)
            for i, row in zip(valid, d):
                out[i] = row
        return pd.Series(out, dtype=object)

    return F.pandas_udf(run, T.ArrayType(T.DoubleType()))(_col(x))


def argmin(values) -> Column:
    """0-based position of the smallest element, ties to the lower position."""
    values = _col(values)
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def dot(x, weights: Sequence[float]) -> Column:
    x = _col(x)
    total = F.lit(0.0)
    for j, w in enumerate(weights):
        if w != 0.0:
            total = total + x[j] * F.lit(float(w))
    return total


def project(x, matrix: Sequence[Sequence[float]]) -> Column:
    """Row vector times a d x k matrix given as d rows of k values."""
    k = len(matrix[0])
    return F.array(*[dot(x, [row[j] for row in matrix]) for j in range(k)])


def project_batched(x, matrix: Sequence[Sequence[float]]) -> Column:
    """The same product computed on whole Arrow batches with NumPy, for
    matrices too large to write out as an expression; ``x`` is never null."""
    m = np.asarray(matrix, dtype=float)

    def run(col: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(col.to_numpy()) @ m) if len(col) else [], dtype=object)

    return F.pandas_udf(run, T.ArrayType(T.DoubleType()))(_col(x))


def slotwise(x, n: int, fn) -> Column:
    """Apply ``fn(element, position)`` to each of the ``n`` slots."""
    x = _col(x)
    return F.array(*[fn(x[i], i) for i in range(n)])


def l1_norm(x) -> Column:
    return F.aggregate(_col(x), F.lit(0.0), lambda acc, v: acc + F.abs(v))


def max_abs(x) -> Column:
    return F.array_max(F.transform(_col(x), lambda v: F.abs(v)))


def divide_unless_zero(x, d: Column) -> Column:
    """x / d element by element; an all-zero divisor returns x unchanged."""
    x = _col(x)
    return F.when(d == 0, x).otherwise(F.transform(x, lambda v: v / d))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
