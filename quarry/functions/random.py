"""Repeatable random draws keyed by row identity.

Seeded ``rand`` depends on how rows are partitioned; these draws depend only
on the seed and the key columns, so a recomputed task (after an executor is
lost) or a differently partitioned input yields the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def keyed_uniform(seed: int, *keys) -> Column:
    """A double in the open interval (0, 1) from a 64-bit hash of seed and keys."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) if isinstance(k, str) else k for k in keys])
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def keyed_int(seed: int, bound: Column | int, *keys) -> Column:
    """An integer uniform in [0, bound)."""
    b = F.lit(bound) if isinstance(bound, int) else bound
    return F.floor(keyed_uniform(seed, *keys) * b).cast("long")


def keyed_normal(seed: int, *keys) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = keyed_uniform(seed, *keys, F.lit(1))
    u2 = keyed_uniform(seed, *keys, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
