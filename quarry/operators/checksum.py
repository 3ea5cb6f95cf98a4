"""Order-independent table fingerprints for cheap equality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame, columns: Sequence[str]) -> tuple:
    """(row count, sum of 64-bit row hashes, sum of a second row hash).

    Equal multisets of rows give equal fingerprints; one aggregation pass,
    no shuffle of the rows themselves.
    """
    h1 = F.xxhash64(*[F.col(c) for c in columns])
    h2 = F.xxhash64(F.lit(7), *[F.col(c) for c in columns])
    # Sums of 64-bit hashes as decimals so they cannot overflow.
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
    ).first()
    return row["n"], row["s1"], row["s2"]
