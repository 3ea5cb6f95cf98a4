"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.relational import own_exchange
from quarry.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``edges`` (``a, b`` bigint), the
    component being the least node that can be reached.

    Each round hangs the greater neighbours of every node on its least
    neighbour, then the smaller ones, until only stars are left; rounds grow
    with the logarithm of the longest path. Minima are aggregated before the
    shuffle and joined back in joins that adaptive execution can split, so the
    centre of a huge star is no bottleneck. Null ends are dropped; no edges
    give no rows.
    """
    pairs = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = _state(pairs)
    while before[0]:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            pairs.select("low", "high")
        )
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        greater = (
            both.where("other > node")
            .join(own_exchange(least, "node"), "node")
            .select(F.col("other").alias("high"), F.col("least").alias("low"))
            .distinct()
        )
        roots = greater.groupBy("high").agg(F.min("low").alias("root"))
        hung = greater.join(own_exchange(roots, "high"), "high").where("low <> root").select(
            F.col("low").alias("high"), F.col("root").alias("low")
        )
        pairs = materialize(hung.union(roots.select("high", "root")).distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    members = pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return members.union(pairs.select("low", "low").distinct())


def _state(pairs: DataFrame) -> tuple[int, int]:
    row = pairs.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
    return row[0], row[1]
