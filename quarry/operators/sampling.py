"""Splits and stratified samples."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.random import keyed_uniform
from .ordering import POSITION, running_totals


def split_column(df: DataFrame, weights: Mapping[str, float], seed: int, keys: Sequence[str]) -> DataFrame:
    """Label each row with one split name, drawn by a keyed uniform.

    Repeatable for a seed regardless of partitioning; rows with equal keys land
    in the same split.
    """
    total = float(sum(weights.values()))
    u = keyed_uniform(seed, *keys)
    expr = None
    acc = 0.0
    names = list(weights)
    for name in names[:-1]:
        acc += weights[name] / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    last = F.lit(names[-1])
    return df.withColumn("split", last if expr is None else expr.otherwise(last))


def train_test(df: DataFrame, seed: int, keys: Sequence[str], train: float = 0.7):
    """Disjoint training and test sets by a keyed uniform."""
    u = keyed_uniform(seed, *keys)
    return df.where(u < train), df.where(u >= train)


def stratified_bernoulli(df: DataFrame, stratum: str, fractions: Mapping, seed: int) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    Every row is its own draw, exact copies included; repeatable for the same
    seed and input layout.
    """
    return df.sampleBy(stratum, dict(fractions), seed)


def stratified_exact(
    df: DataFrame, stratum: str, fractions: Mapping, seed: int, keys: Sequence[str]
) -> DataFrame:
    """Keep exactly ceil(f * n) rows of each stratum, without replacement.

    Each row gets a keyed uniform u; a stratum keeps its ``quota`` smallest
    u. As u is uniform, the quota boundary lies within a narrow band around f
    (eight standard deviations wide each side): one counting pass finds how
    many rows fall below and inside the band, rows below are kept outright,
    and only the band (about 16 sqrt(n) rows per stratum) is ranked exactly.
    A stratum whose boundary misses the band is ranked whole, so the result
    is exact either way.
    """
    spark = df.sparkSession
    drawn = df.where(F.col(stratum).isNotNull()).withColumn("_u", keyed_uniform(seed, *keys))
    sizes = drawn.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n")).collect()
    plan = []
    for r in sizes:
        n, f = r["_n"], float(fractions.get(r[stratum], 0.0))
        quota = math.ceil(f * n)
        sd = math.sqrt(max(f * (1.0 - f), 1e-12) / n)
        plan.append((r[stratum], n, quota, max(0.0, f - 8 * sd - 1e-9), min(1.0, f + 8 * sd + 1e-9)))
    dtype = df.schema[stratum].dataType.simpleString()
    bands = spark.createDataFrame(plan, f"{stratum} {dtype}, _n long, _quota long, _lo double, _hi double")
    marked = drawn.join(F.broadcast(bands), stratum)
    counts = {r[stratum]: (r["_below"], r["_inside"]) for r in marked.groupBy(stratum).agg(
        F.sum((F.col("_u") < F.col("_lo")).cast("long")).alias("_below"),
        F.sum(((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))).cast("long")).alias("_inside"),
    ).collect()}
    rows = []
    for value, n, quota, lo, hi in plan:
        below, inside = counts.get(value, (0, 0))
        if below <= quota <= below + inside:
            rows.append((value, lo, hi, below, quota))
        else:
            rows.append((value, 0.0, 2.0, 0, quota))
    cut = spark.createDataFrame(rows, f"{stratum} {dtype}, _lo double, _hi double, _below long, _quota long")
    marked = drawn.join(F.broadcast(cut), stratum)
    sure = marked.where(F.col("_u") < F.col("_lo"))
    band = marked.where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    ranked = running_totals(band, [F.col(stratum).asc(), F.col("_u").asc()])
    starts = band.groupBy(stratum).agg(F.count(F.lit(1)).alias("_m"))
    order = [v for v, *_ in sorted(plan, key=lambda p: p[0])]
    offsets, acc = [], 0
    band_sizes = {r[stratum]: r["_m"] for r in starts.collect()}
    for v in order:
        offsets.append((v, acc))
        acc += band_sizes.get(v, 0)
    first = spark.createDataFrame(offsets, f"{stratum} {dtype}, _start long")
    picked = ranked.join(F.broadcast(first), stratum).where(
        F.col(POSITION) - F.col("_start") < F.col("_quota") - F.col("_below"))
    cols = df.columns
    return sure.select(*cols).unionByName(picked.select(*cols))
