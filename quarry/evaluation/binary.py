"""Binary classification metrics at every distinct score.

The scored rows are first reduced to one row per distinct score with its
positive and negative counts (partial aggregation, so a score shared by many
rows costs nothing extra). Cumulative counts in descending score order come
from the range-partitioned running totals, so no step runs on one task.
A point's predecessor on a curve is derived from its own cumulative counts
minus its own group, which avoids a lag window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import POSITION, running_totals


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def score_groups(scored: DataFrame, score: str, truth: str, weight: str | None = None) -> DataFrame:
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    t = F.col(truth).cast("double")
    return scored.where(F.col(score).isNotNull()).groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(w * t).alias("pos"), F.sum(w * (F.lit(1.0) - t)).alias("neg")
    )


def _totals(groups: DataFrame) -> tuple[float, float]:
    row = groups.agg(F.sum("pos").alias("p"), F.sum("neg").alias("n")).first()
    return float(row["p"] or 0.0), float(row["n"] or 0.0)


def threshold_table(scored: DataFrame, score: str, truth: str, weight: str | None = None):
    """One row per distinct score (descending): point number from 1, cumulative
    true and false positives, and the totals P and N."""
    groups = score_groups(scored, score, truth, weight)
    p, n = _totals(groups)
    cum = running_totals(groups, [F.col("score").desc()], ["pos", "neg"])
    table = cum.select(
        "score", "pos", "neg",
        (F.col(POSITION) + 1).cast("int").alias("point"),
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"),
    )
    return table, p, n


def threshold_metrics(scored: DataFrame, score: str, truth: str, weight: str | None = None) -> DataFrame:
    table, p, n = threshold_table(scored, score, truth, weight)
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.lit(p))
    out = table.select(F.col("score").alias("threshold"), precision.alias("precision"), recall.alias("recall"))
    f1 = _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    f05 = _ratio(1.25 * F.col("precision") * F.col("recall"), 0.25 * F.col("precision") + F.col("recall"))
    return out.select("threshold", "precision", "recall", f1.alias("f1"), f05.alias("f05"))


def _edge_points(spark, rows, names):
    return spark.createDataFrame(rows, f"point int, {names[0]} double, {names[1]} double")


def roc_curve(scored: DataFrame, score: str, truth: str, weight: str | None = None) -> DataFrame:
    table, p, n = threshold_table(scored, score, truth, weight)
    body = table.select(
        "point",
        _ratio(F.col("fp"), F.lit(n)).alias("fpr"),
        _ratio(F.col("tp"), F.lit(p)).alias("tpr"),
    )
    last = table.agg(F.max("point").alias("m")).select(
        (F.coalesce(F.col("m"), F.lit(0)) + 1).cast("int").alias("point"),
        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"),
    )
    first = _edge_points(scored.sparkSession, [(0, 0.0, 0.0)], ["fpr", "tpr"])
    return first.unionByName(body).unionByName(last)


def pr_curve(scored: DataFrame, score: str, truth: str, weight: str | None = None) -> DataFrame:
    table, p, n = threshold_table(scored, score, truth, weight)
    body = table.select(
        "point",
        _ratio(F.col("tp"), F.lit(p)).alias("recall"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
    )
    first = body.where(F.col("point") == 1).select(
        F.lit(0).alias("point"), F.lit(0.0).alias("recall"), F.col("precision")
    )
    return first.unionByName(body)


def areas(scored: DataFrame, score: str, truth: str, weight: str | None = None) -> DataFrame:
    """ROC area, PR area (trapezoids over the curve points) and the rank-sum
    ROC area with mid-ranks for ties. All null when a class is missing."""
    table, p, n = threshold_table(scored, score, truth, weight)
    tp, fp = F.col("tp"), F.col("fp")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    fpr, tpr = _ratio(fp, F.lit(n)), _ratio(tp, F.lit(p))
    fpr0, tpr0 = _ratio(fp0, F.lit(n)), _ratio(tp0, F.lit(p))
    prec = _ratio(tp, tp + fp)
    prec0 = F.when(tp0 + fp0 == 0, prec).otherwise(tp0 / (tp0 + fp0))
    rec, rec0 = tpr, tpr0
    total = F.lit(p + n)
    below = total - (tp + fp)
    mid_rank = below + (F.col("pos") + F.col("neg") + 1.0) / 2.0
    sums = table.agg(
        F.sum((fpr - fpr0) * (tpr + tpr0) / 2.0).alias("roc"),
        F.sum((rec - rec0) * (prec + prec0) / 2.0).alias("pr"),
        F.sum(F.col("pos") * mid_rank).alias("rank_sum"),
    )
    valid = F.lit(p > 0 and n > 0)
    rank_auc = (F.col("rank_sum") - F.lit(p * (p + 1) / 2.0)) / F.lit(p * n if p * n else 1.0)
    return sums.select(
        F.when(valid, F.col("roc")).alias("roc_auc"),
        F.when(valid, F.col("pr")).alias("pr_auc"),
        F.when(valid, rank_auc).alias("rank_sum_auc"),
        F.lit(int(p)).cast("long").alias("positives"),
        F.lit(int(n)).cast("long").alias("negatives"),
    )
