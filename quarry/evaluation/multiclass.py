"""Multiclass metrics from the confusion table.

Only the confusion table (classes squared rows at most) and per-class margins
are built; every later step works on those small aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def confusion(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    return scored.groupBy(F.col(label).alias("label"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count")
    )


def per_class(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    conf = confusion(scored, label, predicted).persist()
    n = conf.agg(F.sum("count")).first()[0] or 0
    actual = conf.groupBy(F.col("label").alias("class")).agg(F.sum("count").alias("actual"))
    pred = conf.groupBy(F.col("predicted").alias("class")).agg(F.sum("count").alias("pred"))
    tp = conf.where(F.col("label") == F.col("predicted")).select(F.col("label").alias("class"), F.col("count").alias("tp"))
    table = actual.join(pred, "class", "full").join(tp, "class", "left").select(
        "class",
        F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
        F.coalesce("actual", F.lit(0)).cast("double").alias("actual"),
        F.coalesce("pred", F.lit(0)).cast("double").alias("pred"),
    )
    fp = F.col("pred") - F.col("tp")
    fn = F.col("actual") - F.col("tp")
    tn = F.lit(float(n)) - F.col("tp") - fp - fn
    out = table.select(
        "class", "actual",
        _ratio(F.col("tp"), F.col("pred")).alias("precision"),
        _ratio(F.col("tp"), F.col("actual")).alias("recall"),
        _ratio(fp, fp + tn).alias("fpr"),
    )
    f1 = _ratio(2.0 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.select("class", "actual", "precision", "recall", "fpr", f1.alias("f1")), n


def weighted(scored: DataFrame, label: str, predicted: str) -> DataFrame:
    table, n = per_class(scored, label, predicted)
    share = F.col("actual") / F.lit(float(n) if n else 1.0)
    correct = scored.agg(F.sum((F.col(label) == F.col(predicted)).cast("long"))).first()[0] or 0
    acc = float(correct) / float(n) if n else None
    sums = table.agg(
        F.sum(share * F.col("precision")).alias("weighted_precision"),
        F.sum(share * F.col("recall")).alias("weighted_recall"),
        F.sum(share * F.col("fpr")).alias("weighted_fpr"),
        F.sum(share * F.col("f1")).alias("weighted_f1"),
    )
    return sums.select(
        F.lit(acc).cast("double").alias("accuracy"),
        F.lit(None if acc is None else 1.0 - acc).cast("double").alias("error"),
        "weighted_precision", "weighted_recall", "weighted_fpr", "weighted_f1",
    )


def accuracy(scored: DataFrame, label: str, predicted: str) -> float:
    row = scored.agg(F.avg((F.col(label) == F.col(predicted)).cast("double"))).first()
    return float(row[0]) if row[0] is not None else None


def commonest_share(df: DataFrame, label: str) -> float:
    counts = df.groupBy(label).count()
    row = counts.agg(F.max("count"), F.sum("count")).first()
    return float(row[0]) / float(row[1]) if row[1] else 0.0
