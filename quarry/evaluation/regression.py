"""Regression metrics: one aggregation for the mean label, one for the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    mean_y = scored.agg(F.avg(y)).first()[0]
    m = F.lit(float(mean_y) if mean_y is not None else 0.0)
    s = scored.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum((p - y) * (p - y)).alias("sse"),
        F.sum(F.abs(p - y)).alias("sae"),
        F.sum((y - m) * (y - m)).alias("sst"),
        F.sum((p - m) * (p - m)).alias("ssp"),
    )
    n = F.col("n")
    return s.select(
        (F.col("sse") / n).alias("mse"),
        F.sqrt(F.col("sse") / n).alias("rmse"),
        (F.col("sae") / n).alias("mae"),
        F.when(F.col("sst") == 0, F.lit(None).cast("double")).otherwise(1.0 - F.col("sse") / F.col("sst")).alias("r2"),
        (F.col("ssp") / n).alias("explained_variance"),
    )
