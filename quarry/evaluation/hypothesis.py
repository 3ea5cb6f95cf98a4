"""Pearson chi-square tests as aggregations.

Independence tests never materialise the full contingency grid (which a cross
join of the margins would): with E = row total * column total / N over the
observed cells,

    sum over all cells (O - E)^2 / E
      = sum over observed cells (O - E)^2 / E  +  (N - sum over observed cells E)

because an empty cell contributes exactly its E and all E sum to N. Many
tests (one per feature slot) run at once, grouped by a test key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.stats import chi2_sf_udf


def independence_tests(long: DataFrame, keys: Sequence[str], category: str, label: str) -> DataFrame:
    """One test per ``keys`` group between ``category`` and ``label``.

    Returns ``keys + [statistic, dof, p_value]``.
    """
    keys = list(keys)
    cells = long.groupBy(*keys, category, label).agg(F.count(F.lit(1)).cast("double").alias("_o"))
    rows = cells.groupBy(*keys, category).agg(F.sum("_o").alias("_r"))
    cols = cells.groupBy(*keys, label).agg(F.sum("_o").alias("_c"))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_rows"), F.sum("_r").alias("_total"))
    n_cols = cols.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n_cols"))
    e = (F.col("_r") * F.col("_c")) / F.col("_total")
    per = (
        cells.join(rows, keys + [category]).join(cols, keys + [label]).join(sizes.select(*keys, "_total"), keys)
        .groupBy(*keys)
        .agg(F.sum((F.col("_o") - e) * (F.col("_o") - e) / e).alias("_s1"), F.sum(e).alias("_se"))
    )
    out = per.join(sizes, keys).join(n_cols, keys).select(
        *keys,
        (F.col("_s1") + F.col("_total") - F.col("_se")).alias("statistic"),
        ((F.col("_n_rows") - 1) * (F.col("_n_cols") - 1)).cast("int").alias("dof"),
    )
    stat = F.when(F.col("dof") == 0, F.lit(0.0)).otherwise(F.greatest(F.col("statistic"), F.lit(0.0)))
    out = out.withColumn("statistic", stat)
    return out.withColumn("p_value", chi2_sf_udf(F.col("statistic"), F.col("dof")))


def goodness_of_fit_uniform(df: DataFrame, category: str) -> DataFrame:
    """Test the frequencies of ``category`` against equal expected counts."""
    counts = df.where(F.col(category).isNotNull()).groupBy(category).agg(F.count(F.lit(1)).cast("double").alias("o"))
    row = counts.agg(F.count(F.lit(1)).alias("k"), F.sum("o").alias("total")).first()
    k, total = int(row["k"]), float(row["total"] or 0.0)
    e = total / k if k else 1.0
    stat = counts.agg(F.sum((F.col("o") - F.lit(e)) * (F.col("o") - F.lit(e)) / F.lit(e)).alias("statistic"))
    out = stat.select(F.coalesce("statistic", F.lit(0.0)).alias("statistic"), F.lit(max(k - 1, 0)).cast("int").alias("dof"))
    return out.withColumn("p_value", chi2_sf_udf(F.col("statistic"), F.col("dof")))
