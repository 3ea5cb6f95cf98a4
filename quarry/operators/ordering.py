"""Global order statistics that scale past one task.

A window with no PARTITION BY runs on a single task. Instead the table is
range-partitioned on the order keys and sorted within partitions; each task
numbers and sums its own rows (numpy cumulative sums over Arrow batches) and
the result is checkpointed; a table with one row per partition gives each
partition's offsets, and that table (bounded by the partition count) is
broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

POSITION = "_row"


def _local_totals(sum_cols: Sequence[str]):
    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        pos = 0
        acc = {c: 0.0 for c in sum_cols}
        for pdf in batches:
            k = len(pdf)
            pdf["_pid"] = np.int32(pid)
            pdf["_lpos"] = np.arange(pos, pos + k, dtype=np.int64)
            pos += k
            for c in sum_cols:
                values = pdf[c].astype("float64").fillna(0.0).to_numpy()
                cs = np.cumsum(values) + acc[c]
                if k:
                    acc[c] = float(cs[-1])
                pdf["_lcum_" + c] = cs
            yield pdf

    return run


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``_row`` (0-based position in the order) and ``cum_<c>`` (inclusive
    running sum of ``c`` in that order) for each column in ``sum_cols``.

    Rows with equal order keys get distinct positions in an unspecified order;
    pass a unique tie-breaker in ``order_by`` when that matters.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    fields = list(df.schema.fields) + [
        T.StructField("_pid", T.IntegerType()),
        T.StructField("_lpos", T.LongType()),
    ] + [T.StructField("_lcum_" + c, T.DoubleType()) for c in sum_cols]
    # Materialise the numbered rows once (reliable checkpoint on shared
    # storage): partition numbers seen inside a task depend on the plan that
    # consumes the rows, so both consumers below must read the same copy.
    local = materialize(ranged.mapInPandas(_local_totals(list(sum_cols)), T.StructType(fields)))

    per_part = local.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(c).cast("double")).alias("_s_" + c) for c in sum_cols],
    )
    # One row per partition: a single-task window here is bounded by the
    # partition count, not by the data.
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum("_s_" + c).over(w), F.lit(0.0)).alias("_off_" + c) for c in sum_cols],
    )
    out = local.join(F.broadcast(offsets), "_pid")
    return out.select(
        *[F.col(f.name) for f in df.schema.fields],
        (F.col("_off_n") + F.col("_lpos")).alias(POSITION),
        *[(F.col("_off_" + c) + F.col("_lcum_" + c)).alias("cum_" + c) for c in sum_cols],
    )


def dense_index(df: DataFrame, key: str, index_col: str = "index") -> DataFrame:
    """Number the distinct values of ``key`` 0..n-1 in ascending order."""
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranked = running_totals(distinct, [F.col(key).asc()])
    return ranked.select(key, F.col(POSITION).cast("int").alias(index_col))
