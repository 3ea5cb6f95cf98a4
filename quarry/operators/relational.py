"""Joins and aggregations the jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def own_exchange(aggregate: DataFrame, *keys: str) -> DataFrame:
    """An aggregate made ready to be joined, by its keys, to a table with hot keys.

    A join right after a group-by on the same keys reuses its partitioning,
    and adaptive execution can't split the partition of a hot key then. Passing
    the keys through an expression hides that partitioning, so the join gets
    exchanges of its own, whose skewed partitions are split at run time
    whatever share of the rows a key holds. The price is one more shuffle of
    the aggregate, which has one row for each key.
    """
    kinds = dict(aggregate.dtypes)
    hidden = {
        k: F.concat(F.col(k), F.lit("")) if kinds[k] == "string" else F.bitwise_not(F.bitwise_not(F.col(k)))
        for k in keys
    }
    return aggregate.withColumns(hidden)


def attach_group_count(df: DataFrame, key: str, name: str = "group_count") -> DataFrame:
    """Attach to each row the number of rows sharing its key.

    The counts come from a partially aggregated group-by, joined back through
    exchanges of its own, so that the rows of a hot key, or of a common null,
    can be split among tasks. A null key finds no match and gets a null count.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(key).isNotNull())
    return df.join(own_exchange(counts, key), key, "left")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the row that is greatest by ``order`` (then by all columns).

    Written as a max over a struct so it aggregates partially before the
    shuffle instead of ranking every row of a key in one task.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best." + c).alias(c) for c in others]).select(*df.columns)


def distinct_values_per_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number of distinct values in each column, null counted as a value."""
    long = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                for c in columns
            ])
        ).alias("p")
    ).select("p.column_name", "p.value")
    return long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-task top-k followed by a merge of at
    most k rows per task, so the data is never fully sorted.
    """
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
