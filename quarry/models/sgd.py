"""Plain gradient descent for linear models, without intercept.

Step t (1-based) uses rate ``step / sqrt(t)`` and the full-batch mean
gradient at the weights of step t-1, then shrinks by the L2 penalty:
``w <- w * (1 - rate * reg) - rate * mean(g)``. There is no early stop.

Three forms share that rule:

* squared loss: the gradient is ``(X'X w - X'y) / n``, so one pass over the
  data collects X'X and X'y (d x d, model-sized) and the iterations run on
  them; the data is read once whatever the step count.
* dense losses with a data-dependent branch (logistic, hinge): identical
  (x, y) rows are first collapsed into weighted rows, then each step is one
  aggregation over that (cached) table.
* sparse 0/1 rows (multi-hot): rows are packed into blocks and the model is
  dealt to parts by slot; each step exchanges one gradient and one weight for
  every different slot of a block.

No training rows and no gradients of slots reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.vectors import sigmoid
from ..operators.relational import own_exchange
from ..session import materialize


def least_squares_gd(df: DataFrame, features: Sequence[Column], label: Column,
                     steps: int, step: float, reg: float = 0.0):
    """Weights after ``steps`` steps, and the training mean squared error."""
    d = len(features)
    x = [f.cast("double") for f in features]
    y = label.cast("double")
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(d) for j in range(i, d)]
    aggs += [F.sum(x[i] * y).alias(f"xy_{i}") for i in range(d)]
    aggs += [F.sum(y * y).alias("yy")]
    row = df.agg(*aggs).first()
    n = float(row["n"])
    xx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xy = np.array([row[f"xy_{i}"] or 0.0 for i in range(d)])
    w = np.zeros(d)
    for t in range(1, steps + 1):
        rate = step / math.sqrt(t)
        grad = (xx @ w - xy) / n
        w = w * (1.0 - rate * reg) - rate * grad
    mse = float((w @ xx @ w - 2.0 * w @ xy + (row["yy"] or 0.0)) / n) if n else None
    return w, mse


def _dense_gradient(loss: str, w: np.ndarray):
    def g(xs: Sequence[Column], y: Column) -> list[Column]:
        margin = F.lit(0.0)
        for j, xj in enumerate(xs):
            margin = margin + xj * F.lit(float(w[j]))
        if loss == "logistic":
            r = sigmoid(margin) - y
            return [r * xj for xj in xs]
        if loss == "hinge":
            s = F.lit(2.0) * y - F.lit(1.0)
            hit = s * margin < F.lit(1.0)
            return [F.when(hit, -s * xj).otherwise(F.lit(0.0)) for xj in xs]
        raise ValueError(f"unknown loss {loss!r}")
    return g


def dense_gd(df: DataFrame, features: Sequence[Column], label: Column, loss: str,
             steps: int, step: float, reg: float = 0.0) -> np.ndarray:
    """Weights of a logistic or hinge model after ``steps`` full-batch steps.

    Identical (x, y) rows are collapsed into a count first; every step is one
    aggregation over that cached table.
    """
    d = len(features)
    cols = [f.cast("double").alias(f"x{j}") for j, f in enumerate(features)]
    compact = (
        df.select(*cols, label.cast("double").alias("y"))
        .groupBy(*[f"x{j}" for j in range(d)], "y")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        n = compact.agg(F.sum("w")).first()[0] or 0.0
        xs = [F.col(f"x{j}") for j in range(d)]
        w = np.zeros(d)
        for t in range(1, steps + 1):
            rate = step / math.sqrt(t)
            grads = _dense_gradient(loss, w)(xs, F.col("y"))
            row = compact.agg(*[F.sum(F.col("w") * g).alias(f"g{j}") for j, g in enumerate(grads)]).first()
            g = np.array([row[f"g{j}"] or 0.0 for j in range(d)]) / n
            w = w * (1.0 - rate * reg) - rate * g
        return w
    finally:
        compact.unpersist()


# Entries of rows that a task trains on at once.
BLOCK = 1 << 21
_PACKED = "slots binary, codes binary, sizes binary, y binary"
_NEWS = "part int, block bigint, slots binary, values binary"


def _pack(slots: pa.ChunkedArray, y: pa.ChunkedArray, parts: int) -> pa.RecordBatch:
    """Rows as positions in a list of their different slots, by part, then slot."""
    sizes = pc.fill_null(pc.list_value_length(slots), 0).to_numpy().astype(np.int32)
    different, codes = np.unique(pc.list_flatten(slots).to_numpy().astype(np.int32), return_inverse=True)
    order = np.lexsort((different, different % parts))
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    arrays = [different[order], place[codes], sizes, y.to_numpy().astype(np.float64)]
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in arrays], ["slots", "codes", "sizes", "y"])


def _blocks(rows: DataFrame, indices: str, label: str, parts: int, block: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries = [], 0
        for batch in batches:
            held.append(batch)
            entries += len(pc.list_flatten(batch.column(0)))
            if entries >= block:
                yield _pack(*pa.Table.from_batches(held).columns, parts)
                held, entries = [], 0
        if held:
            yield _pack(*pa.Table.from_batches(held).columns, parts)

    lines = rows.select(F.col(indices).cast("array<int>"), F.col(label).cast("double"))
    return lines.mapInArrow(run, _PACKED).withColumn("block", F.monotonically_increasing_id())


def _news(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "block", "slots", "values"])


def _gradients(parts: int):
    """Each block's gradient by slot, for the parts of the model that hold them."""

    def run(blocks: pa.Table, weights: pa.Table | None) -> pa.Table:
        if not blocks.num_rows:
            return weights  # of a part of the model, on its way to the next step
        row = blocks.to_pylist()[0]
        slots, codes, sizes = (np.frombuffer(row[c], np.int32) for c in ("slots", "codes", "sizes"))
        y = np.frombuffer(row["y"])
        line = np.repeat(np.arange(len(y)), sizes)
        margin = np.zeros(len(y))
        if weights is not None and weights.num_rows:
            w = np.frombuffer(b"".join(weights.sort_by("part")["values"].to_pylist()))
            margin = np.bincount(line, w[codes], len(y))
        residual = (1.0 + np.tanh(margin / 2.0)) / 2.0 - y
        g = np.bincount(codes, np.nan_to_num(residual)[line], len(slots))
        ends = np.searchsorted(slots % parts, np.arange(parts + 1))
        return _news([
            (part, row["block"], slots[a:b].tobytes(), g[a:b].tobytes())
            for part, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b
        ])

    return run


def _descend(rate: float, last: bool):
    """A part of the model after a step, and the weights each block asked for."""

    def run(news: pa.Table) -> pa.Table:
        rows = news.sort_by("block").to_pylist()
        part = rows[0]["part"]
        asked = [np.frombuffer(r["slots"], np.int32) for r in rows]
        values = [np.frombuffer(r["values"]) for r in rows]
        if rows[0]["block"] < 0:
            slots, w = asked.pop(0), values.pop(0)
            del rows[0]
        else:
            slots = np.unique(np.concatenate(asked))
            w = np.zeros(len(slots))
        places = [np.searchsorted(slots, a) for a in asked]
        w = w - rate * np.bincount(np.concatenate(places), np.concatenate(values), len(slots))
        out = [(part, -1 - part, slots.tobytes(), w.tobytes())]
        if not last:
            out += [(part, r["block"], None, w[p].tobytes()) for r, p in zip(rows, places)]
        return _news(out)

    return run


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for slots, w in zip(batch.column("slots").to_pylist(), batch.column("values").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(slots, np.int32)), pa.array(np.frombuffer(w))], ["index", "weight"])


def sparse_logistic_gd(rows: DataFrame, indices: str, label: str, slots: DataFrame,
                       steps: int, step: float, block: int = BLOCK) -> DataFrame:
    """Logistic regression on 0/1 rows given as arrays of different slots.

    ``slots`` names every slot once, as ``index``. Returns ``(index, weight)``.

    Rows are stored once, packed into blocks, and the model is dealt to parts by
    slot. In each step a block sends every part one gradient for each different
    slot it holds, summed over its rows, and gets the new weights back. A step so
    moves four bytes for each slot of a row, and a slot that many rows hold is no
    hot key.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = materialize(_blocks(rows, indices, label, parts, block))
    n = (blocks.agg(F.sum(F.length("y"))).first()[0] or 0) // 8
    start = slots.select("index", F.lit(0.0).alias("weight"))
    if not n or not steps:
        return start
    gradients = _gradients(parts)
    news = blocks.groupBy("block").applyInArrow(lambda packed: gradients(packed, None), _NEWS)
    for t in range(1, steps + 1):
        model = news.groupBy("part").applyInArrow(_descend(step / math.sqrt(t) / n, t == steps), _NEWS)
        if t < steps:
            news = blocks.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(gradients, _NEWS)
    weights = model.mapInArrow(_named, "index int, weight double")
    return materialize(slots.select("index").join(weights, "index", "left").select("index", F.coalesce("weight", F.lit(0.0)).alias("weight")))


def sparse_scores(rows: DataFrame, keys: Sequence[str], indices: str, weights: DataFrame) -> DataFrame:
    """``keys`` and, as ``score``, sigmoid(w . x) of each 0/1 row. The keys
    identify a row; slots without a weight add nothing."""
    long = rows.select(*keys, F.explode_outer(indices).alias("index"))
    margin = long.join(own_exchange(weights, "index"), "index", "left").groupBy(*keys).agg(F.sum("weight").alias("_m"))
    return margin.select(*keys, sigmoid(F.coalesce(F.col("_m"), F.lit(0.0))).alias("score"))
