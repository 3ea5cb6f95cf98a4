"""Rows with lists of names as rows with lists of dictionary slots.

Rows are packed into blocks that keep each different name once. Only those names
meet the dictionary, so a name that many rows hold travels once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

# Names of rows that a task encodes at once, and their size in bytes.
BLOCK = 1 << 21
BLOCK_BYTES = 1 << 27


def _one_list(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The values as the only element of a list column."""
    if isinstance(values, pa.ChunkedArray):
        values = pa.concat_arrays(values.chunks)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _pack(rows: pa.Table) -> pa.RecordBatch:
    """One row: the other columns, each row's number of names, all names as
    places in the list of different ones, and that list."""
    *others, names = rows.columns
    flat = pa.concat_arrays(pc.list_flatten(names).chunks).dictionary_encode()
    sizes = pc.fill_null(pc.list_value_length(names), 0)
    columns = [_one_list(c) for c in [*others, sizes, flat.indices, flat.dictionary]]
    return pa.RecordBatch.from_arrays(columns, [*rows.schema.names[:-1], "_sizes", "_codes", "_names"])


def _packed(rows: DataFrame, block: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, entries, size = [], 0, 0
        for batch in batches:
            held.append(batch)
            entries += len(pc.list_flatten(batch.column(batch.num_columns - 1)))
            size += batch.nbytes
            if entries >= block or size >= BLOCK_BYTES:
                yield _pack(pa.Table.from_batches(held))
                held, entries, size = [], 0, 0
        if held:
            yield _pack(pa.Table.from_batches(held))

    fields = [T.StructField(f.name, T.ArrayType(f.dataType)) for f in rows.schema.fields[:-1]]
    fields += [T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("_sizes", "_codes")]
    fields += [T.StructField("_names", T.ArrayType(T.StringType()))]
    return rows.mapInArrow(run, T.StructType(fields)).withColumn("_block", F.monotonically_increasing_id())


def _encode(packed: pa.Table, found: pa.Table) -> pa.Table:
    """The rows of a block, with the slots found for its names."""
    *others, sizes, codes = [pc.list_flatten(c) for c in packed.columns]
    codes = codes.to_numpy()
    slots = np.full(codes.max(initial=-1) + 1, -1, np.int32)
    slots[found["_code"].to_numpy()] = found["index"].to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes.to_numpy())
    known = slots[codes] >= 0
    row, index = row[known], slots[codes][known]
    index = index[np.lexsort((index, row))]
    held = np.bincount(row, minlength=len(sizes))
    some = np.flatnonzero(held)
    ends = np.concatenate([[0], np.cumsum(held[some])]).astype(np.int32)
    indices = pa.ListArray.from_arrays(pa.array(ends), pa.array(index))
    return pa.table([*(c.take(pa.array(some)) for c in others), indices], [*packed.schema.names[: len(others)], "indices"])


def multi_hot(rows: DataFrame, names: str, dictionary: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each row's different slots, sorted, as ``indices`` in place of ``names``.

    ``dictionary`` gives every name (``feature``) one slot (``index``). Names it
    lacks are ignored, and rows without any known name are left out.
    """
    others = [c for c in rows.columns if c != names]
    packed = materialize(_packed(rows.select(*others, F.array_distinct(names).alias(names)), block))
    asked = packed.select(F.col("_block").alias("_of"), F.posexplode("_names").alias("_code", "feature"))
    found = asked.join(dictionary, "feature").select("_of", "_code", "index")
    schema = T.StructType([*rows.select(*others).schema.fields, T.StructField("indices", T.ArrayType(T.IntegerType()))])

    def run(block_rows: pa.Table, slots: pa.Table) -> pa.Table:
        return _encode(block_rows.drop_columns(["_block"]), slots)

    return packed.drop("_names").groupBy("_block").cogroup(found.groupBy("_of")).applyInArrow(run, schema)
