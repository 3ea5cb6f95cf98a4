"""Helpers the corpus operators share."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class WordMemo(dict):
    """Remembers a function of single words; most words of a text repeat.

    ``make_room`` empties the memo when it is full, so memory stays bounded
    whatever the number of different words.
    """

    def __init__(self, function: Callable, limit: int = 250_000):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, word):
        value = self[word] = self.function(word)
        return value

    def make_room(self) -> None:
        if len(self) > self.limit:
            self.clear()


def one_per_process(kind: str, key, build: Callable):
    """The object built for ``key``, kept for later tasks of the same worker.

    Functions reach the workers by value, with module variables of their own
    in each task, so the object is kept in a module made for it. One object is
    held at a time.
    """
    kept = sys.modules.setdefault("quarry_kept_between_tasks", types.ModuleType("quarry_kept_between_tasks"))
    held = getattr(kept, "held", None)
    if held is None or held[0] != (kind, key):
        kept.held = None  # let go of the old one first
        held = kept.held = ((kind, key), build())
    return held[1]


def texts(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, null as the empty text."""
    return [x or "" for x in column.to_pylist()]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = 8 << 20):
    """Cut a batch into runs of rows with about ``limit`` bytes of text, so
    that the results of one run stay small in memory."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        held += size
        if held >= limit:
            yield batch.slice(start, i + 1 - start)
            start, held = i + 1, 0
    if start < len(sizes):
        yield batch.slice(start)


def fold(doc_id: str = "doc_id") -> Column:
    """Remainder by four of the CRC-32 of an id as text: a fixed split into
    folds that needs no stored assignment."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4


HELD_OUT_FOLD = 2


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents that no model learns from; a null id counts as
    held out."""
    return F.coalesce(fold(doc_id) == HELD_OUT_FOLD, F.lit(True))
