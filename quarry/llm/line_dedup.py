"""Drop lines that many documents repeat, keeping each in one document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import texts
from quarry.operators.relational import own_exchange
from quarry.session import materialize

BLANK = b" \t\n\x0b\x0c\r"
COLUMNS = ["high", "low", "doc_id", "position"]
EDGE = ["task", "edge", "high", "low", "first", "last", "documents"]


def line_keys(text: str, least_length: int) -> Iterator[tuple[int, bytes]]:
    """Position and key digest of the lines long enough to be compared.

    A key is the line without ASCII white space at its ends and with A-Z
    lower-cased.
    """
    for position, line in enumerate(text.encode("utf-8", "surrogatepass").lower().split(b"\n")):
        key = line.strip(BLANK)
        if len(key) >= least_length and (key.isascii() or len(key.decode("utf-8", "surrogatepass")) >= least_length):
            yield position, xxhash.xxh3_128_digest(key)


def _lines(docs: DataFrame, least_length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places, digests = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                for position, digest in line_keys(text, least_length):
                    ids.append(doc_id)
                    places.append(position)
                    digests.append(digest)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids, pa.int64()), pa.array(places, pa.int32())],
                COLUMNS,
            )

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(run, "high bigint, low bigint, doc_id bigint, position int")


class _Runs:
    """The runs of equal keys in a batch of rows sorted by key, falling
    document and position."""

    def __init__(self, batch: pa.RecordBatch):
        self.high, self.low, self.doc, self.position = (batch.column(c).to_numpy() for c in COLUMNS)
        new = np.ones(len(self.doc), bool)
        new[1:] = (self.high[1:] != self.high[:-1]) | (self.low[1:] != self.low[:-1])
        self.starts = np.flatnonzero(new)
        self.ends = np.append(self.starts[1:], len(new))
        new[1:] |= self.doc[1:] != self.doc[:-1]
        self.documents = np.add.reduceat(new.astype(np.int64), self.starts)  # of each run

    def __len__(self) -> int:
        return len(self.starts)

    def key(self, run: int) -> tuple[int, int]:
        at = self.starts[run]
        return int(self.high[at]), int(self.low[at])


@dataclass
class _Open:
    """A run that may go on: its documents so far, the first of which keeps
    the line, and the rows that wait for a decision."""

    key: tuple[int, int]
    first: int
    last: int
    documents: int = 0
    waiting: list = field(default_factory=list)

    def add(self, runs: _Runs, run: int) -> None:
        doc = runs.doc
        self.documents += int(runs.documents[run]) - (self.documents > 0 and int(doc[runs.starts[run]]) == self.last)
        self.last = int(doc[runs.ends[run] - 1])

    @classmethod
    def at(cls, runs: _Runs, run: int, before: _Open | None) -> _Open:
        """The run that ``run`` continues or begins."""
        key = runs.key(run)
        if before is None or before.key != key:
            first = int(runs.doc[runs.starts[run]])
            before = cls(key, first, first)
        before.add(runs, run)
        return before


def _task_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last run of a task's rows."""
    first = now = None
    for runs in (_Runs(b) for b in batches if b.num_rows):
        for run in dict.fromkeys((0, len(runs) - 1)):
            now = _Open.at(runs, run, now)
            first = first or now
    if now is not None:
        task = TaskContext.get().partitionId()
        rows = [(task, i, *o.key, o.first, o.last, o.documents) for i, o in enumerate([first] + [now] * (now is not first))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], EDGE)


def _keepers(edges: list, least_documents: int) -> dict[tuple[int, int], int | None]:
    """The document that keeps the line, for each key at the edge of a task;
    none where too few documents hold it."""
    keys: dict[tuple[int, int], list] = {}
    for _, _, high, low, first, last, documents in sorted(edges):
        held = keys.setdefault((high, low), [first, None, 0])
        held[2] += documents - (held[1] == first)
        held[1] = last
    return {k: first if documents >= least_documents else None for k, (first, _, documents) in keys.items()}


def _dropped(batches: Iterator[pa.RecordBatch], keepers: dict, least_documents: int) -> Iterator[pa.RecordBatch]:
    """Document and position of every line that goes."""
    now = None
    for runs in (_Runs(b) for b in batches if b.num_rows):
        first = runs.doc[runs.starts]
        drop = np.repeat(runs.documents >= least_documents, runs.ends - runs.starts)
        drop &= runs.doc != np.repeat(first, runs.ends - runs.starts)
        more = []
        for run in dict.fromkeys((0, len(runs) - 1)):
            part = slice(runs.starts[run], runs.ends[run])
            key = runs.key(run)
            if key in keepers:  # the run may reach into other tasks
                drop[part] = keepers[key] is not None and runs.doc[part] != keepers[key]
                continue
            now = _Open.at(runs, run, now)
            drop[part] = now.documents >= least_documents and runs.doc[part] != now.first
            if now.documents >= least_documents:
                more += now.waiting
                now.waiting = []
            else:  # at most two documents' lines wait
                others = runs.doc[part] != now.first
                now.waiting.append((runs.doc[part][others], runs.position[part][others]))
        docs, places = zip(*more, (runs.doc[drop], runs.position[drop]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(docs)), pa.array(np.concatenate(places))], ["doc_id", "position"])


def repeated_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``doc_id, keep``: compressed keep bitmaps of the documents that lose lines.

    Lines whose key has at least ``least_length`` characters and is in at
    least ``least_documents`` documents stay only in the greatest ``doc_id``
    holding it.

    Hashes of the keys are range-partitioned together with the document and
    sorted by hash, falling document and position; each task then streams its
    rows once, and the first document of a key keeps its line. As the document
    is part of the range, a line that a third of the documents hold is spread
    over many tasks. Runs that may reach over the edge of a task are decided
    from the first and last key of every task, which is all the driver gets.

    Rows of one ``doc_id`` count as one document; a null id loses nothing.
    """
    lines = materialize(_lines(docs, least_length))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["high", "low", F.desc("doc_id")]
    ranged = materialize(lines.repartitionByRange(tasks, *order).sortWithinPartitions(*order, "position"))
    edges = ranged.mapInArrow(_task_edges, ", ".join(f"{c} bigint" for c in EDGE)).collect()
    keepers = _keepers([tuple(r) for r in edges], least_documents)

    @F.arrow_udf("binary")
    def bitmap(column: pa.Array) -> pa.Array:
        maps = []
        for places in column:
            places = places.values.to_numpy()
            keep = np.ones(places.max() // 8 * 8 + 8, np.uint8)  # whole bytes
            keep[places] = 0
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        return pa.array(maps, pa.binary())

    dropped = ranged.mapInArrow(
        lambda batches: _dropped(batches, keepers, least_documents), "doc_id bigint, position int"
    )
    return dropped.groupBy("doc_id").agg(F.collect_list("position").alias("places")).select(
        "doc_id", bitmap("places").alias("keep")
    )


def keep_lines(text: Column, keep: Column) -> Column:
    """Apply a keep bitmap: ``text`` left, ``n_lines`` before, ``n_dropped``.
    Lines beyond the bitmap stay, and all lines where it is null."""
    kind = pa.struct([("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])

    @F.arrow_udf("struct<text:string,n_lines:bigint,n_dropped:bigint>")
    def apply(column: pa.Array, maps: pa.Array) -> pa.Array:
        rows = []
        for content, bits in zip(texts(column), maps.to_pylist()):
            n = content.count("\n") + 1
            dropped = 0
            if bits is not None:
                lines = content.split("\n")
                keeps = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))[:n].tolist()
                keeps += [1] * (n - len(keeps))
                content = "\n".join([x for x, k in zip(lines, keeps) if k])
                dropped = n - sum(keeps)
            rows.append((content, n, dropped))
        a, b, c = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(a, pa.string()), pa.array(b, pa.int64()), pa.array(c, pa.int64())], fields=list(kind))

    return apply(text, keep)


def drop_repeated_lines(docs: DataFrame, least_length: int = 20, least_documents: int = 3) -> DataFrame:
    """``docs`` with a column ``lines`` of what :func:`keep_lines` returns;
    all rows and columns stay. A null or empty text is one empty line."""
    maps = repeated_lines(docs, least_length, least_documents).select(
        F.col("doc_id").alias("_line_doc"), F.col("keep").alias("_line_keep")
    )
    joined = docs.join(maps.hint("shuffle_hash"), docs["doc_id"] == F.col("_line_doc"), "left")
    return joined.withColumn("lines", keep_lines(docs["text"], F.col("_line_keep"))).drop("_line_doc", "_line_keep")


def orphaned_lines(docs: DataFrame, leaving: DataFrame, least_length: int = 20) -> DataFrame:
    """``doc_id, orphans``: the lines that only documents in ``leaving``
    (``doc_id``) still hold, by the document that is to take them back.

    ``docs`` have their ``text`` without repeated lines and, where it lost some,
    the ``full_text``. A line goes back to the greatest remaining ``doc_id``
    whose full text has it; ``orphans`` are digests of :func:`line_keys`.
    """
    leaving = own_exchange(leaving, "doc_id")
    full = docs.where("full_text is not null").select("doc_id", F.col("full_text").alias("text"))
    heirs = (
        _lines(full, least_length).join(leaving, "doc_id", "left_anti")
        .groupBy("high", "low").agg(F.max("doc_id").alias("heir"))
    )
    lost = _lines(docs, least_length).join(leaving, "doc_id", "left_semi").select("high", "low").distinct()
    return heirs.join(lost, ["high", "low"]).groupBy(F.col("heir").alias("doc_id")).agg(
        F.collect_list(F.struct("high", "low")).alias("orphans")
    )


def take_back(text: Column, full_text: Column, orphans: Column, least_length: int = 20) -> Column:
    """``text`` with its ``orphans`` where they stood in ``full_text``; where
    there are none, it stays as it is."""

    @F.arrow_udf("string")
    def restore(column: pa.Array, full: pa.Array, lines: pa.Array) -> pa.Array:
        out = []
        for content, whole, back in zip(column.to_pylist(), full.to_pylist(), lines.to_pylist()):
            if back is not None:
                stay = {digest for _, digest in line_keys(content, least_length)}
                stay |= {np.array([b["high"], b["low"]], "<i8").tobytes() for b in back}
                cut = {position for position, digest in line_keys(whole, least_length) if digest not in stay}
                content = "\n".join([x for i, x in enumerate(whole.split("\n")) if i not in cut])
            out.append(content)
        return pa.array(out, pa.string())

    # Only the texts that change go through Python.
    changed = [F.when(orphans.isNotNull(), c) for c in (text, full_text)]
    return F.coalesce(restore(*changed, orphans), text)
