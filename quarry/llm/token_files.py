"""Write the token ids of a corpus as packed blocks, and read them back.

A token file set is a folder of Parquet files. Each row is a segment: some
tens of thousands of ids of whole documents, in blocks of ``BLOCK`` ids. A
block stores its least id once and every id as the difference to it, in as
many bits as most of them need; the few greater differences are kept aside as
exceptions. ``block_starts`` says where each block begins, so that a single
document is read without unpacking the others of its segment.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm.common import one_per_process, slices
from quarry.llm.encoding import Spans

BLOCK = 1024
# A segment ends with the first document that brings it to so many ids.
SEGMENT = 1 << 18
# Share of a block's differences that fit its width.
FITTING = 0.95
_ID = np.dtype("<u4")
# Block header: least id, bits an id, number of exceptions.
_HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
_EXCEPTION = np.dtype([("at", "<u2"), ("value", "<u4")])

SEGMENT_SCHEMA = (
    "task int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "block_starts array<bigint>, blocks binary"
)


def bit_length(values: np.ndarray) -> np.ndarray:
    """Bits needed for each of some numbers below 2**32."""
    return np.frexp(values.astype(np.float64))[1]


def pack_blocks(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of a run of ids, and where each begins."""
    n = -(-len(ids) // BLOCK)
    # The last block is filled up with its own first id.
    full = np.concatenate([ids, np.full(n * BLOCK - len(ids), ids[(n - 1) * BLOCK] if n else 0, _ID)]).reshape(n, BLOCK)
    least = full.min(axis=1, initial=0xFFFFFFFF)
    over = full - least[:, None]
    rank = int(np.ceil(FITTING * BLOCK)) - 1
    widths = bit_length(np.partition(over, rank, axis=1)[:, rank]) if n else np.zeros(0, np.int32)
    rows: list[bytes] = [b""] * n
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        bits = np.unpackbits(over[which].view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
        packed = np.packbits(bits.reshape(len(which), -1), axis=1, bitorder="little")
        for i, data in zip(which.tolist(), packed):
            at = np.flatnonzero(over[i] >> np.uint64(width))
            aside = np.empty(len(at), _EXCEPTION)
            aside["at"], aside["value"] = at, over[i][at]
            rows[i] = np.array([(least[i], width, len(at))], _HEAD).tobytes() + data.tobytes() + aside.tobytes()
    return b"".join(rows), np.cumsum([0, *map(len, rows)])[:-1].tolist()


def unpack_blocks(blocks: bytes, starts: list[int], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` to before ``last``, filling included."""
    starts = starts[first:last]
    out = np.zeros((len(starts), BLOCK), _ID)
    heads = [np.frombuffer(blocks, _HEAD, 1, s)[0] for s in starts]
    widths = np.array([h["width"] for h in heads])
    for width in np.unique(widths).tolist():
        which = np.flatnonzero(widths == width)
        size = width * BLOCK // 8
        data = np.stack([np.frombuffer(blocks, np.uint8, size, starts[i] + _HEAD.itemsize) for i in which])
        bits = np.unpackbits(data, axis=1, bitorder="little").reshape(len(which) * BLOCK, width)
        wide = np.zeros((len(bits), 32), np.uint8)
        wide[:, :width] = bits
        out[which] = np.packbits(wide, axis=1, bitorder="little").view(_ID).reshape(-1, BLOCK)
    for row, head, start in zip(out, heads, starts):
        if head["exceptions"]:
            behind = start + _HEAD.itemsize + int(head["width"]) * BLOCK // 8
            aside = np.frombuffer(blocks, _EXCEPTION, int(head["exceptions"]), behind)
            row[aside["at"]] = aside["value"]
        row += head["least"]
    return out.ravel()


def _set_of(characters: str | bytes | range) -> np.ndarray:
    """For each byte, whether it is one of the characters."""
    found = np.zeros(256, bool)
    found[[ord(c) if isinstance(c, str) else c for c in characters]] = True
    return found


_SPACES = b" \t\n\x0b\x0c\r"
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# What may be white space: ASCII's, and the first bytes of all other.
_MAYBE_SPACE = _set_of(range(33)) | _set_of(b"\xc2\xe1\xe2\xe3")


class ByteLevelEncoder:
    """Encodes whole texts as a byte-level tokenizer does.

    Such a tokenizer always begins a new token at a space before a word, at
    white space behind a word, and at most marks behind a letter. Texts are
    cut there and each different piece is encoded once; pieces seen before are
    remembered. Other tokenizers get the texts whole.
    """

    PIECES = 350_000

    def __init__(self, spec: str):
        # Tasks run side by side already; threads within them only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        steps = json.loads(spec)
        split = steps.get("pre_tokenizer") or {}
        added = "".join(t["content"] for t in steps.get("added_tokens", []))
        self.by_piece = (
            steps.get("normalizer") is None and split.get("type") == "ByteLevel"
            and split["use_regex"] and not split["add_prefix_space"] and not set(added) & set(map(chr, _SPACES))
        )
        # An apostrophe may begin a short form; marks of added tokens stay with them.
        self.marks = _set_of(set('.,;:!?()"-/&%*#=+') - set(added))
        # "Ġ" stands for a space in the tokens.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.spaced[[i for t, i in self.tokenizer.get_vocab().items() if t.startswith("Ġ")]] = True
        self.known: dict[str, int] = {}
        self.pool = Spans.of([])

    @classmethod
    def live(cls, spec: str) -> ByteLevelEncoder:
        return one_per_process("byte-level encoder", spec, lambda: cls(spec))

    def _ids(self, texts: list[str]) -> Spans:
        return Spans.of([e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _spaced_ids(self, words: list[str]) -> Spans:
        """Ids of pieces that begin with their only space: one text of all of
        them is encoded faster, and each piece begins where a space does."""
        if not words:
            return Spans.of([])
        ids = np.array(self.tokenizer.encode_batch_fast(["".join(words)], add_special_tokens=False)[0].ids, _ID)
        return Spans(ids, np.diff(np.flatnonzero(self.spaced[ids]), append=len(ids)))

    def _begins(self, data: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each byte but the first."""
        before, here = data[:-1], data[1:]
        begins = self.marks[here] & _set_of(_LETTERS)[before]
        begins |= _set_of(_SPACES)[here] & ~_MAYBE_SPACE[before] & (before < 0x80)
        follows = np.append(~_MAYBE_SPACE[data[2:]], False)
        # White space ends in a space of its own before a word; at other white space all stays together.
        single = (here == ord(" ")) & follows
        return np.where(here == ord(" "), single, begins)

    def encode(self, texts: pa.Array) -> Spans:
        """One run of ids for each text; a null text has none."""
        texts = texts.fill_null("")
        if not self.by_piece:
            return self._ids(texts.to_pylist())
        blobs = texts.cast(pa.binary()).to_pylist()
        data = b"".join(blobs)
        ends = np.cumsum([len(b) for b in blobs], dtype=np.int64)
        begins = np.ones(len(data) + 1, bool)
        if len(data) > 1:
            begins[1:-1] = self._begins(np.frombuffer(data, np.uint8))
        begins[ends] = True  # the next text begins, or all have ended
        cuts = np.flatnonzero(begins)
        pieces = pa.StringArray.from_buffers(
            len(cuts) - 1, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)
        ).dictionary_encode()
        found = self._lookup(pieces.dictionary.to_pylist())
        sizes = np.diff(np.searchsorted(cuts, ends), prepend=0)
        return found.take(pieces.indices.to_numpy()).joined(sizes)

    def _lookup(self, words: list[str]) -> Spans:
        new = [w for w in words if w not in self.known]
        spaced = [w for w in new if w[0] == " " and w.count(" ") == 1 and len(w) > 1]
        others = [w for w in new if w[0] != " " or w.count(" ") != 1 or len(w) == 1]
        self.known.update(zip(spaced + others, range(len(self.known), len(self.known) + len(new))))
        self.pool = self.pool + self._spaced_ids(spaced) + self._ids(others)
        found = self.pool.take(np.fromiter(map(self.known.__getitem__, words), np.int64, len(words)))
        if len(self.known) > self.PIECES:  # go on with the latest pieces
            self.known, self.pool = dict(zip(words, range(len(words)))), found
        return found


class SegmentWriter:
    """Collects the ids of documents and packs a segment at a time."""

    def __init__(self, task: int):
        self.task, self.start = task, 0
        self._empty()

    def _empty(self) -> None:
        self.size, self.doc_ids, self.lengths, self.ids = 0, [], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids))
        self.ids.append(ids)
        self.size += len(ids)
        if self.size >= SEGMENT:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.doc_ids:
            return
        blocks, starts = pack_blocks(np.concatenate(self.ids))
        row = {
            "task": self.task, "start": self.start, "n_ids": self.size, "doc_ids": self.doc_ids,
            "lengths": self.lengths, "block_starts": starts, "blocks": blocks,
        }
        yield pa.RecordBatch.from_pylist([row], _ARROW)
        self.start += self.size
        self._empty()


_LONGS = pa.list_(pa.int64())
_ARROW = pa.schema([
    ("task", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", _LONGS), ("lengths", _LONGS),
    ("block_starts", _LONGS), ("blocks", pa.binary()),
])


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2) -> None:
    """Tokenise ``docs`` and write the ids to ``path`` in rising ``doc_id``.

    ``tokenizer`` is the text of a tokenizer file. Each document's ids are
    followed by ``end_id``, so a null or empty text has that id alone. A null
    ``doc_id`` comes first; repeated rows are written as often as they come;
    other columns are ignored; no rows give a folder without segments. A
    document lies in one segment, whatever its length.

    Tasks get ranges of ids and write their documents one segment after the
    other, so each holds a few megabytes of text and one segment of ids.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], _ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteLevelEncoder.live(spec.value)
        writer = SegmentWriter(TaskContext.get().partitionId())
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                found = encoder.encode(part.column(1))
                for doc_id, ids in zip(part.column(0).to_pylist(), np.split(found.values, np.cumsum(found.lengths)[:-1])):
                    yield from writer.add(doc_id, np.append(ids, end))
        yield from writer.flush()

    rows = docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), docs["text"].alias("text"))
    # Text decides among equal ids, so that a hot id can be spread over tasks.
    ranged = rows.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id")
    ranged.mapInArrow(run, SEGMENT_SCHEMA).write.parquet(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments, with the number of all ids before each as ``start``."""
    rows = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    sizes = rows.groupBy("task").agg(F.sum("n_ids").alias("size"))
    # One row for each writing task.
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("task", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(offsets), "task").withColumn("start", F.col("start") + F.col("offset"))


def read_token_files(spark: SparkSession, path: str, wanted: list[int] | None = None) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``token_ids`` (little-endian
    unsigned 32-bit integers).

    With ``wanted``, a list of document ids, only their segments are read and
    only the blocks they lie in are unpacked.
    """
    segments = _segments(spark, path)
    if wanted is not None:
        segments = segments.where(F.arrays_overlap("doc_ids", F.lit(wanted).cast("array<bigint>")))
    chosen = None if wanted is None else set(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, lengths, block_starts, blocks = (c[row].as_py() for c in batch.columns)
                ends = np.cumsum(lengths)
                ids = unpack_blocks(blocks, block_starts) if chosen is None else None
                out = []
                for doc_id, n, end in zip(doc_ids, lengths, ends.tolist()):
                    if chosen is None:
                        out.append((doc_id, start + end - n, n, ids[end - n : end].tobytes()))
                    elif doc_id in chosen:
                        first = (end - n) // BLOCK
                        near = unpack_blocks(blocks, block_starts, first, -(-end // BLOCK))
                        out.append((doc_id, start + end - n, n, near[end - n - first * BLOCK :][:n].tobytes()))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, k) for c, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "token_ids"])

    columns = segments.select("start", "doc_ids", "lengths", "block_starts", "blocks")
    return columns.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
