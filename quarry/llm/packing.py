"""Pack tokenised documents into fixed-length training sequences, in order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quarry.llm.common import slices
from quarry.llm.encoding import TextEncoder

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
# Longest run of tokens without a place to cut; longer sentences get some.
STEP = 256
# Tokens whose cuts are chosen together.
SEGMENT = 1 << 20


def cut_places(tokens: np.ndarray, ends: np.ndarray, stops: np.ndarray, sentence_cost: float, word_cost: float):
    """Positions where a sequence may end, and the cost of ending there.

    Document ends cost nothing, sentence ends a little, and places inside
    sentences of over ``STEP`` tokens more.
    """
    kind = np.zeros(len(tokens) + 1, np.int8)  # 1: inside a sentence, 2: its end, 3: a document's end
    for stop in stops:
        kind[1:][tokens == stop] = 2
    kind[ends] = 3
    kind[0] = 3
    places = np.flatnonzero(kind)
    for i in np.flatnonzero(np.diff(places, append=len(tokens)) > STEP):
        end = places[i + 1] if i + 1 < len(places) else len(tokens)
        kind[places[i] + STEP : end : STEP] = 1
    every = np.flatnonzero(kind)
    cost = np.array([0.0, word_cost, sentence_cost, 0.0])[kind[every]]
    return every, cost


def choose_cuts(places: list[int], costs: list[float], length: int) -> list[int]:
    """Ends of the sequences with the least padding plus cutting cost.

    The best cost up to place j is cost(j) + length - place(j) + the least
    best(i) + place(i) over the places i within ``length`` before j. A queue
    whose values rise gives that least value, so each place enters and
    leaves it once.
    """
    best, back = [0.0], [0]
    queue = deque([(places[0], 0)])  # (best(i) + place(i), i), rising
    for j in range(1, len(places)):
        here = places[j]
        while places[queue[0][1]] < here - length:
            queue.popleft()
        value, i = queue[0]
        total = value + length - here + costs[j]
        best.append(total)
        back.append(i)
        value = total + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(places) - 1
    while j > 0:
        cuts.append(places[j])
        j = back[j]
    return cuts[::-1]


def closing_cuts(size: int, length: int, word_cost: float) -> list[int]:
    """Ends within the last sequence of a task: whole, or cut into powers of
    two that need no padding, whichever costs less."""
    parts = [1 << b for b in range(size.bit_length() - 1, -1, -1) if size >> b & 1]
    if length - size <= (len(parts) - 1) * word_cost:
        return [size]
    return np.cumsum(parts).tolist()


class Packer:
    """Packs one stream of documents; holds about a segment of tokens."""

    def __init__(self, length: int, stops: np.ndarray, sentence_cost: float, word_cost: float, first_id: int):
        self.length, self.stops, self.sentence_cost, self.word_cost = length, stops, sentence_cost, word_cost
        self.sequence = first_id
        self.held: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, tokens of the document, ids
        self.size = 0

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total = len(ids) // 4
        for start in range(0, total, SEGMENT):  # a huge document is taken in parts
            part = ids[4 * start : 4 * (start + SEGMENT)]
            self.held.append((doc_id, start, total, part))
            self.size += len(part) // 4
            if self.size >= SEGMENT:
                yield from self.flush(last=False)

    def flush(self, last: bool) -> Iterator[tuple]:
        if not self.held:
            return
        data = b"".join(ids for *_, ids in self.held)
        bounds = np.cumsum([len(ids) // 4 for *_, ids in self.held])
        whole = np.array([start + len(ids) // 4 == total for _, start, total, ids in self.held])
        places, costs = cut_places(
            np.frombuffer(data, "<u4"), bounds[whole], self.stops, self.sentence_cost, self.word_cost
        )
        if places[-1] != self.size:
            places, costs = np.append(places, self.size), np.append(costs, self.word_cost)
        cuts = choose_cuts(places.tolist(), costs.tolist(), self.length)
        if last:
            begin = cuts[-2] if len(cuts) > 1 else 0
            cuts[-1:] = [begin + c for c in closing_cuts(self.size - begin, self.length, self.word_cost)]
        else:
            cuts.pop()  # the last sequence goes on with the next documents
        begin, k, used = 0, 0, 0  # used: tokens of held[k] already placed
        for end in cuts:
            offset = 0
            while begin + offset < end:
                doc_id, start, total, ids = self.held[k]
                n = min(len(ids) // 4 - used, end - begin - offset)
                yield doc_id, start + used, n, ids[4 * used : 4 * (used + n)], total, self.sequence, offset
                offset += n
                used += n
                if used == len(ids) // 4:
                    k, used = k + 1, 0
            self.sequence += 1
            begin = end
        rest = self.held[k:]
        if used:
            doc_id, start, total, ids = rest[0]
            rest[0] = (doc_id, start + used, total, ids[4 * used :])
        self.held, self.size = rest, self.size - begin


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    length: int = 4096,
    end_id: int = 2,
    sentence_cost: float = 4.0,
    word_cost: float = 32.0,
) -> DataFrame:
    """Tokenise ``docs`` and lay the tokens into sequences of up to ``length``.

    ``tokenizer`` is the text of a tokenizer file. Each document's ids are
    followed by ``end_id``. One row per piece of a document: ``doc_id``,
    ``start`` (its document's ids before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` there. Sequences hold documents in the order of the input
    and are to be padded to ``length``, but for the last few of a task, whose
    lengths may be powers of two instead.

    Every task packs the rows it reads, so nothing is shuffled and no task
    holds more than a segment of tokens and one document. A null or empty
    text gives the end id alone; repeated rows are packed as often as they
    come; other columns are ignored; no rows give no sequences.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.live(spec.value)
        stops = np.frombuffer(b"".join(encoder.encode(pa.array([".", "!", "?", "。"]))), "<u4")
        packer = Packer(length, stops, sentence_cost, word_cost, TaskContext.get().partitionId() << 40)
        names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [pa.binary() if n == "token_ids" else pa.int64() for n in names]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    if rows := list(packer.add(doc_id, ids + end)):
                        yield table(rows)
        if rows := list(packer.flush(last=True)):
            yield table(rows)

    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text").mapInArrow(run, SCHEMA)
