"""Encode and decode a corpus with chunks that documents share encoded once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import one_per_process, slices, texts
from quarry.llm.encoding import TextEncoder
from quarry.llm.rolling import SpanHashes, code_points

WINDOW = 16
MEAN_CHUNK = 1024
LEAST_CHUNK = 128


def content_cuts(text: str) -> list[int]:
    """Ends of the chunks of a text, set by the characters before each end.

    A rolling hash of the last ``WINDOW`` characters decides, so equal
    passages are cut alike wherever they stand.
    """
    hashes = SpanHashes(code_points(text)).windows(WINDOW) if len(text) > WINDOW else np.zeros(0, np.uint64)
    cuts, last = [], 0
    for cut in (np.flatnonzero(hashes % np.uint64(MEAN_CHUNK) == 0) + WINDOW).tolist():
        if cut - last >= LEAST_CHUNK:
            cuts.append(cut)
            last = cut
    if last < len(text):
        cuts.append(len(text))
    return cuts


class ChunkEncoder:
    """Encodes texts chunk by chunk and remembers the chunks.

    A cut may fall inside a word. Of each chunk only the part between its
    first and last white space is final; what lies around a join is encoded
    again as one string, reaching over further chunks until white space
    closes it on both sides. The ids then equal those of the whole text.
    """

    HELD_CHARACTERS = 24 << 20

    def __init__(self, spec: str):
        self.encoder = TextEncoder(spec)
        self.pieces: dict[str, bytes] = {}
        self.held = self.encoded = self.reused = 0

    @classmethod
    def live(cls, spec: str) -> ChunkEncoder:
        return one_per_process("chunks", spec, lambda: cls(spec))

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text that can be encoded apart: insides of chunks, and
        what lies around their joins."""
        if not self.encoder.by_word or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return [text]  # white space doesn't end the tokens there
        pieces, join, last = [], "", 0
        for cut in content_cuts(text):
            chunk, last = text[last:cut], cut
            head = "" if chunk[0].isspace() else chunk.split(None, 1)[0]
            tail = "" if chunk[-1].isspace() else chunk.rsplit(None, 1)[-1]
            join += head
            if len(head) < len(chunk):
                pieces += (join, chunk[len(head) : len(chunk) - len(tail)])
                join = tail
        return [*pieces, join]

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.held > self.HELD_CHARACTERS:
            self.pieces.clear()
            self.held = 0
        cut = [self._cut(t) for t in texts]
        new = [p for p in dict.fromkeys(p for pieces in cut for p in pieces) if p not in self.pieces]
        self.pieces.update(zip(new, self.encoder.encode(pa.array(new, pa.string()))))
        self.held += sum(map(len, new))
        self.encoded += len(new)
        self.reused += sum(map(len, cut)) - len(new)
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text decoded from them.

    ``tokenizer`` is the text of a tokenizer file. Returns ``doc_id``,
    ``token_ids`` (little-endian unsigned 32-bit integers) and ``decoded``.

    Documents are dealt out by the least hash of their lines, which copies
    and near copies mostly have in common, so that tasks meet shared chunks
    together and encode them once. Groups of copies too large for one task
    are split. A null text is encoded as empty; repeated rows give repeated
    results; other columns are ignored.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    sketch = F.array_min(F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder.live(spec.value)
        for batch in batches:
            for part in slices(batch):
                ids = encoder.encode(texts(part.column(1)))
                decoded = [encoder.encoder.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "token_ids", "decoded"],
                )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", sketch.alias("sketch"))
    return rows.hint("rebalance", "sketch").select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, token_ids binary, decoded string"
    )
