"""Document fingerprints that tell how much two versions of a text share.

A fingerprint is a small invertible Bloom lookup sketch of a text's paragraph
pieces, of the same size for every text. Two sketches are subtracted cell by
cell, which leaves only what the texts don't share; peeling then recovers the
digests of those pieces. If they are too many for the sketch, larger ones of
the two texts are tried until the difference comes apart.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.common import slices, texts
from quarry.llm.rolling import SpanHashes, code_points, mix

ROWS = 3  # each digest is in one cell of each row
CELLS = 16  # of a row in a fingerprint
GROWTH = 4  # of the rows after a failure
MEAN_WORDS = 5  # of a piece
MOST_WORDS = 20
CHECK = np.uint64((1 << 20) - 1)  # low bits of a digest that prove it whole
_SALTS = [np.uint64(s) for s in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x243F6A8885A308D3)]


def _proved(values: np.ndarray) -> np.ndarray:
    high = values & ~CHECK
    return high | (mix(high) & CHECK)


def piece_digests(text: str) -> np.ndarray:
    """Digests of the pieces of a text's paragraphs.

    A paragraph ends with its line; inside, a piece ends after a word whose
    hash says so, so an edit changes only the pieces it touches. Repeats of a
    piece get digests of their own.
    """
    codes = code_points(text)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    hashes = SpanHashes(codes)
    last = hashes(starts, ends) % np.uint64(MEAN_WORDS) == 0
    lines = np.searchsorted(np.flatnonzero(codes == 10), starts)
    last[:-1] |= lines[1:] != lines[:-1]
    last[-1] = True
    stop = np.flatnonzero(last)
    for at in np.flatnonzero(np.diff(stop, prepend=-1) > MOST_WORDS):  # one word over and over, say
        last[stop[at - 1] + MOST_WORDS if at else MOST_WORDS - 1 : stop[at] : MOST_WORDS] = True
    stop = np.flatnonzero(last)
    first = np.concatenate([[0], stop[:-1] + 1])
    found = np.sort(hashes(starts[first], ends[stop]))
    new = np.concatenate([[True], found[1:] != found[:-1]])
    repeat = np.arange(len(found)) - np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))
    return _proved(mix(found + repeat.astype(np.uint64)))


def _toggle(cells: np.ndarray, sketch: np.ndarray, digests: np.ndarray) -> None:
    """Put digests into their sketches, or take them out again."""
    width = cells.shape[2]
    flat = cells.reshape(-1)
    for row, salt in enumerate(_SALTS):
        places = (mix(digests ^ salt) & np.uint64(width - 1)).astype(np.int64)
        np.bitwise_xor.at(flat, (sketch * ROWS + row) * width + places, digests)


def sketches(digests: list[np.ndarray], width: int = CELLS) -> np.ndarray:
    """One sketch of ``ROWS`` rows of ``width`` cells for each set of digests."""
    cells = np.zeros((len(digests), ROWS, width), np.uint64)
    if digests:
        _toggle(cells, np.repeat(np.arange(len(digests)), [len(d) for d in digests]), np.concatenate(digests))
    return cells


def peel(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Take differences of sketches apart: how many digests each held, and
    whether it came apart."""
    cells = cells.copy()
    flat, size = cells.reshape(-1), ROWS * cells.shape[2]
    found = np.zeros(len(cells), np.int64)
    held = np.flatnonzero(flat)
    for _ in range(200):  # more only if a chance value passes for a digest again and again
        values = flat[held]
        proved = _proved(values) == values
        if not proved.any():
            break
        sketch, alone = held[proved] // size, values[proved]
        order = np.lexsort((alone, sketch))
        sketch, alone = sketch[order], alone[order]
        once = np.concatenate([[True], (sketch[1:] != sketch[:-1]) | (alone[1:] != alone[:-1])])
        found += np.bincount(sketch[once], minlength=len(cells))
        _toggle(cells, sketch[once], alone[once])
        held = held[flat[held] != 0]
    return found, ~cells.any(axis=(1, 2))


def likeness_of(digests: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Share of the pieces of two texts that both have, for each pair of
    positions in ``digests``; 1 if neither has any."""
    differing = np.zeros(len(pairs), np.int64)
    todo, width = np.arange(len(pairs)), CELLS
    while len(todo):
        used, at = np.unique(pairs[todo], return_inverse=True)
        made = sketches([digests[i] for i in used], width)
        left, right = at.reshape(-1, 2).T
        found, whole = peel(made[left] ^ made[right])
        differing[todo[whole]] = found[whole]
        todo, width = todo[~whole], width * GROWTH
    both = np.array([len(d) for d in digests], np.int64)[pairs].sum(axis=1)
    return np.where(both > 0, (both - differing) / np.maximum(both + differing, 1), 1.0)


def _texts_of(columns: list[list[str]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Digests of the different texts, and the position of each row's texts."""
    place: dict[str, int] = {}
    at = np.array([[place.setdefault(t, len(place)) for t in column] for column in columns], np.int64)
    return [piece_digests(t) for t in place], at


def _encoded(digests: list[np.ndarray]) -> list[str]:
    return [
        base64.b64encode(len(d).to_bytes(8, "little") + cells.tobytes()).decode("ascii")
        for d, cells in zip(digests, sketches(digests))
    ]


def fingerprint(text: Column) -> Column:
    """Fingerprint of each whole text, of any length. Equal texts have equal
    fingerprints; null counts as empty."""

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for part in slices(pa.RecordBatch.from_arrays([column], ["text"])):
            digests, (own,) = _texts_of([texts(part.column(0))])
            prints = _encoded(digests)
            out += [prints[i] for i in own]
        return pa.array(out, pa.string())

    return run(text)


def compare_versions(text: Column, *others: Column) -> Column:
    """The fingerprint of each text, those of its other versions, and how alike
    the text is to each, 0 to 1: ``struct<fingerprint, others: array<struct<
    fingerprint, likeness>>>``. Null counts as empty; texts may be of any length.
    """
    kind = pa.struct([("fingerprint", pa.string()), ("others", pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])))])

    @F.arrow_udf("struct<fingerprint: string, others: array<struct<fingerprint: string, likeness: double>>>")
    def run(*columns: pa.Array) -> pa.Array:
        out: list[dict] = []
        names = ["text", *map(str, range(1, len(columns)))]
        for part in slices(pa.RecordBatch.from_arrays(list(columns), names), limit=2 << 20):
            digests, at = _texts_of([texts(c) for c in part.columns])
            prints = _encoded(digests)
            alike = [likeness_of(digests, np.stack([at[0], other], axis=1)).tolist() for other in at[1:]]
            for i, own in enumerate(at[0]):
                versions = [{"fingerprint": prints[other[i]], "likeness": near[i]} for other, near in zip(at[1:], alike)]
                out.append({"fingerprint": prints[own], "others": versions})
        return pa.array(out, kind)

    return run(text, *others)
