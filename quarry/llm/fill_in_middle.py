"""Rearrange documents so that a model learns to fill in their middle.

Cuts fall between tokens: a run of white space and the word behind it, or the
white space a text ends in. To find them, texts are cut into chunks by their
content, and the words of each different chunk are counted once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.llm.common import WordMemo, one_per_process, slices

WINDOW = 16
MEAN_CHUNK_BITS = 10
LONGEST_CHUNK = 8192
_FACTOR = 0x9E3779B1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that begin no character


def _matches(data: np.ndarray) -> np.ndarray:
    """Positions behind the windows whose rolling hash says to cut there."""
    found = []
    for start in range(0, len(data) - WINDOW + 1, 1 << 20):  # bounded memory for huge texts
        h = data[start : start + (1 << 20) + WINDOW - 1].astype(np.uint32) + np.uint32(1)
        width = 1
        while width < WINDOW:  # a window's hash from those of its halves
            h = h[:-width] * np.uint32(pow(_FACTOR, width, 1 << 32)) + h[width:]
            width *= 2
        found.append(np.flatnonzero(h >> np.uint32(32 - MEAN_CHUNK_BITS) == 0) + start + WINDOW)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def chunk_bounds(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Ends of the chunks of several texts that lie one behind the other.

    The last ``WINDOW`` bytes decide on a cut, so passages that texts share
    are cut alike. Windows don't reach over the start of a text, and chunks
    of over ``LONGEST_CHUNK`` bytes are cut further.
    """
    starts = np.concatenate([[0], ends[:-1]])
    cuts = _matches(data)
    cuts = cuts[cuts - starts[np.searchsorted(ends, cuts)] >= WINDOW]
    bounds = np.unique(np.concatenate([[0], cuts, ends]))
    wide = np.flatnonzero(np.diff(bounds) > LONGEST_CHUNK)
    more = [np.arange(bounds[i] + LONGEST_CHUNK, bounds[i + 1], LONGEST_CHUNK) for i in wide]
    return np.sort(np.concatenate([bounds, *more]))[1:]


@dataclass(slots=True)
class Chunk:
    """What is needed of a chunk to count words across its bounds."""

    words: int
    opens: bool  # begins inside a word
    closes: bool  # ends inside a word
    chars: int

    @classmethod
    def of(cls, data: bytes) -> Chunk:
        return cls(len(data.split()), data[0] not in _SPACE, data[-1] not in _SPACE, n_chars(data))


def n_chars(data: bytes) -> int:
    """Characters that begin in a piece of UTF-8 text."""
    return len(data) if data.isascii() else len(data.translate(None, _CONTINUATION))


class TokenCutter:
    """Counts the tokens of texts and finds the places between them."""

    def __init__(self):
        self.chunks = WordMemo(Chunk.of, limit=16_000)

    @classmethod
    def live(cls) -> TokenCutter:
        return one_per_process("token cutter", None, cls)

    def texts(self, column: pa.Array) -> Iterator[tuple[list[bytes], list[Chunk]]]:
        """The chunks of each text, and their counts."""
        self.chunks.make_room()
        blobs = column.fill_null("").cast(pa.binary()).to_pylist()
        data = b"".join(blobs)
        ends = np.cumsum([len(b) for b in blobs], dtype=np.int64)
        bounds = chunk_bounds(np.frombuffer(data, np.uint8), ends)
        last = np.searchsorted(bounds, ends, "right").tolist()
        bounds = bounds.tolist()
        start = first = 0
        for stop in last:
            pieces = []
            for end in bounds[first:stop]:
                pieces.append(data[start:end])
                start = end
            first = max(first, stop)
            yield pieces, [self.chunks[p] for p in pieces]

    def cut(self, column: pa.Array, draws: list[list[int]]) -> Iterator[tuple[int, list[int]]]:
        """Number of tokens n of each text, and the character positions behind
        the first ``draw % (n + 1)`` tokens for each of its draws, rising."""
        for (pieces, chunks), drawn in zip(self.texts(column), draws):
            words = sum(c.words for c in chunks) - sum(a.closes and b.opens for a, b in zip(chunks, chunks[1:]))
            n = words + (bool(chunks) and not chunks[-1].closes)
            wanted = sorted(d % (n + 1) for d in drawn)
            yield n, [self._position(pieces, chunks, w) for w in wanted]

    @staticmethod
    def _position(pieces: list[bytes], chunks: list[Chunk], token: int) -> int:
        """Characters up to the end of a token, counted from 1."""
        if token == 0:
            return 0
        chars = ended = 0
        inside = False  # a word reaches up to the start of the chunk
        for piece, chunk in zip(pieces, chunks):
            if inside and not chunk.opens:
                ended += 1
                if ended == token:
                    return chars
            if ended + chunk.words - chunk.closes >= token:
                word = next(islice(_WORD.finditer(piece), token - ended - 1, None))
                return chars + n_chars(piece[: word.end()])
            ended += chunk.words - chunk.closes
            chars += chunk.chars
            inside = chunk.closes
        return chars


def token_cuts(text: Column, *draws: Column) -> Column:
    """Number of tokens ``n`` of each whole text and, as ``cuts``, the rising
    character positions behind ``draw % (n + 1)`` tokens for each draw.

    A null text counts as empty: no tokens, all cuts at 0. Texts may be of any
    length; beside the text itself about a megabyte of it is worked on at once.
    """

    @F.arrow_udf("n bigint, cuts array<bigint>")
    def run(column: pa.Array, *numbers: pa.Array) -> pa.Array:
        cutter = TokenCutter.live()
        counts, cuts = [], []
        names = ["text", *map(str, range(len(numbers)))]
        for part in slices(pa.RecordBatch.from_arrays([column, *numbers], names), limit=4 << 20):
            drawn = list(zip(*(c.to_pylist() for c in part.columns[1:]))) or [()] * len(part)
            for n, places in cutter.cut(part.column(0), drawn):
                counts.append(n)
                cuts.append(places)
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(cuts, pa.list_(pa.int64()))], ["n", "cuts"]
        )

    return run(text, *draws)


@dataclass(frozen=True)
class Markers:
    """What stands before each part of a rearranged text."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    @property
    def pattern(self) -> str:
        return "|".join(map(re.escape, (self.prefix, self.suffix, self.middle)))


def fill_in_middle(
    text: Column,
    key: Column,
    seed: int = 42,
    rate: int = 50,
    suffix_first: int = 80,
    markers: Markers = Markers(),
) -> Column:
    """Cut each whole text into prefix, middle and suffix and put the middle last.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    them with the suffix before the prefix (form ``spm``, else ``psm``). The
    draws depend on the seed and the key alone, so a text gets the same cuts
    in every run and on every cluster. Empty texts, and those that hold a
    marker themselves, stay as they are (``plain``); a null text counts as
    empty and a null key as the empty string.

    Returns a struct: ``n`` (tokens), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    found = token_cuts(text, draws[0], draws[1])
    first, second = found["cuts"][0], found["cuts"][1]
    marked = [F.contains(text, F.lit(m)) for m in (markers.prefix, markers.suffix, markers.middle)]
    form = (
        F.when((text == "") | marked[0] | marked[1] | marked[2] | (draws[2] % 100 >= rate), "plain")
        .when(draws[3] % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    prefix = F.concat(F.lit(markers.prefix), F.substring(text, F.lit(1), first.cast("int")))
    middle = F.concat(F.lit(markers.middle), F.substring(text, (first + 1).cast("int"), (second - first).cast("int")))
    suffix = F.concat(F.lit(markers.suffix), F.substring(text, (second + 1).cast("int"), F.length(text)))
    return F.struct(
        found["n"].alias("n"),
        form.alias("form"),
        F.when(form != "plain", first).alias("prefix_chars"),
        F.when(form != "plain", second - first).alias("middle_chars"),
        F.when(form == "plain", text)
        .when(form == "psm", F.concat(prefix, suffix, middle))
        .otherwise(F.concat(suffix, prefix, middle))
        .alias("output"),
    )


def restore(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` made an output from."""
    parts = F.split(output, markers.pattern, 4)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
