"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import texts
from quarry.llm.components import connected_components
from quarry.operators.relational import own_exchange
from quarry.session import materialize

BITS = 64
BLOCKS = 8
SEED = 42


def fingerprint_of(text: str, shingle: int) -> int:
    """64-bit SimHash of the word shingles of one text, as a signed integer.

    Letters A-Z are lower-cased and words split at ASCII white space. A bit is
    set if over half of the shingle hashes set it. A text of fewer words than
    ``shingle`` counts as one shingle; without words the fingerprint is zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) > shingle else [words]
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(r), SEED) for r in runs], "<u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each whole text; null counts as empty."""

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t, shingle) for t in texts(column)], pa.int64())

    return simhash(text)


def _masks(distance: int) -> list[int]:
    """Bits that a pair within ``distance`` may share: all blocks but that many."""
    width = BITS // BLOCKS
    blocks = [((1 << width) - 1) << (width * i) for i in range(BLOCKS)]
    masks = [sum(kept) for kept in combinations(blocks, BLOCKS - distance)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Verified links that connect what is connected within one block; at most
    one link for each fingerprint."""
    rest, links = np.arange(len(prints)), []
    while len(rest):
        front, rest = [int(rest[0])], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = np.bitwise_count(prints[rest] ^ prints[at]) <= distance
            found = rest[near].tolist()
            links += [(at, other) for other in found]
            front += found
            rest = rest[~near]
    return links


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Fingerprints that differ in at most ``distance`` (up to 4) of 64 bits are
    linked; ``component_id`` is the least id reachable over links.

    Documents with one fingerprint are compared as one. Fingerprints are cut
    into eight blocks: a close pair differs in at most ``distance`` of them,
    so it shares all others, and fingerprints are joined on each choice of
    those. With two bits a group is alike in 48 bits, which bounds it by 2**16
    fingerprints however many documents there are; every candidate is verified
    and links are reported as a spanning forest, never as all pairs.

    A null text counts as empty; texts without words share fingerprint zero
    and are linked. Repeated ids are rows of their own; a null id is never the
    least. Other columns are ignored.
    """
    prints = materialize(
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), fingerprint(F.col("text"), shingle).alias("fingerprint"))
    )
    classes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    blocks = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
        for i, m in enumerate(_masks(distance))
    ])
    groups = (
        classes.where("first is not null")
        .select("fingerprint", "first", F.explode(blocks).alias("block"))
        .groupBy("block.choice", "block.bits")
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list("first").alias("firsts"))
        .where(F.size("prints") > 1)
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for prints, firsts in zip(batch.column(0), batch.column(1)):
                ids = firsts.values.to_numpy()
                for x, y in spanning_links(prints.values.to_numpy(), distance):
                    a.append(ids[x])
                    b.append(ids[y])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    found = connected_components(groups.select("prints", "firsts").mapInArrow(verify, "a bigint, b bigint"))
    named = classes.join(found.withColumnRenamed("node", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(own_exchange(named, "fingerprint"), "fingerprint").select("doc_id", "fingerprint", "component_id")
