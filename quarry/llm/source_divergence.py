"""How far the word use of each source departs from its language's other sources.

Terms are counted once for all documents. Where a rate of a term is needed, it
depends on two counts alone, that of the source and that of the language, so it
is worked out once for each pair of counts, and terms come in at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import slices
from quarry.operators.relational import own_exchange
from quarry.session import materialize

SMOOTHING = 5
SCALE = 1_000_000_000
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # lowers A to Z only
_IN_TERM = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])


def terms_of(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The terms of some UTF-8 texts one after the other, and the text each is in.

    A term is a longest run of ASCII letters and characters beyond ASCII; of
    these only A to Z are lowered.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    inside = _IN_TERM[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    first = ends[:-1][ends[:-1] < len(data)]
    begins[first] = inside[first]  # a term doesn't reach into the next text
    starts = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(inside)[starts] - 1, np.count_nonzero(inside)).astype(np.int32)
    values = pa.py_buffer(_LOWER[data[inside]])
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), values), np.searchsorted(ends, starts, "right")


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, for a few
    megabytes of text at a time."""
    for batch in batches:
        for part in slices(batch, limit=8 << 20):
            found, text = terms_of(part.column("text").cast(pa.binary()).to_pylist())
            found = found.dictionary_encode()
            n = max(1, len(found.dictionary))
            in_text, times = np.unique(text * n + found.indices.to_numpy(), return_counts=True)
            sources = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
            numbers = {g: i for i, g in enumerate(dict.fromkeys(sources))}
            source = np.array([numbers[g] for g in sources], np.int64)
            keys, at = np.unique(source[in_text // n] * n + in_text % n, return_inverse=True)
            columns = [pa.array(c, pa.string()).take(pa.array(keys // n)) for c in zip(*numbers)]
            columns += [found.dictionary.take(pa.array(keys % n))]
            columns += [pa.array(np.bincount(at, w, len(keys)).astype(np.int64)) for w in (times, None)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """The terms that ``least_docs`` documents of a language hold: ``lang``,
    ``term``, occurrences ``lang_n`` and, as ``counts``, those by source."""
    counts = docs.mapInArrow(_partial_counts, "lang string, source string, term string, n bigint, docs bigint")
    # All that follows works on the rows of one term, so they move once.
    counts = counts.repartition("lang", "term").groupBy("lang", "term", "source")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")  # a row for each source at most
    counts = counts.select("*", F.sum("docs").over(of_term).alias("lang_docs"), F.sum("n").over(of_term).alias("lang_n"))
    kept = counts.where(F.col("lang_docs") >= least_docs).groupBy("lang", "term")
    return kept.agg(F.first("lang_n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("counts"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a count in a total over some number of terms, in
    billionths from 1 up, exact for any 64-bit count."""
    top = F.lit(SCALE).cast("decimal(10,0)") * (count + SMOOTHING).cast("decimal(20,0)")
    below = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return F.lit(1).cast("bigint") + F.call_function("div", top, below)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the differences between all sources, over the terms of a task.

    Works on a table of terms by sources; what it keeps is one number for each
    two sources of a language, as the result has.
    """
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch.filter(pc.equal(langs.indices, code))
            width = len(rows.column("absent")[0])
            step = max(1, (1 << 20) // width)
            for start in range(0, len(rows), step):
                part = rows.slice(start, step)
                shares = part.column("absent").flatten().to_numpy().reshape(-1, width).copy()
                slots = part.column("slots")
                at = np.repeat(np.arange(len(part)), pc.list_value_length(slots).to_numpy())
                shares[at, slots.flatten().to_numpy()] = part.column("shares").flatten().to_numpy()
                total = sums.setdefault(lang, np.zeros((width, width), np.int64))
                for i in range(width):
                    total[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
    for lang, total in sums.items():
        for i, row in enumerate(total):
            n = len(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * n), pa.array([i] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(row)],
                ["lang", "slot", "other", "value"],
            )


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    rank = F.row_number().over(order)
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the term shares of each source with its language and its other sources.

    Reads ``text``, ``lang`` and ``source``, null as the empty string; other
    columns are ignored, repeated rows count as often as they come. A language
    keeps the terms that at least ``least_docs`` of its documents hold.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language with the summed
    difference of all kept terms' shares; part ``term`` the ``top`` terms that
    the source uses more than its language does. Equal values are ranked by
    ``item``, byte by byte. No documents give no rows, and a language without
    kept terms only pairs of value 0.
    """
    docs = docs.select(*[F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = materialize(count_terms(docs, least_docs))
    counts = terms.select("lang", "term", "lang_n", F.inline("counts"))
    totals = terms.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    slot = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = materialize(
        docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(totals, "lang", "left")
        .select("lang", "source", slot.alias("slot"), F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "terms")
    )
    leading = _ranked(_leading_terms(counts, groups, top), "term").where(F.col("rank") <= top)
    return _ranked(_pairs(terms, groups), "pair").unionByName(leading)


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Each two sources of a language with their summed difference."""
    absent = share(F.lit(0), F.col("total"), F.col("terms"))
    sources = groups.where("terms is not null").groupBy("lang").agg(
        F.first("terms").alias("terms"),
        # In the order of their slots.
        F.array_sort(F.collect_list(F.struct("slot", "source", "total", absent.alias("absent")))).alias("sources"),
    )
    sources = sources.withColumn("by_name", F.map_from_arrays("sources.source", "sources"))

    def slot(count: Column) -> Column:
        return F.col("by_name")[count["source"]]["slot"]

    def present(count: Column) -> Column:
        return share(count["n"], F.col("by_name")[count["source"]]["total"], F.col("terms"))

    rows = terms.join(own_exchange(sources, "lang"), "lang").select(
        "lang",
        F.transform("counts", slot).alias("slots"),
        F.transform("counts", present).alias("shares"),
        F.col("sources.absent").alias("absent"),
    )
    sums = rows.mapInArrow(_pair_sums, "lang string, slot int, other int, value bigint")
    sums = sums.groupBy("lang", "slot", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"), F.col("slot").alias("other"))
    pairs = groups.join(others, "lang").where("slot <> other").join(sums, ["lang", "slot", "other"], "left")
    return pairs.select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))


def _leading_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms a source uses more than its language, down to the value that
    completes the first ``top``, ties included."""
    cell = ["lang", "source", "n", "lang_n"]
    above = share(F.col("n"), F.col("total"), F.col("terms")) - share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = (
        counts.groupBy(*cell).agg(F.count("*").alias("held"))
        .join(groups, ["lang", "source"]).select(*cell, "held", above.alias("value")).where("value > 0")
    )
    cells = materialize(cells)
    # Every value has a term at least, so the first values are enough.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held"))
    falling = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    first = values.withColumn("place", F.row_number().over(falling)).where(F.col("place") <= top)
    before = F.sum("held").over(falling.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("held")
    leading = first.withColumn("before", before).where(F.col("before") < top).select("lang", "source", "value")
    chosen = cells.join(own_exchange(leading, "lang", "source"), ["lang", "source", "value"])
    rows = counts.join(own_exchange(chosen.select(*cell, "value"), *cell), cell)
    return rows.select("lang", "source", F.col("term").alias("item"), "value")
