"""Identify the language of a text from its words, backing off to n-grams.

A known word scores by its log frequency in each language. A word that no
language knows falls back to its character n-grams: the longest known ones at
each place, down to single letters.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import one_per_process, slices
from quarry.llm.rolling import SpanHashes, code_points

LONGEST = 4
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_…«»“”„‘’0123456789"
UNDETERMINED = "und"
FIELDS = ["lang", "score", "known"]


@dataclass
class LanguageModel:
    """``words`` and ``grams``, with a row of ``word_rates`` or ``gram_rates``
    each: log frequencies in each of ``languages``."""

    languages: list[str] = field(default_factory=list)
    words: list[str] = field(default_factory=list)
    word_rates: np.ndarray | None = None
    grams: list[str] = field(default_factory=list)
    gram_rates: np.ndarray | None = None
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


class Evidence:
    """Evidence that texts give for each language."""

    def __init__(self, model: LanguageModel):
        self.languages = model.languages
        if not self.languages:
            return
        self.words, self.word_rates = pa.array(model.words, pa.string()), model.word_rates
        sizes = np.array([len(g) for g in model.grams], np.int64)
        by_size = [np.flatnonzero(sizes == n) for n in range(1, LONGEST + 1)]
        self.keys = [None] + [
            SpanHashes(code_points("".join([model.grams[i] for i in at]))).windows(n)[::n] if len(at) else None
            for n, at in enumerate(by_size, 1)
        ]
        self.first = np.cumsum([0, 0, *map(len, by_size)])
        nothing = np.zeros((1, len(self.languages)), np.float32)
        order = np.concatenate(by_size)
        self.gram_rates = np.concatenate([nothing, model.gram_rates[order]])
        letters = pc.match_substring_regex(pa.array(model.grams, pa.string()), r"\p{L}").to_numpy(zero_copy_only=False)
        self.gram_letters = np.concatenate([[False], letters[order]])

    def _unseen(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Evidence of words that no language knows: the mean over the longest
        known n-gram at each place, since overlapping ones aren't independent.
        Also whether any of those has a letter."""
        hashes = SpanHashes(code_points("".join([f" {w} " for w in words])))
        sizes = np.array([len(w) + 2 for w in words])
        word = np.repeat(np.arange(len(words)), sizes)
        left = np.cumsum(sizes)[word] - np.arange(len(word))  # characters up to the end of the word
        found = np.zeros(len(word), np.int64)  # row 0: no known n-gram
        for size in range(LONGEST, 0, -1):
            at = np.flatnonzero((found == 0) & (left >= size))
            if self.keys[size] is not None and len(at):
                key = pc.index_in(pa.array(hashes.windows(size)[at]), value_set=pa.array(self.keys[size]))
                found[at] = pc.fill_null(key, -1 - self.first[size]).to_numpy() + self.first[size] + 1
        counts = np.maximum(np.bincount(word, found > 0, len(words)), 1)
        rates = np.stack([np.bincount(word, rates[found], len(words)) / counts for rates in self.gram_rates.T], axis=1)
        return rates, np.bincount(word, self.gram_letters[found], len(words)) > 0

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Evidence of single words, whether they have letters, and whether
        the model knows them or a part of them."""
        clean = pc.utf8_trim(pc.utf8_lower(words), EDGES).dictionary_encode()
        different = clean.dictionary
        letters = pc.match_substring_regex(different, r"\p{L}").to_numpy(zero_copy_only=False)
        known = pc.fill_null(pc.index_in(different, value_set=self.words), -1).to_numpy()
        rates = np.zeros((len(different), len(self.languages)))
        rates[known >= 0] = self.word_rates[known[known >= 0]]
        unseen = letters & (known < 0)
        familiar = letters & (known >= 0)
        if unseen.any():
            rates[unseen], familiar[unseen] = self._unseen(different.filter(pa.array(unseen)).to_pylist())
        rates[~letters] = 0
        each = clean.indices.to_numpy()
        return rates[each], letters[each], familiar[each]

    def predict(self, texts: pa.Array) -> pa.Array:
        if not self.languages:
            none = [pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array(np.zeros(len(texts))), pa.array(np.zeros(len(texts), bool))]
            return pa.StructArray.from_arrays(none, FIELDS)
        split = pc.utf8_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        rates, letters, familiar = self._of_words(words.dictionary)
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        word = words.indices.to_numpy()
        n = np.bincount(text, letters[word], len(texts))
        total = np.stack([np.bincount(text, r[word], len(texts)) for r in rates.T], axis=1)
        # Words of one text aren't independent: as evidence, many count as few.
        total /= np.maximum(1.0, n / 12)[:, None]
        chance = np.exp(total - total.max(1, keepdims=True))
        best, score = chance.argmax(1), chance.max(1) / chance.sum(1)
        names = pa.array([*self.languages, UNDETERMINED], pa.string())
        lang = names.take(pa.array(np.where(n > 0, best, len(self.languages))))
        known = np.bincount(text, familiar[word], len(texts)) > 0
        return pa.StructArray.from_arrays([lang, pa.array(np.where(n > 0, score, 0.0)), pa.array(known)], FIELDS)


def language(text: Column, model: LanguageModel) -> Column:
    """Per text: ``lang`` (a learned language; ``und`` for null and for texts
    without letters), ``score``, its share of the evidence, and ``known``:
    false if the model knows no word of the text and no part of one, as in a
    script it never learned. Languages that tie go to the first in
    alphabetical order."""

    @F.arrow_udf("struct<lang:string,score:double,known:boolean>")
    def identify(column: pa.Array) -> pa.Array:
        evidence = one_per_process("language", model.key, lambda: Evidence(model))
        parts = slices(pa.RecordBatch.from_arrays([column], ["text"]), limit=4 << 20)
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("known", pa.bool_())])
        return pa.concat_arrays([pa.array([], kind), *[evidence.predict(p.column(0)) for p in parts]])

    return identify(text)


def fit_language(labelled: DataFrame, per_language: int = 1_000, least_count: int = 3) -> LanguageModel:
    """Learn from rows of ``text, lang``.

    About ``per_language`` texts of each language are used, chosen by a hash
    of the text, which bounds the model and what reaches the driver; their
    words and n-grams count from ``least_count`` occurrences. Rows with a null
    text or language are left out; no rows give a model that answers ``und``.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel()
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) / (1 << 30)
    words = (
        rows.where(draw < share)
        .select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
        .select("lang", F.btrim("word", F.lit(EDGES)).alias("word"))
        .where(F.col("word").rlike(r"\p{L}"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .persist()
    )
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1))), lambda i, size=size: F.substring(padded, i, F.lit(size)))
        for size in range(1, LONGEST + 1)
    ]))
    try:
        by_gram = words.select("lang", "n", F.explode(grams).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        model = LanguageModel(
            languages,
            *_log_rates(words.withColumnRenamed("word", "term"), languages, least_count),
            *_log_rates(by_gram.withColumnRenamed("gram", "term"), languages, least_count),
        )
    finally:
        words.unpersist()
    return model


def _log_rates(counts: DataFrame, languages: list[str], least: int) -> tuple[list[str], np.ndarray]:
    """Log frequency of each term in each language, smoothed."""
    column = {k: i for i, k in enumerate(languages)}
    totals = np.zeros(len(languages))
    for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect():
        totals[column[r["lang"]]] = r["n"]
    kept = (
        counts.groupBy("term")
        .agg(F.sum("n").alias("all"), F.collect_list(F.struct("lang", "n")).alias("by"))
        .where(F.col("all") >= least)
    )
    rows = kept.collect()
    n = np.full((len(rows), len(languages)), 0.5)
    for i, r in enumerate(rows):
        for x in r["by"]:
            n[i, column[x["lang"]]] += x["n"]
    return [r["term"] for r in rows], np.log(n / (totals + 1.0)).astype(np.float32)
