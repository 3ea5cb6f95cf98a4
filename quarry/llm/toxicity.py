"""Find toxic passages and score documents by how unlikely they are by chance.

Terms carry log-odds between toxic and clean documents. A linear scan finds
every maximal-scoring segment of a text, and extreme-value statistics turn the
segment scores into one score for the document.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import WordMemo, one_per_process, slices, texts

# Lengths of the word beginnings that stand in for words never seen.
PREFIXES = (6, 5, 4)
EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_…«»“”„‘’"
# Documents count as toxic from this score.
TOXIC_FROM = 0.3
SEGMENTS = "array<struct<start:int,end:int,score:double>>"


@dataclass
class ToxicityModel:
    """Scores of terms, and the calibration of segment scores.

    ``terms``: log-odds of the terms that mark toxic documents; a beginning
    of a word ends with ``*``. ``drift``: loss per other word of a segment.
    ``rate``: chance segments per word at score zero. ``slope`` and ``base``:
    logistic map from a document's total surprise to its score.
    """

    terms: dict[str, float] = field(default_factory=dict)
    drift: float = 0.05
    rate: float = 1e-3
    slope: float = 1.0
    base: float = -3.0
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word(self, word: str) -> float:
        word = word.strip(EDGES).lower()
        if word in self.terms:
            return self.terms[word]
        for n in PREFIXES:
            if len(word) > n and (found := self.terms.get(word[:n] + "*")) is not None:
                return found
        return 0.0

    def surprise(self, words: int, scores: list[float]) -> float:
        """Sum over segments of the log of how rare such a score is by chance
        in a text of that many words."""
        floor = math.log(max(self.rate * words, 1e-9))
        return sum(max(0.0, s - max(floor, 0.0)) for s in scores)

    def score(self, words: int, scores: list[float]) -> float:
        z = self.slope * math.log1p(self.surprise(words, scores)) + self.base
        return 1.0 / (1.0 + math.exp(-z))


def maximal_segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments, as (first word, end, score), in one pass.

    ``hits`` are the positions of words with positive scores; every other
    word costs ``drift``. A new segment is joined with the last one that
    starts lower for as long as that one also ends lower. Each segment keeps
    a link to the last one that starts lower, so that the work is linear.
    """
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, link
    total, last = 0.0, 0
    for position, score in hits:
        before = total - drift * (position - last)
        total, last = before + score, position + 1
        start = position
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][0] >= before:
                k = found[k][4]
            if k < 0 or found[k][1] >= total:
                found.append((before, total, start, position + 1, k))
                break
            before, start = found[k][0], found[k][2]
            del found[k:]
    return [(start, end, after - before) for before, after, start, end, _ in found]


def passages(text: Column, model: ToxicityModel) -> Column:
    """Per text: ``score`` (0 to 1, higher: toxic likelier), ``words`` and
    ``segments``, the passages found, by word position.

    Null and empty texts have no passages and the score of a text without any.
    """
    kind = pa.struct([
        ("score", pa.float64()),
        ("words", pa.int64()),
        ("segments", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
    ])

    @F.arrow_udf(f"struct<score:double,words:bigint,segments:{SEGMENTS}>")
    def scan(column: pa.Array) -> pa.Array:
        weights = one_per_process("toxicity", model.key, lambda: WordMemo(model.word))
        rows = []
        for content in (t for part in slices(pa.RecordBatch.from_arrays([column], ["text"])) for t in texts(part.column(0))):
            weights.make_room()
            values = [weights[w] for w in content.split()]
            hits = [(i, v) for i, v in enumerate(values) if v > 0]
            found = maximal_segments(hits, model.drift) if hits else []
            rows.append({
                "score": model.score(len(values), [s for *_, s in found]),
                "words": len(values),
                "segments": [{"start": a, "end": b, "score": s} for a, b, s in found],
            })
        return pa.array(rows, kind)

    return scan(text)


def _term_counts(sample: DataFrame) -> DataFrame:
    """Toxic and clean documents of the sample that hold each term."""
    word = F.lower(F.btrim("word", F.lit(EDGES)))
    words = sample.select("toxic", F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"))
    words = words.select("toxic", word.alias("word")).where("word <> ''")
    terms = F.array(F.col("word"), *[
        F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in PREFIXES
    ])
    return (
        words.select("toxic", F.explode(terms).alias("term"))
        .where("term is not null")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 12_000, prior: float = 20.0, least_z: float = 3.5):
    """Learn a :class:`ToxicityModel` from ``docs`` (``doc_id, text``) and their
    ``labels`` (``doc_id, toxic``).

    At most ``max_documents`` labels are used, those with the least hashes of
    their ids; they are sent to all tasks, so no text is shuffled but theirs.
    Of near copies (texts that agree in their two least line hashes) one
    counts, so that the words of a copied text don't count many times. Term
    counts get a Dirichlet prior of ``prior`` documents spread as in the whole
    sample, which draws rare terms to log-odds of zero; terms whose log-odds
    lie over ``least_z`` standard deviations above zero count. Rows with a null
    id, text or label are left out, and a document with several labels is toxic
    if one says so; without toxic or without clean rows the model finds nothing.
    """
    lines = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    sketch = F.xxhash64(F.slice(F.array_sort(F.array_distinct(lines)), 1, 2))
    sample = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy(F.col("doc_id").cast("bigint").alias("label_doc"))
        .agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("label_doc"), "label_doc")
        .limit(max_documents)
    )
    docs = docs.select("doc_id", "text")
    chosen = (
        docs.where("text is not null")
        .join(F.broadcast(sample), docs["doc_id"].cast("bigint") == F.col("label_doc"))
        .select("toxic", docs["text"], sketch.alias("sketch"))
        .groupBy("sketch")
        .agg(F.max_by("text", "toxic").alias("text"), F.max("toxic").alias("toxic"))
        .persist()
    )
    try:
        sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
        n1, n0 = sizes.get(1, 0), sizes.get(0, 0)
        if not n1 or not n0:
            return ToxicityModel()
        share = n1 / (n1 + n0)
        a1, a0 = prior * share, prior * (1 - share)
        c1, c0 = F.col("toxic"), F.col("clean")
        # Rates of a term in either class, drawn to its rate in both.
        odds = F.log((c1 + a1 * (c1 + c0) / (c1 + c0 + prior)) / (n1 + a1)) - F.log(
            (c0 + a0 * (c1 + c0) / (c1 + c0 + prior)) / (n0 + a0)
        )
        both = (c1 + c0) / (n1 + n0)
        chance = (c1 - n1 * both) / F.sqrt(n1 * both * (1 - share) + 0.25)
        rows = (
            _term_counts(chosen).where(c1 >= 3).select("term", odds.alias("odds"), chance.alias("z"))
            .where((F.col("odds") > 1) & (F.col("z") > least_z)).collect()
        )
        model = ToxicityModel({r["term"]: r["odds"] for r in rows})
        found = chosen.select("toxic", passages(F.col("text"), model).alias("p")).select(
            "toxic", "p.words", F.col("p.segments.score").alias("scores")
        ).collect()
    finally:
        chosen.unpersist()
    clean_words = sum(r["words"] for r in found if not r["toxic"])
    strong = [s for r in found if not r["toxic"] for s in r["scores"]]
    # Chance segments per word, were their scores exponential with rate one.
    model.rate = (1 + sum(math.exp(min(s, 5.0)) for s in strong)) / max(clean_words, 1)
    x = np.array([math.log1p(model.surprise(r["words"], r["scores"])) for r in found])
    y = np.array([r["toxic"] for r in found], float)
    model.slope, model.base = _logistic(x, y)
    model.key = uuid.uuid4().hex
    return model


def _logistic(x: np.ndarray, y: np.ndarray, shrink: float = 1e-2) -> tuple[float, float]:
    """Slope and base of a logistic curve, by Newton steps."""
    w = np.zeros(2)
    features = np.stack([x, np.ones_like(x)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        slope = features.T @ (y - p) - shrink * w
        bend = (features * (p * (1 - p))[:, None]).T @ features + shrink * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])
