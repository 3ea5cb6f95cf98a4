import os
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm.source_divergence import source_divergence, terms_of
from conftest import data_root

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain(rows, least_docs, top):
    """The same audit by counting every term for every source."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = terms(text)
        counts[lang or "", source or ""].update(found)
        held[lang or ""].update(set(found))
    out = []
    for lang in held:
        kept = sorted(t for t, n in held[lang].items() if n >= least_docs)
        sources = sorted(s for g, s in counts if g == lang)

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            above = [(whole[t] - of[s][t], t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                out += [(lang, s, part, i.decode(), -v, r) for r, (v, i) in enumerate(items, 1)]
    return sorted(out)


def audit(docs, **options):
    return sorted(tuple(r) for r in source_divergence(docs, **options).collect())


def test_terms():
    texts = ["One, TWO2three_É", "", "x", "É", "...", "中文 a", "ÀÉ\x7fz"]
    found, text = terms_of([t.encode() for t in texts])
    assert list(zip(text.tolist(), found.to_pylist())) == [(i, t) for i, x in enumerate(texts) for t in terms(x)]
    assert len(terms_of([])[0]) == len(terms_of([b""])[0]) == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_equals_a_plain_version(spark, which):
    docs = spark.read.parquet(os.path.join(data_root(), which, "documents.parquet"))
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    assert audit(docs) == plain(rows, 30, 50)


def test_ties_nulls_and_languages_without_terms(spark):
    # Made-up documents: many terms of equal counts, so that ranks are cut inside a tie.
    words = [f"{a}{b}" for a in "abcdefgh" for b in "zyxwvé"]
    rows = [("de", s, " ".join(words[i::3]) + " all") for i, s in enumerate(["s1", None, "s3"]) for _ in range(2)]
    rows += [(None, "s1", "one"), (None, None, None), ("fr", "s1", "rare"), ("fr", "", ""), ("fr", "s9", "...")]
    rows = [(*r, "x", 1) for r in rows]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string, value int")
    for top in (5, 50):
        found = audit(docs, least_docs=2, top=top)
        assert found == plain([r[:3] for r in rows], 2, top)
        assert {r[4] for r in found if r[0] == "fr"} == {0}
    assert audit(docs.limit(0)) == []
