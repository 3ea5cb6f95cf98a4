import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm.fill_in_middle import LONGEST_CHUNK, TokenCutter, chunk_bounds, fill_in_middle, restore

# All texts are made up for these tests.
PASSAGE = " ".join(f"w{i * i * 7919 % 100003}" for i in range(6000))
TEXTS = [
    None, "", " ", "one", "one ", "\t\n one two", "a  b c\x1cd  ", "naïve 中文 text 👩‍👩‍👧 end", "has <M> inside", "a<P",
    "x" * 50_000, " " * 50_000, "é" * 9_000 + " z", PASSAGE, "Other start. " + PASSAGE + "\n", "w " * 20_000,
]
TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(key, text):
    """The rearranged text by a plain reading of the rules."""
    text = text or ""
    ends = [0] + [m.end() for m in TOKEN.finditer(text)]
    n = len(ends) - 1
    digest = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((ends[h[0] % (n + 1)], ends[h[1] % (n + 1)]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    if h[3] % 100 < 80:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_equals_a_plain_version_and_can_be_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(12 * len(TEXTS))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, cuts string")
    done = docs.select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("f"))
    found = done.select("doc_id", "f.*", restore(F.col("f.output"), F.col("f.form")).alias("restored")).collect()
    assert len(found) == len(rows)
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = TEXTS[r["doc_id"] % len(TEXTS)]
        assert tuple(r)[1:6] == plain(r["doc_id"], text), (r["doc_id"], text and text[:40])
        assert r["restored"] == (text or "")


def test_every_place_between_tokens():
    texts = [t for t in TEXTS if t and len(t) < 100] + [PASSAGE[:9000], "ab " * 3000 + "\n"]
    cutter = TokenCutter()
    for text in texts:
        ends = [0] + [m.end() for m in TOKEN.finditer(text)]
        draws = list(range(len(ends)))
        assert list(cutter.cut(pa.array([text]), [draws])) == [(len(ends) - 1, ends)]


def test_shared_passages_are_counted_once():
    cutter = TokenCutter()
    list(cutter.cut(pa.array(["Before. " + PASSAGE]), [[]]))
    held = len(cutter.chunks)
    list(cutter.cut(pa.array(["Quite another beginning. " + PASSAGE]), [[]]))
    assert held > 20
    assert len(cutter.chunks) - held <= 2


def test_chunks_cover_all_texts():
    data = np.frombuffer((PASSAGE + "y" * 40_000).encode(), np.uint8)
    ends = np.array([0, 100, 100, len(data)])
    bounds = chunk_bounds(data, ends)
    assert set(ends[1:]) <= set(bounds.tolist())
    assert (np.diff(bounds, prepend=0) > 0).all()
    assert np.diff(bounds).max() <= LONGEST_CHUNK


def test_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "some text here")], "doc_id int, text string")
    made = fill_in_middle(F.col("text"), F.col("doc_id"), rate=100)
    form, output = docs.select(made.alias("f")).select("f.form", "f.output").first()
    assert form != "plain" and "<M>" in output
    assert docs.limit(0).select(made).collect() == []
