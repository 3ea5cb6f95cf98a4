import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_lines, drop_near_copies, drop_unidentified
from llm import plain
from quarry.llm import embedding_dedup
from quarry.llm.components import connected_components
from quarry.llm.embedding_dedup import linked_vectors, list_by_group
from quarry.llm.fingerprints import compare_versions, fingerprint, likeness_of, piece_digests
from quarry.llm.language import UNDETERMINED, fit_language, language
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.simhash import simhash_groups
from quarry.llm.toxicity import fit_toxicity, maximal_segments, passages

# All texts, words and labels are made up for these tests.
WORDS = [f"word{i}" for i in range(300)]


def prose(seed: int, n: int = 120, words=WORDS) -> str:
    return " ".join(np.random.default_rng(seed).choice(words, n))


def copies() -> dict[int, str | None]:
    texts = {i: prose(i % 7 + 100, 400) + (f" end{i}" if i % 3 else "") for i in range(40)}
    repeated = "This very line stands in many documents."
    texts |= {50 + i: f"{prose(i)}\n  {repeated.upper() if i % 2 else repeated}\t\nshort\nshort" for i in range(9)}
    return texts | {90: None, 91: "", 92: " \n\t", 93: "One two", 94: "one TWO", 95: "É" * 20 + "\n" + "é" * 20, 96: "long " * 20_000}


def table(spark, texts):
    rows = [(i, t, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id int, text string, keep string, component string")


def test_near_copies(spark):
    found = simhash_groups(table(spark, copies())).collect()
    got = {r["doc_id"]: (f"{r['fingerprint'] % 2**64:016x}", r["component_id"]) for r in found}
    assert got == plain.simhash_components(copies())
    assert simhash_groups(table(spark, copies()).limit(0)).collect() == []


def test_repeated_lines(spark):
    found = drop_repeated_lines(table(spark, copies())).collect()
    got = {r["doc_id"]: (r["lines"]["n_lines"], r["lines"]["n_dropped"], r["lines"]["text"]) for r in found}
    assert got == plain.without_repeated_lines(copies())
    assert sum(n for _, n, _ in got.values()) == 8


def test_repeated_lines_outlive_near_copies(spark):
    """Whichever near copy has the line, one of the remaining documents keeps it."""
    first, second = "The first line that many documents repeat.", "The second line that many documents repeat."
    one, two = (" ".join(WORDS[i : i + 11] * 300) for i in (0, 20))
    texts = {i: f"{prose(i)}\n{first}\n{prose(i + 50)}\n{second}\nend" for i in (1, 2, 3)}
    texts |= {4: one, 5: f"{one}\n{first}", 6: f"{two}\n{second}", 7: two}
    rows = [(i, t, len(t)) for i, t in texts.items()] + [(None, one, len(one))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    found = drop_near_copies(spark, drop_lines(spark, docs, ""), "")
    assert found.columns == docs.columns
    left = {r["doc_id"]: r["text"] for r in found.collect()}
    assert all(r["n_chars"] == len(r["text"]) for r in found.collect())
    assert left == {
        None: one, 1: f"{prose(1)}\n{prose(51)}\nend", 2: f"{prose(2)}\n{prose(52)}\nend",
        3: f"{prose(3)}\n{prose(53)}\n{second}\nend", 5: texts[5], 7: two,
    }


def test_linked_vectors(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * 0.2).tolist(), f"l{i % 2}") for i in range(300)]
    rows += [(300 + i, rows[0][1], "l0") for i in range(30)]
    rows += [(400, None, "l0"), (401, [0.0] * 16, "l0"), (402, [float("nan")] + [1.0] * 15, "l0"), (403, rows[0][1], None), (404, [None] * 16, "l1"), (405, [], "l1")]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(df).collect()}
    assert got == plain.linked(rows)


def test_vectors_are_sent_once_to_each_group_of_cells():
    found = list_by_group([np.array([7, 2, 6, 1]), np.array([-8]), np.array([3])], lambda cell: np.where(cell < 0, cell, cell // 4))
    assert found.to_pylist() == [
        [{"group": 0, "visits": [2, 1]}, {"group": 1, "visits": [7, 6]}], [{"group": -8, "visits": [-8]}], [{"group": 0, "visits": [3]}],
    ]


def test_links_do_not_depend_on_the_groups(spark, monkeypatch):
    draw = np.random.default_rng(6)
    centres = draw.normal(size=(12, 16))
    # Made-up vectors: near copies, exact copies under other ids, a repeated id and a few of another length.
    rows = [(i, (centres[i % 12] + draw.normal(size=16) * 0.2).tolist(), "a" if i % 5 else "b") for i in range(600)]
    rows += [(600 + i, rows[1][1], "a") for i in range(30)] + [rows[2]] + [(700 + i, [1.0, 2.0, 3.0 + i / 100], "a") for i in range(5)]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, label string")
    one = sorted(map(tuple, linked_vectors(df, per_cell=20).collect()))
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    monkeypatch.setattr(embedding_dedup, "GROUP_BYTES", 0)
    many = sorted(map(tuple, linked_vectors(df, per_cell=20).collect()))
    assert one == many and max(r[1] for r in one) > 30


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(3, 7), (9, 9)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    expected = plain.least_reachable({n for a, b in links if a != b for n in (a, b)}, links[:-1])
    assert {r["node"]: r["component"] for r in found.collect()} == expected


def plain_likeness(a: str, b: str) -> float:
    x, y = set(piece_digests(a).tolist()), set(piece_digests(b).tolist())
    return len(x & y) / len(x | y) if x | y else 1.0


def test_likeness_is_the_share_of_common_pieces(spark):
    a, b = prose(1, 30_000), prose(2, 2000)
    others = [a, b, a[: len(a) // 2] + b, a.replace(" ", "\n", 3), "one word " * 5000, "word", "", " \n"]
    digests = [piece_digests(t) for t in others]
    pairs = np.array([(i, j) for i in range(len(others)) for j in range(len(others))])
    assert likeness_of(digests, pairs).tolist() == [plain_likeness(others[i], others[j]) for i, j in pairs]
    assert likeness_of([], np.zeros((0, 2), int)).tolist() == []


def test_versions_are_compared(spark):
    a, b = prose(1, 30_000), prose(2, 300)
    rows = [(a, a + b, b), (a, a, None), (None, "", a), (b, a, b), ("", None, None)]
    df = spark.createDataFrame(rows, "text string, first string, second string")
    made = df.select("*", compare_versions(F.col("text"), F.col("first"), F.col("second")).alias("found"), fingerprint(F.col("text")).alias("own"))
    for r in made.collect():
        assert r["found"]["fingerprint"] == r["own"] and len(r["own"]) < 600
        for other, found in zip((r["first"], r["second"]), r["found"]["others"]):
            assert found["likeness"] == plain_likeness(r["text"] or "", other or "")
            assert (found["fingerprint"] == r["own"]) == ((other or "") == (r["text"] or ""))
    assert df.limit(0).select(compare_versions(F.col("text"), F.col("first"))).collect() == []


def test_segments_are_maximal():
    assert maximal_segments([(0, 1.0), (5, 2.0)], 0.1) == [(0, 6, pytest.approx(2.6))]
    assert maximal_segments([(0, 1.0), (50, 2.0)], 0.1) == [(0, 1, 1.0), (50, 51, pytest.approx(2.0))]


def test_toxic_passages(spark):
    bad = [f"vile{i}" for i in range(20)]
    texts = {i: prose(i) + (" " + prose(i, 12, bad) + " " + prose(-i % 99, 50) if i % 5 == 0 else "") for i in range(400)}
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    model = fit_toxicity(table(spark, texts), labels)
    tested = table(spark, {i: t for i, t in texts.items() if i >= 300} | {900: None, 901: ""})
    scores = {r[0]: r[1] for r in tested.select("doc_id", passages(tested["text"], model)["score"]).collect()}
    assert {i for i, s in scores.items() if s >= 0.3} == {i for i in texts if i >= 300 and i % 5 == 0}
    none = fit_toxicity(table(spark, texts), labels.limit(0))
    assert all(r[0] < 0.3 for r in tested.select(passages(tested["text"], none)["score"]).collect())


def test_languages(spark):
    tongues = {"aa": [f"ba{i}lo" for i in range(80)], "bb": [f"ki{i}ru" for i in range(80)]}
    rows = [(prose(i, 40, words), lang) for lang, words in tongues.items() for i in range(60)]
    model = fit_language(spark.createDataFrame([*rows, (None, "aa"), ("ba1lo", None)], "text string, lang string"))
    texts = {1: prose(99, 30, tongues["aa"]), 2: "KIKIRU, kiruru!", 3: None, 4: "12 + 3", 5: "", 6: "中文"}
    tested = table(spark, texts)
    found = {r[0]: r[1] for r in tested.select("doc_id", language(tested["text"], model)["lang"]).collect()}
    assert [found[i] for i in range(1, 6)] == ["aa", "bb", *[UNDETERMINED] * 3]
    assert found[6] in tongues
    empty = fit_language(spark.createDataFrame([], "text string, lang string"))
    assert {r[0] for r in tested.select(language(tested["text"], empty)["lang"]).collect()} == {UNDETERMINED}


def test_texts_in_unknown_scripts_go(spark):
    rows = [(i, prose(i, 40), "aa") for i in range(60)] + [(100, "ひら がな。", "aa"), (101, "中文 word5", "aa"), (102, "words", "aa"), (103, "12", "aa"), (104, None, "aa")]
    left = drop_unidentified(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), "")
    assert {r["doc_id"] for r in left.collect()} == {*range(60), 101, 102}


def test_planted_partners_are_found_in_a_fine_grid(spark):
    """Made-up vectors, each with a partner at a cosine just above the threshold."""
    draw = np.random.default_rng(7)
    base = draw.normal(size=(1500, 64))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside = draw.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = 0.9301
    partners = cosine * base + np.sqrt(1 - cosine**2) * aside
    rows = [(i, v.tolist(), "a") for i, v in enumerate(np.concatenate([base, partners]))]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label string").repartition(4)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked_vectors(df, per_cell=20).collect()}  # 13 x 13 cells
    expected = plain.linked(rows)
    assert all(found[i][0] <= expected[i][0] for i in expected)
    assert sum(found[i] == expected[i] for i in expected) >= 0.99 * len(expected)
