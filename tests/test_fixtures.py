"""Small hand-built inputs with known answers, including odd rows."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.evaluation import binary, hypothesis, multiclass, regression
from quarry.functions.stats import chi2_sf
from quarry.functions.text import ngrams, space_words, whitespace_tokens, word_tokens
from quarry.models.intrusion import feature_stages
from quarry.operators.ordering import dense_index, running_totals
from quarry.operators.relational import attach_group_count, distinct_values_per_column, latest_per_key
from quarry.operators.sampling import stratified_exact, split_column
from quarry.sources.feature_log import parse_lines, valid_lines
from quarry.streaming.words import kafka_options, socket_options


def test_curves_with_tied_scores(spark):
    rows = [(0.9, 1.0), (0.9, 0.0), (0.5, 1.0), (0.1, 0.0)]
    df = spark.createDataFrame(rows, "score double, truth double")
    a = binary.areas(df, "score", "truth").first()
    assert a["roc_auc"] == pytest.approx(0.625)
    assert a["pr_auc"] == pytest.approx(0.541667, abs=1e-6)
    assert a["rank_sum_auc"] == pytest.approx(0.625)
    pr = [v for r in binary.pr_curve(df, "score", "truth").orderBy("point").collect() for v in (r["recall"], r["precision"])]
    assert pr == pytest.approx([0, 0.5, 0.5, 0.5, 1, 2 / 3, 1, 0.5])
    roc = [v for r in binary.roc_curve(df, "score", "truth").orderBy("point").collect() for v in (r["fpr"], r["tpr"])]
    assert roc == pytest.approx([0, 0, 0.5, 0.5, 0.5, 1.0, 1, 1, 1, 1])


def test_auc_missing_class_is_null(spark):
    df = spark.createDataFrame([(0.3, 1.0), (0.2, 1.0)], "score double, truth double")
    a = binary.areas(df, "score", "truth").first()
    assert a["roc_auc"] is None and a["rank_sum_auc"] is None and a["negatives"] == 0


def test_rank_sum_matches_brute_force(spark):
    import random

    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 20)), float(rnd.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, truth double")
    got = binary.areas(df, "score", "truth").first()
    pos = [s for s, t in rows if t == 1.0]
    neg = [s for s, t in rows if t == 0.0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got["rank_sum_auc"] == pytest.approx(pairs / (len(pos) * len(neg)))
    assert got["roc_auc"] == pytest.approx(got["rank_sum_auc"])


def test_running_totals_across_partitions(spark):
    rows = [(i % 7, float(i)) for i in range(1000)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(5)
    out = running_totals(df.where("k IS NOT NULL"), [F.col("k").asc(), F.col("v").asc()], ["v"], num_partitions=4)
    got = sorted((r["_row"], r["k"], r["v"], r["cum_v"]) for r in out.collect())
    expect = sorted(((k, v) for k, v in rows if k is not None))
    acc = 0.0
    for i, ((k, v), g) in enumerate(zip(expect, got)):
        acc += v
        assert g[:3] == (i, k, v) and g[3] == pytest.approx(acc)


def test_dense_index_is_code_point_order(spark):
    names = ["b", "a", " a", "B", "é", "a", None]
    df = spark.createDataFrame([(n,) for n in names], "feature string")
    got = {r["feature"]: r["index"] for r in dense_index(df, "feature").collect()}
    order = sorted({n for n in names if n is not None})
    assert got == {n: i for i, n in enumerate(order)}


def test_group_count_null_key_gets_null(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id int, k string")
    got = {r["id"]: r["group_count"] for r in attach_group_count(df, "k").collect()}
    assert got == {1: 2, 2: 2, 3: None, 4: None, 5: 1}


def test_distinct_values_count_null(spark):
    df = spark.createDataFrame([("x", None), ("x", "p"), (None, "p"), ("y", "p")], "a string, b string")
    got = {r["column_name"]: r["distinct_values"] for r in distinct_values_per_column(df, ["a", "b"]).collect()}
    assert got == {"a": 3, "b": 2}


def test_latest_per_key_ties_to_second_order(spark):
    df = spark.createDataFrame(
        [("a", 1, "v1", "x"), ("a", 2, "v1", "y"), ("a", 2, "v2", "z"), ("b", 1, "v0", "w"), ("b", 1, "v0", "w")],
        "k string, t int, ver string, payload string")
    got = {r["k"]: (r["t"], r["ver"], r["payload"]) for r in latest_per_key(df, ["k"], [F.col("t"), F.col("ver")]).collect()}
    assert got == {"a": (2, "v2", "z"), "b": (1, "v0", "w")}


def test_stratified_exact_counts(spark):
    # A stratum of odd size, one seen once, one with fraction 0 and one without rows.
    rows = [("odd", i) for i in range(7)] + [("once", 7)] + [("none", i) for i in range(8, 13)]
    df = spark.createDataFrame(rows, "stratum string, id int")
    out = stratified_exact(df, "stratum", {"odd": 0.5, "once": 0.01, "none": 0.0, "absent": 0.9}, 7, ["id"])
    got = {r["stratum"]: r["n"] for r in out.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {"odd": 4, "once": 1}


def test_split_is_repeatable_and_disjoint(spark):
    df = spark.range(5000).withColumnRenamed("id", "sample_id")
    a = split_column(df, {"train": 0.6, "test": 0.4}, 11, ["sample_id"])
    b = split_column(df.repartition(7), {"train": 0.6, "test": 0.4}, 11, ["sample_id"])
    assert a.exceptAll(b).count() == 0
    n_train = a.where("split = 'train'").count()
    assert abs(n_train - 3000) <= 4 * math.sqrt(0.24 * 5000) + 1


def test_word_split_rules(spark):
    # Lines made up for the test: leading, doubled and trailing spaces.
    lines = ["ka Ka  ka, ", "   ", "", " lead", "one"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r[0] for r in df.select(space_words("line")).collect()]
    assert got == [["ka", "Ka", "", "ka,"], [], [""], ["", "lead"], ["one"]]


def test_tokenizers(spark):
    df = spark.createDataFrame([("Tide tables, 1907 edition",), ("one;two;three",), ("Añadir  x ",)], "s string")
    rows = df.select(whitespace_tokens("s").alias("t"), word_tokens("s").alias("w")).collect()
    assert [len(r["t"]) for r in rows] == [4, 1, 3]
    assert [len(r["w"]) for r in rows] == [4, 3, 3]
    assert rows[2]["w"] == ["a", "adir", "x"]


def test_ngram_lengths(spark):
    df = spark.createDataFrame([(["a"] * 5,), (["b"] * 7,), (["c"] * 6,)], "words array<string>")
    got = [len(r[0]) for r in df.select(ngrams("words", 6)).collect()]
    assert got == [0, 2, 1]


def test_chi2_tail_values():
    assert chi2_sf(0.0, 3) == 1.0
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(18.307038053275146, 10) == pytest.approx(0.05, rel=1e-9)
    assert chi2_sf(1.5, 2) == pytest.approx(math.exp(-0.75), rel=1e-12)


def test_independence_counts_empty_cells(spark):
    # Both columns are rarer in one row: each cell is 3.5 off its expected 4.5 or 5.5.
    cells = [("left", "up", 8), ("left", "down", 2), ("right", "up", 1), ("right", "down", 9)]
    rows = [(0, r, c) for r, c, n in cells for _ in range(n)]
    df = spark.createDataFrame(rows, "t int, r string, c string")
    got = hypothesis.independence_tests(df, ["t"], "r", "c").first()
    assert got["statistic"] == pytest.approx(2 * 3.5**2 * (1 / 4.5 + 1 / 5.5))
    assert got["dof"] == 1
    # An empty cell: statistic equals the full-grid sum.
    df2 = spark.createDataFrame([(0, "a", "x")] * 3 + [(0, "b", "y")] * 2 + [(0, "a", "y")], "t int, r string, c string")
    got2 = hypothesis.independence_tests(df2, ["t"], "r", "c").first()
    obs = {("a", "x"): 3, ("a", "y"): 1, ("b", "x"): 0, ("b", "y"): 2}
    n = 6
    rt = {"a": 4, "b": 2}
    ct = {"x": 3, "y": 3}
    expect = sum((o - rt[r] * ct[c] / n) ** 2 / (rt[r] * ct[c] / n) for (r, c), o in obs.items())
    assert got2["statistic"] == pytest.approx(expect)


def test_single_category_test(spark):
    df = spark.createDataFrame([(0, "only", "x"), (0, "only", "y")], "t int, r string, c string")
    got = hypothesis.independence_tests(df, ["t"], "r", "c").first()
    assert (got["statistic"], got["dof"], got["p_value"]) == (0.0, 0, 1.0)


def test_multiclass_weighted_recall_is_accuracy(spark):
    rows = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "a"), ("c", "c"), ("c", "c")]
    df = spark.createDataFrame(rows, "label string, predicted string")
    w = multiclass.weighted(df, "label", "predicted").first()
    assert w["weighted_recall"] == pytest.approx(w["accuracy"]) and w["accuracy"] == pytest.approx(4 / 6)


def test_regression_constant_label_r2_null(spark):
    df = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "y double, p double")
    r = regression.regression_metrics(df, "y", "p").first()
    assert r["r2"] is None and r["mse"] == pytest.approx(1.0)


def test_feature_log_rules(spark):
    # Training lines made up for the test, malformed ones included.
    lines = ["1\ta:1;b:2", "-1\t a :1;;a:2;", "0\ta:1", "1 a:1", "1\t", "", "+1\ta:1", "1\tx"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r["line_id"]: (r["label"], r["features"]) for r in valid_lines(parse_lines(df)).collect()}
    assert got == {0: (1.0, ["a", "b"]), 1: (0.0, [" a ", "a"]), 7: (1.0, ["x"])}


def test_slice_rejects_overlap():
    from quarry.features.scaling import slice_slots

    with pytest.raises(ValueError):
        slice_slots("features", ["a", "b", "c"], [0], ["a"])


def test_chi_square_tail_at_many_degrees_of_freedom():
    for dof in (10**8, 10**10):
        assert chi2_sf(float(dof), dof) == pytest.approx(0.5, abs=1e-4)
    assert chi2_sf(1e8 + 1.6448536 * math.sqrt(2e8), 10**8) == pytest.approx(0.05, abs=1e-4)


def test_symbolic_columns_have_a_slot_less_than_values(spark):
    rows = [(float(i), "abc"[i % 3], "xy"[i % 2]) for i in range(60)]
    train = spark.createDataFrame(rows, "n double, s string, t string")
    fitted = feature_stages(train, ["n"], ["s", "t"], k=2).fit(train)
    assert {len(r["raw_features"]) for r in fitted.transform(train).collect()} == {1 + 2 + 1}
    unseen = spark.createDataFrame([(5.0, "new", "new")], "n double, s string, t string")
    assert fitted.transform(unseen).first()["raw_features"].toArray().tolist() == [5.0, 0.0, 0.0, 0.0]


def test_stream_source_options():
    assert kafka_options("host:9092", "subscribePattern", "log.*") == {
        "kafka.bootstrap.servers": "host:9092", "subscribePattern": "log.*"}
    with pytest.raises(ValueError):
        kafka_options("host:9092", "topics", "log")
    assert socket_options("host", 9999) == {"host": "host", "port": "9999", "includeTimestamp": "true"}
