"""Invariants of jobs whose exact output depends on a solver or random draw,
checked against brute-force or NumPy replays on the sf0.01 tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.features import scaling
from quarry.features.connections import CONTINUOUS, NORMAL
from quarry.plans import connections as conn
from quarry.plans import installs, ratings, recommender, text
from quarry.session import REPORTS


def _x(spark, base):
    rows = conn.conn_vector_assemble(spark, base).collect()
    return {r["conn_id"]: np.array(r["features"]) for r in rows}


def test_kmeans_nearest_centre_and_cost(spark, sf001):
    rows = conn.conn_kmeans(spark, sf001).collect()
    for r in rows:
        d = r["distances"]
        assert r["cluster"] == int(np.argmin(d))
    x = np.array(list(_x(spark, sf001).values()))
    mean_cost = float(((x - x.mean(axis=0)) ** 2).sum())
    assert REPORTS["conn_kmeans"]["training_cost"] <= mean_cost
    c = REPORTS["conn_kmeans"]["centres"]
    assert c[0] != c[1]


def test_cluster_features_layout(spark, sf001):
    rows = conn.conn_cluster_features(spark, sf001).collect()
    sizes = {}
    for r in rows:
        f = r["features"]
        assert len(f) == 34 + 23 + 1
        assert r["cluster"] == int(f[-1]) == int(np.argmin(f[34:57]))
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert all(r["cluster_size"] == sizes[r["cluster"]] for r in rows)
    assert len(rows) == len(_x(spark, sf001))


def test_centroid_distances_brute_force(spark, sf001):
    x = _x(spark, sf001)
    labels = {r["conn_id"]: r["label"] for r in conn.records(spark, sf001).select("conn_id", "label").collect()}
    names = sorted({labels[i] for i in x if labels[i] is not None})
    centres = [np.mean([x[i] for i in x if labels[i] == n], axis=0) for n in names]
    for r in conn.conn_centroid_distances(spark, sf001).collect()[:300]:
        d = [float(((x[r["conn_id"]] - c) ** 2).sum()) for c in centres]
        assert r["distances"] == pytest.approx(d, rel=1e-9)
        assert r["nearest_label"] == names[int(np.argmin(d))]


def test_intrusion_numeric_quality(spark, sf001):
    rows = conn.conn_intrusion_numeric(spark, sf001).collect()
    acc = np.mean([r["label"] == r["predicted_label"] for r in rows])
    assert acc >= 0.85
    assert acc > REPORTS["intrusion_numeric"]["commonest_share"]
    labelled = conn.records(spark, sf001).where(F.col("label").isNotNull()).count()
    assert abs(len(rows) / labelled - 0.3) < 0.03


def test_intrusion_mixed_quality(spark, sf001):
    rows = conn.conn_intrusion_mixed(spark, sf001).collect()
    acc = np.mean([r["label"] == r["predicted_label"] for r in rows])
    assert acc >= 0.85 and acc > REPORTS["intrusion_mixed"]["commonest_share"]


def test_intrusion_score_reuses_model(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    first = conn.conn_intrusion_score(spark, sf001, model_dir=path)
    a = sorted(tuple(r) for r in first.collect())
    assert REPORTS["conn_intrusion_score"]["fitted_now"] is True
    b = sorted(tuple(r) for r in conn.conn_intrusion_score(spark, sf001, model_dir=path).collect())
    assert REPORTS["conn_intrusion_score"]["fitted_now"] is False
    assert a == b
    todo = conn.records(spark, sf001).where(F.col("label").isNull())
    for c in CONTINUOUS:
        todo = todo.where(F.col(c).isNotNull())
    assert len(a) == todo.count()


def test_elastic_net_probability_is_sigmoid(spark, sf001):
    rows = conn.conn_logistic_elastic_net(spark, sf001).collect()
    w = np.array(REPORTS["conn_logistic_elastic_net"]["coefficients"])
    b = REPORTS["conn_logistic_elastic_net"]["intercept"]
    x = _x(spark, sf001)
    for r in rows[:500]:
        p = 1.0 / (1.0 + math.exp(-(x[r["conn_id"]] @ w + b)))
        assert r["probability"] == pytest.approx(p, rel=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    t = np.array([r["target"] for r in rows])
    acc = np.mean([r["target"] == r["prediction"] for r in rows])
    assert acc >= max(t.mean(), 1 - t.mean()) - 1e-12


def test_multinomial_probabilities(spark, sf001):
    rows = conn.conn_logistic_multinomial(spark, sf001).collect()
    classes = REPORTS["conn_logistic_multinomial"]["classes"]
    assert classes == sorted(classes)
    for r in rows[:500]:
        p = r["probabilities"]
        assert sum(p) == pytest.approx(1.0) and min(p) >= 0
        assert r["predicted_label"] == classes[int(np.argmax(p))]


def test_lbfgs_beats_majority(spark, sf001):
    rows = conn.conn_logistic_lbfgs(spark, sf001).collect()
    labels = [r["label"] for r in rows]
    share = max(labels.count(c) for c in set(labels)) / len(labels)
    assert np.mean([r["label"] == r["predicted_label"] for r in rows]) > share
    assert 100 < REPORTS["conn_logistic_lbfgs"]["iterations"] < 2_000
    with pytest.raises(RuntimeError, match="not converged"):
        conn.conn_logistic_lbfgs(spark, sf001, limit=5)


def test_decorrelated_slots(spark):
    rows = np.random.default_rng(3).normal(5, 2, (50, 3)) * [1, 1e4, 0]  # one slot is always zero
    rows = np.column_stack([rows, rows[:, 0] * 2, np.full(50, 7.0)])  # one doubles another, one is constant
    matrix = scaling.decorrelation(spark.createDataFrame([(r.tolist(),) for r in rows], "v array<double>"), "v")
    made = rows @ matrix
    assert np.linalg.matrix_rank(made) == 3
    again = np.linalg.eigvalsh(made.T @ made / len(rows))
    assert again == pytest.approx([0, 0, 1, 1, 1], abs=1e-6)


def test_linear_sgd_equals_numpy_replay(spark, sf001):
    got = {r["feature"]: r["weight"] for r in conn.conn_linear_sgd(spark, sf001).collect()}
    cols = ["count", "srv_count", "dst_host_count", "dst_host_srv_count"]
    pdf = conn.records(spark, sf001).select(*cols).dropna().toPandas().astype(float)
    x, y = pdf[cols[:3]].to_numpy(), pdf[cols[3]].to_numpy()
    w = np.zeros(3)
    for t in range(1, 101):
        w = w - (1e-8 / math.sqrt(t)) * ((x @ w - y) @ x) / len(y)
    assert [got[c] for c in cols[:3]] == pytest.approx(list(w), rel=1e-9)


def test_svm_equals_numpy_replay(spark, odd):
    got = {r["feature"]: r["weight"] for r in installs.sample_svm_sgd(spark, odd).collect()}
    pdf = spark.read.parquet(f"{odd}/app_samples.parquet").select("stars", "ischarge", "is_safe", "icon_count", "label").toPandas()
    pdf = pdf[pdf.stars.notna()].fillna(0)
    x = np.column_stack([pdf.stars / 10.0, pdf.ischarge, pdf.is_safe, pdf.icon_count / 10.0]).astype(float)
    s = np.where(pdf.label == 1, 1, -1)
    w = np.zeros(4)
    for t in range(1, 101):
        e = 1.0 / math.sqrt(t)
        hit = (s * (x @ w) < 1).astype(float)
        g = ((hit * -s) @ x) / len(s)
        w = w * (1 - e * 0.01) - e * g
    assert [got[c] for c in installs.SVM_FEATURES] == pytest.approx(list(w), rel=1e-9, abs=1e-12)


def test_feature_weights_equal_dense_replay(spark, sf001):
    rows = recommender.feature_multi_hot(spark, sf001).collect()
    size = rows[0]["size"]
    x = np.zeros((len(rows), size))
    for i, r in enumerate(rows):
        x[i, r["indices"]] = 1.0
    y = np.array([r["label"] for r in rows])
    w = np.zeros(size)
    for t in range(1, 11):
        w = w - (0.1 / math.sqrt(t)) * ((1 / (1 + np.exp(-(x @ w))) - y) @ x) / len(y)
    names = {r["feature"]: r["index"] for r in recommender.feature_dictionary(spark, sf001).collect()}
    got = {r["feature"]: r["weight"] for r in recommender.feature_weights_sgd(spark, sf001).collect()}
    assert len(got) == size
    for n, i in names.items():
        assert got[n] == pytest.approx(w[i], rel=1e-9, abs=1e-15)
    scores = 1 / (1 + np.exp(-(x @ w)))
    pos, neg = scores[y == 1], scores[y == 0]
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    sorted_s = scores[order]
    i = 0
    while i < len(sorted_s):
        j = i
        while j + 1 < len(sorted_s) and sorted_s[j + 1] == sorted_s[i]:
            j += 1
        ranks[order[i:j + 1]] = (i + j) / 2 + 1
        i = j + 1
    auc = (ranks[y == 1].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    got_auc = recommender.feature_weights_auc(spark, sf001).first()
    assert got_auc["auc"] == pytest.approx(auc, rel=1e-9)


def test_pca_matches_numpy(spark, sf001):
    comps = conn.conn_pca_components(spark, sf001).collect()
    pc = np.zeros((34, 3))
    for r in comps:
        pc[r["slot"], r["component"]] = r["value"]
    x = np.array(list(_x(spark, sf001).values()))
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:3]]
    for j in range(3):
        assert abs(abs(pc[:, j] @ top[:, j]) - 1.0) < 1e-6
    assert np.allclose(pc.T @ pc, np.eye(3), atol=1e-8)


def test_dct_formula_and_norm(spark, sf001):
    x = _x(spark, sf001)
    n = 34
    k = np.arange(n)[:, None]
    m = np.arange(n)[None, :]
    basis = np.cos(np.pi * (m + 0.5) * k / n) * np.where(k == 0, math.sqrt(1 / n), math.sqrt(2 / n))
    for r in conn.conn_dct(spark, sf001).collect()[:300]:
        v = x[r["conn_id"]]
        assert np.allclose(r["dct"], basis @ v, rtol=1e-9, atol=1e-6)
        assert np.linalg.norm(r["dct"]) == pytest.approx(np.linalg.norm(v), rel=1e-9)


def test_chi_square_against_brute_force(spark, sf001):
    got = {r["feature"]: r for r in conn.conn_feature_chisq(spark, sf001).collect()}
    pdf = conn.vectors(spark, sf001).where(F.col("label").isNotNull()).toPandas()
    for j in (0, 17, 33):
        col = pdf.features.map(lambda f: f[j])
        table = np.array(__import__("pandas").crosstab(col, pdf.label))
        e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
        stat = ((table - e) ** 2 / e).sum()
        r = got[CONTINUOUS[j]]
        assert r["statistic"] == pytest.approx(stat, rel=1e-9)
        assert r["dof"] == (table.shape[0] - 1) * (table.shape[1] - 1)
    sel = conn.conn_chisq_select(spark, sf001).collect()
    assert len(sel) == 10


def test_vector_index_semantics(spark, sf001):
    x = _x(spark, sf001)
    rows = conn.conn_vector_index(spark, sf001).collect()
    arr = np.array(list(x.values()))
    cat = [j for j in range(34) if len(set(arr[:, j])) <= 4]
    assert rows[0]["categorical_slots"] == cat
    for j in cat:
        vals = sorted(set(arr[:, j]))
        if 0.0 in vals:
            vals = [0.0] + [v for v in vals if v != 0.0]
        mapping = {v: float(i) for i, v in enumerate(vals)}
        for r in rows[:200]:
            assert r["indexed"][j] == mapping[x[r["conn_id"]][j]]


def test_protocol_one_hot(spark, sf001):
    rows = conn.conn_protocol_one_hot(spark, sf001).collect()
    k = len({r["protocol_type"] for r in rows})
    for r in rows:
        v = r["protocol_vec"]
        assert len(v) == k - 1
        i = int(r["protocol_index"])
        assert v == [1.0 if s == i else 0.0 for s in range(k - 1)]


def test_trees_and_forests(spark, sf001):
    t = conn.conn_tree_classifier(spark, sf001).collect()
    assert np.mean([r["target"] == r["prediction"] for r in t]) >= 0.9
    reg = conn.conn_tree_regressor(spark, sf001).collect()
    assert len({r["prediction"] for r in reg}) <= 32
    y = np.array([r["target"] for r in reg])
    assert REPORTS["conn_tree_regressor"]["test_mse"] < 0.5 * y.var()
    conn.conn_gbt_regressor(spark, sf001).collect()
    assert REPORTS["conn_gbt_regressor"]["test_mse"] < y.var()
    f = conn.conn_forest_classifier(spark, sf001).collect()
    assert np.mean([r["label"] == r["predicted_label"] for r in f]) >= 0.8


def test_indexed_forest_agrees(spark, sf001):
    rows = conn.conn_indexed_forest(spark, sf001).collect()
    assert REPORTS["conn_indexed_forest"]["stepwise_agrees"]
    assert np.mean([r["label"] == r["predicted_label"] for r in rows]) >= 0.85


def test_indexed_forest_agrees_when_rows_arrive_in_another_order(spark, sf001, monkeypatch):
    labelled = conn._labelled

    def shuffled(*args):
        df = labelled(*args)
        return df.mapInPandas(lambda batches: (b.sample(frac=1, random_state=np.random.default_rng()) for b in batches), df.schema)

    monkeypatch.setattr(conn, "_labelled", shuffled)
    assert conn.conn_indexed_forest(spark, sf001).count()


def test_scaler_save_load_equals_standard_scale(spark, sf001):
    a = {r["conn_id"]: r["scaled"] for r in conn.conn_scaler_save_load(spark, sf001).collect()}
    b = {r["conn_id"]: r["scaled"] for r in conn.conn_standard_scale(spark, sf001).collect()}
    assert a.keys() == b.keys()
    for k in list(a)[:500]:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12)


def test_normal_draws_moments(spark, sf001):
    v = np.array([r["value"] for r in conn.normal_draws(spark, sf001).collect()])
    n = len(v)
    assert abs(v.mean()) < 4 / math.sqrt(n)
    assert abs(v.var(ddof=1) - 1) < 6 / math.sqrt(n)
    assert abs(np.mean(np.abs(v) <= 1) - 0.6827) < 2 / math.sqrt(n)
    again = np.array([r["value"] for r in conn.normal_draws(spark, sf001).orderBy("conn_id").collect()])
    first = np.array([r["value"] for r in conn.normal_draws(spark, sf001).orderBy("conn_id").collect()])
    assert np.array_equal(again, first)


def test_sampling_bounds(spark, sf001):
    total = installs._samples(spark, sf001).groupBy("label").count().collect()
    n = {r["label"]: r["count"] for r in total}
    got = {r["label"]: r["count"] for r in installs.samples_stratified(spark, sf001).groupBy("label").count().collect()}
    for lab, f in installs.SAMPLE_FRACTIONS.items():
        assert abs(got[lab] - f * n[lab]) <= 4 * math.sqrt(n[lab] * f * (1 - f)) + 1
    exact = {r["label"]: r["count"] for r in installs.samples_stratified_exact(spark, sf001).groupBy("label").count().collect()}
    assert exact == {lab: math.ceil(f * n[lab]) for lab, f in installs.SAMPLE_FRACTIONS.items()}
    split = installs.samples_train_test_split(spark, sf001)
    m = sum(n.values())
    assert split.count() == m
    assert abs(split.where("split = 'train'").count() - 0.6 * m) <= 4 * math.sqrt(0.24 * m) + 1


def test_generators(spark, sf001):
    n = installs._catalog(spark, sf001).count()
    a = installs.app_catalog_generate(spark, sf001)
    rows = a.collect()
    assert len(rows) == n
    assert sorted(map(tuple, rows)) == sorted(map(tuple, installs.app_catalog_generate(spark, sf001).collect()))
    assert all(0 <= r["stars"] <= 10 and abs(round(r["stars"] * 100) - r["stars"] * 100) < 1e-9 for r in rows)
    d = installs.device_downloads_generate(spark, sf001).collect()
    assert all(1 <= len(r["devid_applist"].split(",")) <= 10 for r in d)
    s = installs.labeled_samples_generate(spark, sf001)
    assert len(s.columns) == 22 and {r[0] for r in s.select("label").distinct().collect()} <= {-1, 1}


def test_als_fits(spark, sf001):
    ratings.ratings_als(spark, sf001).collect()
    r = REPORTS["ratings_als"]
    assert r["training_mse"] < 0.5 * r["rating_variance"]


def test_logistic_overrides(spark, odd):
    rows = installs.sample_logistic_overrides(spark, odd).collect()
    assert len(rows) == spark.read.parquet(f"{odd}/app_samples.parquet").where("stars is not null").count()
    assert REPORTS["sample_logistic_overrides"]["max_iter"] == 20
    assert all(r["prediction"] == (1.0 if r["my_probability"] > 0.55 else 0.0) for r in rows)
    t = np.array([r["target"] for r in rows])
    assert np.mean([r["target"] == r["prediction"] for r in rows]) >= max(t.mean(), 1 - t.mean())


def test_document_classifier(spark, odd):
    rows = text.document_text_classifier(spark, odd).collect()
    labels = spark.read.parquet(f"{odd}/labels.parquet").where("quality is not null")
    assert len(rows) == spark.read.parquet(f"{odd}/documents.parquet").join(labels, "doc_id", "left_anti").count()
    rep = REPORTS["document_text_classifier"]
    assert rep["training_accuracy"] >= rep["commonest_share"]
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)


def test_hashing_tf_counts_sum_to_tokens(spark, sf001):
    counts = {r["person_id"]: r["tokens"] for r in text.bio_token_counts(spark, sf001).collect() if r["tokens"] is not None}
    sums = {}
    for r in text.bio_hashing_tf(spark, sf001).collect():
        assert 0 <= r["bucket"] < 1000
        sums[r["person_id"]] = sums.get(r["person_id"], 0) + r["count"]
    assert sums == counts


def test_ngrams_count(spark, sf001):
    tok = {r["person_id"]: r["tokens"] for r in text.bio_token_counts(spark, sf001).collect()}
    for r in text.bio_ngrams(spark, sf001).collect():
        if tok[r["person_id"]] is None:
            assert r["ngrams"] is None
        else:
            assert len(r["ngrams"]) == max(0, tok[r["person_id"]] - 5)


def test_label_constant():
    assert NORMAL == "normal."


def test_daily_partitions_read_back(spark, sf001):
    from quarry.session import job_database

    counts = conn.conn_daily_partitions(spark, sf001, table="conn_daily_check")
    stored = spark.table(f"{job_database(spark)}.conn_daily_check")
    records = conn.records(spark, sf001)
    assert stored.columns == records.columns + ["capture_date"]
    assert stored.drop("capture_date").exceptAll(records).count() == 0
    assert records.exceptAll(stored.drop("capture_date")).count() == 0
    assert sum(r["rows"] for r in counts.collect()) == records.count()


def test_managed_copy_twice_same_rows(spark, sf001):
    from quarry.plans import people

    first = sorted(map(tuple, people.hive_managed_copy(spark, sf001, table="records_check").collect()), key=repr)
    second = sorted(map(tuple, people.hive_managed_copy(spark, sf001, table="records_check").collect()), key=repr)
    assert first == second and len(first) == conn.read_table(spark, sf001, "kv_pairs").count()
