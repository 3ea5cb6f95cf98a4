"""Recommendations against scoring every pair, and the install model on unseen days."""

import datetime as dt
import math
import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from quarry.features.multi_hot import _packed, multi_hot
from quarry.models import top_items
from quarry.models.sgd import sparse_logistic_gd
from quarry.models.top_items import first_unowned, top_inner_products
from quarry.plans import installs, ratings, recommender
from quarry.sources.feature_log import parse_lines, valid_lines


def sigmoid(z):
    return 1 / (1 + math.exp(-z))


def best(scored, k):
    """The first k of (score, item), compared to twelve decimals."""
    return [i for _, i in sorted((-round(s, 12), i) for s, i in scored)[:k]]


@pytest.mark.parametrize("shift", [0.0, 9.0])
def test_first_unowned_equals_scoring_all_pairs(spark, shift):
    draw = np.random.default_rng(5)
    parts = {f"i{n:02}": float(p) for n, p in enumerate(draw.choice([0.0, 0.1, 0.25, -0.3], 60))}
    # Parts that some users' scores tell apart and others' don't, and true ties.
    parts |= {"t3": 0.5, "t1": 0.5 - 5e-12, "t2": 0.5 - 9e-12, "t0": 0.5 - 1e-17, "t4": 0.4}
    users = {f"u{n}": float(p) + shift for n, p in enumerate(draw.normal(size=30))}
    owned = {u: set(draw.choice(sorted(parts), draw.integers(0, 40))) for u in users}
    owned |= {"u0": set(parts), "u1": set(sorted(parts)[1:]), "u2": set()}
    pairs = [(u, i) for u, own in owned.items() for i in own]
    found = defaultdict(list)
    for r in first_unowned(
        spark.createDataFrame(list(users.items()), "user string, part double"),
        spark.createDataFrame(list(parts.items()), "item string, part double"),
        spark.createDataFrame(pairs, "user string, item string"), 10,
    ).orderBy("user", "rank").collect():
        found[r["user"]].append(r["item"])
        assert r["rank"] == len(found[r["user"]])
        assert r["score"] == pytest.approx(sigmoid(users[r["user"]] + parts[r["item"]]), abs=1e-14)
    for u, part in users.items():
        assert found[u] == best([(sigmoid(part + p), i) for i, p in parts.items() if i not in owned[u]], 10), u


def test_near_ties_leave_few_candidates(spark):
    draw = np.random.default_rng(6)
    # Parts a rounding error apart, and some that only a few users tell apart.
    parts = {f"i{n}": 0.25 + float(e) for n, e in enumerate(draw.choice([1e-16, 2e-13], 1500) * draw.integers(0, 9, 1500))}
    users = {f"u{n}": float(p) for n, p in enumerate(draw.normal(size=40))}
    owned = {u: set(draw.choice(sorted(parts), n % 7 * 5).tolist()) for n, u in enumerate(users)}
    pairs = spark.createDataFrame([(u, i) for u, own in owned.items() for i in own], "user string, item string")
    tables = [spark.createDataFrame(list(t.items()), f"{n} string, part double") for t, n in ((users, "user"), (parts, "item"))]
    rows = []

    def counted(*args):
        found, furthest = candidates(*args)
        rows.append(found.count())
        return found, furthest

    candidates, top_items._candidates = top_items._candidates, counted
    try:
        found = defaultdict(list)
        for r in first_unowned(*tables, pairs, 10).orderBy("user", "rank").collect():
            found[r["user"]].append(r["item"])
    finally:
        top_items._candidates = candidates
    for u, part in users.items():
        assert found[u] == best([(sigmoid(part + p), i) for i, p in parts.items() if i not in owned[u]], 10), u
    assert rows[0] < 200 * len(users)


@pytest.mark.parametrize("per_pass,block", [(1 << 19, 1 << 14), (16, 5)])
def test_inner_products_equal_scoring_all_pairs(spark, per_pass, block):
    draw = np.random.default_rng(8)
    users = {n: draw.normal(size=4).astype("f4") for n in range(90)} | {90: np.zeros(4, "f4")}
    items = {n: (draw.normal(size=4) * draw.exponential()).astype("f4") for n in range(70)}
    items |= {n + 70: items[n] for n in range(20)}  # equal scores for all users
    owned = {u: set(draw.choice(90, draw.integers(0, 30)).tolist()) for u in users}
    owned |= {0: set(items), 1: set(items) - {3, 5}, 2: set()}
    factors = "id int, features array<float>"
    rows = top_inner_products(
        spark.createDataFrame([(i, f.tolist()) for i, f in users.items()], factors),
        spark.createDataFrame([(i, f.tolist()) for i, f in items.items()], factors),
        spark.createDataFrame([(u, i) for u, own in owned.items() for i in own], "user int, item int"),
        10, per_pass, block,
    ).orderBy("user", "rank").collect()
    found = defaultdict(list)
    for r in rows:
        found[r["user"]].append(r["item"])
    for u, f in users.items():
        scored = [(-sum(float(a) * float(b) for a, b in zip(f, g)), i) for i, g in items.items() if i not in owned[u]]
        assert found[u] == [i for _, i in sorted(scored)[:10]], u


def test_device_recommendations(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = defaultdict(list)
    for r in recommender.device_recommendations(spark, base).orderBy("device_id", "rank").collect():
        found[r["device_id"]].append(r["hitop_id"])
    weights = {r["feature"]: r["weight"] for r in recommender.feature_weights_sgd(spark, base).collect()}
    apps = installs.app_catalog_current(spark, base).collect()
    devices = duckdb.sql(f"SELECT DISTINCT device_id, pay_ability FROM '{base}/device_apps.parquet'").fetchall()
    owned = {(r["device_id"], r["hitop_id"]) for r in installs.device_app_pairs(spark, base).collect()}
    assert len(found) == len({d for d, _ in devices})
    for device, pay in devices[:: max(1, len(devices) // 60)]:
        scored = []
        for a in apps:
            if (device, a["hitop_id"]) not in owned:
                names = [f"app={a['hitop_id']}", f"author={a['author']}", f"ver={a['sversion']}", f"charge={a['ischarge']}", f"dev={device}", f"pay={pay}"]
                scored.append((sigmoid(sum(weights.get(n, 0.0) for n in names)), a["hitop_id"]))
        assert found[device] == best(scored, 10)


def test_user_item_recommendations(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = ratings.user_item_recommendations(spark, base).collect()
    kept = ratings.kept_ratings(spark.read.parquet(f"{base}/ratings.parquet")).collect()
    rated, items = defaultdict(set), {r["item_id"] for r in kept}
    for r in kept:
        rated[r["user_id"]].add(r["item_id"])
    found = defaultdict(dict)
    for r in rows:
        found[r["user_id"]][r["rank"]] = r
    assert {u for u in rated if len(rated[u]) < len(items)} == set(found)
    for user, ranks in found.items():
        assert sorted(ranks) == list(range(1, min(10, len(items - rated[user])) + 1))
        assert not {r["item_id"] for r in ranks.values()} & rated[user]
        predictions = [ranks[i]["prediction"] for i in sorted(ranks)]
        assert predictions == sorted(predictions, reverse=True)


def test_written_lines_read_back(spark):
    # Made-up impressions with characters that have a meaning in the lines.
    rows = [(1, 1, "a b", "É"), (2, -1, "x:y", None), (3, 0, "tab\t", ";"), (4, 1, "", "v\r")]
    data = spark.createDataFrame(rows, "id int, label int, app string, dev string")
    from quarry.sources.feature_log import format_lines

    lines = format_lines(data, "id", data["label"], {"app": data["app"], "dev": data["dev"]})
    assert {r["id"]: r["line"] for r in lines.collect()} == {1: "1\tapp=a b:1;dev=É:1", 2: "-1\t", 3: "-1\t", 4: "1\tapp=:1"}
    back = {r["line_id"]: (r["label"], r["features"]) for r in valid_lines(parse_lines(lines, "id")).collect()}
    assert back == {1: (1.0, ["app=a b", "dev=É"]), 4: (1.0, ["app="])}


def test_training_lines_of_odd_impressions(spark, tmp_path):
    # Made-up impressions: one comes twice, one without values or a known device,
    # one with an id that another impression has too.
    fields = "sample_id long, event_local_time string, label int, hitop_id string, device_id string, screen string, author string, sversion string, ischarge int, mnc string"
    first = (1, "2024-01-01", 1, "a", "d1", "s", "x:y", "v 1", 0, "n")
    rows = [first, first, (2, "2024-01-01", 0, None, None, None, None, None, None, None), (3, "2024-01-02", 0, "b", "d2", None, "", None, 1, None), (3, "2024-01-03", 0, "b", "d2", None, "", None, 1, None)]
    devices = [("d1", "high"), ("d1", "high"), ("d2", None)]
    expected = [(1, "1\tapp=a:1;dev=d1:1;screen=s:1;pay=high:1;ver=v 1:1;charge=0:1;net=n:1"), (2, "-1\t")] + 2 * [(3, "-1\tapp=b:1;dev=d2:1;author=:1;charge=1:1")]
    for name, impressions, lines in (("odd", rows, expected), ("empty", [], [])):
        base, target = f"{tmp_path}/{name}", f"{tmp_path}/{name}_lines"
        spark.createDataFrame(impressions, fields).write.parquet(f"{base}/app_samples.parquet")
        spark.createDataFrame(devices, "device_id string, pay_ability string").write.parquet(f"{base}/device_apps.parquet")
        assert sorted(map(tuple, recommender.recommender_training_lines(spark, base, target).collect())) == lines
        assert sorted(r["value"] for r in spark.read.text(target).collect()) == sorted(x for _, x in lines)


def test_holdout_equals_a_numpy_replay(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = {r["sample_id"]: r["line"] for r in recommender.recommender_training_lines(spark, base).collect()}
    days = dict(duckdb.sql(f"SELECT sample_id, event_local_time::TIMESTAMP::DATE FROM '{base}/app_samples.parquet'").fetchall())
    last = max(days.values())
    assert isinstance(last, dt.date) and set(days) == set(lines)
    rows = [(days[i] == last, l.split("\t")[0] == "1", {f[:-2] for f in l.split("\t")[1].split(";")}) for i, l in lines.items()]
    names = {f: i for i, f in enumerate(sorted({f for test, _, fs in rows if not test for f in fs}))}
    x, y = np.zeros((len(rows), len(names))), np.array([r[1] for r in rows], float)
    for i, (_, _, fs) in enumerate(rows):
        x[i, [names[f] for f in fs if f in names]] = 1
    test = np.array([r[0] for r in rows])
    w, n = np.zeros(len(names)), (~test).sum()
    for t in range(1, 11):
        w -= 0.1 / math.sqrt(t) * ((1 / (1 + np.exp(-x[~test] @ w)) - y[~test]) @ x[~test]) / n
    score = np.round(x[test] @ w, 13)
    ranks = np.array([(score < s).sum() + ((score == s).sum() + 1) / 2 for s in score])
    m = y[test].sum()
    auc = (ranks[y[test] == 1].sum() - m * (m + 1) / 2) / (m * (test.sum() - m))
    got = recommender.install_model_holdout(spark, base).first()
    assert (got["train_rows"], got["test_rows"]) == (n, test.sum())
    assert got["accuracy"] == pytest.approx(((score > 0) == (y[test] == 1)).mean())
    assert got["auc"] == pytest.approx(auc, abs=1e-4)


@pytest.mark.parametrize("block", [1, 40, 1 << 21])
def test_weights_do_not_depend_on_blocks(spark, block):
    draw = np.random.default_rng(3)
    x = draw.random((60, 30)) < 0.2
    x[:, 0], x[5], x[:, 29] = True, False, False  # a slot of all rows, a row without slots, a slot without rows
    y = (draw.random(60) < 0.4).astype(float)
    w = np.zeros(30)
    for t in range(1, 5):
        w -= 0.5 / np.sqrt(t) / 60 * (1 / (1 + np.exp(-(x @ w))) - y) @ x
    rows = [(np.flatnonzero(r).tolist(), float(v)) for r, v in zip(x, y)]
    df = spark.createDataFrame(rows, "slots array<int>, y double").repartition(3)
    slots = spark.range(30).selectExpr("cast(id as int) as index")
    found = {r["index"]: r["weight"] for r in sparse_logistic_gd(df, "slots", "y", slots, 4, 0.5, block).collect()}
    assert [found[i] for i in range(30)] == pytest.approx(w.tolist(), rel=1e-12, abs=1e-15)


@pytest.mark.parametrize("block", [1 << 21, 40])
def test_multi_hot_rows_keep_their_slots_in_blocks_of_any_size(spark, block):
    draw = np.random.default_rng(3)
    names = [f"n{i}" for i in range(50)]
    lines = [(i % 90 or None, float(i % 2), draw.choice(names, draw.integers(0, 9)).tolist()) for i in range(120)]
    lines += [(200, 1.0, ["new"]), (201, 0.0, ["new", "n3", "n3", ""])]
    slots = {n: i for i, n in enumerate(names[:45])}
    rows = spark.createDataFrame(lines, "id long, label double, names array<string>").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        found = multi_hot(rows, "names", spark.createDataFrame(list(slots.items()), "feature string, index int"), block)
        packed = _packed(rows, block).select("_names").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(packed) == 3 if block > 500 else len(packed) > 6
    assert all(len(r["_names"]) == len(set(r["_names"])) for r in packed)
    assert found.dtypes == [("id", "bigint"), ("label", "double"), ("indices", "array<int>")]
    expected = [(i, y, sorted({slots[n] for n in own if n in slots})) for i, y, own in lines]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr(r) for r in expected if r[2])
