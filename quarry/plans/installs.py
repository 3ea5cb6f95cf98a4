"""App store jobs: the current catalog, installed-app pairs, install rates,
impression sampling, install classifiers, and synthetic table generation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..evaluation.binary import areas
from ..models.sgd import dense_gd
from ..operators.relational import attach_group_count, latest_per_key, own_exchange, top_k
from ..operators.sampling import split_column, stratified_bernoulli, stratified_exact
from ..session import report, scratch_dir
from ..sources import generate
from ..tables import read_table

SAMPLE_FRACTIONS = {-1: 0.1, 1: 0.6}


def _samples(spark, base_dir):
    return read_table(spark, base_dir, "app_samples")


def _catalog(spark, base_dir):
    return read_table(spark, base_dir, "app_catalog")


def current_catalog(catalog: DataFrame) -> DataFrame:
    """Per app, the listing with the latest listed_at, then greatest sversion."""
    return latest_per_key(catalog, ["hitop_id"], [F.col("listed_at"), F.col("sversion")])


def app_catalog_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current listing of each app, columns unchanged."""
    return current_catalog(_catalog(spark, base_dir))


APP_CATALOG_CURRENT_SQL = """
SELECT DISTINCT ON (hitop_id) * FROM app_catalog ORDER BY hitop_id, listed_at DESC, sversion DESC
"""


def device_app_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (device, app) pairs from the comma-joined lists, flagged when
    the app is missing from the catalog."""
    apps = read_table(spark, base_dir, "device_apps").select(
        "device_id", F.explode(F.split("devid_applist", ",", -1)).alias("raw")
    )
    pairs = apps.select("device_id", F.trim("raw").alias("hitop_id")).where(F.col("hitop_id") != "").distinct()
    known = _catalog(spark, base_dir).select("hitop_id").distinct().withColumn("in_catalog", F.lit(True))
    return pairs.join(own_exchange(known, "hitop_id"), "hitop_id", "left").select(
        "device_id", "hitop_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")
    )


DEVICE_APP_PAIRS_SQL = """
WITH e AS (SELECT device_id, trim(unnest(string_split(devid_applist, ','))) AS hitop_id
           FROM device_apps WHERE devid_applist IS NOT NULL),
p AS (SELECT DISTINCT device_id, hitop_id FROM e WHERE hitop_id <> '')
SELECT device_id, hitop_id, hitop_id IN (SELECT hitop_id FROM app_catalog) AS in_catalog FROM p
"""


def _impressions(spark, base_dir):
    # Rows sharing a sample_id are exact copies, so a distinct over the
    # projected columns (a hash aggregate on keys only) leaves one row per
    # impression.
    return _samples(spark, base_dir).select("sample_id", "hitop_id", "label").distinct()


def app_install_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, installs and install rate per app, with its current name."""
    per_app = _impressions(spark, base_dir).groupBy("hitop_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum((F.col("label") == 1).cast("long")).alias("installs"),
    )
    listing = _catalog(spark, base_dir).select("hitop_id", "listed_at", "sversion", "name")
    names = current_catalog(listing).select("hitop_id", "name")
    return per_app.join(names, "hitop_id", "left").select(
        "hitop_id", "name", "impressions", "installs",
        (F.col("installs") / F.col("impressions")).alias("install_rate"),
    )


APP_INSTALL_RATE_SQL = f"""
WITH i AS (SELECT DISTINCT ON (sample_id) sample_id, hitop_id, label FROM app_samples),
a AS (SELECT hitop_id, COUNT(*) AS impressions, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS installs FROM i GROUP BY hitop_id),
c AS ({APP_CATALOG_CURRENT_SQL})
SELECT a.hitop_id, c.name, a.impressions, a.installs, a.installs / a.impressions AS install_rate
FROM a LEFT JOIN c ON a.hitop_id = c.hitop_id
"""


def app_top_installs(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten apps with most installs (ties by app id)."""
    per_app = _impressions(spark, base_dir).groupBy("hitop_id").agg(
        F.sum((F.col("label") == 1).cast("long")).alias("installs")
    )
    ranked = top_k(per_app, [F.col("installs").desc(), F.col("hitop_id").asc()], k)
    return ranked.select("rank", "hitop_id", "installs")


APP_TOP_INSTALLS_SQL = """
WITH i AS (SELECT DISTINCT ON (sample_id) sample_id, hitop_id, label FROM app_samples),
a AS (SELECT hitop_id, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS installs FROM i GROUP BY hitop_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY installs DESC, hitop_id) AS INTEGER) AS rank, hitop_id, installs
FROM a ORDER BY installs DESC, hitop_id LIMIT 10
"""


def sample_screen_group_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each impression with the number of impressions sharing its screen."""
    return attach_group_count(_samples(spark, base_dir).select("sample_id", "screen"), "screen").select(
        "sample_id", "screen", "group_count"
    )


SAMPLE_SCREEN_GROUP_SIZE_SQL = """
SELECT s.sample_id, s.screen, c.group_count FROM app_samples s
LEFT JOIN (SELECT screen, COUNT(*) AS group_count FROM app_samples WHERE screen IS NOT NULL GROUP BY screen) c
ON s.screen = c.screen
"""


def samples_stratified(spark: SparkSession, base_dir: str, seed: int = 5) -> DataFrame:
    """Bernoulli sample per label: 0.1 of label -1 rows, 0.6 of label 1 rows."""
    return stratified_bernoulli(_samples(spark, base_dir).select("sample_id", "label"), "label", SAMPLE_FRACTIONS, seed)


def samples_stratified_exact(spark: SparkSession, base_dir: str, seed: int = 5) -> DataFrame:
    """Exactly ceil(f * n) impressions per label."""
    s = _samples(spark, base_dir).select("sample_id", "label")
    return stratified_exact(s, "label", SAMPLE_FRACTIONS, seed, ["sample_id"]).select("sample_id", "label")


def samples_train_test_split(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    """Each impression labelled 'train' (0.6) or 'test' (0.4), repeatably."""
    s = _samples(spark, base_dir).select("sample_id")
    return split_column(s, {"train": 0.6, "test": 0.4}, seed, ["sample_id"]).select("sample_id", "split")


def _install_features(spark, base_dir):
    """Impressions with known stars; what else is missing counts as 0."""
    s = _samples(spark, base_dir).where(F.col("stars").isNotNull()).fillna(0, ["ischarge", "icon_count", "is_safe"])
    return s.withColumn("target", F.when(F.col("label") == 1, 1.0).otherwise(0.0))


def sample_logistic_overrides(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression refitted with merged overrides (last value wins)."""
    s = _install_features(spark, base_dir)
    data = VectorAssembler(inputCols=["stars", "ischarge", "icon_count", "is_safe"], outputCol="features").transform(s)
    lr = LogisticRegression(maxIter=10, regParam=0.01, labelCol="target")
    first = {lr.maxIter: 30}
    second = {lr.maxIter: 20, lr.regParam: 0.01, lr.threshold: 0.55, lr.probabilityCol: "my_probability"}
    model = lr.fit(data, {**first, **second})
    report("sample_logistic_overrides", max_iter=model.getOrDefault("maxIter"), threshold=model.getThreshold())
    out = model.transform(data)
    return out.select("sample_id", "target", vector_to_array("my_probability")[1].alias("my_probability"), "prediction")


SVM_FEATURES = ["stars", "ischarge", "is_safe", "icon_count"]


def sample_svm_sgd(spark: SparkSession, base_dir: str, steps: int = 100, step: float = 1.0, reg: float = 0.01) -> DataFrame:
    """Linear SVM by plain hinge-loss gradient steps with a small L2 penalty."""
    s = _install_features(spark, base_dir)
    xs = [F.col("stars") / 10.0, F.col("ischarge"), F.col("is_safe"), F.col("icon_count") / 10.0]
    w = dense_gd(s, xs, F.col("target"), "hinge", steps, step, reg)
    margin = sum((x.cast("double") * float(wj) for x, wj in zip(xs, w)), F.lit(0.0))
    roc = areas(s.select(margin.alias("margin"), "target"), "margin", "target").first()["roc_auc"]
    report("sample_svm_sgd", roc_auc=roc)
    return spark.createDataFrame([(n, float(v)) for n, v in zip(SVM_FEATURES, w)], "feature string, weight double")


def _generated(spark, base_dir, table, make, seed, mode, out_dir):
    n = read_table(spark, base_dir, table).count()
    df = make(spark, n, seed)
    target = out_dir or scratch_dir(spark, f"generated_{table}")
    generate.write_tsv(df, target, mode)
    report(f"generate_{table}", rows=n, path=target)
    return df


def app_catalog_generate(spark: SparkSession, base_dir: str, seed: int = 17, mode: str = "overwrite",
                         out_dir: str | None = None) -> DataFrame:
    """A synthetic catalog with as many rows as app_catalog, written as TSV."""
    return _generated(spark, base_dir, "app_catalog", generate.app_catalog, seed, mode, out_dir)


def device_downloads_generate(spark: SparkSession, base_dir: str, seed: int = 17, mode: str = "overwrite",
                              out_dir: str | None = None) -> DataFrame:
    """Synthetic device download lists, as many as device_apps, written as TSV."""
    return _generated(spark, base_dir, "device_apps", generate.device_downloads, seed, mode, out_dir)


def labeled_samples_generate(spark: SparkSession, base_dir: str, seed: int = 17, mode: str = "overwrite",
                             out_dir: str | None = None) -> DataFrame:
    """Synthetic labelled impressions, as many as app_samples, written as TSV."""
    return _generated(spark, base_dir, "app_samples", generate.labeled_samples, seed, mode, out_dir)
