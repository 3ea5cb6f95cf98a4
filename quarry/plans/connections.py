"""Jobs over captured network connection records.

``x`` below is the 34-slot continuous feature vector of a record (see
``connection_vectors``); records with any of those columns null have no x.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark import StorageLevel

from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    DCT, PCA, IndexToString, OneHotEncoder, SQLTransformer, StandardScaler,
    StandardScalerModel, StringIndexer, VectorIndexer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..evaluation.hypothesis import goodness_of_fit_uniform, independence_tests
from ..evaluation.multiclass import accuracy, commonest_share
from ..features.connections import (
    CONTINUOUS, MIXED_NUMERIC, MIXED_SYMBOLIC, attack_target, connection_vectors,
)
from ..features import scaling
from ..functions.random import keyed_normal
from ..functions.vectors import (
    all_not_null, argmin, divide_unless_zero, l1_norm, max_abs, project, project_batched,
    squared_distances, squared_distances_batched,
)
from ..models.distance import ClusterDistanceFeatures
from ..models.intrusion import IntrusionModel, test_error
from ..models.sgd import least_squares_gd
from ..operators.checksum import fingerprint
from ..operators.relational import distinct_values_per_column
from ..operators.sampling import train_test
from ..session import job_database, materialize, report, scratch_dir, spread, stable_dir
from ..sources.names_file import names_layout
from ..tables import read_table

SPLIT_SEED = 42
N = len(CONTINUOUS)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All connection records."""
    return read_table(spark, base_dir, "conn_records")


def vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete records with their 34-slot continuous vector (conn_id, label, features)."""
    return connection_vectors(records(spark, base_dir))


def _vec(df: DataFrame, col: str = "features", out: str = "x") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(col)))


def _labelled(spark, base_dir):
    return spread(vectors(spark, base_dir).where(F.col("label").isNotNull()))


def _split(df: DataFrame, seed: int = SPLIT_SEED):
    return train_test(df, seed, ["conn_id"], 0.7)


def _config_dir(spark, name: str, base_dir: str) -> str:
    digest = hashlib.sha1(base_dir.encode()).hexdigest()[:10]
    return stable_dir(spark, f"models/{name}-{digest}")


# ---------------------------------------------------------------- layout, I/O

def conn_names_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed record layout derived from the names file, label appended."""
    return names_layout(read_table(spark, base_dir, "conn_names"))


NAMES_SCHEMA_SQL = """
WITH b AS (SELECT line_no, line FROM conn_names WHERE line_no <> (SELECT min(line_no) FROM conn_names)),
p AS (SELECT line_no, trim(split_part(line, ':', 1)) AS column_name, trim(substr(line, instr(line, ':') + 1)) AS kind FROM b)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY line_no) - 1 AS INTEGER) AS position, column_name,
       CASE kind WHEN 'continuous.' THEN 'float' WHEN 'symbolic.' THEN 'string' END AS data_type FROM p
UNION ALL SELECT CAST((SELECT COUNT(*) FROM b) AS INTEGER), 'label', 'string'
"""


def conn_label_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records per traffic label, rarest first, also written as headerless CSV."""
    counts = records(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    ordered = counts.orderBy(F.col("count").asc(), F.col("label").asc_nulls_first())
    target = out_dir or scratch_dir(spark, "conn_label_counts")
    ordered.write.mode("overwrite").csv(target)
    report("conn_label_counts", csv=target)
    return ordered


LABEL_COUNTS_SQL = """
SELECT label, COUNT(*) AS count FROM conn_records GROUP BY label
ORDER BY count ASC, label ASC NULLS FIRST
"""


def conn_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct values of each one-hot encoded symbolic column, null included."""
    return distinct_values_per_column(records(spark, base_dir), MIXED_SYMBOLIC)


CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT COUNT(*) FROM (SELECT DISTINCT {c} FROM conn_records)) AS distinct_values"
    for c in MIXED_SYMBOLIC
)


def conn_daily_partitions(spark: SparkSession, base_dir: str, table: str = "conn_daily") -> DataFrame:
    """Records stored as a table partitioned by UTC capture day (partitions
    derived from the data), read back and counted per partition."""
    db = job_database(spark)
    day = F.date_from_unix_date(F.floor(F.unix_micros("captured_at") / F.lit(86_400_000_000)).cast("int"))
    data = records(spark, base_dir).withColumn("capture_date", day)
    data.write.mode("overwrite").partitionBy("capture_date").format("parquet").saveAsTable(f"{db}.{table}")
    stored = spark.table(f"{db}.{table}")
    return stored.groupBy("capture_date").agg(F.count(F.lit(1)).alias("rows"))


DAILY_PARTITIONS_SQL = """
SELECT CAST(captured_at AT TIME ZONE 'UTC' AS DATE) AS capture_date, COUNT(*) AS rows
FROM conn_records GROUP BY 1
"""


# ------------------------------------------------------------ vector features

def conn_vector_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 34 continuous columns as one double vector per complete record."""
    return vectors(spark, base_dir).select("conn_id", "features")


_X_SQL = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in CONTINUOUS) + "]"
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL" for c in CONTINUOUS)
VECTOR_ASSEMBLE_SQL = f"SELECT conn_id, {_X_SQL} AS features FROM conn_records WHERE {_COMPLETE_SQL}"


def conn_standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """x / s and (x - m) / s with slot means and sample standard deviations."""
    v = vectors(spark, base_dir)
    st = scaling.slot_stats(v, "features", N, ["mean", "std"])
    return v.select(
        "conn_id",
        scaling.standard_scale("features", st["mean"], st["std"], False).alias("scaled"),
        scaling.standard_scale("features", st["mean"], st["std"], True).alias("centred"),
    )


def _slot_sql(expr_fn) -> str:
    return "[" + ", ".join(expr_fn(c) for c in CONTINUOUS) + "]"


STANDARD_SCALE_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL}),
s AS (SELECT {', '.join(f'avg(features[{i + 1}]) AS m{i}, stddev_samp(features[{i + 1}]) AS s{i}' for i in range(N))} FROM v)
SELECT conn_id,
  [{', '.join(f'CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE features[{i + 1}] / s{i} END' for i in range(N))}] AS scaled,
  [{', '.join(f'CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE (features[{i + 1}] - m{i}) / s{i} END' for i in range(N))}] AS centred
FROM v, s
"""


def conn_scale_from_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardise with supplied statistics: mean 1.0, deviation i + 1 for slot i."""
    v = vectors(spark, base_dir)
    mean = [1.0] * N
    std = [float(i + 1) for i in range(N)]
    return v.select("conn_id", scaling.fixed_standardise("features", mean, std).alias("standardised"))


SCALE_FROM_STATS_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL})
SELECT conn_id, [{', '.join(f'(features[{i + 1}] - 1.0) / {i + 1}.0' for i in range(N))}] AS standardised FROM v
"""


def conn_min_max_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each slot rescaled to [0, 1] by its minimum and maximum; a constant slot gives 0.5."""
    v = vectors(spark, base_dir)
    st = scaling.slot_stats(v, "features", N, ["min", "max"])
    return v.select("conn_id", scaling.min_max_scale("features", st["min"], st["max"]).alias("rescaled"))


MIN_MAX_SCALE_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL}),
s AS (SELECT {', '.join(f'min(features[{i + 1}]) AS lo{i}, max(features[{i + 1}]) AS hi{i}' for i in range(N))} FROM v)
SELECT conn_id,
  [{', '.join(f'CASE WHEN hi{i} = lo{i} THEN 0.5 ELSE (features[{i + 1}] - lo{i}) / (hi{i} - lo{i}) END' for i in range(N))}] AS rescaled
FROM v, s
"""


def conn_max_abs_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each slot divided by its largest magnitude; an all-zero slot gives 0.0."""
    v = vectors(spark, base_dir)
    st = scaling.slot_stats(v, "features", N, ["maxabs"])
    return v.select("conn_id", scaling.max_abs_scale("features", st["maxabs"]).alias("maxabs"))


MAX_ABS_SCALE_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL}),
s AS (SELECT {', '.join(f'max(abs(features[{i + 1}])) AS a{i}' for i in range(N))} FROM v)
SELECT conn_id, [{', '.join(f'CASE WHEN a{i} = 0 THEN 0.0 ELSE features[{i + 1}] / a{i} END' for i in range(N))}] AS maxabs
FROM v, s
"""


def conn_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit L1 and unit maximum norm per record; all-zero vectors unchanged."""
    v = vectors(spark, base_dir)
    return v.select(
        "conn_id",
        divide_unless_zero("features", l1_norm("features")).alias("l1"),
        divide_unless_zero("features", max_abs("features")).alias("linf"),
    )


NORMALIZE_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL}),
n AS (SELECT conn_id, features,
        list_sum(list_transform(features, lambda e: abs(e))) AS l1n,
        list_max(list_transform(features, lambda e: abs(e))) AS mx FROM v)
SELECT conn_id,
  CASE WHEN l1n = 0 THEN features ELSE list_transform(features, lambda e: e / l1n) END AS l1,
  CASE WHEN mx = 0 THEN features ELSE list_transform(features, lambda e: e / mx) END AS linf
FROM n
"""


def conn_elementwise_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """(0 * duration, 1 * src_bytes, 2 * dst_bytes)."""
    cols = ["duration", "src_bytes", "dst_bytes"]
    weights = [0.0, 1.0, 2.0]
    r = records(spark, base_dir).where(all_not_null(cols))
    return r.select("conn_id", F.array(*[F.col(c).cast("double") * F.lit(w) for c, w in zip(cols, weights)]).alias("product"))


ELEMENTWISE_PRODUCT_SQL = """
SELECT conn_id, [0.0 * CAST(duration AS DOUBLE), 1.0 * CAST(src_bytes AS DOUBLE), 2.0 * CAST(dst_bytes AS DOUBLE)] AS product
FROM conn_records WHERE duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
"""


def conn_polynomial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree-2 expansion (x, x^2, y, xy, y^2) of two error rates."""
    r = records(spark, base_dir).where(all_not_null(["serror_rate", "rerror_rate"]))
    x, y = F.col("serror_rate").cast("double"), F.col("rerror_rate").cast("double")
    return r.select("conn_id", F.array(x, x * x, y, x * y, y * y).alias("expanded"))


POLYNOMIAL_SQL = """
WITH r AS (SELECT conn_id, CAST(serror_rate AS DOUBLE) AS x, CAST(rerror_rate AS DOUBLE) AS y
           FROM conn_records WHERE serror_rate IS NOT NULL AND rerror_rate IS NOT NULL)
SELECT conn_id, [x, x * x, y, x * y, y * y] AS expanded FROM r
"""

_INTERACT_A = ["serror_rate", "rerror_rate", "same_srv_rate"]
_INTERACT_B = ["dst_host_serror_rate", "dst_host_rerror_rate", "dst_host_same_srv_rate"]


def conn_interaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """s * a_i * b_j for the connection count s and two triples of rates."""
    cols = ["count"] + _INTERACT_A + _INTERACT_B
    r = records(spark, base_dir).where(all_not_null(cols))
    s = F.col("count").cast("double")
    prods = [s * F.col(a).cast("double") * F.col(b).cast("double") for a in _INTERACT_A for b in _INTERACT_B]
    return r.select("conn_id", F.array(*prods).alias("interacted"))


INTERACTION_SQL = (
    "SELECT conn_id, ["
    + ", ".join(f"CAST(count AS DOUBLE) * CAST({a} AS DOUBLE) * CAST({b} AS DOUBLE)" for a in _INTERACT_A for b in _INTERACT_B)
    + "] AS interacted FROM conn_records WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in ["count"] + _INTERACT_A + _INTERACT_B)
)


def conn_matrix_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """x M for the 34 x 2 matrix with columns all-ones and alternating signs."""
    matrix = [[1.0, 1.0 if i % 2 == 0 else -1.0] for i in range(N)]
    v = vectors(spark, base_dir)
    return v.select("conn_id", project("features", matrix).alias("projected"))


MATRIX_PROJECT_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL})
SELECT conn_id, [{' + '.join(f'features[{i + 1}]' for i in range(N))},
                 {' + '.join(f'{"" if i % 2 == 0 else "-"}features[{i + 1}]' for i in range(N)).replace('+ -', '- ')}] AS projected
FROM v
"""


def conn_dct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orthonormal type-II DCT of each x."""
    v = _vec(vectors(spark, base_dir))
    out = DCT(inverse=False, inputCol="x", outputCol="d").transform(v)
    return out.select("conn_id", vector_to_array("d").alias("dct"))


def _pca(spark, base_dir, k=3):
    v = _vec(vectors(spark, base_dir))
    model = PCA(k=k, inputCol="x", outputCol="p").fit(v)
    return v, model


def conn_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uncentred projection onto the top three principal components."""
    v, model = _pca(spark, base_dir)
    return model.transform(v).select("conn_id", "label", vector_to_array("p").alias("pca"))


def conn_pca_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 34 x 3 loading matrix as (slot, component, value)."""
    _, model = _pca(spark, base_dir)
    pc = model.pc.toArray()
    rows = [(i, j, float(pc[i, j])) for i in range(pc.shape[0]) for j in range(pc.shape[1])]
    return spark.createDataFrame(rows, "slot int, component int, value double")


def conn_vector_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Slot 0, then the slots named serror_rate and rerror_rate."""
    v = vectors(spark, base_dir)
    sliced = scaling.slice_slots("features", CONTINUOUS, [0], ["serror_rate", "rerror_rate"])
    return v.select("conn_id", sliced.alias("sliced"))


VECTOR_SLICE_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL})
SELECT conn_id, [features[1], features[{CONTINUOUS.index('serror_rate') + 1}], features[{CONTINUOUS.index('rerror_rate') + 1}]] AS sliced FROM v
"""


def conn_vector_index(spark: SparkSession, base_dir: str, max_categories: int = 4) -> DataFrame:
    """Slots with at most four distinct values renumbered as categories."""
    v = _vec(vectors(spark, base_dir))
    model = VectorIndexer(maxCategories=max_categories, inputCol="x", outputCol="ix").fit(v)
    slots = sorted(int(k) for k in model.categoryMaps.keys())
    return model.transform(v).select(
        "conn_id", vector_to_array("ix").alias("indexed"),
        F.array(*[F.lit(s) for s in slots]).cast("array<int>").alias("categorical_slots"),
    )


def conn_binarize_serror(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """1.0 when serror_rate > 0.5, 0.0 otherwise, null stays null."""
    s = F.col("serror_rate").cast("double")
    flag = F.when(s.isNull(), F.lit(None).cast("double")).when(s > threshold, 1.0).otherwise(0.0)
    return records(spark, base_dir).select("conn_id", flag.alias("serror_flag"))


BINARIZE_SERROR_SQL = """
SELECT conn_id, CASE WHEN serror_rate IS NULL THEN NULL WHEN serror_rate > 0.5 THEN 1.0 ELSE 0.0 END AS serror_flag
FROM conn_records
"""


def conn_service_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services numbered by falling frequency (ties by name) and decoded back."""
    r = records(spark, base_dir).where(F.col("service").isNotNull()).select("conn_id", "service")
    indexer = StringIndexer(inputCol="service", outputCol="service_index", stringOrderType="frequencyDesc").fit(r)
    indexed = indexer.transform(r)
    back = IndexToString(inputCol="service_index", outputCol="service_back", labels=indexer.labels)
    return back.transform(indexed).select("conn_id", "service", "service_index", "service_back")


SERVICE_INDEX_SQL = """
WITH f AS (SELECT service, COUNT(*) AS n FROM conn_records WHERE service IS NOT NULL GROUP BY service),
i AS (SELECT service, CAST(ROW_NUMBER() OVER (ORDER BY n DESC, service ASC) - 1 AS DOUBLE) AS service_index FROM f)
SELECT r.conn_id, r.service, i.service_index, r.service AS service_back
FROM conn_records r JOIN i ON r.service = i.service
"""


def conn_protocol_one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Protocol index by frequency, one-hot with the last category dropped."""
    r = records(spark, base_dir).select("conn_id", "protocol_type")
    idx = StringIndexer(inputCol="protocol_type", outputCol="protocol_index").fit(r)
    enc = OneHotEncoder(inputCol="protocol_index", outputCol="v", dropLast=True).fit(idx.transform(r))
    out = enc.transform(idx.transform(r))
    return out.select("conn_id", "protocol_type", "protocol_index", vector_to_array("v").alias("protocol_vec"))


def conn_sql_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """A reusable SQL stage adding the sum and product of the byte counts."""
    stage = SQLTransformer(statement="SELECT *, (v1 + v2) AS v3, (v1 * v2) AS v4 FROM __THIS__")
    r = records(spark, base_dir).select(
        "conn_id", F.col("src_bytes").cast("double").alias("v1"), F.col("dst_bytes").cast("double").alias("v2")
    )
    return stage.transform(r).select("conn_id", "v3", "v4")


SQL_STAGE_SQL = """
SELECT conn_id, CAST(src_bytes AS DOUBLE) + CAST(dst_bytes AS DOUBLE) AS v3,
       CAST(src_bytes AS DOUBLE) * CAST(dst_bytes AS DOUBLE) AS v4 FROM conn_records
"""


# ------------------------------------------------------------------ statistics

def conn_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, extremes, sample variance and non-zeros per continuous column."""
    r = records(spark, base_dir)
    aggs = []
    for c in CONTINUOUS:
        x = F.col(c).cast("double")
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.min(x).alias("min"), F.max(x).alias("max"), F.var_samp(x).alias("variance"),
            F.count(F.when(x != 0, 1)).alias("nonzeros"),
        ))
    out = r.agg(F.array(*aggs).alias("s")).select(F.inline("s"))
    return out.withColumn("variance", F.when(F.col("count") < 2, F.lit(None)).otherwise(F.col("variance")))


COLUMN_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"min(CAST({c} AS DOUBLE)) AS min, max(CAST({c} AS DOUBLE)) AS max, "
    f"CASE WHEN COUNT({c}) < 2 THEN NULL ELSE var_samp(CAST({c} AS DOUBLE)) END AS variance, "
    f"COUNT(CASE WHEN {c} <> 0 THEN 1 END) AS nonzeros FROM conn_records"
    for c in CONTINUOUS
)


def conn_corr_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of source and destination byte counts."""
    r = records(spark, base_dir).where(all_not_null(["src_bytes", "dst_bytes"]))
    x, y = F.col("src_bytes").cast("double"), F.col("dst_bytes").cast("double")
    s = r.agg(F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("c"), F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"))
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return s.select("n", F.when(ok, F.col("c")).alias("corr"))


CORR_PAIR_SQL = """
SELECT COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND var_samp(CAST(src_bytes AS DOUBLE)) > 0 AND var_samp(CAST(dst_bytes AS DOUBLE)) > 0
       THEN corr(CAST(src_bytes AS DOUBLE), CAST(dst_bytes AS DOUBLE)) END AS corr
FROM conn_records WHERE src_bytes IS NOT NULL AND dst_bytes IS NOT NULL
"""


def conn_corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of continuous columns; null
    where a column is constant."""
    v = vectors(spark, base_dir).select(array_to_vector("features").alias("x")).persist()
    try:
        if v.limit(2).count() == 2:
            corr = Correlation.corr(v, "x").first()[0].toArray()
            least, greatest = v.select(Summarizer.metrics("min", "max").summary(F.col("x")).alias("s")).select("s.min", "s.max").first()
            varied = least.toArray() < greatest.toArray()
        else:
            corr, varied = np.zeros((N, N)), np.zeros(N, bool)
    finally:
        v.unpersist()
    rows = [
        (CONTINUOUS[i], CONTINUOUS[j], float(corr[i, j]) if varied[i] and varied[j] else None)
        for i in range(N) for j in range(N)
    ]
    return spark.createDataFrame(rows, "column_i string, column_j string, corr double")


def service_chisq_goodness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square goodness of fit of service frequencies against uniform."""
    return goodness_of_fit_uniform(records(spark, base_dir), "service")


def protocol_label_chisq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square test of independence of protocol type and traffic label."""
    r = records(spark, base_dir).where(all_not_null(["protocol_type", "label"]))
    long = r.select(F.lit(0).alias("test"), "protocol_type", "label")
    return independence_tests(long, ["test"], "protocol_type", "label").select("statistic", "dof", "p_value")


def _slot_tests(spark, base_dir, bin_fn):
    v = _labelled(spark, base_dir)
    long = v.select("label", F.posexplode("features").alias("slot", "value")).select(
        "label", "slot", bin_fn(F.col("value")).alias("category")
    )
    tests = independence_tests(long, ["slot"], "category", "label")
    names = F.array(*[F.lit(c) for c in CONTINUOUS])
    return tests.select("slot", F.element_at(names, F.col("slot") + 1).alias("feature"), "statistic", "dof", "p_value")


def conn_feature_chisq(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each continuous slot against the label, every distinct value a category."""
    return _slot_tests(spark, base_dir, lambda v: v).drop("slot")


def conn_chisq_select(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten slots, binned by floor(value / 16), most dependent on the label."""
    tests = _slot_tests(spark, base_dir, lambda v: F.floor(v / 16.0))
    return tests.orderBy(F.col("p_value").asc(), F.col("slot").asc()).limit(top).drop("slot")


def normal_draws(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """One standard normal value per record, keyed by seed and record id."""
    return records(spark, base_dir).select("conn_id", keyed_normal(seed, "conn_id").alias("value"))


# ---------------------------------------------------------------- clustering

def conn_centroid_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Squared distances to each label's mean record, nearest label and cost."""
    v = vectors(spark, base_dir)
    x = F.col("features")
    means = v.where(F.col("label").isNotNull()).groupBy("label").agg(*[F.avg(x[i]).alias(f"m{i}") for i in range(N)]).collect()
    means = sorted(means, key=lambda r: r["label"])
    labels = [r["label"] for r in means]
    centres = [[r[f"m{i}"] for i in range(N)] for r in means]
    out = spread(v).select("conn_id", squared_distances_batched("features", centres).alias("distances"))
    names = F.array(*[F.lit(l) for l in labels])
    out = out.select(
        "conn_id", "distances",
        F.element_at(names, argmin("distances") + 1).alias("nearest_label"),
        F.array_min("distances").alias("min_distance"),
    )
    report("conn_centroid_distances", labels=labels, cost=out.agg(F.sum("min_distance")).first()[0])
    return out


def conn_kmeans(spark: SparkSession, base_dir: str, k: int = 2, seed: int = 1) -> DataFrame:
    """Two-group k-means; cluster and squared distances to both centres."""
    v = _vec(vectors(spark, base_dir))
    model = KMeans(k=k, seed=seed, featuresCol="x").fit(v.select("x"))
    centres = [[float(c) for c in cc] for cc in model.clusterCenters()]
    out = v.select("conn_id", squared_distances("features", centres).alias("distances"))
    out = out.select("conn_id", argmin("distances").alias("cluster"), "distances")
    report("conn_kmeans", training_cost=out.agg(F.sum(F.array_min("distances"))).first()[0], centres=centres)
    return out


def conn_cluster_features(spark: SparkSession, base_dir: str, k: int = 23, seed: int = 1,
                          out_dir: str | None = None) -> DataFrame:
    """Scaled features, squared distances to 23 centres and the cluster number
    (58 slots), with the size of each record's cluster."""
    from pyspark.ml import Pipeline

    v = _vec(vectors(spark, base_dir))
    pipeline = Pipeline(stages=[
        StandardScaler(inputCol="x", outputCol="scaled", withMean=False, withStd=True),
        ClusterDistanceFeatures(inputCol="scaled", outputCol="cf", clusterCol="cluster", k=k, seed=seed),
    ])
    v = spread(v)
    cached = v.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(cached)
    finally:
        cached.unpersist()
    target = out_dir or scratch_dir(spark, "conn_cluster_features")
    model.write().overwrite().save(f"{target}/model")
    feats = model.transform(v).select("conn_id", "label", vector_to_array("cf").alias("features"), "cluster")
    # At most k clusters: their sizes are model-sized and attach as a literal
    # map instead of a join of the table with its own aggregate.
    sizes = feats.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).orderBy("size", "cluster")
    counted = sizes.collect()
    spark.createDataFrame(counted, "cluster int, size long").write.mode("overwrite").csv(f"{target}/cluster_sizes")
    size_map = F.create_map(*[e for r in counted for e in (F.lit(r["cluster"]), F.lit(r["size"]))])
    report("conn_cluster_features", model=f"{target}/model", sizes=f"{target}/cluster_sizes")
    return feats.select("conn_id", "label", "features", "cluster",
                        F.element_at(size_map, F.col("cluster")).cast("long").alias("cluster_size"))


# ----------------------------------------------------------- intrusion models

def _intrusion(spark, base_dir, name, numeric, symbolic=()):
    if symbolic:
        cols = list(numeric) + list(symbolic)
        data = records(spark, base_dir).where(F.col("label").isNotNull() & all_not_null(cols)).select(
            "conn_id", "label", *[F.col(c).cast("double") if c in numeric else F.col(c) for c in cols]
        )
    else:
        data = records(spark, base_dir).where(F.col("label").isNotNull() & all_not_null(numeric)).select(
            "conn_id", "label", *[F.col(c).cast("double") for c in numeric]
        )
    train, test = _split(data)
    model = IntrusionModel.fit(train, numeric, symbolic)
    path = _config_dir(spark, name, base_dir)
    model.save(path)
    scored = model.transform(test).select("conn_id", "label", "predicted_label")
    test_error(scored, name, model=path, commonest_share=commonest_share(test, "label"))
    return scored


def conn_intrusion_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """10-tree forest on clustered numeric features; held-out predictions."""
    return _intrusion(spark, base_dir, "intrusion_numeric", CONTINUOUS)


def conn_intrusion_mixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same over 24 numeric and four one-hot symbolic columns."""
    return _intrusion(spark, base_dir, "intrusion_mixed", MIXED_NUMERIC, MIXED_SYMBOLIC)


def conn_intrusion_score(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score unlabelled complete records with the stored model, fitting and
    storing one from the labelled records only when none exists."""
    r = records(spark, base_dir).where(all_not_null(CONTINUOUS)).select(
        "conn_id", "label", *[F.col(c).cast("double") for c in CONTINUOUS]
    )
    path = model_dir or _config_dir(spark, "intrusion_score", base_dir)
    model, fitted = IntrusionModel.load_or_fit(path, lambda: r.where(F.col("label").isNotNull()), numeric=CONTINUOUS)
    report("conn_intrusion_score", model=path, fitted_now=fitted)
    todo = r.where(F.col("label").isNull())
    return model.transform(todo).select("conn_id", "predicted_label")


# ------------------------------------------------------------- other models

def conn_logistic_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binary elastic-net logistic regression, attack against normal."""
    v = _vec(_labelled(spark, base_dir)).withColumn("target", attack_target())
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, featuresCol="x", labelCol="target")
    model = lr.fit(v)
    report("conn_logistic_elastic_net", coefficients=model.coefficients.toArray().tolist(), intercept=model.intercept)
    out = model.transform(v)
    return out.select("conn_id", "target", vector_to_array("probability")[1].alias("probability"), "prediction")


def _class_index(v: DataFrame):
    return StringIndexer(inputCol="label", outputCol="class", stringOrderType="alphabetAsc").fit(v)


def conn_logistic_multinomial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Softmax elastic-net regression over all labels (classes in label order)."""
    v = _vec(_labelled(spark, base_dir))
    idx = _class_index(v)
    data = idx.transform(v)
    lr = LogisticRegression(family="multinomial", maxIter=10, regParam=0.3, elasticNetParam=0.8,
                            featuresCol="x", labelCol="class")
    model = lr.fit(data)
    report("conn_logistic_multinomial", classes=idx.labels,
           coefficient_matrix=model.coefficientMatrix.toArray().tolist(),
           intercept_vector=model.interceptVector.toArray().tolist())
    out = model.transform(data).withColumn("probabilities", vector_to_array("probability"))
    names = F.array(*[F.lit(l) for l in idx.labels])
    best = F.array_position(F.col("probabilities"), F.array_max("probabilities"))
    return out.select("conn_id", "label", "probabilities", F.element_at(names, best.cast("int")).alias("predicted_label"))


def conn_logistic_lbfgs(spark: SparkSession, base_dir: str, limit: int = 10_000) -> DataFrame:
    """Unpenalised, intercept-free logistic regression over the inferred
    classes, trained until it converges; an error if ``limit`` steps don't do."""
    rows = _labelled(spark, base_dir)
    matrix = scaling.decorrelation(rows, "features")
    v = _vec(rows.withColumn("features", project_batched("features", matrix)))
    idx = _class_index(v)
    data = idx.transform(v).select("conn_id", "label", "x", "class").persist()
    try:
        model = LogisticRegression(regParam=0.0, fitIntercept=False, maxIter=limit, featuresCol="x", labelCol="class").fit(data)
    finally:
        data.unpersist()
    steps = model.summary.totalIterations
    if steps >= limit:
        raise RuntimeError(f"The regression has not converged after {limit} steps")
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=idx.labels)
    out = decoder.transform(model.transform(data)).select("conn_id", "label", "predicted_label")
    report("conn_logistic_lbfgs", classes=idx.labels, iterations=steps, loss=model.summary.objectiveHistory[-1])
    return out


def conn_linear_sgd(spark: SparkSession, base_dir: str, steps: int = 100, step: float = 1e-8) -> DataFrame:
    """Least squares of dst_host_srv_count on three counts by plain gradient steps."""
    names = ["count", "srv_count", "dst_host_count"]
    r = records(spark, base_dir).where(all_not_null(names + ["dst_host_srv_count"]))
    w, mse = least_squares_gd(r, [F.col(c) for c in names], F.col("dst_host_srv_count"), steps, step)
    report("conn_linear_sgd", training_mse=mse)
    return spark.createDataFrame([(n, float(x)) for n, x in zip(names, w)], "feature string, weight double")


def conn_tree_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-5 gini tree, attack against normal, printed as text; held-out predictions."""
    v = _vec(_labelled(spark, base_dir)).withColumn("target", attack_target())
    train, test = _split(v)
    model = DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, featuresCol="x", labelCol="target").fit(train)
    out = model.transform(test).select("conn_id", "target", "prediction")
    acc = accuracy(out, "target", "prediction")
    print(model.toDebugString)
    report("conn_tree_classifier", test_error=None if acc is None else 1.0 - acc, tree=model.toDebugString)
    return out


def _srv_serror_rows(spark, base_dir):
    v = vectors(spark, base_dir)
    t = CONTINUOUS.index("srv_serror_rate")
    others = [i for i in range(N) if i != t]
    x = F.col("features")
    data = v.select("conn_id", x[t].alias("target"), array_to_vector(F.array(*[x[i] for i in others])).alias("x"))
    return _split(data)


def _mse(df, label="target", pred="prediction"):
    return df.agg(F.avg((F.col(label) - F.col(pred)) ** 2)).first()[0]


def conn_tree_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depth-5 variance tree predicting srv_serror_rate from the other slots."""
    train, test = _srv_serror_rows(spark, base_dir)
    model = DecisionTreeRegressor(impurity="variance", maxDepth=5, maxBins=32, featuresCol="x", labelCol="target").fit(train)
    out = model.transform(test).select("conn_id", "target", "prediction")
    report("conn_tree_regressor", test_mse=_mse(out))
    return out


def conn_gbt_regressor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten rounds of depth-2 boosted trees, squared loss, rate 0.1."""
    train, test = _srv_serror_rows(spark, base_dir)
    model = GBTRegressor(maxIter=10, maxDepth=2, stepSize=0.1, lossType="squared", featuresCol="x", labelCol="target").fit(train)
    out = model.transform(test).select("conn_id", "target", "prediction")
    report("conn_gbt_regressor", test_mse=_mse(out))
    return out


def conn_forest_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-tree, depth-4 forest over all labels; held-out predictions."""
    v = _vec(_labelled(spark, base_dir))
    train, test = _split(v)
    idx = StringIndexer(inputCol="label", outputCol="class").fit(train)
    model = RandomForestClassifier(numTrees=3, impurity="gini", maxDepth=4, maxBins=32,
                                   featureSubsetStrategy="auto", seed=1, featuresCol="x", labelCol="class").fit(idx.transform(train))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=idx.labels)
    out = decoder.transform(model.transform(test)).select("conn_id", "label", "predicted_label")
    acc = accuracy(out, "label", "predicted_label")
    report("conn_forest_classifier", test_error=None if acc is None else 1.0 - acc)
    return out


def conn_indexed_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label and feature indexing on all rows, a 10-tree forest on 70%, decoded
    predictions; the stepwise and single-model runs must agree."""
    from pyspark.ml import Pipeline

    v = _vec(_labelled(spark, base_dir))
    label_idx = StringIndexer(inputCol="label", outputCol="indexed_label").fit(v)
    feat_idx = VectorIndexer(inputCol="x", outputCol="indexed_features", maxCategories=4).fit(v)
    train, test = _split(v)
    # Trees are drawn by the order of rows, which a shuffle doesn't keep from one
    # run to the next; both forests must read one stored copy.
    train = materialize(train.select("label", "x"))
    forest = RandomForestClassifier(labelCol="indexed_label", featuresCol="indexed_features", numTrees=10, seed=1)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_idx.labels)

    # Stepwise.
    step_model = forest.fit(feat_idx.transform(label_idx.transform(train)))
    stepwise = decoder.transform(step_model.transform(feat_idx.transform(label_idx.transform(test))))
    # One pipeline with the same stages.
    pipe = Pipeline(stages=[label_idx, feat_idx, forest, decoder]).fit(train)
    single = pipe.transform(test).select("conn_id", "label", "predicted_label")
    cols = ["conn_id", "label", "predicted_label"]
    if fingerprint(stepwise.select(*cols), cols) != fingerprint(single, cols):
        raise RuntimeError("stepwise and single-model predictions differ")
    acc = accuracy(single, "label", "predicted_label")
    report("conn_indexed_forest", test_error=None if acc is None else 1.0 - acc, stepwise_agrees=True)
    return single


def conn_scaler_save_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit a no-centring standard scaler, save it and its definition, reload
    the fitted one and score every record."""
    v = _vec(vectors(spark, base_dir)).select("conn_id", "x")
    scaler = StandardScaler(inputCol="x", outputCol="s", withMean=False, withStd=True)
    model = scaler.fit(v)
    target = out_dir or scratch_dir(spark, "conn_scaler_save_load")
    scaler.write().overwrite().save(f"{target}/unfitted")
    model.write().overwrite().save(f"{target}/fitted")
    loaded = StandardScalerModel.load(f"{target}/fitted")
    report("conn_scaler_save_load", path=target)
    return loaded.transform(v).select("conn_id", vector_to_array("s").alias("scaled"))


SCALER_SAVE_LOAD_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL}),
s AS (SELECT {', '.join(f'stddev_samp(features[{i + 1}]) AS s{i}' for i in range(N))} FROM v)
SELECT conn_id,
  [{', '.join(f'CASE WHEN coalesce(s{i}, 0) = 0 THEN 0.0 ELSE features[{i + 1}] / s{i} END' for i in range(N))}] AS scaled
FROM v, s
"""

_LABELLED_X_SQL = f"SELECT r.conn_id, r.label, x.features FROM conn_records r JOIN ({VECTOR_ASSEMBLE_SQL}) x ON r.conn_id = x.conn_id"

CENTROID_DISTANCES_SQL = f"""
WITH v AS ({_LABELLED_X_SQL}),
c AS (SELECT label, [{', '.join(f'avg(features[{i + 1}])' for i in range(N))}] AS centre FROM v WHERE label IS NOT NULL GROUP BY label),
l AS (SELECT list(centre ORDER BY label) AS centres, list(label ORDER BY label) AS labels FROM c),
d AS (SELECT v.conn_id, l.labels,
        list_transform(l.centres, lambda c: list_sum(list_transform(range(1, {N + 1}), lambda i: (v.features[i] - c[i]) * (v.features[i] - c[i])))) AS distances
      FROM v, l)
SELECT conn_id, distances, labels[list_position(distances, list_min(distances))] AS nearest_label,
       list_min(distances) AS min_distance FROM d
"""

PROTOCOL_ONE_HOT_SQL = """
WITH f AS (SELECT protocol_type, COUNT(*) AS n FROM conn_records GROUP BY protocol_type),
i AS (SELECT protocol_type, ROW_NUMBER() OVER (ORDER BY n DESC, protocol_type) - 1 AS idx FROM f),
k AS (SELECT COUNT(*) AS k FROM f)
SELECT r.conn_id, r.protocol_type, CAST(i.idx AS DOUBLE) AS protocol_index,
       list_transform(range(0, k.k - 1), lambda s: CASE WHEN s = i.idx THEN 1.0 ELSE 0.0 END) AS protocol_vec
FROM conn_records r JOIN i ON r.protocol_type = i.protocol_type, k
"""

CORR_MATRIX_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL}),
n AS (SELECT {'[' + ', '.join(f"'{c}'" for c in CONTINUOUS) + ']'} AS names),
l AS (SELECT conn_id, unnest(range(1, {N + 1})) AS i, unnest(features) AS x FROM v),
p AS (SELECT a.i, b.i AS j, corr(a.x, b.x) AS c, stddev_samp(a.x) AS sa, stddev_samp(b.x) AS sb
      FROM l a JOIN l b ON a.conn_id = b.conn_id GROUP BY a.i, b.i)
SELECT names[i] AS column_i, names[j] AS column_j,
       CASE WHEN coalesce(sa, 0) = 0 OR coalesce(sb, 0) = 0 THEN NULL WHEN i = j THEN 1.0 ELSE c END AS corr
FROM p, n
"""

DCT_SQL = f"""
WITH v AS ({VECTOR_ASSEMBLE_SQL})
SELECT conn_id, list_transform(range(0, {N}), lambda k: (CASE WHEN k = 0 THEN sqrt(1.0 / {N}) ELSE sqrt(2.0 / {N}) END)
         * list_sum(list_transform(range(0, {N}), lambda m: features[m + 1] * cos(pi() * (m + 0.5) * k / {N})))) AS dct
FROM v
"""


def conn_scale_from_stats_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """conn_scale_from_stats through a vector-to-vector pandas UDF."""
    import numpy as np

    from ..functions.udfs import vector_udf

    mean, std = np.ones(N), np.arange(1, N + 1, dtype=float)
    scale = vector_udf(lambda v: (v - mean) / std)
    return vectors(spark, base_dir).select("conn_id", scale("features").alias("standardised"))
