"""App-install recommender over the feature log: parsing, a dense feature
dictionary, multi-hot rows, ten plain logistic gradient steps, and the
rank-sum area under the ROC curve of the trained scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..evaluation.binary import areas
from ..features.multi_hot import multi_hot
from ..models.sgd import sparse_logistic_gd, sparse_scores
from ..models.top_items import first_unowned
from ..operators.ordering import dense_index
from ..operators.relational import own_exchange
from ..session import materialize, report, scratch_dir
from ..sources.feature_log import format_lines, invalid_lines, parse_lines, valid_lines
from ..tables import read_table
from .installs import app_catalog_current, device_app_pairs


def _parsed(spark, base_dir):
    return parse_lines(read_table(spark, base_dir, "feature_log"))


def feature_log_parse(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid lines as (line_id, 0/1 label, feature names); invalid lines are
    written aside with their reason."""
    parsed = _parsed(spark, base_dir)
    target = quarantine_dir or scratch_dir(spark, "feature_log_quarantine")
    invalid_lines(parsed).write.mode("overwrite").parquet(target)
    report("feature_log_parse", quarantine=target)
    return valid_lines(parsed)


FEATURE_LOG_PARSE_SQL = r"""
WITH p AS (
  SELECT line_id, line, instr(line, chr(9)) AS tab FROM feature_log),
q AS (
  SELECT line_id, tab, CASE WHEN tab > 0 THEN substr(line, 1, tab - 1) END AS lab,
         list_filter(string_split(substr(line, tab + 1), ';'), lambda x: x <> '') AS items
  FROM p WHERE line IS NOT NULL AND line <> '')
SELECT line_id, CASE WHEN lab = '1' THEN 1.0 ELSE 0.0 END AS label,
       list_transform(items, lambda x: split_part(x, ':', 1)) AS features
FROM q WHERE tab > 0 AND lab IN ('1', '-1') AND len(items) > 0
"""


def _dictionary(valid: DataFrame) -> DataFrame:
    names = valid.select(F.explode("features").alias("feature"))
    return dense_index(names, "feature", "index")


def feature_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct feature names of valid lines, indexed 0..n-1 in code-point order."""
    return _dictionary(valid_lines(_parsed(spark, base_dir)))


FEATURE_DICTIONARY_SQL = f"""
WITH v AS ({FEATURE_LOG_PARSE_SQL}),
n AS (SELECT DISTINCT unnest(features) AS feature FROM v)
SELECT feature, CAST(ROW_NUMBER() OVER (ORDER BY feature) - 1 AS INTEGER) AS index FROM n
"""


def _encoded(spark, base_dir):
    valid = valid_lines(_parsed(spark, base_dir))
    dictionary = materialize(_dictionary(valid))
    return multi_hot(valid, "features", dictionary), dictionary


def feature_multi_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid line as sorted, repeat-free dictionary slots set to 1.0."""
    rows, dictionary = _encoded(spark, base_dir)
    return rows.select("*", F.lit(dictionary.count()).cast("int").alias("size"))


FEATURE_MULTI_HOT_SQL = f"""
WITH v AS ({FEATURE_LOG_PARSE_SQL}),
d AS ({FEATURE_DICTIONARY_SQL}),
e AS (SELECT line_id, label, unnest(list_distinct(features)) AS feature FROM v)
SELECT e.line_id, e.label, list_sort(list(d.index)) AS indices,
       CAST((SELECT COUNT(*) FROM d) AS INTEGER) AS size
FROM e JOIN d ON e.feature = d.feature GROUP BY e.line_id, e.label
"""


def _trained(spark, base_dir, steps=10, step=0.1):
    rows, dictionary = _encoded(spark, base_dir)
    return rows, dictionary, sparse_logistic_gd(rows, "indices", "label", dictionary, steps, step)


def feature_weights_sgd(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten plain logistic gradient steps on multi-hot lines; one weight per
    feature name, also exported as ``name<TAB>weight`` text."""
    _, dictionary, weights = _trained(spark, base_dir)
    named = dictionary.join(weights, "index").select("feature", "weight")
    target = out_dir or scratch_dir(spark, "feature_weights")
    named.select(F.concat_ws("\t", "feature", F.col("weight").cast("string"))).write.mode("overwrite").text(target)
    report("feature_weights_sgd", export=target)
    return named


def feature_weights_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank-sum ROC area of sigmoid(w . x) over the training lines."""
    rows, _, weights = _trained(spark, base_dir)
    scored = materialize(sparse_scores(rows, ["line_id", "label"], "indices", weights))
    res = areas(scored, "score", "label")
    return res.select(F.col("rank_sum_auc").alias("auc"), "positives", "negatives")


def _listing_names(listing: DataFrame) -> dict[str, Column]:
    return {"app": listing["hitop_id"], "author": listing["author"], "ver": listing["sversion"], "charge": listing["ischarge"]}


def _summed_weights(rows: DataFrame, key: str, names: dict[str, Column], weights: DataFrame) -> DataFrame:
    """(key, part): the weights of each row's feature names, summed in their
    order; names without a weight and null values add nothing."""
    items = [F.struct(F.lit(i).alias("i"), F.concat(F.lit(f"{n}="), v.cast("string")).alias("feature")) for i, (n, v) in enumerate(names.items())]
    long = rows.select(key, F.inline(F.array(*items)))
    found = long.join(own_exchange(weights, "feature"), "feature", "left").groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("i", F.coalesce("weight", F.lit(0.0)).alias("w")))).alias("found")
    )
    return found.select(key, F.aggregate("found", F.lit(0.0), lambda total, x: total + x["w"]).alias("part"))


def device_recommendations(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ten catalog apps each device lacks that the install model scores highest."""
    weights = materialize(feature_weights_sgd(spark, base_dir))
    listing = app_catalog_current(spark, base_dir)
    devices = read_table(spark, base_dir, "device_apps").select("device_id", "pay_ability").distinct()
    names = {"dev": devices["device_id"], "pay": devices["pay_ability"]}
    found = first_unowned(
        _summed_weights(devices, "device_id", names, weights).withColumnRenamed("device_id", "user"),
        _summed_weights(listing, "hitop_id", _listing_names(listing), weights).withColumnRenamed("hitop_id", "item"),
        device_app_pairs(spark, base_dir).where("in_catalog").select(F.col("device_id").alias("user"), F.col("hitop_id").alias("item")),
        k,
    )
    return found.select(F.col("user").alias("device_id"), "rank", F.col("item").alias("hitop_id"), "score")


def _impression_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sample_id, event_local_time, line) of every impression."""
    kept = ["sample_id", "event_local_time", "label", "hitop_id", "device_id", "screen", "author", "sversion", "ischarge", "mnc"]
    samples = read_table(spark, base_dir, "app_samples").select(*kept).distinct()
    devices = read_table(spark, base_dir, "device_apps").select("device_id", "pay_ability").distinct()
    rows = samples.join(own_exchange(devices, "device_id"), "device_id", "left")
    columns = {
        "app": "hitop_id", "dev": "device_id", "screen": "screen", "author": "author", "pay": "pay_ability",
        "ver": "sversion", "charge": "ischarge", "net": "mnc",
    }
    rows = rows.withColumn("id", F.struct("sample_id", "event_local_time"))
    return format_lines(rows, "id", F.col("label"), {n: F.col(c) for n, c in columns.items()}).select("id.*", "line")


def recommender_training_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Impressions as the lines that the install model is trained on, also
    written as text files."""
    # Stored with their ids, so that impressions and devices are joined once for
    # both the text files and the result.
    stored = scratch_dir(spark, "impression_lines")
    _impression_lines(spark, base_dir).select("sample_id", "line").write.parquet(stored)
    lines = spark.read.parquet(stored)
    target = out_dir or scratch_dir(spark, "training_lines")
    lines.select("line").write.mode("overwrite").text(target)
    report("recommender_training_lines", path=target)
    return lines


RECOMMENDER_TRAINING_LINES_SQL = """
WITH s AS (SELECT DISTINCT ON (sample_id) * FROM app_samples),
d AS (SELECT DISTINCT device_id, pay_ability FROM device_apps),
v AS (SELECT s.sample_id, s.label, unnest([
        {'i': 1, 'name': 'app', 'value': s.hitop_id}, {'i': 2, 'name': 'dev', 'value': s.device_id},
        {'i': 3, 'name': 'screen', 'value': s.screen}, {'i': 4, 'name': 'author', 'value': s.author},
        {'i': 5, 'name': 'pay', 'value': d.pay_ability}, {'i': 6, 'name': 'ver', 'value': s.sversion},
        {'i': 7, 'name': 'charge', 'value': CAST(s.ischarge AS VARCHAR)}, {'i': 8, 'name': 'net', 'value': s.mnc}]) AS f
      FROM s LEFT JOIN d ON s.device_id = d.device_id)
SELECT sample_id, CASE WHEN label = 1 THEN '1' ELSE '-1' END || chr(9) || coalesce(string_agg(
         f.name || '=' || f.value || ':1', ';' ORDER BY f.i)
         FILTER (WHERE f.value IS NOT NULL AND NOT regexp_matches(f.value, '[\\t\\n\\r:;]')), '') AS line
FROM v GROUP BY sample_id, label
"""


def install_model_holdout(spark: SparkSession, base_dir: str, steps: int = 10, step: float = 0.1) -> DataFrame:
    """Accuracy and ROC area of the install model on the latest day, learnt
    from the days before."""
    lines = _impression_lines(spark, base_dir).withColumn("day", F.to_date("event_local_time"))
    last = lines.agg(F.max("day")).first()[0]
    parsed = valid_lines(parse_lines(lines.withColumn("id", F.struct("sample_id", (F.col("day") == F.lit(last)).alias("test"))), "id"))
    rows = materialize(parsed.select("line_id.*", "label", "features"))
    train, test = rows.where("not test"), rows.where("test")
    dictionary = materialize(_dictionary(train))
    weights = sparse_logistic_gd(multi_hot(train.select("sample_id", "label", "features"), "features", dictionary), "indices", "label", dictionary, steps, step)
    # Lines whose names are all new keep a score, that of no evidence.
    known = test.select("sample_id", "label").join(multi_hot(test.select("sample_id", "features"), "features", dictionary), "sample_id", "left")
    scored = materialize(sparse_scores(known, ["sample_id", "label"], "indices", weights))
    trained = train.count()
    right = F.avg(((F.col("score") > 0.5) == (F.col("label") == 1)).cast("double"))
    counts = scored.agg(F.count("*").alias("test_rows"), right.alias("accuracy"))
    auc = areas(scored, "score", "label").select(F.col("rank_sum_auc").alias("auc"))
    seen = F.lit(trained > 0)
    return counts.join(auc, how="cross").select(
        F.lit(trained).cast("bigint").alias("train_rows"), "test_rows",
        F.when(seen, F.col("accuracy")).alias("accuracy"), F.when(seen, F.col("auc")).alias("auc"),
    )
