"""Text jobs: token counts, n-grams, hashed term counts, TF-IDF and a hashed
bag-of-words document classifier."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..evaluation.multiclass import accuracy, commonest_share
from ..functions.text import ngrams, whitespace_tokens, word_tokens
from ..operators.relational import own_exchange
from ..session import report, scratch_dir, spread
from ..tables import read_table


def _people(spark, base_dir):
    return read_table(spark, base_dir, "person_records")


def bio_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace tokens and word-character tokens per bio."""
    p = _people(spark, base_dir)
    null = F.col("bio").isNull()
    return p.select(
        "person_id",
        F.when(null, F.lit(None)).otherwise(F.size(whitespace_tokens("bio"))).cast("int").alias("tokens"),
        F.when(null, F.lit(None)).otherwise(F.size(word_tokens("bio"))).cast("int").alias("regex_tokens"),
    )


BIO_TOKEN_COUNTS_SQL = r"""
SELECT person_id,
  CAST(len(regexp_split_to_array(regexp_replace(lower(bio), '\s+$', ''), '\s')) AS INTEGER) AS tokens,
  CAST(len(list_filter(regexp_split_to_array(lower(bio), '[^a-z0-9_]'), lambda t: t <> '')) AS INTEGER) AS regex_tokens
FROM person_records
"""


def bio_ngrams(spark: SparkSession, base_dir: str, n: int = 6) -> DataFrame:
    """Word 6-grams of each bio (lower-cased whitespace tokens)."""
    p = _people(spark, base_dir)
    return p.select("person_id", ngrams(whitespace_tokens("bio"), n).alias("ngrams"))


BIO_NGRAMS_SQL = r"""
WITH t AS (SELECT person_id, bio, regexp_split_to_array(regexp_replace(lower(bio), '\s+$', ''), '\s') AS toks FROM person_records)
SELECT person_id, CASE WHEN bio IS NULL THEN NULL WHEN len(toks) < 6 THEN []
       ELSE list_transform(range(1, len(toks) - 4), lambda i: array_to_string(toks[i:i + 5], ' ')) END AS ngrams FROM t
"""


def bio_hashing_tf(spark: SparkSession, base_dir: str, buckets: int = 1000) -> DataFrame:
    """Term counts per bio in 1,000 MurmurHash3 buckets, one row per used bucket."""
    p = _people(spark, base_dir).where(F.col("bio").isNotNull()).select("person_id", whitespace_tokens("bio").alias("tokens"))
    tf = HashingTF(numFeatures=buckets, inputCol="tokens", outputCol="tf").transform(p)
    cells = tf.select("person_id", F.posexplode(vector_to_array("tf")).alias("bucket", "count"))
    return cells.where(F.col("count") > 0).select("person_id", F.col("bucket").cast("int"), "count")


def bio_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """tf * ln((N + 1) / (df + 1)) per bio and term, and the same zeroed for
    terms in fewer than two bios."""
    p = _people(spark, base_dir).where(F.col("bio").isNotNull())
    n_docs = p.count()
    terms = p.select("person_id", F.explode(whitespace_tokens("bio")).alias("term"))
    tf = terms.groupBy("person_id", "term").agg(F.count(F.lit(1)).cast("double").alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(n_docs + 1.0) / (F.col("df") + 1.0))
    # Sizes are guessed from the files, before bios are split into terms, so a
    # broadcast could take every term of every bio through the driver.
    out = tf.join(own_exchange(df, "term").hint("merge"), "term").select("person_id", "term", "tf", (F.col("tf") * idf).alias("tfidf"), "df")
    return out.select("person_id", "term", "tf", "tfidf",
                      F.when(F.col("df") >= 2, F.col("tfidf")).otherwise(F.lit(0.0)).alias("tfidf_min2"))


BIO_TFIDF_SQL = r"""
WITH p AS (SELECT person_id, regexp_split_to_array(regexp_replace(lower(bio), '\s+$', ''), '\s') AS toks
           FROM person_records WHERE bio IS NOT NULL),
t AS (SELECT person_id, unnest(toks) AS term FROM p),
tf AS (SELECT person_id, term, CAST(COUNT(*) AS DOUBLE) AS tf FROM t GROUP BY person_id, term),
d AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM p)
SELECT tf.person_id, tf.term, tf.tf, tf.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS tfidf,
       CASE WHEN d.df >= 2 THEN tf.tf * ln((n.n + 1.0) / (d.df + 1.0)) ELSE 0.0 END AS tfidf_min2
FROM tf JOIN d ON tf.term = d.term, n
"""


def document_text_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hashed word counts and logistic regression fitted on labelled
    documents, stored as one model, scoring the unlabelled documents."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = read_table(spark, base_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    labels = labels.where(F.col("label").isNotNull())  # the others are to be scored
    train = spread(docs.join(labels, "doc_id")).persist()
    todo = spread(docs.join(labels, "doc_id", "left_anti"))
    pipeline = Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="words"),
        HashingTF(numFeatures=1000, inputCol="words", outputCol="features"),
        LogisticRegression(maxIter=10, regParam=0.001),
    ])
    try:
        model = pipeline.fit(train)
        target = out_dir or scratch_dir(spark, "document_text_classifier")
        model.write().overwrite().save(target)
        fitted = model.transform(train)
        report("document_text_classifier", model=target, training_accuracy=accuracy(fitted, "label", "prediction"),
               commonest_share=commonest_share(train, "label"))
    finally:
        train.unpersist()
    out = model.transform(todo)
    return out.select("doc_id", vector_to_array("probability")[1].alias("probability"), "prediction")


def bio_token_counts_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whitespace token count of bio_token_counts through a scalar pandas UDF."""
    from ..functions.udfs import whitespace_token_count

    return _people(spark, base_dir).select("person_id", whitespace_token_count("bio").alias("tokens"))


BIO_TOKEN_COUNTS_UDF_SQL = r"""
SELECT person_id, CAST(len(regexp_split_to_array(regexp_replace(lower(bio), '\s+$', ''), '\s')) AS INTEGER) AS tokens
FROM person_records
"""
