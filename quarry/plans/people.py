"""Jobs over people and key/value records: projections with SQL null rules,
groupings, user-defined aggregates, sessions and views, partitioned and
bucketed storage, JDBC and catalog tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import first_last, space_words
from ..operators.checksum import fingerprint
from ..session import job_database, materialize, report, scratch_dir
from ..sources import catalog, jdbc
from ..tables import read_table


def _people(spark, base_dir):
    return read_table(spark, base_dir, "person_records")


def _kv(spark, base_dir):
    return read_table(spark, base_dir, "kv_pairs")


def people_age_next_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """age + 1 and age > 21, both null for a null age."""
    p = _people(spark, base_dir)
    return p.select("person_id", "name", (F.col("age") + 1).alias("age_next"), (F.col("age") > 21).alias("over_21"))


PEOPLE_AGE_NEXT_YEAR_SQL = "SELECT person_id, name, age + 1 AS age_next, age > 21 AS over_21 FROM person_records"


def people_age_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """People per age, null its own group, in age order with null first."""
    p = _people(spark, base_dir)
    return p.groupBy("age").agg(F.count(F.lit(1)).alias("people")).orderBy(F.col("age").asc_nulls_first())


PEOPLE_AGE_COUNTS_SQL = "SELECT age, COUNT(*) AS people FROM person_records GROUP BY age ORDER BY age ASC NULLS FIRST"


def people_row_maps(spark: SparkSession, base_dir: str) -> DataFrame:
    """name and age of each person packed into a string map."""
    p = _people(spark, base_dir)
    fields = F.create_map(F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string"))
    return p.select("person_id", fields.alias("fields"))


PEOPLE_ROW_MAPS_SQL = "SELECT person_id, MAP {'name': name, 'age': CAST(age AS VARCHAR)} AS fields FROM person_records"


def people_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(lat, long) record when both coordinates are set, else null."""
    p = _people(spark, base_dir)
    loc = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                 F.struct(F.col("lat").alias("lat"), F.col("lon").alias("long")))
    return p.select("person_id", loc.alias("location"))


PEOPLE_LOCATIONS_SQL = """
SELECT person_id, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN {'lat': lat, 'long': lon} END AS location
FROM person_records
"""


def bio_first_last_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last space-separated word of each bio; a bio of spaces only
    holds one empty word."""
    p = _people(spark, base_dir).withColumn("_w", space_words("bio"))
    first, last = first_last("_w")
    empty = F.when(F.col("bio").isNotNull(), "")
    return p.select("person_id", F.coalesce(first, empty).alias("first_word"), F.coalesce(last, empty).alias("last_word"))


BIO_FIRST_LAST_WORD_SQL = """
WITH w AS (SELECT person_id, string_split(rtrim(bio, ' '), ' ') AS words FROM person_records)
SELECT person_id, words[1] AS first_word, words[len(words)] AS last_word FROM w
"""


def person_salary_buckets(spark: SparkSession, base_dir: str,
                          splits=(float("-inf"), 2000.0, 3000.0, 5000.0, 10000.0, float("inf"))) -> DataFrame:
    """Bucket i holds split_i <= salary < split_(i+1); the last bucket is closed."""
    s = F.col("salary").cast("double")
    expr = None
    for i in range(1, len(splits) - 1):
        cond = s < F.lit(splits[i])
        expr = F.when(cond, F.lit(float(i - 1))) if expr is None else expr.when(cond, F.lit(float(i - 1)))
    expr = (expr.when(s <= F.lit(splits[-1]), F.lit(float(len(splits) - 2))) if expr is not None
            else F.lit(0.0))
    return _people(spark, base_dir).select("person_id", F.when(s.isNull(), F.lit(None)).otherwise(expr).cast("double").alias("salary_bucket"))


PERSON_SALARY_BUCKETS_SQL = """
SELECT person_id, CASE WHEN salary IS NULL THEN NULL WHEN salary < 2000 THEN 0.0 WHEN salary < 3000 THEN 1.0
  WHEN salary < 5000 THEN 2.0 WHEN salary < 10000 THEN 3.0 ELSE 4.0 END AS salary_bucket FROM person_records
"""


# ----------------------------------------------------------- mean aggregate

def typed_mean(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Null-skipping mean per key as a (sum, count) buffer finished by a
    division; a group without values gives null. Native aggregates keep the
    partial (map-side) step."""
    g = df.groupBy(key).agg(F.sum(F.col(value).cast("double")).alias("_s"), F.count(value).alias("_c"))
    return g.select(key, F.when(F.col("_c") == 0, F.lit(None)).otherwise(F.col("_s") / F.col("_c")).alias(name))


@F.pandas_udf(T.DoubleType())
def merge_mean_buffers(sums: pd.Series, counts: pd.Series) -> float:
    """Merge (sum, count) buffers and finish them into a mean; null when empty."""
    c = counts.fillna(0).sum()
    return float(sums.fillna(0.0).sum() / c) if c else None


MEAN_BUFFERS = 16


def people_salary_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average salary per job through an aggregate registered for SQL.

    Native sums and counts fill (sum, count) buffers per job and salt; the
    registered aggregate merges at most ``MEAN_BUFFERS`` buffers per job and
    finishes the mean, so no group ever gathers its raw rows in one task.
    """
    spark.udf.register("merge_mean_buffers", merge_mean_buffers)
    p = _people(spark, base_dir)
    sql = f"""
        WITH buffers AS (
          SELECT job, pmod(hash(person_id), {MEAN_BUFFERS}) AS part,
                 SUM(CAST(salary AS DOUBLE)) AS s, COUNT(salary) AS c
          FROM {{people}} GROUP BY job, pmod(hash(person_id), {MEAN_BUFFERS}))
        SELECT job, merge_mean_buffers(s, c) AS average_salary FROM buffers GROUP BY job
    """
    return spark.sql(sql, people=p)


def people_salary_average_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same mean written with native DataFrame aggregates."""
    return typed_mean(_people(spark, base_dir), "job", "salary", "average_salary")


PEOPLE_SALARY_AVERAGE_SQL = "SELECT job, avg(CAST(salary AS DOUBLE)) AS average_salary FROM person_records GROUP BY job"


# ----------------------------------------------------------- sessions, views

def people_global_view(spark: SparkSession, base_dir: str, view: str = "quarry_people") -> DataFrame:
    """People per job, queried from a second session through a global view."""
    _people(spark, base_dir).createOrReplaceGlobalTempView(view)
    other = spark.newSession()
    return other.sql(f"SELECT job, COUNT(*) AS people FROM global_temp.{view} GROUP BY job")


PEOPLE_GLOBAL_VIEW_SQL = "SELECT job, COUNT(*) AS people FROM person_records GROUP BY job"


def people_partitioned_by_color(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write people partitioned by colour; count per partition with SQL on the path."""
    target = out_dir or scratch_dir(spark, "people_by_color")
    _people(spark, base_dir).write.mode("overwrite").partitionBy("favorite_color").parquet(target)
    counted = spark.sql(
        f"SELECT favorite_color, COUNT(*) AS people FROM parquet.`{target}` GROUP BY favorite_color"
    )
    return counted.select(F.col("favorite_color").cast("string"), "people")


PEOPLE_PARTITIONED_BY_COLOR_SQL = "SELECT favorite_color, COUNT(*) AS people FROM person_records GROUP BY favorite_color"


def people_bucketed_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save people bucketed (42 on name, sorted by age), and partitioned by
    colour and bucketed; read the first back, check the second, drop both."""
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    db = job_database(spark)
    first, second = f"{db}.people_bucketed", f"{db}.people_colour_bucketed"
    p = _people(spark, base_dir).select("person_id", "name", "age", "favorite_color")
    # Dealt like the buckets, so that each bucket is written by one task.
    p = p.repartition(42, "name")
    p.write.mode("overwrite").bucketBy(42, "name").sortBy("age").saveAsTable(first)
    p.write.mode("overwrite").partitionBy("favorite_color").bucketBy(42, "name").saveAsTable(second)
    back = materialize(spark.table(first).select("person_id", "name", "age", "favorite_color"))
    other = spark.table(second).select("person_id", "name", "age", "favorite_color")
    cols = ["person_id", "name", "age", "favorite_color"]
    same = fingerprint(back, cols) == fingerprint(other, cols)
    spark.sql(f"DROP TABLE IF EXISTS {first}")
    spark.sql(f"DROP TABLE IF EXISTS {second}")
    if not same:
        raise RuntimeError("the bucketed tables hold different rows")
    return back


PEOPLE_BUCKETED_TABLE_SQL = "SELECT person_id, name, age, favorite_color FROM person_records"


def jdbc_round_trip(spark: SparkSession, base_dir: str, url: str | None = None, connections: int = 8) -> DataFrame:
    """Write people to a database table (name as VARCHAR(1024)) and read them
    back with person_id overridden to DECIMAL(38, 0), over several
    connections that each take a range of ids."""
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    target = url or jdbc.private_database_url()
    p = _people(spark, base_dir).select("person_id", "name")
    jdbc.write_table(p, target, "people", column_types="name VARCHAR(1024)")
    ids = p.agg(F.min("person_id").alias("least"), F.max("person_id").alias("most")).first()
    ranges = {} if ids["least"] is None else {
        "partition_column": "person_id", "lower": ids["least"], "upper": ids["most"] + 1, "partitions": connections,
    }
    back = jdbc.read_table(spark, target, "people", custom_schema="person_id DECIMAL(38, 0), name STRING", **ranges)
    # The database lives in this process only; keep the rows read.
    return materialize(back)


JDBC_ROUND_TRIP_SQL = "SELECT CAST(person_id AS DECIMAL(38, 0)) AS person_id, name FROM person_records"


# ----------------------------------------------------------- key/value records

def kv_small_keys_formatted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records with key < 10 in key order, rendered as text lines."""
    src = _kv(spark, base_dir)
    line = F.format_string("Key: %s, Value: %s", F.col("key"), F.col("value"))
    return src.where(F.col("key") < 10).orderBy("key").select("key", line.alias("line"))


KV_SMALL_KEYS_FORMATTED_SQL = """
SELECT key, 'Key: ' || CAST(key AS VARCHAR) || ', Value: ' || coalesce(value, 'null') AS line
FROM kv_pairs WHERE key < 10 ORDER BY key
"""


def kv_join_records(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Generated records (i, 'val_' || i), i = 1..100, joined to the table on key."""
    records = spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("r_key"), F.concat(F.lit("val_"), F.col("id").cast("string")).alias("r_value")
    )
    src = _kv(spark, base_dir).select(F.col("key").alias("s_key"), F.col("value").alias("s_value"))
    return F.broadcast(records).join(src, F.col("r_key") == F.col("s_key")).select("r_key", "r_value", "s_key", "s_value")


KV_JOIN_RECORDS_SQL = """
SELECT CAST(r.i AS INTEGER) AS r_key, 'val_' || CAST(r.i AS VARCHAR) AS r_value, s.key AS s_key, s.value AS s_value
FROM range(1, 101) r(i) JOIN kv_pairs s ON s.key = r.i
"""


def hive_managed_copy(spark: SparkSession, base_dir: str, table: str = "records") -> DataFrame:
    """A managed Parquet table overwritten with all key/value rows."""
    name = f"{job_database(spark)}.{table}"
    catalog.create_parquet_table(spark, name, "key INT, value STRING")
    catalog.overwrite_table(_kv(spark, base_dir).select("key", "value"), name)
    report("hive_managed_copy", table=name)
    return spark.table(name)


HIVE_MANAGED_COPY_SQL = "SELECT key, value FROM kv_pairs"


# ----------------------------------------------- user-function extension points

def people_locations_udf(spark: SparkSession, base_dir: str) -> DataFrame:
    """people_locations through a struct-returning pandas UDF."""
    from ..functions.udfs import location

    p = _people(spark, base_dir)
    both = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return p.select("person_id", F.when(both, location("lat", "lon")).alias("location"))


def people_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """person_records bound by name to a declared record type."""
    from ..sources.typed import bind

    return bind(_people(spark, base_dir), "name string, age bigint, job string, salary bigint")


PEOPLE_TYPED_SQL = "SELECT name, age, job, salary FROM person_records"
