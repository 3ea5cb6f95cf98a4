"""File formats: JSON lines and documents, delimited text with inference,
format conversion, and Parquet folders with differing schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """JSON lines with an inferred schema (integers as bigint, missing fields null)."""
    return spark.read.json(path)


def parse_json_column(df: DataFrame, col: str, schema: T.StructType | str, out: str = "doc") -> DataFrame:
    return df.withColumn(out, F.from_json(F.col(col), schema))


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Delimited text with a header line and inferred column types."""
    return spark.read.options(sep=sep, header="true", inferSchema="true").csv(path)


def convert_format(spark: SparkSession, path: str, source_format: str, columns: Sequence[str],
                   target: str, target_format: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """Load one format by name, project columns, save in another; return the saved rows."""
    spark.read.format(source_format).load(path).select(*columns).write.format(target_format).mode(mode).save(target)
    return spark.read.format(target_format).load(target)


def write_key_folders(frames: Mapping[int, DataFrame], root: str, key: str = "key", mode: str = "overwrite") -> None:
    """Write each frame under ``<root>/<key>=<k>``."""
    for k, df in frames.items():
        df.write.mode(mode).parquet(f"{root}/{key}={k}")


def read_merged(spark: SparkSession, root: str) -> DataFrame:
    """Read Parquet folders whose schemas differ as one table (missing
    columns null), discovering ``key=value`` folders as a column."""
    return spark.read.option("mergeSchema", "true").parquet(root)


def teenagers(spark: SparkSession, people: DataFrame, view: str = "people") -> DataFrame:
    """People aged 13 to 19 through SQL on a session view."""
    people.createOrReplaceTempView(view)
    return spark.sql(f"SELECT person_id, name FROM {view} WHERE age BETWEEN 13 AND 19")
