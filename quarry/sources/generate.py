"""Synthetic app-store tables drawn from keyed uniforms.

Every value is an independent uniform draw keyed by (seed, row id, column),
so a seed always reproduces the same rows however the range is partitioned.
``n/m`` bounds below mean max(1, floor(n / m)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.random import keyed_int, keyed_uniform


def _bound(n: int, m: int) -> int:
    return max(1, n // m)


class _Draws:
    def __init__(self, seed: int):
        self.seed = seed
        self.slot = 0

    def int(self, bound: int, cast: str = "int") -> Column:
        self.slot += 1
        return keyed_int(self.seed, bound, "id", F.lit(self.slot)).cast(cast)

    def tag(self, prefix: str, bound: int) -> Column:
        return F.concat(F.lit(prefix), self.int(bound).cast("string"))

    def stars(self) -> Column:
        self.slot += 1
        return (F.floor(keyed_uniform(self.seed, "id", F.lit(self.slot)) * 1001) / 100.0).cast("double")


def app_catalog(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """The 14-column app listing."""
    d = _Draws(seed)
    return spark.range(n).select(
        d.tag("hitop_id", _bound(n, 100)).alias("hitop_id"),
        d.tag("name", _bound(n, 100)).alias("name"),
        d.tag("author", _bound(n, 500)).alias("author"),
        d.tag("sversion", 10).alias("sversion"),
        d.int(2, "smallint").alias("ischarge"),
        d.tag("designer", _bound(n, 500)).alias("designer"),
        d.tag("font", 20).alias("font"),
        d.int(10).alias("icon_count"),
        d.stars().alias("stars"),
        d.int(n).alias("price"),
        d.int(n).alias("file_size"),
        d.int(_bound(n, 50)).alias("comment_num"),
        d.tag("screen", _bound(n, 20)).alias("screen"),
        d.int(_bound(n, 50)).alias("dlnum"),
    )


def device_downloads(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Devices with 1 to 10 downloaded app ids (repeats allowed) joined by commas."""
    d = _Draws(seed)
    device_id = d.tag("device_id", _bound(n, 10))
    size = d.int(10) + 1
    d.slot += 1
    list_slot = d.slot
    apps = _bound(n, 100)
    applist = F.array_join(
        F.transform(
            F.sequence(F.lit(1), size),
            lambda i: F.concat(
                F.lit("hitop_id"),
                keyed_int(seed, apps, "id", F.lit(list_slot) * 1000 + i).cast("string"),
            ),
        ),
        ",",
    )
    return spark.range(n).select(
        device_id.alias("device_id"),
        applist.alias("devid_applist"),
        d.tag("device_name", _bound(n, 10)).alias("device_name"),
        d.tag("pay_ability", 4).alias("pay_ability"),
    )


def labeled_samples(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """The 22-column labelled impression table."""
    d = _Draws(seed)
    return spark.range(n).select(
        (d.int(2) * 2 - 1).cast("int").alias("label"),
        d.tag("device_id", _bound(n, 10)).alias("device_id"),
        d.tag("hitop_id", _bound(n, 100)).alias("hitop_id"),
        d.tag("screen", 20).alias("screen"),
        d.tag("en_name", _bound(n, 100)).alias("en_name"),
        d.tag("ch_name", _bound(n, 100)).alias("ch_name"),
        d.tag("author", _bound(n, 500)).alias("author"),
        d.tag("sversion", 10).alias("sversion"),
        d.tag("mnc", _bound(n, 10)).alias("mnc"),
        d.tag("event_local_time", n).alias("event_local_time"),
        d.tag("interface", n).alias("interface"),
        d.tag("designer", _bound(n, 500)).alias("designer"),
        d.int(2).alias("is_safe"),
        d.int(10).alias("icon_count"),
        d.tag("update_date", n).alias("update_time"),
        d.stars().alias("stars"),
        d.int(_bound(n, 50)).alias("comment_num"),
        d.tag("font", 20).alias("font"),
        d.int(n).alias("price"),
        d.int(n).alias("file_size"),
        d.int(2, "smallint").alias("ischarge"),
        d.int(_bound(n, 50)).alias("dlnum"),
    )


def write_tsv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("sep", "\t").csv(path)
