"""Word counts over streams of text lines from a message log.

Words: trailing spaces removed, then split at every single space, so leading
or doubled spaces give empty words, an all-space line gives none and an empty
line gives one empty word. Case, punctuation and Unicode form are kept.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import space_words
from .sinks import complete_sink, run_available

# Record layout of the message log (the same fields a Kafka source yields,
# named as the log stores them).
LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kpartition", T.IntegerType()),
    T.StructField("koffset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def read_log_files(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in ``folder``."""
    r = spark.readStream.schema(LOG_SCHEMA)
    if files_per_trigger:
        r = r.option("maxFilesPerTrigger", files_per_trigger)
    return r.parquet(folder)


def socket_options(host: str, port: int, include_timestamp: bool = True) -> dict[str, str]:
    """Reader options of a TCP text source."""
    return {"host": host, "port": str(port), "includeTimestamp": str(include_timestamp).lower()}


def read_socket(spark: SparkSession, host: str, port: int, include_timestamp: bool = True) -> DataFrame:
    """Stream text lines from a TCP socket, stamped on arrival, in the
    (ts, line) layout of ``decode``. For tests and demos; not fault tolerant."""
    raw = spark.readStream.format("socket").options(**socket_options(host, port, include_timestamp)).load()
    ts = F.col("timestamp") if include_timestamp else F.current_timestamp()
    return raw.select(ts.alias("ts"), F.col("value").alias("line"))


def kafka_options(servers: str, subscribe_type: str, topics: str) -> dict[str, str]:
    """Reader options of a Kafka source, which names its topics in one of
    three ways."""
    if subscribe_type not in ("assign", "subscribe", "subscribePattern"):
        raise ValueError(f"unknown way to name topics: {subscribe_type!r}")
    return {"kafka.bootstrap.servers": servers, subscribe_type: topics}


def read_kafka(spark: SparkSession, servers: str, subscribe_type: str, topics: str) -> DataFrame:
    """Stream a Kafka topic set (``assign``, ``subscribe`` or
    ``subscribePattern``) in the message-log layout. Needs the Kafka
    connector on the classpath."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, subscribe_type, topics)).load()
    return raw.select("topic", F.col("partition").alias("kpartition"), F.col("offset").alias("koffset"),
                      F.col("timestamp").alias("ts"), "key", "value")


def subscribe(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    return log.where(F.col("topic").isin(list(topics)))


def subscription(log: DataFrame, **options: str) -> DataFrame:
    """The records of a message log that one subscription reads.

    Exactly one option names them, as for a Kafka source: ``assign`` with JSON
    of topics and their partitions, ``subscribe`` with topics separated by
    commas, or ``subscribePattern`` with a regular expression that the whole
    name of a topic must match.
    """
    if len(options) != 1:
        raise ValueError(f"one way to name topics is needed, not {sorted(options)}")
    (kind, value), = options.items()
    topic = F.col("topic")
    if kind == "assign":
        chosen = F.lit(False)
        for name, partitions in json.loads(value).items():
            chosen |= (topic == name) & F.col("kpartition").isin([int(p) for p in partitions])
        return log.where(chosen)
    if kind == "subscribe":
        return subscribe(log, [t.strip() for t in value.split(",")])
    if kind == "subscribePattern":
        return log.where(topic.rlike(rf"\A(?:{value})\z"))
    raise ValueError(f"unknown way to name topics: {kind!r}")


def decode(log: DataFrame) -> DataFrame:
    return log.select("ts", F.col("value").cast("string").alias("line"))


def words(lines: DataFrame) -> DataFrame:
    return lines.select("ts", F.explode(space_words("line")).alias("word"))


def word_counts(log: DataFrame) -> DataFrame:
    return words(decode(log)).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def window_counts(log: DataFrame, window: str, slide: str | None = None) -> DataFrame:
    """Counts per event-time window and word; no watermark, so late records
    still count in their own window."""
    if slide is not None and _seconds(slide) > _seconds(window):
        raise ValueError(f"slide {slide!r} is longer than window {window!r}")
    w = F.window("ts", window, slide) if slide else F.window("ts", window)
    counted = words(decode(log)).groupBy(w.alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def _seconds(duration: str) -> float:
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    return float(amount) * _UNITS[unit]


def run_complete(spark: SparkSession, result: DataFrame, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run a streaming aggregation in complete mode over everything available
    and return the final result table."""
    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(complete_sink(sink_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
    return spark.read.parquet(sink_dir)
