"""Message-log records as text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import space_words
from ..tables import read_table

IDENTITY = ["topic", "kpartition", "koffset"]


def decode_dedup(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset), the value decoded as UTF-8.

    Redelivered records are identical copies, so a distinct over the
    returned columns keeps exactly one per identity.
    """
    return records.select(*IDENTITY, "ts", F.col("value").cast("string").alias("line")).distinct()


def feed_decode_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded lines with redelivered copies dropped."""
    return decode_dedup(read_table(spark, base_dir, "feed_lines"))


FEED_DECODE_DEDUP_SQL = """
SELECT DISTINCT topic, kpartition, koffset, ts, decode(value) AS line FROM feed_lines
"""


def feed_word_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per word of the decoded lines: each word is an event of the
    session it names."""
    lines = read_table(spark, base_dir, "feed_lines").select(F.col("value").cast("string").alias("line"))
    events = lines.select(F.explode(space_words("line")).alias("session_id"))
    return events.groupBy("session_id").agg(F.count(F.lit(1)).alias("events"))


FEED_WORD_EVENTS_SQL = """
WITH l AS (SELECT decode(value) AS line FROM feed_lines),
w AS (SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                        ELSE string_split(rtrim(line, ' '), ' ') END) AS session_id FROM l)
SELECT session_id, COUNT(*) AS events FROM w GROUP BY session_id
"""
