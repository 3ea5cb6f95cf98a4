"""Jobs over the table of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table


def events_hourly_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of each type in every hour; those without a time are left out."""
    events = read_table(spark, base_dir, "events").where(F.col("ts").isNotNull())
    counted = events.groupBy(F.window("ts", "1 hour").alias("w"), "event_type").agg(F.count("*").alias("count"))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "event_type", "count")


EVENTS_HOURLY_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, time_bucket(INTERVAL 1 HOUR, ts) + INTERVAL 1 HOUR AS window_end,
       event_type, COUNT(*) AS count
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""
