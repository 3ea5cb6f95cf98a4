"""Streaming jobs against plain replays of the same records."""

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.session import scratch_dir
from quarry.streaming.words import LOG_SCHEMA, subscription

START = dt.datetime(2026, 11, 3, 12, 0, 0)


def land(spark, folder, events):
    """Made-up log records: (seconds after START, line)."""
    rows = [("lines", 0, i, START + dt.timedelta(seconds=s), None, bytearray(line, "utf8")) for i, (s, line) in enumerate(events)]
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(folder)


def test_subscriptions(spark):
    rows = [(t, p) for t in ("lines", "lines-replay", "line1", "Lines") for p in range(4)]
    log = spark.createDataFrame(rows, "topic string, kpartition int")

    def read(**options):
        return {tuple(r) for r in subscription(log, **options).collect()}

    assert read(assign='{"lines":[0,3],"line1":[2]}') == {("lines", 0), ("lines", 3), ("line1", 2)}
    assert {t for t, _ in read(subscribe="lines, Lines")} == {"lines", "Lines"}
    assert {t for t, _ in read(subscribePattern="line.")} == {"lines", "line1"}
    assert {t for t, _ in read(subscribePattern="Lines|line")} == {"Lines"}
    for wrong in ({}, {"topics": "lines"}, {"subscribe": "lines", "assign": "{}"}):
        with pytest.raises(ValueError):
            subscription(log, **wrong)


@pytest.fixture(scope="module")
def days(spark):
    """Connection records of three days, and the folder where they land one by one."""
    records = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "conn_records.parquet"))
    day = F.to_date("captured_at")
    first = [r["day"] for r in records.select(day.alias("day")).distinct().orderBy("day").limit(3).collect()]
    return records, [(d, records.where(day == d)) for d in first]


def run_days(spark, days, job):
    records, parts = days
    work = scratch_dir(spark, "days")
    for _, part in parts:
        part.write.mode("append").parquet(f"{work}/landing")
        job(spark, f"{work}/landing", records.schema, work)
    return job(spark, f"{work}/landing", records.schema, work).collect()  # nothing new: no batch is applied twice
