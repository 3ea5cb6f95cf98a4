"""Sessionization: every word of a line is an event of the session named by
the word. State per session: event count, start (the earliest event of the
session's first micro-batch, never lowered afterwards) and end (the latest
event seen). Each micro-batch emits the updated sessions; with a
processing-time timeout, a session idle for the timeout is emitted once more
with ``expired = true`` and its state removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .words import decode, words

OUTPUT = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("num_events", T.IntegerType()),
    T.StructField("expired", T.BooleanType()),
])
OUTPUT_DDL = "session_id string, duration_ms long, num_events int, expired boolean"
STATE = T.StructType([
    T.StructField("num_events", T.LongType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("end_ms", T.LongType()),
])
PARTIAL = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("first_ms", T.LongType()),
    T.StructField("last_ms", T.LongType()),
])


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per input partition, reduce events to one row per session, so the
    stateful step receives at most one row per session and partition."""
    parts = []
    for pdf in batches:
        if len(pdf):
            parts.append(pdf.groupby("session_id", sort=False).agg(
                n=("ms", "size"), first_ms=("ms", "min"), last_ms=("ms", "max")).reset_index())
    if parts:
        both = pd.concat(parts)
        yield both.groupby("session_id", sort=False).agg(
            n=("n", "sum"), first_ms=("first_ms", "min"), last_ms=("last_ms", "max")).reset_index()


def _update(timeout_ms: int | None):
    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        sid = key[0]
        if state.hasTimedOut:
            n, start, end = state.get
            state.remove()
            yield pd.DataFrame({"session_id": [sid], "duration_ms": [int(end - start)],
                                "num_events": [int(n)], "expired": [True]})
            return
        n_new, first, last = 0, None, None
        for pdf in batches:
            n_new += int(pdf["n"].sum())
            lo, hi = int(pdf["first_ms"].min()), int(pdf["last_ms"].max())
            first = lo if first is None else min(first, lo)
            last = hi if last is None else max(last, hi)
        if state.exists:
            n, start, end = state.get
            n, end = n + n_new, max(end, last)
        else:
            n, start, end = n_new, first, last
        state.update((n, start, end))
        if timeout_ms is not None:
            state.setTimeoutDuration(timeout_ms)
        yield pd.DataFrame({"session_id": [sid], "duration_ms": [int(end - start)],
                            "num_events": [int(n)], "expired": [False]})
    return update


def sessions(log: DataFrame, timeout_ms: int | None = None) -> DataFrame:
    """Session updates from a message-log stream (update output mode)."""
    events = words(decode(log)).select(F.col("word").alias("session_id"), F.unix_millis("ts").alias("ms"))
    partial = events.mapInPandas(_combine, PARTIAL)
    timeout = GroupStateTimeout.ProcessingTimeTimeout if timeout_ms is not None else GroupStateTimeout.NoTimeout
    return partial.groupBy("session_id").applyInPandasWithState(
        _update(timeout_ms), OUTPUT, STATE, "update", timeout
    )


def session_windows(log: DataFrame, gap: str, lateness: str) -> DataFrame:
    """Event-time sessions of each word: ``session_id``, ``window_start`` (its
    first event), ``window_end`` (``gap`` after its last) and ``num_events``.

    An event exactly ``gap`` after the one before still belongs to its session,
    and a late event may join two sessions into one. A session is closed when
    the watermark, ``lateness`` behind the latest record, has passed its end.
    """
    # The watermark follows records, also those without words.
    events = words(decode(log.withWatermark("ts", lateness)))
    window = F.session_window("ts", gap)
    found = events.groupBy(F.col("word").alias("session_id"), window.alias("w")).agg(F.count("*").cast("int").alias("num_events"))
    return found.select("session_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "num_events")
