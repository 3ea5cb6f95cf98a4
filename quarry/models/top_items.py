"""The best few items for each of many users, without scoring every pair.

* ``first_unowned``: all users rank the items alike, but for those they own.
* ``top_inner_products``: scores are inner products of factors, as from a
  factorised rating matrix.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.vectors import sigmoid
from ..operators.ordering import POSITION, running_totals
from ..operators.relational import own_exchange
from ..session import materialize

# Digits to which logistic scores are compared.
DIGITS = 12
# Places of a ranking that a task compares with each other.
SPAN = 1 << 20


def _ranking(items: DataFrame, slack: float) -> DataFrame:
    """Items with their place by falling ``part``, then id, and the last place
    (``until``) whose items could swap with theirs once scores are rounded.

    Equal parts always tie, so their order by id is final. Different parts
    within ``slack`` of each other may tie for some users and not for others;
    chains of such parts are kept together.
    """
    ranked = running_totals(items, [F.desc("part"), F.asc("item")]).withColumnRenamed(POSITION, "place")
    before = ranked.select((F.col("place") + 1).alias("place"), F.col("part").alias("last_part"))
    steps = ranked.join(before, "place", "left").withColumn(
        "step", (F.coalesce(F.col("last_part") - F.col("part"), F.lit(1.0)) > slack).cast("int")
    )
    chained = running_totals(steps, [F.asc("place")], ["step"]).drop(POSITION, "step", "last_part")
    chains = chained.groupBy("cum_step").agg(
        F.max("place").alias("last"), (F.max("part") > F.min("part")).alias("mixed")
    )
    until = F.when(F.col("mixed"), F.col("last")).otherwise(F.col("place"))
    return chained.join(own_exchange(chains.withColumn("cum_step", F.col("cum_step").cast("bigint")), "cum_step"), "cum_step").select(
        "item", "part", "place", until.alias("until")
    )


def _passing(items: DataFrame, most: int) -> DataFrame:
    """``until``, ``place`` and ``beaten``, the number of items at earlier places
    with a lesser id, of items for which that is below ``most``. Tasks count
    ``SPAN`` places each on their own, so the number may be too low, never too high.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = []  # ids so far
        for batch in batches:
            beaten = []
            for item in batch.column(2).to_pylist():
                at = 0 if item is None else bisect_left(least, item)
                beaten.append(at)
                if item is not None and at < most:
                    least.insert(at, item)
                    del least[most:]
            beaten = pa.array(beaten, pa.int32())
            found = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), beaten], ["until", "place", "beaten"])
            yield found.filter(pc.less(beaten, most))

    last = items.agg(F.max("place")).first()[0] or 0
    ordered = items.select("until", "place", "item").repartitionByRange(1 + last // SPAN, "place").sortWithinPartitions("place")
    return ordered.mapInArrow(run, "until bigint, place bigint, beaten int")


def _candidates(users: DataFrame, ranking: DataFrame, k: int) -> tuple[DataFrame, int]:
    """``user``, ``user_part`` and ``place`` of items that may be among a user's
    first ``k``, and a place that none of them exceeds.

    These are the unowned places up to the user's ``last``, and later ones whose
    scores may tie with them. An earlier item with a lesser id is always
    preferred, so a later item with ``k`` of those that the user lacks is out.
    Among many near ties, that leaves few.
    """
    # Only the head of the ranking is needed: as many places as the largest user owns, and k.
    head = ranking.where(F.col("place") <= (users.agg(F.max("last")).first()[0] or 0))
    furthest = head.agg(F.max("until")).first()[0] or 0
    # Users go by the least power of two that reaches k and the places they own there, so that those who own few get short lists.
    held = F.size(F.filter("owned", lambda p: p <= furthest))
    users = users.withColumn("level", F.ceil(F.log2(held + k)).cast("int"))
    levels = users.agg(F.max("level")).first()[0] or 0
    passing = _passing(ranking.where(F.col("place") <= furthest), 1 << levels)
    reached = F.filter(F.sequence(F.lit(0), F.lit(levels)), lambda level: F.col("beaten") < F.pow(F.lit(2), level))
    passing = passing.select("until", "place", F.explode(reached).alias("level")).groupBy("until", "level").agg(F.collect_list("place").alias("late"))
    ends = users.select("last", "level").distinct().join(head.select(F.col("place").alias("last"), "until"), "last")
    ends = ends.join(passing, ["until", "level"], "left").select(
        "last", "level", F.filter(F.coalesce("late", F.array().cast("array<bigint>")), lambda p: p > F.col("last")).alias("late")
    )
    places = F.concat(F.sequence(F.lit(0).cast("bigint"), "last"), "late")
    wanted = users.join(own_exchange(ends, "last", "level"), ["last", "level"]).select(
        "user", F.col("part").alias("user_part"), F.explode(F.array_except(places, F.col("owned"))).alias("place")
    )
    return wanted, furthest


def first_unowned(users: DataFrame, items: DataFrame, owned: DataFrame, k: int) -> DataFrame:
    """The ``k`` items each user lacks with the highest sigmoid(user part + item part).

    ``users``: (user, part); ``items``: (item, part); ``owned``: different
    (user, item) pairs. Scores are compared to ``DIGITS`` decimals, ties go to
    the lesser item. Returns ``user``, ``rank``, ``item`` and ``score``; fewer
    than k rows where a user lacks fewer items.

    The user's part moves all its scores alike, so items are ranked once. A
    user's items are then the first places of that ranking it doesn't own,
    which follow from the places it owns.
    """
    users, items = materialize(users), materialize(items)
    reach = [df.agg(F.max(F.abs("part")), F.count("*")).first() for df in (users, items)]
    n = reach[1][1]
    # Where the sigmoid is flattest, parts that differ by more stay apart when rounded.
    flat = np.exp(-min(sum(r[0] or 0.0 for r in reach), 700.0)) / 4
    ranking = materialize(_ranking(items, 2 * 10.0**-DIGITS / flat))
    places = owned.join(own_exchange(ranking.select("item", "place"), "item"), "item")
    places = places.groupBy("user").agg(F.sort_array(F.collect_list("place")).alias("owned"))
    users = users.join(places, "user", "left").withColumn("owned", F.coalesce("owned", F.array().cast("array<bigint>")))
    near = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.size("owned").cast("bigint") + (k - 1)), F.col("owned"))
    users = materialize(users.withColumn("last", F.least(near[k - 1], F.lit(n - 1).cast("bigint"))).where(F.lit(n > 0)))
    wanted, furthest = _candidates(users, ranking, k)
    scored = wanted.join(own_exchange(ranking.where(F.col("place") <= furthest), "place"), "place").select(
        "user", "item", sigmoid(F.col("user_part") + F.col("part")).alias("score")
    )
    order = Window.partitionBy("user").orderBy(F.desc(F.round("score", DIGITS)), F.asc("item"))
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user", "rank", "item", "score")


# Items whose factors are sent to the tasks at once, and those scored at once.
PASS = 1 << 19
BLOCK = 1 << 14
USERS = 64


class _Heads:
    """The best items so far of a few users: scores and ids, best first."""

    def __init__(self, k: int, scores: list[list[float]], ids: list[list[int]]):
        self.k = k
        self.scores = np.full((len(scores), k), -np.inf)
        self.ids = np.zeros((len(scores), k), np.int64)
        for row, (s, i) in enumerate(zip(scores, ids)):
            self.scores[row, : len(s)], self.ids[row, : len(i)] = s, i

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the best of the heads and of new items; ties go to the lesser id."""
        scores = np.hstack([self.scores, scores])
        ids = np.hstack([self.ids, np.broadcast_to(ids, (len(scores), len(ids)))])
        least = np.partition(scores, -self.k, axis=1)[:, -self.k :].min(axis=1)
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        found, names = scores[row, column], ids[row, column]
        order = np.lexsort((names, -found, row))
        row, found, names = row[order], found[order], names[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < self.k
        self.scores.fill(-np.inf)
        self.scores[row[kept], place[kept]] = found[kept]
        self.ids[row[kept], place[kept]] = names[kept]


def _inner_products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Summed in one order for all pairs, so that equal factors score equal."""
    out = np.zeros((len(users), len(items)))
    for u, v in zip(users.T, items.T):
        out += u[:, None] * v
    return out


def top_inner_products(
    users: DataFrame, items: DataFrame, owned: DataFrame, k: int, per_pass: int = PASS, block: int = BLOCK
) -> DataFrame:
    """The ``k`` items each user doesn't own with the highest inner product.

    ``users`` and ``items``: (id int, features array<float>); ``owned``:
    different (user, item) pairs. Ties go to the lesser item. Returns ``user``,
    ``rank``, ``item`` and ``score``.

    Items go by falling length of their factors. A user is done when the next
    length times its own can't reach its k-th score, which mostly leaves long
    tails of items unread. ``per_pass`` items at a time are sent to all tasks,
    so memory doesn't grow with their number.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    ordered = materialize(running_totals(items.select("id", "features", length.alias("length")), [F.desc("length"), F.asc("id")]))
    total = ordered.count()
    kept = owned.groupBy("user").agg(F.sort_array(F.collect_list("item")).alias("owned"))
    state = users.join(kept, users["id"] == kept["user"], "left").select(
        "id", "features", F.coalesce("owned", F.array().cast("array<int>")).alias("owned"),
        F.array().cast("array<double>").alias("scores"), F.array().cast("array<bigint>").alias("items"), F.lit(False).alias("done"),
    )
    finished = []
    for start in range(0, total, per_pass):
        part = ordered.where(F.col(POSITION).between(start, start + per_pass - 1)).toPandas().sort_values(POSITION)
        sent = users.sparkSession.sparkContext.broadcast(
            (part["id"].to_numpy(np.int64), np.array(part["features"].tolist(), np.float32), part["length"].to_numpy())
        )
        state = materialize(state.mapInArrow(_pass(sent, k, block, start + per_pass >= total), state.schema))
        sent.destroy()
        finished.append(state.where("done"))
        state = state.where("not done")
        if state.isEmpty():
            break
    if not finished:
        finished = [state]
    done = finished[0]
    for more in finished[1:]:
        done = done.union(more)
    found = done.select(F.col("id").alias("user"), F.posexplode(F.arrays_zip("scores", "items")).alias("place", "found"))
    return found.select(
        "user", (F.col("place") + 1).alias("rank"), F.col("found.items").cast("int").alias("item"), F.col("found.scores").alias("score")
    )


def _pass(sent, k: int, block: int, last: bool):
    """Offer the sent items to every user."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors, lengths = sent.value
        for batch in batches:
            for start in range(0, len(batch), USERS):
                rows = batch.slice(start, USERS)
                own = np.array(rows.column("features").to_pylist(), float)
                reach = np.sqrt((own**2).sum(axis=1)) * (1 + 1e-9)  # above any rounding
                owned = rows.column("owned").to_pylist()
                user = np.repeat(np.arange(len(rows)), [len(o) for o in owned])
                owned = np.array([i for o in owned for i in o], np.int64)
                heads = _Heads(k, rows.column("scores").to_pylist(), rows.column("items").to_pylist())
                for first in range(0, len(ids), block):
                    if (reach * lengths[first] < heads.scores[:, -1]).all():
                        break
                    names = ids[first : first + block]
                    order = np.argsort(names)
                    scores = _inner_products(own, factors[first : first + block].astype(float))
                    at = np.minimum(np.searchsorted(names, owned, sorter=order), len(names) - 1)
                    held = names[order[at]] == owned
                    scores[user[held], order[at[held]]] = -np.inf
                    heads.offer(scores, names)
                done = np.full(len(rows), last) | (reach * lengths[-1] < heads.scores[:, -1])
                full = [np.isfinite(s) for s in heads.scores]
                columns = [*rows.columns[:3]] + [
                    pa.array([s[f].tolist() for s, f in zip(heads.scores, full)], pa.list_(pa.float64())),
                    pa.array([i[f].tolist() for i, f in zip(heads.ids, full)], pa.list_(pa.int64())),
                    pa.array(done),
                ]
                yield pa.RecordBatch.from_arrays(columns, rows.schema.names)

    return run
