"""Near-duplicate vectors through an inverted multi-index.

Each half of the vectors has a codebook of its own; the pairs of codewords
form a grid of cells. A vector is stored in one cell and looks for partners in
the cells nearest to it, in order of distance, until the chance that a partner
lies beyond is small; every candidate is then verified. Cells next to each other
are kept in one group, to which a vector is sent once for all that it visits.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.components import connected_components
from quarry.operators.relational import own_exchange
from quarry.session import materialize

# Vectors compared at once, on either side.
BLOCK = 1024
# Bytes of the vectors of a group, on either side, unless a block takes more.
GROUP_BYTES = 4 << 20


def _units(vectors: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)
    return rows


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters, begun at spread-out points."""
    draw = np.random.default_rng(0)
    centres = points[draw.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        near = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        sizes = np.bincount(near, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


class Grid:
    """Cells of the product of two codebooks."""

    def __init__(self, first: np.ndarray, second: np.ndarray, reach: float):
        self.books = (first, second)
        self.reach = reach
        self.gaps = [np.sqrt(((b[:, None] - b[None]) ** 2).sum(2)) for b in self.books]

    def _offsets(self, points: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Nearest codeword of each point, and how far the point would have to
        move to come nearest to each other codeword."""
        book, gaps = self.books[half], self.gaps[half]
        square = (book**2).sum(1) - 2 * points @ book.T
        home = square.argmin(1)
        gap = gaps[home]
        with np.errstate(divide="ignore", invalid="ignore"):
            away = (square - square[np.arange(len(points)), home][:, None]) / (2 * gap)
        away[np.arange(len(points)), home] = 0.0
        return home, away

    def cells(self, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Home cell of each vector, and the cells it visits, nearest first."""
        half = points.shape[1] // 2
        home1, away1 = self._offsets(points[:, :half], 0)
        home2, away2 = self._offsets(points[:, half:], 1)
        width = len(self.books[1])
        visits = [self._visit(a, b, width) for a, b in zip(away1, away2)]
        return home1 * width + home2, visits

    def _visit(self, away1: np.ndarray, away2: np.ndarray, width: int) -> np.ndarray:
        """Multi-sequence traversal: both codebooks in order of distance, pairs
        in order of their joint distance, up to ``reach``."""
        order1, order2 = np.argsort(away1, kind="stable"), np.argsort(away2, kind="stable")
        order1 = order1[away1[order1] <= self.reach]
        order2 = order2[away2[order2] <= self.reach]
        joint = away1[order1][:, None] ** 2 + away2[order2][None] ** 2
        cells = (order1[:, None] * width + order2[None]).ravel()
        near = np.argsort(joint, axis=None, kind="stable")
        return cells[near[: np.count_nonzero(joint <= self.reach**2)]]


def list_by_group(visits: list[np.ndarray], group_of: Callable[[np.ndarray], np.ndarray]) -> pa.Array:
    """The cells that each vector visits as one ``(group, visits)`` for each group."""
    cells, owner = np.concatenate(visits), np.repeat(np.arange(len(visits)), [len(v) for v in visits])
    groups = group_of(cells)
    order = np.lexsort((groups, owner))
    cells, owner, groups = cells[order], owner[order], groups[order]
    first = np.flatnonzero(np.diff(owner, prepend=-1) | (np.diff(groups, prepend=groups[0]) != 0))
    lists = pa.ListArray.from_arrays(pa.array([*first, len(cells)], pa.int32()), pa.array(cells, pa.int64()))
    entries = pa.StructArray.from_arrays([pa.array(groups[first], pa.int64()), lists], ["group", "visits"])
    ends = np.searchsorted(owner[first], np.arange(len(visits) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)


def fit_grid(classes: DataFrame, n: int, threshold: float, recall: float, sample: int, per_cell: int) -> Grid | None:
    """Codebooks from ``sample`` of the ``n`` vectors at most, chosen by a hash.

    A partner at the threshold lies ``sqrt(2 - 2 * threshold)`` away, in a
    direction that is as good as random to the borders between cells. The
    reach covers the share ``recall`` of such steps over the nearest borders.
    """
    rows = classes.orderBy(F.xxhash64("id")).limit(sample).select("unit").collect()
    if not rows:
        return None
    sizes = [len(r["unit"]) for r in rows]
    size = max(set(sizes), key=sizes.count)
    points = _units([bytes(r["unit"]) for r in rows if len(r["unit"]) == size])
    half = points.shape[1] // 2
    k = max(2, min(len(points) // 8, math.ceil(math.sqrt(n / per_cell))))
    far = 2 - 2 * threshold
    reach = math.sqrt(min(far, far / points.shape[1] * -2 * math.log(1 - recall)))
    return Grid(k_means(points[:, :half], k), k_means(points[:, half:], k), reach)


def _match(visitors: np.ndarray, members: np.ndarray, ids: np.ndarray, others: np.ndarray, copies: np.ndarray, threshold: float):
    """Links of each visitor, and links that connect all that is connected in
    the block: each id with the least id it reaches."""
    linked = visitors @ members.T >= threshold
    linked &= ids[:, None] != others[None]
    counts = linked @ copies
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked = linked[np.ix_(rows, columns)]
    left, right = ids[rows].copy(), others[columns].copy()
    top = np.iinfo(np.int64).max
    while len(rows):
        low = np.minimum(left, np.where(linked, right[None], top).min(1))
        high = np.minimum(right, np.where(linked, low[:, None], top).min(0))
        if (low == left).all() and (high == right).all():
            break
        left, right = low, high
    pairs = {*zip(ids[rows].tolist(), left.tolist()), *zip(others[columns].tolist(), right.tolist())}
    return counts, [p for p in pairs if p[0] != p[1]]


def _match_cells(members: pa.Table, visitors: pa.Table, threshold: float) -> tuple[np.ndarray, set[tuple[int, int]]]:
    """Compare each visitor with the members of the cells it visits: how many
    rows it is linked with, and links that connect all that is connected."""
    members = members.drop_columns("visits").sort_by("home")
    units, others, copies = _units(members["unit"].to_pylist()), members["id"].to_numpy(), members["copies"].to_numpy()
    asking, ids = _units(visitors["unit"].to_pylist()), visitors["id"].to_numpy()
    visits = visitors["visits"].combine_chunks()
    visited, who = pc.list_flatten(visits).to_numpy(), pc.list_parent_indices(visits).to_numpy()
    order = np.argsort(visited, kind="stable")
    visited, who = visited[order], who[order]
    counts, pairs = np.zeros(len(ids), np.int64), set()
    cells, starts = np.unique(members["home"].to_numpy(), return_index=True)
    for cell, start, end in zip(cells, starts, [*starts[1:], len(others)]):
        rows = who[np.searchsorted(visited, cell) : np.searchsorted(visited, cell, "right")]
        for i in range(0, len(rows), BLOCK):
            row = rows[i : i + BLOCK]
            for j in range(start, end, BLOCK):
                column = slice(j, min(j + BLOCK, end))
                found, links = _match(asking[row], units[column], ids[row], others[column], copies[column], threshold)
                counts[row] += found
                pairs.update(links)
    return counts, pairs


def linked_vectors(
    vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999, sample: int = 8_192, per_cell: int = 512
) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vec_id, embedding, label``.

    Vectors with equal, non-null labels and a cosine of at least ``threshold``
    in double precision are linked. ``n_links`` counts the other rows a row is
    linked with; ``component_id`` is the least ``vec_id`` reachable over links.
    Null and zero vectors, and those with null or non-finite components or a
    null label or id, link with nothing; vectors of unequal length neither.

    Rows with the same vector and label are compared as one. Full groups of cells
    are cut into parts that meet each other once; vectors are compared in blocks
    of about a thousand, which return counts and a spanning forest, never all
    pairs. The codebooks come from ``sample`` vectors; all vectors are stored and
    looked up.
    """
    whole = F.col("embedding").cast("array<double>")
    sound = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(whole) > 0)
        & F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(whole, lambda x: x != 0)
    )
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", whole.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"),
    ).withColumn("vector_key", F.xxhash64("label", "vector")).withColumn("check_key", F.xxhash64("vector", "label"))

    @F.arrow_udf("binary")
    def unit(column: pa.Array) -> pa.Array:
        out = []
        for vector in column:
            v = vector.values.to_numpy()
            v = v / np.abs(v).max()  # very large and small components keep their precision
            out.append((v / np.sqrt(v @ v)).tobytes())
        return pa.array(out, pa.binary())

    classes = materialize(
        rows.where("sound").groupBy("vector_key", "check_key")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
        .withColumn("unit", unit("vector")).drop("vector")
    )
    n, largest = classes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    grid = fit_grid(classes, n or 0, threshold, recall, sample, per_cell)
    if grid is None:
        return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").cast("bigint").alias("component_id"))
    # As many groups of neighbouring cells as the largest label needs.
    part = max(BLOCK, GROUP_BYTES // (8 * sum(b.shape[1] for b in grid.books)))
    groups, cells = math.ceil(largest / part), math.prod(len(b) for b in grid.books)

    def group_of(cell: np.ndarray) -> np.ndarray:
        return np.where(cell < 0, cell, cell * groups // cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_pylist()
            for size in {len(u) for u in units}:
                at = [i for i, u in enumerate(units) if len(u) == size]
                if size == 8 * sum(b.shape[1] for b in grid.books):
                    homes, visits = grid.cells(_units([units[i] for i in at]))
                else:  # another length than most: one cell of its own
                    homes, visits = np.full(len(at), -size), [np.array([-size])] * len(at)
                placed = [pa.array(homes, pa.int64()), pa.array(group_of(homes), pa.int64()), list_by_group(visits, group_of)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(at)).columns, *placed], [*batch.schema.names, "home", "home_group", "asked"]
                )

    compared = classes.select("label", "id", "copies", "unit")
    places = T.StructType().add("home", T.LongType()).add("home_group", T.LongType())
    places.add("asked", T.ArrayType(T.StructType().add("group", T.LongType()).add("visits", T.ArrayType(T.LongType()))))
    placed = materialize(compared.mapInArrow(place, T.StructType([*compared.schema.fields, *places.fields])))
    stored = placed.select(*compared.columns, "home", F.col("home_group").alias("group"), F.lit(None).cast("array<bigint>").alias("visits"), F.lit(True).alias("member"))
    asking = placed.select(*compared.columns, "home", F.inline("asked"), F.lit(False).alias("member"))
    sizes = (
        stored.select("label", "group", "member").union(asking.select("label", "group", "member"))
        .groupBy("label", "group")
        .agg(
            F.ceil(F.count_if("member") / part).cast("int").alias("member_parts"),
            F.ceil(F.count_if(~F.col("member")) / part).cast("int").alias("visitor_parts"),
        )
        .where("member_parts > 0")
    )
    # Each part of the members meets each part of the visitors of its group once.
    own = F.pmod(F.xxhash64("id"), F.when(F.col("member"), F.col("member_parts")).otherwise(F.col("visitor_parts"))).cast("int")
    across = F.explode(F.sequence(F.lit(0), F.when(F.col("member"), F.col("visitor_parts")).otherwise(F.col("member_parts")) - 1))
    dealt = (
        stored.union(asking).join(own_exchange(sizes, "group"), ["label", "group"])
        .select("*", own.alias("own"), across.alias("across"))
        .select(
            "label", "group", "id", "copies", "unit", "home", "visits", "member",
            F.when(F.col("member"), F.col("own")).otherwise(F.col("across")).alias("member_part"),
            F.when(F.col("member"), F.col("across")).otherwise(F.col("own")).alias("visitor_part"),
        )
    )

    def verify(group: pa.Table) -> pa.Table:
        members, visitors = group.filter(group["member"]), group.filter(pc.invert(group["member"]))
        out: list[tuple] = []
        if len(members) and len(visitors):
            counts, pairs = _match_cells(members, visitors, threshold)
            out = [(i, None, n) for i, n in zip(visitors["id"].to_pylist(), counts.tolist()) if n] + [(a, b, 0) for a, b in pairs]
        a, b, n = zip(*out) if out else ((), (), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "n": pa.array(n, pa.int64())})

    found = materialize(
        dealt.groupBy("label", "group", "member_part", "visitor_part").applyInArrow(verify, "a bigint, b bigint, n bigint")
    )
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    reached = connected_components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "id")
    named = classes.select("vector_key", "check_key", "id", "copies").join(counts, "id", "left").join(reached, "id", "left").select(
        "vector_key", "check_key",
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
        F.coalesce("component", "id").alias("component"),
    )
    keyed = rows.select("vec_id", "sound", "vector_key", "check_key")
    return keyed.join(own_exchange(named, "vector_key", "check_key"), ["vector_key", "check_key"], "left").select(
        "vec_id",
        F.when(F.col("sound"), F.col("links")).otherwise(F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("sound"), F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    )
