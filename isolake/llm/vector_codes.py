"""Short codes for vectors: each part of a vector is replaced by the number of the nearest entry of a codebook.

Codebooks are fitted to all vectors in whole-number arithmetic, so the result is the same for any number of
tasks. A block of vectors has a tree of balls for each part, built once and stored. It is built from the middle:
about the square root of the points become anchors, each the farthest from those before; every anchor's points
are divided further in the same way, and neighbouring balls are joined upwards to one root. Each ball caches the
number and the sum of its points.

To assign points, the list of candidate entries is handed down from the root. A ball drops the entries that are
farther than another for every point in it. With one entry left the ball belongs to it as a whole, and its cached
sum is used; only in balls at the end of the tree are points compared one by one.

Rows whose vector is null or has a null or infinite component or NaN are left out. Repeated rows count each
time. Of vectors with one id, the smallest can be a first entry. With fewer ids than entries, codebooks are shorter.
Without vectors the result is empty. Other columns are carried along under any name.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from isolake.llm.vectors import blocks, is_whole, matrix
from isolake.sinks.stores import cut_lineage

#: Balls with no more points than this aren't divided.
LEAF = 64
#: Largest component in whole numbers: squared distances of any width stay exact.
LARGEST = 1 << 24


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two whole-number matrices, exact: as float64 where those hold
    every value, else as int64."""
    most = max(np.abs(x).max(initial=0), np.abs(y).max(initial=0))
    kind = np.float64 if 4 * x.shape[1] * int(most) ** 2 < 1 << 52 else np.int64
    x, y = x.astype(kind), y.astype(kind)
    return ((x**2).sum(1)[:, None] - 2 * x @ y.T + (y**2).sum(1)).astype(np.int64)


@dataclass
class Balls:
    """A tree over points: ball i holds the points order[first[i]:end[i]] and has two halves, or none (-1)."""

    order: np.ndarray
    first: np.ndarray
    end: np.ndarray
    halves: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def _anchored(points: np.ndarray) -> list[np.ndarray]:
    """The points divided among anchors, each the farthest from the anchors before it."""
    owner = np.zeros(len(points), np.int64)
    anchors = points[:1]
    away = np.linalg.norm(points - points[0], axis=1)
    while len(anchors) ** 2 < len(points) and away.max() > 0:
        new = points[away.argmax()]
        # a point nearer to its anchor than half the way between the anchors can't change over
        near = np.flatnonzero(away > np.linalg.norm(anchors - new, axis=1)[owner] / 2)
        to_new = np.linalg.norm(points[near] - new, axis=1)
        won = to_new < away[near]
        owner[near[won]], away[near[won]] = len(anchors), to_new[won]
        anchors = np.vstack([anchors, new])
    order = np.argsort(owner, kind="stable")
    return [g for g in np.split(order, np.searchsorted(owner[order], np.arange(1, len(anchors)))) if len(g)]


def _joined(centre: np.ndarray, radius: np.ndarray, size: np.ndarray, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Centre and radius of ball i together with every ball."""
    both = (centre * size[:, None] + centre[i] * size[i]) / (size + size[i])[:, None]
    return both, np.maximum(np.linalg.norm(both - centre, axis=1) + radius, np.linalg.norm(both - centre[i], axis=1) + radius[i])


def build_balls(points: np.ndarray) -> Balls:
    """The tree over whole-number points (at least one)."""
    x = points.astype(np.float64)
    members: list[np.ndarray] = []
    halves: list[tuple[int, int]] = []

    def ball(held: np.ndarray, a: int = -1, b: int = -1) -> int:
        members.append(held)
        halves.append((a, b))
        return len(members) - 1

    def grown(held: np.ndarray) -> int:
        groups = _anchored(x[held]) if len(held) > LEAF else []
        if len(groups) < 2:
            return ball(held)
        nodes = [grown(held[g]) for g in groups]
        centre = np.array([x[members[k]].mean(0) for k in nodes])
        radius = np.array([np.linalg.norm(x[members[k]] - c, axis=1).max() for k, c in zip(nodes, centre)])
        size = np.array([len(members[k]) for k in nodes], np.float64)
        cost = np.array([_joined(centre, radius, size, i)[1] for i in range(len(nodes))])
        np.fill_diagonal(cost, np.inf)
        for _ in range(len(nodes) - 1):  # join the two balls that fit into the smallest one
            i, j = np.unravel_index(cost.argmin(), cost.shape)
            both, reach = _joined(centre, radius, size, i)
            nodes[i] = ball(np.concatenate([members[nodes[i]], members[nodes[j]]]), nodes[i], nodes[j])
            centre[i], radius[i], size[i] = both[j], reach[j], size[i] + size[j]
            gone = np.isinf(cost).all(1)
            gone[j] = True
            cost[i] = cost[:, i] = np.where(gone, np.inf, _joined(centre, radius, size, i)[1])
            cost[j], cost[:, j], cost[i, i] = np.inf, np.inf, np.inf
        return nodes[i]

    root = grown(np.arange(len(x)))
    first = np.zeros(len(members), np.int64)
    order = members[root]
    below = [root]
    while below:
        k = below.pop()
        if halves[k][0] >= 0:
            a, b = halves[k]
            first[a], first[b] = first[k], first[k] + len(members[a])
            below += [a, b]
    total = np.array([points[m].sum(0) for m in members])
    centre = np.array([t // len(m) for t, m in zip(total, members)])
    radius = np.array([np.linalg.norm(x[m] - c, axis=1).max() for m, c in zip(members, centre)])
    # the root comes last
    return Balls(order, first, first + np.array([len(m) for m in members]), np.array(halves), centre, radius, total)


def assign(points: np.ndarray, balls: Balls, book: np.ndarray, totals: bool) -> np.ndarray | tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones; or with ``totals`` the number and
    the sum of each entry's points."""
    apart = np.sqrt(_distances(book, book).astype(np.float64))
    count, total = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
    code = np.zeros(len(points), np.int64)
    at, open_ = np.array([len(balls.first) - 1]), np.ones((1, len(book)), bool)
    while len(at):
        away = np.where(open_, _distances(balls.centre[at], book), np.iinfo(np.int64).max)
        best = away.argmin(1)
        lead = (away - away.min(1)[:, None]).astype(np.float64)
        gap = apart[best]
        # an entry is out if the best one is nearer to every point of the ball, or lies at the same place before it
        open_ &= ~((lead > 2 * balls.radius[at][:, None] * gap * (1 + 1e-9)) | (gap == 0)) | (np.arange(len(book)) == best[:, None])
        owned, leaf = open_.sum(1) == 1, balls.halves[at, 0] < 0
        if totals:
            np.add.at(count, best[owned], (balls.end - balls.first)[at[owned]])
            np.add.at(total, best[owned], balls.total[at[owned]])
        else:
            for k, entry in zip(at[owned], best[owned]):
                code[balls.order[balls.first[k] : balls.end[k]]] = entry
        ends = np.flatnonzero(~owned & leaf)
        if len(ends):
            held = np.concatenate([balls.order[balls.first[k] : balls.end[k]] for k in at[ends]])
            lists = np.repeat(open_[ends], (balls.end - balls.first)[at[ends]], axis=0)
            code[held] = nearest = np.where(lists, _distances(points[held], book), np.iinfo(np.int64).max).argmin(1)
            if totals:
                np.add.at(count, nearest, 1)
                np.add.at(total, nearest, points[held])
        down = ~owned & ~leaf
        at, open_ = balls.halves[at[down]].ravel(), np.repeat(open_[down], 2, axis=0)
    return (count, total) if totals else code


def _first_entries(vectors: DataFrame, entries: int) -> list[pa.Array]:
    """The vectors with the smallest ids, in order of their ids."""
    ids = vectors.select("id").distinct().orderBy(F.asc_nulls_last("id")).limit(entries).select(F.col("id").alias("first"))
    found = vectors.join(F.broadcast(ids), F.col("id").eqNullSafe(F.col("first"))).groupBy("id").agg(F.min("vector").alias("vector"))
    return found.orderBy(F.asc_nulls_last("id")).toArrow()["vector"].combine_chunks()


def encode_vectors(vectors: DataFrame, id: str, vector: str, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, list[np.ndarray]]:
    """A row (row, code, error) for each vector of ``vectors``, and the codebook of each part.

    ``row`` is a struct of the other columns, ``code`` has the number of an entry for each part, ``error`` is the squared
    distance to those entries. Components count as floor(scale * x). Codebooks have ``entries`` entries of at most one part's width,
    so they are small enough for the driver; what it gets in each round are their sums."""
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != vector])
    whole = vectors.filter(is_whole(F.col(f"`{vector}`"))).select(F.col(f"`{vector}`").alias("vector"), rest.alias("row"), F.col(f"`{id}`").alias("id"))
    start = _first_entries(whole.select("id", "vector"), entries)
    kind = whole.schema["row"].dataType

    def cut(x: np.ndarray) -> list[np.ndarray]:
        if x.shape[1] % parts:
            raise ValueError(f"vectors of {x.shape[1]} components can't be cut into {parts} equal parts")
        return np.split(x, parts, axis=1)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches):
            points = [np.ascontiguousarray(p) for p in cut(matrix(b.column(0), scale, largest=LARGEST))]
            held = pickle.dumps([(p, build_balls(p)) for p in points])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(b)], pa.int32()), b.column(1)), pa.array([held])], ["rows", "balls"])

    if not len(start):
        return whole.limit(0).select("row", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error")), []
    trees = cut_lineage(whole.select("vector", "row").mapInArrow(grow, StructType().add("rows", ArrayType(kind)).add("balls", "binary")), "vector-balls")
    books = [np.ascontiguousarray(p) for p in cut(matrix(start, scale, largest=LARGEST))]

    for _ in range(rounds):

        def summed(batches: Iterator[pa.RecordBatch], books=books) -> Iterator[pa.RecordBatch]:
            count, total = np.zeros((parts, len(books[0])), np.int64), np.zeros((parts, *books[0].shape), np.int64)
            for b in batches:
                for held in b.column(0):
                    for k, (points, balls) in enumerate(pickle.loads(held.as_py())):
                        n, s = assign(points, balls, books[k], totals=True)
                        count[k] += n
                        total[k] += s
            part, entry, place = (i.ravel() for i in np.indices(total.shape))
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(place), pa.array(count[part, entry]), pa.array(total.ravel())], ["part", "entry", "place", "n", "total"])

        sums = trees.select("balls").mapInArrow(summed, "part long, entry long, place long, n long, total long")
        rows = sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).filter("n > 0").toArrow()
        part, entry, place, n, total = (rows[c].to_numpy() for c in rows.column_names)
        moved = np.array(books)
        moved[part, entry, place] = total // n
        books = list(moved)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i, held in enumerate(b.column(1)):
                found = pickle.loads(held.as_py())
                codes = np.stack([assign(points, balls, books[k], totals=False) for k, (points, balls) in enumerate(found)], axis=1)
                error = sum(((points - books[k][codes[:, k]]) ** 2).sum(1) for k, (points, _) in enumerate(found))
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, parts, dtype=np.int32), codes.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, 1).flatten(), lists, pa.array(error)], ["row", "code", "error"])

    return trees.mapInArrow(coded, StructType().add("row", kind).add("code", ArrayType(IntegerType())).add("error", "long")), books
