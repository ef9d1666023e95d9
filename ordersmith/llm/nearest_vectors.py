"""Nearest vectors by cosine, with a vantage-point tree for each shard of the vectors.

On vectors of length one the straight distance orders as the cosine does and obeys the triangle
inequality.  A tree splits its points by their distance from a vantage point; a half that the
inequality rules out for a query is skipped.  With ``relax`` above one, halves are also skipped
that might hold a slightly nearer vector; with one, the search is exact.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersmith.llm.staging import stage

LEAF = 256
SHARD_ROWS = 8192
QUERY_ROWS = 8192
SLACK = 1e-7
#: Cosines this close may be equal but for rounding.
TIE = 1e-12
#: Points scored at once.
SCORED = 1 << 16


class Tree(NamedTuple):
    """Distinct vectors in tree order; ``ids`` holds all rows, those of point i from first[i].

    A range of points longer than a leaf has its vantage point first; the nearer half of the
    others follows, up to ``within`` away, then the farther half, from ``beyond`` on.
    """

    points: np.ndarray
    unit: np.ndarray
    ids: np.ndarray
    first: np.ndarray
    within: np.ndarray
    beyond: np.ndarray


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector times the power of two that brings its largest component near one.

    No cosine changes, and squares of very large or small components stay in range.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def directions(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def halves(a: int, b: int) -> int:
    return (a + 1 + b) // 2


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Vectors that are equal once ``scaled`` become one point with all their ids in ascending order."""
    vectors = scaled(vectors)
    order = np.argsort(ids, kind="stable")
    keys = pd.Series([v.tobytes() for v in vectors[order]])
    group = keys.groupby(keys, sort=False).ngroup().to_numpy()
    by_point = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[by_point], prepend=-1))
    points = vectors[order][by_point[starts]]
    unit = directions(points)
    n = len(points)
    place, within, beyond = np.arange(n), np.zeros(n), np.zeros(n)
    todo = [(0, n)]
    while todo:
        a, b = todo.pop()
        if b - a <= LEAF:
            continue
        away = np.linalg.norm(unit[place[a + 1 : b]] - unit[place[a]], axis=1)
        by_distance = np.argsort(away, kind="stable")
        place[a + 1 : b] = place[a + 1 : b][by_distance]
        middle = halves(a, b)
        within[a], beyond[a] = away[by_distance[middle - a - 2]], away[by_distance[middle - a - 1]]
        todo += [(a + 1, middle), (middle, b)]
    sizes = np.diff(np.append(starts, len(ids)))[place]
    rows = np.concatenate([by_point[s : s + k] for s, k in zip(starts[place], sizes, strict=True)])
    first = np.append(0, np.cumsum(sizes))
    return Tree(points[place], unit[place], ids[order][rows], first, within, beyond)


class Search:
    """The nearest ``width`` points of a tree, and all that tie with the last, for many queries at once."""

    def __init__(self, tree: Tree, queries: np.ndarray, width: int, relax: float):
        self.tree, self.relax = tree, relax
        self.unit = directions(queries)
        self.near = np.full((len(queries), width), -np.inf)
        self.offered: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.visit(0, len(tree.unit), np.arange(len(queries)))

    def offer(self, a: int, b: int, who: np.ndarray) -> np.ndarray:
        """Compare queries with the points a to b; returns their cosines."""
        cosines = self.unit[who] @ self.tree.unit[a:b].T
        width = self.near.shape[1]
        values = np.hstack([self.near[who], cosines])
        self.near[who] = -np.partition(-values, width - 1, axis=1)[:, :width]
        row, column = np.nonzero(cosines >= self.near[who].min(axis=1, keepdims=True) - TIE)
        self.offered.append((who[row].astype(np.int32), (a + column).astype(np.int32), cosines[row, column]))
        return cosines

    def found(self) -> tuple[np.ndarray, np.ndarray]:
        """Queries, in ascending order, and their nearest points."""
        who, point, cosine = (np.concatenate(x) for x in zip(*self.offered, strict=True))
        near = np.flatnonzero(cosine >= self.near.min(axis=1)[who] - TIE)
        near = near[np.argsort(who[near], kind="stable")]
        return who[near], point[near]

    def reach(self, who: np.ndarray) -> np.ndarray:
        """How far away a point may be that still is among the nearest."""
        least = np.maximum(self.near[who].min(axis=1), -1)
        return np.sqrt(np.maximum(2 - 2 * least, 0)) / self.relax + SLACK

    def visit(self, a: int, b: int, who: np.ndarray) -> None:
        if not len(who) or a == b:
            return
        if b - a <= LEAF:
            self.offer(a, b, who)
            return
        away = np.sqrt(np.maximum(2 - 2 * self.offer(a, a + 1, who)[:, 0], 0))
        within, beyond, middle = self.tree.within[a], self.tree.beyond[a], halves(a, b)
        inner = away <= (within + beyond) / 2
        self.visit(a + 1, middle, who[inner])
        self.visit(middle, b, who[~inner])
        outward = inner & (beyond - away <= self.reach(who))
        self.visit(middle, b, who[outward])
        inward = ~inner & (away - within <= self.reach(who))
        self.visit(a + 1, middle, who[inward])


def nearest_in(tree: Tree, ids: np.ndarray, queries: np.ndarray, k: int, relax: float) -> pd.DataFrame:
    """Up to k nearest rows of a tree per query, without the query's own row."""
    queries = scaled(queries)
    who, point = Search(tree, queries, k + 1, relax).found()
    parts = []
    for at in range(0, len(who), SCORED):
        part = nearest_rows(tree, ids, queries, who[at : at + SCORED], point[at : at + SCORED], k)
        parts.append(part)
    return best_rows(pd.concat(parts), k)


def nearest_rows(
    tree: Tree, ids: np.ndarray, queries: np.ndarray, who: np.ndarray, point: np.ndarray, k: int
) -> pd.DataFrame:
    """Up to k nearest rows per query among those of the given points."""
    a, b = queries[who], tree.points[point]
    scores = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
    copies = np.minimum(np.diff(tree.first)[point], k + 1)
    rows = np.repeat(np.arange(len(who)), copies)
    turn = np.arange(len(rows)) - np.repeat(np.cumsum(copies) - copies, copies)
    frame = pd.DataFrame(
        {"query_id": ids[who[rows]], "vec_id": tree.ids[tree.first[point[rows]] + turn], "score": scores[rows]}
    )
    return best_rows(frame[frame.query_id != frame.vec_id], k)


def best_rows(frame: pd.DataFrame, k: int) -> pd.DataFrame:
    ordered = frame.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return ordered.groupby("query_id").head(k)


def usable(vectors: DataFrame, id: str, vector: str) -> DataFrame:
    """Rows vec_id, size and vector (doubles) with an id and a vector that has a direction."""
    rows = vectors.select(
        F.col(id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where("vec_id is not null").where(finite & F.exists("vector", lambda x: x != 0))
    return rows.withColumn("size", F.size("vector"))


def index_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """A tree for each shard of about SHARD_ROWS rows, over every usable row: size, shard, tree.

    Rows whose vector is null, zero, or holds a null or non-finite component aren't indexed.
    """
    rows = usable(vectors, id, vector)
    shards = -(-rows.count() // SHARD_ROWS) or 1

    def build(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()))
        packed = io.BytesIO()
        np.savez(packed, **{name: x for name, x in tree._asdict().items() if name != "unit"})
        return pd.DataFrame({"size": [key[0]], "shard": [key[1]], "tree": [packed.getvalue()]})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    trees = dealt.groupBy("size", "shard").applyInPandas(build, "size int, shard int, tree binary")
    return stage(trees, "vector-index")


def nearest_vectors(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relax: float = 1.0,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest indexed rows of each query: query_id, rank (from 1), vec_id, score.

    ``score`` is the cosine of the original vectors in double precision; equal scores are ranked
    by vec_id.  Rows with the query's own id don't count, repeated rows each do, and vectors of
    another length are never near.  Queries meet the trees in blocks of about QUERY_ROWS.  A query
    whose vector is null, zero or not finite has no result; of several vectors under one query id
    the least is taken.
    """
    asked = usable(queries, id, vector).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-asked.count() // QUERY_ROWS) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    asked = asked.select("vec_id", "vector", F.size("vector").alias("size"), block.alias("block"))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    shards = index.select("size", F.col("shard").alias("shard"))

    def search(trees: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        if trees.empty or part.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        with np.load(io.BytesIO(trees["tree"][0])) as packed:
            tree = Tree(unit=directions(packed["points"]), **packed)
        vectors = np.stack(part["vector"].to_numpy())
        return nearest_in(tree, part["vec_id"].to_numpy(), vectors, k, relax)

    pair = ["size", "shard", "block"]
    found = (
        index.withColumn("block", every_block)
        .groupBy(*pair)
        .cogroup(asked.join(shards, "size").groupBy(*pair))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
