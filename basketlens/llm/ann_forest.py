"""Approximate nearest neighbours from a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again, by the plane
midway between two of them, until few are left in a leaf.  All vectors are then
routed down every tree, which gives the index: a table of leaf members.  A
query visits the leaves of all trees in the order of one shared priority queue,
nearest planes first, until it has seen enough of the sample.

Vectors travel to the queries leaf by leaf, in blocks of bounded size, so a
crowded leaf is shared out over many tasks.  Equal vectors are indexed once,
with as many of their ids as a result can hold.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

TREES = 12
#: Vectors the trees are built from; more rows only fill their leaves.
SAMPLE = 50_000
LEAF = 64
#: How much of the sample a query looks through, as a share or at least so many,
#: counting a vector once for each tree that leads to it.  Half finds 95% of the
#: neighbours of evenly spread vectors; clustered ones need far less.
LOOK_SHARE, LOOK_LEAST = 0.5, 5_000
BLOCK = 512
#: Queries whose neighbours a task holds before it passes them on.
REMEMBERED_QUERIES = 100_000


@dataclass
class Tree:
    """Planes and leaves.  Node ``i`` sends vectors with a positive side to
    ``right[i]``, others to ``left[i]``; a negative child -k is leaf k - 1."""

    normal: np.ndarray
    shift: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.full(len(vectors), 0 if len(self.shift) else -1)
        while (inner := np.flatnonzero(at >= 0)).size:
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.normal[node]) > self.shift[node]
            at[inner] = np.where(side, self.right[node], self.left[node])
        return -at - 1


def build_tree(sample: np.ndarray, random: np.random.Generator, leaf: int = LEAF) -> Tree:
    normal, shift, left, right, sizes = [], [], [], [], []
    waiting = [(np.arange(len(sample)), None, None)]
    while waiting:
        rows, parent, side = waiting.pop()
        plane = _plane(sample[rows], random) if len(rows) > leaf else None
        if plane is None:
            sizes.append(len(rows))
            node = -len(sizes)
        else:
            node = len(shift)
            normal.append(plane[0])
            shift.append(plane[1])
            left.append(0)
            right.append(0)
            above = sample[rows] @ plane[0] > plane[1]
            waiting += [(rows[above], node, right), (rows[~above], node, left)]
        if side is not None:
            side[parent] = node
    return Tree(np.array(normal).reshape(-1, sample.shape[1]), np.array(shift), np.array(left), np.array(right), np.array(sizes))


def _plane(vectors: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float] | None:
    """A unit normal along two random vectors' difference, through the median.
    None if the vectors cannot be parted, being all alike."""
    for _ in range(8):
        a, b = vectors[random.choice(len(vectors), 2, replace=False)]
        if (length := np.linalg.norm(a - b)) > 1e-12:
            normal = (a - b) / length
            sides = vectors @ normal
            shift = float(np.median(sides))
            if 0 < (sides > shift).sum() < len(vectors):
                return normal, shift
    return None


def probe(trees: list[Tree], query: np.ndarray, enough: int) -> list[tuple[int, int]]:
    """The ``(tree, leaf)`` pairs to search for one query, nearest first: those
    whose planes add up to the least squared distance on the wrong side."""
    queue = [(0.0, t, 0 if len(tree.shift) else -1) for t, tree in enumerate(trees)]
    margins = [tree.normal @ query - tree.shift for tree in trees]
    found, seen = [], 0
    while queue and seen < enough:
        away, t, node = heapq.heappop(queue)
        tree = trees[t]
        while node >= 0:
            margin = margins[t][node]
            near, far = (tree.right, tree.left) if margin > 0 else (tree.left, tree.right)
            heapq.heappush(queue, (away + margin * margin, t, int(far[node])))
            node = int(near[node])
        found.append((t, -node - 1))
        seen += int(tree.sizes[-node - 1])
    return found


def usable(vectors: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """``id`` and ``vec`` (doubles) of rows that can be compared: not null, not
    all zero, with no null or non-finite component."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.dropna().where(finite & F.exists("vec", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _in_blocks(rows: DataFrame, key: str) -> GroupedData:
    """The rows of each leaf, dealt by a hash of ``key`` into as many blocks as
    their number asks for.  Leaves are as few as the sample allows."""
    sizes = rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = rows.join(F.broadcast(sizes), ["tree", "leaf"])
    return dealt.groupBy("tree", "leaf", F.pmod(F.xxhash64(key), F.col("blocks")).alias("block"))


def _sample(vectors: DataFrame, size: int) -> np.ndarray:
    """The ``size`` distinct vectors with the smallest hashes, or all if fewer.

    Sorting with a limit would send that many vectors of every partition to the
    driver.  The hashes are spread evenly, so a bound that few more than ``size`` of
    them keep follows from their number, and only those vectors are sent.
    """
    hashed = vectors.withColumn("hash", F.xxhash64("vec"))
    total = hashed.select("hash").distinct().count()
    if total > 2 * size:
        share = (size + 10 * size**0.5 + 10) / total
        hashed = hashed.where(F.col("hash") <= int(share * 2**64) - 2**63)
    found = hashed.distinct().orderBy("hash", "vec").limit(size).toPandas()["vec"]
    return np.stack(found) if len(found) else np.zeros((0, 1))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vec_col: str = "embedding",
    trees: int = TREES, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows found for each query, by Euclidean distance:
    ``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` (the distance).

    A query is not its own neighbour.  Ties go to the smaller id.  Rows that
    ``usable`` rejects take no part on either side.  Ids are whole numbers; a
    row repeated with the same id counts once.  All vectors have one length.
    The planes come from the ``SAMPLE`` vectors with the smallest hashes; every
    vector is indexed.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_col, vec_col).dropDuplicates(["id"])
    same = Window.partitionBy("vec").orderBy("id")
    distinct = (rows.withColumn("nr", F.row_number().over(same)).where(F.col("nr") <= k + 1)
                .groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    asked = usable(queries, id_col, vec_col).dropDuplicates(["id"])
    sample = _sample(rows.select("vec"), SAMPLE)
    if not len(sample):
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    forest = [build_tree(sample, np.random.default_rng([seed, t])) for t in range(trees)]
    enough = int(max(LOOK_LEAST, LOOK_SHARE * len(sample)))
    sent = spark.sparkContext.broadcast(forest)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vec"))
            for t, tree in enumerate(sent.value):
                leaf = tree.leaves(points).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(leaf), t, np.int32)), pa.array(leaf), *batch.columns], names=["tree", "leaf", "vec", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, point in zip(batch.column("id").to_pylist(), _matrix(batch.column("vec"))):
                places = np.array(probe(sent.value, point, enough), np.int32)
                n = len(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places[:, 0]), pa.array(places[:, 1]), pa.array(np.full(n, query)), pa.array([point.tolist()] * n)],
                    names=["tree", "leaf", "query_id", "point"],
                )

    index = distinct.mapInArrow(route, "tree int, leaf int, vec array<double>, ids array<long>")
    blocks = _in_blocks(index, "vec").agg(F.collect_list(F.struct("vec", "ids")).alias("members"))
    visits = asked.mapInArrow(ask, "tree int, leaf int, query_id long, point array<double>")
    visits = _in_blocks(visits, "query_id").agg(F.collect_list(F.struct("query_id", "point")).alias("asked"))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(k)
        for batch in batches:
            for members, asked in zip(batch.column("members"), batch.column("asked")):
                best.search(members.values, asked.values)
                if len(best.found) >= REMEMBERED_QUERIES:
                    yield best.take()
        yield best.take()

    found = blocks.join(visits, ["tree", "leaf"]).select("members", "asked").mapInArrow(rank, "query_id long, id long, score double")
    found = found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )


class _Best:
    """The ``k`` closest ids that one task has found for each query so far."""

    def __init__(self, k: int):
        self.k, self.found = k, {}

    def search(self, members: pa.StructArray, asked: pa.StructArray) -> None:
        """Compare a block with its queries; only what is closer than a query's
        ``k``-th so far is looked at further.  An id met in several trees counts once."""
        points, ids = _matrix(members.field("vec")), members.field("ids")
        owner, flat = np.asarray(ids.value_parent_indices()), np.asarray(ids.flatten())
        nothing = np.zeros(0, np.int64), np.zeros(0)
        for query, point in zip(np.asarray(asked.field("query_id")).tolist(), _matrix(asked.field("point"))):
            away = np.sqrt(((points - point) ** 2).sum(axis=1))[owner]
            known, distance = self.found.get(query, nothing)
            near = flat != query
            if len(known) == self.k:
                near &= away <= distance[-1]
            if near.any() or query not in self.found:
                known, first = np.unique(np.append(known, flat[near]), return_index=True)
                distance = np.append(distance, away[near])[first]
                order = np.lexsort((known, distance))[: self.k]
                self.found[query] = known[order], distance[order]

    def take(self) -> pa.RecordBatch:
        """All rows found, which are then forgotten."""
        sizes = [len(i) for i, _ in self.found.values()]
        query = np.repeat(np.array([*self.found], np.int64), sizes)
        ids, scores = (np.concatenate([np.zeros(0, t), *(f[i] for f in self.found.values())]) for i, t in enumerate((np.int64, np.float64)))
        self.found = {}
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query_id", "id", "score"])
