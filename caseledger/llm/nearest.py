"""Exact search for the vectors with the highest inner products, by dual cover trees.

Queries and data are cut into blocks, and every pair of blocks is searched by itself. There,
both sides are indexed in a tree of balls, each covered by smaller ones. A pair of nodes is
passed over when no inner product between their balls can reach the worst k-th score that any
query of the group has so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseledger.llm.batches import read_table, row_key

#: Nodes of up to this many points aren't divided.
LEAF = 16
#: Centers are chosen from so many candidates at a time.
CANDIDATES = 256
NOTHING = -(1 << 62)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class Node:
    """A ball that holds the points ``begin`` to ``end`` of its tree's order, and the smaller balls
    that cover them: their centers, radii and first points, and those that are divided further."""

    def __init__(self, center: np.ndarray, radius: float, begin: int, end: int):
        self.center, self.norm, self.radius, self.begin, self.end = center, float(np.linalg.norm(center)), radius, begin, end
        self.centers, self.radii, self.begins, self.inner = np.zeros((0, len(center))), np.zeros(0), np.zeros(0, int), {}

    def divide(self, points: np.ndarray, order: np.ndarray) -> None:
        """Cover the ball's points by balls of half its radius, whose centers lie in no earlier one."""
        rest, members, parts = order[self.begin : self.end].copy(), [], []
        while len(rest):
            near = distances(points[rest[:CANDIDATES]], points[rest[:CANDIDATES]]) <= self.radius / 2
            covered, chosen = np.zeros(len(near), bool), []
            for candidate, ball in enumerate(near):
                if not covered[candidate]:
                    chosen.append(candidate)
                    covered |= ball
                    covered[candidate] = True
            distance = distances(points[rest], points[rest[chosen]])
            distance[chosen, np.arange(len(chosen))] = 0
            own = distance.argmin(axis=1)
            distance = distance[np.arange(len(rest)), own]
            inside = distance <= self.radius / 2
            by_center = np.argsort(own[inside], kind="stable")
            sizes = np.bincount(own[inside], minlength=len(chosen))
            some = np.flatnonzero(sizes)
            radii = np.maximum.reduceat(distance[inside][by_center], (np.cumsum(sizes) - sizes)[some])
            parts.append((points[rest[chosen]][some], radii, sizes[some]))
            members.append(rest[inside][by_center])
            rest = rest[~inside]
        order[self.begin : self.end] = np.concatenate(members)
        self.centers, self.radii, sizes = (np.concatenate(part) for part in zip(*parts))
        self.begins = self.begin + np.concatenate([[0], np.cumsum(sizes)])
        self.norms = np.linalg.norm(self.centers, axis=1)
        for i in np.flatnonzero((sizes > LEAF) & (self.radii > 0)):
            self.inner[int(i)] = Node(self.centers[i], float(self.radii[i]), int(self.begins[i]), int(self.begins[i + 1]))


def cover_tree(points: np.ndarray) -> tuple[Node, np.ndarray]:
    """The root of a tree over the rows of ``points``, and the order in which its nodes hold them."""
    order, center = np.arange(len(points)), points.mean(axis=0)
    root = Node(center, float(np.linalg.norm(points - center, axis=1).max()), 0, len(points))
    undivided = [root] if root.radius else []
    while undivided:
        node = undivided.pop()
        node.divide(points, order)
        undivided += node.inner.values()
    return root, order


class Search:
    """The best ``k`` (score, id, row) of each query over one block of data."""

    def __init__(self, queries: np.ndarray, query_rows: np.ndarray, data: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int):
        self.query_tree, order = cover_tree(queries.astype(float))
        self.queries, self.query_rows = queries[order], query_rows[order]
        self.data_tree, order = cover_tree(data.astype(float))
        self.data, self.ids, self.rows, self.k = data[order], ids[order], rows[order], k
        shape = (len(queries), k)
        self.scores, self.found, self.found_rows = np.full(shape, NOTHING), np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        largest = float(np.abs(queries).max(initial=0)) * float(np.abs(data).max(initial=0)) * queries.shape[1]
        self.exact_floats = largest * 4 < 2**53
        self.packed = largest * 4 * len(data) < 2**62
        self.slack = 1 + largest * 1e-6  # for rounding in distances

    def run(self) -> None:
        groups = [self.query_tree]
        while groups:
            group = groups.pop()
            if group.radius * 2 > self.data_tree.radius and len(group.radii):  # too wide to rule anything out
                for i, (center, radius) in enumerate(zip(group.centers, group.radii)):
                    groups.append(group.inner.get(i) or Node(center, float(radius), int(group.begins[i]), int(group.begins[i + 1])))
            else:
                self.descend(group)

    def descend(self, group: Node) -> None:
        """Search the data for one group of queries, the most promising balls first."""
        asked = slice(group.begin, group.end)
        nodes = [self.data_tree]
        while nodes:
            node = nodes.pop()
            if not len(node.radii):
                self.compare(asked, np.arange(node.begin, node.end))
                continue
            # No inner product of points in two balls is higher than this.
            highest = node.centers @ group.center + group.radius * (node.norms + node.radii) + node.radii * group.norm + self.slack
            order, at, size = np.argsort(-highest), 0, 2 * self.k
            while at < len(order) and highest[order[at]] >= self.scores[asked, -1].min():
                balls = order[at : at + size]
                nodes += [node.inner[i] for i in balls.tolist() if i in node.inner]
                leaves = [np.arange(node.begins[i], node.begins[i + 1]) for i in balls.tolist() if i not in node.inner]
                if leaves:
                    self.compare(asked, np.concatenate(leaves))
                at, size = at + size, 2 * size

    def compare(self, a: slice, b: np.ndarray) -> None:
        order = np.lexsort((self.rows[b], self.ids[b]))
        ids, rows, data = self.ids[b][order], self.rows[b][order], self.data[b][order]
        if self.exact_floats:
            scores = (self.queries[a].astype(float) @ data.T.astype(float)).astype(np.int64)
        else:
            scores = self.queries[a] @ data.T
        scores[self.query_rows[a][:, None] == rows] = NOTHING
        take = min(self.k, len(ids))
        if self.packed:  # one number for score and place, so that ties are settled as well
            keys = np.where(scores == NOTHING, NOTHING, scores * len(ids) - np.arange(len(ids)))
            best = np.argpartition(-keys, take - 1, axis=1)[:, :take]
        else:
            best = np.argsort(-scores, axis=1, kind="stable")[:, :take]
        scores = np.hstack([self.scores[a], np.take_along_axis(scores, best, 1)])
        ids, rows = np.hstack([self.found[a], ids[best]]), np.hstack([self.found_rows[a], rows[best]])
        order = np.lexsort((rows, ids, -scores), axis=1)[:, : self.k]
        self.scores[a], self.found[a], self.found_rows[a] = (np.take_along_axis(x, order, 1) for x in (scores, ids, rows))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, query_block: int = 4096, data_block: int = 16_384) -> DataFrame:
    """For each row of ``vectors`` (``vec_id`` long, ``vector`` array of longs) where ``is_query`` holds:
    the ``k`` other rows with the highest inner products, ties to the smaller ``vec_id``, as
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Inner products must fit into a long. Only vectors of as many components are compared; with fewer than ``k`` others, all are
    returned. Rows without id or vector, or with a null component, take no part. A repeated row is a
    row of its own. ``vectors`` should come straight from files: rows are told apart by their places there.
    """
    vectors = vectors.withColumn("row", row_key(vectors))
    rows = vectors.where("vec_id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")
    rows = rows.select("vec_id", "vector", "row", is_query.alias("asks"))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    data_blocks, query_blocks = -(-total // data_block) or 1, -(-asking // query_block) or 1
    own = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks))
    every = lambda blocks: F.explode(F.expr(f"sequence(0L, {blocks - 1}L)"))
    named = [F.col(name).alias(name) for name in ("vec_id", "row", "vector")]  # each side needs columns of its own
    keys = ["size", "query_block", "data_block"]
    data = rows.select(F.size("vector").alias("size"), every(query_blocks).alias("query_block"), own(data_blocks).alias("data_block"), *named)
    queries = rows.where("asks").select(F.size("vector").alias("size"), own(query_blocks).alias("query_block"), every(data_blocks).alias("data_block"), *named)

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "query_row", "vec_id", "row", "score"]
        if not asked.num_rows or not given.num_rows:
            return pa.table([pa.array([], pa.int64())] * 5, names)
        matrix = lambda table: table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        column = lambda table, name: table.column(name).to_numpy()
        task = Search(matrix(asked), column(asked, "row"), matrix(given), column(given, "vec_id"), column(given, "row"), k)
        task.run()
        query_ids = dict(zip(column(asked, "row"), column(asked, "vec_id")))
        some = task.scores > NOTHING
        row = np.repeat(task.query_rows, some.sum(axis=1))
        columns = [np.array([query_ids[r] for r in row], np.int64), row, task.found[some], task.found_rows[some], task.scores[some]]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    found = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(search, "query_id long, query_row long, vec_id long, row long, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest others of every hundredth embedding, by inner products of whole numbers:
    components are scaled by 1024 and rounded down; vectors with a component that isn't finite are left out."""
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(1024 * x.cast("double"))))
    vectors = read_table(spark, root, "embeddings").select("vec_id", scaled.alias("vector"))
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0)
