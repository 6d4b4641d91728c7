"""Nearest vectors by inner product, through a hierarchical k-means tree.

The tree splits a sample of the vectors into ever smaller clusters; every
vector then belongs to the leaf it reaches from the root. A query walks the
tree best bin first: a priority queue holds the branches not yet taken, and the
one whose centre is nearest comes next. How many leaves it visits is widened
until queries drawn from the sample find the wanted share of their true
neighbours.

Vectors get one more coordinate that brings them to equal length, which makes
the largest inner product the smallest distance. The leaves are searched as
joins of blocks: a large leaf, or one that many queries visit, is split.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parity.plans.tables import read_table, work_dir

#: Children of a branch, and Lloyd's iterations for each split.
BRANCHES, ITERATIONS = 8, 8
#: Rows of vectors, and of queries, that one task compares at once.
BLOCK = 4096
#: Rounding that the fast product may show against the exact one, for unit vectors.
SLACK = 1e-9


@dataclass
class VectorTree:
    """Centres of all branches; ``children`` of each (none for a leaf) and the ``leaf`` number (-1 for inner ones)."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray
    longest: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the coordinate that brings them to the length of the longest."""
        rest = np.maximum(self.longest**2 - np.einsum("ij,ij->i", vectors, vectors), 0)
        return np.hstack([vectors, np.sqrt(rest)[:, None]])

    def _distances(self, points: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.centres, self.centres) - 2 * points @ self.centres.T

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by always taking the nearest branch."""
        distances, node = self._distances(self.lifted(vectors)), np.zeros(len(vectors), np.int64)
        while True:
            inner = np.flatnonzero(self.leaf[node] < 0)
            if not len(inner):
                return self.leaf[node]
            for n in np.unique(node[inner]).tolist():
                here = inner[node[inner] == n]
                below = np.array(self.children[n])
                node[here] = below[distances[np.ix_(here, below)].argmin(axis=1)]

    def visits(self, queries: np.ndarray, most: int) -> Iterator[list[int]]:
        """For each query the first ``most`` leaves, best bin first."""
        points = np.hstack([queries * (self.longest / np.linalg.norm(queries, axis=1))[:, None], np.zeros((len(queries), 1))])
        for row in self._distances(points):
            queue, found = [(0.0, 0)], []
            while queue and len(found) < most:
                _, node = heapq.heappop(queue)
                if self.leaf[node] >= 0:
                    found.append(int(self.leaf[node]))
                for child in self.children[node]:
                    heapq.heappush(queue, (row[child], child))
            yield found


def _split(points: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """K-means labels; equal points are dealt out evenly, so that any set can be split."""
    k = min(BRANCHES, len(points))
    centres = points[random.choice(len(points), k, replace=False)]
    for _ in range(ITERATIONS):
        distances = np.einsum("ij,ij->i", centres, centres) - 2 * points @ centres.T
        label = distances.argmin(axis=1)
        for i in range(k):
            if (label == i).any():
                centres[i] = points[label == i].mean(axis=0)
    return label


def grow_tree(sample: np.ndarray, leaves: int, longest: float, seed: int = 0) -> VectorTree:
    """A tree of about ``leaves`` leaves over a sample of the vectors."""
    tree, random = VectorTree(np.empty(0), [[]], np.empty(0), longest), np.random.default_rng(seed)
    points = tree.lifted(sample)
    most = max(2, len(points) // max(leaves, 1))
    centres, leaf, open_nodes = [points.mean(axis=0)], [-1], [(0, np.arange(len(points)))]
    n_leaves = 0
    while open_nodes:
        node, members = open_nodes.pop()
        label = _split(points[members], random) if len(members) > most else np.zeros(len(members), int)
        parts = [members[label == i] for i in np.unique(label)]
        if len(parts) == 1:
            leaf[node], n_leaves = n_leaves, n_leaves + 1
            continue
        for part in parts:
            tree.children[node].append(len(centres))
            open_nodes.append((len(centres), part))
            centres.append(points[part].mean(axis=0))
            leaf.append(-1)
            tree.children.append([])
    tree.centres, tree.leaf = np.array(centres), np.array(leaf)
    return tree


def calibrate(tree: VectorTree, sample: np.ndarray, k: int, recall: float, queries: int = 500) -> int:
    """Leaves to visit until vectors of the sample find the share ``recall`` of their ``k`` nearest in it."""
    asked = sample[:queries]
    scores = asked @ sample.T
    scores[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    near = np.argsort(-scores, axis=1)[:, :min(k, len(sample) - 1)]
    leaf_of, leaves = tree.assign(sample), int(tree.leaf.max()) + 1
    place = np.empty((len(asked), leaves), int)
    for i, order in enumerate(tree.visits(asked, leaves)):
        place[i, order] = np.arange(leaves)
    needed = np.sort(place[np.arange(len(asked))[:, None], leaf_of[near]].ravel())
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1 if len(needed) else leaves


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _usable(vector: Column) -> Column:
    """Vectors with a direction: not null, empty or zero, and all components finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
                    recall: float = 0.97, sample_rows: int = 20_000) -> DataFrame:
    """For each row where ``is_query`` holds, the ``k`` nearest other rows found: ``query``, ``rank``, ``neighbour``, ``score``.

    The score is the inner product in double precision; equal scores go by
    the smaller key. The tree and the number of visits are fitted on
    ``sample_rows`` rows at most, drawn by the hash of their keys; all rows are
    indexed. Null, empty and zero vectors, vectors with null or non-finite
    components, vectors of another length than most, and rows without a key
    take no part. Rows with the query's key are not its neighbours. With
    ``k`` candidates or fewer, all are returned. An empty table gives no rows.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "vector-tree")
    rows = vectors.where(_usable(vectors[vector]) & vectors[key].isNotNull()).select(
        vectors[key].alias("key"), vectors[vector].cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.groupBy(F.size("vector").alias("width")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).orderBy(F.desc("n"), "width").first()
    key_type = rows.schema["key"].dataType.simpleString()
    result = f"query {key_type}, rank int, neighbour {key_type}, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == sizes["width"])
    drawn = rows.orderBy(F.xxhash64("key"), "key").select("vector").limit(sample_rows).toArrow()
    sample = _matrix(drawn.column(0))
    tree = grow_tree(sample, max(1, min(len(sample) // 20, int(sizes["n"]**0.5))), float(sizes["longest"])**0.5)
    visits, sample_leaf = calibrate(tree, sample, k, recall), tree.assign(sample)
    slack = SLACK * max(1.0, float(sizes["longest"]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tree.assign(_matrix(batch.column(1))), pa.int64())], names=[*batch.schema.names, "leaf"])

    rows.mapInArrow(place, f"key {key_type}, vector array<double>, asks boolean, leaf bigint").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    held = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # a row for each leaf

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The leaves each query visits, and a score that k neighbours in them reach at least: those of the sample there."""
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                queries = _matrix(part.column(1))
                scores = queries @ sample.T
                floor, leaves = [], []
                for order, score in zip(tree.visits(queries, len(held)), scores, strict=True):
                    most, rows_there = visits, sum(held.get(leaf, 0) for leaf in order[:visits])
                    while rows_there <= k and most < len(order):
                        rows_there, most = rows_there + held.get(order[most], 0), most + 1
                    leaves.append(order[:most])
                    near = np.zeros(len(tree.leaf), bool)
                    near[order[:most]] = True
                    there = score[near[sample_leaf]]
                    at = len(there) - k - 1  # one more, as the query itself may be in the sample
                    floor.append(np.partition(there, at)[at] - slack if at >= 0 else -np.inf)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(floor), pa.array(leaves, pa.list_(pa.int64()))],
                                                 names=["key", "vector", "floor", "leaves"])

    routed = (placed.where("asks").select("key", "vector").mapInArrow(route, f"key {key_type}, vector array<double>, floor double, leaves array<bigint>"))
    routed.write.parquet(f"{folder}/routed")
    routed = spark.read.parquet(f"{folder}/routed").select("key", "vector", "floor", F.explode("leaves").alias("leaf"))
    asking = {r["leaf"]: r["count"] for r in routed.groupBy("leaf").count().collect()}  # a row for each leaf
    blocks = spark.createDataFrame([(leaf, -(-n // BLOCK), -(-asking[leaf] // BLOCK)) for leaf, n in held.items() if leaf in asking],
                                   "leaf bigint, of_rows int, of_queries int")

    def dealt(frame: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one block of its side, once for every block of the other side."""
        return (frame.join(F.broadcast(blocks), "leaf").withColumn(own, F.pmod(F.xxhash64("key"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query": [], "neighbour": [], "score": []}
        if len(queries) and len(candidates):
            q, v = _matrix(queries["vector"]), _matrix(candidates["vector"])
            asked, keys = queries["key"].to_numpy(), candidates["key"].to_numpy()
            for first in range(0, len(q), 256):
                part = slice(first, first + 256)
                near = (q[part] @ v.T >= queries["floor"].to_numpy()[part][:, None]) & (asked[part][:, None] != keys[None, :])
                a, b = np.nonzero(near)
                for some in range(0, len(a), 100_000):  # the exact sum, in the same order for equal vectors
                    i, j = a[some:some + 100_000] + first, b[some:some + 100_000]
                    for name, values in zip(found, (asked[i], keys[j], (q[i] * v[j]).sum(axis=1)), strict=True):
                        found[name].append(values)
        columns = [np.concatenate(x) if x else np.empty(0) for x in found.values()]
        order = np.lexsort((columns[1], -columns[2], columns[0]))
        columns = [c[order] for c in columns]
        starts = np.flatnonzero(np.r_[True, columns[0][1:] != columns[0][:-1]]) if len(order) else np.empty(0, int)
        best = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)])) < k
        return pa.table([pa.array(c[best]) for c in columns], names=list(found)).cast(schema)

    spark_schema = f"query {key_type}, neighbour {key_type}, score double"
    schema = pa.schema([("query", drawn_type := rows.select("key").limit(0).toArrow().schema.field(0).type), ("neighbour", drawn_type), ("score", pa.float64())])
    by = ["leaf", "of_rows", "of_queries"]
    found = (dealt(routed, "of_queries", "of_rows").groupBy(*by).cogroup(dealt(placed.select("key", "vector", "leaf"), "of_rows", "of_queries").groupBy(*by))
             .applyInArrow(compare, spark_schema))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "neighbour"))
    return found.distinct().select("query", rank.alias("rank"), "neighbour", "score").where(F.col("rank") <= k)


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors["vec_id"] % 20 == 0).select(
        F.col("query").alias("query_id"), "rank", F.col("neighbour").alias("vec_id"), "score")
