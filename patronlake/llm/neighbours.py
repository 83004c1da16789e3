"""Nearest neighbours by inner product, through a tree of k-means centres.

The tree is fitted on a bounded sample; every row is then filed under a leaf. A
query walks the tree best bin first: a priority queue holds the branches met so
far, the closest is opened next, and leaves are visited in the order they come
up. How many to visit is calibrated: for some queries the true neighbours are
found by comparing with all rows, and visits are widened until the leaves seen
hold the wanted share of them.

Inner products become distances by one more component that brings every row to
the length of the longest, and is 0 in queries.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlake.llm.tables import read_table
from patronlake.session import written

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 100
RECALL = 0.97
CALIBRATION_QUERIES = 200
# Leaves over this size are searched in blocks, by several tasks.
BLOCK_ROWS = 20_000
_SAME_SCORE = 1e-9


@dataclass
class Tree:
    """Node 0 is the root. ``leaf`` numbers the nodes without children."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[np.ndarray] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)

    def add(self, centre: np.ndarray) -> int:
        self.centres.append(centre)
        self.children.append(np.zeros(0, dtype=np.int64))
        self.leaf.append(-1)
        return len(self.leaf) - 1

    def _distances(self, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
        centres = np.stack([self.centres[n] for n in nodes])
        return (centres * centres).sum(axis=1) - 2 * points @ centres.T

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point, by the closest centre on every level."""
        out, open_nodes = np.zeros(len(points), dtype=np.int64), [(0, np.arange(len(points)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(self.children[node]) == 0:
                out[rows] = self.leaf[node]
            elif len(rows):
                best = self._distances(self.children[node], points[rows]).argmin(axis=1)
                open_nodes += [(child, rows[best == k]) for k, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves that best-bin-first search comes to."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            children = self.children[node]
            if len(children) == 0:
                found.append(self.leaf[node])
            else:
                for distance, child in zip(self._distances(children, query[None])[0].tolist(), children.tolist()):
                    heapq.heappush(queue, (distance, child))
        return found


def _k_means(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        nearest = ((centres * centres).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
        centres = np.stack([points[nearest == k].mean(axis=0) if (nearest == k).any() else centres[k] for k in range(count)])
    return centres


def build_tree(points: np.ndarray, seed: int = 1) -> Tree:
    """Split by k-means until a node has at most LEAF_SAMPLE points or they are all alike."""
    rng, tree = np.random.default_rng(seed), Tree()
    open_nodes = [(tree.add(points.mean(axis=0)), points)]
    while open_nodes:
        node, own = open_nodes.pop()
        centres = np.unique(_k_means(own, BRANCHES, rng), axis=0) if len(own) > LEAF_SAMPLE else own[:0]
        nearest = ((centres * centres).sum(axis=1) - 2 * own @ centres.T).argmin(axis=1) if len(centres) > 1 else np.zeros(0)
        used = np.unique(nearest).astype(int)
        if len(used) < 2:
            tree.leaf[node] = sum(n >= 0 for n in tree.leaf)
            continue
        tree.children[node] = np.array([tree.add(centres[k]) for k in used])
        open_nodes += [(child, own[nearest == k]) for k, child in zip(used, tree.children[node])]
    return tree


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null, NaN or infinite component, and not all are 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows for each query among ``vectors``, never the query's own row; ties to the smaller id."""
    parts = []
    for start in range(0, len(queries), 256):
        block = queries[start:start + 256]
        rough = block @ vectors.T
        rough[query_ids[start:start + 256, None] == ids[None]] = -np.inf
        if len(ids) > k:
            least = -np.partition(-rough, k - 1, axis=1)[:, k - 1] - _SAME_SCORE * (1 + np.abs(rough[rough > -np.inf]).max(initial=0))
            q, v = np.nonzero((rough >= least[:, None]) & (rough > -np.inf))
        else:
            q, v = np.nonzero(rough > -np.inf)
        parts.append(pd.DataFrame({"query_id": query_ids[start + q], "vec_id": ids[v], "score": (block[q] * vectors[v]).sum(axis=1)}))
    found = pd.concat(parts).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id").head(k)


FOUND_SCHEMA = "query_id long, vec_id long, score double"


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def compare_with_all(rows: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int = NEIGHBOURS) -> DataFrame:
    """The true neighbours of a few queries, by comparing them with every row (vec_id, vector)."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            found = _best(queries, query_ids, _matrix(batch.column("vector"), queries.shape[1]), ids, k)
            yield pa.RecordBatch.from_pandas(found, preserve_index=False)

    return _ranked(rows.select("vec_id", "vector").mapInArrow(search, FOUND_SCHEMA), k)


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The k rows with the largest inner product for every query row, nearest first.

    ``rows`` has vec_id and vector (an array of numbers); ``is_query`` picks the
    queries among them. Vectors that are not :func:`usable`, or lack an id or
    the commonest length, take no part; of rows with the same id the one with the
    smallest vector does. Returns query_id, rank, vec_id, score.
    """
    spark = rows.sparkSession
    good = rows.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asked"))
    width = good.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = width["width"]
    good = (good.where(F.size("vector") == width).groupBy("vec_id").agg(F.min(F.struct("vector", "asked")).alias("row"))
            .select("vec_id", "row.vector", F.coalesce("row.asked", F.lit(False)).alias("asked")))
    good = written(good, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = good.agg(F.max(squares)).first()[0]

    def lengthened(vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(longest - (vectors * vectors).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    sample = good.select("vector").orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow()
    tree = build_tree(lengthened(_matrix(sample.column("vector").combine_chunks(), width)))
    shared = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaves(lengthened(_matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], [*batch.schema.names, "leaf"])

    filed = written(good.mapInArrow(file, "vec_id long, vector array<double>, asked boolean, leaf long"), "filed-vectors")
    # Of equal vectors only the smallest ids can be among the k nearest; one more may be the query itself.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = filed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "asked")

    some = filed.where("asked").orderBy(F.xxhash64("vec_id", F.lit(1))).limit(CALIBRATION_QUERIES).toPandas()
    if not len(some):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    asked, ids = np.stack(some["vector"].to_numpy()), some["vec_id"].to_numpy()
    leaves = max(tree.leaf) + 1
    order = {q: {leaf: at for at, leaf in enumerate(tree.visits(np.append(v, 0.0), leaves))} for q, v in zip(ids, asked)}
    truth = compare_with_all(index, ids, asked, k).join(index.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf")
    needed = np.sort([order[r["query_id"]][r["leaf"]] + 1 for r in truth.collect()])
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1]) if len(needed) else 1

    blocks = {r["leaf"]: -(-r["count"] // BLOCK_ROWS) for r in index.groupBy("leaf").count().collect()}

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            stops = [[(leaf, b) for leaf in shared.value.visits(np.append(v, 0.0), visits) for b in range(blocks.get(leaf, 0))]
                     for v in vectors]
            owner = np.repeat(np.arange(len(stops)), [len(s) for s in stops])
            flat = np.array([x for s in stops for x in s], dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(owner)), batch.column("vector").take(pa.array(owner)),
                 pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["query_id", "query", "leaf", "block"])

    def search(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _best(np.stack(queries["query"].to_numpy()), queries["query_id"].to_numpy(),
                     np.stack(vectors["vector"].to_numpy()), vectors["vec_id"].to_numpy(), k)

    walks = filed.where("asked").select("vec_id", "vector").mapInArrow(
        walk, "query_id long, query array<double>, leaf long, block long")
    sizes = spark.createDataFrame(list(blocks.items()), "leaf long, blocks long")
    dealt = index.join(F.broadcast(sizes), "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    found = walks.groupBy("leaf", "block").cogroup(dealt.groupBy("leaf", "block")).applyInPandas(search, FOUND_SCHEMA)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, F.col("vec_id") % 20 == 0)
