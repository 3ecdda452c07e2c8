"""Approximate nearest neighbours with a forest of random-projection trees.

Each tree splits space at the median along directions between random pairs of points, so its leaves hold
equal shares of the data however dense a region is. The trees are fitted on a bounded sample, and every
vector is filed in one leaf of each tree. A query walks all trees through one priority queue, always
opening the branch that lies nearest to it, until it has collected enough leaves; the vectors of those
leaves are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.store import read_documents

TREES = 4
SAMPLE = 20_000  # vectors that the trees are fitted on
LEAF = 75  # vectors of the sample in a leaf
SHARE = 0.25  # of all leaves that a query visits
LEAST_LEAVES = 24
HELD = 100_000  # queries that a task holds at once
BLOCK = 256  # queries that are compared with a batch of vectors at once


@dataclass
class Forest:
    """Complete binary trees of equal depth: node k has the children 2k and 2k + 1, the root is 1."""
    directions: np.ndarray  # tree, node, dimension
    thresholds: np.ndarray  # tree, node
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, numbered over the whole forest."""
        out = []
        for tree, (directions, thresholds) in enumerate(zip(self.directions, self.thresholds)):
            node = np.ones(len(vectors), np.int64)
            for _ in range(self.depth):
                node = 2 * node + ((vectors * directions[node]).sum(1) > thresholds[node])
            out.append((tree << (self.depth + 1)) + node)
        return np.column_stack(out)

    def search(self, query: np.ndarray, count: int) -> list[int]:
        """The ``count`` leaves nearest to ``query``, from all trees through one queue."""
        margins = self.directions @ query - self.thresholds
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        found: list[int] = []
        while queue and len(found) < count:
            distance, tree, node = heapq.heappop(queue)
            if node >> self.depth:
                found.append((tree << (self.depth + 1)) + node)
                continue
            margin = margins[tree, node]
            near = 2 * node + int(margin > 0)
            heapq.heappush(queue, (distance, tree, near))
            heapq.heappush(queue, (max(distance, abs(margin)), tree, near ^ 1))
        return found


def fit_forest(sample: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 1) -> Forest:
    """Fit trees whose leaves hold about ``leaf`` of the ``sample`` (unit vectors)."""
    draw = np.random.default_rng(seed)
    depth = max(0, int(np.log2(max(1, len(sample)) / leaf)))
    directions = np.zeros((trees, 1 << depth, sample.shape[1]))
    thresholds = np.zeros((trees, 1 << depth))
    for tree in range(trees):
        node = np.ones(len(sample), np.int64)
        for level in range(depth):
            for k in range(1 << level, 2 << level):
                here = sample[node == k]
                if len(here) > 1:
                    a, b = here[draw.choice(len(here), 2, replace=False)]
                    way = a - b if np.any(a != b) else draw.normal(size=len(a))
                    directions[tree, k] = way / np.linalg.norm(way)
                    thresholds[tree, k] = np.median(here @ directions[tree, k])
            node = 2 * node + ((sample * directions[tree][node]).sum(1) > thresholds[tree][node])
    return Forest(directions, thresholds, depth)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True)  # keeps very small and very large vectors in range
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each pair of rows, in double precision."""
    return np.clip((_unit(a) * _unit(b)).sum(1), -1, 1)


def usable_vectors(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """id and v of the vectors that take part: of the usual length, finite, and not zero."""
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v")).where(
        F.col("id").isNotNull() & F.col("v").isNotNull()
        & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))
    usual = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return usable.where(F.size("v") == (usual["size"] if usual else 0))


def nearest(vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: query_id, rank, vec_id, score (cosine).

    ``is_query`` is a condition on the column ``id``. Equal scores go to the smaller id. Vectors that are
    null, zero, of an unusual length, or hold null or non-finite components take no part. Repeated rows
    count once; of an id with several vectors the nearest counts. Of identical vectors only the k + 1
    smallest ids can be among the results, so only those are filed.

    Where there are more than ``HELD`` queries, they are dealt to parts, and each leaf is ranked once for each part.
    """
    usable = usable_vectors(vectors, id_column, vector)
    total = usable.count()
    rows = usable.sample(min(1.0, SAMPLE / max(total, 1)), seed=1).select("v").toPandas()["v"]
    if not total:
        return usable.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _unit(np.stack(rows).astype(np.float64)) if len(rows) else np.zeros((0, 1))
    forest = fit_forest(sample)
    visits = max(LEAST_LEAVES, round(SHARE * TREES * 2 ** forest.depth))
    shared = usable.sparkSession.sparkContext.broadcast(forest)
    kind = usable.schema["v"].dataType.simpleString()
    queries = usable.where(is_query).distinct()
    parts = max(1, -(-queries.count() // HELD))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = shared.value.leaves(_unit(_matrix(batch.column("v")))) if len(batch) else np.zeros((0, TREES), int)
            own = pa.array(np.repeat(np.arange(len(batch)), leaves.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(leaves.ravel()), pa.array(np.zeros(len(own), bool)),
                                              batch.column("id").take(own), batch.column("v").take(own)],
                                             names=["leaf", "query", "id", "v"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                found = [shared.value.search(q, visits) for q in _unit(_matrix(batch.column("v")))]
                own = pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in found]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.ones(len(own), bool)),
                                                  batch.column("id").take(own), batch.column("v").take(own)],
                                                 names=["leaf", "query", "id", "v"])

    def closest(of: np.ndarray, to: np.ndarray, here: np.ndarray, there: np.ndarray) -> pa.RecordBatch:
        """The nearest of the vectors ``there``, whose ids ``here`` ascend, for each query (``of``, ``to``)."""
        rough = _unit(to) @ _unit(there).T
        rough[of[:, None] == here] = -np.inf
        _, first, vectors = np.unique(here, return_index=True, return_counts=True)
        best = np.maximum.reduceat(rough, first, axis=1)  # of each id
        places = min(k, len(first))
        last = np.partition(best, -places, axis=1)[:, -places]
        least = np.repeat(np.maximum(best, last[:, None]), vectors, axis=1)
        q, v = np.nonzero((rough >= least - 1e-9) & np.isfinite(rough))
        return pa.RecordBatch.from_pydict({"query_id": of[q], "vec_id": here[v], "score": cosines(to[q], there[v])})

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, asked = None, []
        for batch in batches:
            places = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in ("leaf", "part", "query")])
            ids, points = batch.column("id").to_numpy(), _matrix(batch.column("v"))
            cuts = np.flatnonzero((np.diff(places, axis=0) != 0).any(1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(places)]):
                if tuple(places[a, :2]) != place:
                    place, asked = tuple(places[a, :2]), []
                if places[a, 2]:
                    asked += [(ids[x:min(b, x + BLOCK)], points[x:min(b, x + BLOCK)]) for x in range(a, b, BLOCK)]
                    continue
                order = a + np.argsort(ids[a:b], kind="stable")
                for of, to in asked:
                    yield closest(of, to, ids[order], points[order])

    same = Window.partitionBy("v").orderBy("id")
    filed = usable.withColumn("n", F.dense_rank().over(same)).where(F.col("n") <= k + 1).select("id", "v").distinct()
    row = f"leaf long, query boolean, id long, v {kind}"
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    met = filed.mapInArrow(file, row).withColumn("part", every_part).unionByName(
        queries.mapInArrow(ask, row).withColumn("part", F.pmod(F.xxhash64("id", "v"), F.lit(parts)).cast("int")))
    pairs = (met.repartition("leaf", "part").sortWithinPartitions("leaf", "part", F.desc("query"))
             .mapInArrow(rank, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector."""
    return nearest(read_documents(spark, folder, "embeddings"), F.col("id") % 50 == 0)
