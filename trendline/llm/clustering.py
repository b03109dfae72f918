"""Exact k-means over integer vectors that skips most distances.

Each vector remembers its distances to all centroids from the round in which they
were last computed. A centroid may have moved since then; by the triangle
inequality a remembered distance is wrong by no more than the length of its total
displacement. That is the norm of the summed moves, which is shorter than the sum
of their norms, because a centroid that wanders returns. The centroids of every
round are therefore kept. Where these bounds leave no doubt about the nearest
centroid, nothing is computed; all other vectors are compared with every centroid
again, exactly. The result is that of plain rounds over all distances.

Only centroids and their sums, bounded by the number of clusters, leave the tasks.

Defined results: equally near centroids go by their number; an empty cluster keeps
its centroid; repeated rows are each a vector; vectors without as many components
as the centroids, or with a NULL one, take no part; components beyond 2**26 in
either direction count as that, so that squared distances fit 64 bits; an empty
table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendline.llm.sampling import read_corpus
from trendline.llm.staging import staged

LIMIT = 2**26  # of a component
EXACT = 2**20  # components up to this size have squared distances that a double holds exactly
SLACK = 1e-6  # relative error of a remembered distance
BLOCK = 4096  # vectors compared at once


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    if largest <= EXACT and vectors.shape[1] <= 2048:
        x, c = vectors.astype(float), centroids.astype(float)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def displacement(history: list[np.ndarray]) -> np.ndarray:
    """How far each centroid lies now from where it was in each round."""
    return np.linalg.norm((np.stack(history) - history[-1]).astype(float), axis=2)


class Memory:
    """Clusters and remembered distances of some vectors."""

    def __init__(self, rows: int, centroids: int):
        self.cluster = np.full(rows, -1, np.int32)
        self.seen = np.zeros(rows, np.int32)  # round of the remembered distances
        self.distances = np.zeros((rows, centroids), np.float32)

    def doubtful(self, history: list[np.ndarray]) -> np.ndarray:
        """Vectors whose nearest centroid the bounds leave open."""
        moved = displacement(history)[self.seen]
        rows = np.arange(len(self.cluster))
        lower = self.distances * (1 - SLACK) - moved
        upper = self.distances[rows, self.cluster] * (1 + SLACK) + moved[rows, self.cluster]
        lower[rows, self.cluster] = np.inf
        return np.flatnonzero((self.cluster < 0) | ~(upper < lower.min(axis=1)))

    def assign(self, vectors: np.ndarray, history: list[np.ndarray]) -> int:
        """Bring the clusters up to date; returns how many vectors had to be compared."""
        open_rows = self.doubtful(history)
        for at in range(0, len(open_rows), BLOCK):
            rows = open_rows[at:at + BLOCK]
            exact = squared(vectors[rows], history[-1])
            self.cluster[rows] = exact.argmin(axis=1)
            self.distances[rows] = np.sqrt(exact)
            self.seen[rows] = len(history) - 1
        return len(open_rows)


STATE = "vec_id long, vector array<long>, cluster int, seen int, distances array<float>"


def _matrix(column: pa.Array, rows: int, dtype) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(rows, -1)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _assign(history: list[np.ndarray]):
    """One round over the vectors: new clusters, and what is remembered for the next."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors, memory = _matrix(batch.column("vector"), n, np.int64), Memory(n, len(history[-1]))
            if len(history) > 1:
                memory.cluster = batch.column("cluster").to_numpy().copy()
                memory.seen = batch.column("seen").to_numpy().copy()
                memory.distances = _matrix(batch.column("distances"), n, np.float32).copy()
            memory.assign(vectors, history)
            yield pa.record_batch({
                "vec_id": batch.column("vec_id"), "vector": batch.column("vector"), "cluster": pa.array(memory.cluster),
                "seen": pa.array(memory.seen), "distances": _lists(memory.distances)})
    return run


def _sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of the vectors of each cluster in one partition."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        clusters = batch.column("cluster").to_numpy()
        vectors = _matrix(batch.column("vector"), max(batch.num_rows, 1), np.int64) if batch.num_rows else np.zeros((0, 0), np.int64)
        for cluster in np.unique(clusters):
            own = vectors[clusters == cluster]
            total[int(cluster)] = total.get(int(cluster), 0) + np.append(len(own), own.sum(axis=0))
    yield pa.record_batch({"cluster": pa.array(list(total), pa.int32()),
                           "sums": pa.array([s.tolist() for s in total.values()], pa.list_(pa.int64()))})


def means(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down mean of each cluster; an empty one keeps its centroid."""
    parts = assigned.select("cluster", "vector").mapInArrow(_sums, "cluster int, sums array<long>")
    totals = (parts.select("cluster", F.posexplode("sums").alias("at", "value")).groupBy("cluster", "at")
              .agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect())  # clusters times components
    sums = {(r.cluster, r.at): int(r.value) for r in totals}
    new = centroids.copy()
    for cluster in {c for c, _ in sums}:
        count = sums[cluster, 0]
        new[cluster] = [sums[cluster, at + 1] // count for at in range(centroids.shape[1])]
    return new


def _nearest(centroids: np.ndarray):
    """Exact squared distance of each vector to its own centroid."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = _matrix(batch.column("vector"), batch.num_rows, np.int64) - centroids[batch.column("cluster").to_numpy()]
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "cluster": batch.column("cluster"),
                                       "distance": pa.array((away * away).sum(axis=1))})
    return run


def cluster(vectors: DataFrame, centroids: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` for every usable row of ``vectors``, with the
    squared distance to its centroid, and the centroids after ``rounds`` updates.

    ``vectors`` has ``vec_id`` and an integer array ``vector``; ``centroids`` are
    those to start from, one a row.
    """
    limited = F.transform("vector", lambda x: F.greatest(F.least(x, F.lit(LIMIT)), F.lit(-LIMIT)))
    state = (vectors.where((F.size("vector") == centroids.shape[1]) & F.forall("vector", lambda x: x.isNotNull()))
             .select(F.col("vec_id").cast("long"), limited.cast("array<long>").alias("vector")))
    history = [np.clip(centroids, -LIMIT, LIMIT)]
    for _ in range(rounds):
        state = staged(state.mapInArrow(_assign(list(history)), STATE), "clusters")
        history.append(means(state, history[-1]))
    last = state.mapInArrow(_assign(history), STATE)
    return last.select("vec_id", "cluster", "vector").mapInArrow(_nearest(history[-1]), "vec_id long, cluster int, distance long"), history[-1]


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """``count`` vectors drawn by a hash of ``seed`` and their id, in its order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    rows = vectors.where("vec_id IS NOT NULL").orderBy(drawn, "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def embedding_clusters(spark: SparkSession, root: str, components: int = 64, count: int = 40, seed: int = 2) -> DataFrame:
    """Clusters of all embeddings, on components scaled to 1/256, with the spread of each."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (read_corpus(spark, root, "embeddings").where((F.size("embedding") == components) & usable)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x.cast("double"))).alias("vector")))
    start = first_centroids(vectors, count, seed)
    if not len(start):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    found, centroids = cluster(vectors, start)
    found = staged(found, "clustered")
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                                     for i, c in enumerate(centroids.tolist())], "cluster int, centroid_sha256 string")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # one row a cluster
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    return (found.join(F.broadcast(spread.crossJoin(total).join(digests, "cluster")), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
