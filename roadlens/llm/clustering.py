"""Centroid clustering of whole-number vectors, with the nearest centroid found by Orchard's search.

Every centroid keeps a list of the others, nearest first. The search for a vector's centroid
walks down the list of the best one found so far and jumps to another list as soon as it meets
a closer centroid. By the triangle inequality nothing further down a list can win once its
distance from the list's owner is over twice the vector's distance from it, so most centroids
are never compared (Orchard, "A fast nearest-neighbor search algorithm", 1991).

All sums and distances are whole numbers, so the result is exact: it does not depend on the
order of rows, on partitions or on retried tasks. Tasks send one row per centroid and round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored

#: Components lie within this bound, so that squared distances of up to 1024 dimensions fit in 64 bits.
LARGEST = 1 << 25
#: Vectors that are searched for together, which bounds the memory of a task.
STEP = 20_000


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int = 1024, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Vectors as whole numbers floor(scale * x): columns vec_id, vector.

    Rows whose vector is null, has another number of components, or holds a null, NaN or
    infinite one are left out. A scaled component of 2**25 or more raises an error.
    """
    vector = F.transform(F.col(vector_column), lambda x: x.cast("double"))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(F.when(F.abs(x) * scale < LARGEST, x * scale).otherwise(F.raise_error(F.lit("a component is too large")).cast("double"))).cast("int"))
    usable = vectors.filter((F.size(F.col(vector_column)) == dimensions) & finite)
    return usable.select(F.col(id_column).alias("vec_id"), scaled.alias("vector"))


def first_by_hash(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The starting centroids: the vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order.

    Rows with one id are ordered by their vectors; null ids come last.
    """
    ordered = vectors.select(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).alias("hash"), "vector")
    rows = ordered.orderBy(F.col("hash").asc_nulls_last(), "vector").limit(count).collect()
    return np.array([row.vector for row in rows], np.int64)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each point's nearest centroid; ties go to the smaller number.

    All points search in step: each round compares every unfinished point with the next
    unvisited centroid of its current list.
    """
    k = len(centroids)
    apart = ((centroids[:, None] - centroids) ** 2).sum(axis=2)
    lists = np.argsort(apart, axis=1, kind="stable")
    reach = -(-apart // 4)  # a list goes on while reach <= distance, that is while apart <= 2 ** 2 * distance
    best = np.zeros(len(points), np.int64)
    distance = ((points - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(points), k), bool)
    visited[:, 0] = True
    place = np.zeros(len(points), np.int64)
    active = np.arange(len(points))
    while True:
        active = active[place[active] < k]
        other = lists[best[active], place[active]]
        within = reach[best[active], other] <= distance[active]
        active, other = active[within], other[within]
        if not len(active):
            return best, distance
        place[active] += 1
        new = ~visited[active, other]
        seen, other = active[new], other[new]
        visited[seen, other] = True
        found = ((points[seen] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[seen]) | ((found == distance[seen]) & (other < best[seen]))
        jumping = seen[closer]
        best[jumping], distance[jumping], place[jumping] = other[closer], found[closer], 0


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, STEP):
            part = batch.slice(start, STEP)
            yield part, part["vector"].flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new place: the floored mean of the vectors nearest to it; without any it stays."""
    k, dimensions = centroids.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, points in _blocks(batches, dimensions):
            cluster, _ = nearest(points, centroids)
            order = np.argsort(cluster, kind="stable")
            own, first = np.unique(cluster[order], return_index=True)
            sums[own] += np.add.reduceat(points[order], first, axis=0)
            counts += np.bincount(cluster, minlength=k)
        rows = [{"cluster": c, "members": int(counts[c]), "sums": sums[c].tolist()} for c in np.flatnonzero(counts).tolist()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("cluster", pa.int32()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))])
    parts = vectors.select("vector").mapInArrow(totals, "cluster int, members long, sums array<long>")
    places = parts.select("cluster", "members", F.posexplode("sums").alias("place", "part"))
    moved = centroids.copy()
    for cluster, place, total, members in places.groupBy("cluster", "place").agg(F.sum("part"), F.sum("members")).collect():
        moved[cluster, place] = total // members
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """The nearest centroid of every vector: vec_id, cluster, distance (squared)."""
    dimensions = centroids.shape[1]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, points in _blocks(batches, dimensions):
            cluster, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assigned, f"vec_id {kind}, cluster int, distance long")


def centroid_digest(centroid: np.ndarray) -> str:
    """SHA-256 of a centroid's components as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int = 8, rounds: int = 10, seed: int = 3, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """k-means over all usable vectors, after ``rounds`` moves of the centroids.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256. ``whole_vectors`` says which rows are
    usable. Repeated rows all count and stay; fewer vectors than clusters give one centroid
    each; an empty table gives no rows; other columns are ignored.
    """
    whole = stored(whole_vectors(vectors, dimensions, id_column=id_column, vector_column=vector_column), "vectors")
    centroids = first_by_hash(whole, clusters, seed).reshape(-1, dimensions)
    if not len(centroids):
        return whole.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256")
    for _ in range(rounds):
        centroids = moved_centroids(whole, centroids)
    assigned = stored(assign(whole, centroids), "assigned")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())

    def by_cluster(values: list) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)

    inertias = [sums.get(c, 0) for c in range(len(centroids))]
    return assigned.select(
        "vec_id", "cluster", "distance", by_cluster(inertias).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertias)).cast("long").alias("inertia"), by_cluster([centroid_digest(c) for c in centroids]).alias("centroid_sha256"),
    )
