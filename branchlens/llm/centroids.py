"""k-means over whole tables of vectors, in exact integer arithmetic.

The nearest centroid is found by Orchard's search. Every centroid has a list of
the others, nearest first. A vector walks down the list of the best centroid so
far; when it meets a closer one, it goes on with that one's list. It stops at the
first entry that lies more than twice as far from the best centroid as the vector
does: by the triangle inequality neither that entry nor any later one is closer.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import tidy
from branchlens.llm.storage import settle


def whole_vectors(vectors: DataFrame, dim: int, scale: int, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """(id, v): vectors of ``dim`` finite components x as integers floor(scale * x).

    Others are left out. Components too large for 64-bit squared distances, which
    for 64 of them means beyond 94 million, count as the largest that fits.
    """
    most = isqrt(2**63 // (16 * dim)) - 1
    v = F.col(vec_col).cast("array<double>")
    unusable = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fitted = F.transform(v, lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(most))), F.lit(float(-most)))))
    return vectors.filter((F.size(v) == dim) & ~unusable).select(
        F.col(id_col).cast("long").alias("id"), fitted.cast("array<long>").alias("v")
    )


class Centroids:
    """Integer centroids with their distances and neighbour lists."""

    def __init__(self, places: np.ndarray):
        self.places = places
        self.apart = squares(places[:, None, :] - places[None, :, :])
        order = np.argsort(self.apart + np.diag(np.full(len(places), -1)), axis=1, kind="stable")
        self.neighbours = order[:, 1:]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(centroid, squared distance) of every point; ties go to the smaller number."""
        count = len(self.places)
        best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        distance = squares(points - self.places[0])
        visited = np.zeros((len(points), count), bool)
        visited[:, 0] = True
        walking = np.arange(len(points)) if count > 1 else place[:0]
        while len(walking):
            other = self.neighbours[best[walking], place[walking]]
            near = self.apart[best[walking], other] <= 4 * distance[walking]
            walking, other = walking[near], other[near]
            place[walking] += 1
            new = ~visited[walking, other]
            who, other = walking[new], other[new]
            visited[who, other] = True
            found = squares(points[who] - self.places[other])
            closer = (found < distance[who]) | ((found == distance[who]) & (other < best[who]))
            who = who[closer]
            best[who], distance[who], place[who] = other[closer], found[closer], 0
            walking = walking[place[walking] < count - 1]
        return best, distance


def squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", differences, differences)


def _points(batch: pa.RecordBatch, dim: int) -> np.ndarray:
    return batch["v"].flatten().to_numpy().reshape(-1, dim)


def moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the rounded-down mean of its vectors; one without any stays."""
    count, dim = centroids.places.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dim), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            points = _points(batch, dim)
            cluster, _ = centroids.nearest(points)
            order = np.argsort(cluster, kind="stable")
            some, first = np.unique(cluster[order], return_index=True)
            if len(some):
                sums[some] += np.add.reduceat(points[order], first, axis=0)
            sizes += np.bincount(cluster, minlength=count)
        some = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(sums[some]), pa.list_(pa.int64())), pa.array(sizes[some])], names=["cluster", "sums", "n"])

    parts = vectors.select("v").mapInArrow(tidy(add), "cluster long, sums array<long>, n long")
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("axis", "value")).groupBy("cluster", "axis").agg(exact("value"), exact("n"))
    places = centroids.places.copy()
    for row in totals.collect():  # one number per centroid and component
        places[row["cluster"], row["axis"]] = int(row["value"]) // int(row["n"])
    return Centroids(places)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, dim: int = 64, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vec_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """((id, cluster, distance) of every usable vector, the final centroids).

    Centroids start at the ``k`` vectors whose ids have the smallest hashes with
    ``seed`` (equal ids: smaller vector first), or at all where there are fewer.
    Repeated rows count as often as they occur. Without a usable vector there are
    no rows and no centroids. Centroids are held in memory, so ``k`` is meant for
    thousands at most.
    """
    points = settle(whole_vectors(vectors, dim, scale, id_col, vec_col), "points")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = points.select(draw.alias("draw"), "v").orderBy("draw", "v").limit(k).collect()
    if not first:
        return points.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, dim), np.int64)
    centroids = Centroids(np.array([r["v"] for r in first], np.int64))
    for _ in range(rounds):
        centroids = moved(points, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = centroids.nearest(_points(batch, dim))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return points.mapInArrow(tidy(assign), "id long, cluster int, distance long"), centroids.places
