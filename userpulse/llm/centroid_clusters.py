"""K-means on integer vectors with exact distances, sped up by simplex projection.

A few pivots span a simplex. The distances of a point to them give it coordinates there: a
place in the pivots' space and a height above it. For two points, the coordinates alone
bound their distance: it is least if both heights point the same way, and greatest if they
point opposite ways. A centroid whose least distance exceeds another one's greatest cannot
be the nearest. Only the others are compared exactly, in integers. Coordinates are computed
once and stored with the vectors; each round reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userpulse.llm.tables import carried, stored

PIVOTS = 8
# Squared distances between vectors of up to 4,096 components below this bound fit 64 bits.
LARGEST = 1 << 24
SLICE_ROWS = 2_000


class Simplex:
    """Coordinates of points by their distances to pivots."""

    def __init__(self, points: np.ndarray, most: int = PIVOTS):
        """Take up to ``most`` of the points as pivots, leaving out those that add no dimension."""
        points = points.astype(np.float64)
        chosen, axes = [points[0]], np.zeros((0, points.shape[1]))
        for point in points[1:]:
            side = point - chosen[0]
            rest = side - axes.T @ (axes @ side)
            if len(chosen) < most and np.linalg.norm(rest) > 1e-3 * np.linalg.norm(side):
                chosen.append(point)
                axes = np.vstack([axes, rest / np.linalg.norm(rest)])
        self.pivots = np.array(chosen)
        sides = self.pivots[1:] - self.pivots[0]
        self.lengths = (sides**2).sum(1)
        self.inverse = np.linalg.inv(np.linalg.cholesky(sides @ sides.T)) if len(sides) else np.zeros((0, 0))

    def coordinates(self, vectors: np.ndarray) -> np.ndarray:
        """The place of each vector in the pivots' space, and its height above it last."""
        squares = np.stack([((vectors - p) ** 2).sum(1) for p in self.pivots], axis=1)
        place = (squares[:, :1] + self.lengths - squares[:, 1:]) / 2 @ self.inverse.T
        height = np.sqrt(np.maximum(squares[:, 0] - (place**2).sum(1), 0))
        return np.column_stack([place, height])


def nearest(vectors: np.ndarray, places: np.ndarray, centroids: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of each vector (of equals the first) and its squared distance.

    ``places`` and ``centres`` hold the coordinates of the vectors and the centroids.
    """
    across = ((places[:, None, :-1] - centres[None, :, :-1]) ** 2).sum(2)
    least = across + (places[:, -1:] - centres[:, -1]) ** 2
    greatest = across + (places[:, -1:] + centres[:, -1]) ** 2
    # Rounding in the coordinates is far below this share of their size.
    slack = 1e-6 * (1 + (places**2).sum(1) + (centres**2).sum(1).max())
    row, number = np.nonzero(least <= (greatest.min(1) + slack)[:, None])
    distances = np.full(least.shape, np.iinfo(np.int64).max)
    distances[row, number] = ((vectors[row] - centroids[number]) ** 2).sum(1)
    best = distances.argmin(1)
    return best, distances[np.arange(len(best)), best]


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


@dataclass
class Centroids:
    """The centroids of one round and their coordinates."""

    points: np.ndarray
    simplex: Simplex

    def assign(self, vectors: pa.Array, places: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(vectors, cluster, squared distance) of the rows, some thousand at a time."""
        centres = self.simplex.coordinates(self.points)
        for start in range(0, len(vectors), SLICE_ROWS):
            part = _matrix(vectors[start : start + SLICE_ROWS])
            yield part, *nearest(part, _matrix(places[start : start + SLICE_ROWS]), self.points, centres)


def _moved(ready: DataFrame, now: Centroids) -> np.ndarray:
    """The centroids after one round: the mean of each cluster, rounded down; an empty one stays."""
    k, size = now.points.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for part, cluster, _ in now.assign(batch.column(0), batch.column(1)):
                np.add.at(total, cluster, part)
                count += np.bincount(cluster, minlength=k)
        full = np.flatnonzero(count)
        if len(full):
            yield pa.RecordBatch.from_pydict(
                {"cluster": np.repeat(full, size).astype(np.int32), "at": np.tile(np.arange(size, dtype=np.int32), len(full)), "total": total[full].ravel(), "count": np.repeat(count[full], size)}
            )

    # Long sums of partial sums could overflow; decimals do not.
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("total", "count")]
    parts = ready.select("_vector", "_place").mapInArrow(sums, "cluster int, at int, total long, count long").groupBy("cluster", "at").agg(*exact)
    points = now.points.copy()
    # One row for each component of each centroid.
    for r in parts.collect():
        points[r["cluster"], r["at"]] = int(r["total"]) // int(r["count"])
    return points


def cluster_vectors(df: DataFrame, vector: Column, seed_order: Column, k: int, rounds: int) -> tuple[DataFrame, np.ndarray]:
    """Group the rows of ``df`` by their integer ``vector`` (array of bigint, one length, no nulls).

    The first ``k`` rows by ``seed_order`` (equals: by vector) are the first centroids, fewer
    if there are fewer rows. Returns the rows with ``cluster`` (int) and ``distance`` (squared,
    to the final centroid), and the final centroids. Columns of ``df`` with these two names
    are replaced. Repeated rows all count. An empty ``df`` gives no rows and no centroids. A
    component of 2 ** 24 or more, either way, fails the job: distances would overflow.
    """
    checked = F.when(F.exists(vector, lambda x: F.abs(x) >= LARGEST), F.raise_error(F.lit("a vector component is too large for exact distances"))).otherwise(vector)
    kept = [c for c in df.columns if c.lower() not in ("cluster", "distance")]
    rows = df.select(carried(df, ["cluster", "distance"]).alias("_row"), checked.alias("_vector"), seed_order.alias("_order"))
    first = rows.select("_order", "_vector").orderBy("_order", "_vector").limit(k).collect()
    if not first:
        return df.select(*[f"`{c}`" for c in kept], F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), np.zeros((0, 0), np.int64)
    points = np.array([r["_vector"] for r in first], np.int64)
    simplex = Simplex(points)

    @F.arrow_udf("array<double>")
    def places(vectors: pa.Array) -> pa.Array:
        parts = [simplex.coordinates(_matrix(vectors[i : i + SLICE_ROWS])) for i in range(0, len(vectors), SLICE_ROWS)]
        found = np.concatenate([np.zeros((0, len(simplex.pivots))), *parts])
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    ready = stored(rows.select("_row", "_vector", places("_vector").alias("_place")), "placed-vectors")
    for _ in range(rounds):
        points = _moved(ready, Centroids(points, simplex))
    final = Centroids(points, simplex)

    @F.arrow_udf("struct<cluster:int,distance:bigint>")
    def assigned(vectors: pa.Array, spots: pa.Array) -> pa.Array:
        found = [(c, d) for _, c, d in final.assign(vectors, spots)]
        cluster, distance = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found, strict=True) if found else ((), ())))
        return pa.StructArray.from_arrays([pa.array(cluster.astype(np.int32)), pa.array(distance)], ["cluster", "distance"])

    result = ready.select("_row", assigned("_vector", "_place").alias("_found"))
    return result.select(*[F.col(f"_row.`{c}`") for c in kept], "_found.cluster", "_found.distance"), points

