"""K-means against plain integer arithmetic, on vectors made up for the test."""

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from userpulse.llm import centroid_clusters as clusters

SCHEMA = "id long, v array<bigint>, cluster string, _row int"


def plain(rows, k, rounds):
    centroids = [list(v) for _, v in sorted(rows, key=lambda r: (r[0], r[1]))[:k]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    near = lambda v: min((distance(v, c), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(near(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    return sorted((i, near(v)[1], near(v)[0]) for i, v in rows), centroids


@pytest.mark.parametrize(("n", "size", "spread", "k"), [(400, 6, 9, 7), (60, 3, 1, 16), (5, 4, 50, 16), (90, 12, 100_000, 5)])
def test_equal_to_plain_arithmetic(spark, n, size, spread, k):
    rand = random.Random(n)
    rows = [(i, [rand.randint(-spread, spread) for _ in range(size)]) for i in range(n)]
    # Repeats of a whole row, of an id and of a vector; many vectors lie equally near to two centroids.
    rows += rows[:3] + [(0, rows[4][1]), (n, rows[0][1])]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)
    found, centroids = clusters.cluster_vectors(df, F.col("v"), F.col("id"), k, 3)
    want, ends = plain(rows, k, 3)
    assert found.columns == ["id", "v", "_row", "cluster", "distance"]
    assert sorted((r["id"], r["cluster"], r["distance"]) for r in found.collect()) == want
    assert centroids.tolist() == ends


def test_no_rows_and_too_large_components(spark):
    found, centroids = clusters.cluster_vectors(spark.createDataFrame([], SCHEMA), F.col("v"), F.col("id"), 4, 2)
    assert found.columns == ["id", "v", "_row", "cluster", "distance"] and found.isEmpty() and len(centroids) == 0
    with pytest.raises(PySparkException, match="too large"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1 << 30], "", 1)], SCHEMA), F.col("v"), F.col("id"), 4, 2)
