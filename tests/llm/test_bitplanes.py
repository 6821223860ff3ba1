"""Clusters from bit planes against the same algorithm in plain Python numbers."""

import hashlib
import math
import random

import numpy as np
import pytest

from eventlens.llm.bitplanes import bit_planes, cluster_vectors, dot_products

SCHEMA = "id long, vector array<double>, cluster string, planes int"


def clusters_by_hand(rows, clusters, rounds):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    total = sum(f[2] for f in found)
    return sorted((i, k, d, sum(f[2] for f in found if f[1] == k), total, digests[k]) for i, k, d in found)


def test_dot_products_are_exact():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**28, (5, 64)), rng.integers(0, 2**28, (3, 64))
    got = dot_products(bit_planes(a, 28)[:, :, None], bit_planes(b, 28)[:, None, :])
    assert (got == a @ b.T).all()


@pytest.mark.parametrize("spread", [0.3, 40.0])
def test_clusters_match_plain_python(spark, spread):
    rng = random.Random(7)
    centres = [[rng.gauss(0, spread) for _ in range(64)] for _ in range(4)]
    rows = [(i, [x + rng.gauss(0, spread / 3) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(1000 + i, rows[i][1]) for i in range(20)]  # ties
    rows += [(2000, None), (2001, []), (2002, [0.0] * 63), (2003, [None] * 64), (2004, [0.0] * 63 + [math.nan]), (2005, [-math.inf] + [0.0] * 63)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, cluster_vectors(table, clusters=8, rounds=3).collect()))
    assert got == clusters_by_hand(rows, 8, 3)


def test_few_no_and_repeated_rows(spark):
    rows = [(1, [0.5] * 64, "x", 1), (1, [0.5] * 64, "x", 1), (None, [0.25] * 64, "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.distance for r in cluster_vectors(table).collect()) == [0, 0, 0]
    assert cluster_vectors(table.limit(0)).count() == 0
    assert cluster_vectors(table.limit(0)).columns == ["id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    far = spark.createDataFrame([(1, [1e30] * 64, "x", 1), (2, [0.0] * 64, "x", 1)], SCHEMA)
    with pytest.raises(ValueError, match="too far apart"):
        cluster_vectors(far)
