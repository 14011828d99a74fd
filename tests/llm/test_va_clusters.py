"""Vector clusters against a plain run of the same rounds, on vectors made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from budgetlens.llm.va_clusters import Cells, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string"


def plain_clusters(rows, rounds=3, clusters=16):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda x: (hashlib.sha256(f"1:{'' if x[0] is None else x[0]}".encode()).hexdigest(), x[1]))
    centroids = [v for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for i, members in groups.items():
            centroids[i] = [sum(x) // len(members) for x in zip(*members)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = {}
    for _, cluster, distance in found:
        sums[cluster] = sums.get(cluster, 0) + distance
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, c, d, sums[c], sum(sums.values()), names[c]) for i, c, d in found), key=str)


def rows_of(spark, rows, **options):
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(3)
    return sorted((tuple(x)[:6] for x in cluster_vectors(table, **options).collect()), key=str)


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(3)
    centres = random.normal(0, 0.2, (5, 64))
    return [(i, (centres[i % 5] + random.normal(0, 0.1, 64)).tolist()) for i in range(300)]


@pytest.mark.parametrize("bits", [2, 6])
def test_clusters_equal_a_plain_run(spark, vectors, bits):
    odd = [(900, None), (901, [0.1] * 63), (902, [0.1] * 63 + [None]), (903, [0.1] * 63 + [float("nan")]), (904, [0.1] * 63 + [float("-inf")]),
           (905, [1e4] * 64), (None, [0.0] * 64), vectors[7], vectors[7]]
    assert rows_of(spark, vectors + odd, bits=bits) == plain_clusters(vectors + odd)


def test_few_equal_vectors_share_the_first_centroid(spark):
    rows = [(i, [0.5] * 64) for i in range(4)]
    assert rows_of(spark, rows) == plain_clusters(rows)
    assert rows_of(spark, []) == []


def test_a_component_too_large_for_exact_distances_stops_the_run(spark):
    with pytest.raises(Exception, match="a component is larger"):
        rows_of(spark, [(1, [1e30] * 64)])


def test_cells_are_read_back_and_hold_their_values():
    vectors = np.random.default_rng(5).integers(-40, 40, (50, 7))
    cells = Cells(vectors.min(axis=0), vectors.max(axis=0), 3)
    found = cells.unpack(cells.pack(vectors))
    at = np.arange(7)
    assert (cells.start[at, found] <= vectors).all() and (vectors <= cells.stop[at, found]).all()
