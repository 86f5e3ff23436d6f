"""Vector search and near-duplicate vectors against brute force."""

import numpy as np
import pytest

from forgepulse.llm import jobs, nearest, neighbours


def test_top_k_is_exact(spark, data_root):
    rows = jobs.embeddings(spark, f"{data_root}/sf0.01").collect()
    ids = np.array([r["vec_id"] for r in rows])
    table = np.floor(np.array([r["embedding"] for r in rows], np.float64) * 256).astype(np.int64)
    want = []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = table @ table[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(ids[i], rank + 1, ids[j], scores[j]) for rank, j in enumerate(order)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, f"{data_root}/sf0.01").collect())) == sorted(want)


ODD = [
    (0, 1, [1.0, 0.0]), (1, 1, [1.0, 0.0]), (2, 1, [0.99, 0.05]), (3, None, [1.0, 0.0]), (4, 1, None), (5, 1, [0.0, 0.0]), (6, 1, [float("nan"), 1.0]),
    (7, 1, [None, 1.0]), (8, 2, [1.0, 0.0]), (9, 1, [1.0, 0.0, 0.0]), (10, 1, [1.0, float("inf")]), (None, 1, [1.0, 0.0]), (11, 2, []),
]


def test_top_k_of_odd_rows(spark):
    vectors = spark.createDataFrame([(i, v) for i, _, v in ODD], "id long, vector array<double>")
    found = nearest.top_k(vectors, vectors.filter("id in (0, 4, 9)"), k=3, block_rows=2)
    assert [(r["query_id"], r["id"]) for r in found.orderBy("query_id", "rank").collect()] == [(0, 1), (0, 3), (0, 8)]
    assert nearest.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def brute_links(ids, labels, units):
    near = (units @ units.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(ids), dtype=bool)
    component = ids.copy()
    while True:
        lower = np.minimum(component, np.where(near, component, component.max()).min(axis=1))
        if (lower == component).all():
            return {i: (n, c) for i, n, c in zip(ids.tolist(), near.sum(axis=1).tolist(), component.tolist())}
        component = lower


@pytest.mark.parametrize("crowd", [0, 700])
def test_near_duplicate_vectors(spark, data_root, crowd):
    rows = jobs.embeddings(spark, f"{data_root}/sf0.1").collect()
    ids, labels = (np.array([r[c] for r in rows]) for c in ("vec_id", "label"))
    units = np.array([r["embedding"] for r in rows], np.float64)
    if crowd:  # a large group of near copies, and one of exact copies
        noise = np.random.default_rng(0).standard_normal((crowd, units.shape[1])) * 0.02
        units[:crowd], labels[:crowd] = units[0] + noise, 1
        units[crowd : crowd + 200], labels[crowd : crowd + 200] = units[-1], labels[-1]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        [(i, x, u) for i, x, u in zip(ids.tolist(), labels.tolist(), units.tolist())], "id long, label int, vector array<double>"
    )
    want = brute_links(ids, labels, units)
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicate_vectors(vectors).collect()}
    assert got.keys() == want.keys()
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.97 * sum(n for n, _ in want.values())
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)


def test_tight_groups_that_link_are_one_component(spark):
    # 20 groups of 2 x 20 vectors: each has more than a list of nearer vectors in its own half
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 1, 1, 64))
    units = centres + 0.15 * rng.standard_normal((20, 2, 1, 64)) + 0.02 * rng.standard_normal((20, 2, 20, 64))
    units = units.reshape(-1, 64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    ids, labels = np.arange(len(units)), np.ones(len(units), int)
    want = brute_links(ids, labels, units)
    assert set(want.values()) == {(39, 40 * i) for i in range(20)}
    vectors = spark.createDataFrame([(i, 1, u) for i, u in enumerate(units.tolist())], "id long, label int, vector array<double>")
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicate_vectors(vectors).collect()} == want


def test_small_groups_beside_a_crowd(spark):
    # a crowd of near copies in a single bucket with 100 pairs
    rng = np.random.default_rng(5)
    units = np.concatenate([rng.standard_normal((1, 64)) + 0.02 * rng.standard_normal((1500, 64)), np.repeat(rng.standard_normal((100, 64)), 2, axis=0)])
    units[1500:] += 0.05 * rng.standard_normal((200, 64))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = [(i, 1, 0, 1, u.tobytes(), np.round(u * 127).astype(np.int8).tobytes(), [0]) for i, u in enumerate(units)]
    nodes = spark.createDataFrame(rows, "id long, pool long, component long, copies long, unit binary, sketch binary, hashes array<long>")
    lists = neighbours.neighbour_lists(nodes.withColumn("component", nodes["id"]), 8, 0.93).filter("id >= 1500").collect()
    assert {r["id"]: r["near"][0]["other"] for r in lists} == {i: i ^ 1 for i in range(1500, 1700)}
    crowd_only = spark.createDataFrame([(i, 1499) for i in range(1500)], "id long, links long")
    assert neighbours.audit_recall(nodes, crowd_only, 0.93) == 0
    everything = crowd_only.unionByName(spark.createDataFrame([(i, 1) for i in range(1500, 1700)], "id long, links long"))
    assert neighbours.audit_recall(nodes, everything, 0.93) == 1


def test_near_duplicates_of_odd_rows(spark):
    vectors = spark.createDataFrame([(*row, "x") for row in ODD], "id long, label int, vector array<double>, fits string")
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicate_vectors(vectors).collect()}
    assert got == {i: (2, 0) if i in (0, 1, 2) else (0, i) for i, _, _ in ODD}
    assert neighbours.near_duplicate_vectors(vectors.limit(0)).count() == 0
