"""k-means and its parts against DuckDB and a NumPy brute force."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import assert_same, duck_rows
from sparktally.operators import clustering as km
from sparktally.plans import clustering as C

SQL_CASES = ["invalid_points", "nearest_centroid", "cluster_stats", "update_centroids"]


@pytest.mark.parametrize("name", SQL_CASES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    base = data_dir(scale)
    df = getattr(C, name)(spark, base)
    assert_same(df.collect(), duck_rows(base, getattr(C, name.upper() + "_SQL")), columns=df.columns, rel=1e-7)


def _numpy_kmeans(x: np.ndarray, cents: np.ndarray, iterations: int):
    """Plain Lloyd iterations: returns totals per iteration, last assignment, last sizes, final centroids."""
    totals = []
    for _ in range(iterations):
        d2 = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        a = d2.argmin(axis=1)
        totals.append(float(d2[np.arange(len(x)), a].sum()))
        new = cents.copy()
        sizes = np.bincount(a, minlength=len(cents))
        for c in range(len(cents)):
            if sizes[c]:
                new[c] = x[a == c].mean(axis=0)
        last, cents = (a, sizes), new
    return totals, last[0], last[1], cents


def _valid_sets(base: str):
    pts = pq.read_table(f"{base}/points.parquet").to_pylist()
    seeds = pq.read_table(f"{base}/seed_centroids.parquet").to_pylist()
    out = {}
    for s in sorted({r["point_set"] for r in seeds}):
        cs = sorted((r["cluster"], r["centroid"]) for r in seeds if r["point_set"] == s)
        dim = len(cs[0][1])
        rows = [r for r in pts if r["point_set"] == s and r["features"] is not None and len(r["features"]) == dim
                and all(v is not None and not math.isnan(v) for v in r["features"])]
        out[s] = (np.array([r["point_id"] for r in rows]), np.array([r["features"] for r in rows], dtype=float),
                  np.array([c for _, c in cs], dtype=float))
    return out


def test_kmeans_matches_numpy(spark, sf001):
    trace = {(r.point_set, r.iteration): (r.total_variation, r.delta_variation)
             for r in C.kmeans_variation_trace(spark, sf001).collect()}
    finals = {(r.point_set, r.cluster): r for r in C.kmeans_final_centroids(spark, sf001).collect()}
    assigned = {r.point_id: r.cluster for r in C.kmeans_assignments(spark, sf001).collect()}
    for s, (ids, x, cents) in _valid_sets(sf001).items():
        totals, last, sizes, final = _numpy_kmeans(x, cents, C.ITERATIONS)
        prev = 0.0
        for j, t in enumerate(totals):
            got_t, got_d = trace[(s, j)]
            assert math.isclose(got_t, t, rel_tol=1e-9) and math.isclose(got_d, t - prev, rel_tol=1e-6, abs_tol=1e-6)
            prev = t
        for c in range(len(cents)):
            assert finals[(s, c)].size == sizes[c]
            assert np.allclose(finals[(s, c)].centroid, final[c], rtol=1e-9, atol=1e-12)
        assert all(assigned[i] == a for i, a in zip(ids, last))
        assert sum(finals[(s, c)].size for c in range(len(cents))) == len(ids)


def test_variation_never_rises(spark, sf001):
    rows = sorted((r.point_set, r.iteration, r.total_variation) for r in C.kmeans_variation_trace(spark, sf001).collect())
    for (s1, _, a), (s2, _, b) in zip(rows, rows[1:]):
        if s1 == s2:
            assert b <= a * (1 + 1e-12)


def test_embeddings_kmeans(spark, sf001):
    emb = [r for r in pq.read_table(f"{sf001}/embeddings.parquet").to_pylist()
           if r["embedding"] is not None and len(r["embedding"]) == 64
           and all(v is not None and not math.isnan(v) for v in r["embedding"])]
    order = sorted(emb, key=lambda r: (hashlib.md5(f"42:{r['vec_id']}".encode()).hexdigest(), r["vec_id"]))[:3]
    x = np.array([r["embedding"] for r in emb], dtype=float)
    totals, _, sizes, final = _numpy_kmeans(x, np.array([r["embedding"] for r in order], dtype=float), 5)
    trace = sorted((r.iteration, r.total_variation) for r in C.embeddings_kmeans_trace(spark, sf001).collect())
    assert [round(t, 6) for _, t in trace] == [round(t, 6) for t in totals]
    clusters = {r.cluster: r for r in C.embeddings_kmeans_clusters(spark, sf001).collect()}
    for c in range(3):
        assert clusters[c].init_vec_id == order[c]["vec_id"]
        assert clusters[c].size == sizes[c]
        assert np.allclose(clusters[c].centroid, final[c], rtol=1e-9, atol=1e-12)


def test_sample_centroids_rule(spark, sf001):
    got = C.sample_centroids(spark, sf001).collect()
    sets = _valid_sets(sf001)
    for s, (ids, x, cents) in sets.items():
        chosen = sorted((r for r in got if r.point_set == s), key=lambda r: r.cluster)
        expect = sorted(ids.tolist(), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))[:len(cents)]
        assert [r.point_id for r in chosen] == expect
        assert [r.cluster for r in chosen] == list(range(len(cents)))


def test_four_points(spark):
    pts = spark.createDataFrame([(1, "s", [0.0, 0.0]), (2, "s", [0.0, 2.0]), (3, "s", [10.0, 0.0]), (4, "s", [10.0, 2.0])],
                                "point_id long, point_set string, features array<double>")
    init = spark.createDataFrame([("s", 0, [0.0, 0.0]), ("s", 1, [10.0, 0.0])], "point_set string, cluster int, centroid array<double>")
    result = km.kmeans(pts, init, 2)
    assert [t for _, _, t, _ in km.trace_rows(result)] == [8.0, 4.0]
    assert [d for _, _, _, d in km.trace_rows(result)] == [8.0, -4.0]
    assert [c for _, _, c in result.final] == [[0.0, 1.0], [10.0, 1.0]]
    tied = spark.createDataFrame([("s", 0, [0.0, 0.0]), ("s", 1, [0.0, 0.0])], "point_set string, cluster int, centroid array<double>")
    one = km.kmeans(pts, tied, 1)
    assert [c for _, _, c in one.final] == [[5.0, 1.0], [0.0, 0.0]]


def test_sampling_needs_enough_points(spark):
    pts = spark.createDataFrame([(i, "s", [float(i)]) for i in range(4)], "point_id long, point_set string, features array<double>")
    k5 = spark.createDataFrame([("s", 5)], "point_set string, k long")
    with pytest.raises(ValueError):
        km.sample_points(pts, k5).collect()
    k4 = spark.createDataFrame([("s", 4)], "point_set string, k long")
    assert sorted(r.point_id for r in km.sample_points(pts, k4).collect()) == [0, 1, 2, 3]


@pytest.mark.parametrize("dim", [3, 300])
def test_totals_of_any_width_equal_numpy(spark, monkeypatch, dim):
    monkeypatch.setattr(km, "DISTANCES", 8)
    x = np.random.default_rng(dim).normal(size=(90, dim))
    pts = spark.createDataFrame([("a", p.tolist()) for p in x] + [("b", [1.0, 2.0])] * 4 + [("c", [1.0])],
                                "point_set string, features array<double>").repartition(5)
    found = km.cluster_totals(pts, [*[("a", c, x[c].tolist()) for c in range(4)], ("b", 0, [1.0, 0.0]), ("b", 1, [50.0, 0.0])])
    assert found.pop(("b", 0)) == [4.0, 16.0, 4.0, 8.0]
    d2 = ((x[:, None, :] - x[None, :4, :]) ** 2).sum(axis=2)
    nearest = d2.argmin(axis=1)
    assert sorted(found) == [("a", c) for c in range(4)]
    for c in range(4):
        own = nearest == c
        assert np.allclose(found["a", c], [own.sum(), d2[own, c].sum(), *x[own].sum(axis=0)])


def test_sampled_init_matches_numpy(spark, sf001):
    got = {(r.point_set, r.cluster): r for r in C.kmeans_sampled_init(spark, sf001).collect()}
    for s, (ids, x, cents) in _valid_sets(sf001).items():
        order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"42:{ids[i]}".encode()).hexdigest(), ids[i]))[:len(cents)]
        totals, _, sizes, final = _numpy_kmeans(x, x[order], C.ITERATIONS)
        for c, i in enumerate(order):
            row = got.pop((s, c))
            assert (row.init_point_id, row.size) == (ids[i], sizes[c])
            assert np.allclose(row.centroid, final[c]) and np.allclose(row.trace, totals)
    assert not got


def test_blobs_benchmark_matches_numpy(spark, sf001):
    ids, x, _ = _valid_sets(sf001)["blobs2d"]
    order = sorted(range(len(ids)), key=lambda i: (hashlib.md5(f"42:{ids[i]}".encode()).hexdigest(), ids[i]))[:3]
    totals = _numpy_kmeans(x, x[order], C.ITERATIONS)[0]
    got = sorted(C.kmeans_blobs_benchmark(spark, sf001).collect())
    assert [r.iteration for r in got] == list(range(C.ITERATIONS))
    assert np.allclose([r.total_variation for r in got], totals)
    assert np.allclose(np.cumsum([r.delta_variation for r in got]), totals)


def test_embeddings_known_answer(spark):
    base = data_dir("sf0.01")
    trace = [round(r.total_variation, 6) for r in C.embeddings_kmeans_trace(spark, base).orderBy("iteration").collect()]
    assert trace == [882.720503, 486.652872, 484.712882, 483.897236, 483.668472]
    clusters = [(r.init_vec_id, r.size) for r in C.embeddings_kmeans_clusters(spark, base).orderBy("cluster").collect()]
    assert clusters == [(47, 148), (19, 178), (139, 174)]
