"""Spatial operators against brute-force NumPy versions on small made-up point sets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from incidentlab.functions import geo, graph
from incidentlab.functions.frames import checkpointed
from incidentlab.functions.graph import connected_components


def brute_counts(xy, w, eps):
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    return ((d2 <= eps * eps) * w[None, :]).sum(1)


def brute_kdist(xy, w, k):
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    out = []
    for i in range(len(xy)):
        order = np.argsort(d[i], kind="stable")
        cum = np.cumsum(w[order])
        out.append(d[i][order][np.searchsorted(cum, k)])
    return np.array(out)


def brute_dbscan(xy, w, keys, eps, min_samples):
    counts = brute_counts(xy, w, eps)
    core = counts >= min_samples
    n = len(xy)
    d2 = ((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1)
    adj = d2 <= eps * eps
    comp = -np.ones(n, dtype=int)
    c = 0
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack = [i]
            comp[i] = c
            while stack:
                j = stack.pop()
                for m in np.where(adj[j] & core & (comp < 0))[0]:
                    comp[m] = c
                    stack.append(m)
            c += 1
    # Number clusters by their smallest core key.
    firsts = sorted(range(c), key=lambda q: min(keys[i] for i in range(n) if comp[i] == q and core[i]))
    renum = {q: r for r, q in enumerate(firsts)}
    label = np.array([renum[comp[i]] if core[i] else -1 for i in range(n)])
    for i in range(n):
        if not core[i]:
            near = [label[j] for j in np.where(adj[i] & core)[0]]
            label[i] = min(near) if near else -1
    return label, core


def make_points(seed, n=300):
    rng = np.random.default_rng(seed)
    blobs = [rng.normal(c, s, size=(n // 3, 2)) for c, s in (((0, 0), 60), ((400, 0), 40), ((170, 260), 90))]
    noise = rng.uniform(-600, 900, size=(n // 4, 2))
    xy = np.round(np.vstack(blobs + [noise]), 1)
    w = rng.integers(1, 4, size=len(xy))
    # repeated coordinates collapse into one weighted point
    uniq, inv = np.unique(xy, axis=0, return_inverse=True)
    ww = np.bincount(inv.ravel(), weights=w).astype(int)
    return uniq, ww


def to_df(spark, xy, w):
    keys = [f"k{i:05d}" for i in range(len(xy))]
    rows = [(float(a), float(b), int(c), k) for (a, b), c, k in zip(xy, w, keys)]
    return spark.createDataFrame(rows, "x double, y double, w long, key string"), keys


def test_projection_round_trip(spark):
    df = spark.createDataFrame([(20.36, -98.13)], "latitud double, longitud double")
    out = geo.unproject(geo.project_to_metres(df)).first()
    assert out.x == pytest.approx(105025.335, abs=1e-3)
    assert out.y == pytest.approx(110540.0, abs=1e-6)
    assert out.lat == pytest.approx(20.36, abs=1e-9) and out.lon == pytest.approx(-98.13, abs=1e-9)


def test_k_distance_curve_positions_and_order(spark, sf0001):
    from incidentlab.plans import spatial
    rows = sorted(spatial.k_distance_curve(spark, sf0001, k=20).collect(), key=lambda r: r.position)
    located = spatial._located(spark, sf0001).count()
    assert [r.position for r in rows] == list(range(1, located + 1))
    assert all(a.kdist <= b.kdist for a, b in zip(rows, rows[1:]))


def _joins(df):
    return df._jdf.queryExecution().toString()


def test_components_are_joined_without_broadcast(spark):
    nodes = spark.range(6)
    edges = spark.createDataFrame([(0, 1), (1, 2), (4, 5)], "src long, dst long")
    result = connected_components(nodes, edges)
    assert "BroadcastHashJoin" not in _joins(result)
    assert {r.id: r.label for r in result.collect()} == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 4}


def test_a_long_chain_of_nodes_is_joined_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(graph, "checkpointed", lambda df: rounds.append(1) or checkpointed(df))
    ids = [(i * 389) % 1000 for i in range(1000)]
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert {r.label for r in connected_components(spark.range(1000), edges).collect()} == {0}
    assert len(rounds) <= 13


def test_a_stored_table_has_no_part_for_each_empty_shuffle_partition(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        stored = checkpointed(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert stored.rdd.getNumPartitions() <= 20 and stored.count() == 10
