"""Graph algorithms against brute force on small made-up graphs; models against baselines."""

from __future__ import annotations

import os
import random
from collections import deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, hops_from, pagerank
from strata.plans import build, graph
from strata.session import checkpoint_root
from tests.conftest import SF

EDGES = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a"), ("e", "g"), ("h", "a"), ("", "z")]


def _frames(spark, edges):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = e.select(F.col("src").alias("id")).unionByName(e.select(F.col("dst").alias("id"))).distinct()
    return v, e


def test_components_small(spark):
    v, e = _frames(spark, EDGES)
    got = {r["id"]: r["component"] for r in connected_components(v, e).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "h": "a", "d": "d", "e": "d", "g": "d", "f": "f", "": "", "z": ""}


def test_pagerank_small_matches_power_iteration(spark):
    edges = [(s, d) for s, d in set(EDGES) if s != d]
    v, e = _frames(spark, EDGES)
    got = {r["id"]: r["rank"] for r in pagerank(v, spark.createDataFrame(edges, "src string, dst string"), tol=1e-12).collect()}
    nodes = sorted(got)
    ix = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _ in edges:
        out[ix[s]] += 1
    r = np.full(n, 1 / n)
    for _ in range(500):
        c = np.zeros(n)
        for s, d in edges:
            c[ix[d]] += r[ix[s]] / out[ix[s]]
        r = 0.15 / n + 0.85 * (c + r[out == 0].sum() / n)
    for node in nodes:
        assert got[node] == pytest.approx(r[ix[node]], rel=1e-6)
    assert sum(got.values()) == pytest.approx(1.0)


def test_hops_small(spark):
    v, e = _frames(spark, EDGES)
    start = spark.createDataFrame([("h",)], "id string")
    got = {r["id"]: r["hops"] for r in hops_from(start, e, 2).collect()}
    assert got == {"a": 1, "b": 2}


def test_graph_jobs_cover_every_address(spark):
    silver = build.silver(spark, SF).cache()
    n = graph.addresses(silver).count()
    comp = graph.address_components(silver)
    assert comp.count() == n
    start = graph.most_active_sender(silver).first()["id"]
    hops = graph.fund_flow_hops(silver).collect()
    assert all(1 <= r["hops"] <= 4 and r["address"] != start for r in hops)
    # Brute-force BFS over the collected edges of this small table.
    adj = {}
    for r in graph.payment_edges(silver).collect():
        adj.setdefault(r["src"], set()).add(r["dst"])
    dist, dq = {start: 0}, deque([start])
    while dq:
        u = dq.popleft()
        if dist[u] < 4:
            for w in adj.get(u, ()):
                if w not in dist:
                    dist[w] = dist[u] + 1
                    dq.append(w)
    assert {r["address"]: r["hops"] for r in hops} == {a: d for a, d in dist.items() if a != start}


def test_components_of_a_long_randomly_numbered_path(spark):
    ids = list(range(1000))
    random.Random(1).shuffle(ids)
    vertices = spark.createDataFrame([(i,) for i in ids], "id long")
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    got = connected_components(vertices, edges).collect()
    assert len(got) == 1000 and {r["component"] for r in got} == {0}


def test_pagerank_keeps_no_tables_of_earlier_rounds(spark):
    tables = lambda: {folder for folder, _, files in os.walk(checkpoint_root(spark)) if files}
    vertices = spark.createDataFrame([(i,) for i in range(4)], "id long")
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 3), (2, 3)], "src long, dst long")
    before = tables()
    ranks = pagerank(vertices, edges)
    assert len(tables() - before) <= 2 and ranks.agg(F.sum("rank")).first()[0] == pytest.approx(1)


def test_pagerank_reports_that_it_has_not_converged(spark):
    vertices = spark.createDataFrame([(i,) for i in range(4)], "id long")
    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 3)], "src long, dst long")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(vertices, edges, max_rounds=2)
