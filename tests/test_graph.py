import random

import numpy as np
import pytest

from stardepot.operators import graph


def brute_pagerank(edges, d=0.85):
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    dangling = out == 0
    p = np.divide(m, out, out=np.zeros_like(m), where=out > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = (1 - d) / n + d * (p @ r + r[dangling].sum() / n)
    return {node: r[idx[node]] for node in nodes}


def test_pagerank_matches_dense_power_iteration(spark):
    rnd = random.Random(5)
    edges = {}
    for _ in range(120):
        s, t = f"N{rnd.randrange(25)}", f"N{rnd.randrange(30)}"
        edges[(s, t)] = edges.get((s, t), 0) + rnd.randint(1, 5)
    rows = [(s, t, float(w)) for (s, t), w in edges.items()]
    df = spark.createDataFrame(rows, "src string, dst string, weight double")
    got = {r.node: r.score for r in graph.pagerank(df).collect()}
    want = brute_pagerank(rows)
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-6)


def test_bfs_and_components(spark):
    rows = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("G", "E")]
    df = spark.createDataFrame(rows, "src string, dst string")
    hops = {r.node: r.hops for r in graph.bfs_hops(df, spark.createDataFrame([("A",)], "node string")).collect()}
    assert hops == {"A": 0, "B": 1, "C": 2, "D": 3}
    comps = {r.node: r.component for r in graph.connected_components(df).collect()}
    assert comps == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "E", "G": "E"}
