"""Route-network queries against plain Python on the same edges, and a hot key of exact copies."""

import collections

import pytest
from pyspark.sql import functions as F

from golden import frames
from stardepot.plans import network, sketches
from stardepot.plans.flights import FlightWarehouse
from test_graph import brute_pagerank


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def routes(spark, sample):
    loaded = FlightWarehouse.from_dir(spark, sample).loaded
    return [(r.origin_airport, r.destination_airport, r.cancelled) for r in
            loaded.select("origin_airport", "destination_airport", "cancelled").collect()]


def test_route_network_rank_matches_power_iteration(spark, sample, routes):
    weights = collections.Counter((o, d) for o, d, _ in routes)
    want = brute_pagerank([(o, d, float(w)) for (o, d), w in weights.items()])
    got = {r.airport: r.score for r in network.route_network_rank(spark, sample).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-6)


def test_hops_match_breadth_first_search(spark, sample, routes):
    origins = collections.Counter(o for o, _, _ in routes)
    hub = sorted(origins.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adj = collections.defaultdict(set)
    for o, d, cx in routes:
        if cx == 0:
            adj[o].add(d)
    want, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in want:
                    want[v] = want[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.airport: r.hops for r in network.hop_distance_from_hub(spark, sample).collect()}
    assert got == want


def test_groups_match_union_find(spark, sample, routes):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d, _ in routes:
        a, b = find(o), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.airport: (r.group_id, r.group_size) for r in network.connected_airport_groups(spark, sample).collect()}
    assert got == want


def test_approx_routes_and_median_taxi(spark, sample):
    loaded = FlightWarehouse.from_dir(spark, sample).loaded
    exact = {(r.year, r.month): r.n for r in loaded.groupBy("year", "month").agg(
        F.count_distinct("origin_airport", "destination_airport").alias("n")).collect()}
    for r in sketches.approx_distinct_routes_by_month(spark, sample).collect():
        assert abs(r.approx_routes - exact[(r.year, r.month)]) <= 0.05 * exact[(r.year, r.month)]
    taxi = collections.defaultdict(list)
    for r in loaded.where(F.col("taxi_out").isNotNull()).select("origin_airport", "taxi_out").collect():
        taxi[r.origin_airport].append(r.taxi_out)
    for r in sketches.approx_median_taxi_out_by_airport(spark, sample).collect():
        v = sorted(taxi[r.origin_airport])
        n = len(v)
        positions = [i + 1 for i, x in enumerate(v) if x == r.median_taxi_out]
        slack = 1 if n < 100 else 0.01 * n
        assert positions and any(abs(p - 0.5 * n) <= slack + 0.5 for p in positions)


def test_hot_key_of_exact_copies(spark):
    """One record landed a thousand times: one kept row, every other copy listed once."""
    records, carriers, airfields = frames(spark)
    hot = records.where("record_id = 1")
    copies = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(999)))).drop("_copy")
    many = records.unionByName(copies).repartition(6)
    wh = FlightWarehouse(many, carriers, airfields)
    dropped = wh.dropped.where("kept_record_id = 1").groupBy("record_id").count().collect()
    assert sorted((r.record_id, r["count"]) for r in dropped) == [(1, 999), (2, 1)]
    assert wh.loaded.where("record_id = 1").count() == 1
