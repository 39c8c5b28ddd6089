"""Graph jobs against brute-force answers computed in plain Python."""

from collections import defaultdict, deque

import numpy as np
import pytest

from roadstar.plans import network

START, END = network.START, network.END


def links(spark, location):
    rows = spark.read.parquet(f"{location}/traffic_counts.parquet").select(START, END).collect()
    return [(r[0], r[1]) for r in rows if r[0] is not None and r[1] is not None]


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def brute_hops(edges):
    nbrs = defaultdict(set)
    for a, b in edges:
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    if not nbrs:
        return {}
    source = min(nbrs, key=lambda v: (-len(nbrs[v]), v))
    dist, queue = {source: 0}, deque([source])
    while queue:
        v = queue.popleft()
        for w in nbrs[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


def brute_pagerank(edges, d=0.85):
    pairs = sorted({(a, b) for a, b in edges if a != b})
    nodes = sorted({x for p in pairs for x in p})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for a, b in pairs:
        out[idx[a]].append(idx[b])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - d) / n)
        dangling = sum(r[i] for i in range(n) if not out[i])
        new += d * dangling / n
        for i, targets in out.items():
            for j in targets:
                new[j] += d * r[i] / len(targets)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    return {v: r[idx[v]] for v in nodes}


# Made-up junction names for a tiny network with odd rows: a self loop, a
# repeated edge, NULL ends, an isolated pair and names differing only in case.
TOY = [("A", "B"), ("B", "C"), ("B", "C"), ("C", "C"), ("D", "E"), ("a", "A"),
       (None, "Z"), ("Y", None), ("F", "F")]


def toy_counts(spark):
    return spark.createDataFrame(TOY, f"{START} string, {END} string")


def test_components_toy(spark):
    got = {r["junction"]: (r["component"], r["component_size"])
           for r in network.components(toy_counts(spark)).collect()}
    assert got == brute_components([e for e in TOY if None not in e])


@pytest.mark.parametrize("where", ["small", "odd"])
def test_components_match_union_find(spark, request, where):
    location = request.getfixturevalue(where)
    got = {r["junction"]: (r["component"], r["component_size"])
           for r in network.road_network_components(spark, location).collect()}
    assert got == brute_components(links(spark, location))


def test_hops_toy(spark):
    got = {r["junction"]: r["hops"] for r in network.hop_distance(toy_counts(spark)).collect()}
    assert got == brute_hops([e for e in TOY if None not in e])


def test_hops_match_bfs(spark, small):
    got = {r["junction"]: r["hops"] for r in network.junction_hop_distance(spark, small).collect()}
    assert got == brute_hops(links(spark, small))


def test_pagerank_matches_power_iteration(spark, small):
    got = {r["junction"]: r["rank"] for r in network.junction_pagerank(spark, small).collect()}
    expected = brute_pagerank(links(spark, small))
    assert set(got) == set(expected)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[k] - expected[k]) for k in got) < 1e-10


def test_pagerank_toy_with_dangling(spark):
    got = {r["junction"]: r["rank"] for r in network.junction_rank(toy_counts(spark)).collect()}
    expected = brute_pagerank([e for e in TOY if None not in e])
    assert max(abs(got[k] - expected[k]) for k in expected) < 1e-10


@pytest.mark.parametrize("where", ["small", "odd"])
def test_graph_jobs_match_recursive_sql(spark, request, where):
    from tests.compare import assert_matches_sql
    location = request.getfixturevalue(where)
    assert_matches_sql(network.road_network_components(spark, location), location,
                       network.ROAD_NETWORK_COMPONENTS_SQL)
    assert_matches_sql(network.junction_hop_distance(spark, location), location,
                       network.JUNCTION_HOP_DISTANCE_SQL)


def test_nearest_points_equal_brute_force(spark):
    # Made-up sites: clusters far apart, shared positions, ties, and one without a position.
    places = [(i, 5.0 * (i % 7), 3.0 * (i // 7)) for i in range(30)] + [
        (100, 9e5, 9e5), (101, 9e5, 9e5), (102, 9e5, 9e5), (103, -4e4, 10.0), (104, 9e5, 8e5), (105, None, 1.0)]
    got = {r["count_point_id"]: (r["neighbour_id"], r["distance_m"]) for r in network.nearest_points(
        spark.createDataFrame(places, "count_point_id long, easting double, northing double")).collect()}
    assert got.pop(105) == (None, None)
    for i, x, y in places[:-1]:
        distance, other = min((((x - u) ** 2 + (y - v) ** 2) ** 0.5, j) for j, u, v in places[:-1] if j != i)
        assert got[i] == (other, distance)
    alone = network.nearest_points(spark.createDataFrame(places[:1], "count_point_id long, easting double, northing double"))
    assert [tuple(r) for r in alone.collect()] == [(0, None, None)]
