"""Graph reports against brute-force answers on small graphs made up for the tests."""

import collections
import datetime

import pytest
from pyspark.sql import functions as F

from tally.operators import graph
from tally.plans import graph as video_graph_reports

EDGES = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "c"), ("e", "f"), ("g", "g"), ("h", "a"), ("c", "x")]
NODES = ["a", "b", "c", "d", "e", "f", "g", "h", "x", "lonely"]


def frames(spark):
    nodes = spark.createDataFrame([(n,) for n in NODES], "id string")
    edges = spark.createDataFrame([e for e in EDGES if e[0] != e[1]], "src string, dst string")
    return nodes, edges


def brute_pagerank(nodes, edges, d=0.85, rounds=2000):
    n = len(nodes)
    out = collections.defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    r = {x: 1.0 / n for x in nodes}
    for _ in range(rounds):
        dangling = sum(r[x] for x in nodes if not out[x])
        new = {x: (1 - d) / n + d * dangling / n for x in nodes}
        for s, ts in out.items():
            for t in ts:
                new[t] += d * r[s] / len(ts)
        r = new
    return r


def test_pagerank_matches_power_iteration(spark):
    nodes, edges = frames(spark)
    got = {r.id: r.rank for r in graph.pagerank(nodes, edges, tol=1e-9).collect()}
    want = brute_pagerank(NODES, [e for e in EDGES if e[0] != e[1]])
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) / v < 1e-6


def test_pagerank_settles_soon_when_many_nodes_have_no_links(spark):
    # Five nodes that link to each other, each with one more target that links nowhere.
    hubs = "abcde"
    edges = [(s, t) for s in hubs for t in hubs if s != t] + [(s, s + "-leaf") for s in hubs]
    nodes = sorted({x for e in edges for x in e})
    ranks = graph.pagerank(spark.createDataFrame([(x,) for x in nodes], "id string"),
                           spark.createDataFrame(edges, "src string, dst string"), tol=1e-4, max_iter=12)
    got, want = {r.id: r.rank for r in ranks.collect()}, brute_pagerank(nodes, edges)
    assert set(got) == set(want)
    assert all(abs(got[x] - want[x]) / want[x] < 1e-4 for x in nodes)


def test_rank_that_leaves_the_graph_is_spread_evenly(spark):
    nodes, edges = frames(spark)
    kept = nodes.where("id != 'x'")   # c links to x, which is no node here
    got = {r.id: r.rank for r in graph.pagerank(kept, edges, tol=1e-9).collect()}
    inside = [x for x in NODES if x != "x"]
    links = [e for e in EDGES if e[0] != e[1]]
    want = dict.fromkeys(inside, 1.0)
    for _ in range(500):
        want = {v: 0.15 + 0.85 * sum(want[s] / sum(s == q for q, _ in links) for s, t in links if t == v) for v in inside}
    total = sum(want.values())
    assert set(got) == set(inside)
    assert all(abs(got[x] - want[x] / total) < 1e-8 for x in inside)


def test_nodes_without_any_link_rank_alike(spark):
    nodes, edges = frames(spark)
    ranks = graph.pagerank(nodes, edges.where("src = 'none'")).collect()
    assert sorted(r.id for r in ranks) == sorted(NODES)
    assert all(abs(r.rank - 1 / len(NODES)) < 1e-12 for r in ranks)


def test_components_match_union_find(spark):
    nodes, edges = frames(spark)
    got = {r.id: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "h": "a", "x": "a", "e": "e", "f": "e",
                   "g": "g", "lonely": "lonely"}


def test_long_chain_converges(spark):
    ids = [f"n{i:03d}" for i in range(60)]
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    edges = spark.createDataFrame(list(zip(ids[::-1][:-1], ids[::-1][1:])), "src string, dst string")
    labels = {r.component for r in graph.connected_components(nodes, edges).collect()}
    assert labels == {"n000"}


def test_path_through_larger_ids_is_one_component(spark):
    path = ["a", "y", "m", "z", "c"]
    nodes = spark.createDataFrame([(i,) for i in path], "id string")
    edges = spark.createDataFrame(list(zip(path[:-1], path[1:])), "src string, dst string")
    assert {r.component for r in graph.connected_components(nodes, edges).collect()} == {"a"}


def test_unsettled_loops_raise(spark):
    nodes, edges = frames(spark)
    with pytest.raises(RuntimeError):
        graph.connected_components(nodes, edges, max_rounds=0)
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, edges, tol=1e-12, max_iter=1)


def test_bounded_hops(spark):
    _, edges = frames(spark)
    seeds = spark.createDataFrame([("d",)], "id string")
    got = {r.id: r.hops for r in graph.bounded_hops(seeds, edges, 2).collect()}
    assert got == {"d": 0, "c": 1, "a": 2, "x": 2}


def test_video_graph_reports_on_listings(spark):
    day = datetime.date(2021, 1, 1)
    later = datetime.date(2021, 2, 1)
    rows = [
        ("v1", "u", 1, "Music", 1, 10, 4.0, 1, 0, ["v2", "v9"], day),
        ("v1", "u", 2, "Music", 1, 20, 4.0, 1, 0, ["v3"], later),   # latest crawl of v1 wins
        ("v2", "u", 1, "Music", 1, 10, 4.0, 1, 0, ["v2"], day),     # self link only
        ("v3", "u", 1, "Music", 1, 10, 4.0, 1, 0, None, day),
        ("v4", "u", 1, "Music", 1, 10, 4.0, 1, 0, [], day),
    ]
    videos = spark.createDataFrame(
        rows, "video_id string, uploader string, age int, category string, length int, views long, "
              "rating double, ratings int, comments int, related_ids array<string>, crawl_date date")
    comps = {r.video_id: (r.component, r.size) for r in video_graph_reports.related_video_components(videos).collect()}
    # v9 is listed only by an older crawl of v1, so it is no node.
    assert comps == {"v1": ("v1", 2), "v3": ("v1", 2), "v2": ("v2", 1), "v4": ("v4", 1)}
    hops = {r.video_id: r.hops for r in video_graph_reports.related_video_hops(videos, "v1").collect()}
    assert hops == {"v1": 0, "v3": 1}
    ranks = video_graph_reports.related_video_pagerank(videos).select(F.sum("rank")).first()[0]
    assert abs(ranks - 1.0) < 1e-9
