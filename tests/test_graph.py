"""Graph algorithms on a small made-up multigraph, against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from qoscube.operators import graph

# Repeated links, a self link, an isolated vertex (9) and two cycles.
EDGES = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (5, 6), (6, 5), (6, 7), (7, 8), (8, 6), (2, 5)]
VERTICES = [1, 2, 3, 4, 5, 6, 7, 8, 9]


@pytest.fixture(scope="module")
def frames(spark):
    v = spark.createDataFrame([(i,) for i in VERTICES], "id long")
    e = spark.createDataFrame(EDGES, "src long, dst long")
    return v, e


def test_pagerank_static(frames):
    v, e = frames
    got = {r["id"]: r["rank"] for r in graph.pagerank_static(v, e, rounds=10).collect()}
    out = Counter(s for s, _ in EDGES)
    r = {i: 0.15 for i in VERTICES}
    for _ in range(10):
        nxt = {i: 0.15 for i in VERTICES}
        for s, d in EDGES:
            nxt[d] += 0.85 * r[s] / out[s]
        r = nxt
    assert got.keys() == r.keys()
    assert np.allclose([got[i] for i in VERTICES], [r[i] for i in VERTICES], atol=1e-9)


def _undirected_components():
    parent = {i: i for i in VERTICES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for s, d in EDGES:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in VERTICES:
        groups[find(i)].append(i)
    return {i: min(g) for g in groups.values() for i in g}


def test_connected_components(frames):
    v, e = frames
    got = {r["id"]: r["component"] for r in graph.connected_components(v, e).collect()}
    assert got == _undirected_components()


def test_strong_components(frames):
    v, e = frames
    got = {r["id"]: r["component"] for r in graph.strongly_connected_components(v, e).collect()}
    adj = defaultdict(set)
    for s, d in EDGES:
        adj[s].add(d)

    def reach(x):
        seen, todo = {x}, [x]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    r = {i: reach(i) for i in VERTICES}
    want = {i: min(j for j in VERTICES if j in r[i] and i in r[j]) for i in VERTICES}
    assert got == want


def test_triangles(frames):
    v, e = frames
    got = {r["id"]: r["triangles"] for r in graph.triangle_counts(v, e).collect()}
    und = {tuple(sorted(x)) for x in EDGES if x[0] != x[1]}
    want = Counter()
    for a, b, c in [(a, b, c) for a in VERTICES for b in VERTICES for c in VERTICES if a < b < c]:
        if (a, b) in und and (b, c) in und and (a, c) in und:
            want.update([a, b, c])
    assert got == {i: want.get(i, 0) for i in VERTICES}


def test_bfs_hops(frames):
    _, e = frames
    got = {(r["source"], r["id"]): r["hops"] for r in graph.bfs_hops(e, [1, 6]).collect()}
    adj = defaultdict(set)
    for s, d in EDGES:
        adj[s].add(d)
    want = {}
    for src in [1, 6]:
        dist = {src: 0}
        q = deque([src])
        while q:
            x = q.popleft()
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        want.update({(src, k): d for k, d in dist.items()})
    assert got == want


def test_label_propagation(frames):
    v, e = frames
    got = {r["id"]: r["label"] for r in graph.label_propagation(v, e, steps=3).collect()}
    nbr = defaultdict(Counter)
    for s, d in EDGES:
        if s != d:
            nbr[d][s] += 1
            nbr[s][d] += 1
    lab = {i: i for i in VERTICES}
    for _ in range(3):
        new = {}
        for i in VERTICES:
            c = Counter()
            for j, m in nbr[i].items():
                c[lab[j]] += m
            new[i] = min(c, key=lambda k: (-c[k], k)) if c else lab[i]
        lab = new
    assert got == lab


def test_pagerank_stops_with_the_first_settled_round_and_needs_few_jobs(spark):
    links = [(i, (i + 1) % 30) for i in range(30)] + [(i, 0) for i in range(0, 30, 7)] + [(3, 3), (5, 99)]
    ids = {x for link in links for x in link}
    outs = {i: [b for a, b in links if a == i] for i in ids}
    want, change, rounds = dict.fromkeys(ids, 0.15), 1.0, 0
    while change > 1e-4:
        new = dict.fromkeys(ids, 0.15)
        for i in ids:
            for b in outs[i]:
                new[b] += 0.85 * want[i] / len(outs[i])
        change, want, rounds = max(abs(new[i] - want[i]) for i in ids), new, rounds + 1
    spark.sparkContext.setJobGroup("converged", "PageRank")
    try:
        got = graph.pagerank_converged(None, spark.createDataFrame(links, "src long, dst long"))
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("converged"))
    finally:
        spark.sparkContext.setJobGroup("", "")
    assert {r["id"]: r["rank"] for r in got.collect()} == pytest.approx(want, abs=1e-9)
    assert rounds > 16 and jobs < 3 * rounds
