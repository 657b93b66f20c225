"""Guide graph jobs over the given pages and links, against plain Python walks of the same graph."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from itertools import combinations

import pytest

from expected import assert_rows
from qoscube.plans import guide
from qoscube.sources.tables import read_table

HOMES = range(1001, 1006)


@pytest.fixture(scope="module")
def graph(spark, folder):
    """All page ids, and the links as given."""
    links = [(r["from_page_id"], r["to_page_id"]) for r in read_table(spark, folder, "guide_links").collect()]
    return sorted({r["page_id"] for r in read_table(spark, folder, "guide_pages").collect()} | {v for link in links for v in link}), links


def ranks(pages, links, start, own, rounds):
    out, r = Counter(a for a, _ in links), start
    for _ in range(rounds):
        got = Counter()
        for a, b in links:
            got[b] += r[a] / out[a]
        r = {p: own[p] + 0.85 * got[p] for p in pages}
    return r


def reached(start, after):
    steps, queue = {start: 0}, deque([start])
    while queue:
        page = queue.popleft()
        for to in after[page] - steps.keys():
            steps[to] = steps[page] + 1
            queue.append(to)
    return steps


def neighbours(pairs):
    after = defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    return after


def test_ranks(spark, folder, graph):
    pages, links = graph
    reset = dict.fromkeys(pages, 0.15)
    static = ranks(pages, links, reset, reset, 10)
    assert_rows(guide.guide_pagerank_static(spark, folder), static.items())
    home = dict.fromkeys(pages, 0.0) | {1001: 0.15}
    assert_rows(guide.guide_pagerank_personal(spark, folder), ranks(pages, links, home, home, 10).items())
    fixed = ranks(pages, links, reset, reset, 200)
    found = dict(map(tuple, guide.guide_pagerank_converged(spark, folder).collect()))
    assert found.keys() == fixed.keys() and found == pytest.approx(fixed, rel=0.01)


def test_link_ranks(spark, folder, graph):
    after = neighbours(graph[1])
    rank = dict.fromkeys(after, 1.0)
    for _ in range(10):
        got = Counter()
        for page in rank.keys() & after.keys():
            for to in after[page]:
                got[to] += rank[page] / len(after[page])
        rank = {p: 0.15 + 0.85 * s for p, s in got.items()}
    assert_rows(guide.guide_link_rank(spark, folder), rank.items())


def test_components_triangles_and_summary(spark, folder, graph):
    pages, links = graph
    both = neighbours([*links, *((b, a) for a, b in links)])
    component = {}
    for p in pages:
        if p not in component:
            component |= dict.fromkeys(reached(p, both), p)
    triangles = {p: sum(b in both[a] for a, b in combinations(both[p] - {p}, 2)) for p in pages}
    assert_rows(guide.guide_connected_components(spark, folder), component.items())
    assert_rows(guide.guide_triangle_count(spark, folder), triangles.items())
    reset = dict.fromkeys(pages, 0.15)
    total = sum(ranks(pages, links, reset, reset, 10).values())
    assert_rows(guide.guide_graph_report(spark, folder), [(len(pages), len(links), total, len(set(component.values())), sum(triangles.values()) // 3)], 2)


def test_strong_components(spark, folder, graph):
    after, before = neighbours(graph[1]), neighbours((b, a) for a, b in graph[1])
    component = {}
    for p in graph[0]:
        if p not in component:
            component |= dict.fromkeys(reached(p, after).keys() & reached(p, before).keys(), p)
    assert_rows(guide.guide_strong_components(spark, folder), component.items())


def test_clicks_from_and_to_home(spark, folder, graph):
    after, before = neighbours(graph[1]), neighbours((b, a) for a, b in graph[1])
    assert_rows(guide.guide_hops_to_home(spark, folder), [(p, h, n) for h in HOMES for p, n in reached(h, before).items()], 2)
    assert_rows(guide.home_reachability(spark, folder), [(h, p, n) for h in HOMES for p, n in reached(h, after).items()], 2)
