"""Vertex programs give the same results as the library's own loops for the same algorithms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from qoscube.operators import graph
from qoscube.operators.vertex_program import run_program


@pytest.fixture(scope="module")
def edges(spark):
    pairs = [(i, i * 7 % 40) for i in range(1, 40)] + [(i, i * i % 40) for i in range(40)] + [(1, 2), (1, 2), (50, 51), (52, 52)]
    return spark.createDataFrame(pairs, "src long, dst long")


def test_page_rank(edges):
    merged = graph.weighted_edges(edges)
    links = merged.join(merged.groupBy("src").agg(F.sum("mult").alias("all")), "src")
    start = graph.vertex_ids(None, edges).withColumn("state", F.lit(0.15))
    found = run_program(start, links, send=F.col("state") * F.col("mult") / F.col("all"), merge=F.sum("message"),
                        update=0.15 + 0.85 * F.coalesce("message", F.lit(0.0)), rounds=5)
    want = {r["id"]: r["rank"] for r in graph.pagerank_static(None, edges, rounds=5).collect()}
    assert {r["id"]: r["state"] for r in found.collect()} == pytest.approx(want)


def test_components(edges):
    both = edges.union(edges.select("dst", "src"))
    start = graph.vertex_ids(None, edges).withColumn("state", F.col("id"))
    found = run_program(start, both, send=F.col("state"), merge=F.min("message"), update=F.least("state", "message"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, graph.connected_components(None, edges).collect()))


def test_nothing_to_send(spark, edges):
    program = dict(send=F.col("state") + 1, merge=F.min("message"), update=F.least("state", "message"))
    assert run_program(spark.createDataFrame([], "id long, state long"), edges, **program).isEmpty()
    alone = spark.createDataFrame([(99, 0)], "id long, state long")
    assert [tuple(r) for r in run_program(alone, edges, **program).collect()] == [(99, 0)]
