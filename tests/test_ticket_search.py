"""Similar cases and nearest words against brute force in plain Python."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from qoscube.operators.similar_texts import most_similar
from qoscube.plans import ticket_search


def brute_force(queries: dict, candidates: dict, k: int) -> dict:
    def cosine(a, b):
        return sum(w * b.get(t, 0) for t, w in a.items()) / math.sqrt(sum(w * w for w in a.values()) * sum(w * w for w in b.values()))
    found = {}
    for q, a in queries.items():
        near = [(-round(s, 6), c) for c, b in candidates.items() if a and b and (s := cosine(a, b)) > 0]
        found |= {(q, i + 1): c for i, (_, c) in enumerate(sorted(near)[:k])}
    return found


def test_most_similar_equals_brute_force(spark):
    pick = random.Random(4)
    # made-up texts: few frequent terms, many rare ones, and copies of the same text
    text = lambda: {f"t{int(pick.paretovariate(0.6)) % 300}": pick.choice([0.5, 1.0, 2.5]) for _ in range(pick.randint(1, 9))}
    candidates = {i: text() for i in range(600)}
    candidates |= {i: dict(candidates[7]) for i in range(600, 640)}
    queries = {i: text() for i in range(1000, 1080)} | {1080: dict(candidates[7]), 1081: dict(candidates[7]), 1082: {"unknown": 1.0}}
    table = lambda texts: spark.createDataFrame([(i, t, w) for i, ts in texts.items() for t, w in ts.items()] + [(5000, "t1", 0.0), (5001, "t1", None)],
                                                "id long, term string, weight double")
    for k, block in ((1, 8192), (5, 8192), (5, 50), (700, 8192)):
        got = most_similar(table(queries), table(candidates), k, block).collect()
        assert {(r["id"], r["rank"]): r["similar_id"] for r in got} == brute_force(queries, candidates, k)
    assert {r["similarity"] for r in got if r["id"] == 1080 and r["rank"] <= 41} == {1.0}
    assert most_similar(table(queries), table({}), 5).count() == 0


def test_too_few_words_give_no_rows(spark):
    df = spark.createDataFrame([("one two",), (None,), ("",)], "description string")
    assert ticket_search.word_neighbours(df).count() == 0
    assert ticket_search.word_neighbours(df.limit(0)).count() == 0
