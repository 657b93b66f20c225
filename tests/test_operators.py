"""Scale-safe ranking, exact stratified sampling, near-duplicate pairs and nearest vectors."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from qoscube.operators.near_duplicates import near_duplicate_pairs
from qoscube.operators.ranking import global_row_number
from qoscube.operators.sampling import exact_stratified_sample


def test_global_row_number(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(5)
    got = [(r["row_number"], r["g"], r["k"])
           for r in global_row_number(df, [F.col("g").desc(), F.col("k")]).orderBy("row_number").collect()]
    want = sorted(rows, key=lambda x: (-x[0], x[1]))
    assert [n for n, _, _ in got] == list(range(1, 201))
    assert [(g, k) for _, g, k in got] == want


def test_exact_stratified_sample(spark):
    # one stratum holds most rows, one is tiny, one key is null
    rows = [("big", i) for i in range(3000)] + [("small", i) for i in range(3000, 3007)] + \
           [(None, i) for i in range(4000, 4010)]
    df = spark.createDataFrame(rows, "s string, id long")
    out = exact_stratified_sample(df, "s", "id", 0.25, seed=3)
    counts = Counter(r["s"] for r in out.collect())
    assert counts == {"big": 750, "small": 2, None: 3}
    again = {r["id"] for r in exact_stratified_sample(df, "s", "id", 0.25, seed=3).collect()}
    assert again == {r["id"] for r in out.collect()}


def _distance_at_most_one(a: str, b: str) -> int | None:
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return 1 if any(long_[:i] + long_[i + 1:] == short for i in range(len(long_))) else None


def test_near_duplicates_match_brute_force(spark):
    titles = ["News", "News", "Newt", "New", "Nws", "Sport", "Sports", "spor", "", "海ra", "海r", None]
    df = spark.createDataFrame(list(enumerate(titles)), "id long, title string")
    got = {(r["id_a"], r["id_b"]): r["distance"] for r in near_duplicate_pairs(df, "id", "title").collect()}
    want = {}
    for (i, a), (j, b) in itertools.combinations(enumerate(titles), 2):
        if a is None or b is None:
            continue
        d = _distance_at_most_one(a, b)
        if d is not None:
            want[(i, j)] = d
    assert got == want
