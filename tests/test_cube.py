"""Grouping-sets cubes and the bounded look-back join, against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from qoscube.operators.cube import ALL, distinct_cube, kpi_cube
from qoscube.operators.lookback import lookback_join


def test_cube_matches_brute_force(spark):
    # nulls and a real value 'ALL' are ordinary dimension values
    rows = [("w1", "a", "x"), ("w1", "a", "x"), ("w1", None, "x"), ("w1", "ALL", "y"), ("w2", "b", None)]
    df = spark.createDataFrame(rows, "w string, p string, q string")
    got = {(r["w"], r["p"], r["q"], r["gid"]): r["n"]
           for r in kpi_cube(df, ["w"], ["p", "q"], [F.count(F.lit(1)).alias("n")]).collect()}
    want = Counter()
    for w, p, q in rows:
        for rp, rq in itertools.product([0, 1], repeat=2):
            want[(w, ALL if rp else p, ALL if rq else q, rp * 2 + rq)] += 1
    assert got == dict(want)


def test_distinct_cube_matches_brute_force(spark):
    # ids in one leaf cell, in several, in none of their own (null), and repeated
    rows = [("w1", "a", "x", "1"), ("w1", "a", "x", "1"), ("w1", "a", "y", "1"), ("w1", None, "x", "2"), ("w1", "ALL", "x", "2"),
            ("w1", "a", "x", "3"), ("w1", "b", "y", None), ("w2", "a", "x", "1"), ("w2", "b", None, "4"), ("w2", "b", None, "5")]
    df = spark.createDataFrame(rows, "w string, p string, q string, id string")
    want = {}
    for w, p, q, i in rows:
        for rp, rq in itertools.product([0, 1], repeat=2):
            want.setdefault((w, ALL if rp else p, ALL if rq else q, rp * 2 + rq), set()).update({i} - {None})
    found = distinct_cube(df, ["w"], ["p", "q"], "id", "n")
    assert {(r["w"], r["p"], r["q"], r["gid"]): r["n"] for r in found.collect()} == {cell: len(ids) for cell, ids in want.items()}


def test_distinct_cube_adds_leaves_up_in_one_task(spark):
    df = spark.createDataFrame([("w1", "a", "x", "1"), ("w1", "b", "x", "2"), (None, None, "x", "3"), (None, None, "x", None)], "w string, p string, q string, id string")
    found = distinct_cube(df, ["w"], ["p", "q"], "id", "n")
    shuffled = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", found._jdf.queryExecution().executedPlan().toString())
    assert shuffled and not [keys for keys in shuffled if "gid" in keys]  # the cells themselves stay where they are made
    got = {(r["w"], r["p"], r["q"], r["gid"]): r["n"] for r in found.collect()}
    assert len(got) == 10 and got[None, None, "x", 0] == got[None, ALL, ALL, 3] == 1 and got["w1", ALL, "x", 2] == 2
    assert distinct_cube(df.limit(0), ["w"], ["p", "q"], "id", "n").count() == 0


def test_lookback_rule(spark):
    t = [dt.datetime(2026, 3, 2, 0, m) for m in range(8)]
    schema_n = "window_start timestamp, cell string, gid int, n long"
    schema_d = "window_start timestamp, cell string, gid int, d long"
    num = spark.createDataFrame([
        (t[0], "a", 0, 1),   # same window present
        (t[2], "a", 0, 1),   # same window has 0 -> no row, no fallback
        (t[4], "a", 0, 1),   # nothing at 4, zero at 3 -> take 2 windows back (t[2] is 0) -> t[1]? no: 1 back=3
        (t[7], "a", 0, 1),   # nothing within 3 windows -> dropped
        (t[1], None, 0, 2),  # null cells match null-safely
    ], schema_n)
    den = spark.createDataFrame([
        (t[0], "a", 0, 4), (t[1], "a", 0, 5), (t[2], "a", 0, 0), (t[3], "a", 0, 0),
        (t[0], None, 0, 8),
    ], schema_d)
    got = {(r["window_start"], r["cell"]): r["d"]
           for r in lookback_join(num, den, ["cell", "gid"], 60).collect()}
    # t[4]: 1 back t[3] is 0, 2 back t[2] is 0, 3 back t[1] is 5
    assert got == {(t[0], "a"): 4, (t[4], "a"): 5, (t[1], None): 8}


def test_lookback_never_broadcasts_a_cube(spark, tmp_path):
    # A stored cube of a few kilobytes may hold millions of rows, so the size of its files tells nothing.
    cube = spark.range(1000).selectExpr("timestamp_seconds(60 * id) AS window_start", "'a' AS cell", "0 AS gid", "1L AS v")
    cube.write.parquet(str(tmp_path / "cube"))
    read = lambda name: spark.read.parquet(str(tmp_path / "cube")).withColumnRenamed("v", name)
    found = lookback_join(read("n"), read("d"), ["cell", "gid"], 60)
    assert found.count() == 1000 and "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
