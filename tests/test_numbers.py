"""Exact integer parsing and rounding, checked against Python fractions."""

from __future__ import annotations

import random
from fractions import Fraction

from qoscube.functions.numbers import floor_div, is_integer_text, parse_integer, ratio_half_even, round_half_up_mean


def half_even(n: int, d: int, places: int = 4) -> float:
    x = Fraction(n, d) * 10 ** places
    q = x.numerator // x.denominator
    rest = x - q
    if rest > Fraction(1, 2) or (rest == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return q / 10 ** places


def test_ratio_and_means_match_fractions(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(-10 ** 7, 10 ** 7), rnd.choice([1, 2, 3, 8, 16, 10 ** 4, rnd.randint(-10 ** 6, 10 ** 6)]))
            for _ in range(2000)]
    # exact ties at the fifth decimal, tiny and huge values, zero denominators
    rows += [(1, 8), (3, 16), (-1, 8), (5, 200000), (15, 200000), (25, 200000), (-25, 200000),
             (2, 3), (-2, 3), (10 ** 17, 3), (0, 5), (7, 0), (0, 0)]
    rows = [(n, d) for n, d in rows]
    df = spark.createDataFrame(rows, "n long, d long")
    out = df.select("n", "d", ratio_half_even("n", "d").alias("r"), floor_div("n", "d").alias("f"),
                    round_half_up_mean("n", "d").alias("m")).collect()
    for n, d, r, f, m in out:
        if d == 0:
            assert r is None and f is None and m is None
            continue
        assert r == half_even(n, d), (n, d, r)
        assert f == n // d, (n, d, f)
        if d > 0:
            assert m == (2 * n + d) // (2 * d), (n, d, m)


def test_integer_text(spark):
    # made-up field texts, including the dirty forms logs carry
    texts = ["12", "-7", "0", " 12", "12 ", "NaN", "12ms", "-", "", None, "+5", "1.0",
             "9223372036854775807", "9223372036854775808", "٣"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["ok"], r["v"]) for r in df.select(
        "t", is_integer_text("t").alias("ok"), parse_integer("t").alias("v")).collect()}
    assert got["12"] == (True, 12)
    assert got["-7"] == (True, -7)
    assert got["9223372036854775807"] == (True, 9223372036854775807)
    for bad in [" 12", "12 ", "NaN", "12ms", "-", "", "+5", "1.0", "9223372036854775808", "٣"]:
        assert got[bad] == (False, None), bad
    assert got[None] == (False, None)
