"""Models updated hour by hour: folds against plain Python versions of the same updates."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer
from qoscube.functions.stats import t_two_sided_p
from qoscube.sources.logs import valid_records
from qoscube.sources.tables import read_table
from qoscube.streaming import online


@pytest.mark.parametrize("t, dof, p", [(0.0, 7.0, 1.0), (2.228138852, 10.0, 0.05), (-2.228138852, 10.0, 0.05),
                                       (12.7062047, 1.0, 0.05), (1.959963985, 1e7, 0.05), (2.0, 2.0, 0.1835034)])
def test_t_p_values(t, dof, p):
    assert t_two_sided_p(t, dof) == pytest.approx(p, abs=1e-6)


def _hours(n):
    return [dt.datetime(2026, 3, 2, i) for i in range(n)]


def test_welch_stops_at_first_significant_hour(spark):
    h = _hours(4)
    # made-up latencies (seconds): B drifts above A from hour 2 on
    values = {(h[0], "a"): [1.0, 1.2], (h[0], "b"): [1.1],
              (h[1], "a"): [0.9, 1.1, 1.0], (h[1], "b"): [1.3, 0.8],
              (h[2], "a"): [1.0, 1.05, 0.95], (h[2], "b"): [3.0, 3.1, 2.9, 3.2],
              (h[3], "a"): [1.0], (h[3], "b"): [3.0]}
    rows = [(hh, g, len(v), sum(v), sum(x * x for x in v)) for (hh, g), v in values.items()]
    moments = spark.createDataFrame(rows, "hour_start timestamp, grp string, n long, s double, ss double")
    got = {r["hour_start"]: r for r in online.welch_by_hour(moments, "a", "b").collect()}
    want = {}
    for i, hour in enumerate(h):
        a = [x for hh in h[:i + 1] for x in values.get((hh, "a"), [])]
        b = [x for hh in h[:i + 1] for x in values.get((hh, "b"), [])]
        if len(a) < 2 or len(b) < 2:
            continue
        ma, mb = sum(a) / len(a), sum(b) / len(b)
        qa = sum((x - ma) ** 2 for x in a) / (len(a) - 1) / len(a)
        qb = sum((x - mb) ** 2 for x in b) / (len(b) - 1) / len(b)
        t = (mb - ma) / math.sqrt(qa + qb)
        dof = (qa + qb) ** 2 / (qa * qa / (len(a) - 1) + qb * qb / (len(b) - 1))
        want[hour] = (len(a), len(b), ma, mb, t, dof, t_two_sided_p(t, dof))
        if want[hour][-1] < 0.05:
            break
    assert set(got) == set(want) == {h[1], h[2]}
    for hour, w in want.items():
        r = got[hour]
        assert (r["n_a"], r["n_b"]) == w[:2]
        assert [r["mean_a"], r["mean_b"], r["t_stat"], r["dof"], r["p_value"]] == pytest.approx(list(w[2:]))


def _brute_kmeans(points, centres, decay):
    c = [list(v) for v in centres]
    w = [0.0] * len(c)
    out = {}
    for hour in sorted({p[0] for p in points}):
        members = {i: [] for i in range(len(c))}
        for _, x, y in (p for p in points if p[0] == hour):
            d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in c]
            members[d.index(min(d))].append((x, y))
        for i, m in members.items():
            kept = w[i] * decay
            if m:
                px, py = sum(p[0] for p in m) / len(m), sum(p[1] for p in m) / len(m)
                c[i] = [(c[i][0] * kept + px * len(m)) / (kept + len(m)),
                        (c[i][1] * kept + py * len(m)) / (kept + len(m))]
            w[i] = kept + len(m)
            out[(hour, i)] = (c[i][0], c[i][1], w[i])
    return out


def test_forgetful_kmeans_matches_plain_fold(spark):
    h = _hours(5)
    # made-up points; (0.75, 17.5) is equally far from the first two start centres, hour 3 has none
    pts = [(h[0], 0.4, 4.0), (h[0], 0.75, 17.5), (h[0], 2.5, 95.0), (h[1], 1.1, 31.0), (h[1], 0.2, 2.0),
           (h[2], 0.9, 28.0), (h[2], 0.8, 33.0), (h[2], 1.9, 88.0), (h[4], 5.0, 300.0), (h[4], 0.5, 5.0)]
    points = spark.createDataFrame(pts, "hour_start timestamp, x double, y double")
    got = {(r["hour_start"], r["centre"]): (r["x"], r["y"], r["weight"])
           for r in online.forgetful_kmeans(points).collect()}
    want = _brute_kmeans(pts, online.START_CENTRES, 0.5)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_regression_fold_matches_numpy_steps(spark, small_dir):
    plays = valid_records(read_table(spark, small_dir, "probe_messages"), "qos_play")
    rows = plays.select(F.window("received_at", "1 hour").start.alias("hour_start"), "platform",
                        parse_integer(F.col("latency_us")).alias("latency"),
                        parse_integer(F.col("play_seconds")).alias("seconds")).filter(
        F.col("latency").between(0, 60_000_000) & F.col("seconds").isNotNull()).collect()
    streamed = online.hourly_moments(online.hourly_plays(spark, small_dir, "online-regression-test"))
    got = {r["hour_start"]: r["weights"] for r in online.online_regression(streamed).collect()}
    w = np.zeros(2 + len(online.KNOWN_PLATFORMS))
    hours = sorted({r["hour_start"] for r in rows})
    assert set(got) == set(hours)
    for hour in hours:
        sel = [r for r in rows if r["hour_start"] == hour]
        x = np.array([[1.0, r["seconds"] / 3600.0] + [1.0 if r["platform"] == p else 0.0
                                                      for p in online.KNOWN_PLATFORMS] for r in sel])
        y = np.array([r["latency"] / 1e6 for r in sel])
        for it in range(1, 11):
            w = w - 0.02 / math.sqrt(it) * x.T @ (x @ w - y) / len(sel)
        assert got[hour] == pytest.approx(list(w), rel=1e-6, abs=1e-9)
