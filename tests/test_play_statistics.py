"""Play features, metrics and frequent patterns against plain Python; model reports against the predictions they describe."""

from __future__ import annotations

import math
import re
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from expected import assert_rows, whole
from qoscube.plans import play_models


@pytest.fixture(scope="module")
def measured(fields):
    """Place in the log, latency, seconds, stall count and bytes of each play."""
    return [(r["kafka_partition"], r["msg_offset"], *(whole(f[n]) for n in (16, 12, 13, 17))) for r, f in fields("qos_play")]


def test_scaled_features(spark, folder, measured):
    kept = [m[:5] for m in measured if None not in m[2:5]]
    x = np.array([m[2:] for m in kept], float)
    mean, spread, low, high = x.mean(0), x.std(0, ddof=1), x.min(0), x.max(0)
    cosines = np.array([[math.sqrt((1 if k == 0 else 2) / 3) * math.cos(math.pi * (i + 0.5) * k / 3) for i in range(3)] for k in range(3)])
    want = []
    for m, v in zip(kept, x):
        a, b, c = v
        length = np.linalg.norm(v)
        want.append((*m[:2], *(part.tolist() for part in (
            np.divide(v - mean, spread, out=np.zeros(3), where=spread > 0), np.divide(v - low, high - low, out=np.full(3, 0.5), where=high > low),
            v / length if length else v, np.array([a, a * a, b, a * b, b * b, c, a * c, b * c, c * c]), cosines @ v))))
    assert_rows(play_models.play_feature_scaling(spark, folder), want, 2)


def test_feature_summary(spark, folder, measured):
    kept = [m[2:] for m in measured if None not in m[2:]]
    label = [float(m[2] > 0) for m in kept]
    want = []
    for name, i in (("latency", 0), ("seconds", 1), ("bytes", 3), ("stall_count", 2)):
        x = [float(m[i]) for m in kept]
        want.append((name, len(x), statistics.fmean(x), statistics.variance(x), min(x), max(x), sum(v != 0 for v in x), sum(map(abs, x)),
                     math.hypot(*x), statistics.correlation(x, label) if len(set(x)) > 1 and len(set(label)) > 1 else None))
    assert_rows(play_models.play_feature_summary(spark, folder), want)


def programme(url):
    found = re.search("PRG[0-9A-Fa-f]{8}", url)
    return found and found[0]


def test_platform_similarity(spark, folder, fields):
    plays = defaultdict(Counter)
    for _, f in fields("qos_play"):
        if p := programme(f[11]):
            plays[f[6]][p] += 1
    length = {k: math.sqrt(sum(n * n for n in v.values())) for k, v in plays.items()}
    want = [(a, b, sum(n * plays[b][p] for p, n in plays[a].items()) / length[a] / length[b]) for a, b in combinations(sorted(plays), 2)]
    assert_rows(play_models.platform_column_similarity(spark, folder), want, 2)


def test_attributes_tell_of_stalls(spark, folder, fields):
    rows = [(f, stalls > 0) for _, f in fields("qos_play") if (stalls := whole(f[13])) is not None]
    found = {r["attribute"]: r for r in play_models.stall_feature_selection(spark, folder).collect()}
    for name, n in (("platform", 6), ("device_provider", 5), ("province", 7), ("fw_version", 9), ("content_type", 10)):
        cells, values, labels = Counter((f[n], s) for f, s in rows), Counter(f[n] for f, _ in rows), Counter(s for _, s in rows)
        expect = {(v, s): values[v] * labels[s] / len(rows) for v in values for s in labels}
        assert found[name]["statistic"] == pytest.approx(sum((cells[k] - e) ** 2 / e for k, e in expect.items()))
        assert found[name]["dof"] == (len(values) - 1) * (len(labels) - 1)
    order = sorted(found.values(), key=lambda r: (r["p_value"], -r["statistic"], r["attribute"]))
    assert len(found) == 5 and [r["selected"] for r in order] == [True, True, False, False, False]


def test_regression_report(spark, small_dir):
    rows = play_models.first_frame_regression(spark, small_dir).collect()
    y, p = (np.array([r[c] for r in rows], float) for c in ("latency_us", "prediction"))
    mse, spread = ((y - p) ** 2).mean(), ((y - y.mean()) ** 2).mean()
    assert_rows(play_models.latency_regression_metrics(spark, small_dir),
                [(len(y), mse, math.sqrt(mse), abs(y - p).mean(), 1 - mse / spread, ((p - y.mean()) ** 2).mean() / spread)])


def test_stall_risk_report(spark, small_dir):
    rows = [(r["score"], r["label"]) for r in play_models.stall_risk_logistic(spark, small_dir).collect()]
    positive, roc, recall = sum(label for _, label in rows), [(0.0, 0.0)], []
    best = (-1.0, 0.0)
    for t in sorted({s for s, _ in rows}, reverse=True):
        hits, n = sum(label for s, label in rows if s >= t), sum(s >= t for s, _ in rows)
        roc.append(((n - hits) / (len(rows) - positive), hits / positive))
        recall.append((hits / positive, hits / n))
        best = max(best, (2 * hits / (n + positive), t))
    area = lambda points: sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
    found = play_models.stall_risk_metrics(spark, small_dir).first()
    assert tuple(found) == pytest.approx((area([*roc, (1.0, 1.0)]), area([(0.0, recall[0][1]), *recall]), *best))


def test_stall_probability_by_latency(spark, folder, measured):
    labels = defaultdict(list)
    for _, _, latency, _, stalls, _ in measured:
        if None not in (latency, stalls) and 0 <= latency <= 60_000_000:
            labels[latency / 1e6].append(float(stalls > 0))
    blocks = []  # sum of labels, count, latencies; neighbours that fall are pooled
    for x in sorted(labels):
        blocks.append((sum(labels[x]), len(labels[x]), [x]))
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last, before = blocks.pop(), blocks.pop()
            blocks.append(tuple(a + b for a, b in zip(before, last)))
    assert_rows(play_models.stall_vs_latency_isotonic(spark, folder), [(x, total / n) for total, n, xs in blocks for x in xs])
