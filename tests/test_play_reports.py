"""Play and message reports against plain Python over the fields of the log lines."""

from __future__ import annotations

import calendar
import datetime as dt
import statistics
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from expected import END, START, assert_rows, log_time, whole
from qoscube.plans import plays, storage
from qoscube.sources.logs import read_messages


def half_up(value, places):
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_traffic_between_ranges(spark, folder, fields):
    before, after, middle = defaultdict(list), defaultdict(list), dt.datetime(2026, 3, 5)
    for _, f in fields("qos_sample"):
        if (at := log_time(f[23])) and START <= at < END:
            (before if at < middle else after)[f[1]].append(whole(f[17]) or 0)
    assert_rows(plays.traffic_delta_report(spark, folder),
                [(len(after), sum(max(v) - max(before.get(p, [0])) for p, v in after.items()))])


def test_programme_at_peak(spark, folder, fields):
    best = {}
    for _, f in fields("qos_sample"):
        if (at := log_time(f[23])) and START <= at < END and (size := whole(f[17])) is not None:
            best[f[1]] = min(best.get(f[1], (float("inf"),)), (-size, at, f[3]))
    assert_rows(plays.peak_programme_report(spark, folder), [(p, name, at, -size) for p, (size, at, name) in best.items()])


def test_units(spark, folder, fields):
    want = []
    for r, f in fields("qos_play"):
        seconds, size, latency = whole(f[12]), whole(f[17]), whole(f[16])
        want.append((r["kafka_partition"], r["msg_offset"], None if size is None else half_up(Decimal(size) / 2**30, 6),
                     size * 8 / seconds / 1000 if seconds and size is not None else None,
                     float(Decimal(size).log10()) if size and size > 0 else None,
                     None if latency is None else float(half_up(Decimal(latency) / 10**6, 3)),
                     None if seconds is None else -(-seconds // 60), None if size is None else size % 2))
    assert_rows(plays.play_number_units(spark, folder), want, 2)


def test_platform_profiles(spark, folder, fields):
    groups, want = defaultdict(list), []
    for _, f in fields("qos_play"):
        groups[f[6]].append((f[3], whole(f[16]), whole(f[12]), whole(f[17])))
    for platform, own in groups.items():
        x = [v[1] for v in own if v[1] is not None]
        both = [(v[1], v[2]) for v in own if None not in v[1:3]]
        mean = statistics.fmean(x) if x else None
        moment = lambda n: statistics.fmean((v - mean) ** n for v in x)
        spread = len(set(x)) > 1
        varied = len({a for a, _ in both}) > 1 and len({b for _, b in both}) > 1
        want.append((platform, len(own), len({v[0] for v in own}), sum(v[3] for v in own if v[3] is not None), mean,
                     min(x, default=None), max(x, default=None), statistics.stdev(x) if len(x) > 1 else None,
                     moment(2) if x else None, moment(3) / moment(2) ** 1.5 if spread else None,
                     moment(4) / moment(2) ** 2 - 3 if spread else None, statistics.correlation(*zip(*both)) if varied else None,
                     statistics.covariance(*zip(*both)) if len(both) > 1 else None))
    assert_rows(plays.platform_play_profile(spark, folder), want)


def test_device_sequences(spark, folder, fields):
    probes, want = defaultdict(list), []
    for r, f in fields("qos_play"):
        if at := log_time(f[2]):
            probes[f[3]].append((at, f[1], r["kafka_partition"], r["msg_offset"], whole(f[16]) or 0, whole(f[17]) or 0))
    for probe, own in probes.items():
        own.sort()
        slow, n = [v[4] for v in own], len(own)
        by_latency = sorted(range(n), key=lambda i: (slow[i], i))
        tile = {i: next(q for q in range(1, 5) if place < sum(n // 4 + (t < n % 4) for t in range(q))) for place, i in enumerate(by_latency)}
        for i, v in enumerate(own):
            want.append((probe, i + 1, v[1], 1 + sum(s > v[4] for s in slow), int((v[0] - own[i - 1][0]).total_seconds()) if i else None,
                         sum(w[5] for w in own[:i + 1]), statistics.fmean(slow[max(0, i - 1):i + 2]), tile[i]))
    assert_rows(plays.probe_play_sequence(spark, folder), want, 2)


def test_samples_beside_stalls(spark, folder, fields):
    samples, stalls = defaultdict(list), defaultdict(list)
    for _, f in fields("qos_sample"):
        samples[f[1]].append((whole(f[17]), log_time(f[23])))
    for _, f in fields("qos_stall"):
        stalls[f[1]].append((whole(f[10]) or 0, f[9]))
    want = [(p, len(samples[p]), max((b for b, _ in samples[p] if b is not None), default=None), min((t for _, t in samples[p] if t), default=None),
             len(stalls[p]), sum(us for us, _ in stalls[p]), sorted({c for _, c in stalls[p]})) for p in samples.keys() | stalls.keys()]
    assert_rows(plays.play_cogroup_summary(spark, folder), want)


def test_approximate_quantiles(spark, folder):
    latencies = defaultdict(list)
    for r in plays.plays(read_messages(spark, folder)).select("province", "latency").collect():
        latencies[r["province"]].append(r["latency"])
    found = plays.latency_approx_quantiles(spark, folder).collect()
    assert found and {r["province"]: r["plays"] for r in found} == {p: len(v) for p, v in latencies.items()}
    for r in found:
        own = latencies[r["province"]]
        for name, share in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
            below, upto = sum(v < r[name] for v in own), sum(v <= r[name] for v in own)
            assert below < upto and below - 1 <= share * len(own) <= upto + 1
        assert 0 < len(r["hist"]) <= 20 and sum(b["y"] for b in r["hist"]) == len(own)
        assert all(min(own) <= b["x"] <= max(own) for b in r["hist"])


def test_daily_latency_from_csv(spark, folder, fields):
    days = defaultdict(list)
    for _, f in fields("qos_play"):
        if at := log_time(f[2]):
            days[at.date()].append(whole(f[16]))
    want = [(day, len(v), statistics.fmean(x for x in v if x is not None)) for day, v in days.items()]
    assert_rows(storage.daily_latency_csv_averages(spark, folder), want)


def test_archived_days(spark, folder, fields):
    counts = defaultdict(int)
    for topic in ("qos_heartbeat", "qos_play", "qos_sample", "qos_stall", "qos_failure", "qos_epg", "qos_image"):
        for r, _ in fields(topic):
            counts[topic, r["received_at"].date()] += 1
    assert_rows(storage.message_archive_partitioned(spark, folder), [(*k, n) for k, n in counts.items()], 2)
