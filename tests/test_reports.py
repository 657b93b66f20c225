"""Reconciliation, delivery, programme and route jobs against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from expected import END, START, log_time, rounded, rows, whole
from qoscube.plans import delivery, guide, programmes, reconcile, routes
from qoscube.sources.logs import read_messages
from qoscube.sources.tables import read_table

ARRIVAL = ("received_at", "kafka_partition", "msg_offset")


def test_registry_drift(spark, folder, records):
    names = ("device_provider", "platform", "province", "fw_version")
    said, seen = defaultdict(dict), {}
    for r in sorted(records("qos_heartbeat"), key=lambda r: tuple(r[c] for c in ARRIVAL)):
        said[r["probe_id"]] |= {c: r[c] for c in names if r[c] and r[c].strip()}
        seen[r["probe_id"]] = r["received_at"]
    known = {r["probe_id"]: r for r in read_table(spark, folder, "probe_devices").collect()}
    bare = lambda text: (text or "").strip().lower()
    want = set()
    for probe in seen.keys() | known.keys():
        drift = tuple(sorted(c for c, v in said[probe].items() if bare(known[probe][c]) != bare(v))) if probe in known else ()
        status = "unregistered" if probe not in known else "silent" if probe not in seen else "drifted" if drift else "matching"
        want.add((probe, status, drift, *(said[probe].get(c) for c in names), seen.get(probe)))
    assert rows(reconcile.device_registry_reconcile(spark, folder)) == want


def test_play_accounts(spark, folder, records):
    plays = defaultdict(lambda: defaultdict(dict))
    for topic in reconcile.PLAY_TOPICS:
        for r in sorted(records(topic), key=lambda r: tuple(r[c] for c in ARRIVAL)):
            if r["play_id"].strip():
                plays[r["play_id"]][topic].pop(r["line"], None)
                plays[r["play_id"]][topic][r["line"]] = r
    want = set()
    for play, logs in plays.items():
        counts = [len(logs[t]) for t in reconcile.PLAY_TOPICS]
        last = list(logs["qos_play"].values())[-1] if logs["qos_play"] else None
        stalls, size = (whole(last["stall_count"]), whole(last["bytes"])) if last else (None, None)
        sampled = max((b for r in logs["qos_sample"].values() if (b := whole(r["bytes"])) is not None), default=None)
        differs = any(None not in p and p[0] != p[1] for p in ((stalls, counts[2]), (size, sampled)))
        want.add((play, *counts, stalls, sampled, size, "no_record" if not last else "differs" if differs else "agrees"))
    assert rows(reconcile.play_log_reconcile(spark, folder)) == want


def outages(failures):
    windows = defaultdict(lambda: defaultdict(list))
    for r in failures:
        if (at := log_time(r["start_time"])) and START <= at < END:
            windows[r["edge_node"]][(at - START) // dt.timedelta(minutes=15)].append((r["probe_id"], r["status_code"]))
    for node, own in windows.items():
        sizes = [len(own.get(w, ())) for w in range(672)]
        mean = Fraction(sum(sizes), 672)
        variance = sum((s - mean) ** 2 for s in sizes) / 672
        bad = [s > mean and (s - mean) ** 2 > 9 * variance and len({p for p, _ in own[w]}) > 1 for w, s in enumerate(sizes)]
        for first in (w for w in range(672) if bad[w] and not (w and bad[w - 1])):
            last = next((w for w in range(first, 672) if not bad[w]), 672)
            inside = [m for w in range(first, last) for m in own[w]]
            top = min(Counter(s for _, s in inside).items(), key=lambda x: (-x[1], x[0]))[0]
            at = [START + dt.timedelta(minutes=15 * w) for w in (first, last)]
            yield rounded((node, *at, len(inside), len({p for p, _ in inside}), float(mean), top))


def test_outages(spark, folder, records):
    assert rows(delivery.edge_outage_incidents(spark, folder)) == set(outages(records("qos_failure")))


def test_outage_of_two_windows(spark):
    # Made-up failures: a quiet node that fails for half an hour, and one where a single box fails again and again.
    line = lambda probe, at, node, status: "|".join(["5", probe, *"abcde", at, "ip", "url", "srv", status, "start", "0", node])
    told = [line("p1", "20260303000000", "n1", "500")]
    told += [line(f"p{i % 3}", f"202603040{m}", "n1", "404" if i else "500") for m in ("11500", "13000") for i in range(8)]
    told += [line("p1", "20260304011500", "n2", "500")] * 9
    at = dt.datetime(2026, 3, 4, 2)
    messages = spark.createDataFrame([("qos_failure", 0, i, at, None, text) for i, text in enumerate(told)],
                                     "topic string, kafka_partition int, msg_offset long, received_at timestamp, msg_key string, line string")
    assert rows(delivery.outage_incidents(messages)) == {
        ("n1", dt.datetime(2026, 3, 4, 1, 15), dt.datetime(2026, 3, 4, 1, 45), 16, 3, round(17 / 672, 9), "404")}


@pytest.mark.parametrize("least_plays", [2, 50])
def test_hot_groups(spark, folder, records, least_plays):
    groups, stalled = defaultdict(set), defaultdict(set)
    for r in records("qos_play"):
        for n in range(5):
            for kept in combinations(range(4), n):
                group = tuple((i, r[delivery.GROUP_DIMS[i]]) for i in kept)
                groups[group].add(r["play_id"])
                if (whole(r["stall_count"]) or 0) > 0:
                    stalled[group].add(r["play_id"])
    overall = Fraction(len(stalled[()]), len(groups[()]))
    lift = {g: Fraction(len(stalled[g]), len(p)) / overall for g, p in groups.items() if g and len(p) >= least_plays}
    hot = {g for g, x in lift.items() if x >= Fraction(3, 2)}
    want = set()
    for g in hot:
        if not any(part in hot for n in range(1, len(g)) for part in combinations(g, n)):
            fixed = dict(g)
            want.add(rounded((*(fixed.get(i, "ALL") for i in range(4)), sum(8 >> i for i in range(4) if i not in fixed),
                              len(groups[g]), len(stalled[g]), len(stalled[g]) / len(groups[g]), float(lift[g]))))
    found = rows(delivery.hot_groups(read_messages(spark, folder), least_plays))
    assert found == want and (want or least_plays > 2)


def test_province_traffic(spark, folder, records):
    plays, slots = defaultdict(list), defaultdict(Counter)
    for r in records("qos_sample"):
        if (at := log_time(r["sample_time"])) and (size := whole(r["bytes"])) is not None and size >= 0:
            plays[r["play_id"]].append((at, size, r["province"]))
    for own in plays.values():
        before = 0
        for at, size, province in sorted(own):
            if START <= at < END:
                slots[province][(at - START) // dt.timedelta(minutes=5)] += size - before if size >= before else size
            before = size
    want = set()
    for province, own in slots.items():
        sizes = sorted(own.get(s, 0) for s in range(2016))
        p95 = next(x for i, x in enumerate(sizes) if (i + 1 == 2016 or sizes[i + 1] > x) and 100 * (i + 1) >= 95 * 2016)
        peak = min(s for s in own if own[s] == sizes[-1])
        want.add((province, sum(sizes), sizes[-1], START + dt.timedelta(minutes=5 * peak), p95))
    assert rows(delivery.traffic_p95_report(spark, folder)) == want != set()


@pytest.fixture(scope="module")
def programmes_of(spark, folder):
    codes = defaultdict(set)
    for r in read_table(spark, folder, "programmes").collect():
        codes[r["programme_code"]].add(r["programme_id"])
    return lambda url: {p for part in url.split("?")[0].split("/")[1:-1] for p in codes.get(part, ())}


def test_programme_quality(spark, folder, records, programmes_of):
    plays, failures, latest = defaultdict(set), Counter(), {}
    for r in records("qos_play"):
        for p in programmes_of(r["url"]) or {None}:
            plays[p].add(r["play_id"])
    stalled = {r["play_id"] for r in records("qos_play") if (whole(r["stall_count"]) or 0) > 0}
    for r in records("qos_failure"):
        failures.update(programmes_of(r["url"]) or {None})
    for r in sorted(read_table(spark, folder, "programme_ratings").collect(), key=lambda r: (r["rated_at"], r["rating_id"])):
        if r["stars"] in range(1, 6):
            latest[r["programme_id"], r["probe_id"]] = r["stars"]
    stars = defaultdict(list)
    for (p, _), s in latest.items():
        stars[p].append(s)
    want = set()
    for p in {r["programme_id"] for r in read_table(spark, folder, "programmes").collect()} | {None}:
        n, bad, failed, own = len(plays[p]), len(plays[p] & stalled), failures[p], stars[p]
        want.add(rounded((p, n, bad, bad / n if n else None, failed, failed / (n + failed) if n + failed else None,
                          len(own), sum(own) / len(own) if own else None)))
    assert rows(programmes.programme_quality_report(spark, folder)) == want


def test_programme_audiences(spark, folder, records, programmes_of):
    spans = defaultdict(list)
    for r in records("qos_play"):
        if (a := log_time(r["start_time"])) and (b := log_time(r["end_time"])) and a < b:
            for p in programmes_of(r["url"]):
                spans[p, r["probe_id"]].append((a, b))
    seconds, devices = Counter(), Counter()
    for (p, _), own in spans.items():
        for n in range(7):
            midnight = START + dt.timedelta(n)
            reached, total = midnight, dt.timedelta()
            for a, b in sorted(own):
                b = min(b, midnight + dt.timedelta(1))
                total += max(dt.timedelta(), b - max(a, reached))
                reached = max(reached, b)
            if total:
                seconds[p, midnight.date()] += int(total.total_seconds())
                devices[p, midnight.date()] += 1
    day_total = Counter()
    for (_, day), s in seconds.items():
        day_total[day] += s
    want = {rounded((*k, devices[k], s, s / day_total[k[1]])) for k, s in seconds.items()}
    assert rows(programmes.programme_audience_report(spark, folder)) == want != set()


def test_wait_routes(spark, folder, records):
    loads = defaultdict(list)
    for r in records("qos_epg"):
        if (page := whole(r["page_id"])) is not None and 0 <= (us := whole(r["duration_us"])) <= 3_600_000_000:
            loads[page].append(us)
    times = {p: (2 * sum(v) + len(v)) // (2 * len(v)) for p, v in loads.items()}
    after = defaultdict(set)
    for r in guide.links(spark, folder).collect():
        after[r["src"]].add(r["dst"])
    want = set()
    for home in guide.HOME_PAGES:
        best, queue = {}, [(0, 0, -1, home)]
        while queue:
            wait, clicks, previous, page = heapq.heappop(queue)
            if page not in best:
                best[page] = (wait, clicks, None if page == home else previous)
                for to in after[page] & times.keys():
                    heapq.heappush(queue, (wait + times[to], clicks + 1, page, to))
        want |= {(home, page, *route) for page, route in best.items()}
    assert rows(routes.guide_wait_routes(spark, folder)) == want and len(want) > 5
