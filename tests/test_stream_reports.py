"""Results of streaming jobs against counts in plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from expected import assert_rows, whole
from qoscube.plans import portal
from qoscube.sources.tables import read_table
from qoscube.streaming import jobs

EPOCH = dt.datetime(1970, 1, 1)


def windows(at, length, slide):
    """Starts of the windows that hold a time; lengths in seconds."""
    last = (at - EPOCH) // dt.timedelta(seconds=slide)
    starts = [EPOCH + dt.timedelta(seconds=slide * (last - i)) for i in range(length // slide + 1)]
    return [s for s in starts if at < s + dt.timedelta(seconds=length)]


@pytest.fixture(scope="module")
def requests(spark, folder):
    parsed = portal.parse_requests(read_table(spark, folder, "portal_access_log"))
    return [r for r in parsed.select("server", "path", "status", "request_ts").collect() if r["request_ts"]]


def test_pages_and_errors(spark, folder, requests):
    paths, servers, errors = Counter(), Counter(), Counter()
    for r in requests:
        paths.update((s, s + dt.timedelta(seconds=10), r["path"]) for s in windows(r["request_ts"], 10, 2))
        for s in windows(r["request_ts"], 30, 2):
            servers[s, r["server"]] += 1
            errors[s, r["server"]] += r["status"] != 200
    assert_rows(jobs.portal_sliding_page_counts(spark, folder), [(*k, n) for k, n in paths.items()], 3)
    assert_rows(jobs.portal_error_rate_alerts(spark, folder), [(*k, n, errors[k], errors[k] / n, 20 * errors[k] > n) for k, n in servers.items()], 2)


def test_active_devices(spark, folder, fields):
    active = defaultdict(set)
    for r, f in fields("qos_heartbeat"):
        for s in windows(r["received_at"], 15, 2):
            active[s].add(f[1])
    assert_rows(jobs.sliding_active_probes(spark, folder), [(s, len(p)) for s, p in active.items()])


def test_trends(spark, folder, fields):
    samples = defaultdict(Counter)
    for r, f in fields("qos_sample"):
        for length in (60, 10):
            for s in windows(r["received_at"], length, 10):
                samples[length, s][f[3]] += 1
    want = [(*k, i + 1, p, n) for k, own in samples.items() for i, (p, n) in enumerate(sorted(own.items(), key=lambda x: (-x[1], x[0]))[:10])]
    assert_rows(jobs.trending_programmes(spark, folder), want, 3)


def test_matching_lines(spark, folder):
    messages = {(r["topic"], r["kafka_partition"], r["msg_offset"]): r for r in read_table(spark, folder, "probe_messages").collect()}
    counts = Counter((r["received_at"].replace(second=0, microsecond=0), t) for (t, _, _), r in messages.items() if "|503|" in (r["line"] or ""))
    assert_rows(jobs.message_grep_count(spark, folder), [(*k, n) for k, n in counts.items()], 2)


def test_words(spark, folder):
    counts = Counter()
    for r in read_table(spark, folder, "care_tickets").collect():
        for w in (r["description"] or "").split(" "):
            if w:
                counts.update([(r["opened_at"].replace(minute=0, second=0, microsecond=0), w), (None, w)])
    assert_rows(jobs.ticket_word_count_stream(spark, folder), [(*k, n) for k, n in counts.items()], 2)


def test_running_bytes(spark, folder, fields):
    plays = defaultdict(list)
    for r, f in fields("qos_play"):
        plays[f[3]].append((r["received_at"], whole(f[17]) or 0))
    assert_rows(jobs.running_bytes_per_probe(spark, folder), [(p, sum(b for _, b in v), len(v), max(v)[0]) for p, v in plays.items()])
