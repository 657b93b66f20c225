"""Jobs over devices, plays and clicks against plain Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from qoscube.plans import backfill, capacity, devices, guide
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table


def log_time(text):
    try:
        return dt.datetime.strptime(text, "%Y%m%d%H%M%S") if text and len(text) == 14 and text.isdigit() else None
    except ValueError:
        return None


def whole(text):
    digits = (text or "").removeprefix("-")
    return int(text) if digits.isascii() and digits.isdigit() and -2**63 <= int(text) < 2**63 else None


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    return lambda topic: valid_records(read_messages(spark, folder), topic).collect()


def test_worst_hours(spark, folder, records):
    events = defaultdict(list)
    for topic, time, status in (("qos_stall", "stall_start", None), ("qos_failure", "start_time", "status_code")):
        for r in records(topic):
            if at := log_time(r[time]):
                events[r["probe_id"]].append((at, r[status] if status else None))
    tickets = read_table(spark, folder, "care_tickets").select("probe_id", "opened_at", "ticket_id").collect()
    want = set()
    for probe, own in events.items():
        hours = []
        for end, _ in own:
            inside = [e for e in own if dt.timedelta(0) <= end - e[0] < dt.timedelta(hours=1)]
            failed = [e for e in inside if e[1] is not None]
            hours.append((-len(inside), end, min(e[0] for e in inside), len(inside) - len(failed), len(failed),
                          max(failed)[1] if failed else None))
        _, end, *rest = min(hours, key=lambda h: h[:2])
        after = [(t[1], t[2]) for t in tickets if t[0] == probe and end <= t[1] <= end + dt.timedelta(days=1)]
        want.add((probe, end, *rest, min(after)[1] if after else None))
    assert {tuple(r) for r in devices.device_worst_hour(spark, folder).collect()} == want != set()


def test_peaks(spark, folder, records):
    zone, spans = ZoneInfo(capacity.TIME_ZONE), defaultdict(list)
    for r in records("qos_play"):
        if (a := log_time(r["start_time"])) and (b := log_time(r["end_time"])):
            spans[r["province"], r["play_id"]] += [(a, b)]
    midnight = lambda day: dt.datetime.combine(day, dt.time(), zone).astimezone(dt.timezone.utc).replace(tzinfo=None)
    want = set()
    for province in {p for p, _ in spans}:
        plays = [(min(a for a, _ in v), max(b for _, b in v)) for (p, _), v in spans.items() if p == province]
        for n in range(7):
            day = capacity.FIRST_DAY + dt.timedelta(n)
            cut = [(max(a, midnight(day)), min(b, midnight(day + dt.timedelta(1)))) for a, b in plays if a < b]
            cut = [(a, b) for a, b in cut if a < b]
            if cut:
                most, _, at = max((sum(a <= t < b for a, b in cut), -t.timestamp(), t) for t, _ in cut)
                want.add((province, day, len(cut), most, at, at.replace(tzinfo=dt.timezone.utc).astimezone(zone).hour))
    found = capacity.peak_concurrent_plays(spark, folder).select("province", "local_day", "plays", "peak_plays", "peak_at", "peak_hour")
    assert {tuple(r) for r in found.collect()} == want != set()


def test_short_local_day(spark):
    at = lambda *t: dt.datetime(2026, 3, *t)
    # Made-up plays around 8 March, when clocks in New York go forward at 7:00 UTC and the day ends at 4:00 UTC.
    plays = [("a", "1", at(8, 4), at(9, 5)), ("a", "2", at(8, 7), at(8, 8)), ("a", "3", at(8, 8), at(8, 9))]
    found = capacity.peaks(spark.createDataFrame(plays, "province string, play_id string, began timestamp, ended timestamp"))
    assert sorted(tuple(r[c] for c in ("local_day", "plays", "peak_plays", "peak_at", "peak_hour")) for r in found.collect()) == [
        (dt.date(2026, 3, 7), 1, 1, at(8, 4), 23), (dt.date(2026, 3, 8), 3, 2, at(8, 7), 3)]


def test_backfill(spark, folder, records, tmp_path):
    plays, arrivals = defaultdict(list), defaultdict(set)
    for r in records("qos_play"):
        if end := log_time(r["end_time"]):
            plays[end.date(), r["platform"], r["play_id"]].append(((whole(r["stall_count"]) or 0) > 0, whole(r["bytes"])))
            arrivals[end.date()].add(r["received_at"].date())
    want = defaultdict(lambda: [0, 0, 0])
    for (day, platform, _), rows in plays.items():
        cell = want[day, platform]
        cell[0] += 1
        cell[1] += any(s for s, _ in rows)
        cell[2] += max((b for _, b in rows if b is not None), default=0)
    want = {(*k, *v, len(arrivals[k[0]])) for k, v in want.items()}
    table = str(tmp_path / "plays")
    names = ["event_day", "platform", "plays", "stalled_plays", "total_bytes", "revisions"]
    rows = lambda df: {tuple(r) for r in df.select(*names).collect()}
    assert rows(backfill.late_play_backfill(spark, folder, table)) == want != set()
    records_again = backfill.stage_arrivals(read_messages(spark, folder), str(tmp_path / "arrivals")).filter("readable")
    day = sorted(arrivals)[1]
    untouched = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "plays").glob("event_day=*/*") if f"event_day={day}" not in str(p)}
    backfill.fold_in(records_again.filter(F.col("event_day") == F.lit(day)), table)
    assert rows(backfill.daily_plays(spark, table)) == want
    assert untouched.items() <= {p.name: p.stat().st_mtime_ns for p in (tmp_path / "plays").glob("event_day=*/*")}.items()


def test_dossiers(spark, folder, tmp_path):
    tables = {n: [r.asDict() for r in read_table(spark, folder, n).collect()] for n in ("probe_devices", "care_tickets", "programme_ratings")}
    owner = {d["probe_id"]: d["user_id"] for d in tables["probe_devices"] if d["user_id"] is not None}
    want = {u: ([], [], []) for u in owner.values()}
    for i, (rows, fields) in enumerate(zip(tables.values(), (devices.DEVICE_FIELDS, devices.TICKET_FIELDS, devices.RATING_FIELDS))):
        for r in sorted(rows, key=lambda r: r[fields[0]]):
            if r["probe_id"] in owner:
                want[owner[r["probe_id"]]][i].append(tuple(r[f] for f in fields))
    found = devices.subscriber_dossier_export(spark, folder, str(tmp_path / "json")).collect()
    assert len(found) == len(want)
    for r in found:
        assert tuple([tuple(x) for x in r[k]] for k in ("devices", "tickets", "ratings")) == want[r["user_id"]]


def test_link_usage(spark, folder, records):
    views = defaultdict(set)
    for r in records("qos_epg"):
        if r["probe_id"] and whole(r["page_id"]) is not None and (at := log_time(r["request_time"])):
            views[r["probe_id"]].add((at, whole(r["page_id"])))
    clicks = Counter((a[1], b[1]) for v in map(sorted, views.values()) for a, b in zip(v, v[1:]) if b[0] - a[0] <= dt.timedelta(minutes=30))
    links = Counter((r["src"], r["dst"]) for r in guide.links(spark, folder).collect())
    want = {(*k, clicks[k], links[k], "unused" if not clicks[k] else "used" if links[k] else "unlinked") for k in clicks | links}
    assert {tuple(r) for r in guide.guide_link_usage(spark, folder).collect()} == want != set()
