"""Registry, portal and storage jobs against plain Python over the given rows."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlsplit
from xml.etree import ElementTree

import pytest

from expected import assert_rows
from qoscube.plans import guide, kpi, portal, registry, storage
from qoscube.sources.tables import read_table

LINE = re.compile(r'(\S+) (\S+) (\S+) \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\d+|-) "([^"]*)" "([^"]*)"')


@pytest.fixture(scope="module")
def devices(spark, folder):
    return read_table(spark, folder, "probe_devices").collect()


def test_clean_registry(spark, folder, devices):
    bare = lambda text: (text or "").strip() or None
    want = [(bare(d["probe_id"]), (bare(d["device_provider"]) or "").lower() or None, bare(d["platform"]), bare(d["province"]), bare(d["city"]),
             bare(d["fw_version"]) or "unknown") for d in devices if bare(d["platform"]) or bare(d["province"])]
    assert_rows(registry.device_registry_clean(spark, folder), want)


def test_frequent_values(spark, folder, devices):
    found = {tuple(r) for r in registry.frequent_device_values(spark, folder).collect()}
    for column in ("device_provider", "fw_version"):
        counts = Counter(d[column] for d in devices)
        got = {item for name, item in found if name == column}
        assert {v for v, n in counts.items() if n >= 0.2 * len(devices)} <= got <= counts.keys()


def test_pseudonyms(spark, folder, devices):
    want = []
    for d in devices:
        raw, mac = d["probe_id"].encode(), (d["mac"] or "").replace(":", "")
        number = int(mac, 16) if re.fullmatch("[0-9A-Fa-f]{12}", mac) else None
        want.append((d["probe_id"], hashlib.md5(raw).hexdigest(), hashlib.sha256(raw).hexdigest(), zlib.crc32(raw), base64.b64encode(raw).decode(),
                     zlib.crc32(raw) % 64, number, None if number is None else number & 0xFFFFFF, None if number is None else number >> 24))
    assert_rows(registry.probe_id_pseudonymise(spark, folder), want)


def test_cells_there_and_back(spark, folder, devices):
    names = ["device_provider", "platform", "province", "city", "fw_version"]
    cells = registry.device_wide_cells(spark, folder)
    assert_rows(cells, [(d["probe_id"], c, d[c]) for d in devices for c in names if d[c] is not None], 2)
    assert_rows(registry.from_cells(cells).select("probe_id", *names), [(d["probe_id"], *(d[c] for c in names)) for d in devices if any(d[c] is not None for c in names)])


def test_device_features(spark, folder, devices):
    counts = Counter(d["platform"] for d in devices if d["platform"] is not None)
    index = {p: i for i, (p, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))}
    age = {d["probe_id"]: (dt.datetime(2026, 3, 2) - d["registered_at"]).days if d["registered_at"] else None for d in devices}
    order = {p: i for i, p in enumerate(sorted(age, key=lambda p: (age[p] is not None, age[p] or 0, p)))}
    want = []
    for d in devices:
        days, place = age[d["probe_id"]], index.get(d["platform"], len(index))
        shown = [float(i == place) for i in range(len(index))]
        bucket = None if days is None or days < 0 else sum(days >= split for split in (180, 365, 730))
        want.append((d["probe_id"], place, shown, days, bucket, 4 * order[d["probe_id"]] // len(devices), [*shown, None if days is None else float(days)]))
    assert_rows(registry.device_feature_encoding(spark, folder), want)


def test_request_parts(spark, folder):
    want = Counter()
    for r in read_table(spark, folder, "portal_access_log").collect():
        if m := LINE.fullmatch(r["line"] or ""):
            path, _, query = m[6].partition("?")
            first = lambda pattern, text: (re.search(pattern, text) or [None, None])[1]
            page = first("/page/([^/]*)", path) or ""
            want[r["server"], m[5], path, first("/epg/v2/([^/]+)", path), int(page) if page.isdigit() else None, first("(?:^|&)probe=([^&]*)", query),
                 first("(?:^|&)lang=([^&]*)", query), int(m[8]), urlsplit(m[10]).hostname if m[10] != "-" else None] += 1
    assert Counter(tuple(r) for r in portal.portal_request_parse(spark, folder).collect()) == want != Counter()


def test_snapshots_of_two_schemas(spark, folder, devices):
    old = lambda d: d["registered_at"] is not None and d["registered_at"] < dt.datetime(2025, 1, 1)
    want = [(d["probe_id"], *((None, None) if old(d) else (d["mac2"], d["agent_version"])), d["registered_at"]) for d in devices]
    assert_rows(storage.device_schema_merge(spark, folder), want)


def test_devices_from_a_database(spark, folder, devices):
    want = [(d["probe_id"], d["device_provider"], d["platform"], d["province"], d["fw_version"], i + 1)
            for i, d in enumerate(sorted(devices, key=lambda d: d["probe_id"]))]
    assert_rows(storage.jdbc_device_load(spark, folder), want)


def test_leaf_cells_from_the_table(spark, folder):
    cube = kpi.play_failure_kpi(spark, folder).filter("gid = 0").collect()
    want = [(r["window_start"], r["province"], r["platform"], r["device_provider"], r["fw_version"], r["failures"], None, r["window_start"].date()) for r in cube]
    assert_rows(storage.failure_cube_table(spark, folder), want, 5)


def test_layout_facts(spark, folder):
    want = []
    for r in read_table(spark, folder, "guide_pages").collect():
        try:
            root = ElementTree.fromstring(r["layout_xml"] or "")
        except ElementTree.ParseError:
            root = ElementTree.Element("none")
        regions = defaultdict(dict, {e.get("name"): e.attrib for e in root.iter("region")})
        poster = next((e.attrib for e in root.iter("poster")), {})
        number = lambda text: None if text is None else int(text)
        want.append((r["page_id"], number(regions["grid"].get("slots")), number(regions["grid"].get("rows")), number(regions["banner"].get("slots")),
                     number(poster.get("w")), number(poster.get("h")), {"true": True, "false": False}.get(poster.get("lazy"))))
    assert_rows(guide.guide_layout_extract(spark, folder), want)
