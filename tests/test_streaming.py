"""Streams against batch versions of the same computation."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from qoscube.plans.kpi import play_failure_kpi
from qoscube.sources.tables import read_table
from qoscube.streaming import jobs, online, sketches
from qoscube.streaming.sketches import distinct_counts, heavy_hitters

STREAMS = [jobs.portal_sliding_page_counts, jobs.portal_error_rate_alerts, jobs.portal_errors_by_device_stream,
           jobs.failed_start_recovery_stream, jobs.sliding_active_probes, jobs.trending_programmes, jobs.message_grep_count, jobs.ticket_word_count_stream,
           jobs.running_bytes_per_probe, sketches.distinct_probes_sketch, sketches.heavy_hitter_probes,
           online.stream_latency_regression, online.stream_latency_kmeans, online.firmware_ab_test_stream]


@pytest.fixture(scope="module")
def shuffled_dir(spark, small_dir, tmp_path_factory):
    """The streamed tables as folders of files, with rows dealt to them without regard to time."""
    folder = tmp_path_factory.mktemp("shuffled")
    for name in ("portal_access_log", "probe_messages", "care_tickets", "probe_devices"):
        read_table(spark, small_dir, name).repartition(4).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_result_does_not_depend_on_batches(spark, small_dir, shuffled_dir, job):
    def rows(df):
        return sorted(tuple(f"{v:.6g}" if isinstance(v, float) else str([round(x, 6) for x in v]) if isinstance(v, list) else str(v)
                            for v in r) for r in df.collect())

    assert rows(job(spark, small_dir)) == rows(job(spark, shuffled_dir, files_per_batch=1)) != []


def test_restarted_failure_stream_equals_batch_cube(spark, odd_dir):
    stream = jobs.kpi_stream_restart(spark, odd_dir, slices=3)
    batch = play_failure_kpi(spark, odd_dir)
    assert stream.count() == batch.count()
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_running_totals_with_initial_state(spark, small_dir):
    initial = spark.createDataFrame([("not-in-stream", 5, 1)], "probe_id string, bytes long, plays long")
    got = {r["probe_id"]: r for r in jobs.running_bytes_per_probe(spark, small_dir, initial).collect()}
    assert got["not-in-stream"]["total_bytes"] == 5 and got["not-in-stream"]["last_seen"] is None
    plays = (read_table(spark, small_dir, "probe_messages").filter(F.col("topic") == "qos_play"))
    from qoscube.sources.logs import valid_records
    from qoscube.functions.numbers import integer_or_zero
    want = {r["probe_id"]: (r["b"], r["p"]) for r in valid_records(plays, "qos_play").groupBy("probe_id").agg(
        F.sum(integer_or_zero(F.col("bytes"))).alias("b"), F.count("*").alias("p")).collect()}
    assert {k: (v["total_bytes"], v["plays"]) for k, v in got.items() if k != "not-in-stream"} == want


def _pairs(spark):
    h = [dt.datetime(2026, 3, 2, i) for i in range(4)]
    # made-up senders: one sends most messages, hour 2 is empty
    rows = [(h[0], "hot", 50), (h[0], "a", 3), (h[1], "hot", 40), (h[1], "b", 7), (h[3], "a", 60), (h[3], "c", 1)]
    return spark.createDataFrame(rows, "hour_start timestamp, sender string, n long"), rows


def test_distinct_counts(spark):
    pairs, rows = _pairs(spark)
    got = {r["hour_start"]: r for r in distinct_counts(pairs).collect()}
    seen = set()
    for hour in sorted({r[0] for r in rows}):
        now = {s for hh, s, _ in rows if hh == hour}
        seen |= now
        assert got[hour]["batch_exact"] == got[hour]["batch_estimate"] == len(now)
        assert got[hour]["cumulative_exact"] == got[hour]["cumulative_estimate"] == len(seen)
    assert len(got) == 3


def test_heavy_hitters_exact_and_bounded(spark):
    pairs, rows = _pairs(spark)
    got = heavy_hitters(pairs, k=2).collect()
    cum = defaultdict(Counter)
    hours = sorted({r[0] for r in rows})
    for hour in hours:
        for hh, s, n in rows:
            if hh <= hour:
                cum[hour][s] += n
    want = set()
    for hour in hours:
        hourly = Counter({s: n for hh, s, n in rows if hh == hour})
        for scope, counts in (("hour", hourly), ("cumulative", cum[hour])):
            ranked = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:2]
            want |= {(scope, hour, i + 1, s, n) for i, (s, n) in enumerate(ranked)}
    assert {(r["scope"], r["hour_start"], r["rank"], r["probe_id"], r["exact_count"]) for r in got} == want
    for r in got:
        assert r["estimated_count"] >= r["exact_count"]


def test_recoveries(spark):
    t = lambda minute, second=0: f"202603021{minute // 60}{minute % 60:02d}{second:02d}"
    # Made-up failures and plays: a play at once, a tie, one too late, one only before, none, an unreadable time.
    failures = [("a", t(0)), ("a", t(5)), ("a", t(5)), ("b", t(0)), ("c", t(9)), ("d", t(0)), ("a", "soon")]
    plays = [("a", "p1", t(0)), ("a", "p3", t(7)), ("a", "p2", t(7)), ("b", "q", t(60, 1)), ("c", "r", t(8)), ("a", "x", "-")]
    got = jobs.recoveries(
        spark.createDataFrame([(0, i, p, at, "s", "e") for i, (p, at) in enumerate(failures)],
                              "kafka_partition int, msg_offset long, probe_id string, start_time string, stage string, edge_node string"),
        spark.createDataFrame(plays, "probe_id string, play_id string, start_time string"), 3600)
    assert {r["msg_offset"]: (r["play_id"], r["wait_s"]) for r in got.collect()} == {
        0: ("p1", 0), 1: ("p2", 120), 2: ("p2", 120), 3: (None, None), 4: (None, None), 5: (None, None)}
