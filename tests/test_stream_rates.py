"""Streamed plays and stall rates against the batch figures."""

from __future__ import annotations

from pyspark.sql import functions as F

from qoscube.plans import kpi
from qoscube.sources.tables import read_table
from qoscube.streaming import rates
from qoscube.streaming.restart import replay_with_restarts
from qoscube.streaming.sources import folder_stream


def rows(df):
    return sorted(map(str, (tuple(r[c] for c in sorted(df.columns)) for r in df.collect())))


def test_play_cube_after_restarts(spark, odd_dir):
    devices = read_table(spark, odd_dir, "probe_devices")
    parts = replay_with_restarts(spark, read_table(spark, odd_dir, "probe_messages"), lambda batch: rates.watched_plays(batch, devices), slices=3)
    assert rows(rates.play_cube(parts)) == rows(kpi.play_count_kpi(spark, odd_dir)) != []


def test_streams_equal_batch(spark, small_dir):
    assert rows(rates.play_count_stream(spark, small_dir)) == rows(kpi.play_count_kpi(spark, small_dir)) != []
    assert rows(rates.stall_play_rate_stream(spark, small_dir)) == rows(kpi.stall_play_rate_kpi(spark, small_dir)) != []


def test_rates_wait_for_the_late_stream(spark, small_dir, tmp_path):
    messages, devices = (read_table(spark, small_dir, t) for t in ("probe_messages", "probe_devices"))
    heartbeats, stalls = (messages.filter(F.col("topic") == t) for t in ("qos_heartbeat", "qos_stall"))
    noon = F.col("received_at") < F.lit("2026-03-05 12:00:00").cast("timestamp")

    def take_in(ended):
        streams = (folder_stream(spark, str(tmp_path / name), messages.schema) for name in ("heartbeats", "stalls"))
        return rates.stall_rates(*streams, devices, str(tmp_path / "state"), ended)

    want = set(rows(kpi.stall_play_rate_kpi(spark, small_dir)))
    stalls.write.parquet(str(tmp_path / "stalls"))
    heartbeats.filter(noon).write.parquet(str(tmp_path / "heartbeats"))
    early = take_in(ended=False)
    assert early.filter(F.col("window_start") >= "2026-03-05 12:00:00").isEmpty()
    assert set() != set(rows(early)) < want
    heartbeats.filter(~noon).write.mode("append").parquet(str(tmp_path / "heartbeats"))
    assert set(rows(take_in(ended=True))) == want
