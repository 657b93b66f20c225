"""Plays and stall rates from streams, equal to the batch figures whenever and in whatever order messages arrive.

Each batch stores which plays it saw in which window and device group, every play once. Distinct plays are counted over the
stored rows of all batches, so a restart or a repeated message changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.times import window_start
from qoscube.operators.cube import distinct_cube
from qoscube.plans.kpi import DEVICE_DIMS, enrich_heartbeats, stall_play_rate
from qoscube.session import scratch_path
from qoscube.sources.logs import valid_records
from qoscube.sources.tables import read_table
from qoscube.streaming.runner import run_parts
from qoscube.streaming.sources import table_stream

WINDOW_S = 60


def _cells(records: DataFrame) -> DataFrame:
    return records.select(window_start(F.col("received_at"), WINDOW_S).alias("window_start"), *DEVICE_DIMS, "play_id").distinct()


def watched_plays(messages: DataFrame, devices: DataFrame) -> DataFrame:
    """Each play once per minute and device group, from heartbeats of registered devices."""
    return _cells(enrich_heartbeats(messages, devices, once=False))


def stalled_plays(messages: DataFrame) -> DataFrame:
    """Each stalled play once per minute and device group, from the stall log."""
    return _cells(valid_records(messages, "qos_stall", once=False))


def play_cube(cells: DataFrame, name: str = "plays") -> DataFrame:
    """Distinct plays per minute and every combination of device dimensions."""
    return distinct_cube(cells, ["window_start"], DEVICE_DIMS, "play_id", name)


def stall_rates(heartbeats: DataFrame, stalls: DataFrame, devices: DataFrame, path: str, ended: bool) -> DataFrame:
    """Take in what two streams of messages have brought since the last call, and return the stall rates known by now.

    Progress and stored rows stay below ``path``. The streams wait for each other: a minute is reported once both
    have brought messages of a later one, or at once if they have ``ended``. Messages that arrive later still
    count the next time.
    """
    plays = run_parts(heartbeats, lambda batch: watched_plays(batch, devices), f"{path}/plays")
    stalled = run_parts(stalls, stalled_plays, f"{path}/stalls")
    if not ended:
        latest = [cells.agg(F.max("window_start").alias("seen")) for cells in (plays, stalled)]
        # Null, and so no minute at all, while one of the streams has brought nothing.
        until = latest[0].union(latest[1]).agg(F.when(F.count("seen") == 2, F.min("seen")).alias("until"))
        plays, stalled = (cells.join(F.broadcast(until), F.col("window_start") < F.col("until")).drop("until") for cells in (plays, stalled))
    return stall_play_rate(play_cube(stalled, "stalled_plays").persist(), play_cube(plays).persist(), WINDOW_S)


def play_count_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Plays per minute and device group, from a stream of heartbeats joined to the device registry."""
    devices = read_table(spark, base_dir, "probe_devices")
    heartbeats = table_stream(spark, base_dir, "probe_messages", files_per_batch)
    return play_cube(run_parts(heartbeats, lambda batch: watched_plays(batch, devices), scratch_path(spark, "play-count")))


def stall_play_rate_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Share of plays that stalled per minute and device group, from a stream of heartbeats and one of stalls."""
    heartbeats, stalls = (table_stream(spark, base_dir, "probe_messages", files_per_batch) for _ in range(2))
    return stall_rates(heartbeats, stalls, read_table(spark, base_dir, "probe_devices"), scratch_path(spark, "stall-rate"), ended=True)
