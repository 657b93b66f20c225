"""Replaying a log as arriving files, with stops and restarts from saved progress.

A historical table is staged into an arrivals folder in ``slices`` parts,
ordered by arrival time, and a stream runs over the folder after each part
lands.  Progress (offsets and commits) lives in the stream's
checkpoint, so each run resumes where the last one stopped.  A run may also
be stopped while a micro-batch is in flight: on restart the planned batch is
replayed with the same files and the sink replaces that batch's folder, so no
window is lost or written twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.session import scratch_path
from qoscube.streaming.runner import read_parts, start_parts
from qoscube.streaming.sources import folder_stream


def arrival_slice(df: DataFrame, slices: int, time_col: str = "received_at") -> DataFrame:
    """Add ``_slice``: equal spans of ``time_col`` numbered in time order."""
    bounds = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
    lo = F.lit(bounds["lo"]).cast("timestamp")
    span_us = (bounds["hi"] - bounds["lo"]).total_seconds() * 1_000_000 + 1
    offset_us = F.unix_micros(F.col(time_col)) - F.unix_micros(lo)
    return df.withColumn("_slice", F.floor(offset_us * F.lit(slices) / F.lit(span_us)).cast("int"))


def _stop_in_flight(query, wait_seconds: float = 30.0) -> None:
    """Stop a running query as soon as a trigger is active (or it has finished)."""
    deadline = time.time() + wait_seconds
    while query.isActive and time.time() < deadline:
        if query.status.get("isTriggerActive"):
            break
        time.sleep(0.05)
    query.stop()


def replay_with_restarts(spark: SparkSession, table: DataFrame, part: Callable[[DataFrame], DataFrame], slices: int = 4,
                         stop_in_flight: tuple[int, ...] = (1,), time_col: str = "received_at") -> DataFrame:
    """Store ``part(batch)`` of ``table``, replayed in ``slices`` arrivals; return the parts.

    Before each arrival the stream is started afresh from its checkpoint; for
    the arrivals listed in ``stop_in_flight`` the first run is stopped while a
    batch is in flight and the stream is restarted to finish the arrival.
    """
    base = scratch_path(spark, "replay")
    arrivals, sink, checkpoint = f"{base}/arrivals", f"{base}/parts", f"{base}/checkpoint"
    staged = arrival_slice(table, slices, time_col)
    start = lambda: start_parts(folder_stream(spark, arrivals, table.schema), part, sink, checkpoint)
    for i in range(slices):
        staged.filter(F.col("_slice") == i).drop("_slice").write.mode("append").parquet(arrivals)
        if i in stop_in_flight:
            _stop_in_flight(start())
        start().awaitTermination()
    return read_parts(folder_stream(spark, arrivals, table.schema), part, sink)
