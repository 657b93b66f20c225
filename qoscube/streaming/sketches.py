"""Distinct-count and heavy-hitter sketches over the message stream.

The stream keeps one keyed table: messages per (hour of arrival, sender),
each message counted once.  From it come exact answers and sketch answers
side by side:

* distinct senders per hour and cumulatively, exact and from HyperLogLog
  sketches of 2^12 registers (``hll_sketch_agg``), cumulative sketches being
  unions of the hourly ones;
* the top senders per hour and cumulatively, exact counts beside count-min
  sketch estimates.  The count-min sketch is a (row, bucket) -> count table
  built by one aggregate; a sender's estimate is the smallest of its cells.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.session import scratch_path
from qoscube.sources.logs import COORDINATES, unique_messages
from qoscube.streaming.runner import run_parts
from qoscube.streaming.sources import table_stream

HLL_LG_REGISTERS = 12
HOUR = "1 hour"


def sender_hours(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Messages per (hour_start, sender) as ``n``, each message once, null senders ignored."""
    part = lambda batch: unique_messages(batch.filter(F.col("msg_key").isNotNull()).select(*COORDINATES, "received_at", "msg_key"))
    stream = table_stream(spark, base_dir, "probe_messages", files_per_batch)
    hour = F.window("received_at", HOUR).start.alias("hour_start")
    return run_parts(stream, part, scratch_path(spark, "sender-hours")).distinct().groupBy(
        hour, F.col("msg_key").alias("sender")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def distinct_counts(pairs: DataFrame, lg_registers: int = HLL_LG_REGISTERS) -> DataFrame:
    """Per hour: exact and sketched distinct senders, for the hour and cumulatively."""
    hourly = pairs.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("batch_exact"),
        F.hll_sketch_agg("sender", lg_registers).alias("sketch"))
    firsts = (pairs.groupBy("sender").agg(F.min("hour_start").alias("hour_start"))
              .groupBy("hour_start").agg(F.count(F.lit(1)).alias("new_senders")))
    # One row per hour: the running sums and sketch unions below stay small.
    hours = hourly.join(firsts, "hour_start", "left").withColumn("new_senders", F.coalesce("new_senders", F.lit(0)))
    upto = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.select("hour_start", "batch_exact", "sketch",
                         F.sum("new_senders").over(upto).alias("cumulative_exact"),
                         F.hll_union_agg("sketch").over(upto).alias("cum_sketch"))
            .select("hour_start", F.col("batch_exact").cast("bigint"),
                    F.hll_sketch_estimate("sketch").cast("bigint").alias("batch_estimate"),
                    F.col("cumulative_exact").cast("bigint"),
                    F.hll_sketch_estimate("cum_sketch").cast("bigint").alias("cumulative_estimate")))


def distinct_probes_sketch(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct senders per hour and cumulatively, exact beside a 4096-register sketch."""
    return distinct_counts(sender_hours(spark, base_dir, files_per_batch))


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(rows, buckets) of a count-min sketch: ceil(ln(1/delta)) by ceil(e/eps)."""
    return math.ceil(math.log(1.0 / delta)), math.ceil(math.e / eps)


def _bucket(row: F.Column, key: F.Column, width: int) -> F.Column:
    return F.pmod(F.xxhash64(row, key), F.lit(width)).cast("int")


def count_min_cells(pairs: DataFrame, rows: int, width: int) -> DataFrame:
    """Count-min cells per hour: (hour_start, row, bucket, c)."""
    r = F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row")
    return (pairs.select("hour_start", "sender", "n", r)
            .groupBy("hour_start", "row", _bucket(F.col("row"), F.col("sender"), width).alias("bucket"))
            .agg(F.sum("n").alias("c")))


def heavy_hitters(pairs: DataFrame, k: int = 10, eps: float = 0.01, delta: float = 0.001) -> DataFrame:
    """Top ``k`` senders per hour and cumulatively with exact and count-min counts."""
    rows, width = count_min_shape(eps, delta)
    pairs = pairs.persist()
    hours = pairs.select("hour_start").distinct()
    # Cumulative count of a sender holds from one of its active hours until its next one.
    per_sender = Window.partitionBy("sender").orderBy("hour_start")
    runs = pairs.select("sender", "hour_start",
                        F.sum("n").over(per_sender.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                        F.lead("hour_start").over(per_sender).alias("next_hour"))
    last = hours.agg(F.max("hour_start")).first()[0]
    until = F.coalesce(F.col("next_hour") - F.expr("INTERVAL 1 HOUR"), F.lit(last).cast("timestamp"))
    spread = runs.select("sender", "cum", F.explode(F.sequence("hour_start", until, F.expr("INTERVAL 1 HOUR")))
                         .alias("hour_start"))
    spread = spread.join(F.broadcast(hours), "hour_start", "left_semi")

    def top(df: DataFrame, count_col: str, scope: str) -> DataFrame:
        w = Window.partitionBy("hour_start").orderBy(F.col(count_col).desc(), F.col("sender"))
        return (df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select(F.lit(scope).alias("scope"), "hour_start", F.col("rank").cast("int"),
                        "sender", F.col(count_col).cast("bigint").alias("exact_count")))

    tops = top(pairs, "n", "hour").unionByName(top(spread, "cum", "cumulative"))
    cells = count_min_cells(pairs, rows, width)
    cand = tops.select("scope", "hour_start", "sender", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))).alias("row"))
    cand = cand.withColumn("bucket", _bucket(F.col("row"), F.col("sender"), width))
    c = cells.select(F.col("hour_start").alias("h"), "row", "bucket", "c")
    in_scope = F.when(F.col("scope") == "hour", F.col("h") == F.col("hour_start")).otherwise(
        F.col("h") <= F.col("hour_start"))
    est = (cand.join(c, ["row", "bucket"], "left").filter(F.col("h").isNull() | in_scope)
           .groupBy("scope", "hour_start", "sender", "row").agg(F.sum(F.coalesce("c", F.lit(0))).alias("cell"))
           .groupBy("scope", "hour_start", "sender").agg(F.min("cell").alias("estimated_count")))
    return (tops.join(est, ["scope", "hour_start", "sender"])
            .select("scope", "hour_start", "rank", F.col("sender").alias("probe_id"), "exact_count",
                    F.col("estimated_count").cast("bigint")))


def heavy_hitter_probes(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Top 10 senders per hour and cumulatively, exact beside count-min estimates."""
    return heavy_hitters(sender_hours(spark, base_dir, files_per_batch))
