"""Streaming jobs over the broker log, the portal log and care tickets.

Each job reads its table as a stream and returns the current result. ``files_per_batch``
bounds how much a micro-batch takes in; the result is the same for any value.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.numbers import integer_or_zero
from qoscube.functions.times import parse_log_time
from qoscube.operators.cube import kpi_cube
from qoscube.operators.joins import broadcast_if_small
from qoscube.plans.kpi import DEVICE_DIMS
from qoscube.plans.portal import parse_requests, query_param
from qoscube.session import scratch_path
from qoscube.sources.logs import COORDINATES, LAYOUTS, unique_messages, valid_records
from qoscube.sources.tables import read_table
from qoscube.streaming.restart import replay_with_restarts
from qoscube.streaming.runner import run_parts, summed
from qoscube.streaming.sources import message_parts, table_stream


def _parts(spark: SparkSession, base_dir: str, table: str, part: Callable[[DataFrame], DataFrame], name: str,
           files_per_batch: int | None) -> DataFrame:
    return run_parts(table_stream(spark, base_dir, table, files_per_batch), part, scratch_path(spark, name))


# --------------------------------------------------------------------------- KPI cube

def failure_records(messages: DataFrame) -> DataFrame:
    """Valid failure messages with their arrival time and dimensions."""
    return valid_records(messages, "qos_failure").select(*COORDINATES, "received_at", *DEVICE_DIMS)


def failure_cube(records: DataFrame, seconds: int = 60) -> DataFrame:
    """Failures per window and cell, each message once."""
    rows = records.distinct().select(F.window("received_at", f"{seconds} seconds").start.alias("window_start"), *DEVICE_DIMS)
    cube = kpi_cube(rows, ["window_start"], DEVICE_DIMS, [F.count(F.lit(1)).alias("failures")])
    return cube.select("window_start", *DEVICE_DIMS, "gid", F.col("failures").cast("bigint"))


def kpi_stream_restart(spark: SparkSession, base_dir: str, slices: int = 4) -> DataFrame:
    """The failure cube computed as a stream that is stopped and restarted until the log is consumed.

    The log arrives in time-ordered parts; one run is stopped mid-batch.  The
    result equals the batch failure cube over the whole table.
    """
    messages = read_table(spark, base_dir, "probe_messages")
    return failure_cube(replay_with_restarts(spark, messages, failure_records, slices=slices))


# --------------------------------------------------------------------------- failures met by plays

def recoveries(failures: DataFrame, plays: DataFrame, patience: int) -> DataFrame:
    """Each failure with the next play of its device that starts within ``patience`` seconds; of equal starts the smallest play id.

    Both are reduced to a row per device and second before they are put in order, so a device that reports very
    often makes no larger group than the seconds of the log.
    """
    second = lambda c: parse_log_time(F.col(c)).cast("long").alias("second")
    failed = failures.select("kafka_partition", "msg_offset", "probe_id", "stage", "edge_node", second("start_time")).filter("second is not null")
    started = plays.select("probe_id", "play_id", second("start_time")).filter("second is not null").groupBy("probe_id", "second").agg(
        F.struct("second", F.min("play_id").alias("play_id")).alias("play"))
    moments = failed.select("probe_id", "second").distinct().join(started, ["probe_id", "second"], "full")
    later = Window.partitionBy("probe_id").orderBy(F.desc("second")).rowsBetween(Window.unboundedPreceding, 0)
    following = moments.select("probe_id", "second", F.last("play", ignorenulls=True).over(later).alias("play"))
    wait = F.col("play.second") - F.col("second")
    return failed.join(following, ["probe_id", "second"]).select(
        "kafka_partition", "msg_offset", "probe_id", F.timestamp_seconds("second").alias("failed_at"), "stage", "edge_node",
        F.when(wait <= patience, F.col("play.play_id")).alias("play_id"), F.when(wait <= patience, wait).alias("wait_s"))


def failed_start_recovery_stream(spark: SparkSession, base_dir: str, patience: int = 3600, files_per_batch: int | None = None) -> DataFrame:
    """Whether viewers got to watch after a failed start, and how long it took.

    The failure and play logs are two streams. Neither has to wait for the other: they are joined over all that both have
    brought so far, so a play record that arrives long after its play still counts.
    """
    failures = message_parts(spark, base_dir, "qos_failure", ["probe_id", "start_time", "stage", "edge_node"], "failures", files_per_batch)
    plays = message_parts(spark, base_dir, "qos_play", ["probe_id", "start_time", "play_id"], "starts", files_per_batch)
    return recoveries(failures, plays, patience)


# --------------------------------------------------------------------------- portal windows

def _portal_requests(log: DataFrame) -> DataFrame:
    return parse_requests(log).filter(F.col("request_ts").isNotNull())


def page_counts(log: DataFrame, length: int = 10, slide: int = 2) -> DataFrame:
    """Requests per path over sliding windows of request time."""
    w = F.window("request_ts", f"{length} seconds", f"{slide} seconds")
    return _portal_requests(log).groupBy(w.alias("w"), "path").agg(F.count(F.lit(1)).alias("requests")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "path", "requests")


def portal_sliding_page_counts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Requests per path over 10 s windows sliding every 2 s."""
    parts = _parts(spark, base_dir, "portal_access_log", page_counts, "page-counts", files_per_batch)
    return summed(parts, ["window_start", "window_end", "path"])


def response_counts(log: DataFrame, length: int = 30, slide: int = 2) -> DataFrame:
    """Requests and non-200 responses per server over sliding windows."""
    w = F.window("request_ts", f"{length} seconds", f"{slide} seconds")
    return _portal_requests(log).groupBy(w.start.alias("window_start"), "server").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.coalesce(F.col("status") == 200, F.lit(False))).alias("errors"))


def with_alerts(counts: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Add the share of errors and whether it is above ``threshold``."""
    rate = F.col("errors").cast("double") / F.col("requests")
    return counts.select("*", rate.alias("error_rate"), (rate > F.lit(threshold)).alias("alert"))


def portal_error_rate_alerts(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Error-rate alerts per portal server over 30 s windows sliding every 2 s."""
    parts = _parts(spark, base_dir, "portal_access_log", response_counts, "error-rates", files_per_batch)
    return with_alerts(summed(parts, ["window_start", "server"]))


def device_requests(log: DataFrame, devices: DataFrame) -> DataFrame:
    """Requests and errors per hour, device maker, firmware version and probe, for probes in the registry.

    Makers are compared trimmed and in lower case, firmware versions trimmed; blank ones read ``unknown``.
    """
    target = F.col("target")
    query = F.when(target.contains("?"), F.split(target, "[?]", 2)[1])
    requests = _portal_requests(log).select(F.window("request_ts", "1 hour").start.alias("window_start"),
                                            query_param(query, "probe").alias("probe_id"), "status")
    named = lambda c: F.coalesce(F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit("")), F.lit("unknown"))
    registry = devices.select("probe_id", named(F.lower("device_provider")).alias("device_provider"),
                              named(F.col("fw_version")).alias("fw_version"))
    return (requests.groupBy("window_start", "probe_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(~F.coalesce(F.col("status") == 200, F.lit(False))).alias("errors"))
        .join(registry, "probe_id").select("window_start", "device_provider", "fw_version", "probe_id", "requests", "errors"))


def portal_errors_by_device_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Hourly error rates of portal requests by maker and firmware version of the device that sent them.

    Each batch is matched to the device registry and keeps one row an hour and probe, so devices can be counted
    exactly over all batches.
    """
    devices = broadcast_if_small(read_table(spark, base_dir, "probe_devices").select("probe_id", "device_provider", "fw_version"))
    parts = _parts(spark, base_dir, "portal_access_log", lambda batch: device_requests(batch, devices), "device-errors", files_per_batch)
    cell = ["window_start", "device_provider", "fw_version"]
    counts = summed(parts, [*cell, "probe_id"]).groupBy(*cell).agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("devices"), F.sum("errors").alias("errors"))
    return with_alerts(counts)


# --------------------------------------------------------------------------- heartbeat windows

def active_probes(messages: DataFrame, length: int = 15, slide: int = 2) -> DataFrame:
    """Each probe once per sliding window in which it sent a valid heartbeat."""
    w = F.window("received_at", f"{length} seconds", f"{slide} seconds")
    return valid_records(messages, "qos_heartbeat", once=False).select(w.start.alias("window_start"), "probe_id").distinct()


def sliding_active_probes(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Exact distinct heartbeat senders per 15 s window sliding every 2 s."""
    parts = _parts(spark, base_dir, "probe_messages", active_probes, "active-probes", files_per_batch)
    return parts.distinct().groupBy("window_start").agg(F.count(F.lit(1)).cast("bigint").alias("active_probes"))


# --------------------------------------------------------------------------- trending programmes

def programme_counts(samples: DataFrame) -> DataFrame:
    """Sample counts per programme in 60 s windows sliding by 10 s and in 10 s windows."""
    long_w = samples.select(F.lit(60).alias("window_seconds"),
                            F.window("received_at", "60 seconds", "10 seconds").start.alias("window_start"), "programme")
    short_w = samples.select(F.lit(10).alias("window_seconds"),
                             F.window("received_at", "10 seconds").start.alias("window_start"), "programme")
    return (long_w.unionByName(short_w).groupBy("window_seconds", "window_start", "programme")
            .agg(F.count(F.lit(1)).cast("bigint").alias("samples")))


def top_programmes(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k programmes per window (ties by programme text)."""
    w = Window.partitionBy("window_seconds", "window_start").orderBy(F.col("samples").desc(), F.col("programme"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select(F.col("window_seconds").cast("int"), "window_start", F.col("rank").cast("int"),
                    "programme", "samples"))


def trending_programmes(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Top 10 programmes per 60 s sliding and 10 s tumbling window."""
    samples = message_parts(spark, base_dir, "qos_sample", ["programme"], "trending", files_per_batch)
    return top_programmes(programme_counts(samples))


# --------------------------------------------------------------------------- grep across topics

def matching_messages(messages: DataFrame, needle: str) -> DataFrame:
    """Messages of all known topics whose text contains ``needle`` (plain substring), each once."""
    hits = messages.filter(F.col("topic").isin(*LAYOUTS) & F.coalesce(F.col("line").contains(needle), F.lit(False)))
    return unique_messages(hits.select(*COORDINATES, "received_at"))


def message_grep_count(spark: SparkSession, base_dir: str, needle: str = "|503|", files_per_batch: int | None = None) -> DataFrame:
    """Per minute and topic, messages whose text contains the needle; one stream carries all topics."""
    parts = _parts(spark, base_dir, "probe_messages", lambda batch: matching_messages(batch, needle), "grep", files_per_batch)
    return parts.distinct().groupBy(F.window("received_at", "60 seconds").start.alias("window_start"), "topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("matches"))


# --------------------------------------------------------------------------- ticket words

def word_counts(tickets: DataFrame) -> DataFrame:
    """Words of descriptions (split on single spaces) per hour of opening."""
    words = tickets.select(F.window("opened_at", "1 hour").start.alias("hour_start"),
                           F.explode(F.split(F.col("description"), " ")).alias("word")).filter(F.col("word") != "")
    return words.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("n"))


def ticket_word_count_stream(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Word counts per hour of opening, plus totals per word (hour_start null)."""
    hourly = summed(_parts(spark, base_dir, "care_tickets", word_counts, "ticket-words", files_per_batch), ["hour_start", "word"])
    totals = hourly.groupBy("word").agg(F.sum("n").cast("bigint").alias("n")).select(
        F.lit(None).cast("timestamp").alias("hour_start"), "word", "n")
    return hourly.unionByName(totals)


# --------------------------------------------------------------------------- running totals

def probe_totals(plays: DataFrame) -> DataFrame:
    """Bytes, plays and last arrival per probe."""
    return plays.groupBy("probe_id").agg(
        F.sum(integer_or_zero(F.col("bytes"))).cast("bigint").alias("total_bytes"),
        F.count(F.lit(1)).cast("bigint").alias("plays"), F.max("received_at").alias("last_seen"))


def running_bytes_per_probe(spark: SparkSession, base_dir: str, initial: DataFrame | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Running downloaded bytes and plays per device over the play stream.

    ``initial`` (probe_id, bytes, plays) holds totals from before the stream, also of devices that it doesn't show.
    """
    totals = probe_totals(message_parts(spark, base_dir, "qos_play", ["probe_id", "bytes"], "running-bytes", files_per_batch))
    if initial is None:
        return totals
    earlier = initial.select("probe_id", F.col("bytes").cast("bigint").alias("total_bytes"), F.col("plays").cast("bigint"),
                             F.lit(None).cast("timestamp").alias("last_seen"))
    return totals.unionByName(earlier).groupBy("probe_id").agg(
        F.sum("total_bytes").alias("total_bytes"), F.sum("plays").alias("plays"), F.max("last_seen").alias("last_seen"))
