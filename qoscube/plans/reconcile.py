"""Where the logs, the device registry and each other disagree: the ratios of the quality figures mix them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer
from qoscube.sources.logs import COORDINATES, LAYOUTS, read_messages, valid_records, with_validation
from qoscube.sources.tables import read_table

REPORTED = ["device_provider", "platform", "province", "fw_version"]
ARRIVAL = ["received_at", "kafka_partition", "msg_offset"]
PLAY_TOPICS = {"qos_heartbeat": "heartbeats", "qos_sample": "samples", "qos_stall": "stalls", "qos_play": "records"}


def _bare(text: Column) -> Column:
    """The text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def last_reported(messages: DataFrame) -> DataFrame:
    """What each probe last said about itself: every value from its latest heartbeat that has one."""
    beats = valid_records(messages, "qos_heartbeat", once=False)
    latest = lambda name: F.max(F.when(F.col(name).rlike(r"(?U)\S"), F.struct(*ARRIVAL, name)))[name].alias(name)
    return beats.groupBy("probe_id").agg(*map(latest, REPORTED), F.max("received_at").alias("last_seen"))


def device_drift(reported: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices by whether their last reported values match the registry, with the names of the columns that differ.

    White space around values and case don't count. What a device never reported is not compared; a value missing
    in the registry differs from any reported one.
    """
    known = devices.select("probe_id", F.lit(True).alias("known"), *[F.col(c).alias(f"known_{c}") for c in REPORTED])
    differs = lambda c: F.col(c).isNotNull() & ~F.coalesce(_bare(F.col(f"known_{c}")) == _bare(F.col(c)), F.lit(False))
    both = F.col("known") & F.col("last_seen").isNotNull()
    drift = F.array_compact(F.array(*[F.when(both & differs(c), F.lit(c)) for c in sorted(REPORTED)]))
    status = (F.when(F.col("known").isNull(), "unregistered").when(F.col("last_seen").isNull(), "silent")
              .when(F.size("drift") > 0, "drifted").otherwise("matching"))
    return (reported.join(known, "probe_id", "full").withColumn("drift", drift)
            .select("probe_id", status.alias("status"), "drift", *REPORTED, "last_seen"))


def device_registry_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices that drifted from the registry, are missing in it or never report."""
    return device_drift(last_reported(read_messages(spark, base_dir)), read_table(spark, base_dir, "probe_devices"))


def play_accounts(messages: DataFrame) -> DataFrame:
    """What heartbeats, samples, stalls and final records say about each play, and whether they agree.

    A line counts once per topic, however often it was delivered or sent again. Of several final records the last
    to arrive counts; what one side doesn't state is not compared.
    """
    field = lambda topic, name: F.get("fields", F.lit(LAYOUTS[topic].names[name]))
    beat, record, sample = (F.col("topic") == t for t in ("qos_heartbeat", "qos_play", "qos_sample"))
    lines = (with_validation(messages.filter(F.col("topic").isin(*PLAY_TOPICS)), list(PLAY_TOPICS)).filter("valid")
             .select(*COORDINATES, "received_at", "line",
                     F.when(beat, field("qos_heartbeat", "play_id")).otherwise(field("qos_play", "play_id")).alias("play_id"),
                     F.when(record, parse_integer(field("qos_play", "stall_count"))).alias("stall_count"),
                     F.when(record | sample, parse_integer(field("qos_play", "bytes"))).alias("bytes"))
             .filter(F.col("play_id").rlike(r"(?U)\S")))
    once = lines.groupBy("play_id", "topic", "line", "stall_count", "bytes").agg(F.max(F.struct(*ARRIVAL)).alias("arrival"))
    last = F.max(F.when(record, F.struct("arrival", "stall_count", "bytes")))
    plays = once.groupBy("play_id").agg(
        *[F.count_if(F.col("topic") == topic).alias(name) for topic, name in PLAY_TOPICS.items()],
        last.alias("last"), F.max(F.when(sample, F.col("bytes"))).alias("sampled_bytes"))
    differs = (F.coalesce(F.col("last.stall_count") != F.col("stalls"), F.lit(False))
               | F.coalesce(F.col("last.bytes") != F.col("sampled_bytes"), F.lit(False)))
    return plays.select("play_id", *PLAY_TOPICS.values(), F.col("last.stall_count").alias("recorded_stalls"), "sampled_bytes",
                        F.col("last.bytes").alias("recorded_bytes"),
                        F.when(F.col("records") == 0, "no_record").when(differs, "differs").otherwise("agrees").alias("status"))


def play_log_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plays whose final record disagrees with what was logged while they ran, or is missing."""
    return play_accounts(read_messages(spark, base_dir))
