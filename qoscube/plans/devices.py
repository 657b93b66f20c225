"""What happened to single devices and accounts: their worst hour, and everything held about a subscriber."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.times import parse_log_time
from qoscube.session import scratch_path
from qoscube.sources.files import read_json, write_json
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table

HOUR_S = 3600
TICKET_S = 24 * HOUR_S


def trouble_seconds(messages: DataFrame) -> DataFrame:
    """Stalls, failed plays and the last failure's status per device and second.

    A device's rows are at most the seconds of the log, however often it reports.
    """
    stall = valid_records(messages, "qos_stall").select(
        "probe_id", parse_log_time(F.col("stall_start")).cast("long").alias("second"), F.lit(None).cast("string").alias("status"))
    failure = valid_records(messages, "qos_failure").select(
        "probe_id", parse_log_time(F.col("start_time")).cast("long").alias("second"), F.col("status_code").alias("status"))
    return (stall.unionByName(failure).filter(F.col("second").isNotNull()).groupBy("probe_id", "second")
            .agg(F.count_if(F.col("status").isNull()).alias("stalls"), F.count("status").alias("failures"),
                 F.max("status").alias("status")))


def worst_hours(seconds: DataFrame, tickets: DataFrame) -> DataFrame:
    """For each device the hour with most stalls and failed plays (the earliest of equals) and its first ticket within a day after.

    An hour ends at one of the device's events and reaches back to just under an hour before it.
    """
    hour = Window.partitionBy("probe_id").orderBy("second").rangeBetween(1 - HOUR_S, 0)
    failed = F.when(F.col("failures") > 0, F.struct("second", "status"))
    hours = seconds.select("probe_id", F.col("second").alias("end"), F.min("second").over(hour).alias("first"),
                           F.sum("stalls").over(hour).alias("stalls"), F.sum("failures").over(hour).alias("failures"),
                           F.max(failed).over(hour)["status"].alias("last_status"))
    worst = hours.groupBy("probe_id").agg(F.max_by(
        F.struct("end", "first", "stalls", "failures", "last_status"),
        F.struct(F.col("stalls") + F.col("failures"), -F.col("end"))).alias("w")).select("probe_id", "w.*")
    opened = tickets.filter(F.col("probe_id").isNotNull()).select(
        F.col("probe_id").alias("owner"), F.unix_micros("opened_at").alias("opened"), "ticket_id")
    after = F.col("opened") - F.col("end") * 1_000_000
    return (worst.join(opened, (F.col("probe_id") == F.col("owner")) & after.between(0, TICKET_S * 1_000_000), "left")
            .groupBy("probe_id", "end", "first", "stalls", "failures", "last_status")
            .agg(F.min_by("ticket_id", F.struct("opened", "ticket_id")).alias("ticket_id"))
            .select("probe_id", F.timestamp_seconds("end").alias("hour_end"), F.timestamp_seconds("first").alias("first_at"),
                    "stalls", "failures", "last_status", "ticket_id"))


def device_worst_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's hour with most stalls and failed plays, and the care ticket that followed."""
    return worst_hours(trouble_seconds(read_messages(spark, base_dir)), read_table(spark, base_dir, "care_tickets"))


DEVICE_FIELDS = ["probe_id", "device_provider", "platform", "fw_version", "registered_at"]
TICKET_FIELDS = ["ticket_id", "probe_id", "opened_at", "closed_at", "category", "description"]
RATING_FIELDS = ["rating_id", "probe_id", "programme_id", "stars", "rated_at"]


def dossiers(devices: DataFrame, tickets: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per subscriber account with its devices, care tickets and ratings, each list in order of its ids.

    Rows without an account are left out; an account without tickets or ratings has empty lists.
    """
    owned = devices.filter(F.col("user_id").isNotNull())
    owner = owned.select("user_id", F.col("probe_id").alias("owned_id"))
    kinds = {"devices": (owned, DEVICE_FIELDS), "tickets": (tickets, TICKET_FIELDS), "ratings": (ratings, RATING_FIELDS)}
    rows = None
    for kind, (table, fields) in kinds.items():
        if kind != "devices":
            table = table.join(owner, F.col("probe_id") == F.col("owned_id"))
        part = table.select("user_id", F.struct(*fields).alias(kind))
        rows = part if rows is None else rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy("user_id").agg(*[F.sort_array(F.collect_list(kind)).alias(kind) for kind in kinds])


def subscriber_dossier_export(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Write each account's dossier as one JSON document a line to ``path``, a new folder, and read the files back."""
    path = path or scratch_path(spark, "dossiers")
    told = dossiers(*(read_table(spark, base_dir, name) for name in ("probe_devices", "care_tickets", "programme_ratings")))
    write_json(told, path)
    return read_json(spark, path, told.schema)
