"""How many plays run at once, by province and local day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.times import parse_log_time
from qoscube.sources.logs import read_messages, valid_records

TIME_ZONE = "America/New_York"
FIRST_DAY, LAST_DAY = dt.date(2026, 3, 2), dt.date(2026, 3, 8)


def play_spans(messages: DataFrame) -> DataFrame:
    """Each play of a province from its earliest start up to its latest end (``began``, ``ended``)."""
    began, ended = parse_log_time(F.col("start_time")), parse_log_time(F.col("end_time"))
    return (valid_records(messages, "qos_play").select("province", "play_id", began.alias("began"), ended.alias("ended"))
            .filter(F.col("began").isNotNull() & F.col("ended").isNotNull())
            .groupBy("province", "play_id").agg(F.min("began").alias("began"), F.max("ended").alias("ended"))
            .filter("ended > began"))


def peaks(spans: DataFrame, zone: str = TIME_ZONE, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """The most spans open at one instant per province and local day, and the earliest such instant.

    A day lasts from local midnight to local midnight, so it may have 23 or 25 hours. A span counts on
    each day that it touches. Starts and ends are added up by second first: what is swept in
    order is at most a day's seconds for each province.
    """
    local_day = lambda at: F.to_date(F.from_utc_timestamp(at, zone))
    midnight = lambda day: F.to_utc_timestamp(day.cast("timestamp"), zone)
    until = F.least(local_day(F.col("ended") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(last))
    since = F.greatest(local_day(F.col("began")), F.lit(first))
    daily = (spans.filter(since <= until).withColumn("local_day", F.explode(F.sequence(since, until)))
             .select("province", "local_day", F.greatest("began", midnight(F.col("local_day"))).alias("began"),
                     F.least("ended", midnight(F.date_add("local_day", 1))).alias("ended")))
    cell = ["province", "local_day"]
    turns = F.explode(F.array(F.struct(F.col("began").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("plays")),
                              F.struct(F.col("ended").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("plays"))))
    steps = daily.select(*cell, turns.alias("t")).groupBy(*cell, "t.at").agg(
        F.sum("t.change").alias("change"), F.sum("t.plays").alias("plays"))
    so_far = Window.partitionBy(*cell).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = steps.withColumn("running", F.sum("change").over(so_far))
    return (running.groupBy(*cell).agg(F.sum("plays").alias("plays"), F.max("running").alias("peak_plays"),
                                       F.max_by("at", F.struct("running", -F.unix_micros("at"))).alias("peak_at"))
            .withColumn("peak_hour", F.hour(F.from_utc_timestamp("peak_at", zone))))


def peak_concurrent_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most plays at the same instant in each province and local day, and when that peak began."""
    return peaks(play_spans(read_messages(spark, base_dir)))
