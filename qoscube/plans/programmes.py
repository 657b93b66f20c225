"""How catalogue programmes are watched and how well they stream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer
from qoscube.functions.times import parse_log_time
from qoscube.operators.joins import broadcast_if_small
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table

FIRST_DAY, LAST_DAY = dt.date(2026, 3, 2), dt.date(2026, 3, 8)
DAY_S = 86_400


def path_segments(url: Column) -> Column:
    """The distinct texts between two slashes of a url, before any '?'."""
    parts = F.split(F.substring_index(url, "?", 1), "/", -1)
    return F.array_distinct(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 2, F.lit(0))))


def with_programmes(rows: DataFrame, programmes: DataFrame) -> DataFrame:
    """Replace ``url`` by ``programme_id``: a row for each programme whose code is a path segment, or one with null.

    Paths are looked up once each, so the log is not multiplied by its segments.
    """
    rows = rows.withColumn("path", path_segments(F.col("url"))).drop("url")
    codes = broadcast_if_small(programmes.select(F.col("programme_code").alias("segment"), "programme_id"))
    found = (rows.select("path").distinct().select("path", F.explode("path").alias("segment")).join(codes, "segment")
             .select("path", "programme_id").distinct())
    return rows.join(found, "path", "left").drop("path")


def quality_scores(messages: DataFrame, programmes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Plays, stalls, failed starts and stars per programme, and a row without programme for all other messages.

    A device's latest rating of a programme counts; cleared ones never do.
    """
    records = valid_records(messages, "qos_play", once=False).select("play_id", "url", (parse_integer("stall_count") > 0).alias("stalled"))
    stalled = records.filter("stalled").select("play_id", F.lit(True).alias("stalled")).distinct()
    plays = (with_programmes(records.select("play_id", "url").distinct(), programmes).distinct()
             .join(stalled, "play_id", "left").groupBy("programme_id")
             .agg(F.count("*").alias("plays"), F.count("stalled").alias("stalled_plays")))
    failed = valid_records(messages, "qos_failure").groupBy("url").agg(F.count("*").alias("n"))
    failures = with_programmes(failed, programmes).groupBy("programme_id").agg(F.sum("n").alias("failures"))
    latest = (ratings.filter(F.col("stars").between(1, 5)).groupBy("programme_id", "probe_id")
              .agg(F.max(F.struct("rated_at", "rating_id", "stars"))["stars"].alias("stars")))
    stars = latest.groupBy("programme_id").agg(F.count("*").alias("raters"), F.avg("stars").alias("mean_stars"))
    listed = programmes.select("programme_id")
    nothing = listed.sparkSession.createDataFrame([(None,)], "programme_id long")
    scores = listed.union(nothing)
    for part in (plays, failures, stars):
        part = part.withColumnRenamed("programme_id", "of")
        scores = scores.join(part, F.col("programme_id").eqNullSafe(F.col("of")), "left").drop("of")
    scores = scores.fillna(0, ["plays", "stalled_plays", "failures", "raters"])
    share = lambda part, whole: F.when(whole > 0, F.col(part) / whole)
    return scores.select("programme_id", "plays", "stalled_plays", share("stalled_plays", F.col("plays")).alias("stall_share"), "failures",
                         share("failures", F.col("plays") + F.col("failures")).alias("failure_share"), "raters", "mean_stars")


def programme_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard of every catalogue programme, to find those that stream badly."""
    return quality_scores(read_messages(spark, base_dir), *(read_table(spark, base_dir, t) for t in ("programmes", "programme_ratings")))


def audiences(messages: DataFrame, programmes: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Devices, seconds watched and share of all viewing per programme and UTC day.

    Overlapping plays of a programme on one device count once. Spans with the same start are reduced to the longest,
    so what is swept in order is at most a day's seconds for each device and programme.
    """
    since, until = (int(dt.datetime.combine(d, dt.time(), dt.timezone.utc).timestamp()) for d in (first, last + dt.timedelta(days=1)))
    began, ended = (parse_log_time(F.col(c)).cast("long") for c in ("start_time", "end_time"))
    spans = (valid_records(messages, "qos_play", once=False)
             .select("url", "probe_id", F.greatest(F.lit(since), began).alias("began"), F.least(F.lit(until), ended).alias("ended"),
                     (began < ended).alias("forward")).filter("forward AND began < ended").drop("forward"))
    day = F.explode(F.sequence(F.floor(F.col("began") / DAY_S), F.floor((F.col("ended") - 1) / DAY_S)))
    viewer = ["programme_id", "probe_id", "day"]
    daily = (with_programmes(spans, programmes).filter(F.col("programme_id").isNotNull()).withColumn("day", day)
             .groupBy(*viewer, F.greatest("began", F.col("day") * DAY_S).alias("began"))
             .agg(F.max(F.least("ended", (F.col("day") + 1) * DAY_S)).alias("ended")))
    before = Window.partitionBy(*viewer).orderBy("began").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("ended") - F.greatest("began", F.max("ended").over(before)))
    watched = (daily.withColumn("fresh", fresh).groupBy(*viewer).agg(F.sum("fresh").alias("s"))
               .groupBy("programme_id", "day").agg(F.count("*").alias("devices"), F.sum("s").alias("watched_s")))
    # One row per programme and day by now.
    return watched.select("programme_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "devices", "watched_s",
                          (F.col("watched_s") / F.sum("watched_s").over(Window.partitionBy("day"))).alias("share"))


def programme_audience_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices reached, time watched and share of viewing of each programme and day."""
    return audiences(read_messages(spark, base_dir), read_table(spark, base_dir, "programmes"))
