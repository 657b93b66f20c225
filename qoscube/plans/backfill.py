"""A daily play table that stays right while records arrive late.

The table is a folder of ORC files with a partition per event day and a row per play. An arrival day is folded in by reading and
writing only the event days that its records belong to. Each play remembers the days on which it arrived, so folding a day in
again changes nothing and a play sent twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer
from qoscube.functions.times import parse_log_time
from qoscube.session import checkpoint_root, scratch_path
from qoscube.sources.files import write_partitioned
from qoscube.sources.logs import COORDINATES, read_messages, valid_records

PLAYS = "platform string, play_id string, stalled boolean, bytes bigint, arrivals array<date>, event_day date"


def stage_arrivals(messages: DataFrame, path: str) -> DataFrame:
    """Store valid play records at ``path``, a new folder, by day of arrival; return the stored table.

    Records without a readable end time go to a part of their own, the quarantine ``readable=false``.
    """
    day = F.to_date(parse_log_time(F.col("end_time")))
    records = valid_records(messages, "qos_play").select(
        *COORDINATES, "platform", "play_id", "stall_count", "bytes", "end_time", day.alias("event_day"),
        day.isNotNull().alias("readable"), F.to_date("received_at").alias("arrival_day"))
    records.write.partitionBy("readable", "arrival_day").parquet(path)
    return messages.sparkSession.read.schema(records.schema).parquet(path)


def fold_in(records: DataFrame, table: str) -> None:
    """Fold play records of one arrival day or more into the table; only the event days among them are read and written."""
    spark = records.sparkSession
    play = ["event_day", "platform", "play_id"]
    fresh = records.groupBy(*play).agg(
        F.max(F.coalesce(parse_integer(F.col("stall_count")) > 0, F.lit(False))).alias("stalled"),
        F.max(parse_integer(F.col("bytes"))).alias("bytes"), F.collect_set("arrival_day").alias("arrivals"))
    days = [r[0] for r in records.select("event_day").distinct().collect()]
    known = spark.read.schema(PLAYS).orc(table).filter(F.col("event_day").isin(days))
    merged = known.unionByName(fresh).groupBy(*play).agg(
        F.max("stalled").alias("stalled"), F.max("bytes").alias("bytes"),
        F.array_distinct(F.flatten(F.collect_list("arrivals"))).alias("arrivals"))
    checkpoint_root(spark)
    # Fixed before its own partitions are replaced.
    write_partitioned(merged.checkpoint(), table, ["event_day"], mode="overwrite", fmt="orc")


def daily_plays(spark: SparkSession, table: str) -> DataFrame:
    """Plays, stalled plays and bytes per event day and platform, with the number of arrival days that brought any for that day."""
    plays = spark.read.schema(PLAYS).orc(table)
    revisions = plays.select("event_day", F.explode("arrivals").alias("arrival")).distinct().groupBy("event_day").agg(
        F.count(F.lit(1)).cast("int").alias("revisions"))
    return (plays.groupBy("event_day", "platform")
            .agg(F.count(F.lit(1)).alias("plays"), F.count_if("stalled").alias("stalled_plays"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
            .join(revisions, "event_day"))


def late_play_backfill(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Fold the log's arrival days into the daily play table one after the other and return its summary.

    ``table`` may hold days from earlier runs; by default a new one is made.
    """
    table = table or scratch_path(spark, "daily-plays")
    spark.createDataFrame([], PLAYS).write.mode("ignore").partitionBy("event_day").orc(table)
    records = stage_arrivals(read_messages(spark, base_dir), scratch_path(spark, "arrivals")).filter("readable")
    for row in records.select("arrival_day").distinct().orderBy("arrival_day").collect():
        fold_in(records.filter(F.col("arrival_day") == row[0]), table)
    return daily_plays(spark, table)
