"""Jobs that move data through files, tables, databases and custom sources."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.times import parse_log_time
from qoscube.operators.ranking import global_row_number
from qoscube.plans.kpi import DEVICE_DIMS, play_failures
from qoscube.plans.plays import plays
from qoscube.session import scratch_path
from qoscube.sources import broker, files
from qoscube.sources.logs import read_messages, valid_records, validated_messages
from qoscube.sources.tables import read_table, table_path

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def daily_latency_csv_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export play records to CSV with a header, read them back, average latency per day."""
    out = scratch_path(spark, "play-csv")
    rows = valid_records(read_messages(spark, base_dir), "qos_play").select(
        "play_id", F.col("start_time").alias("start"), F.col("latency_us").cast("bigint").alias("latency_us"))
    files.write_csv(rows, out)
    back = files.read_csv(spark, out, "play_id string, start string, latency_us bigint")
    day = F.to_date(parse_log_time(F.col("start")))
    return (back.select(day.alias("day"), "latency_us").filter(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("plays"),
                                F.avg(F.col("latency_us").cast("double")).alias("avg_latency_us")))


def archive_rows(messages: DataFrame) -> DataFrame:
    """Valid messages, each once, with their line and UTC arrival day."""
    return (validated_messages(messages).filter(F.col("valid"))
            .select("topic", "kafka_partition", "msg_offset", "received_at", "msg_key", "line",
                    F.to_date("received_at").alias("day")))


def message_archive_partitioned(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    """Archive valid messages by topic and day; report messages per archived (topic, day)."""
    path = scratch_path(spark, "archive")
    files.write_partitioned(archive_rows(read_messages(spark, base_dir)), path, ["topic", "day"],
                            mode="error", fmt=fmt)
    return (files.read_partitioned(spark, path, fmt).groupBy("topic", "day")
            .agg(F.count(F.lit(1)).alias("messages")))


def read_archive_day(spark: SparkSession, path: str, day: dt.date, fmt: str = "parquet") -> DataFrame:
    """One day of the archive; the filter on the partition column prunes other days' folders."""
    return files.read_partitioned(spark, path, fmt).filter(F.col("day") == F.lit(day))


def device_schema_merge(spark: SparkSession, base_dir: str,
                        cutover: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Devices written with an older and a newer schema, read back as one merged table."""
    path = scratch_path(spark, "devices-merge")
    d = read_table(spark, base_dir, "probe_devices")
    old = d.filter(F.col("registered_at") < F.lit(cutover)).drop("mac2", "agent_version")
    new = d.filter(~(F.col("registered_at") < F.lit(cutover)) | F.col("registered_at").isNull())
    old.write.mode("error").parquet(path + "/older")
    new.write.mode("error").parquet(path + "/newer")
    merged = spark.read.option("mergeSchema", True).parquet(path + "/older", path + "/newer")
    return merged.select("probe_id", "mac2", "agent_version", "registered_at")


def jdbc_device_load(spark: SparkSession, base_dir: str, url: str | None = None, driver: str | None = None,
                     slices: int = 8, lower: int = 100, upper: int = 200) -> DataFrame:
    """Load the registry into a database through JDBC and read it back in slices of n.

    Without a URL an in-memory database of this JVM is used, which only
    works where tasks share the driver's process (local runs).
    """
    if url is None:
        url, driver = files.embedded_database_url(), files.EMBEDDED_DRIVER
    d = read_table(spark, base_dir, "probe_devices").select("probe_id", *["device_provider", "platform",
                                                                          "province", "fw_version"])
    numbered = global_row_number(d, [F.col("probe_id").asc()], "n")
    table = f"DEVICES_{uuid.uuid4().hex[:8].upper()}"
    files.write_jdbc(numbered, url, table, driver=driver, batch_size=100)
    back = files.read_jdbc_sliced(spark, url, table, "n", lower, upper, slices, driver=driver)
    cols = {c.lower(): c for c in back.columns}
    return back.select(*[F.col(cols[c]).alias(c) for c in
                         ["probe_id", "device_provider", "platform", "province", "fw_version"]],
                       F.col(cols["n"]).cast("bigint").alias("n"))


def play_points(messages: DataFrame) -> DataFrame:
    """Labelled points of plays: stalled or not, from latency and play length."""
    p = plays(messages).filter(F.col("stall_count").isNotNull() & F.col("seconds").isNotNull())
    return p.select("kafka_partition", "msg_offset",
                    F.when(F.col("stall_count") > 0, 1.0).otherwise(0.0).alias("label"),
                    F.array(F.col("latency") / 1e6, F.col("seconds") / 3600.0).alias("features"))


def labelled_points_io(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write play points as 'label,f1 f2' text and LIBSVM, read both back and check they agree.

    The files hold nothing but the points, so messages find theirs by value.
    A point that either file lacks, or holds another number of times, gives nulls.
    """
    pts = play_points(read_messages(spark, base_dir))
    text_path, svm_path = scratch_path(spark, "points-text"), scratch_path(spark, "points-libsvm")
    files.write_labelled_text(pts, text_path)
    files.write_libsvm(pts, svm_path)

    def counted(df: DataFrame) -> DataFrame:
        return df.groupBy("label", "features").agg(F.count(F.lit(1)).alias("n"))

    both = counted(files.read_labelled_text(spark, text_path)).join(
        counted(files.read_libsvm(spark, svm_path, 2)), ["label", "features", "n"])
    read = both.select(F.col("label").alias("label_read"), F.col("features").alias("features_read"))
    return pts.join(read, (F.col("label") == F.col("label_read")) & (F.col("features") == F.col("features_read")), "left") \
        .select("kafka_partition", "msg_offset", F.col("label_read").alias("label"), F.col("features_read").alias("features"))


def failure_cube_table(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2026, 3, 4)) -> DataFrame:
    """Failure cube in a day-partitioned catalogue table, one day rewritten, leaf cells via a view."""
    m = read_messages(spark, base_dir)
    path = scratch_path(spark, "failure-cube")
    table = f"failure_cube_{uuid.uuid4().hex[:8]}"
    cube = play_failures(m).withColumn("day", F.to_date("window_start"))
    cols = ["window_start", *DEVICE_DIMS, "gid", "failures", "day"]
    spark.sql(f"CREATE TABLE {table} (window_start TIMESTAMP, province STRING, platform STRING, "
              f"device_provider STRING, fw_version STRING, gid INT, failures BIGINT, day DATE) "
              f"USING parquet PARTITIONED BY (day) LOCATION '{path}'")
    cube.select(*cols).write.insertInto(table)
    # Recompute one day and overwrite only its partition.
    redo = cube.filter(F.col("day") == F.lit(day)).select(*cols)
    mode = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        redo.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, mode)
    spark.sql(f"ALTER TABLE {table} ADD COLUMNS (note STRING)")
    spark.sql(f"REFRESH TABLE {table}")
    view = f"{table}_leaf"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {view} AS SELECT window_start, province, platform, "
              f"device_provider, fw_version, failures, note, day FROM {table} WHERE gid = 0")
    spark.catalog.cacheTable(view)
    return spark.table(view)


def broker_source_pushdown(spark: SparkSession, base_dir: str, topic: str = "qos_failure",
                           start: dt.datetime = dt.datetime(2026, 3, 4),
                           end: dt.datetime = dt.datetime(2026, 3, 5)) -> DataFrame:
    """Read the log through the partitioned broker source with pushed-down filters."""
    broker.register(spark)
    path = table_path(base_dir, "probe_messages")
    # The partition list is small metadata; a broker would report it.
    parts = sorted(r[0] for r in read_table(spark, base_dir, "probe_messages")
                   .select("kafka_partition").distinct().collect())
    df = (spark.read.format("broker_log").option("path", path)
          .option("partitions", ",".join(str(p) for p in parts)).load())
    return df.filter((F.col("topic") == topic) & (F.col("received_at") >= F.lit(start))
                     & (F.col("received_at") < F.lit(end)))


# Reads tab-separated rows and prints the first three fields and the length of the fourth.
LINE_LENGTH_COMMAND = "awk 'BEGIN { FS = OFS = sprintf(\"%c\", 9) } { print $1, $2, $3, length($4) }'"


def external_script_transform(spark: SparkSession, base_dir: str,
                              command: str = LINE_LENGTH_COMMAND) -> DataFrame:
    """Pipe message coordinates and lines through an external command, read typed rows back.

    The default command reports each line's length in characters as counted
    by ``awk``; any command reading tab-separated rows on stdin works.
    """
    view = f"messages_{uuid.uuid4().hex[:8]}"
    read_messages(spark, base_dir).filter(F.col("line").isNotNull()).select(
        "topic", "kafka_partition", "msg_offset",
        F.regexp_replace("line", "[\\t\\n\\r]", " ").alias("line")).createOrReplaceTempView(view)
    escaped = command.replace("\\", "\\\\").replace("'", "\\'")
    tabs = "ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t'"
    return spark.sql(f"SELECT TRANSFORM(topic, kafka_partition, msg_offset, line) {tabs} USING '{escaped}' "
                     f"AS (topic STRING, kafka_partition INT, msg_offset BIGINT, line_length INT) {tabs} "
                     f"FROM {view}")
