"""Service-quality KPI jobs.

Each KPI is computed per tumbling window of arrival time (``received_at``),
aligned to the epoch, over a cube of dimensions (see
:mod:`qoscube.operators.cube`).  The pipeline for every KPI is the same:
select the topic, validate (each message once), reduce to the finest grain
(window x leaf cell), then one grouping-sets aggregate for all cells.  Ratio
KPIs join two cubes with the bounded look-back rule of
:mod:`qoscube.operators.lookback`.

Default window lengths (seconds):
guide 120, image 60, first frame 900, play/user counts 60, stalls 60,
failures and success rate 60.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.numbers import WIDE, parse_integer, ratio_half_even, round_half_up_mean
from qoscube.functions.times import minute_stamp, window_start
from qoscube.operators.cube import ALL, distinct_cube, kpi_cube
from qoscube.operators.joins import broadcast_if_small
from qoscube.operators.lookback import lookback_join, zero_grand_total_rows
from qoscube.plans.messages import store_checked
from qoscube.session import scratch_path
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table

DEVICE_DIMS = ["province", "platform", "device_provider", "fw_version"]
PLACE_DIMS = ["province", "platform"]
ALL_DEVICE_GID = 15
TIMELY_LIMIT_US = 3_000_000

DEFAULT_PERIODS = {
    "guide": 120, "image": 60, "first_frame": 900, "plays": 60, "users": 60,
    "stalls": 60, "failures": 60, "success": 60,
}


def _ws(seconds: int):
    return window_start(F.col("received_at"), seconds).alias("window_start")


# --------------------------------------------------------------------------- cubes

def guide_response(messages: DataFrame, seconds: int = 120, once: bool = True) -> DataFrame:
    """Average guide page response time (rounded half up) by page type x cube(province, platform)."""
    epg = valid_records(messages, "qos_epg", once=once)
    leaf = (epg.select(_ws(seconds), "page_type", "province", "platform",
                       parse_integer(F.col("duration_us")).cast(WIDE).alias("duration"))
            .groupBy("window_start", "page_type", "province", "platform")
            .agg(F.sum("duration").alias("s"), F.count(F.lit(1)).alias("c")))
    cube = kpi_cube(leaf, ["window_start", "page_type"], PLACE_DIMS,
                    [F.sum("s").alias("s"), F.sum("c").alias("c")])
    return cube.select("window_start", "page_type", "province", "platform", "gid",
                       round_half_up_mean("s", "c").alias("avg_duration_us"))


def image_timely(messages: DataFrame, seconds: int = 60, once: bool = True) -> DataFrame:
    """Share of poster loads within 3 s by cube(province, platform).

    Leaf cells divide by their own loads; rolled-up cells divide by all loads
    of the window, which makes them shares of the window rather than rates.
    """
    img = valid_records(messages, "qos_image", once=once)
    leaf = (img.select(_ws(seconds), "province", "platform",
                       parse_integer(F.col("duration_us")).alias("duration"))
            .groupBy("window_start", "province", "platform")
            .agg(F.count_if(F.col("duration") <= TIMELY_LIMIT_US).alias("timely"),
                 F.count(F.lit(1)).alias("loads")))
    cube = kpi_cube(leaf, ["window_start"], PLACE_DIMS,
                    [F.sum("timely").alias("timely"), F.sum("loads").alias("loads")])
    total = F.max(F.when(F.col("gid") == 3, F.col("loads"))).over(Window.partitionBy("window_start"))
    rate = (F.when(F.col("gid") == 0, ratio_half_even("timely", "loads"))
            .otherwise(ratio_half_even(F.col("timely"), F.col("window_loads"))))
    return (cube.withColumn("window_loads", total)
            .select("window_start", "province", "platform", "gid", rate.alias("timely_rate")))


def first_frame(messages: DataFrame, seconds: int = 900, once: bool = True) -> DataFrame:
    """Average first-frame latency of finished plays over the 16-cell device cube."""
    plays = valid_records(messages, "qos_play", once=once)
    leaf = (plays.select(_ws(seconds), *DEVICE_DIMS,
                         parse_integer(F.col("latency_us")).cast(WIDE).alias("latency"))
            .groupBy("window_start", *DEVICE_DIMS)
            .agg(F.sum("latency").alias("s"), F.count(F.lit(1)).alias("c")))
    cube = kpi_cube(leaf, ["window_start"], DEVICE_DIMS, [F.sum("s").alias("s"), F.sum("c").alias("c")])
    return cube.select("window_start", *DEVICE_DIMS, "gid",
                       ratio_half_even("s", "c").alias("avg_latency_us"))


def enrich_heartbeats(messages: DataFrame, devices: DataFrame, once: bool = True) -> DataFrame:
    """Valid heartbeats of registered probes with the registry's device dimensions.

    Matching is exact on ``probe_id``; unregistered probes are dropped.  The
    registry is broadcast only when its size check passes; otherwise the join
    shuffles and adaptive execution splits the hot test box's key.
    """
    hb = valid_records(messages, "qos_heartbeat", once=once).select(
        "kafka_partition", "msg_offset", "received_at", "probe_id", "play_id")
    dims = broadcast_if_small(devices.select("probe_id", *DEVICE_DIMS))
    return hb.join(dims, "probe_id", "inner").select(
        "kafka_partition", "msg_offset", "received_at", "probe_id", "play_id", *DEVICE_DIMS)


def _distinct_cube(rows: DataFrame, id_col: str, out_col: str, seconds: int) -> DataFrame:
    return distinct_cube(rows.select(_ws(seconds), *DEVICE_DIMS, id_col), ["window_start"], DEVICE_DIMS, id_col, out_col)


def play_counts(messages: DataFrame, devices: DataFrame, seconds: int = 60) -> DataFrame:
    """ALL_PLAY: distinct play ids in enriched heartbeats per window and device cell."""
    return _distinct_cube(enrich_heartbeats(messages, devices, once=False), "play_id", "plays", seconds)


def active_users(messages: DataFrame, devices: DataFrame, seconds: int = 60) -> DataFrame:
    """ALL_USER: distinct probe ids in enriched heartbeats per window and device cell."""
    return _distinct_cube(enrich_heartbeats(messages, devices, once=False), "probe_id", "users", seconds)


def stalled_plays(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Distinct stalled play ids per window over the stall log's own device cube."""
    stalls = valid_records(messages, "qos_stall", once=False)
    return _distinct_cube(stalls, "play_id", "stalled_plays", seconds)


def stalled_users(messages: DataFrame, seconds: int = 60) -> DataFrame:
    """Distinct probes with a stall per window over the stall log's device cube."""
    stalls = valid_records(messages, "qos_stall", once=False)
    return _distinct_cube(stalls, "probe_id", "stalled_users", seconds)


def play_failures(messages: DataFrame, seconds: int = 60, once: bool = True) -> DataFrame:
    """Failed play attempts (messages, not distinct) per window and device cell."""
    fails = valid_records(messages, "qos_failure", once=once)
    leaf = (fails.select(_ws(seconds), *DEVICE_DIMS)
            .groupBy("window_start", *DEVICE_DIMS).agg(F.count(F.lit(1)).alias("c")))
    cube = kpi_cube(leaf, ["window_start"], DEVICE_DIMS, [F.sum("c").alias("failures")])
    return cube.select("window_start", *DEVICE_DIMS, "gid", F.col("failures").cast("bigint"))


# --------------------------------------------------------------------------- ratios

def _rate(num: DataFrame, num_col: str, den: DataFrame, den_col: str, seconds: int,
          out_col: str) -> DataFrame:
    # Each cube is read more than once below; callers pass cached cubes.
    n = num.select("window_start", *DEVICE_DIMS, "gid", F.col(num_col).alias("n"))
    d = den.select("window_start", *DEVICE_DIMS, "gid", F.col(den_col).alias("d"))
    d = d.unionByName(zero_grand_total_rows(n, d, DEVICE_DIMS, ALL_DEVICE_GID))
    joined = lookback_join(n, d, DEVICE_DIMS + ["gid"], seconds)
    return joined.select("window_start", *DEVICE_DIMS, "gid", ratio_half_even("n", "d").alias(out_col))


def stall_play_rate(stalled: DataFrame, plays: DataFrame, seconds: int = 60) -> DataFrame:
    """LAG_PLAY_RATE: stalled plays over plays of the same or a recent window."""
    return _rate(stalled, "stalled_plays", plays, "plays", seconds, "stall_play_rate")


def stall_user_rate(stalled: DataFrame, users: DataFrame, seconds: int = 60) -> DataFrame:
    """LAG_USER_RATE: stalled devices over active devices of the same or a recent window."""
    return _rate(stalled, "stalled_users", users, "users", seconds, "stall_user_rate")


def play_success_rate(failures: DataFrame, plays: DataFrame, seconds: int = 60) -> DataFrame:
    """PLAY_SUCC: (plays - failures) / plays for every failure cell and each window's all-ALL cell.

    Cells without failures (other than all-ALL) give no row; the value can be
    negative because failures count messages and plays count distinct ids.
    """
    f = failures.select("window_start", *DEVICE_DIMS, "gid", F.col("failures").alias("n"))
    d = plays.select("window_start", *DEVICE_DIMS, "gid", F.col("plays").alias("d"))
    # A cube has the all-ALL cell in every window it has rows for, so the windows
    # lacking a failure grand total are the play windows without failures.
    fail_windows = f.filter(F.col("gid") == ALL_DEVICE_GID).select("window_start")
    grand = (d.filter(F.col("gid") == ALL_DEVICE_GID).join(fail_windows, "window_start", "left_anti")
             .select("window_start", *DEVICE_DIMS, "gid", F.lit(0).cast("bigint").alias("n")))
    f_all = f.unionByName(grand)
    d = d.unionByName(zero_grand_total_rows(f_all, d, DEVICE_DIMS, ALL_DEVICE_GID))
    joined = lookback_join(f_all, d, DEVICE_DIMS + ["gid"], seconds)
    return joined.select("window_start", *DEVICE_DIMS, "gid",
                         ratio_half_even(F.col("d") - F.col("n"), F.col("d")).alias("success_rate"))


# --------------------------------------------------------------------------- publishing

def decimal_text(c) -> F.Column:
    """A KPI value as plain decimal text (no exponent)."""
    return c.cast("decimal(38,4)").cast("string")


def key_values(sources: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keyed time-series values ``METRIC#province#platform#provider#fw#yyyyMMddHHmm``.

    One row per key.  When a real dimension value ``'ALL'`` makes two rows
    share a key, the row with the larger ``gid`` (more rolled up) wins, so
    rewriting a window yields the same rows.
    """
    parts = []
    for metric, (df, value_col) in sources.items():
        key = F.concat_ws("#", F.lit(metric),
                          *[F.coalesce(F.col(d), F.lit("null")) for d in DEVICE_DIMS],
                          minute_stamp(F.col("window_start")))
        parts.append(df.select(key.alias("kv_key"), F.col("gid"),
                               decimal_text(F.col(value_col)).alias("kv_value")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("kv_key").agg(F.max_by("kv_value", "gid").alias("kv_value"))


#: Writing sorts each task's values by folder. They are counted, since their shuffled size, well compressed, doesn't tell how many fit in memory.
VALUES_PER_TASK = 200_000


def upsert_key_values(values: DataFrame, path: str) -> None:
    """Write keyed values into the table at ``path``, which has a folder per metric and UTC day.

    Each value replaces its key's earlier one, and all other keys stay. Only the metrics and days in ``values`` are
    read and written again.
    """
    part = ["metric", "day"]
    fresh = stored(values.withColumn("metric", F.substring_index("kv_key", "#", 1))
                   .withColumn("day", F.substring(F.substring_index("kv_key", "#", -1), 1, 8)))
    try:
        old = values.sparkSession.read.schema(fresh.schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        touched = old.join(F.broadcast(fresh.select(*part).distinct()), part, "left_semi")
        fresh = stored(fresh.unionByName(touched.join(fresh.hint("merge"), "kv_key", "left_anti")))
    tasks = max(1, math.ceil(fresh.count() / VALUES_PER_TASK))
    (fresh.repartitionByRange(tasks, *part, "kv_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*part).parquet(path))


def append_reports(rows: DataFrame, path: str) -> None:
    """Append report rows, each with an id of its own, to the report tables: the folders ``report=<name>`` below ``path``."""
    rows.withColumn("row_id", F.expr("uuid()")).write.mode("append").partitionBy("report").parquet(path)


REPORT_COLUMNS = ["report", "province", "platform", "device_provider", "fw_version", "page_type",
                  "gid", "value", "index_time"]


def report_rows(report: str, df: DataFrame, value_col: str) -> DataFrame:
    """Rows of one report table, in the common report layout."""
    cols = []
    for c in ["province", "platform", "device_provider", "fw_version", "page_type"]:
        cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
    return df.select(F.lit(report).alias("report"), *cols, F.col("gid"),
                     F.col(value_col).cast("double").alias("value"),
                     minute_stamp(F.col("window_start")).alias("index_time"))


# --------------------------------------------------------------------------- suite

SUITE_COLUMNS = ["metric", "window_start", "window_seconds", "province", "platform",
                 "device_provider", "fw_version", "page_type", "gid", "value"]


def stored(cube: DataFrame) -> DataFrame:
    """A cube written to the shared folder and read back, so that all its uses share one computation."""
    path = scratch_path(cube.sparkSession, "cube")
    cube.write.parquet(path)
    return cube.sparkSession.read.parquet(path)


def kpi_suite(messages: DataFrame, devices: DataFrame, periods: dict | None = None,
              once: bool = True) -> DataFrame:
    """Every KPI from one configuration of window lengths, as one long table."""
    p = dict(DEFAULT_PERIODS)
    p.update(periods or {})
    # Count cubes feed both their own rows and the ratio KPIs.  They are window x cell
    # aggregates, small next to the log, so each is computed once and stored.
    plays = stored(play_counts(messages, devices, p["plays"]))
    users = stored(active_users(messages, devices, p["users"]))
    lag_play = stored(stalled_plays(messages, p["stalls"]))
    lag_user = stored(stalled_users(messages, p["stalls"]))
    fails = stored(play_failures(messages, p["failures"], once=once))
    # The success rate looks back in the failure job's period; plays are re-cut to it when they differ.
    plays_for_success = plays if p["plays"] == p["success"] else play_counts(messages, devices, p["success"])
    fails_for_success = fails if p["failures"] == p["success"] else play_failures(messages, p["success"], once)
    plays_for_stalls = plays if p["plays"] == p["stalls"] else play_counts(messages, devices, p["stalls"])
    users_for_stalls = users if p["users"] == p["stalls"] else active_users(messages, devices, p["stalls"])
    metrics = [
        ("EPG_RESPONSE", guide_response(messages, p["guide"], once), "avg_duration_us", p["guide"]),
        ("IMAGE_TIMELY", image_timely(messages, p["image"], once), "timely_rate", p["image"]),
        ("FIRST_FRAME", first_frame(messages, p["first_frame"], once), "avg_latency_us", p["first_frame"]),
        ("ALL_PLAY", plays, "plays", p["plays"]),
        ("ALL_USER", users, "users", p["users"]),
        ("LAG_PLAY", lag_play, "stalled_plays", p["stalls"]),
        ("LAG_USER", lag_user, "stalled_users", p["stalls"]),
        ("PLAY_FAIL", fails, "failures", p["failures"]),
        ("LAG_PLAY_RATE", stall_play_rate(lag_play, plays_for_stalls, p["stalls"]), "stall_play_rate", p["stalls"]),
        ("LAG_USER_RATE", stall_user_rate(lag_user, users_for_stalls, p["stalls"]), "stall_user_rate", p["stalls"]),
        ("PLAY_SUCC", play_success_rate(fails_for_success, plays_for_success, p["success"]),
         "success_rate", p["success"]),
    ]
    out = None
    for metric, df, value_col, seconds in metrics:
        cols = []
        for c in ["province", "platform", "device_provider", "fw_version", "page_type"]:
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
        part = df.select(F.lit(metric).alias("metric"), "window_start",
                         F.lit(int(seconds)).alias("window_seconds"), *cols[:4], cols[4],
                         F.col("gid"), F.col(value_col).cast("double").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out.select(*SUITE_COLUMNS)


# --------------------------------------------------------------------------- jobs on tables

def _devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "probe_devices")


# Guide response means per 120 s, page type and place cell as plain SQL over ``probe_messages``;
# floor(mean + 1/2) computed exactly as floor((2 * sum + n) / (2 * n)).
GUIDE_RESPONSE_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_epg'),
s AS (SELECT received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 120000000) AS BIGINT) * 120000000) AS window_start,
           trim(x[7]) AS page_type, trim(x[4]) AS province, trim(x[3]) AS platform,
           CAST(trim(x[9]) AS BIGINT) AS duration
    FROM s
    WHERE x[1] = '6' AND len(x) >= 12 AND x[3] <> '' AND x[4] <> '' AND x[7] <> '' AND x[9] <> ''
      AND regexp_full_match(trim(x[9]), '-?[0-9]+') AND TRY_CAST(trim(x[9]) AS BIGINT) IS NOT NULL),
c AS (
    SELECT window_start, page_type,
           CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
           CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
           CAST(2 * grouping(province) + grouping(platform) AS INTEGER) AS gid,
           2 * sum(CAST(duration AS HUGEINT)) + count(*) AS num, 2 * CAST(count(*) AS HUGEINT) AS den
    FROM v
    GROUP BY window_start, page_type, CUBE (province, platform))
SELECT window_start, page_type, province, platform, gid,
       CAST(CASE WHEN num >= 0 THEN num // den ELSE -((-num + den - 1) // den) END AS BIGINT) AS avg_duration_us
FROM c
"""


def guide_response_kpi(spark: SparkSession, base_dir: str, seconds: int = 120) -> DataFrame:
    """Guide response time per 120 s window, page type and cube(province, platform)."""
    return guide_response(read_messages(spark, base_dir), seconds)


# Timely poster shares per minute and place cell as plain SQL over ``probe_messages``;
# leaves divide by their own loads, rolled-up cells by all loads of the window.
IMAGE_TIMELY_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_image'),
s AS (SELECT received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
           trim(x[4]) AS province, trim(x[3]) AS platform, CAST(trim(x[8]) AS BIGINT) AS duration
    FROM s
    WHERE x[1] = '7' AND len(x) >= 10 AND x[3] <> '' AND x[4] <> '' AND x[8] <> ''
      AND regexp_full_match(trim(x[8]), '-?[0-9]+') AND TRY_CAST(trim(x[8]) AS BIGINT) IS NOT NULL),
c AS (
    SELECT window_start,
           CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
           CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
           CAST(2 * grouping(province) + grouping(platform) AS INTEGER) AS gid,
           count(*) FILTER (WHERE duration <= 3000000) AS timely, count(*) AS loads
    FROM v
    GROUP BY window_start, CUBE (province, platform)),
w AS (SELECT window_start, count(*) AS window_loads FROM v GROUP BY window_start),
q AS (
    SELECT c.*, CAST(timely AS HUGEINT) * 10000 AS a, CASE WHEN gid = 0 THEN loads ELSE window_loads END AS d
    FROM c JOIN w USING (window_start))
SELECT window_start, province, platform, gid,
       CAST(a // d + CASE WHEN 2 * (a % d) > d OR (2 * (a % d) = d AND (a // d) % 2 = 1) THEN 1 ELSE 0 END
            AS DOUBLE) / 10000.0 AS timely_rate
FROM q
"""


def image_timely_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Share of posters loaded within 3 s per 60 s window and cube(province, platform)."""
    return image_timely(read_messages(spark, base_dir), seconds)


# Mean first-frame latency per 15 minutes and device cell as plain SQL over ``probe_messages``,
# rounded half-even to 4 decimals on the exact fraction with 128-bit integers.
FIRST_FRAME_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_play'),
s AS (
    SELECT received_at, string_split(regexp_replace(line, '[|]+$', ''), '|') AS x
    FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 900000000) AS BIGINT) * 900000000) AS window_start,
           x[6] AS device_provider, x[7] AS platform, x[8] AS province, x[10] AS fw_version,
           CAST(x[17] AS BIGINT) AS latency
    FROM s
    WHERE len(x) >= 17 AND regexp_full_match(x[17], '-?[0-9]+') AND TRY_CAST(x[17] AS BIGINT) IS NOT NULL),
c AS (
    SELECT window_start,
       CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(device_provider) = 1 THEN 'ALL' ELSE device_provider END AS device_provider,
       CASE WHEN grouping(fw_version) = 1 THEN 'ALL' ELSE fw_version END AS fw_version,
       CAST(8 * grouping(province) + 4 * grouping(platform) + 2 * grouping(device_provider)
            + grouping(fw_version) AS INTEGER) AS gid,
           sum(CAST(latency AS HUGEINT)) AS total, count(*) AS n
    FROM v
    GROUP BY window_start, CUBE (province, platform, device_provider, fw_version)),
q AS (
    SELECT *, abs(total) * 10000 // n AS t, abs(total) * 10000 % n AS r FROM c)
SELECT window_start, province, platform, device_provider, fw_version, gid,
       CAST(CASE WHEN total < 0 THEN -1 ELSE 1 END
            * (t + CASE WHEN 2 * r > n OR (2 * r = n AND t % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE) / 10000.0
       AS avg_latency_us
FROM q
"""


def first_frame_kpi(spark: SparkSession, base_dir: str, seconds: int = 900) -> DataFrame:
    """Average first-frame latency per 15 min window over the device cube."""
    return first_frame(read_messages(spark, base_dir), seconds)


# Enriched heartbeats as plain SQL over ``probe_messages`` and ``probe_devices``.
HEARTBEAT_DEVICE_ENRICH_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, line
    FROM probe_messages WHERE topic = 'qos_heartbeat'),
s AS (SELECT kafka_partition, msg_offset, received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT kafka_partition, msg_offset, received_at, x[2] AS probe_id, x[3] AS play_id FROM s
    WHERE x[1] = '2' AND len(x) >= 7 AND len(list_filter(x[2:7], lambda f: f = '')) = 0),
e AS (
    SELECT v.kafka_partition, v.msg_offset, v.received_at, v.probe_id, v.play_id,
           d.province, d.platform, d.device_provider, d.fw_version
    FROM v JOIN probe_devices d ON v.probe_id = d.probe_id)
SELECT * FROM e
"""


def heartbeat_device_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid heartbeats, each once, with the registry's dimensions."""
    return enrich_heartbeats(read_messages(spark, base_dir), _devices(spark, base_dir))


# Distinct plays per window and device cell as plain SQL over the enriched heartbeats.
PLAY_COUNT_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, line
    FROM probe_messages WHERE topic = 'qos_heartbeat'),
s AS (SELECT kafka_partition, msg_offset, received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT kafka_partition, msg_offset, received_at, x[2] AS probe_id, x[3] AS play_id FROM s
    WHERE x[1] = '2' AND len(x) >= 7 AND len(list_filter(x[2:7], lambda f: f = '')) = 0),
e AS (
    SELECT v.kafka_partition, v.msg_offset, v.received_at, v.probe_id, v.play_id,
           d.province, d.platform, d.device_provider, d.fw_version
    FROM v JOIN probe_devices d ON v.probe_id = d.probe_id)
SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
       CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(device_provider) = 1 THEN 'ALL' ELSE device_provider END AS device_provider,
       CASE WHEN grouping(fw_version) = 1 THEN 'ALL' ELSE fw_version END AS fw_version,
       CAST(8 * grouping(province) + 4 * grouping(platform) + 2 * grouping(device_provider)
            + grouping(fw_version) AS INTEGER) AS gid,
       CAST(count(DISTINCT play_id) AS BIGINT) AS plays
FROM e
GROUP BY 1, CUBE (province, platform, device_provider, fw_version)
"""


def play_count_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Distinct plays per 60 s window and device cell (ALL_PLAY)."""
    return play_counts(read_messages(spark, base_dir), _devices(spark, base_dir), seconds)


# Distinct devices per window and device cell as plain SQL over the enriched heartbeats.
ACTIVE_USER_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, line
    FROM probe_messages WHERE topic = 'qos_heartbeat'),
s AS (SELECT kafka_partition, msg_offset, received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT kafka_partition, msg_offset, received_at, x[2] AS probe_id, x[3] AS play_id FROM s
    WHERE x[1] = '2' AND len(x) >= 7 AND len(list_filter(x[2:7], lambda f: f = '')) = 0),
e AS (
    SELECT v.kafka_partition, v.msg_offset, v.received_at, v.probe_id, v.play_id,
           d.province, d.platform, d.device_provider, d.fw_version
    FROM v JOIN probe_devices d ON v.probe_id = d.probe_id)
SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
       CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(device_provider) = 1 THEN 'ALL' ELSE device_provider END AS device_provider,
       CASE WHEN grouping(fw_version) = 1 THEN 'ALL' ELSE fw_version END AS fw_version,
       CAST(8 * grouping(province) + 4 * grouping(platform) + 2 * grouping(device_provider)
            + grouping(fw_version) AS INTEGER) AS gid,
       CAST(count(DISTINCT probe_id) AS BIGINT) AS users
FROM e
GROUP BY 1, CUBE (province, platform, device_provider, fw_version)
"""


def active_user_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Distinct active devices per 60 s window and device cell (ALL_USER)."""
    return active_users(read_messages(spark, base_dir), _devices(spark, base_dir), seconds)


# Distinct stalled plays per minute and stall-log cell as plain SQL over ``probe_messages``;
# trailing empty fields are dropped before fields are counted.
STALLED_PLAY_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_stall'),
s AS (
    SELECT received_at, string_split(regexp_replace(line, '[|]+$', ''), '|') AS x
    FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
           x[2] AS play_id, x[3] AS probe_id, x[4] AS device_provider, x[5] AS platform, x[6] AS province,
           x[8] AS fw_version
    FROM s WHERE len(x) >= 8)
SELECT window_start,
       CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(device_provider) = 1 THEN 'ALL' ELSE device_provider END AS device_provider,
       CASE WHEN grouping(fw_version) = 1 THEN 'ALL' ELSE fw_version END AS fw_version,
       CAST(8 * grouping(province) + 4 * grouping(platform) + 2 * grouping(device_provider)
            + grouping(fw_version) AS INTEGER) AS gid,
       CAST(count(DISTINCT play_id) AS BIGINT) AS stalled_plays
FROM v
GROUP BY window_start, CUBE (province, platform, device_provider, fw_version)
"""


def stalled_play_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Distinct stalled plays per minute and stall-log cell."""
    return stalled_plays(read_messages(spark, base_dir), seconds)


# Distinct stalled devices per minute and stall-log cell as plain SQL over ``probe_messages``.
STALLED_USER_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_stall'),
s AS (
    SELECT received_at, string_split(regexp_replace(line, '[|]+$', ''), '|') AS x
    FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
           x[2] AS play_id, x[3] AS probe_id, x[4] AS device_provider, x[5] AS platform, x[6] AS province,
           x[8] AS fw_version
    FROM s WHERE len(x) >= 8)
SELECT window_start,
       CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(device_provider) = 1 THEN 'ALL' ELSE device_provider END AS device_provider,
       CASE WHEN grouping(fw_version) = 1 THEN 'ALL' ELSE fw_version END AS fw_version,
       CAST(8 * grouping(province) + 4 * grouping(platform) + 2 * grouping(device_provider)
            + grouping(fw_version) AS INTEGER) AS gid,
       CAST(count(DISTINCT probe_id) AS BIGINT) AS stalled_users
FROM v
GROUP BY window_start, CUBE (province, platform, device_provider, fw_version)
"""


def stalled_user_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Distinct stalled devices per minute and stall-log cell."""
    return stalled_users(read_messages(spark, base_dir), seconds)


# The failure cube as plain SQL over ``probe_messages``: validation, one row per message,
# 60-second epoch-aligned windows and the 16 grouping sets.  List positions are 1-based.
PLAY_FAILURE_KPI_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_failure'),
s AS (SELECT received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
           x[5] AS province, x[4] AS platform, x[3] AS device_provider, x[7] AS fw_version
    FROM s
    WHERE x[1] = '5' AND len(x) >= 15 AND len(list_filter(x[2:15], lambda f: f = '')) = 0)
SELECT window_start,
       CASE WHEN grouping(province) = 1 THEN 'ALL' ELSE province END AS province,
       CASE WHEN grouping(platform) = 1 THEN 'ALL' ELSE platform END AS platform,
       CASE WHEN grouping(device_provider) = 1 THEN 'ALL' ELSE device_provider END AS device_provider,
       CASE WHEN grouping(fw_version) = 1 THEN 'ALL' ELSE fw_version END AS fw_version,
       CAST(8 * grouping(province) + 4 * grouping(platform) + 2 * grouping(device_provider)
            + grouping(fw_version) AS INTEGER) AS gid,
       CAST(count(*) AS BIGINT) AS failures
FROM v
GROUP BY window_start, CUBE (province, platform, device_provider, fw_version)
"""


def play_failure_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """Failed play attempts per 60 s window and failure-log cell."""
    return play_failures(read_messages(spark, base_dir), seconds)


def stall_play_rate_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """LAG_PLAY_RATE per minute and device cell."""
    m, dev = read_messages(spark, base_dir), _devices(spark, base_dir)
    return stall_play_rate(stored(stalled_plays(m, seconds)), stored(play_counts(m, dev, seconds)), seconds)


def stall_user_rate_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """LAG_USER_RATE per minute and device cell."""
    m, dev = read_messages(spark, base_dir), _devices(spark, base_dir)
    return stall_user_rate(stored(stalled_users(m, seconds)), stored(active_users(m, dev, seconds)), seconds)


def play_success_rate_kpi(spark: SparkSession, base_dir: str, seconds: int = 60) -> DataFrame:
    """PLAY_SUCC per 60 s window and device cell."""
    m, dev = read_messages(spark, base_dir), _devices(spark, base_dir)
    return play_success_rate(stored(play_failures(m, seconds)), stored(play_counts(m, dev, seconds)), seconds)


def _device_cube_sources(m: DataFrame, dev: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    plays = stored(play_counts(m, dev, 60))
    users = stored(active_users(m, dev, 60))
    return {
        "FIRST_FRAME": (first_frame(m, 900), "avg_latency_us"),
        "ALL_PLAY": (plays, "plays"),
        "ALL_USER": (users, "users"),
        "LAG_PLAY_RATE": (stall_play_rate(stored(stalled_plays(m, 60)), plays, 60), "stall_play_rate"),
        "LAG_USER_RATE": (stall_user_rate(stored(stalled_users(m, 60)), users, 60), "stall_user_rate"),
        "PLAY_SUCC": (play_success_rate(stored(play_failures(m, 60)), plays, 60), "success_rate"),
    }


def kpi_key_value_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Publish the device-cube KPIs as keyed values to ``table`` (by default a new one) and read it back."""
    m, dev = read_messages(spark, base_dir), _devices(spark, base_dir)
    path = table or scratch_path(spark, "kpi-values")
    upsert_key_values(key_values(_device_cube_sources(m, dev)), path)
    return spark.read.parquet(path).select("kv_key", "kv_value")


def kpi_report_rows(m: DataFrame, dev: DataFrame) -> DataFrame:
    """Rows of the six report tables after one run, in the common report layout."""
    src = _device_cube_sources(m, dev)
    parts = [
        report_rows("first_frame_index", *src["FIRST_FRAME"]),
        report_rows("lag_phase_playcount", *src["LAG_PLAY_RATE"]),
        report_rows("lag_phase_playuser", *src["LAG_USER_RATE"]),
        report_rows("play_succ_rate", *src["PLAY_SUCC"]),
        report_rows("image_index", image_timely(m, 60), "timely_rate"),
        report_rows("epg_index", guide_response(m, 120), "avg_duration_us"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*REPORT_COLUMNS)


def kpi_report_append(spark: SparkSession, base_dir: str, tables: str | None = None) -> DataFrame:
    """Append every KPI row to its report table below ``tables`` (by default new ones) and read all six back."""
    path = tables or scratch_path(spark, "kpi-reports")
    append_reports(kpi_report_rows(read_messages(spark, base_dir), _devices(spark, base_dir)), path)
    return spark.read.parquet(path).select(*REPORT_COLUMNS)


#: Metrics published as keyed values, and the report table of each metric that has one.
KEYED_METRICS = ["FIRST_FRAME", "ALL_PLAY", "ALL_USER", "LAG_PLAY_RATE", "LAG_USER_RATE", "PLAY_SUCC"]
REPORTS = {"FIRST_FRAME": "first_frame_index", "LAG_PLAY_RATE": "lag_phase_playcount", "LAG_USER_RATE": "lag_phase_playuser",
           "PLAY_SUCC": "play_succ_rate", "IMAGE_TIMELY": "image_index", "EPG_RESPONSE": "epg_index"}


def kpi_suite_run(spark: SparkSession, base_dir: str, periods: dict | None = None, tables: str | None = None) -> DataFrame:
    """All KPIs from one period configuration as one long table, stored and published.

    Below ``tables``, a new folder, are written: ``messages`` (each message validated once, invalid ones in quarantine), ``metrics``
    (all KPI rows, a folder per metric), ``values`` (keyed values) and ``reports`` (a folder per report table).
    """
    path = tables or scratch_path(spark, "kpi-suite")
    checked = store_checked(read_messages(spark, base_dir), f"{path}/messages").filter("valid")
    kpi_suite(checked, _devices(spark, base_dir), periods, once=False).write.partitionBy("metric").parquet(f"{path}/metrics")
    rows = spark.read.parquet(f"{path}/metrics")
    metric = lambda name: rows.filter(F.col("metric") == name)
    upsert_key_values(key_values({name: (metric(name), "value") for name in KEYED_METRICS}), f"{path}/values")
    report = F.element_at(F.create_map(*[F.lit(x) for pair in REPORTS.items() for x in pair]), F.col("metric"))
    append_reports(rows.filter(F.col("metric").isin(*REPORTS)).select(
        report.alias("report"), *REPORT_COLUMNS[1:-1], minute_stamp(F.col("window_start")).alias("index_time")), f"{path}/reports")
    return rows.select(*SUITE_COLUMNS)


def _ratio_sql(num_sql: str, num_col: str, den_sql: str, den_col: str, out_col: str, success: bool = False) -> str:
    """Plain SQL of a look-back ratio between two cube statements (see :func:`_rate`).

    Each numerator row takes the denominator of its cell in the same window
    (a missing all-ALL cell counting as 0 when the denominator has no rows in
    that window), else the latest non-zero one up to three windows earlier.
    ``success`` gives (d - n) / d and adds an all-ALL row with n = 0 for every
    denominator window without numerator rows.
    """
    cell = " AND ".join(["d.gid = u.gid"] + [f"d.{c} IS NOT DISTINCT FROM u.{c}" for c in DEVICE_DIMS])
    dims = ", ".join(DEVICE_DIMS)
    extra = ""
    if success:
        extra = f"""
    UNION ALL
    SELECT window_start, 'ALL', 'ALL', 'ALL', 'ALL', {ALL_DEVICE_GID}, 0 FROM den
    WHERE gid = {ALL_DEVICE_GID} AND window_start NOT IN (SELECT window_start FROM num0)"""
    value = "d_used - n" if success else "n"
    return f"""
WITH num0 AS (SELECT window_start, {dims}, gid, CAST({num_col} AS HUGEINT) AS n FROM ({num_sql})),
den AS (SELECT window_start, {dims}, gid, CAST({den_col} AS HUGEINT) AS d FROM ({den_sql})),
num AS (SELECT * FROM num0{extra}),
picked AS (
    SELECT u.*,
           (SELECT d.d FROM den d WHERE {cell} AND d.window_start = u.window_start) AS same,
           (SELECT d.d FROM den d WHERE {cell} AND d.d <> 0 AND d.window_start < u.window_start
                AND d.window_start >= u.window_start - INTERVAL 180 SECOND
            ORDER BY d.window_start DESC LIMIT 1) AS earlier,
           u.window_start IN (SELECT window_start FROM den) AS den_has_window
    FROM num u),
chosen AS (
    SELECT *, CASE WHEN same IS NOT NULL THEN same
                   WHEN gid = {ALL_DEVICE_GID} AND NOT den_has_window THEN 0
                   ELSE earlier END AS d_used
    FROM picked),
q AS (
    SELECT *, {value} AS v FROM chosen WHERE d_used IS NOT NULL AND d_used <> 0),
r AS (SELECT *, abs(v) * 10000 // d_used AS t, abs(v) * 10000 % d_used AS rem FROM q)
SELECT window_start, {dims}, gid,
       CAST(CASE WHEN v < 0 THEN -1 ELSE 1 END
            * (t + CASE WHEN 2 * rem > d_used OR (2 * rem = d_used AND t % 2 = 1) THEN 1 ELSE 0 END) AS DOUBLE)
       / 10000.0 AS {out_col}
FROM r
"""


# The three look-back ratios as plain SQL, composed from the cube statements above.
STALL_PLAY_RATE_KPI_SQL = _ratio_sql(STALLED_PLAY_KPI_SQL, "stalled_plays", PLAY_COUNT_KPI_SQL, "plays",
                                     "stall_play_rate")
STALL_USER_RATE_KPI_SQL = _ratio_sql(STALLED_USER_KPI_SQL, "stalled_users", ACTIVE_USER_KPI_SQL, "users",
                                     "stall_user_rate")
PLAY_SUCCESS_RATE_KPI_SQL = _ratio_sql(PLAY_FAILURE_KPI_SQL, "failures", PLAY_COUNT_KPI_SQL, "plays",
                                       "success_rate", success=True)
