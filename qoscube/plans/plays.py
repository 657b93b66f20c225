"""Reports over play records, play samples and stalls.

Traffic totals and deltas, the peak programme per play, derived units, the
slowest plays, per-platform profiles, exact and approximate latency
quantiles, per-device play sequences, and joins of stalls with care tickets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.numbers import WIDE, floor_div, integer_or_zero, parse_integer
from qoscube.functions.times import parse_log_time, window_start
from qoscube.operators.ranking import running_sums
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table

LOG_WEEK = (dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 9))
GIB = 1 << 30


def _ts(value) -> F.Column:
    return F.lit(value).cast("timestamp")


def samples(messages: DataFrame) -> DataFrame:
    """Valid play samples, each once, with parsed times and byte counter."""
    s = valid_records(messages, "qos_sample")
    return s.select("kafka_partition", "msg_offset", "received_at", "play_id", "programme",
                    "province", "city", "url",
                    parse_log_time(F.col("start_time")).alias("start_ts"),
                    parse_log_time(F.col("sample_time")).alias("sample_ts"),
                    parse_integer(F.col("bytes")).alias("bytes_n"))


def plays(messages: DataFrame) -> DataFrame:
    """Valid play records, each once, with integer measures (null when not integers)."""
    p = valid_records(messages, "qos_play")
    return p.select("kafka_partition", "msg_offset", "received_at", "play_id", "probe_id",
                    "device_provider", "platform", "province", "city", "fw_version",
                    "content_type", "url", "start_time", "end_time",
                    parse_log_time(F.col("start_time")).alias("start_ts"),
                    parse_integer(F.col("play_seconds")).alias("seconds"),
                    parse_integer(F.col("stall_count")).alias("stall_count"),
                    parse_integer(F.col("latency_us")).alias("latency"),
                    parse_integer(F.col("bytes")).alias("bytes_n"))


# --------------------------------------------------------------------------- traffic

def traffic_total(sample_rows: DataFrame, t0=LOG_WEEK[0], t1=LOG_WEEK[1]) -> DataFrame:
    """Per province and city: sample rows, plays started in [t0, t1) and their bytes.

    A play's traffic is its largest byte counter within the group; bytes are
    summed over plays, then expressed in whole GiB.
    """
    rows = (sample_rows.filter((F.col("start_ts") >= _ts(t0)) & (F.col("start_ts") < _ts(t1)))
            .select("province", "city", "play_id", F.coalesce("bytes_n", F.lit(0)).alias("b")))
    per_play = rows.groupBy("province", "city", "play_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("b").alias("b"))
    out = per_play.groupBy("province", "city").agg(
        F.sum("n").alias("sample_rows"), F.count(F.lit(1)).alias("plays"),
        F.sum(F.col("b").cast(WIDE)).alias("total_bytes"))
    return out.select("province", "city", F.col("sample_rows").cast("bigint"),
                      F.col("plays").cast("bigint"), F.col("total_bytes").cast("bigint"),
                      floor_div(F.col("total_bytes"), F.lit(GIB)).cast("bigint").alias("total_gib"))


# The traffic report for plays started in the log week as plain SQL over ``probe_messages``
# (sample lines split on the 0x7F character).
TRAFFIC_TOTAL_REPORT_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) line
    FROM probe_messages WHERE topic = 'qos_sample'),
s AS (SELECT string_split(line, chr(127)) AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT x[2] AS play_id, x[8] AS province, x[9] AS city,
           CASE WHEN regexp_full_match(x[3], '[0-9]{14}') THEN try_strptime(x[3], '%Y%m%d%H%M%S') END AS start,
           coalesce(CASE WHEN regexp_full_match(x[18], '-?[0-9]+') THEN TRY_CAST(x[18] AS BIGINT) END, 0) AS bytes
    FROM s WHERE x[1] = '3' AND len(x) >= 24),
r AS (SELECT * FROM v WHERE start >= TIMESTAMP '2026-03-02 00:00:00' AND start < TIMESTAMP '2026-03-09 00:00:00'),
per_play AS (SELECT province, city, play_id, max(bytes) AS b FROM r GROUP BY ALL),
bytes AS (SELECT province, city, sum(CAST(b AS HUGEINT)) AS total FROM per_play GROUP BY ALL),
g AS (SELECT province, city, count(*) AS sample_rows, count(DISTINCT play_id) AS plays FROM r GROUP BY ALL)
SELECT g.province, g.city, CAST(sample_rows AS BIGINT) AS sample_rows, CAST(plays AS BIGINT) AS plays,
       CAST(total AS BIGINT) AS total_bytes,
       CAST(CASE WHEN total >= 0 THEN total // 1073741824 ELSE -((-total + 1073741823) // 1073741824) END AS BIGINT)
       AS total_gib
FROM g JOIN bytes b ON g.province IS NOT DISTINCT FROM b.province AND g.city IS NOT DISTINCT FROM b.city
"""


def traffic_total_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per province and city for plays started in the log week."""
    return traffic_total(samples(read_messages(spark, base_dir)))


def traffic_delta(sample_rows: DataFrame, t0=dt.datetime(2026, 3, 2), t1=dt.datetime(2026, 3, 5),
                  t2=LOG_WEEK[1]) -> DataFrame:
    """Bytes downloaded between [t0, t1) and [t1, t2) by plays sampled in the later range."""
    rows = (sample_rows.filter((F.col("sample_ts") >= _ts(t0)) & (F.col("sample_ts") < _ts(t2)))
            .select("play_id", (F.col("sample_ts") >= _ts(t1)).alias("after"),
                    F.coalesce("bytes_n", F.lit(0)).alias("b")))
    per_play = rows.groupBy("play_id").agg(
        F.max(F.when(F.col("after"), F.col("b"))).alias("a"),
        F.max(F.when(~F.col("after"), F.col("b"))).alias("bf"))
    diffs = per_play.filter(F.col("a").isNotNull()).select(
        (F.col("a").cast(WIDE) - F.coalesce(F.col("bf"), F.lit(0)).cast(WIDE)).alias("d"))
    return diffs.agg(F.count(F.lit(1)).alias("plays_after"),
                     F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("delta_bytes"))


def traffic_delta_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes downloaded in the second part of the log week by plays sampled then."""
    return traffic_delta(samples(read_messages(spark, base_dir)))


def peak_programme(sample_rows: DataFrame, t0=LOG_WEEK[0], t1=LOG_WEEK[1]) -> DataFrame:
    """Per play: programme and sample time at its largest byte counter in [t0, t1).

    Ties go to the earliest sample time, then the smallest programme text.
    The choice is one ``min`` over a struct key, so it aggregates partially.
    """
    rows = sample_rows.filter(F.col("bytes_n").isNotNull() & F.col("sample_ts").isNotNull()
                              & (F.col("sample_ts") >= _ts(t0)) & (F.col("sample_ts") < _ts(t1)))
    best = rows.groupBy("play_id").agg(F.min(F.struct(
        (-F.col("bytes_n").cast("decimal(20,0)")).alias("nb"), F.col("sample_ts").alias("t"),
        F.col("programme").alias("p"), F.col("bytes_n").alias("b"))).alias("m"))
    return best.select("play_id", F.col("m.p").alias("programme"), F.col("m.t").alias("sample_time"),
                       F.col("m.b").alias("max_bytes"))


def peak_programme_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Programme and time of each play's byte peak within the log week."""
    return peak_programme(samples(read_messages(spark, base_dir)))


# --------------------------------------------------------------------------- per-play values

def number_units(play_rows: DataFrame) -> DataFrame:
    """Traffic and timing units derived from play records."""
    b = F.col("bytes_n")
    sec = F.col("seconds")
    lat = F.col("latency")
    return play_rows.select(
        "kafka_partition", "msg_offset",
        F.round(b.cast(WIDE) / F.lit(GIB).cast(WIDE), 6).cast("decimal(20,6)").alias("gib"),
        F.when(sec != 0, b.cast("double") * 8 / sec.cast("double") / 1000).alias("kbps"),
        F.when(b > 0, F.log10(b.cast("double"))).alias("log10_bytes"),
        F.round(lat.cast(WIDE) / F.lit(1_000_000).cast(WIDE), 3).cast("double").alias("latency_s"),
        (-floor_div(-sec.cast(WIDE), F.lit(60))).cast("bigint").alias("minutes_up"),
        F.pmod(b, F.lit(2)).cast("int").alias("parity"))


def play_number_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """GiB, bit rate, logarithms and rounded latencies of each play record."""
    return number_units(plays(read_messages(spark, base_dir)))


def slowest_plays(play_rows: DataFrame, k: int = 100) -> DataFrame:
    """The k plays with the slowest first frame (a top-k, not a full sort)."""
    order = [F.col("latency").desc(), F.col("play_id").asc(), F.col("kafka_partition").asc(),
             F.col("msg_offset").asc()]
    top = play_rows.select("play_id", "probe_id", "province", "latency", "kafka_partition",
                           "msg_offset").orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "play_id", "probe_id", "province", F.col("latency").alias("latency_us"))


# The 100 slowest plays as plain SQL over ``probe_messages`` (valid play records, each once).
SLOWEST_PLAYS_TOP_K_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, line
    FROM probe_messages WHERE topic = 'qos_play'),
s AS (
    SELECT kafka_partition, msg_offset, received_at, string_split(regexp_replace(line, '[|]+$', ''), '|') AS x
    FROM m WHERE line IS NOT NULL),
v AS (
    SELECT kafka_partition, msg_offset, x[2] AS play_id, x[4] AS probe_id, x[8] AS province,
           CAST(x[17] AS BIGINT) AS latency_us
    FROM s
    WHERE len(x) >= 17 AND regexp_full_match(x[17], '-?[0-9]+') AND TRY_CAST(x[17] AS BIGINT) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY latency_us DESC, play_id, kafka_partition, msg_offset) AS INTEGER) AS rank,
       play_id, probe_id, province, latency_us
FROM v
ORDER BY rank
LIMIT 100
"""


def slowest_plays_top_k(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """Top 100 plays by first-frame latency."""
    return slowest_plays(plays(read_messages(spark, base_dir)), k)


def platform_profile(play_rows: DataFrame) -> DataFrame:
    """Per platform: counts, distinct devices, traffic and the latency distribution's shape."""
    lat = F.col("latency").cast("double")
    sec = F.col("seconds").cast("double")
    pair_ok = F.col("latency").isNotNull() & F.col("seconds").isNotNull()
    lx = F.when(pair_ok, lat)
    sx = F.when(pair_ok, sec)
    # Pearson correlation as covariance over deviations, null when either has no spread.
    corr = F.try_divide(F.covar_pop(lx, sx), F.stddev_pop(lx) * F.stddev_pop(sx))
    return play_rows.groupBy("platform").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("probe_id").alias("probes"),
        F.sum("bytes_n").cast("bigint").alias("total_bytes"),
        F.avg(lat).alias("avg_latency"),
        F.min("latency").alias("min_latency"),
        F.max("latency").alias("max_latency"),
        F.stddev_samp(lat).alias("latency_stddev"),
        F.var_pop(lat).alias("latency_var_pop"),
        F.skewness(lat).alias("latency_skew"),
        F.kurtosis(lat).alias("latency_kurt"),
        F.when(F.stddev_pop(lx) > 0, F.when(F.stddev_pop(sx) > 0, corr)).alias("corr_latency_seconds"),
        F.covar_samp(lx, sx).alias("covar_samp"),
    ).select("platform", F.col("plays").cast("bigint"), F.col("probes").cast("bigint"), "total_bytes",
             "avg_latency", "min_latency", "max_latency", "latency_stddev", "latency_var_pop",
             "latency_skew", "latency_kurt", "corr_latency_seconds", "covar_samp")


def platform_play_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per content platform profile of play records."""
    return platform_profile(plays(read_messages(spark, base_dir)))


def exact_percentiles(df: DataFrame, group: str, value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Exact percentiles per group, interpolating linearly at position p x (n - 1).

    Values are first counted per (group, value). A running count over all groups in order, spread over all tasks,
    locates the two ranks around each position, so no group has to fit into one task. Only per-group
    scalars are joined back.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = running_sums(counts, [F.col(group), F.col(value)], ["_c"], prefix="_to")
    n = ranked.groupBy(group).agg(F.sum("_c").alias("_n"), F.min(F.col("_to_c") - F.col("_c")).alias("_before"))
    j = ranked.join(n, group).withColumn("_hi", F.col("_to_c") - F.col("_before")).withColumn("_lo", F.col("_hi") - F.col("_c"))
    aggs = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(p)
        lo_rank = F.floor(pos)
        hi_rank = F.ceil(pos)
        cover_lo = (F.col("_lo") <= lo_rank) & (lo_rank < F.col("_hi"))
        cover_hi = (F.col("_lo") <= hi_rank) & (hi_rank < F.col("_hi"))
        aggs += [F.max(F.when(cover_lo, F.col(value))).alias(f"{name}_lo"),
                 F.max(F.when(cover_hi, F.col(value))).alias(f"{name}_hi"),
                 F.max(pos - lo_rank).alias(f"{name}_f")]
    out = j.groupBy(group).agg(F.max("_n").alias("n"), *aggs)
    cols = [group, F.col("n")]
    for name in probs:
        lo, hi, f = F.col(f"{name}_lo").cast("double"), F.col(f"{name}_hi").cast("double"), F.col(f"{name}_f")
        cols.append((lo + (hi - lo) * f).alias(name))
    return out.select(*cols)


# Exact interpolated latency percentiles per province as plain SQL over ``probe_messages``.
LATENCY_PERCENTILES_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) kafka_partition, msg_offset, received_at, line
    FROM probe_messages WHERE topic = 'qos_play'),
s AS (
    SELECT kafka_partition, msg_offset, received_at, string_split(regexp_replace(line, '[|]+$', ''), '|') AS x
    FROM m WHERE line IS NOT NULL),
v AS (
    SELECT kafka_partition, msg_offset, x[2] AS play_id, x[4] AS probe_id, x[8] AS province,
           CAST(x[17] AS BIGINT) AS latency_us
    FROM s
    WHERE len(x) >= 17 AND regexp_full_match(x[17], '-?[0-9]+') AND TRY_CAST(x[17] AS BIGINT) IS NOT NULL)
SELECT province, CAST(count(*) AS BIGINT) AS plays,
       CAST(quantile_cont(latency_us, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(latency_us, 0.9) AS DOUBLE) AS p90,
       CAST(quantile_cont(latency_us, 0.99) AS DOUBLE) AS p99
FROM v
GROUP BY province
"""


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of first-frame latency per province."""
    p = plays(read_messages(spark, base_dir))
    out = exact_percentiles(p, "province", "latency", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return out.select("province", F.col("n").cast("bigint").alias("plays"), "p50", "p90", "p99")


def approx_quantiles(play_rows: DataFrame, accuracy: int = 10000, bins: int = 20) -> DataFrame:
    """Approximate quantiles (bounded rank error) and a histogram per province, in one pass."""
    q = F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy)
    return play_rows.groupBy("province").agg(
        F.count(F.lit(1)).cast("bigint").alias("plays"), q.alias("q"),
        F.histogram_numeric(F.col("latency"), F.lit(bins)).alias("hist"),
    ).select("province", "plays", F.col("q")[0].cast("bigint").alias("q50"),
             F.col("q")[1].cast("bigint").alias("q90"), F.col("q")[2].cast("bigint").alias("q99"),
             F.col("hist").cast("array<struct<x:double,y:double>>").alias("hist"))


def latency_approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate latency quantiles and a 20-bin histogram per province."""
    return approx_quantiles(plays(read_messages(spark, base_dir)))


def play_sequence(play_rows: DataFrame) -> DataFrame:
    """Per-device sequence of plays: ranks, gaps, running traffic and moving averages."""
    rows = play_rows.filter(F.col("start_ts").isNotNull()).select(
        "probe_id", "play_id", "kafka_partition", "msg_offset", "start_ts", "latency",
        F.coalesce("bytes_n", F.lit(0)).alias("b"))
    by_seq = Window.partitionBy("probe_id").orderBy("start_ts", "play_id", "kafka_partition", "msg_offset")
    rows = rows.withColumn("seq", F.row_number().over(by_seq))
    seq_w = Window.partitionBy("probe_id").orderBy("seq")
    return rows.select(
        "probe_id", F.col("seq").cast("int"), "play_id",
        F.rank().over(Window.partitionBy("probe_id").orderBy(F.col("latency").desc()))
        .cast("int").alias("latency_rank"),
        (F.unix_seconds("start_ts") - F.unix_seconds(F.lag("start_ts").over(seq_w)))
        .cast("bigint").alias("gap_s"),
        F.sum("b").over(seq_w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint").alias("running_bytes"),
        F.avg(F.col("latency").cast("double")).over(seq_w.rowsBetween(-1, 1)).alias("moving_latency"),
        F.ntile(4).over(Window.partitionBy("probe_id").orderBy(F.col("latency").asc(), F.col("seq").asc()))
        .cast("int").alias("quartile"))


def probe_play_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-device play sequence with window functions."""
    return play_sequence(plays(read_messages(spark, base_dir)))


# --------------------------------------------------------------------------- plays with stalls

def stalls(messages: DataFrame) -> DataFrame:
    """Valid stall messages, each once."""
    s = valid_records(messages, "qos_stall")
    return s.select("kafka_partition", "msg_offset", "received_at", "play_id", "probe_id",
                    "device_provider", "platform", "province", "fw_version", "cause",
                    parse_log_time(F.col("stall_start")).alias("stall_ts"),
                    integer_or_zero(F.col("stall_us")).alias("stall_us"))


def cogroup_summary(sample_rows: DataFrame, stall_rows: DataFrame) -> DataFrame:
    """Samples and stalls of each play side by side, summarised from both.

    Each side is aggregated by play id first, then the two summaries are
    matched with a full outer join: the same result as a cogroup, with no
    group ever gathered whole.
    """
    s = sample_rows.groupBy("play_id").agg(
        F.count(F.lit(1)).alias("samples"), F.max("bytes_n").alias("max_bytes"),
        F.min("sample_ts").alias("first_sample"))
    t = stall_rows.groupBy("play_id").agg(
        F.count(F.lit(1)).alias("stalls"), F.sum("stall_us").alias("stall_us"),
        F.array_sort(F.collect_set("cause")).alias("causes"))
    j = s.join(t, "play_id", "full")
    return j.select("play_id", F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"),
                    "max_bytes", "first_sample",
                    F.coalesce("stalls", F.lit(0)).cast("bigint").alias("stalls"),
                    F.coalesce("stall_us", F.lit(0)).cast("bigint").alias("stall_us"),
                    F.coalesce("causes", F.array().cast("array<string>")).alias("causes"))


def play_cogroup_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per play: sample and stall summaries side by side."""
    m = read_messages(spark, base_dir)
    return cogroup_summary(samples(m), stalls(m))


def prior_stalls(tickets: DataFrame, stall_rows: DataFrame, hours: int = 24) -> DataFrame:
    """For each ticket, the device's stall messages in the ``hours`` before it opened.

    Stalls are matched on (probe, day) for the ticket's day and the days the
    look-back reaches, so a busy probe only pairs tickets with nearby stalls.
    """
    span_days = (hours + 23) // 24
    t = tickets.filter(F.col("probe_id").isNotNull()).select("ticket_id", "probe_id", "opened_at")
    t_days = t.withColumn("day", F.explode(F.sequence(
        F.to_date(F.col("opened_at") - F.make_dt_interval(hours=F.lit(hours))),
        F.to_date("opened_at"))))
    s = stall_rows.select("probe_id", "received_at", "play_id", F.to_date("received_at").alias("day"))
    lo = F.col("opened_at") - F.make_dt_interval(hours=F.lit(hours))
    m = (t_days.join(s, ["probe_id", "day"], "inner")
         .filter((F.col("received_at") >= lo) & (F.col("received_at") < F.col("opened_at"))))
    counts = m.groupBy("ticket_id").agg(F.count(F.lit(1)).alias("stalls_24h"),
                                        F.count_distinct("play_id").alias("stalled_plays_24h"))
    del span_days
    return (t.join(counts, "ticket_id", "left")
            .select("ticket_id", "probe_id",
                    F.coalesce("stalls_24h", F.lit(0)).cast("bigint").alias("stalls_24h"),
                    F.coalesce("stalled_plays_24h", F.lit(0)).cast("bigint").alias("stalled_plays_24h")))


# Stalls in the 24 hours before each ticket as plain SQL over ``care_tickets`` and ``probe_messages``.
TICKET_PRIOR_STALLS_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_stall'),
s AS (
    SELECT received_at, string_split(regexp_replace(line, '[|]+$', ''), '|') AS x
    FROM m WHERE line IS NOT NULL),
st AS (SELECT received_at, x[2] AS play_id, x[3] AS probe_id FROM s WHERE len(x) >= 8)
SELECT t.ticket_id, t.probe_id, CAST(count(st.received_at) AS BIGINT) AS stalls_24h,
       CAST(count(DISTINCT st.play_id) AS BIGINT) AS stalled_plays_24h
FROM care_tickets t
LEFT JOIN st ON st.probe_id = t.probe_id AND st.received_at >= t.opened_at - INTERVAL 24 HOUR
            AND st.received_at < t.opened_at
WHERE t.probe_id IS NOT NULL
GROUP BY t.ticket_id, t.probe_id
"""


def ticket_prior_stalls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stall messages of the ticket's device in the 24 hours before the ticket."""
    return prior_stalls(read_table(spark, base_dir, "care_tickets"), stalls(read_messages(spark, base_dir)))


def unregistered(heartbeat_ids: DataFrame, registered_ids: DataFrame) -> DataFrame:
    """Left rows whose value matches no right value (null matches null); repeats kept."""
    r = registered_ids.select(F.col("probe_id").alias("_r")).distinct()
    return heartbeat_ids.join(r, heartbeat_ids["probe_id"].eqNullSafe(r["_r"]), "left_anti")


# Heartbeat probe ids minus registered ids as plain SQL over ``probe_messages`` and
# ``probe_devices``: every valid heartbeat message once, rows with a registered id removed.
UNREGISTERED_HEARTBEATS_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) line
    FROM probe_messages WHERE topic = 'qos_heartbeat'),
s AS (SELECT string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (SELECT x[2] AS probe_id FROM s
      WHERE x[1] = '2' AND len(x) >= 7 AND len(list_filter(x[2:7], lambda f: f = '')) = 0)
SELECT probe_id FROM v
WHERE NOT EXISTS (SELECT 1 FROM probe_devices d WHERE d.probe_id IS NOT DISTINCT FROM v.probe_id)
"""


def unregistered_heartbeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heartbeat probe ids with no registry entry, repeats kept."""
    hb = valid_records(read_messages(spark, base_dir), "qos_heartbeat").select("probe_id")
    return unregistered(hb, read_table(spark, base_dir, "probe_devices"))


def failure_grid(messages: DataFrame, devices: DataFrame, start=LOG_WEEK[0], end=LOG_WEEK[1],
                 seconds: int = 60) -> DataFrame:
    """Failure counts on the full grid of windows x registered platforms, zeros filled.

    The grid is generated per platform with ``sequence`` (windows between two
    parameters), not by a cross join; counts are joined onto it.
    """
    plats = (devices.select("platform").filter(F.col("platform").isNotNull() & (F.col("platform") != ""))
             .distinct())
    last = F.lit(end).cast("timestamp") - F.make_dt_interval(secs=F.lit(seconds))
    grid = plats.select("platform", F.explode(F.sequence(
        F.lit(start).cast("timestamp"), last, F.make_dt_interval(secs=F.lit(seconds)))).alias("window_start"))
    fails = (valid_records(messages, "qos_failure")
             .filter((F.col("received_at") >= _ts(start)) & (F.col("received_at") < _ts(end)))
             .select(window_start(F.col("received_at"), seconds).alias("window_start"), "platform")
             .groupBy("window_start", "platform").agg(F.count(F.lit(1)).alias("failures")))
    return (grid.join(fails, ["window_start", "platform"], "left")
            .select("window_start", "platform", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))


# The filled minute x platform failure grid as plain SQL over ``probe_messages`` and ``probe_devices``.
FAILURE_GRID_FILL_SQL = """
WITH m AS (
    SELECT DISTINCT ON (topic, kafka_partition, msg_offset) received_at, line
    FROM probe_messages WHERE topic = 'qos_failure'),
s AS (SELECT received_at, string_split(line, '|') AS x FROM m WHERE line IS NOT NULL),
v AS (
    SELECT make_timestamp(CAST(floor(epoch_us(received_at) / 60000000) AS BIGINT) * 60000000) AS window_start,
           x[4] AS platform
    FROM s
    WHERE x[1] = '5' AND len(x) >= 15 AND len(list_filter(x[2:15], lambda f: f = '')) = 0),
minutes AS (
    SELECT CAST(range AS TIMESTAMP) AS window_start
    FROM range(TIMESTAMP '2026-03-02 00:00:00', TIMESTAMP '2026-03-09 00:00:00', INTERVAL 1 MINUTE)),
platforms AS (SELECT DISTINCT platform FROM probe_devices WHERE platform IS NOT NULL AND platform <> ''),
counts AS (SELECT window_start, platform, count(*) AS n FROM v GROUP BY ALL)
SELECT g.window_start, p.platform, CAST(coalesce(c.n, 0) AS BIGINT) AS failures
FROM minutes g CROSS JOIN platforms p
LEFT JOIN counts c ON c.window_start = g.window_start AND c.platform = p.platform
"""


def failure_grid_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failures per minute and platform over the log week, zeros filled."""
    return failure_grid(read_messages(spark, base_dir), read_table(spark, base_dir, "probe_devices"))
