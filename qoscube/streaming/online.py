"""Models updated hour by hour as play records stream in.

The stream keeps the few fields of each play that the models use.  Each hour of
arrival is reduced to sufficient statistics (counts, sums, cross products), and
updating a model is a fold over one small row per hour, in hour order:

* a linear model of first-frame latency, moved by gradient steps on each
  hour's squared error (the gradient needs only X'X and X'y of the hour);
* a Welch two-sample test of latency between two firmware versions over the
  hours accumulated so far.

Streaming k-means needs each hour's points assigned to the current centres,
so it runs one small distributed aggregate per hour over the cached points.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer
from qoscube.functions.stats import t_test_p_value
from qoscube.operators.ranking import running_sums
from qoscube.plans.play_models import MAX_LATENCY_US
from qoscube.streaming.sources import message_parts

HOUR = "1 hour"
# The content platforms the latency model has indicators for, in this order.
KNOWN_PLATFORMS = ["halo", "meridia", "quillon", "starbridge", "tidewater"]


def hourly_plays(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Play records from the stream: hour of arrival, platform, firmware version, latency and play time."""
    p = message_parts(spark, base_dir, "qos_play", ["platform", "fw_version", "latency_us", "play_seconds"], name, files_per_batch)
    return p.select(F.window("received_at", HOUR).start.alias("hour_start"), "platform", "fw_version",
                    parse_integer(F.col("latency_us")).alias("latency"),
                    parse_integer(F.col("play_seconds")).alias("seconds"))


# --------------------------------------------------------------------------- online regression

def regression_features(platforms: list[str] = KNOWN_PLATFORMS) -> list[F.Column]:
    """[1, seconds / 3600, platform indicators]."""
    return [F.lit(1.0), F.col("seconds") / 3600.0] + [
        F.when(F.col("platform") == p, 1.0).otherwise(0.0) for p in platforms]


def hourly_moments(plays: DataFrame, platforms: list[str] = KNOWN_PLATFORMS) -> DataFrame:
    """Per hour: n, X'X (upper triangle), X'y and y'y with y = latency in seconds."""
    p = plays.filter(F.col("latency").between(0, MAX_LATENCY_US) & F.col("seconds").isNotNull())
    x = regression_features(platforms)
    y = F.col("latency") / 1e6
    d = len(x)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy")]
    aggs += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(d)]
    aggs += [F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(d) for j in range(i, d)]
    return p.groupBy("hour_start").agg(*aggs)


def sgd_fold(hours: list, d: int, step: float = 0.02, iterations: int = 10):
    """Weights after each hour, by gradient descent on that hour's mean squared error.

    Step i of an hour moves by step / sqrt(i) along the mean gradient
    (X'X w - X'y) / n.  Also returns, per hour, the mean squared error under
    the weights before it and that of predicting 0.
    """
    w = np.zeros(d)
    out = []
    for h in hours:
        n = float(h["n"])
        xx = np.zeros((d, d))
        for i in range(d):
            for j in range(i, d):
                xx[i, j] = xx[j, i] = h[f"xx{i}_{j}"]
        xy = np.array([h[f"xy{i}"] for i in range(d)])
        mse_before = float(w @ xx @ w - 2 * w @ xy + h["yy"]) / n
        for it in range(1, iterations + 1):
            w = w - step / math.sqrt(it) * (xx @ w - xy) / n
        out.append((h["hour_start"], [float(v) for v in w], mse_before, float(h["yy"]) / n))
    return out


def online_regression(moments: DataFrame, platforms: list[str] = KNOWN_PLATFORMS) -> DataFrame:
    d = 2 + len(platforms)
    # One row per hour, in hour order: the fold is over hours, not over records.
    hours = moments.orderBy("hour_start").collect()
    rows = sgd_fold(hours, d)
    return moments.sparkSession.createDataFrame(
        rows, "hour_start timestamp, weights array<double>, mse_before double, mse_zero double")


def stream_latency_regression(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Linear latency model updated batch by batch (hour by hour) from zero weights."""
    moments = hourly_moments(hourly_plays(spark, base_dir, "online-regression", files_per_batch))
    return online_regression(moments).select("hour_start", "weights")


# --------------------------------------------------------------------------- A/B test

def firmware_moments(plays: DataFrame, a: str, b: str) -> DataFrame:
    p = plays.filter(F.col("fw_version").isin(a, b) & F.col("latency").isNotNull())
    v = F.col("latency") / 1e6
    return p.groupBy("hour_start", F.col("fw_version").alias("grp")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("s"), F.sum(v * v).alias("ss"))


def welch_by_hour(moments: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Cumulative Welch test (B minus A) after each hour; rows up to the first significant one."""
    wide = moments.groupBy("hour_start").agg(*[
        F.sum(F.when(F.col("grp") == g, F.col(c)).otherwise(0)).alias(f"{c}_{k}")
        for g, k in ((a, "a"), (b, "b")) for c in ("n", "s", "ss")])
    sums = [c for c in wide.columns if c != "hour_start"]
    cum = running_sums(wide, [F.col("hour_start")], sums).select(
        "hour_start", *[F.col(f"cum_{c}").alias(c) for c in sums])
    mean_a, mean_b = F.col("s_a") / F.col("n_a"), F.col("s_b") / F.col("n_b")
    var_a = (F.col("ss_a") - F.col("s_a") * F.col("s_a") / F.col("n_a")) / (F.col("n_a") - 1)
    var_b = (F.col("ss_b") - F.col("s_b") * F.col("s_b") / F.col("n_b")) / (F.col("n_b") - 1)
    qa, qb = var_a / F.col("n_a"), var_b / F.col("n_b")
    t = (mean_b - mean_a) / F.sqrt(qa + qb)
    dof = (qa + qb) * (qa + qb) / (qa * qa / (F.col("n_a") - 1) + qb * qb / (F.col("n_b") - 1))
    tested = cum.filter((F.col("n_a") >= 2) & (F.col("n_b") >= 2)).select(
        "hour_start", F.col("n_a").cast("bigint"), F.col("n_b").cast("bigint"), mean_a.alias("mean_a"),
        mean_b.alias("mean_b"), t.alias("t_stat"), dof.alias("dof"))
    tested = tested.withColumn("p_value", t_test_p_value("t_stat", "dof"))
    tested = tested.persist()
    stop = tested.filter(F.col("p_value") < alpha).agg(F.min("hour_start")).first()[0]
    return tested if stop is None else tested.filter(F.col("hour_start") <= F.lit(stop))


def firmware_ab_test_stream(spark: SparkSession, base_dir: str, a: str = "3.2.1", b: str = "3.3.0",
                            files_per_batch: int | None = None) -> DataFrame:
    """Streaming Welch test of latency between two firmware versions, stopping at the first significant hour."""
    return welch_by_hour(firmware_moments(hourly_plays(spark, base_dir, "firmware-test", files_per_batch), a, b), a, b)


# --------------------------------------------------------------------------- streaming k-means

START_CENTRES = [(0.5, 5.0), (1.0, 30.0), (2.0, 90.0)]


def kmeans_points(plays: DataFrame) -> DataFrame:
    p = plays.filter(F.col("latency").isNotNull() & F.col("seconds").isNotNull())
    return p.select("hour_start", (F.col("latency") / 1e6).alias("x"), (F.col("seconds") / 60.0).alias("y"))


def forgetful_kmeans(points: DataFrame, centres=START_CENTRES, decay: float = 0.5) -> DataFrame:
    """Centres after each hour: nearest-centre assignment, then a decayed weighted update."""
    pts = points.persist()
    hours = [r[0] for r in pts.select("hour_start").distinct().orderBy("hour_start").collect()]
    c = [list(v) for v in centres]
    w = [0.0] * len(c)
    rows = []
    for h in hours:
        dist = [(F.col("x") - F.lit(cx)) ** 2 + (F.col("y") - F.lit(cy)) ** 2 for cx, cy in c]
        nearest = F.lit(len(c) - 1)
        for i in range(len(c) - 2, -1, -1):
            better = F.lit(True)
            for j in range(i + 1, len(c)):
                better = better & (dist[i] <= dist[j])
            for j in range(i):
                better = better & (dist[i] < dist[j])
            nearest = F.when(better, F.lit(i)).otherwise(nearest)
        stats = {r["k"]: r for r in pts.filter(F.col("hour_start") == F.lit(h)).groupBy(nearest.alias("k")).agg(
            F.count(F.lit(1)).alias("m"), F.avg("x").alias("px"), F.avg("y").alias("py")).collect()}
        for i in range(len(c)):
            kept = w[i] * decay
            if i in stats:
                m = stats[i]["m"]
                c[i] = [(c[i][0] * kept + stats[i]["px"] * m) / (kept + m),
                        (c[i][1] * kept + stats[i]["py"] * m) / (kept + m)]
                w[i] = kept + m
            else:
                w[i] = kept
            rows.append((h, i, float(c[i][0]), float(c[i][1]), float(w[i])))
    pts.unpersist()
    return points.sparkSession.createDataFrame(rows, "hour_start timestamp, centre int, x double, y double, "
                                                     "weight double")


def stream_latency_kmeans(spark: SparkSession, base_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Three play clusters updated hour by hour with forgetting factor 0.5; the fold takes the hours in order."""
    return forgetful_kmeans(kmeans_points(hourly_plays(spark, base_dir, "online-kmeans", files_per_batch)))
