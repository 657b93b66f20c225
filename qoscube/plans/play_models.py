"""Statistics and models over play records.

Every job starts from valid play records, each message once (see
:func:`qoscube.plans.plays.plays`), keeps the rows whose measures it needs as
integers, and fits or evaluates with ``pyspark.ml`` or plain aggregates.
Held-out rows are those whose broker offset is a multiple of five, so the
split is reproducible and needs no random numbers.  Statistics that feed a
transform (means, deviations, a 4 x 4 covariance) are single aggregate rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, IsotonicRegression, LinearRegression
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.times import parse_log_time
from qoscube.plans.plays import plays
from qoscube.sources.logs import read_messages, valid_records

MAX_LATENCY_US = 60_000_000
ATTRIBUTES = ["platform", "device_provider", "fw_version", "content_type"]
SEED = 7
KEY = ["kafka_partition", "msg_offset"]


def play_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return plays(read_messages(spark, base_dir))


def is_test(offset: str = "msg_offset") -> F.Column:
    """Held-out rows: broker offset a multiple of five."""
    return F.pmod(F.col(offset), F.lit(5)) == 0


def _all_integers(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


# --------------------------------------------------------------------------- summary

SUMMARY_FEATURES = {"latency": "latency", "seconds": "seconds", "bytes": "bytes_n", "stall_count": "stall_count"}


def feature_summary(rows: DataFrame) -> DataFrame:
    """Per feature: count, mean, sample variance, extremes, non-zeros, norms and correlation with stalling."""
    r = _all_integers(rows, list(SUMMARY_FEATURES.values()))
    label = F.when(F.col("stall_count") > 0, 1.0).otherwise(0.0)
    r = r.select(label.alias("label"), *[F.col(c).cast("double").alias(f) for f, c in SUMMARY_FEATURES.items()])
    aggs = []
    for f in SUMMARY_FEATURES:
        v = F.col(f)
        corr = F.when((F.stddev_pop(v) > 0) & (F.stddev_pop("label") > 0), F.corr(v, "label"))
        aggs += [F.count(v).alias(f"{f}__n"), F.avg(v).alias(f"{f}__mean"), F.var_samp(v).alias(f"{f}__variance"),
                 F.min(v).alias(f"{f}__min"), F.max(v).alias(f"{f}__max"),
                 F.count_if(v != 0).alias(f"{f}__nonzeros"), F.sum(F.abs(v)).alias(f"{f}__norm_l1"),
                 F.sqrt(F.sum(v * v)).alias(f"{f}__norm_l2"), corr.alias(f"{f}__corr_label")]
    one = r.agg(*aggs)
    stats = ["n", "mean", "variance", "min", "max", "nonzeros", "norm_l1", "norm_l2", "corr_label"]
    per_feature = F.array(*[F.struct(F.lit(f).alias("feature"), *[F.col(f"{f}__{s}").alias(s) for s in stats])
                            for f in SUMMARY_FEATURES])
    out = one.select(F.inline(per_feature))
    return out.select("feature", F.col("n").cast("bigint"), "mean", "variance", "min", "max",
                      F.col("nonzeros").cast("bigint"), "norm_l1", "norm_l2", "corr_label")


def play_feature_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column summary of play measurements and their correlation with stalling."""
    return feature_summary(play_rows(spark, base_dir))


# --------------------------------------------------------------------------- encoders

def _indexers(cols: list[str]) -> list[StringIndexer]:
    # Unseen or null values get the extra "unknown" index; the encoder drops it, so they have no indicator.
    return [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc")
            for c in cols]


def _one_hot(cols: list[str]) -> OneHotEncoder:
    return OneHotEncoder(inputCols=[f"{c}_ix" for c in cols], outputCols=[f"{c}_vec" for c in cols],
                         dropLast=True, handleInvalid="keep")


# --------------------------------------------------------------------------- regression

def latency_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("latency").between(0, MAX_LATENCY_US))


def first_frame_model(rows: DataFrame) -> DataFrame:
    """Elastic-net linear regression of latency on the four attributes; predictions for held-out rows."""
    r = latency_rows(rows).select(*KEY, *ATTRIBUTES, F.col("latency").alias("latency_us"),
                                  F.col("latency").cast("double").alias("label"))
    train, test = r.filter(~is_test()), r.filter(is_test())
    pipe = Pipeline(stages=[*_indexers(ATTRIBUTES), _one_hot(ATTRIBUTES),
                            VectorAssembler(inputCols=[f"{c}_vec" for c in ATTRIBUTES], outputCol="features"),
                            LinearRegression(elasticNetParam=0.5, regParam=0.01, fitIntercept=True)])
    model = pipe.fit(train)
    return model.transform(test).select(*KEY, "latency_us", "prediction")


def first_frame_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted first-frame latency of held-out plays from device and content attributes."""
    return first_frame_model(play_rows(spark, base_dir))


def regression_metrics(pred: DataFrame, y: str = "latency_us", p: str = "prediction") -> DataFrame:
    """MSE, RMSE, MAE, R² and explained variance in one aggregate (variances are computed stably)."""
    yv, pv = F.col(y).cast("double"), F.col(p).cast("double")
    a = pred.agg(F.count(F.lit(1)).alias("n"), F.avg((yv - pv) * (yv - pv)).alias("mse"),
                 F.avg(F.abs(yv - pv)).alias("mae"), F.var_pop(yv).alias("vy"), F.var_pop(pv).alias("vp"),
                 F.avg(yv).alias("my"), F.avg(pv).alias("mp"))
    # Spread of p around mean y = var(p) + (mean p - mean y)².
    spread = F.col("vp") + (F.col("mp") - F.col("my")) * (F.col("mp") - F.col("my"))
    return a.select(F.col("n").cast("bigint"), "mse", F.sqrt("mse").alias("rmse"), "mae",
                    (F.lit(1.0) - F.col("mse") / F.col("vy")).alias("r2"),
                    (spread / F.col("vy")).alias("explained_variance"))


def latency_regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of the first-frame latency predictions."""
    return regression_metrics(first_frame_regression(spark, base_dir))


# --------------------------------------------------------------------------- stall classification

def stall_rows(rows: DataFrame) -> DataFrame:
    """Plays with a readable latency and stall count; label, latency in seconds and bit rate."""
    r = latency_rows(rows).filter(F.col("stall_count").isNotNull())
    mbps = F.when(F.col("bytes_n").isNotNull() & F.col("seconds").isNotNull(),
                  F.col("bytes_n") * 8.0 / F.greatest(F.col("seconds"), F.lit(1)) / 1e6).otherwise(0.0)
    return r.select(*KEY, *ATTRIBUTES, "latency", "seconds",
                    F.when(F.col("stall_count") > 0, 1.0).otherwise(0.0).alias("label"),
                    (F.col("latency") / 1e6).alias("latency_s"), mbps.alias("mbps"))


def stall_scores(rows: DataFrame) -> DataFrame:
    """Logistic probability and linear-SVM margin of stalling for held-out plays."""
    r = stall_rows(rows)
    train, test = r.filter(~is_test()), r.filter(is_test())
    prep = Pipeline(stages=[*_indexers(ATTRIBUTES), _one_hot(ATTRIBUTES), VectorAssembler(
        inputCols=["latency_s", "mbps", *[f"{c}_vec" for c in ATTRIBUTES]], outputCol="features")]).fit(train)
    tr, te = prep.transform(train), prep.transform(test)
    lr = LogisticRegression(regParam=0.01, elasticNetParam=0.0, maxIter=100).fit(tr)
    svm = LinearSVC(regParam=0.01, maxIter=100).fit(tr)
    scored = lr.transform(te).select(*KEY, "label", "features",
                                     vector_to_array("probability")[1].alias("score"))
    return svm.transform(scored).select(*KEY, "label", "score",
                                        vector_to_array("rawPrediction")[1].alias("svm_margin"))


def stall_risk_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stall risk of held-out plays by logistic regression and a linear SVM."""
    return stall_scores(play_rows(spark, base_dir))


def stall_tree_scores(rows: DataFrame) -> DataFrame:
    """Decision tree, random forest and boosted-tree probabilities of stalling for held-out plays."""
    r = stall_rows(rows)
    train, test = r.filter(~is_test()), r.filter(is_test())
    prep = Pipeline(stages=[*_indexers(ATTRIBUTES), VectorAssembler(
        inputCols=["latency_s", "mbps", *[f"{c}_ix" for c in ATTRIBUTES]], outputCol="features")]).fit(train)
    # Categorical features need a bin per category (plus the unknown one).
    bins = max(32, max(len(m.labelsArray[0]) + 1 for m in prep.stages[:len(ATTRIBUTES)]))
    tr, te = prep.transform(train).persist(), prep.transform(test)
    models = {
        "tree_prob": DecisionTreeClassifier(maxDepth=5, maxBins=bins, seed=SEED),
        "forest_prob": RandomForestClassifier(numTrees=20, maxDepth=5, maxBins=bins, seed=SEED),
        "boosted_prob": GBTClassifier(maxIter=20, maxDepth=3, maxBins=bins, seed=SEED),
    }
    out = te.select(*KEY, "label", "features")
    for name, est in models.items():
        fitted = est.fit(tr)
        out = fitted.transform(out).select(*out.columns, vector_to_array("probability")[1].alias(name))
    return out.select(*KEY, "label", "tree_prob", "forest_prob", "boosted_prob")


def stall_risk_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stall probability of held-out plays by a tree, a forest and boosted trees."""
    return stall_tree_scores(play_rows(spark, base_dir))


def binary_report(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC and PR areas (trapezoids over every distinct score) and the best F1 threshold.

    Scores are first reduced to (score, positives, negatives); running totals
    over descending scores use :func:`qoscube.operators.ranking.running_sums`,
    which spreads the sort over all tasks.  With tp, fp the totals at a
    threshold and pos, neg its own counts, the ROC trapezoid is
    neg · (2 tp - pos) / (2 P N) and the PR trapezoid pos / P times the mean of
    this and the previous precision.
    """
    from qoscube.operators.ranking import running_sums

    per = scored.groupBy(F.col(score).alias("t")).agg(
        F.sum(F.when(F.col(label) > 0.5, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) > 0.5, 0).otherwise(1)).cast("bigint").alias("neg"))
    cum = running_sums(per, [F.col("t").desc()], ["pos", "neg"])
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    p_all, n_all = float(totals["P"] or 0), float(totals["N"] or 0)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    prec = tp / (tp + fp)
    prev_tp, prev_fp = tp - F.col("pos"), fp - F.col("neg")
    prev_prec = F.when(prev_tp + prev_fp == 0, prec).otherwise(prev_tp / (prev_tp + prev_fp))
    recall = tp / F.lit(p_all)
    f1 = F.when(prec + recall > 0, 2 * prec * recall / (prec + recall)).otherwise(0.0)
    parts = cum.select("t", (F.col("neg") * (2 * tp - F.col("pos")) / F.lit(2 * p_all * n_all)).alias("roc"),
                       (F.col("pos") / F.lit(p_all) * (prec + prev_prec) / 2).alias("pr"), f1.alias("f1"))
    return parts.agg(F.sum("roc").alias("auc_roc"), F.sum("pr").alias("auc_pr"),
                     F.max_by(F.struct("f1", "t"), F.struct("f1", "t")).alias("best")).select(
        "auc_roc", "auc_pr", F.col("best.f1").alias("best_f1"), F.col("best.t").cast("double").alias("best_threshold"))


def stall_risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC and PR areas and the best F1 threshold of the logistic stall scores."""
    return binary_report(stall_risk_logistic(spark, base_dir))


def isotonic_stall_curve(rows: DataFrame) -> DataFrame:
    """Non-decreasing stall probability by latency: pooled per latency, then a weighted isotonic fit."""
    r = stall_rows(rows)
    pooled = r.groupBy(F.col("latency_s")).agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double")
                                               .alias("w"))
    pooled = VectorAssembler(inputCols=["latency_s"], outputCol="features").transform(pooled)
    model = IsotonicRegression(isotonic=True, weightCol="w").fit(pooled)
    return model.transform(pooled).select(F.col("latency_s").cast("double"), F.col("prediction").alias("fitted"))


def stall_vs_latency_isotonic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monotone stall probability as a function of first-frame latency."""
    return isotonic_stall_curve(play_rows(spark, base_dir))


# --------------------------------------------------------------------------- survival

def first_stall_times(messages: DataFrame, rows: DataFrame) -> DataFrame:
    """Per play: seconds to the first stall at or after start (observed) or the play length (censored)."""
    p = rows.filter(F.col("start_ts").isNotNull() & (F.col("seconds") > 0))
    first = p.groupBy("play_id").agg(F.min_by(F.struct("start_ts", "seconds", "latency", "device_provider"),
                                              "msg_offset").alias("f"))
    p = first.select("play_id", "f.*")
    stalls = valid_records(messages, "qos_stall").select(
        "play_id", parse_log_time(F.col("stall_start")).alias("stall_ts")).filter(F.col("stall_ts").isNotNull())
    j = p.join(stalls, "play_id", "left").filter(F.col("stall_ts").isNull() | (F.col("stall_ts") >= F.col("start_ts")))
    firsts = j.groupBy("play_id", "start_ts", "seconds", "latency", "device_provider").agg(
        F.min("stall_ts").alias("stall_ts"))
    # Plays whose only stalls come before the start still count, censored.
    p = p.join(firsts.select("play_id", "stall_ts"), "play_id", "left")
    gap = F.unix_micros("stall_ts") - F.unix_micros("start_ts")
    return p.select("play_id", F.coalesce(gap / 1e6, F.col("seconds").cast("double")).alias("time_s"),
                    F.col("stall_ts").isNotNull().alias("observed"),
                    F.coalesce(F.col("latency") / 1e6, F.lit(0.0)).alias("latency_s"), "device_provider")


def stall_time_model(messages: DataFrame, rows: DataFrame) -> DataFrame:
    """Weibull accelerated-failure-time fit; predicted median and 90th percentile per play."""
    t = first_stall_times(messages, rows).withColumn("censor", F.col("observed").cast("double"))
    # The survival likelihood needs positive times; a stall in the start second is fitted at 1 ms.
    t = t.withColumn("fit_time", F.greatest(F.col("time_s"), F.lit(1e-3)))
    prep = Pipeline(stages=[*_indexers(["device_provider"]), _one_hot(["device_provider"]),
                            VectorAssembler(inputCols=["latency_s", "device_provider_vec"], outputCol="features")])
    aft = AFTSurvivalRegression(labelCol="fit_time", censorCol="censor", quantileProbabilities=[0.5, 0.9],
                                quantilesCol="q", maxIter=200)
    model = Pipeline(stages=[prep, aft]).fit(t)
    q = vector_to_array("q")
    return model.transform(t).select("play_id", "time_s", "observed", q[0].alias("pred_median"),
                                     q[1].alias("pred_q90"))


def time_to_first_stall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time to first stall, censored at play end, with predicted median and 90th percentile."""
    m = read_messages(spark, base_dir)
    return stall_time_model(m, plays(m))


# --------------------------------------------------------------------------- scaling, clusters, mixtures

def _stats_row(df: DataFrame, cols: list[str]):
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd"),
                 F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs).first()


def standardised(df: DataFrame, cols: list[str], stats=None) -> F.Column:
    """(x - mean) / sample deviation per column, 0 where the deviation is 0 or undefined."""
    s = stats or _stats_row(df, cols)
    parts = []
    for c in cols:
        sd = s[f"{c}_sd"]
        parts.append(F.lit(0.0) if not sd else (F.col(c) - F.lit(s[f"{c}_mean"])) / F.lit(sd))
    return F.array(*[p.cast("double") for p in parts])


def scaled_features(rows: DataFrame) -> DataFrame:
    """Standard, min-max, unit-length, degree-2 and cosine-transform versions of [latency, seconds, stalls]."""
    cols = ["x1", "x2", "x3"]
    r = _all_integers(rows, ["latency", "seconds", "stall_count"]).select(
        *KEY, F.col("latency").cast("double").alias("x1"), F.col("seconds").cast("double").alias("x2"),
        F.col("stall_count").cast("double").alias("x3"))
    s = _stats_row(r, cols)
    minmax = []
    for c in cols:
        lo, hi = s[f"{c}_min"], s[f"{c}_max"]
        minmax.append(F.lit(0.5) if lo == hi else (F.col(c) - F.lit(lo)) / F.lit(hi - lo))
    x1, x2, x3 = (F.col(c) for c in cols)
    norm = F.sqrt(x1 * x1 + x2 * x2 + x3 * x3)
    unit = [F.when(norm > 0, F.col(c) / norm).otherwise(0.0) for c in cols]
    poly2 = [x1, x1 * x1, x2, x1 * x2, x2 * x2, x3, x1 * x3, x2 * x3, x3 * x3]
    n = len(cols)
    dct = []
    for k in range(n):
        scale = math.sqrt(1.0 / n) if k == 0 else math.sqrt(2.0 / n)
        term = sum((F.col(c) * F.lit(math.cos(math.pi / n * (i + 0.5) * k)) for i, c in enumerate(cols)),
                   F.lit(0.0))
        dct.append(term * F.lit(scale))
    return r.select(*KEY, standardised(r, cols, s).alias("standard"), F.array(*minmax).alias("minmax"),
                    F.array(*unit).alias("unit"), F.array(*poly2).alias("poly2"), F.array(*dct).alias("dct"))


def play_feature_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled play feature vectors, one row per play record."""
    return scaled_features(play_rows(spark, base_dir))


def play_clustering(rows: DataFrame, k: int = 4, seeds: tuple[int, ...] = (1, 2, 3, 4)) -> DataFrame:
    """k-means (best of a few seeds, run to convergence) and bisecting k-means on standardised measures."""
    cols = ["latency", "seconds", "bytes_n"]
    r = _all_integers(rows, ["latency", "seconds", "bytes_n", "stall_count"]).select(
        *KEY, *[F.col(c).cast("double").alias(c) for c in cols])
    r = r.select(*KEY, standardised(r, cols).alias("z"))
    from pyspark.ml.functions import array_to_vector
    data = r.select(*KEY, array_to_vector("z").alias("features")).persist()
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=200, tol=1e-12).fit(data)
        cost = model.summary.trainingCost
        if best is None or cost < best[1]:
            best = (model, cost)
    model, cost = best
    bisect = BisectingKMeans(k=k, seed=SEED).fit(data)
    out = model.transform(data).withColumnRenamed("prediction", "cluster")
    out = bisect.setPredictionCol("cluster_bisecting").transform(out)
    return out.select(*KEY, F.col("cluster").cast("int"), F.lit(float(cost)).alias("cost"),
                      F.col("cluster_bisecting").cast("int"))


def play_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four clusters of plays by k-means and by bisecting k-means."""
    return play_clustering(play_rows(spark, base_dir))


def latency_mixture_fit(rows: DataFrame, k: int = 2) -> DataFrame:
    """Two-component Gaussian mixture of log latency, components ordered by mean."""
    r = rows.filter(F.col("latency").between(1, MAX_LATENCY_US)).select(F.log(F.col("latency")).alias("x"))
    data = VectorAssembler(inputCols=["x"], outputCol="features").transform(r)
    model = GaussianMixture(k=k, tol=0.01, maxIter=100, seed=SEED).fit(data)
    # k components: weights, means and variances are read off the fitted model.
    comps = [(float(w), float(g.mean[0]), float(g.cov.toArray()[0, 0]))
             for w, g in zip(model.weights, model.gaussians)]
    table = rows.sparkSession.createDataFrame(comps, "weight double, mean double, variance double")
    return table.select(F.row_number().over(Window.orderBy("mean")).cast("int").alias("component"),
                        "weight", "mean", "variance")


def latency_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaussian mixture of log first-frame latency."""
    return latency_mixture_fit(play_rows(spark, base_dir))


# --------------------------------------------------------------------------- selection, components, similarity

SELECTION_ATTRIBUTES = {"platform": "platform", "device_provider": "device_provider", "province": "province",
                        "fw_version": "fw_version", "content_type": "content_type"}


def chi_square_selection(rows: DataFrame, keep: int = 2) -> DataFrame:
    """Pearson chi-square of each attribute against stalling; the ``keep`` most associated are selected."""
    names = list(SELECTION_ATTRIBUTES)
    r = rows.filter(F.col("stall_count").isNotNull()).select(
        *names, F.when(F.col("stall_count") > 0, 1.0).otherwise(0.0).alias("label"))
    idx = Pipeline(stages=[StringIndexer(inputCols=names, outputCols=[f"{c}_ix" for c in names],
                                         handleInvalid="keep"),
                           VectorAssembler(inputCols=[f"{c}_ix" for c in names], outputCol="features")]).fit(r)
    test = ChiSquareTest.test(idx.transform(r), "features", "label", flatten=True)
    spark = rows.sparkSession
    lookup = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "featureIndex int, attribute string")
    res = test.join(F.broadcast(lookup), "featureIndex").select(
        "attribute", F.col("statistic").cast("double"), F.col("degreesOfFreedom").cast("int").alias("dof"),
        F.col("pValue").cast("double").alias("p_value"))
    w = Window.orderBy(F.col("p_value"), F.col("statistic").desc(), F.col("attribute"))
    return res.withColumn("selected", F.row_number().over(w) <= keep)


def stall_feature_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square association of play attributes with stalling."""
    return chi_square_selection(play_rows(spark, base_dir))


def principal_components(rows: DataFrame, k: int = 2) -> DataFrame:
    """Top principal components of standardised [latency, seconds, bytes, stalls].

    The covariance of standardised columns is their correlation matrix, taken
    in one aggregate; its 4 x 4 eigen-decomposition runs on the driver.
    """
    cols = ["latency", "seconds", "bytes_n", "stall_count"]
    r = _all_integers(rows, cols).select(*[F.col(c).cast("double").alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    a = r.agg(F.count(F.lit(1)).alias("n"), *[F.corr(cols[i], cols[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
    n = a["n"]
    corr = np.eye(len(cols))
    for i, j in pairs:
        v = a[f"c{i}{j}"]
        corr[i, j] = corr[j, i] = 0.0 if v is None or math.isnan(v) else v
    values, vectors = np.linalg.eigh(corr)
    order = np.argsort(values)[::-1][:k]
    out = []
    for rank, idx in enumerate(order, start=1):
        vec = vectors[:, idx]
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        lam = float(values[idx])
        out.append((rank, lam, lam / float(values.sum()), math.sqrt(max(lam, 0.0) * (n - 1)),
                    [float(x) for x in vec]))
    return rows.sparkSession.createDataFrame(
        out, "component int, variance double, explained_ratio double, singular_value double, loadings array<double>")


def play_features_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Principal components of standardised play measurements."""
    return principal_components(play_rows(spark, base_dir))


PROGRAMME_CODE = r"PRG[0-9A-Fa-f]{8}"


def programme_code(url: F.Column) -> F.Column:
    """First 'PRG' + 8 hex digits in a url, null when absent."""
    code = F.regexp_extract(url, PROGRAMME_CODE, 0)
    return F.when(code != "", code)


def platform_similarity(rows: DataFrame) -> DataFrame:
    """Cosine similarity of platform columns in the programme x platform play-count matrix."""
    cells = (rows.select(programme_code(F.col("url")).alias("programme"), "platform")
             .filter(F.col("programme").isNotNull())
             .groupBy("programme", "platform").agg(F.count(F.lit(1)).cast("double").alias("c"))).persist()
    norms = cells.groupBy("platform").agg(F.sqrt(F.sum(F.col("c") * F.col("c"))).alias("norm"))
    a = cells.select("programme", F.col("platform").alias("platform_a"), F.col("c").alias("ca"))
    b = cells.select("programme", F.col("platform").alias("platform_b"), F.col("c").alias("cb"))
    dots = (a.join(b, "programme").filter(F.col("platform_a") < F.col("platform_b"))
            .groupBy("platform_a", "platform_b").agg(F.sum(F.col("ca") * F.col("cb")).alias("dot")))
    # Every pair of platforms appears, with 0 when they share no programme.
    na = norms.select(F.col("platform").alias("platform_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("platform").alias("platform_b"), F.col("norm").alias("nb"))
    pairs = na.join(nb, F.col("platform_a") < F.col("platform_b"))
    return pairs.join(dots, ["platform_a", "platform_b"], "left").select(
        "platform_a", "platform_b", (F.coalesce("dot", F.lit(0.0)) / (F.col("na") * F.col("nb"))).alias("cosine"))


def platform_column_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity between content platforms by programme plays."""
    return platform_similarity(play_rows(spark, base_dir))
