"""Which devices will open a care ticket soon, so that care can act first."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import RFormula
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import integer_or_zero
from qoscube.session import checkpoint_root
from qoscube.sources.logs import read_messages, valid_records
from qoscube.sources.tables import read_table

FORECAST_AT = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
AHEAD = dt.timedelta(hours=48)
#: How far back from a moment messages tell about a device.
HISTORY = dt.timedelta(days=3)
KINDS = ["device_provider", "platform", "province", "fw_version"]
SIGNALS = ["plays", "stalled_plays", "stalls", "failures", "tickets"]


def signals(messages: DataFrame, tickets: DataFrame) -> DataFrame:
    """What happened to devices and when it was known: ``probe_id``, ``at`` and one of ``SIGNALS`` as ``signal``."""
    of = lambda topic: valid_records(messages, topic)
    rows = lambda df, name, at="received_at": df.select("probe_id", F.col(at).alias("at"), F.lit(name).alias("signal"))
    plays = of("qos_play").withColumn("signal", F.explode(F.array_compact(F.array(
        F.lit("plays"), F.when(integer_or_zero("stall_count") > 0, "stalled_plays"))))).select("probe_id", F.col("received_at").alias("at"), "signal")
    return plays.union(rows(of("qos_stall"), "stalls")).union(rows(of("qos_failure"), "failures")).union(rows(tickets, "tickets", "opened_at"))


def device_states(devices: DataFrame, happened: DataFrame, tickets: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """A row per device and moment: its ``KINDS``, its ``SIGNALS`` from the time before, and whether it ``opened`` a ticket in the time ahead."""
    counts = happened.select("probe_id", "signal", "at", F.explode(F.array(*map(F.lit, moments))).alias("moment")) \
        .filter((F.col("at") < F.col("moment")) & ((F.col("at") >= F.col("moment") - F.lit(HISTORY)) | (F.col("signal") == "tickets"))) \
        .groupBy("probe_id", "moment").agg(*[F.log1p(F.count_if(F.col("signal") == s)).alias(s) for s in SIGNALS])
    ahead = tickets.select("probe_id", "opened_at", F.explode(F.array(*map(F.lit, moments))).alias("moment")) \
        .filter((F.col("opened_at") >= F.col("moment")) & (F.col("opened_at") < F.col("moment") + F.lit(AHEAD))) \
        .select("probe_id", "moment", F.lit(True).alias("opened")).distinct()
    key = ["probe_id", "moment"]
    kinds = [F.coalesce(F.nullif(F.lower(F.trim(c)), F.lit("")), F.lit("unknown")).alias(c) for c in KINDS]
    return (devices.select("probe_id", *kinds, F.explode(F.array(*map(F.lit, moments))).alias("moment"))
            .join(counts, key, "left").join(ahead, key, "left").fillna(0.0, SIGNALS).fillna(False, ["opened"]))


def forecast(devices: DataFrame, messages: DataFrame, tickets: DataFrame, at: dt.datetime = FORECAST_AT) -> DataFrame:
    """Each registered device's ``risk`` of opening a ticket within 48 hours from ``at``, and whether it ``opened`` one.

    The model learns from devices as they were 48 hours earlier and the tickets opened since, so nothing from
    ``at`` on can change a risk. If no device or every device opened one, all share that rate as their risk.
    """
    checkpoint_root(devices.sparkSession)
    states = device_states(devices, signals(messages, tickets), tickets, [at - AHEAD, at]).checkpoint()
    past = states.filter(F.col("moment") < F.lit(at)).withColumn("asked", F.col("opened").cast("double"))
    now = states.filter(F.col("moment") == F.lit(at))
    rate = past.agg(F.avg("asked")).first()[0]
    if not rate or rate == 1:
        return now.select("probe_id", F.lit(rate or 0.0).alias("risk"), "opened")
    # Makers, versions and so on that the past didn't show get a category of their own.
    described = RFormula(formula=f"asked ~ {' + '.join(KINDS + SIGNALS)}", handleInvalid="keep").fit(past)
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(described.transform(past))
    return model.transform(described.transform(now)).select("probe_id", vector_to_array("probability")[1].alias("risk"), "opened")


def ranking_quality(risks: DataFrame) -> float:
    """Area under the ROC curve of ``risk`` against ``opened``."""
    return BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(risks.select("risk", F.col("opened").cast("double").alias("label")))


def ticket_risk_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk of a care ticket in the next two days for every registered device; the area under the ROC curve is logged."""
    risks = forecast(read_table(spark, base_dir, "probe_devices"), read_messages(spark, base_dir), read_table(spark, base_dir, "care_tickets")).persist()
    logging.getLogger(__name__).info("area under the ROC curve: %.3f", ranking_quality(risks))
    return risks
