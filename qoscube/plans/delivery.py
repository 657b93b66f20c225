"""Where delivery suffers: outages of edge nodes, groups of devices that stall, and traffic by province."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.numbers import WIDE, parse_integer
from qoscube.functions.times import parse_log_time
from qoscube.operators.cube import ALL, kpi_cube
from qoscube.operators.ranking import with_next
from qoscube.sources.logs import read_messages, valid_records

WEEK = (dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc))
WINDOW_S = 900
SLOT_S = 300
DEVIATIONS = 3
LEAST_PROBES = 2
GROUP_DIMS = ["province", "platform", "device_provider", "fw_version"]


def _seconds(span: tuple[dt.datetime, dt.datetime]) -> tuple[int, int]:
    return int(span[0].timestamp()), int(span[1].timestamp())


def outage_incidents(messages: DataFrame, span: tuple[dt.datetime, dt.datetime] = WEEK) -> DataFrame:
    """Stretches of quarter-hours in which an edge node had far more failed plays than usual.

    A window is bad if its failures exceed the node's mean by more than three standard deviations, quiet windows
    included, and came from two devices or more. Both sides are compared in whole numbers, so no window is bad or good by rounding.
    """
    start, end = _seconds(span)
    windows = -(-(end - start) // WINDOW_S)
    at = parse_log_time(F.col("start_time")).cast("long")
    place = ["edge_node", "window"]
    cells = (valid_records(messages, "qos_failure").filter((at >= start) & (at < end))
             .groupBy("edge_node", F.floor((at - start) / WINDOW_S).alias("window"), "probe_id", "status_code")
             .agg(F.count("*").alias("n")).persist())
    failures = cells.groupBy(*place).agg(F.sum("n").alias("n"), F.count_distinct("probe_id").alias("probes"))
    wide = F.col("n").cast(WIDE)
    norms = failures.groupBy("edge_node").agg(F.sum(wide).cast(WIDE).alias("total"), F.sum(wide * wide).cast(WIDE).alias("squares"))
    above = (F.col("n") * windows - F.col("total")).cast(WIDE)
    spread = (F.col("squares") * windows - F.col("total") * F.col("total")).cast(WIDE)
    bad = failures.join(norms, "edge_node").filter(
        (F.col("probes") >= LEAST_PROBES) & (above > 0) & (above * above > spread * DEVIATIONS ** 2))
    # Neighbouring windows share their number less their rank; a node has at most the range's windows.
    run = F.col("window") - F.row_number().over(Window.partitionBy("edge_node").orderBy("window"))
    inside = cells.join(bad.select(*place, run.alias("run"), (F.col("total").cast("double") / windows).alias("baseline")), place)
    incident = ["edge_node", "run", "baseline"]
    status = (inside.groupBy(*incident, "status_code").agg(F.sum("n").alias("n")).groupBy(*incident)
              .agg(F.min_by("status_code", F.struct(-F.col("n"), "status_code")).alias("top_status")))
    second = lambda window: F.timestamp_seconds(F.lit(start) + window * WINDOW_S)
    return (inside.groupBy(*incident).agg(second(F.min("window")).alias("start_at"), second(F.max("window") + 1).alias("end_at"),
                                          F.sum("n").alias("failures"), F.count_distinct("probe_id").alias("probes"))
            .join(status, incident).select("edge_node", "start_at", "end_at", "failures", "probes", "baseline", "top_status"))


def edge_outage_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of each delivery edge node, with the devices hit and the most frequent status."""
    return outage_incidents(read_messages(spark, base_dir))


def hot_groups(messages: DataFrame, least_plays: int = 50, least_lift: Fraction = Fraction(3, 2)) -> DataFrame:
    """The broadest groups of devices whose plays stall at least ``least_lift`` times as often as all plays.

    A group fixes one to four of province, platform, maker and firmware. It is left out if a group that fixes only
    some of the same values is hot too.
    """
    stalled = F.coalesce(parse_integer("stall_count") > 0, F.lit(False))
    leaf = (valid_records(messages, "qos_play", once=False).groupBy("play_id", *GROUP_DIMS)
            .agg(F.max(stalled).alias("stalled")))
    groups = (kpi_cube(leaf, ["play_id"], GROUP_DIMS, [F.max("stalled").alias("stalled")]).groupBy(*GROUP_DIMS, "gid")
              .agg(F.count("*").alias("plays"), F.count_if("stalled").alias("stalled_plays")).persist())
    everything = (1 << len(GROUP_DIMS)) - 1
    whole = groups.filter(F.col("gid") == everything).select(F.col("plays").alias("all_plays"), F.col("stalled_plays").alias("all_stalled"))
    exact = lambda a, b, factor: F.col(a).cast(WIDE) * F.col(b) * factor
    share = F.col("stalled_plays") / F.col("plays")
    hot = (groups.filter((F.col("gid") != everything) & (F.col("plays") >= least_plays))
           .join(F.broadcast(whole), F.col("all_stalled") > 0)  # one row
           .filter(exact("stalled_plays", "all_plays", least_lift.denominator) >= exact("all_stalled", "plays", least_lift.numerator))
           .select(*GROUP_DIMS, "gid", "plays", "stalled_plays", share.alias("stall_share"),
                   (share / (F.col("all_stalled") / F.col("all_plays"))).alias("lift")))
    bits = {c: 1 << i for i, c in enumerate(reversed(GROUP_DIMS))}
    broader = F.explode(F.filter(F.array(*map(F.lit, range(1, everything))), lambda g: (g != F.col("gid")) & (g.bitwiseAND(F.col("gid")) == F.col("gid"))))
    key = [*GROUP_DIMS, "gid"]
    wider = hot.select(*key, broader.alias("wider")).select(
        F.struct(*key).alias("group"), F.col("wider").alias("gid"),
        *[F.when(F.col("wider").bitwiseAND(F.lit(bit)) != 0, ALL).otherwise(F.col(c)).alias(c) for c, bit in bits.items()])
    inner = wider.join(hot.select(*key), key, "left_semi").select("group.*").distinct()
    return hot.join(inner, key, "left_anti")


def stall_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broadest groups by province, platform, maker and firmware that stall clearly more than the whole network."""
    return hot_groups(read_messages(spark, base_dir))


def province_traffic(messages: DataFrame, span: tuple[dt.datetime, dt.datetime] = WEEK) -> DataFrame:
    """Total, peak and 95th-percentile traffic of five minutes per province; slots without traffic count as 0.

    A sample delivers what its play's byte counter grew by since the play's sample before, or the whole counter if it fell.
    """
    start, end = _seconds(span)
    slots = -(-(end - start) // SLOT_S)
    order = ["play_id", "at", "counter", "province"]
    samples = (valid_records(messages, "qos_sample")
               .select("play_id", parse_log_time(F.col("sample_time")).cast("long").alias("at"), parse_integer("bytes").alias("counter"), "province")
               .filter((F.col("counter") >= 0) & (F.col("at") < end)))
    # Each counter counts in its own slot, and is taken off again where the play's next sample goes on from it.
    goes_on = (F.col("next.play_id") == F.col("play_id")) & (F.col("next.counter") >= F.col("counter"))
    part = lambda province, at, amount: F.struct(F.col(province).alias("province"), F.col(at).alias("at"), amount.cast(WIDE).alias("bytes"))
    parts = F.array(part("province", "at", F.col("counter")), F.when(goes_on, part("next.province", "next.at", -F.col("counter"))))
    slot = F.floor((F.col("at") - start) / SLOT_S)
    totals = (with_next(samples, order).select(F.inline(F.array_compact(parts))).filter(F.col("at") >= start)
              .groupBy("province", slot.alias("slot")).agg(F.sum("bytes").cast("long").alias("bytes")))
    # A province has at most the range's slots. So many of them may lie above the percentile:
    above = slots - -(-slots * 95 // 100)
    ranked = F.sort_array(F.collect_list("bytes"), asc=False)
    return totals.groupBy("province").agg(
        F.sum("bytes").alias("total_bytes"), F.max("bytes").alias("peak_bytes"),
        F.timestamp_seconds(F.lit(start) + F.max_by("slot", F.struct("bytes", -F.col("slot"))) * SLOT_S).alias("peak_slot"),
        F.coalesce(F.get(ranked, F.lit(above)), F.lit(0)).alias("p95_bytes"))


def traffic_p95_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic figures per province for settling delivery costs."""
    return province_traffic(read_messages(spark, base_dir))
