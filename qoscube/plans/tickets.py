"""Jobs over customer-care tickets: calendar roll-up, device matching and
telemetry JSON import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.sources.tables import read_table

INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "care_tickets")


def calendar_rollup(df: DataFrame) -> DataFrame:
    """Tickets by (year, month, day), (year, month), (year) and in total."""
    t = df.select(F.year("opened_at").alias("year"), F.month("opened_at").alias("month"),
                  F.dayofmonth("opened_at").alias("day"), "closed_at",
                  ((F.unix_micros("closed_at") - F.unix_micros("opened_at")) / 3_600_000_000).alias("h"))
    r = t.rollup("year", "month", "day").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_if(F.col("closed_at").isNull()).alias("open_tickets"),
        F.avg("h").alias("avg_hours_to_close"),
        (F.grouping("year") + F.grouping("month") + F.grouping("day")).alias("level"))
    return r.select("year", "month", "day", F.col("level").cast("int"), F.col("tickets").cast("bigint"),
                    F.col("open_tickets").cast("bigint"), "avg_hours_to_close")


# The calendar roll-up as plain SQL over the table ``care_tickets`` (times stored in UTC).
TICKET_CALENDAR_ROLLUP_SQL = """
WITH t AS (
    SELECT year(opened_at) AS year, month(opened_at) AS month, day(opened_at) AS day, closed_at,
           epoch_us(closed_at - opened_at) / 3600000000.0 AS hours
    FROM care_tickets)
SELECT year, month, day, CAST(grouping(year) + grouping(month) + grouping(day) AS INTEGER) AS level,
       CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) AS open_tickets,
       avg(hours) AS avg_hours_to_close
FROM t
GROUP BY ROLLUP (year, month, day)
"""


def ticket_calendar_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Care tickets rolled up by year, month and day of opening."""
    return calendar_rollup(tickets(spark, base_dir))


def ticket_device_match(t: DataFrame, devices: DataFrame) -> DataFrame:
    """Full outer match of tickets and devices on exact probe id (null matches nothing)."""
    d = devices.select(F.col("probe_id").alias("device_probe_id"), "platform", "device_provider")
    tt = t.select("ticket_id", F.col("probe_id").alias("ticket_probe_id"), "category")
    j = tt.join(d, tt["ticket_probe_id"] == d["device_probe_id"], "full")
    return j.select("ticket_id", "ticket_probe_id", "device_probe_id", "platform", "device_provider", "category")


# The outer match as plain SQL over ``care_tickets`` and ``probe_devices``.
TICKET_DEVICE_OUTER_JOIN_SQL = """
SELECT t.ticket_id, t.probe_id AS ticket_probe_id, d.probe_id AS device_probe_id, d.platform, d.device_provider,
       t.category
FROM care_tickets t FULL OUTER JOIN probe_devices d ON t.probe_id = d.probe_id
"""


def ticket_device_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickets and devices matched on probe id, unmatched sides kept."""
    return ticket_device_match(tickets(spark, base_dir), read_table(spark, base_dir, "probe_devices"))


TELEMETRY = {"app": ("string", ("STRING",)), "err": ("string", ("STRING",)), "fw": ("string", ("STRING",)),
             "retries": ("bigint", INTEGRAL_TYPES)}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def telemetry_fields(df: DataFrame) -> DataFrame:
    """Typed fields of the app telemetry JSON; malformed texts are flagged, not fatal.

    A text is parsed only when it is one complete JSON object.  A field of the
    wrong JSON type, a JSON null or a missing key gives null; of a repeated key
    the last value counts.
    """
    t = df.filter(F.col("context_json").isNotNull())
    # The parser stops after the first value.  Text behind it breaks the object or the list put around it.
    fields = ", ".join(f"{name}: variant" for name in TELEMETRY)
    inside = F.from_json(F.concat(F.lit('{"t":'), "context_json", F.lit("}")), f"t struct<{fields}>", STRICT_JSON)["t"]
    alone = F.size(F.from_json(F.concat(F.lit("["), "context_json", F.lit("]")), "array<string>", STRICT_JSON)) == 1
    t = t.select("ticket_id", F.when(alone, inside).alias("t"))

    def typed(name: str) -> F.Column:
        cast, kinds = TELEMETRY[name]
        value = F.col("t")[name]
        return F.when(F.schema_of_variant(value).isin(*kinds), F.try_variant_get(value, "$", cast)).alias(name)

    return t.select("ticket_id", *map(typed, TELEMETRY), F.col("t").isNull().alias("corrupt"))


def ticket_json_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed telemetry of care tickets with a corrupt flag."""
    return telemetry_fields(tickets(spark, base_dir))
