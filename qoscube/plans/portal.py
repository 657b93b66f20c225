"""Jobs over the guide portal's access log (combined log format)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.sources.tables import read_table

# Strict access-log line with an IPv4 client, as the access statistics read it:
# ip, identity, user, [time +hhmm], "request", status, bytes or '-', "referrer", "agent", rest.
IPV4_LINE = r'^([0-9.]+) (\S+) (\S+) \[([^\]]* [+-][0-9]{4})\] "(.*?)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"'
# Combined log format with any client text and a "METHOD path protocol" request.
COMBINED_LINE = (r'^(\S+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} \+0000)\] '
                 r'"(\S+) (\S+) (\S+)" ([0-9]{3}) ([0-9]+|-) "(.*?)" "(.*?)"')
COMBINED_FIELDS = ["client", "identity", "user_name", "time_text", "method", "target", "protocol",
                   "status_text", "bytes_text", "referrer", "agent"]
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _bytes(text: Column) -> Column:
    return F.when(text == "-", F.lit(0)).otherwise(text.try_cast("bigint"))


def access_stats(log: DataFrame) -> DataFrame:
    """Requests and bytes per (ip, user, request); anonymous and unreadable lines share a null key."""
    line = F.col("line")
    ok = F.coalesce(line.rlike(IPV4_LINE), F.lit(False))
    user = F.regexp_extract(line, IPV4_LINE, 3)
    keyed = ok & (F.lower(user) != "-")
    rows = log.select(
        F.when(keyed, F.regexp_extract(line, IPV4_LINE, 1)).alias("ip"),
        F.when(keyed, user).alias("user_name"),
        F.when(keyed, F.regexp_extract(line, IPV4_LINE, 5)).alias("request"),
        F.when(ok, _bytes(F.regexp_extract(line, IPV4_LINE, 7))).otherwise(F.lit(0)).alias("b"))
    return rows.groupBy("ip", "user_name", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("b").cast("bigint").alias("total_bytes"))


# The same statistics as plain SQL over ``portal_access_log``, using the same line pattern.
PORTAL_ACCESS_STATS_SQL = """
WITH p AS (
    SELECT coalesce(regexp_matches(line, '@LINE@'), false) AS ok,
           regexp_extract(line, '@LINE@', 1) AS ip, regexp_extract(line, '@LINE@', 3) AS user_name,
           regexp_extract(line, '@LINE@', 5) AS request, regexp_extract(line, '@LINE@', 7) AS bytes_text
    FROM portal_access_log),
k AS (
    SELECT ok AND lower(user_name) <> '-' AS keyed, ip, user_name, request,
           CASE WHEN NOT ok THEN 0 WHEN bytes_text = '-' THEN 0 ELSE TRY_CAST(bytes_text AS BIGINT) END AS b
    FROM p)
SELECT CASE WHEN keyed THEN ip END AS ip, CASE WHEN keyed THEN user_name END AS user_name,
       CASE WHEN keyed THEN request END AS request, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(b) AS BIGINT) AS total_bytes
FROM k
GROUP BY 1, 2, 3
""".replace("@LINE@", IPV4_LINE)


def portal_access_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request count and bytes per client ip, user and request."""
    return access_stats(read_table(spark, base_dir, "portal_access_log"))


def parse_requests(log: DataFrame) -> DataFrame:
    """Lines matching the combined log format, split into named fields (others dropped)."""
    line = F.col("line")
    parsed = log.filter(F.coalesce(line.rlike(COMBINED_LINE), F.lit(False))).select(
        "server", *[F.regexp_extract(line, COMBINED_LINE, i + 1).alias(n) for i, n in enumerate(COMBINED_FIELDS)])
    return parsed.withColumn("request_ts", F.try_to_timestamp(F.col("time_text"), F.lit(TIME_FORMAT))) \
                 .withColumn("path", F.split(F.col("target"), "[?]", 2)[0]) \
                 .withColumn("status", F.col("status_text").try_cast("int")) \
                 .withColumn("bytes", _bytes(F.col("bytes_text")))


def bytes_by_ip_prefix(log: DataFrame, width: int = 10) -> DataFrame:
    """Bytes served and requests by the first ``width`` characters of the client address."""
    p = parse_requests(log)
    return p.groupBy(F.substring("client", 1, width).alias("prefix")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))


# Bytes by client prefix as plain SQL over ``portal_access_log``, using the same line pattern.
PORTAL_BYTES_BY_IP_PREFIX_SQL = """
WITH p AS (
    SELECT regexp_extract(line, '@LINE@', 1) AS client, regexp_extract(line, '@LINE@', 9) AS bytes_text
    FROM portal_access_log
    WHERE coalesce(regexp_matches(line, '@LINE@'), false))
SELECT substring(client, 1, 10) AS prefix, CAST(count(*) AS BIGINT) AS requests,
       CAST(sum(CASE WHEN bytes_text = '-' THEN 0 ELSE TRY_CAST(bytes_text AS BIGINT) END) AS BIGINT) AS total_bytes
FROM p
GROUP BY 1
""".replace("@LINE@", COMBINED_LINE)


def portal_bytes_by_ip_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic by 10-character client address prefix."""
    return bytes_by_ip_prefix(read_table(spark, base_dir, "portal_access_log"))


def query_param(query: Column, name: str) -> Column:
    """The text of a query parameter, null if it is absent."""
    pattern = f"(?:^|&){name}=([^&]*)"
    return F.when(query.rlike(pattern), F.regexp_extract(query, pattern, 1))


def request_fields(log: DataFrame) -> DataFrame:
    """Method, path, platform, page id, query parameters and referrer host of each request."""
    p = parse_requests(log)
    query = F.when(F.col("target").contains("?"), F.split(F.col("target"), "[?]", 2)[1])
    platform = F.regexp_extract(F.col("path"), "/epg/v2/([^/?]+)", 1)
    page = F.regexp_extract(F.col("path"), "/page/([^/]*)", 1)
    host = F.when(F.col("referrer") != "-", F.try_parse_url(F.col("referrer"), F.lit("HOST")))
    return p.select(
        "server", "method", "path",
        F.when(platform != "", platform).alias("platform"),
        F.when(page.rlike("^[0-9]+$"), page.try_cast("bigint")).alias("page_id"),
        query_param(query, "probe").alias("probe"), query_param(query, "lang").alias("lang"),
        "status", host.alias("referrer_host"))


def portal_request_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portal requests split into their parts."""
    return request_fields(read_table(spark, base_dir, "portal_access_log"))
