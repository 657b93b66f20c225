"""Web captures that only say "not modified", resolved to the response they stand for.

A crawler that asks for a page it already holds may get status 304 and no body. Each such revisit is
matched with the latest full response of the same canonical URL before it: an as-of join. Where their
validators agree, the stored response holds, with the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qoscube.session import checkpoint_root

#: Headers that a 304 response may bring up to date.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "warning")
NOT_MODIFIED, OK = 304, 200


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, without default port, fragment, a trailing dot of the host or an empty path."""
    clean = F.regexp_replace(F.btrim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(clean, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(clean, F.length(head) + 1, F.length(clean))
    host = F.regexp_replace(F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1"), r"\.$", "")
    return F.when(head == "", clean).otherwise(F.concat(host, F.when(F.startswith(rest, F.lit("/")), rest).otherwise(F.concat(F.lit("/"), rest))))


def _lowered(headers: Column) -> Column:
    """Headers by lower-cased name; of repeated names the last counts."""
    return F.aggregate(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                       F.create_map().cast("map<string,string>"), lambda m, e: F.map_concat(
                           F.map_filter(m, lambda k, v: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each revisit (status 304) with the response it stands for.

    ``captures`` has ``record_id``, ``url``, ``fetched_at``, ``status`` and ``headers`` (a map); more columns
    aren't read. The result has ``record_id``, ``url`` (canonical), ``fetched_at``, ``response_id``, ``outcome``
    and ``headers``. The outcome is ``resolved``, ``changed`` (the validators differ), ``unproven`` (no validator in
    common) or ``missing`` (no earlier response). Headers are merged where resolved, else the revisit's own. A response
    of the same instant isn't earlier; of several latest ones the largest id counts. Captures without URL or time can't be matched.

    Captures are sorted by URL and time over all tasks, so a URL with very many of them spans several. What
    the tasks before a task hand on is one response each.
    """
    checkpoint_root(captures.sparkSession)
    rows = captures.where(F.col("status").isin(OK, NOT_MODIFIED)).select(
        "record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", (F.col("status") == OK).cast("int").alias("full"),
        _lowered(F.col("headers")).alias("headers"))
    order = ["url", "fetched_at", "full", "record_id"]
    placed = rows.orderBy(*order).withColumn("task", F.spark_partition_id()).checkpoint()
    usable = (F.col("full") == 1) & F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    response = F.when(usable, F.struct(F.col("url").alias("of"), F.col("record_id").alias("id"), F.col("headers").alias("headers")))
    before = Window.partitionBy("task").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("last", F.last(response, ignorenulls=True).over(before)).where("full = 0")
    # One row a task: its last response, and then the last one of all tasks before it.
    place = F.struct("url", "fetched_at", "full", "record_id")
    ends = placed.groupBy("task").agg(F.max_by(response, F.when(usable, place)).alias("end"))
    handed = ends.select("task", F.last("end", ignorenulls=True).over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)).alias("handed"))
    met = inside.join(F.broadcast(handed), "task").withColumn("found", F.coalesce("last", "handed")) \
        .withColumn("found", F.when((F.col("found.of") == F.col("url")) & F.col("fetched_at").isNotNull(), F.col("found")))
    tag = lambda headers: F.regexp_replace(F.element_at(headers, "etag"), "^W/", "")
    since = lambda headers: F.element_at(headers, "last-modified")
    own, old = F.col("headers"), F.col("found.headers")
    agrees = F.coalesce(tag(own) == tag(old), since(own) == since(old))
    outcome = F.when(F.col("found").isNull(), "missing").when(agrees, "resolved").when(~agrees, "changed").otherwise("unproven")
    fresh = F.map_filter(own, lambda k, v: k.isin(*UPDATED_HEADERS))
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(fresh, k)), fresh)
    return met.select("record_id", "url", "fetched_at", F.col("found.id").alias("response_id"), outcome.alias("outcome"),
                      F.when(outcome == "resolved", merged).otherwise(own).alias("headers"))
