"""How long viewers wait for guide pages on the way from a home page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import parse_integer, round_half_up_mean
from qoscube.operators.vertex_program import run_program
from qoscube.plans.guide import HOME_PAGES, links
from qoscube.sources.logs import read_messages, valid_records

HOUR_US = 3_600_000_000


def page_times(messages: DataFrame) -> DataFrame:
    """Mean response time of each guide page in whole microseconds; negative times and those above an hour don't count."""
    loads = valid_records(messages, "qos_epg").select(
        parse_integer("page_id").alias("page_id"), parse_integer("duration_us").alias("us"))
    return (loads.filter(F.col("page_id").isNotNull() & F.col("us").between(0, HOUR_US)).groupBy("page_id")
            .agg(round_half_up_mean(F.sum(F.col("us").cast("decimal(20,0)")), F.count("us")).alias("page_us")))


def quickest_routes(edges: DataFrame, times: DataFrame, homes: DataFrame) -> DataFrame:
    """The route with the least waiting from each home page to every page it reaches, and of equals one with the fewest clicks.

    Entering a page costs its page time; pages without one are never entered. A home page reaches itself at no cost.
    """
    steps = edges.select("src", "dst").distinct().join(times.withColumnRenamed("page_id", "dst"), "dst")
    route = lambda wait, clicks, previous: F.struct(
        wait.cast("long").alias("wait_us"), clicks.cast("int").alias("clicks"), previous.cast("long").alias("previous_page_id"))
    start = homes.select("home_page", F.col("home_page").alias("id"), route(F.lit(0), F.lit(0), F.lit(None)).alias("state"))
    # Routes compare by waiting, then clicks, then the page before: the order of the struct's fields.
    found = run_program(start, steps, per=["home_page"],
                        send=route(F.col("state.wait_us") + F.col("page_us"), F.col("state.clicks") + 1, F.col("src")),
                        merge=F.min("message"), update=F.least("state", "message"))
    return found.select("home_page", F.col("id").alias("page_id"), "state.*")


def guide_wait_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least waiting on the way from each home page to every guide page, to find content that is slow to reach."""
    homes = spark.createDataFrame([(page,) for page in HOME_PAGES], "home_page long")
    return quickest_routes(links(spark, base_dir), page_times(read_messages(spark, base_dir)), homes)
