"""Benchmark passages inside documents.

Documents are cut into windows as long as a benchmark item, at the places where they share a run of
five words with it. A window that is similar enough lacks few of the item's shingles, so it holds at least
one of any choice of more than those. Each item chooses its rarest ones; a join on them finds all such
windows, and the weighted shingles themselves then decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.llm.shingles import SHINGLE_WORDS
from qoscube.llm.texts import documents, without
from qoscube.sources.tables import table_path
from qoscube.session import checkpoint_root

#: Least weighted similarity of a window and an item.
SIMILARITY = 0.8
#: Benchmark shingles sent to every task at once: about 50 MB. A larger benchmark takes several passes.
SHARED_SHINGLES = 500_000


def word_hashes(text: Column) -> Column:
    """The hashes of a text's words: runs of letters and digits, lower-cased."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def shingles(words: Column) -> Column:
    """The hash of each run of five words, in order, repeats included; none where there are fewer words."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))),
                       lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(SHINGLE_WORDS)]))
    return F.when(F.size(words) >= SHINGLE_WORDS, runs).otherwise(F.array().cast("array<bigint>"))


def telling(items: DataFrame) -> DataFrame:
    """Shingles of each item (``length``, ``item``, ``run``), of which every window similar to it holds one.

    A window of similarity s holds ns of the item's n shingles or more, however short it is where its document ends, so n(1 - s) are missing at most.
    """
    each = items.select("length", "item", "runs", F.posexplode("runs").alias("at", "run"))
    common = each.groupBy("length", "run").agg(F.count(F.lit(1)).alias("holders"))
    rarest = Window.partitionBy("item", "runs").orderBy("holders", "run", "at")
    missing = F.floor(F.size("runs") * (1 - SIMILARITY) + 1e-9)
    return each.join(common, ["length", "run"]).withColumn("n", F.row_number().over(rarest)) \
        .where(F.col("n") <= missing + 1).select("length", "item", "run").distinct()


def weighted_similarity(a: Column, b: Column) -> Column:
    """Shared weight of two bags of shingles over their joint weight; a shingle weighs its occurrences."""
    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(
        F.size(F.filter(a, lambda x: x == h)), F.size(F.filter(b, lambda x: x == h))))
    return shared / (F.size(a) + F.size(b) - shared)


def _matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows of ``docs`` like one of ``items``, whose shingles are few enough to share."""
    anchors = items.select("length", F.posexplode("runs").alias("at", "run")).distinct()
    found = docs.select("id", "words", F.posexplode(shingles(F.col("words"))).alias("place", "run")) \
        .join(F.broadcast(anchors), "run") \
        .select("id", "length", F.greatest(F.lit(0), F.col("place") - F.col("at")).alias("start"), "words") \
        .select("id", "length", "start", F.slice("words", F.col("start") + 1, F.col("length")).alias("window"))
    windows = found.groupBy("id", "length", "start").agg(F.first("window").alias("window")) \
        .withColumn("window_runs", shingles(F.col("window"))).checkpoint()
    pairs = windows.select("id", "length", "start", F.explode("window_runs").alias("run")) \
        .join(F.broadcast(telling(items)), ["length", "run"]).select("id", "length", "start", "item").distinct()
    return pairs.join(windows, ["id", "length", "start"]).join(items.select("item", "runs"), "item") \
        .select("id", "item", "start", weighted_similarity(F.col("window_runs"), F.col("runs")).alias("similarity")) \
        .where(F.col("similarity") >= SIMILARITY)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Each document and item that match, with the best window's first word and its similarity.

    The columns are ``id_col``, ``item_col``, ``start_word`` (from 0) and ``similarity``; of equal windows the
    first counts. Null or short texts match nothing: an item of under five words is too common a phrase
    to prove a leak. Other columns of the inputs aren't read; repeated rows count once.
    """
    checkpoint_root(docs.sparkSession)
    items = benchmark.select(F.col(item_col).alias("item"), word_hashes(F.col(item_text_col)).alias("w")).distinct() \
        .select("item", F.size("w").alias("length"), shingles(F.col("w")).alias("runs")).where(F.size("runs") > 0).checkpoint()
    total = items.agg(F.sum(F.size("runs"))).first()[0] or 0
    texts = docs.select(F.col(id_col).alias("id"), word_hashes(F.col(text_col)).alias("words"))
    passes = max(1, math.ceil(total / SHARED_SHINGLES))
    found = None
    for i in range(passes):
        some = _matches(texts, items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == i) if passes > 1 else items)
        found = some if found is None else found.union(some)
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return found.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("start_word"),
        F.col("best.similarity").alias("similarity"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark item."""
    return without(docs, find_passages(docs, benchmark, id_col).select(id_col).checkpoint(), id_col)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and where it starts."""
    return find_passages(documents(spark, base_dir), spark.read.parquet(table_path(base_dir, "benchmark")))
