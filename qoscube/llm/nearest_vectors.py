"""Approximate nearest vectors by largest inner product, with cross-polytope hashing.

A vector is rotated by sign flips and fast Hadamard transforms and falls into the bucket of the signed
axis it is nearest to; several rotations give several tables, for each band of similar norms. A query
looks into the buckets of its nearest axes in each table, and what it finds there is ranked by the exact
inner product. A query that finds too few, or has few vectors of its length to meet, looks into all buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.llm.texts import map_columns
from qoscube.session import checkpoint_root
from qoscube.sources.tables import table_path

#: Tables, and the share of its buckets that a query looks into in each.
TABLES, PROBED = 4, 0.2
#: Norms of a band differ by this factor at most; bands are numbered from -LAST_BAND to LAST_BAND.
BAND, LAST_BAND = 1.25, 4000
#: So many vectors of one length are searched whole: their buckets hold too few to choose from.
FEW = 1000
#: Vectors of a bucket that one task holds at once; larger buckets are searched in parts.
PART = 20_000
NEIGHBOURS = 20


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows after three rounds of sign flips and fast Hadamard transforms; their length is a power of two."""
    rows, size = x.shape
    for flip in np.random.default_rng(table).choice(np.array([-1.0, 1.0]), (3, size)):
        x, step = x * flip, 1
        while step < size:
            a, b = np.moveaxis(x.reshape(rows, -1, 2, step), 2, 0)
            x, step = np.stack((a + b, a - b), axis=2).reshape(rows, size), 2 * step
    return x


def projections(vectors: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """Of each vector on all signed axes, for each table.

    ``longest`` brings the stored vectors of a band to one norm by a part of their own: among vectors of equal
    norm, the largest inner product is the nearest direction. Queries have no such part and pass 0.
    """
    rows, size = vectors.shape
    wide = np.zeros((rows, 1 << size.bit_length()))
    wide[:, :size] = vectors
    wide[:, size] = np.sqrt(np.maximum(0.0, longest ** 2 - (vectors ** 2).sum(axis=1)))
    return np.stack([np.concatenate((y, -y), axis=1) for y in (rotated(wide, t) for t in range(TABLES))])


def bucketed(df: DataFrame, longest: dict[int, float], query: bool, everywhere: bool = False) -> DataFrame:
    """Add ``buckets``: one of each table for a stored vector; for a query the probed ones of all bands.

    ``longest`` has each band's largest norm. A bucket's number names the band, the vectors' length, the table and
    the axis. With ``everywhere``, a query gets all buckets of one table, which hold every stored vector.
    """
    def start():
        places = (np.array(sorted(longest), np.int64) + LAST_BAND) << 50

        def work(vectors: list[list[float]], bands: list[int]) -> tuple:
            found: list = [None] * len(vectors)
            for size in {len(v) for v in vectors}:
                at = [i for i, v in enumerate(vectors) if len(v) == size]
                near = projections(np.array([vectors[i] for i in at], np.float64),
                                   0.0 if query else np.array([longest[bands[i]] for i in at]))
                if everywhere:
                    near = near[:1]
                probes = near.shape[2] if everywhere else max(1, round(PROBED * near.shape[2])) if query else 1
                axes = np.argpartition(-near, probes - 1, axis=2)[:, :, :probes] if query else near.argmax(axis=2)[:, :, None]
                names = ((size * TABLES + np.arange(len(near))[:, None, None]) << 24) + axes
                for row, i in enumerate(at):
                    own = places if query else np.array([(bands[i] + LAST_BAND) << 50])
                    found[i] = (own[:, None] + names[:, row].ravel()).ravel()
            return (found,)

        return work

    return map_columns(df, ["vector", "band"], "buckets array<bigint>", start)


def _rank(k: int):
    """For rows sorted by bucket part, stored vectors first: each query's best ``k`` there."""
    def best(query: int, q: np.ndarray, rough: np.ndarray, ids: np.ndarray, stored: np.ndarray) -> tuple:
        if len(ids) > k + 1:  # what rounding may have put in the wrong order stays
            least = np.partition(rough, -k - 1)[-k - 1]
            near = np.flatnonzero(rough >= least - 1e-9 * (1 + abs(least)))
        else:
            near = np.arange(len(ids))
        near = near[ids[near] != query]
        score = (stored[near] * q).sum(axis=1)
        order = np.lexsort((ids[near], -score))[:k]
        return ids[near][order], score[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, ids, parts, stored = None, [], [], None
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)], axis=1)
            asks, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            ends = np.append(0, np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1) | (np.diff(asks) != 0)) + 1)
            out: list[tuple] = []
            for a, b in zip(ends, np.append(ends[1:], len(own))):
                if a == b:
                    continue
                if place != tuple(keys[a]):
                    place, ids, parts, stored = tuple(keys[a]), [], [], None
                vectors = batch.column(4).slice(a, b - a).flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1).astype(np.float64)
                if not asks[a]:
                    ids.append(own[a:b])
                    parts.append(vectors)
                elif ids:
                    if stored is None:
                        stored, all_ids = np.concatenate(parts), np.concatenate(ids)
                    for i in range(0, b - a, 256):
                        rough = vectors[i:i + 256] @ stored.T
                        for j, row in enumerate(rough, i):
                            found, score = best(own[a + j], vectors[j], row, all_ids, stored)
                            out.append((np.full(len(found), own[a + j]), found, score))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "vec_id", "score"])

    return run


def find_nearest(df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                 k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` stored vectors nearest to each query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``is_query`` picks the queries among the rows; every row is stored, and none answers its own query. The score
    is the inner product in double precision; ties go to the smaller id. Ids must be unique. Vectors that are null,
    empty or zero, or hold null or non-finite parts, take no part; vectors of different lengths never meet.
    Of equal vectors only the ``k + 1`` smallest ids are stored, since no answer can hold another.
    """
    checkpoint_root(df.sparkSession)
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))) \
        & F.exists(vector, lambda x: x != 0)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # Half a band aside, so that norms of about 1 share one.
    band = F.greatest(F.lit(-LAST_BAND), F.least(F.lit(LAST_BAND), F.floor(F.log(norm) / math.log(BAND) + 0.5))).cast("int")
    rows = df.where(vector.isNotNull()).where(sound).select(F.col(id_col).cast("bigint").alias("id"), vector.cast("array<double>").alias("vector"),
                                                          F.coalesce(is_query, F.lit(False)).alias("asks")).withColumn("band", band)
    longest = {r["band"]: r["longest"] for r in rows.groupBy("band").agg(F.max(norm).alias("longest")).collect()}
    copies = Window.partitionBy("vector").orderBy("id")
    stored = rows.select("id", "vector", "band").withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1).drop("n")
    stored = bucketed(stored, longest, query=False).select("id", F.explode("buckets").alias("bucket"), "vector").checkpoint()
    parts = stored.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts")).checkpoint()
    # One row for each bucket: two for a dimension, table and band, however many vectors there are.
    kept = stored.join(F.broadcast(parts), "bucket").select(
        "bucket", F.pmod(F.hash("id"), F.col("parts")).alias("part"), F.lit(0).alias("asks"), "id", "vector")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(queries: DataFrame, everywhere: bool) -> DataFrame:
        asked = bucketed(queries, longest, query=True, everywhere=everywhere).select("id", F.explode("buckets").alias("bucket"), "vector")
        sent = asked.join(F.broadcast(parts), "bucket").select(
            "bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(1).alias("asks"), "id", "vector")
        found = kept.union(sent).repartition("bucket", "part").sortWithinPartitions("bucket", "part", "asks") \
            .mapInArrow(_rank(k), "query_id bigint, vec_id bigint, score double").distinct()
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    asking = rows.where("asks").select("id", "vector", "band")
    lengths = stored.groupBy(F.size("vector").alias("size")).count().where(F.col("count") > FEW * TABLES).select("size")
    near = search(asking.join(F.broadcast(lengths), F.size("vector") == F.col("size"), "left_semi"), everywhere=False).checkpoint()
    full = near.where(F.col("rank") == k).select("query_id")
    short = asking.join(full, F.col("id") == F.col("query_id"), "left_anti").checkpoint()
    return near if short.isEmpty() else near.join(full, "query_id", "left_semi").union(search(short, everywhere=True))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return find_nearest(spark.read.parquet(table_path(base_dir, "embeddings")), F.col("vec_id") % 20 == 0)
