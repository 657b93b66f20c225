"""Exact-size stratified sampling.

From a stratum of n rows exactly ``floor(fraction * n + 0.5)`` rows are taken,
each subset of that size equally likely (rows are ordered by a seeded hash,
which is uniform), and the same seed gives the same rows.

Rows are spread into 4096 hash buckets in hash order.  Bucket counts per
stratum (a small table) locate the bucket holding the k-th row; rows in
earlier buckets are all taken, and only the rows of that one boundary bucket
are ranked.  No stratum is ever sorted whole, however large it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 12


def exact_stratified_sample(df: DataFrame, strata: str, id_col: str, fractions: dict | float = 0.1,
                            seed: int = 42) -> DataFrame:
    """Rows of ``df`` sampled to an exact count per stratum (see module doc)."""
    u = F.xxhash64(F.lit(seed), F.col(id_col))
    # Buckets follow the hash order: the top bits of the hash shifted to non-negative.
    bucket = F.shiftright(u, 64 - BUCKET_BITS) + F.lit(1 << (BUCKET_BITS - 1))
    rows = df.withColumn("_u", u).withColumn("_b", bucket)
    if isinstance(fractions, dict):
        frac = F.lit(None).cast("double")
        for k, v in fractions.items():
            frac = F.when(F.col(strata) == F.lit(k), F.lit(float(v))).otherwise(frac)
        default = float(fractions.get("__default__", 0.0))
        frac = F.coalesce(frac, F.lit(default))
    else:
        frac = F.lit(float(fractions))
    counts = rows.groupBy(strata, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(strata).orderBy("_b")
    counts = (counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(strata))))
    counts = counts.withColumn("_k", F.floor(frac * F.col("_n") + F.lit(0.5)).cast("bigint"))
    counts = counts.withColumn("_before", F.col("_cum") - F.col("_c"))
    # Per (stratum, bucket): take all, none, or the first (k - before) rows by hash.
    plan = counts.select(strata, "_b", F.when(F.col("_cum") <= F.col("_k"), F.lit(-1))
                         .when(F.col("_before") >= F.col("_k"), F.lit(0))
                         .otherwise(F.col("_k") - F.col("_before")).alias("_take"))
    j = rows.join(plan, [rows[strata].eqNullSafe(plan[strata]), rows["_b"] == plan["_b"]]) \
        .drop(plan[strata]).drop(plan["_b"])
    full = j.filter(F.col("_take") == -1)
    partial = j.filter(F.col("_take") > 0)
    ranked = partial.withColumn("_r", F.row_number().over(
        Window.partitionBy(strata, "_b").orderBy("_u", id_col))).filter(F.col("_r") <= F.col("_take")) \
        .drop("_r")
    return full.unionByName(ranked).drop("_u", "_b", "_take")
