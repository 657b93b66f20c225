"""Pairs of strings within edit distance one, found without comparing all pairs.

Two strings within Levenshtein distance 1 always share a *deletion variant*
(the string itself, or the string with one code point removed).  Distinct
strings are expanded into their variants, joined on the variant, and each
candidate pair is verified with ``levenshtein``.  Candidates are limited to
pairs within distance 2, so the work grows with the output, not with n^2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deletion_variants(c: F.Column) -> F.Column:
    """The string and every string made by deleting one code point."""
    n = F.length(c)
    dels = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                       lambda i: F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)))
    return F.array_distinct(F.concat(F.array(c), F.when(n > 0, dels).otherwise(F.array().cast("array<string>"))))


def near_duplicate_pairs(df: DataFrame, id_col: str, text_col: str, max_distance: int = 1) -> DataFrame:
    """Pairs (id_a < id_b) whose texts are equal or one edit apart, with the distance."""
    assert max_distance == 1, "only distance 0 or 1 is supported"
    texts = df.select(F.col(text_col).alias("t")).filter(F.col("t").isNotNull()).distinct()
    variants = texts.select("t", F.explode(deletion_variants(F.col("t"))).alias("v"))
    a = variants.select(F.col("t").alias("ta"), "v")
    b = variants.select(F.col("t").alias("tb"), "v")
    cand = (a.join(b, "v").filter(F.col("ta") < F.col("tb")).select("ta", "tb").distinct()
            .withColumn("distance", F.levenshtein("ta", "tb"))
            .filter(F.col("distance") <= max_distance))
    ids = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("t")).filter(F.col("t").isNotNull())
    ia = ids.select(F.col("id").alias("ia"), F.col("t").alias("ta"))
    ib = ids.select(F.col("id").alias("ib"), F.col("t").alias("tb"))
    cross_text = (cand.join(ia, "ta").join(ib, "tb")
                  .select(F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b"), "distance"))
    same_text = (ia.join(ib, ia["ta"] == ib["tb"]).filter(F.col("ia") < F.col("ib"))
                 .select(F.col("ia").alias("a"), F.col("ib").alias("b"), F.lit(0).alias("distance")))
    return cross_text.unionByName(same_text).select(
        F.col("a").alias(f"{id_col}_a"), F.col("b").alias(f"{id_col}_b"), F.col("distance").cast("int"))
