"""Bounded look-back join between two KPI cubes.

A ratio KPI divides a numerator cube by a denominator cube computed by another
job.  For each numerator row the denominator of the same cell is taken from
the same window when present (a zero there gives no row, with no fallback);
when absent, from the nearest of the previous ``max_steps`` windows holding a
non-zero value; otherwise the row is dropped.

The join is an equi-join: each numerator row is expanded to its candidate
windows (offsets 0..max_steps), joined on (cell, window), and the nearest
acceptable candidate is chosen with ``min_by`` -- no range or nested-loop join.
It is always a merge join: stored cubes compress so well that their files look
small enough to broadcast, while their rows would fill the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookback_join(numerators: DataFrame, denominators: DataFrame, keys: list[str],
                  step_seconds: int, max_steps: int = 3, time_col: str = "window_start",
                  num_col: str = "n", den_col: str = "d") -> DataFrame:
    """Attach to each numerator row its denominator ``den_col`` by the look-back rule.

    ``keys`` identify a cell (dimension values and ``gid``); they are compared
    null-safely.  Rows without an acceptable denominator are dropped.
    """
    offsets = F.array(*[F.lit(k) for k in range(max_steps + 1)])
    cand = (numerators
            .withColumn("_k", F.explode(offsets))
            .withColumn("_t", F.col(time_col) - F.make_dt_interval(secs=F.col("_k") * step_seconds)))
    den = denominators.select(*[F.col(k).alias(f"_d_{k}") for k in keys],
                              F.col(time_col).alias("_d_t"), F.col(den_col).alias("_d"))
    cond = [cand[k].eqNullSafe(den[f"_d_{k}"]) for k in keys] + [cand["_t"] == den["_d_t"]]
    joined = cand.join(den.hint("merge"), cond, "inner").filter((F.col("_k") == 0) | (F.col("_d") != 0))
    # The numerator is fixed per (window, cell), so it rides along as a grouping key;
    # the smallest offset wins through an ordinary min over (offset, value) pairs.
    chosen = (joined.groupBy(time_col, *keys, num_col)
              .agg(F.min(F.struct("_k", "_d")).alias("_best"))
              .select(time_col, *keys, num_col, F.col("_best._d").alias(den_col)))
    return chosen.filter(F.col(den_col) != 0)


def zero_grand_total_rows(numerators: DataFrame, denominators: DataFrame, dims: list[str],
                          all_gid: int, den_col: str = "d", time_col: str = "window_start",
                          label: str = "ALL") -> DataFrame:
    """Zero all-``ALL`` denominator rows for windows the numerator has and the denominator lacks."""
    missing = (numerators.select(time_col).distinct()
               .join(denominators.select(time_col).distinct(), time_col, "left_anti"))
    return missing.select(time_col, *[F.lit(label).alias(d) for d in dims],
                          F.lit(all_gid).alias("gid"), F.lit(0).cast("bigint").alias(den_col))
