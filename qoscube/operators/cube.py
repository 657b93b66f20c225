"""KPI cubes: one grouping-sets aggregate over every subset of the dimensions.

A KPI is reported for each cell of a cube: every combination of dimension
values, with any subset of dimensions rolled up.  A rolled-up dimension reads
``'ALL'``; ``gid`` tells which ones are rolled up (first dimension is the high
bit), so a real value ``'ALL'`` stays distinguishable from the roll-up label.
Nulls are ordinary values.

All 2^n sets are computed by one ``groupingSets`` aggregate over one scan.
Callers reduce their input to the finest grain first (sums and counts, or
distinct ids), so the 2^n expansion runs on a small table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALL = "ALL"


def grouping_sets_for(fixed: list[str], dims: list[str]) -> list[list[str]]:
    """All subsets of ``dims`` (largest first), each with the ``fixed`` keys."""
    sets = []
    for k in range(len(dims), -1, -1):
        for subset in combinations(dims, k):
            sets.append(list(fixed) + list(subset))
    return sets


def kpi_cube(df: DataFrame, fixed: list[str], dims: list[str], aggs: list[Column]) -> DataFrame:
    """Aggregate ``aggs`` over ``fixed`` keys and every subset of ``dims``.

    Returns ``fixed``, the labelled ``dims``, ``gid`` and the aggregates.
    Cells without input rows do not appear.
    """
    sets = grouping_sets_for(fixed, dims)
    n = len(dims)
    gid_terms = [F.grouping(d) * F.lit(1 << (n - 1 - i)) for i, d in enumerate(dims)]
    rolled = [F.grouping(d).alias(f"_rolled_{i}") for i, d in enumerate(dims)]
    gid = gid_terms[0]
    for t in gid_terms[1:]:
        gid = gid + t
    grouped = df.groupingSets(sets, *(fixed + dims)).agg(*aggs, *rolled, gid.cast("int").alias("gid"))
    labelled = [
        F.when(F.col(f"_rolled_{i}") == 1, F.lit(ALL)).otherwise(F.col(d)).alias(d)
        for i, d in enumerate(dims)
    ]
    agg_names = [c for c in grouped.columns if c not in set(fixed) | set(dims) | {"gid"}
                 and not c.startswith("_rolled_")]
    return grouped.select(*fixed, *labelled, "gid", *agg_names)


def distinct_cube(df: DataFrame, fixed: list[str], dims: list[str], id_col: str, name: str) -> DataFrame:
    """Count the different ``id_col`` values, nulls left out, in the cells that :func:`kpi_cube` gives.

    An id that stays in one leaf cell counts once in each cell above it, so such ids are counted per leaf and added up.
    Only those found in several leaf cells are compared cell by cell.

    Leaf counts with the same ``fixed`` keys meet in one task before they are added up. So each cell is made in a single
    task and never shuffled; spread over all tasks, leaves would make each of them hold most cells of the cube.  The number
    of tasks is fixed, as adaptive execution would merge them by the size of the leaves, not of the cells made from them.
    """
    n = len(dims)
    cells = F.array(*[F.struct(*[(F.lit(ALL) if gid >> (n - 1 - i) & 1 else F.col("leaf")[d]).alias(d) for i, d in enumerate(dims)],
                               F.lit(gid).alias("gid")) for gid in range(1 << n)])
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = lambda rows, by: rows.groupBy(*fixed, by).agg(F.count(id_col).alias("ids")).repartition(tasks, *fixed)
    leaves = df.groupBy(*fixed, id_col).agg(F.collect_set(F.struct(*dims)).alias("leaves"))
    alone = leaves.filter(F.size("leaves") == 1).select(*fixed, id_col, F.get("leaves", F.lit(0)).alias("leaf"))
    spread = (leaves.filter(F.size("leaves") > 1).select(*fixed, id_col, F.explode("leaves").alias("leaf"))
              .select(*fixed, id_col, F.explode(cells).alias("cell")).distinct())
    found = counted(alone, "leaf").select(*fixed, F.explode(cells).alias("cell"), "ids").union(counted(spread, "cell"))
    return found.select(*fixed, "cell.*", "ids").groupBy(*fixed, *dims, "gid").agg(F.sum("ids").alias(name))
