"""Global ranks and exact per-group selections without a single-partition window.

A window ordered over the whole table (``Window.orderBy`` with no partition)
moves every row into one task.  :func:`global_row_number` instead sorts with
range partitioning (spread over all tasks), numbers rows inside each sorted
partition, and adds the row counts of the partitions before it, taken from a
table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qoscube.session import checkpoint_root

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based row number in ``order`` over the whole table (order must be total)."""
    checkpoint_root(df.sparkSession)
    # Sorted, with an id whose high bits are the partition and low bits the position in it.
    # The checkpoint fixes the sorted partitions so both uses below see the same rows.
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = sorted_df.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, so the running sum and the broadcast are bounded.
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    out = sorted_df.withColumn("_p", part).join(F.broadcast(offsets), "_p")
    return out.withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + local + 1).cast("bigint")) \
              .drop("_mid", "_p", "_off")


def running_sums(df: DataFrame, order: list[Column], cols: list[str], prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<col>``: the running total of each column in ``order`` over the whole table.

    Same scheme as :func:`global_row_number`: a range-partitioned sort, running
    totals inside each partition, plus the totals of the partitions before it.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    inside = Window.partitionBy("_p").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = sorted_df.select("*", *[F.sum(c).over(inside).alias(f"_l_{c}") for c in cols])
    totals = sorted_df.groupBy("_p").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_p", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                    for c in cols])
    out = local.join(F.broadcast(offsets), "_p")
    return out.select(*df.columns, *[(F.col(f"_l_{c}") + F.col(f"_o_{c}")).alias(f"{prefix}{c}") for c in cols])


def with_next(df: DataFrame, order: list[str], name: str = "next") -> DataFrame:
    """Add ``name``, the following row's ``order`` columns as a struct, over the whole table; null for the last row.

    Rows are sorted over all tasks, so a key with very many rows spans several. A task's last row is followed by the
    first row of the next task that has any, taken from a table with one row per task.
    """
    checkpoint_root(df.sparkSession)
    place = F.struct(*order)
    sorted_df = df.orderBy(*order).withColumn("_p", F.spark_partition_id()).checkpoint(eager=True)
    heads = sorted_df.groupBy("_p").agg(F.min(place).alias("_head"))
    heads = heads.select("_p", F.lead("_head").over(Window.orderBy("_p")).alias("_after"))
    inside = sorted_df.withColumn(name, F.lead(place).over(Window.partitionBy("_p").orderBy(*order)))
    return inside.join(F.broadcast(heads), "_p").withColumn(name, F.coalesce(name, "_after")).drop("_p", "_after")
