"""Running streams whose results don't depend on how their input is cut into batches.

Every micro-batch reduces its own rows to a partial result and stores it under its batch id. A batch that is run again after
a failure replaces its folder. Reading combines the parts of all batches, so rows may come late, in any order and
in any number of batches: no watermark drops them, and no state has to hold what was seen.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def start_parts(stream: DataFrame, part: Callable[[DataFrame], DataFrame], path: str, checkpoint: str) -> StreamingQuery:
    """Start a stream over the available input that stores ``part(batch)`` of each micro-batch below ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        part(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_parts(stream: DataFrame, part: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """The stored parts of all batches."""
    return stream.sparkSession.read.schema(part(stream).schema).parquet(path).drop("batch_id")


def run_parts(stream: DataFrame, part: Callable[[DataFrame], DataFrame], base: str) -> DataFrame:
    """Run a stream over the available input and return the parts of all its batches; ``base`` is its own folder."""
    start_parts(stream, part, base + "/parts", base + "/checkpoint").awaitTermination()
    return read_parts(stream, part, base + "/parts")


def summed(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Counts of all batches added up by ``keys``."""
    counts = [c for c in parts.columns if c not in keys]
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])
