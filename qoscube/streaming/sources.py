"""Streaming readers over Parquet folders and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from qoscube.session import scratch_path, utc_session
from qoscube.sources.logs import COORDINATES, valid_records
from qoscube.sources.tables import table_path, zoned_timestamps
from qoscube.streaming.runner import run_parts


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """A table, stored as one Parquet file or a folder of them, read as a stream (``timestamp_ntz`` cast to ``timestamp``).

    The path is given as a pattern that only the table matches, since a stream takes a single file only that way.
    """
    utc_session(spark)
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return zoned_timestamps(reader.parquet(table_path(base_dir, f"{{{name}}}")))


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
                  ) -> DataFrame:
    """Parquet files arriving in a folder, read as a stream."""
    utc_session(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return zoned_timestamps(reader.parquet(folder))


def message_parts(spark: SparkSession, base_dir: str, topic: str, fields: list[str], name: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Valid messages of a topic, read as a stream: each once, with its arrival time and the ``fields`` named.

    Copies of a message are identical rows. Each batch drops its own, and reading drops those of different batches.
    """
    part = lambda batch: valid_records(batch, topic).select(*COORDINATES, "received_at", *fields)
    stream = table_stream(spark, base_dir, "probe_messages", files_per_batch)
    return run_parts(stream, part, scratch_path(spark, name)).distinct()
