"""Loading the service-quality tables.

Tables are Parquet files named ``<name>.parquet`` inside a base folder.  Times
are stored without a zone and mean UTC; they are turned into Spark
``timestamp`` values so windows, watermarks and time arithmetic apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qoscube.session import utc_session


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def zoned_timestamps(df: DataFrame) -> DataFrame:
    """Cast every ``timestamp_ntz`` column to ``timestamp`` (wall time kept, UTC)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampNTZType):
            cols.append(F.col(field.name).cast("timestamp").alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters still reach the Parquet scan."""
    utc_session(spark)
    return zoned_timestamps(spark.read.parquet(table_path(base_dir, name)))
