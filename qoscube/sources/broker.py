"""A partitioned Python data source over a broker log stored as Parquet.

The source exposes the log with one input partition per broker partition
(``kafka_partition``), the way a broker connector assigns one task per topic
partition.  It accepts pushed-down filters on ``topic`` (equality, IN) and
``received_at`` (range comparisons) and applies them while reading, through
Arrow dataset filters that skip row groups; Spark applies any other filter
after the scan.  The list of partitions is given by the caller (a broker
would report it from its metadata).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual,
                                    In, InputPartition, LessThan, LessThanOrEqual)

SCHEMA = ("topic string, kafka_partition int, msg_offset bigint, received_at timestamp, "
          "msg_key string, line string")
PUSHDOWN_CONF = "spark.sql.python.filterPushdown.enabled"


class BrokerPartition(InputPartition):
    def __init__(self, kafka_partition: int):
        super().__init__(kafka_partition)
        self.kafka_partition = kafka_partition


class BrokerLogReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.partition_ids = [int(p) for p in options.get("partitions", "").split(",") if p != ""]
        self.topics: list[str] | None = None
        self.time_bounds: list[tuple[str, object]] = []

    def pushFilters(self, filters):
        for f in filters:
            col = f.attribute[0] if len(f.attribute) == 1 else None
            if col == "topic" and isinstance(f, EqualTo):
                self.topics = [f.value] if self.topics is None else [t for t in self.topics if t == f.value]
            elif col == "topic" and isinstance(f, In):
                vals = list(f.value)
                self.topics = vals if self.topics is None else [t for t in self.topics if t in vals]
            elif col == "received_at" and isinstance(f, (GreaterThan, GreaterThanOrEqual, LessThan,
                                                          LessThanOrEqual)):
                self.time_bounds.append((type(f).__name__, f.value))
            else:
                yield f

    def partitions(self):
        return [BrokerPartition(p) for p in self.partition_ids]

    def read(self, partition):
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        dataset = ds.dataset(self.path, format="parquet")
        cond = pc.field("kafka_partition") == partition.kafka_partition
        if self.topics is not None:
            cond = cond & pc.field("topic").isin(self.topics)
        ops = {"GreaterThan": "greater", "GreaterThanOrEqual": "greater_equal",
               "LessThan": "less", "LessThanOrEqual": "less_equal"}
        for kind, value in self.time_bounds:
            if isinstance(value, dt.datetime) and value.tzinfo is not None:
                value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
            cond = cond & getattr(pc, ops[kind])(pc.field("received_at"), value)
        columns = ["topic", "kafka_partition", "msg_offset", "received_at", "msg_key", "line"]
        for batch in dataset.to_batches(columns=columns, filter=cond):
            yield batch


class BrokerLogSource(DataSource):
    """``spark.read.format("broker_log").option("path", ...).option("partitions", "0,1,2")``."""

    @classmethod
    def name(cls):
        return "broker_log"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return BrokerLogReader(self.options)


def register(spark) -> None:
    """Register the source and enable filter pushdown for Python sources.

    The module is pickled by value so Python workers need not have the
    package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(BrokerLogSource)
    spark.conf.set(PUSHDOWN_CONF, "true")
