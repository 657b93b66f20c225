"""Helpers shared by the operators that work on document texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType, _parse_datatype_string

from qoscube.sources.tables import table_path

#: Rows handled at once inside a task, so that memory follows the texts in hand and not the batch.
ROWS_AT_ONCE = 256
#: Bytes of text sent to a task's Python worker at once, where the session sets no bound of its own.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table below ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def text_of(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def picked(row_hash: Column, wanted: int, total: int) -> Column:
    """Whether a row is among about ``wanted`` of ``total``, by its hash; exact to one row in 2^62, so no table is too large."""
    return F.pmod(row_hash, F.lit(1 << 62)) < F.lit(min(1 << 62, (wanted << 62) // max(1, total)))


def listed(column: pa.Array, arrays: bool = False) -> list:
    """A column's values as Python ones; lists of numbers are cut from one flat array, many times faster than one by one.

    With ``arrays``, they stay parts of that array where none of their numbers is null.
    """
    kind = column.type
    if not pa.types.is_list(kind) or not pa.types.is_primitive(kind.value_type) or column.values.null_count:
        return column.to_pylist()
    flat, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_pylist()
    return [(flat[a:b] if arrays else flat[a:b].tolist()) if there else None for a, b, there in zip(ends, ends[1:], column.is_valid().to_pylist())]


def map_columns(df: DataFrame, inputs: list[str], schema: str, start: Callable[[], Callable[..., tuple]],
                keep_inputs: bool = True, arrays: bool = False) -> DataFrame:
    """Add the columns of ``schema`` (DDL), computed in Arrow batches from the columns ``inputs``.

    ``start`` runs once per task and returns a function from the input columns, as lists, to
    the new columns, as lists or Arrow arrays. A column of ``df`` with a new column's name is replaced.
    Without ``keep_inputs``, the result lacks the inputs, so texts don't travel back. With ``arrays``, lists of
    numbers come as Numpy arrays.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    new: StructType = _parse_datatype_string(schema)
    names = {f.name.lower() for f in new.fields} | (set() if keep_inputs else {c.lower() for c in inputs})
    keep = [c for c in df.columns if c.lower() not in names]
    ahead = [F.col(f"`{c}`").alias(f"__in{i}") for i, c in enumerate(inputs)]
    types = [to_arrow_type(f.dataType) for f in new.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                part = whole.slice(at, ROWS_AT_ONCE)
                made = work(*(listed(part.column(i), arrays) for i in range(len(inputs))))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[len(inputs):],
                     *(x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types))],
                    [*keep, *(f.name for f in new.fields)])

    frame = df.select(*ahead, *[F.col(f"`{c}`") for c in keep])
    return frame.mapInArrow(run, StructType([*frame.schema.fields[len(inputs):], *new.fields]))


# Spans: what a scanner found in a text, as positions in code points.

SPANS = "spans array<struct<kind:string,start:int,end:int,base:boolean>>"


def ordered(found: list[tuple[str, int, int, bool]], kinds: tuple[str, ...]) -> list[dict]:
    """Spans by start, then by the order of their kinds."""
    found.sort(key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return [{"kind": k, "start": a, "end": b, "base": own} for k, a, b, own in found]


def joined(spans: Column) -> Column:
    """Spans as one text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def span_summary(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: the count of base spans of each kind, their digest, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter(base["kind"], lambda s: s == F.lit(k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))



#: Ids that are sent to every task at most: 16 MB of them.
SHARED_IDS = 1_000_000


def without(docs: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id isn't in ``ids``; so few ids that their size is bounded go to every task."""
    ids = ids.select(id_col).distinct()
    few = ids.limit(SHARED_IDS + 1).count() <= SHARED_IDS
    return docs.join(F.broadcast(ids) if few else ids, id_col, "left_anti").select(docs.columns)
