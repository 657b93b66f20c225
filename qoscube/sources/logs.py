"""Device log layouts: splitting, validation with reasons, and typed records.

The broker log holds one row per consumed message: ``(topic, kafka_partition,
msg_offset)`` names a message, ``received_at`` is its arrival time and ``line``
its text.  Each topic carries one line layout.  Delivery is at least once, so
the same message can appear several times as identical rows; every job here
counts a message once by deduplicating on its coordinates.

A layout states the delimiter, the type tag expected in field 0 (if any), the
minimum field count, which fields must be non-empty, which must be integers,
and the names of the fields.  Validation yields a reason text for the first
rule a message breaks, so invalid messages can be quarantined instead of
silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.functions.numbers import is_integer_text, parse_integer
from qoscube.functions.times import parse_log_time
from qoscube.sources.tables import read_table

COORDINATES = ["topic", "kafka_partition", "msg_offset"]
PIPE = "|"
DEL = "\x7f"


@dataclass(frozen=True)
class Layout:
    """How one topic's lines are laid out and when a line is valid."""

    topic: str
    delimiter: str
    tag: str | None
    min_fields: int
    names: dict[str, int]
    required: tuple[int, ...] = ()
    integers: tuple[int, ...] = ()
    trimmed_integers: tuple[int, ...] = ()
    strip_trailing: bool = False
    trim_fields: bool = False
    event_time: str | None = None
    numeric: tuple[str, ...] = field(default=())
    times: tuple[str, ...] = field(default=())


# Field positions of the seven log layouts (zero-based, type tag at field 0).
LAYOUTS: dict[str, Layout] = {
    "qos_heartbeat": Layout(
        topic="qos_heartbeat", delimiter=PIPE, tag="2", min_fields=7,
        names={"probe_id": 1, "play_id": 2, "state": 3, "report_time": 4, "device_id": 5,
               "device_provider": 6, "platform": 7, "province": 8, "fw_version": 9},
        required=(1, 2, 3, 4, 5, 6), event_time="report_time", times=("report_time",)),
    "qos_play": Layout(
        topic="qos_play", delimiter=PIPE, tag=None, min_fields=17,
        names={"play_id": 1, "start_time": 2, "probe_id": 3, "device_id": 4, "device_provider": 5,
               "platform": 6, "province": 7, "city": 8, "fw_version": 9, "content_type": 10,
               "url": 11, "play_seconds": 12, "stall_count": 13, "stall_time_us": 14,
               "end_time": 15, "latency_us": 16, "bytes": 17, "stall_cause": 18},
        integers=(16,), strip_trailing=True, event_time="end_time",
        numeric=("play_seconds", "stall_count", "stall_time_us", "latency_us", "bytes"),
        times=("start_time", "end_time")),
    "qos_sample": Layout(
        topic="qos_sample", delimiter=DEL, tag="3", min_fields=24,
        names={"play_id": 1, "start_time": 2, "programme": 3, "probe_id": 4, "platform": 5,
               "device_provider": 6, "province": 7, "city": 8, "fw_version": 9,
               "content_type": 10, "url": 11, "server_ip": 12, "client_ip": 13,
               "buffer_seconds": 14, "http_status": 15, "bitrate": 16, "bytes": 17,
               "segments": 18, "opinion_score": 19, "width": 20, "height": 21,
               "frame_rate": 22, "sample_time": 23},
        event_time="sample_time", numeric=("bitrate", "bytes", "segments"),
        times=("start_time", "sample_time")),
    "qos_stall": Layout(
        topic="qos_stall", delimiter=PIPE, tag=None, min_fields=8,
        names={"play_id": 1, "probe_id": 2, "device_provider": 3, "platform": 4, "province": 5,
               "city": 6, "fw_version": 7, "stall_start": 8, "cause": 9, "stall_us": 10,
               "url": 11, "content_type": 12},
        strip_trailing=True, event_time="stall_start", numeric=("stall_us",),
        times=("stall_start",)),
    "qos_failure": Layout(
        topic="qos_failure", delimiter=PIPE, tag="5", min_fields=15,
        names={"probe_id": 1, "device_provider": 2, "platform": 3, "province": 4, "city": 5,
               "fw_version": 6, "start_time": 7, "client_ip": 8, "url": 9, "server_ip": 10,
               "status_code": 11, "stage": 12, "retries": 13, "edge_node": 14},
        required=tuple(range(1, 15)), event_time="start_time", numeric=("retries",),
        times=("start_time",)),
    "qos_epg": Layout(
        topic="qos_epg", delimiter=PIPE, tag="6", min_fields=12,
        names={"probe_id": 1, "platform": 2, "province": 3, "city": 4, "page_id": 5,
               "page_type": 6, "request_time": 7, "duration_us": 8, "http_status": 9,
               "page_path": 10, "fw_version": 11},
        required=(2, 3, 6, 8), trimmed_integers=(8,), trim_fields=True,
        event_time="request_time", numeric=("duration_us",), times=("request_time",)),
    "qos_image": Layout(
        topic="qos_image", delimiter=PIPE, tag="7", min_fields=10,
        names={"probe_id": 1, "platform": 2, "province": 3, "city": 4, "image_url": 5,
               "request_time": 6, "duration_us": 7, "bytes": 8, "http_status": 9},
        required=(2, 3, 7), trimmed_integers=(7,), trim_fields=True,
        event_time="request_time", numeric=("duration_us", "bytes"), times=("request_time",)),
}


def read_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw broker log table ``probe_messages``."""
    return read_table(spark, base_dir, "probe_messages")


def unique_messages(df: DataFrame) -> DataFrame:
    """One row per message: copies share coordinates and are identical rows.

    Because copies are identical, removing repeated whole rows keeps exactly
    one row per coordinate.  That is a hash aggregate with grouping keys only
    (combined map-side), where keeping the first row per coordinate would need
    a sort-based aggregate over string buffers.
    """
    return df.distinct()


def _topic_map(values: dict[str, object], empty_type: str = "string"):
    """A literal map topic -> value, looked up with the row's topic."""
    if not values:
        return F.lit(None).cast(empty_type)
    args = []
    for k, v in values.items():
        args += [F.lit(k), v if isinstance(v, Column) else F.lit(v)]
    return F.create_map(*args)[F.col("topic")]


def _int_array(items: tuple[int, ...]) -> Column:
    return F.array(*[F.lit(i) for i in items]).cast("array<int>")


def split_fields(layouts: dict[str, Layout]) -> Column:
    """Split each line by its topic's delimiter, keeping empty fields.

    Layouts with ``strip_trailing`` drop trailing empty fields first, as a
    Java-style split does.
    """
    line = F.col("line")
    strip = _topic_map({t: lay.strip_trailing for t, lay in layouts.items()})
    piped = F.split(F.when(F.coalesce(strip, F.lit(False)), F.regexp_replace(line, "[|]+$", ""))
                    .otherwise(line), "[|]", -1)
    sampled = F.split(line, DEL, -1)
    uses_del = _topic_map({t: lay.delimiter == DEL for t, lay in layouts.items()})
    return F.when(F.coalesce(uses_del, F.lit(False)), sampled).otherwise(piped)


def _first_failing(indexes: Column, bad) -> Column:
    return F.get(F.filter(indexes, bad), 0)


def validation_reason(layouts: dict[str, Layout]) -> Column:
    """Text naming the first rule a message breaks, or null when it is valid.

    Rules per topic: the line is not null; field 0 equals the type tag (when
    the layout has one); the field count reaches the minimum; required fields
    are non-empty; integer fields (raw or after trimming) are integers.
    """
    fields = F.col("fields")
    tag = _topic_map({t: lay.tag for t, lay in layouts.items() if lay.tag is not None})
    min_fields = _topic_map({t: lay.min_fields for t, lay in layouts.items()})
    required = _topic_map({t: _int_array(lay.required) for t, lay in layouts.items()})
    integers = _topic_map({t: _int_array(lay.integers) for t, lay in layouts.items()})
    trimmed = _topic_map({t: _int_array(lay.trimmed_integers) for t, lay in layouts.items()})

    def empty(i):
        return F.coalesce(F.length(F.get(fields, i)), F.lit(0)) == 0

    def not_int(i):
        return ~is_integer_text(F.get(fields, i))

    def not_trimmed_int(i):
        return ~is_integer_text(F.trim(F.get(fields, i)))

    return (
        F.when(min_fields.isNull(), F.lit("unknown topic"))
        .when(F.col("line").isNull(), F.lit("null line"))
        .when(tag.isNotNull() & F.coalesce(F.get(fields, 0) != tag, F.lit(True)),
              F.concat(F.lit("type tag is not "), tag))
        .when(F.size(fields) < min_fields,
              F.concat(F.lit("fewer than "), min_fields.cast("string"), F.lit(" fields")))
        .when(F.exists(required, empty),
              F.concat(F.lit("field "), _first_failing(required, empty).cast("string"), F.lit(" is empty")))
        .when(F.exists(integers, not_int),
              F.concat(F.lit("field "), _first_failing(integers, not_int).cast("string"),
                       F.lit(" is not an integer")))
        .when(F.exists(trimmed, not_trimmed_int),
              F.concat(F.lit("field "), _first_failing(trimmed, not_trimmed_int).cast("string"),
                       F.lit(" is not an integer")))
        .otherwise(F.lit(None).cast("string"))
    )


def with_validation(df: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Add ``fields``, ``valid`` and ``reason`` for messages of the given topics (default all).

    Messages of other topics read as invalid with reason ``unknown topic``.
    """
    layouts = {t: LAYOUTS[t] for t in (topics or list(LAYOUTS))}
    # The one-element explode keeps the split as its own plan node: a plain
    # projection would be inlined into every field reference, splitting each
    # line once per field and overflowing the generated code.
    df = df.select(*df.columns, F.explode(F.array(split_fields(layouts))).alias("fields"))
    return (df.withColumn("reason", validation_reason(layouts))
            .withColumn("valid", F.col("reason").isNull()))


def named_fields(layout: Layout) -> list[Column]:
    """Named columns for the layout's fields (trimmed where the layout says so)."""
    cols = []
    for name, idx in layout.names.items():
        value = F.get(F.col("fields"), idx)
        if layout.trim_fields:
            value = F.trim(value)
        cols.append(value.alias(name))
    return cols


def valid_records(messages: DataFrame, topic: str, typed: bool = False,
                  once: bool = True) -> DataFrame:
    """Valid messages of one topic, each once, with named fields.

    ``once=False`` skips deduplication: for input already deduplicated, or for
    distinct counts, where repeated copies cannot change the result.

    Columns: the coordinates, ``received_at``, ``msg_key``, ``line`` and one
    string column per layout field.  With ``typed=True`` numeric fields gain a
    ``<name>_n`` bigint (null when not an integer) and time fields a
    ``<name>_ts`` timestamp (null when unreadable).
    """
    layout = LAYOUTS[topic]
    df = messages.filter(F.col("topic") == topic)
    if once:
        df = unique_messages(df)
    df = with_validation(df, [topic]).filter(F.col("valid"))
    out = df.select(*COORDINATES, "received_at", "msg_key", "line", *named_fields(layout))
    if typed:
        extra = [parse_integer(F.col(n)).alias(f"{n}_n") for n in layout.numeric]
        extra += [parse_log_time(F.col(n)).alias(f"{n}_ts") for n in layout.times]
        out = out.select("*", *extra)
    return out


def validated_messages(messages: DataFrame) -> DataFrame:
    """Every message once with ``valid`` and ``reason`` (the quarantine view)."""
    return with_validation(unique_messages(messages))


def event_times(messages: DataFrame) -> DataFrame:
    """Valid messages of all layouts, each once, with the time that they tell of (``event_ts``, null when unreadable).

    One pass over the log serves all topics.
    """
    place = _topic_map({t: lay.names[lay.event_time] for t, lay in LAYOUTS.items()})
    trims = _topic_map({t: lay.trim_fields for t, lay in LAYOUTS.items()})
    text = F.get(F.col("fields"), place)
    return with_validation(unique_messages(messages)).filter("valid").select(
        "topic", "received_at", parse_log_time(F.when(trims, F.trim(text)).otherwise(text)).alias("event_ts"))
