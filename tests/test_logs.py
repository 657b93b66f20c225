"""Log layouts: splitting, validation reasons and once-per-message records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from qoscube.sources.logs import valid_records, validated_messages

T0 = dt.datetime(2026, 3, 2, 0, 0, 5)
SCHEMA = "topic string, kafka_partition int, msg_offset long, received_at timestamp, msg_key string, line string"

# Made-up log lines for the test; each breaks one rule or none.
FAILURE_OK = "5|P1|maker|plat|prov|city|fw1|20260302000001|1.2.3.4|http://u|5.6.7.8|503|connect|2|edge1"
FAILURE_EMPTY = "5|P1|maker|plat|prov||fw1|20260302000001|1.2.3.4|http://u|5.6.7.8|503|connect|2|edge1"
FAILURE_SHORT = "5|P1|maker|plat"
FAILURE_TAG = "05|P1|maker|plat|prov|city|fw1|20260302000001|1.2.3.4|http://u|5.6.7.8|503|connect|2|edge1"
PLAY_BAD_LATENCY = "1|play1|20260302000000|P1|D1|maker|plat|prov|city|fw|vod|http://u|30|0|0|20260302000030|12ms|100"
PLAY_OK_TRAILING = "1|play1|20260302000000|P1|D1|maker|plat|prov|city|fw|vod|http://u|30|0|0|20260302000030|1200|100||"
EPG_PADDED = "6|P1|plat|prov|city|pg1|home|20260302000001| 250 |200|/p|fw"


def _messages(spark, rows):
    return spark.createDataFrame([(t, 0, i, T0, "P1", line) for i, (t, line) in enumerate(rows)], SCHEMA)


def test_reasons(spark):
    rows = [("qos_failure", FAILURE_OK), ("qos_failure", FAILURE_EMPTY), ("qos_failure", FAILURE_SHORT),
            ("qos_failure", FAILURE_TAG), ("qos_failure", None), ("qos_play", PLAY_BAD_LATENCY),
            ("qos_play", PLAY_OK_TRAILING), ("qos_epg", EPG_PADDED), ("no_such_topic", "x")]
    got = {r["msg_offset"]: (r["valid"], r["reason"])
           for r in validated_messages(_messages(spark, rows)).collect()}
    assert got[0] == (True, None)
    assert got[1] == (False, "field 5 is empty")
    assert got[2] == (False, "fewer than 15 fields")
    assert got[3] == (False, "type tag is not 5")
    assert got[4] == (False, "null line")
    assert got[5] == (False, "field 16 is not an integer")
    assert got[6] == (True, None)
    assert got[7] == (True, None)
    assert got[8] == (False, "unknown topic")


def test_copies_count_once_and_fields_are_named(spark):
    rows = [("qos_failure", FAILURE_OK)]
    df = _messages(spark, rows)
    copies = df.unionByName(df).unionByName(df)
    recs = valid_records(copies, "qos_failure").collect()
    assert len(recs) == 1
    r = recs[0]
    assert (r["probe_id"], r["device_provider"], r["status_code"], r["edge_node"]) == ("P1", "maker", "503", "edge1")


def test_trimmed_fields_and_typed_values(spark):
    df = _messages(spark, [("qos_epg", EPG_PADDED)])
    r = valid_records(df, "qos_epg", typed=True).collect()[0]
    assert r["duration_us"] == "250" and r["duration_us_n"] == 250
    assert r["request_time_ts"] == dt.datetime(2026, 3, 2, 0, 0, 1)


def test_each_line_is_split_once(spark):
    df = _messages(spark, [("qos_failure", FAILURE_OK)])
    plan = valid_records(df, "qos_failure")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") <= 2
    assert valid_records(df, "qos_failure").select(F.count("*")).first()[0] == 1
