"""What jobs write: keyed KPI values, report tables, labelled points; and strict parsing of telemetry JSON."""

from __future__ import annotations

from pyspark.sql import functions as F

from qoscube.plans import kpi, storage, tickets
from qoscube.sources.logs import  read_messages


def test_keyed_values_are_replaced(spark, tmp_path):
    path = str(tmp_path / "values")
    write = lambda *rows: kpi.upsert_key_values(spark.createDataFrame(rows, "kv_key string, kv_value string"), path)
    read = lambda: sorted((r["kv_key"], r["kv_value"]) for r in spark.read.parquet(path).collect())
    first, other = "ALL_PLAY#ALL#ALL#ALL#ALL#202603040001", "ALL_USER#ALL#ALL#ALL#ALL#202603040001"
    write((first, "1"), (other, "2"))
    write((first, "3"))
    write((first, "3"))
    assert read() == [(first, "3"), (other, "2")]
    next_minute = first[:-1] + "2"
    write((next_minute, "5"))
    write((next_minute, "6"))
    assert read() == [(first, "3"), (next_minute, "6"), (other, "2")]


def test_many_values_of_a_day_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(kpi, "VALUES_PER_TASK", 100)
    path = str(tmp_path / "values")
    values = spark.range(3000).selectExpr("concat('ALL_PLAY#p', id, '#ALL#ALL#ALL#202603040001') AS kv_key", "string(id) AS kv_value")
    kpi.upsert_key_values(values, path)
    found = spark.read.parquet(path)
    sizes = [r["count"] for r in found.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 3000 and max(sizes) <= 200
    assert found.select("kv_key", "kv_value").exceptAll(values).count() == 0
    kpi.upsert_key_values(values.limit(0), str(tmp_path / "none"))


def test_suite_publishes_what_the_single_jobs_do(spark, small_dir, tmp_path):
    path = str(tmp_path / "suite")
    rows = lambda df: sorted(map(str, df.collect()))
    suite = kpi.kpi_suite_run(spark, small_dir, tables=path)
    assert suite.select("metric").distinct().count() == 11
    failures = suite.filter("metric = 'PLAY_FAIL'").select("window_start", *kpi.DEVICE_DIMS, "gid", F.col("value").cast("long"))
    assert rows(failures) == rows(kpi.play_failure_kpi(spark, small_dir).toDF(*failures.columns))
    values = spark.read.parquet(path + "/values").select("kv_key", F.col("kv_value").cast("double"))
    assert rows(values) == rows(kpi.kpi_key_value_upsert(spark, small_dir).select("kv_key", F.col("kv_value").cast("double")))
    reports = spark.read.parquet(path + "/reports").select(*kpi.REPORT_COLUMNS)
    assert rows(reports) == rows(kpi.kpi_report_append(spark, small_dir)) != []


def test_reports_are_appended(spark, small_dir, tmp_path):
    path = str(tmp_path / "reports")
    once = kpi.kpi_report_append(spark, small_dir, path)
    n = once.count()
    assert n > 0 and once.select("report").distinct().count() == 6
    assert kpi.kpi_report_append(spark, small_dir, path).count() == 2 * n
    assert spark.read.parquet(path).select("row_id").distinct().count() == 2 * n


def test_points_survive_both_formats(spark, small_dir):
    rows = lambda df: sorted((r["kafka_partition"], r["msg_offset"], r["label"], r["features"]) for r in df.collect())
    assert rows(storage.labelled_points_io(spark, small_dir)) == rows(storage.play_points(read_messages(spark, small_dir))) != []


def test_telemetry_takes_one_whole_object(spark):
    # Texts made up for the test.
    good = {'{"app":"a","retries":3,"x":{"y":[1]}}': ("a", 3), ' {"app":"a","app":"b"} ': ("b", None), "{}": (None, None),
            '{"app":5,"retries":"3"}': (None, None), '{"app":null,"retries":2.5}': (None, None)}
    bad = ['{"app":"a"} x', '{"app":"a"}{"app":"b"}', '{"app":"a"},{"app":"b"}', '{"app":"a"}],[1', '{"app":"a"}}', '{"app":"a"},"u":1',
           '{"app":"a"', "", " ", "null", "3", '[{"app":"a"}]', "{'app':'a'}", '{"app":NaN}']
    texts = [*good, *bad]
    df = spark.createDataFrame([*enumerate(texts), (99, None)], "ticket_id bigint, context_json string")
    told = {texts[r["ticket_id"]]: (r["corrupt"], r["app"], r["retries"]) for r in tickets.telemetry_fields(df).collect()}
    assert told == {t: (False, *v) for t, v in good.items()} | {t: (True, None, None) for t in bad}
