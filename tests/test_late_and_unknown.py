"""Late files, logs stored as folders, unknown days and other odd input, with
expected rows worked out by hand.  All statements are made up for the tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from loadledger.plans import reports, summaries

from tests.logs import event, make_log, make_markers, tagged


def _write(log, folder, name="statement_log.parquet", parts=1):
    log.repartition(parts).write.parquet(f"{folder}/{name}")
    return str(folder)


def test_names_without_an_end_time_keep_their_rows(spark, tmp_path):
    rows = [event(1, tagged("a"), duration_us=None), event(2, tagged("b"), duration_us=None), event(3, tagged("a"))]
    got = summaries.daily_instance_summary(spark, _write(make_log(spark, rows), tmp_path)).where("count_queries > 0")
    assert {(str(r.day), r.workload, r.count_queries) for r in got.collect()} == {("None", "a", 1), ("None", "b", 1), ("2026-03-02", "a", 1)}


def test_shapes_of_long_literals_and_lists(spark):
    texts = {
        "SELECT '" + "x" * 40000 + "'": "SELECT ?",
        "SELECT 'it''s', 'a' 'b' , 12": "SELECT ?+",
        "IN (" + ", ".join(map(str, range(6000))) + ")": "IN (?+)",
        "say 'never closed " + "y" * 40000: "say 'never closed " + "y" * 40000,
        "a = 5 AND b IN (1,2)": "a = ? AND b IN (?+)",
    }
    texts["SELECT 'it''s', 'a' 'b' , 12"] = "SELECT ?+ ?+"
    log = spark.createDataFrame([(t,) for t in texts], "query_text string")
    assert {r.query_text: r.shape for r in log.withColumn("shape", reports.statement_shape()).collect()} == texts


def test_summaries_are_published(spark, tmp_path):
    d = _write(make_log(spark, [event(1, tagged("a")), event(2, None)]), tmp_path / "one")
    make_markers(spark, [("db-1", 0, "LOAD")]).write.parquet(f"{d}/lifecycle_markers.parquet")
    summaries.workload_summary(spark, d)
    summaries.fleet_summary(spark, d)
    assert spark.sql("SELECT count_queries FROM workload_summary WHERE workload = 'a'").first()[0] == 1
    assert spark.sql("SELECT epoch FROM fleet_summary WHERE workload = 'a'").first()[0] == 1
    summaries.workload_summary(spark, _write(make_log(spark, [event(1, tagged("b"))]), tmp_path / "two"))
    assert {r.workload for r in spark.table("workload_summary").collect()} == {"b", "__UNSPECIFIED__", "__OVERFLOW__"}


def test_lookup_folds_letters_one_by_one(spark):
    names = spark.createDataFrame([("APİ",), ("ΟΣ",)], "name string")
    assert [r[0] for r in names.select(summaries.simple_lower("name")).collect()] == ["api", "οσ"]
    assert names.select(F.lower("name")).first()[0] != "api"
