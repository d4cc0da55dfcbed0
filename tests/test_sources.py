"""Formats, publishing and the curated log."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loadledger.operators.incremental import absorb_version, read_snapshot, snapshot_schema, summary_of_snapshot
from loadledger.operators.statements import measured_statements
from loadledger.operators.summary import capped_summary
from loadledger.plans import summaries
from loadledger.sources import catalog, tables
from loadledger.sources.tables import read_log, read_statement_log, write_log

from tests.conftest import assert_same_rows
from tests.logs import event, make_log, tagged


def odd_texts(spark):
    # Made-up texts with the characters a delivery format must keep.
    texts = [None, "", " ", "a,b", 'q"uote', "line\nbreak", "cr\rlf\r\n", "nul\u0000after", " sep", "ünïcødé 漢字", "\\\\N", "N", "null", "  padded  "]
    return make_log(spark, [event(i, t, duration_us=123457 + i) for i, t in enumerate(texts)])


@pytest.mark.parametrize("fmt", ["json", "csv", "parquet"])
def test_formats_round_trip(spark, fmt):
    log = odd_texts(spark)
    path = tempfile.mkdtemp(prefix="loadledger-test-") + "/log"
    write_log(log, path, fmt)
    assert_same_rows(read_log(spark, path, fmt).collect(), log.collect(), fmt)


def test_csv_keeps_texts_that_look_like_null(spark):
    texts = ["\\N", None, "", "\\\\N", "\\\\\\N", "\\N\n", "a\\N", "\\"]
    log = make_log(spark, [event(i, t) for i, t in enumerate(texts)])
    path = tempfile.mkdtemp(prefix="loadledger-test-") + "/log"
    write_log(log, path, "csv")
    back = {r.seq: r.query_text for r in read_log(spark, path, "csv").collect()}
    assert back == dict(enumerate(texts))


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_formats_round_trip_real_log(spark, data_root, fmt):
    log = read_statement_log(spark, str(data_root / "odd"))
    path = tempfile.mkdtemp(prefix="loadledger-test-") + "/log"
    write_log(log, path, fmt)
    assert_same_rows(read_log(spark, path, fmt).collect(), log.collect(), fmt)


def test_publish_twice_leaves_the_second(spark):
    path = tempfile.mkdtemp(prefix="loadledger-test-") + "/summary"
    first = capped_summary(measured_statements(make_log(spark, [event(0, tagged("a"))])))
    second = capped_summary(measured_statements(make_log(spark, [event(0, tagged("b")), event(1, tagged("b"))])))
    catalog.publish_summary(first, "test_summary", path)
    catalog.publish_summary(second, "test_summary", path)
    rows = {r.workload: r.count_queries for r in spark.sql("SELECT * FROM test_summary").collect()}
    assert rows == {"b": 2, "__UNSPECIFIED__": 0, "__OVERFLOW__": 0}
    assert catalog.scan_summary(spark, "test_summary").columns == [
        "workload", "count_queries", "sum_rows_examined", "sum_rows_sent", "sum_rows_affected", "sum_duration_us"]
    assert catalog.withdraw_summary(spark, "test_summary")
    assert not spark.catalog.tableExists("test_summary")


def test_incremental_replay_and_equality(spark, data_root):
    d = str(data_root / "odd")
    f = measured_statements(read_statement_log(spark, d))
    root = tempfile.mkdtemp(prefix="loadledger-test-")
    schema = snapshot_schema()
    cuts = [15000, 26000]
    absorb_version(f.where(F.col("seq") < cuts[0]), root, 1, schema, cap=60)
    absorb_version(f.where((F.col("seq") >= cuts[0]) & (F.col("seq") < cuts[1])), root, 2, schema, cap=60)
    absorb_version(f.where((F.col("seq") >= cuts[0]) & (F.col("seq") < cuts[1])), root, 2, schema, cap=60)
    absorb_version(f.where(F.col("seq") >= cuts[1]), root, 3, schema, cap=60)
    snap = read_snapshot(spark, root, schema)
    assert snap.count() <= 62
    expected = summaries.workload_summary(spark, d, cap=60)
    assert_same_rows(summary_of_snapshot(snap).collect(), expected.collect(), "incremental")


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_text_files_have_a_bounded_number_of_rows(spark, tmp_path, monkeypatch, fmt):
    monkeypatch.setattr(tables, "TEXT_FILE_ROWS", 40)
    log, path = make_log(spark, [event(i, "line\nbreak") for i in range(100)]).coalesce(1), f"{tmp_path}/log"
    write_log(log, path, fmt, compression="gzip")
    read = read_log(spark, path, fmt)
    assert sorted(r["count"] for r in read.groupBy(F.input_file_name()).count().collect()) == [20, 40, 40]
    assert_same_rows(read.collect(), log.collect(), fmt)
