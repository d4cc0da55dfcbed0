"""The DataFrame-level operators on logs built by the tests (made-up rows)."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadledger import api
from loadledger.plans import summaries
from loadledger.sources.tables import read_lifecycle, read_statement_log

from tests.conftest import assert_same_rows
from tests.logs import as_dict, event, make_log, tagged


def test_workload_summary_and_lookup(spark):
    log = make_log(spark, [event(0, tagged("Api")), event(1, tagged("api"), examined=3), event(2, "SELECT 1")])
    summary = api.workload_summary(log)
    assert as_dict(summary)["api"] == (1, 3, 0, 0, 1)
    exact = api.lookup_workload(summary, "API", ["count_queries"]).collect()
    assert exact == []
    folded = api.lookup_workload(summary, "API", ["count_queries"], ignore_case=True)
    assert sorted(tuple(r) for r in folded.collect()) == [("Api", 1), ("api", 1)]
    assert api.count_workloads(summary).first().workloads == 4


def test_with_reserved_rows_and_fold(spark):
    log = make_log(spark, [event(i, tagged(n)) for i, n in enumerate("abc")])
    totals = api.workload_totals(api.measured_statements(log))
    admitted = api.admit_workloads(totals, 1)
    folded = as_dict(api.fold_overflow(totals, admitted))
    assert folded == {"a": (1, 0, 0, 0, 1), "__OVERFLOW__": (2, 0, 0, 0, 2)}
    seeded = as_dict(api.with_reserved_rows(api.fold_overflow(totals, admitted)))
    assert seeded["__UNSPECIFIED__"] == (0, 0, 0, 0, 0)


def test_fleet_summary_matches_job(spark, data_root):
    d = str(data_root / "odd")
    got = api.fleet_summary(read_statement_log(spark, d), read_lifecycle(spark, d), 50)
    assert_same_rows(got.collect(), summaries.fleet_summary(spark, d, 50).collect(), "fleet")


def test_scoped_by_day_and_epoch_columns(spark, data_root):
    d = str(data_root / "odd")
    log = read_statement_log(spark, d).withColumn("day", F.to_date("end_ts"))
    got = api.workload_summary(log, 5000, ["instance_id", "day"])
    assert_same_rows(got.collect(), summaries.daily_instance_summary(spark, d).collect(), "daily")
    in_epochs = api.assign_epochs(read_statement_log(spark, d), read_lifecycle(spark, d))
    per_epoch = api.workload_summary(in_epochs, 50, ["instance_id", "epoch"])
    fleet = summaries.fleet_summary(spark, d, 50)
    non_empty = fleet.join(per_epoch.select("instance_id", "epoch").distinct(), ["instance_id", "epoch"])
    assert_same_rows(per_epoch.collect(), non_empty.collect(), "epoch scope")


def test_running_totals_and_as_of(spark):
    log = make_log(spark, [event(i, tagged(n), examined=i) for i, n in enumerate("abab")])
    rt = {(r.seq): (r.workload, r.count_queries, r.sum_rows_examined) for r in api.running_totals(log, 1).collect()}
    assert rt == {0: ("a", 1, 0), 1: ("__OVERFLOW__", 1, 1), 2: ("a", 2, 2), 3: ("__OVERFLOW__", 2, 4)}
    cuts = spark.createDataFrame([(1,), (3,)], "cut_seq long")
    snaps = {(r.cut_seq, r.workload): r.count_queries for r in api.summary_as_of(log, cuts, 1).collect()}
    assert snaps == {
        (1, "a"): 1, (1, "__OVERFLOW__"): 0, (1, "__UNSPECIFIED__"): 0,
        (3, "a"): 2, (3, "__OVERFLOW__"): 1, (3, "__UNSPECIFIED__"): 0,
    }
    deltas = api.snapshot_deltas(api.summary_as_of(log, cuts, 1)).where("workload = 'a'").orderBy("cut_seq")
    assert [r.delta_count_queries for r in deltas.collect()] == [1, 1]
